"""Parse the market listing: pages of assets in descending order of market cap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, max_by, posexplode, struct, when

from marketframe.feeds.replies import (
    FETCH_ORDER,
    deduplicate_replies,
    request_succeeded,
)
from marketframe.functions.parsing import parse_json_objects, upper_case
from marketframe.operators.keyed import keep_max_per_key, keep_min_per_key
from marketframe.settings import LISTED_CANDIDATES, QUOTE_ASSET, TRACKED_ASSETS

_ENTRY_FIELDS = (
    "id string, name string, symbol string, market_cap_rank int, image string"
)


def parse_listed_assets(pages: DataFrame) -> DataFrame:
    """Parse valid pages into asset records without deduplicating."""
    metadata_cols = ["reply_id", "fetched_at", "run_at", "page"]
    return build_asset_records(
        pages.filter(request_succeeded()), _parse_entries(), metadata_cols
    )


def parse_market_listing(pages: DataFrame) -> DataFrame:
    """Parse valid pages into one asset record per response and position."""
    return parse_listed_assets(
        deduplicate_replies(pages.filter(request_succeeded()))
    ).select(
        *"reply_id pos run_at page coin_id name symbol pair_symbol rank image_url".split()
    )


def build_asset_records(
    pages: DataFrame, entries: Column, metadata_cols: list[str]
) -> DataFrame:
    """Return one row per entry that has a ticker, with the uppercase ticker and its trading pair."""
    ticker = upper_case(col("symbol"))
    return (
        pages.select(*metadata_cols, posexplode(entries).alias("pos", "entry"))
        .select(*metadata_cols, "pos", "entry.*")
        .filter(col("symbol").isNotNull())
        .select(
            *metadata_cols,
            "pos",
            col("id").alias("coin_id"),
            "name",
            ticker.alias("symbol"),
            concat(ticker, lit(QUOTE_ASSET)).alias("pair_symbol"),
            col("market_cap_rank").alias("rank"),
            col("image").alias("image_url"),
        )
    )


def keep_latest_entries(assets: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate assets by key, keeping the first occurrence in the latest response."""
    return keep_max_per_key(assets, key_cols, [*FETCH_ORDER, -col("pos")])


def keep_top_asset_per_pair(assets: DataFrame) -> DataFrame:
    """Deduplicate one run's assets by pair, preferring lowest page, latest response, first entry."""
    return keep_max_per_key(
        assets, ["pair_symbol"], [-col("page"), *FETCH_ORDER, -col("pos")]
    )


def select_top_candidates(pages: DataFrame, n: int = LISTED_CANDIDATES) -> DataFrame:
    """Select the first ``n`` entries from each run's latest parseable response for page 1."""
    first_pages = pages.filter(request_succeeded() & (col("page") == 1)).withColumn(
        "entries", _parse_entries()
    )
    order_key = when(col("entries").isNotNull(), struct(*FETCH_ORDER))
    latest_pages = first_pages.groupBy("run_at").agg(
        max_by("entries", order_key).alias("entries")
    )
    return build_asset_records(latest_pages, F.slice("entries", 1, n), ["run_at"])


def filter_tradable_assets(assets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep asset records whose pair was tradable in the same run."""
    tradable = pairs.select("run_at", col("symbol").alias("pair_symbol"))
    return assets.join(tradable, ["run_at", "pair_symbol"], "left_semi")


def select_top_tradable(
    pages: DataFrame, pairs: DataFrame, k: int = TRACKED_ASSETS
) -> DataFrame:
    """Select each run's top ``k`` candidates among its tradable ``pairs``, ranked by ``place``.

    Assets that share a ticker each count toward ``k``, but only the highest ranked is returned.
    """
    row_number = (
        F.row_number().over(Window.partitionBy("run_at").orderBy("pos")).alias("place")
    )
    ranked = filter_tradable_assets(select_top_candidates(pages), pairs).select(
        "run_at",
        "pair_symbol",
        row_number,
        "coin_id",
        "name",
        "symbol",
        "rank",
        "image_url",
    )
    top_assets = ranked.filter(col("place") <= k)
    return keep_min_per_key(top_assets, ["run_at", "pair_symbol"], ["place"])


def _parse_entries() -> Column:
    return parse_json_objects(col("payload"), _ENTRY_FIELDS)
