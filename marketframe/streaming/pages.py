"""Live tables built from raw feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from marketframe.feeds.candles import (
    aggregate_feed_health,
    keep_latest_versions,
    validate_pages,
    parse_candles,
)
from marketframe.feeds.listing import parse_listed_assets
from marketframe.sources.schemas import CANDLE_PAGES, CANDLES, LISTING_PAGES, TableSpec
from marketframe.sources.scratch import cached
from marketframe.streaming.live_table import LIVE_BUCKETS, LiveTable, LiveTotals


class LiveCandles(LiveTable):
    """The latest fetched version of every candle. No cursor is applied, so revisions are ingested.

    Each row stores its page's fetch order, so a late-arriving page cannot overwrite newer data.
    """

    source = CANDLE_PAGES
    spec = TableSpec(
        "live_candles",
        f"{CANDLES.ddl}, fetched_at timestamp_ntz, reply_id bigint",
        key=CANDLES.key,
        time_column="open_time",
        period="week",
        buckets=LIVE_BUCKETS,
    )

    def absorb(self, batch_df: DataFrame) -> None:
        with cached(parse_candles(batch_df)) as incoming_df:
            versions_df = incoming_df.unionByName(
                self.stored_versions(incoming_df), allowMissingColumns=True
            )
            self.table.upsert(keep_latest_versions(versions_df))


class LiveAssets(LiveTable):
    """The latest name, ticker and rank of every listed asset, and when it was first seen."""

    source = LISTING_PAGES
    spec = TableSpec(
        "live_assets",
        "coin_id string, name string, symbol string, pair_symbol string, rank int, "
        "image_url string, first_seen_at timestamp_ntz, updated_at timestamp_ntz, "
        "reply_id bigint, pos int",
        key=("coin_id",),
    )

    def absorb(self, batch_df: DataFrame) -> None:
        timestamp_columns = dict.fromkeys(
            ["first_seen_at", "updated_at"], col("fetched_at")
        )
        incoming_df = (
            parse_listed_assets(batch_df)
            .dropna(subset="coin_id")
            .withColumns(timestamp_columns)
        )
        order_columns = ["updated_at", "reply_id", (-col("pos")).alias("earliness")]
        value_columns = ["pos", "name", "symbol", "pair_symbol", "rank", "image_url"]
        self.table.replace(
            incoming_df.select(*self.spec.columns)
            .unionByName(self.table.read())
            .groupBy("coin_id")
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                F.max(struct(*order_columns, *value_columns)).alias("latest"),
            )
            .select("coin_id", "first_seen_at", "latest.*")
        )


class LiveFeedHealth(LiveTotals):
    """Hourly counts of candle feed responses and their outcomes."""

    source = CANDLE_PAGES
    spec = TableSpec(
        "live_feed_health",
        "hour_start timestamp_ntz, n_replies bigint, n_http_errors bigint, n_bad_pages bigint, "
        "n_empty_pages bigint, n_candles bigint",
        key=("hour_start",),
    )
    seen_spec = TableSpec(
        "seen_replies",
        "fetched_at timestamp_ntz, reply_id bigint, defect string, length int",
        key=("reply_id",),
        time_column="fetched_at",
        period="day",
    )
    events = staticmethod(validate_pages)
    totals = staticmethod(aggregate_feed_health)
