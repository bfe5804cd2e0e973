"""Asset and pair history across loader runs, and point-in-time price analytics based on it.

The stored asset table keeps only the latest rank, so using it for historical analysis would
introduce look-ahead bias.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lead,
    max_by,
    product,
    row_number,
    struct,
)

from marketframe.analytics.returns import compute_hourly_returns
from marketframe.feeds.listing import keep_latest_entries
from marketframe.models.marts import top_rank_flag
from marketframe.operators.as_of import as_of_join, build_scd2_history
from marketframe.operators.keyed import broadcast_if_small
from marketframe.sources.schemas import TableSpec
from marketframe.sources.scratch import materialize

INDEX_BASE = 100

ASSET_HISTORY = TableSpec(
    "asset_history",
    "coin_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, name string, symbol string, "
    "rank int, is_current boolean",
    key=("coin_id", "valid_from"),
)


def build_asset_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listed asset's name, ticker and rank.

    Retried and repeated entries are deduplicated to one per asset and run before windowing.
    """
    entries = listings.dropna(subset="coin_id").drop("page", "pair_symbol", "image_url")
    deduped = keep_latest_entries(entries, ["coin_id", "run_at"])
    history = build_scd2_history(
        deduped, "coin_id", "run_at", ["name", "symbol", "rank"]
    )
    return history.withColumn("is_current", isnull("valid_to")).select(
        *ASSET_HISTORY.columns
    )


def build_pair_status_history(statuses: DataFrame) -> DataFrame:
    """Return one row per pair and sequence of consecutive runs with the same tradable status."""
    history = build_scd2_history(statuses, "symbol", "run_at", ["is_tradable"])
    return history.withColumnRenamed("n_observations", "n_runs")


def join_point_in_time_ranks(candles: DataFrame, listings: DataFrame) -> DataFrame:
    """As-of join each candle to its pair's best rank in the latest run that ranked the pair."""
    ranks = (
        listings.dropna(subset="rank")
        .groupBy(col("pair_symbol").alias("symbol"), col("run_at").alias("rank_run_at"))
        .agg(F.min("rank").alias("market_cap_rank"))
    )
    closes = candles.select("symbol", "price_timestamp", "price_usd")
    ranked = as_of_join(closes, ranks, ["symbol"], "price_timestamp", "rank_run_at")
    return ranked.withColumn("is_top_5", top_rank_flag(col("market_cap_rank")))


def top_ten_tenures(top_assets: DataFrame) -> DataFrame:
    """Return each pair's continuous top-asset tenures, each ending at the first run without it.

    Runs with no top assets neither count towards a tenure nor end it. The window that numbers the
    runs is unpartitioned, but processes only one row per run.
    """
    run_window = Window.orderBy("run_at")
    members = (
        top_assets.groupBy("run_at")
        .agg(collect_list(struct("pair_symbol", "place")).alias("members"))
        .withColumn("run_no", row_number().over(run_window))
        .withColumn("next_run", lead("run_at").over(run_window))
        .select("run_at", "run_no", "next_run", inline("members"))
    )
    appearance_no = row_number().over(
        Window.partitionBy("pair_symbol").orderBy("run_at")
    )
    return (
        members.withColumn("runs_missed", col("run_no") - appearance_no)
        .groupBy("pair_symbol", "runs_missed")
        .agg(
            F.min("run_at").alias("entered_at"),
            max_by("next_run", "run_at").alias("left_at"),
            count("*").alias("n_runs"),
            F.min("place").alias("best_place"),
        )
        .drop("runs_missed")
    )


def top_ten_index(candles: DataFrame, top_assets: DataFrame) -> DataFrame:
    """Compute an equal-weight hourly index of the top assets in the latest run as of each hour.

    The scan is filtered to pairs that were ever among the top assets, at most ten per run.
    The window that compounds the returns is unpartitioned, but processes only one row per hour.
    """
    tenures = top_ten_tenures(top_assets).withColumnRenamed("pair_symbol", "symbol")
    materialized_tenures = materialize(tenures, "tenures")
    symbols = [
        symbol
        for (symbol,) in materialized_tenures.select("symbol").distinct().collect()
    ]
    ts = col("price_timestamp")
    index_returns = (
        compute_hourly_returns(candles.filter(col("symbol").isin(symbols)))
        .join(broadcast_if_small(materialized_tenures), "symbol")
        .filter((ts >= col("entered_at")) & (isnull("left_at") | (ts < col("left_at"))))
        .groupBy(ts)
        .agg(
            count("*").alias("n_members"), avg(col("growth") - 1).alias("index_return")
        )
    )
    cumulative_growth = product(1 + col("index_return")).over(Window.orderBy(ts))
    return index_returns.withColumn("index_level", INDEX_BASE * cumulative_growth)
