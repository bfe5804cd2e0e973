"""Daily and monthly aggregations of the hourly candles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    isnull,
    max_by,
    min_by,
    row_number,
    when,
)

from marketframe.functions.times import day_of, period_of
from marketframe.models.staging import attach_assets, attach_fx, convert_to_ngn

TOP_MOVERS = 10


def aggregate_daily_usd_candles(candles: DataFrame) -> DataFrame:
    """Aggregate to one candle per pair and calendar day; ``n_hours`` indicates completeness."""
    return candles.groupBy("symbol", day_of("price_timestamp").alias("price_date")).agg(
        min_by("open_price", "price_timestamp").alias("open_usd"),
        F.max("high_price").alias("high_usd"),
        F.min("low_price").alias("low_usd"),
        max_by("price_usd", "price_timestamp").alias("close_usd"),
        F.sum("volume_crypto").alias("volume_crypto"),
        count("*").alias("n_hours"),
    )


def daily_candles(candles: DataFrame, fx: DataFrame) -> DataFrame:
    """Aggregate to daily candles and add the close in NGN."""
    with_fx = attach_fx(aggregate_daily_usd_candles(candles), fx, "price_date")
    return with_fx.withColumn("close_ngn", convert_to_ngn("close_usd")).drop(
        "usd_ngn_rate"
    )


def rank_daily_top_movers(
    candles: DataFrame, coins: DataFrame, n: int = TOP_MOVERS
) -> DataFrame:
    """Rank each day's top ``n`` gainers and losers. Tasks shuffle only their local top ``n``."""
    day_return = col("day_return")
    window = Window.partitionBy("price_date", "side").orderBy(
        F.abs(day_return).desc(), "symbol"
    )
    movers = (
        aggregate_daily_usd_candles(candles)
        .withColumn("day_return", col("close_usd") / col("open_usd") - 1)
        .filter(day_return != 0)
        .withColumn("side", when(day_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= n)
    )
    return attach_assets(movers, coins).select(
        "price_date", "side", "place", "symbol", "coin_name", "day_return"
    )


def turnover_rollup(candles: DataFrame, fx: DataFrame) -> DataFrame:
    """Aggregate turnover by pair and month, by pair, by month and overall; null keys mark totals.

    The cube runs on the monthly sums to avoid replicating the candles for each grouping set.
    A row of zeros is unioned in so that empty input still produces a grand total.
    """
    monthly = (
        attach_fx(candles, fx)
        .withColumn("turnover", col("price_usd") * col("volume_crypto"))
        .groupBy("symbol", period_of("price_timestamp", "month").alias("month_start"))
        .agg(
            count("*").alias("n_candles"),
            F.sum("turnover").alias("turnover_usd"),
            F.sum(convert_to_ngn("turnover")).alias("turnover_ngn"),
            count_if(isnull("usd_ngn_rate")).alias("n_unconverted"),
        )
    )
    dimensions = monthly.columns[:2]
    measures = monthly.columns[2:]
    zero_row = candles.sparkSession.sql("SELECT 0 AS n_candles, 0 AS n_unconverted")
    is_grand_total = grouping_id() == 0b11
    return (
        monthly.unionByName(zero_row, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter((col("n_candles") > 0) | is_grand_total)
    )
