"""Monitoring for upstream data issues: untracked symbols, frozen prices and late-arriving trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, trim, window

from marketframe.functions.parsing import upper_case
from marketframe.functions.times import epoch_hour, epoch_seconds

MIN_FROZEN_HOURS = 6

# The fraction of trades received within each threshold is reported as a separate column.
_LATENCY_THRESHOLDS_SECONDS = {
    "within_minute": 60,
    "within_hour": 3_600,
    "within_day": 86_400,
}


def find_untracked_symbols(stored_candles: DataFrame, coins: DataFrame) -> DataFrame:
    """Find stored symbols with no tracked asset. Their candles have no coin name in the marts.

    ``misspelling_of`` is the tracked pair that matches after trimming and uppercasing, if any.
    """
    tracked_symbols = coins.select(col("symbol").alias("misspelling_of"))
    return (
        stored_candles.dropna(subset="symbol")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_rows"),
            F.min("open_time").alias("first_open_time"),
            F.max("open_time").alias("last_open_time"),
        )
        .join(coins, "symbol", "left_anti")
        .join(
            tracked_symbols, upper_case(trim("symbol")) == col("misspelling_of"), "left"
        )
    )


def find_frozen_prices(
    candles: DataFrame, min_hours: int = MIN_FROZEN_HOURS
) -> DataFrame:
    """Find consecutive hours at a constant price, which indicate a trading halt or a stale feed.

    These periods produce an RSI of 100 in the signals. Uses gaps and islands: for a pair's flat
    valid candles at the same price, hour minus row number is constant across consecutive hours.
    """
    price_window = Window.partitionBy("symbol", "price_usd").orderBy("price_timestamp")
    return (
        candles.filter(col("high_price") == col("low_price"))
        .withColumn(
            "stretch", epoch_hour("price_timestamp") - row_number().over(price_window)
        )
        .groupBy("symbol", "price_usd", "stretch")
        .agg(
            F.min("price_timestamp").alias("start_time"),
            F.max("price_timestamp").alias("end_time"),
            count("*").alias("n_hours"),
            F.sum("volume_crypto").alias("volume_crypto"),
        )
        .filter(col("n_hours") >= min_hours)
        .drop("stretch")
    )


def trade_delays(trades: DataFrame) -> DataFrame:
    """Summarize arrival latency per trading hour. Candles can change until all trades arrive."""
    delay = col("delay")
    delay_seconds = (epoch_seconds("received_at") - epoch_seconds("trade_time")).cast(
        "double"
    )
    hour_start = window("trade_time", "1 hour")["start"]
    arrival_fractions = (
        (count_if(delay <= threshold) / count("*")).alias(name)
        for name, threshold in _LATENCY_THRESHOLDS_SECONDS.items()
    )
    return (
        trades.select(
            "trade_id", hour_start.alias("hour_start"), delay_seconds.alias("delay")
        )
        .distinct()
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_trades"),
            *arrival_fractions,
            F.max(delay).alias("max_delay_seconds"),
        )
    )
