"""Hourly return calculations shared by several analyses."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lead, log, when

from marketframe.functions.times import add_hours


def pair_history_window() -> WindowSpec:
    """Return a time-ordered window over each pair's valid candles (at most one row per hour)."""
    return Window.partitionBy("symbol").orderBy("price_timestamp")


def lag_one_hour(column: Column | str, window: WindowSpec) -> Column:
    """Return the value exactly one hour earlier, or null if that hour is missing."""
    return _adjacent_hour_value(column, window, -1)


def lead_one_hour(column: Column | str, window: WindowSpec) -> Column:
    """Return the value exactly one hour later, or null if that hour is missing."""
    return _adjacent_hour_value(column, window, 1)


def gross_return() -> Column:
    """Divide a valid candle's close by the previous hour's close; null if that hour is missing."""
    return col("price_usd") / lag_one_hour("price_usd", pair_history_window())


def log_return() -> Column:
    """Return the natural logarithm of ``gross_return``."""
    return log(gross_return())


def compute_hourly_returns(candles: DataFrame) -> DataFrame:
    """Compute ``growth`` and ``log_return`` for candles whose previous hour is present."""
    return (
        candles.select("symbol", "price_timestamp", gross_return().alias("growth"))
        .filter(col("growth").isNotNull())
        .withColumn("log_return", log("growth"))
    )


def _adjacent_hour_value(column: Column | str, window: WindowSpec, step: int) -> Column:
    is_adjacent = lead("price_timestamp", step).over(window) == add_hours(
        "price_timestamp", step
    )
    return when(is_adjacent, lead(column, step).over(window))
