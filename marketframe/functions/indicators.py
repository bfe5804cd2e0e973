"""Technical indicators. ``window`` must be partitioned by pair and ordered by time."""

from math import isqrt

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    try_divide,
    when,
)

from marketframe.settings import MOVING_AVERAGE_ROWS, RSI_ROWS

OVERBOUGHT_RSI = 70
OVERSOLD_RSI = 30


def trailing_count(value: Column, window: WindowSpec, n_rows: int) -> Column:
    """Count the non-null values in the last ``n_rows`` rows, including the current row."""
    running_count = count(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return running_count - lag(running_count, n_rows, 0).over(window)


def trailing_sum(value: Column, window: WindowSpec, n_rows: int) -> Column:
    """Sum the last ``n_rows`` values, treating null as 0.

    Spark recomputes a sliding frame for every row. Combining block sums takes only about
    2 * sqrt(n_rows) steps per row, and avoids the precision loss of subtracting running
    totals.
    """
    value = coalesce(value, lit(0.0))
    block_size = isqrt(n_rows)
    covered_rows = n_rows - n_rows % block_size
    block_sum = F.sum(value).over(window.rowsBetween(1 - block_size, 0))
    terms = [
        lag(block_sum, offset, 0.0).over(window)
        for offset in range(0, covered_rows, block_size)
    ]
    terms += [
        lag(value, offset, 0.0).over(window) for offset in range(covered_rows, n_rows)
    ]
    return sum(terms[1:], terms[0])


def moving_average(
    value: Column, window: WindowSpec, n_rows: int = MOVING_AVERAGE_ROWS
) -> Column:
    """Average the non-null values in the last ``n_rows`` rows; null if there are none."""
    return try_divide(
        trailing_sum(value, window, n_rows), trailing_count(value, window, n_rows)
    )


def price_change(price: Column, window: WindowSpec) -> Column:
    """Return the price change from the previous row."""
    return price - lag(price).over(window)


def gain_loss(change: Column) -> tuple[Column, Column]:
    """Split a price change into non-negative gain and loss; both are 0 if the change is null."""
    return greatest(change, lit(0.0)), greatest(0.0 - change, lit(0.0))


def trailing_rsi(price: Column, window: WindowSpec, n_rows: int = RSI_ROWS) -> Column:
    """Compute the RSI from simple averages of gain and loss over the last ``n_rows`` rows.

    Only the ratio of the averages matters, so sums are used instead because they are cheaper.
    """
    frame = window.rowsBetween(1 - n_rows, 0)
    gain, loss = gain_loss(price_change(price, window))
    return rsi(F.sum(gain).over(frame), F.sum(loss).over(frame))


def rsi(gain: Column, loss: Column) -> Column:
    """Compute the relative strength index (0 to 100). Zero loss gives 100, even for flat prices."""
    return coalesce(100 - 100 / (1 + try_divide(gain, loss)), lit(100.0))


def rsi_zone(rsi_value: Column) -> Column:
    """Label RSI ``overbought``, ``oversold`` or ``neutral`` at six decimals to ignore float noise."""
    tolerance = 0.5e-6
    return (
        when(rsi_value >= OVERBOUGHT_RSI + tolerance, "overbought")
        .when(rsi_value < OVERSOLD_RSI - tolerance, "oversold")
        .otherwise("neutral")
    )


def range_volatility() -> Column:
    """Return a staged candle's high-low range as a fraction of its open; null if the open is 0."""
    return try_divide(col("high_price") - col("low_price"), col("open_price"))


def trend_signal(price: Column, average: Column, tolerance: float = 1e-12) -> Column:
    """Return ``Bullish`` if the price is above the average, otherwise ``Bearish``.

    A price within the relative ``tolerance`` of the average is treated as equal to it. Otherwise
    floating-point rounding error would determine the label of a pegged asset.
    """
    return when(price - average > tolerance * F.abs(average), "Bullish").otherwise(
        "Bearish"
    )
