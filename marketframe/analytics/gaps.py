"""Detect and fill gaps in the hourly history, which the cursor-based load never refetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from marketframe.analytics.returns import pair_history_window
from marketframe.functions.times import add_hours, epoch_hour
from marketframe.quality.validation import PRICE_COLUMNS
from marketframe.settings import CANDLES_PER_RUN

_MILLIS_PER_HOUR = 3_600_000


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Return one row per gap within a series, with the closes before and after it."""
    next_close = lead("price_usd").over(pair_history_window())
    return (
        _with_hours_missing_after(candles.withColumn("price_after", next_close))
        .filter(col("missing_hours") > 0)
        .select(
            "symbol",
            add_hours("price_timestamp", 1).alias("gap_start"),
            add_hours("price_timestamp", col("missing_hours")).alias("gap_end"),
            "missing_hours",
            col("price_usd").alias("price_before"),
            "price_after",
        )
    )


def fill_candle_gaps(candles: DataFrame, longest: int | None = None) -> DataFrame:
    """Forward-fill missing hours with flat, zero-volume candles at the previous close.

    If ``longest`` is set, at most that many hours of each gap are filled.
    """
    hours_to_fill = least("missing_hours", lit(longest))
    is_filled = col("hours_later") > 0
    fill_values = {
        **dict.fromkeys(PRICE_COLUMNS, col("price_usd")),
        "volume_crypto": 0.0,
    }
    return (
        _with_hours_missing_after(candles)
        .withColumn("hours_later", explode(sequence(lit(0), hours_to_fill)))
        .select(
            "symbol",
            add_hours("price_timestamp", col("hours_later")).alias("price_timestamp"),
            *(
                when(is_filled, v).otherwise(col(c)).alias(c)
                for c, v in fill_values.items()
            ),
            is_filled.alias("is_filled"),
        )
    )


def build_refetch_requests(
    gaps: DataFrame, page_size: int = CANDLES_PER_RUN
) -> DataFrame:
    """Build feed requests (start in epoch milliseconds, candle count) that cover all ``gaps``.

    Time is bucketed into ``page_size``-hour blocks; a pair's gaps in a block share one request.
    """
    first_hour = epoch_hour("gap_start")
    last_hour = epoch_hour("gap_end")
    blocks = sequence(floor(first_hour / page_size), floor(last_hour / page_size))
    start = greatest(first_hour, col("block") * page_size)
    end = least(last_hour + 1, (col("block") + 1) * page_size)
    return (
        gaps.withColumn("block", explode(blocks))
        .groupBy("symbol", "block")
        .agg(
            (F.min(start) * _MILLIS_PER_HOUR).alias("start_ts"),
            (F.max(end) - F.min(start)).alias("n_candles"),
            F.sum(end - start).alias("missing_hours"),
        )
        .drop("block")
    )


def _with_hours_missing_after(candles: DataFrame) -> DataFrame:
    hour = epoch_hour("price_timestamp")
    missing_hours = lead(hour).over(pair_history_window()) - hour - 1
    return candles.withColumn("missing_hours", coalesce(missing_hours, lit(0)))
