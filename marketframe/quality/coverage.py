"""Daily market coverage of the candle table, estimated with mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketframe.functions.times import day_of

# 2**14 registers per sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14
_WEEK_DAYS = 7


def daily_coverage_estimates(stored_candles: DataFrame) -> DataFrame:
    """Return daily row counts with approximate distinct pairs, candles and trailing 7-day pairs.

    Each task shuffles two small sketches per day instead of its keys. The 7-day estimate merges
    the daily sketches, avoiding a second scan.
    """
    daily_sketches = (
        stored_candles.dropna(subset=["symbol", "open_time"])
        .groupBy(day_of("open_time").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64("symbol", "open_time"), _SKETCH_BITS).alias(
                "candles"
            ),
        )
    )
    windowed_sketches = daily_sketches.withColumn(
        "price_date", explode(sequence("day", date_add("day", _WEEK_DAYS - 1)))
    )
    daily_metrics = struct(
        "n_rows",
        _estimate_distinct_count("symbols").alias("symbols_estimate"),
        _estimate_distinct_count("candles").alias("candles_estimate"),
    )
    return (
        windowed_sketches.groupBy("price_date")
        .agg(
            F.max(when(col("day") == col("price_date"), daily_metrics)).alias("own"),
            _estimate_distinct_count(hll_union_agg("symbols")).alias(
                "symbols_7d_estimate"
            ),
        )
        .filter(col("own").isNotNull())
        .select("price_date", "own.*", "symbols_7d_estimate")
    )


def _estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the distinct count. The self-union makes the estimate independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
