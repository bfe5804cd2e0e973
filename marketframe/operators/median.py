"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, try_divide, when

from marketframe.operators.keyed import broadcast_if_small
from marketframe.sources.scratch import materialize

HISTOGRAM_BINS = 20_000


def exact_median(
    df: DataFrame, key: Sequence[str], value_col: str, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return the ``median`` (mean of the middle two values) per key, ignoring null keys and values.

    Spark's built-in median collects a group's distinct values in one task. This instead tracks only
    a range known to contain each group's median. Each pass builds a histogram of that range with at
    most ``num_bins`` bins and narrows it to the median bin, so a billion values take about three
    passes and a small group takes one. ``df`` is scanned on every pass and should be cheap to read.
    """
    key = list(key)
    values = df.select(*key, col(value_col).alias("value")).dropna()
    ranges = values.groupBy(*key).agg(
        count("*").alias("n"),
        lit(0).alias("below"),
        count("*").alias("inside"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    is_unresolved = (col("inside") > 0) & (col("low") < col("high"))
    is_last_pass = False
    while not is_last_pass:
        ranges = materialize(ranges, "median-ranges")
        is_last_pass = ranges.filter(
            is_unresolved & (col("inside") > num_bins)
        ).isEmpty()
        narrowed = _narrow_ranges(
            values, broadcast_if_small(ranges.filter(is_unresolved)), key, num_bins
        )
        ranges = ranges.filter(~is_unresolved).unionByName(narrowed)
    return ranges.select(*key, ((col("low") + col("high")) / 2).alias("median"))


def _narrow_ranges(
    values: DataFrame, ranges: DataFrame, key: list[str], num_bins: int
) -> DataFrame:
    """Narrow each range to the histogram bin that contains the median.

    ``inside`` counts the values from ``low`` to ``high``, and ``below`` counts those under ``low``.
    If the middle two values fall into different bins, they are the maximum of the lower bin and the
    minimum of the upper. The range is then resolved: those two are its bounds, and ``inside`` is 0.
    """
    value = col("value")
    histogram = (
        values.join(ranges, key)
        .filter(value.between(col("low"), col("high")))
        .groupBy(*key, "n", "below", _bin_index(value, num_bins).alias("bin"))
        .agg(
            count("*").alias("count"),
            F.min(value).alias("first"),
            F.max(value).alias("last"),
        )
    )
    running_count = col("below") + F.sum("count").over(
        Window.partitionBy(*key).orderBy("bin")
    )
    median_rank = col("n") / 2
    median_bins = (
        histogram.withColumn("through", running_count)
        .withColumn("below", col("through") - col("count"))
        .filter((col("below") <= median_rank) & (col("through") >= median_rank))
    )
    is_single_bin = count("*") == 1
    return median_bins.groupBy(*key, "n").agg(
        F.min("below").alias("below"),
        when(is_single_bin, F.sum("count")).otherwise(0).alias("inside"),
        when(is_single_bin, F.min("first")).otherwise(F.min("last")).alias("low"),
        when(is_single_bin, F.max("last")).otherwise(F.max("first")).alias("high"),
    )


def _bin_index(value: Column, num_bins: int) -> Column:
    """Assign equal-width bins from low to high, or one bin per value once few enough remain.

    Each bound gets its own bin, so that every pass narrows even an infinite range.
    """
    low, high = col("low"), col("high")
    return (
        when(col("inside") <= num_bins, value)
        .when(value == low, -1)
        .when(value == high, num_bins + 1)
        .otherwise(
            floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * num_bins)
        )
    )
