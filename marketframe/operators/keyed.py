"""Skew-tolerant deduplication, filtering and joins by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

MAX_BROADCAST_ROWS = 1_000_000


def keep_max_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the maximum row by ``order_by``. Nulls sort lowest.

    The remaining columns break ties, so the result never depends on row order. Using an aggregate
    reduces rows map-side before the shuffle, however many share one key.
    """
    return _keep_one_per_key(F.max, rows, key, order_by)


def keep_min_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like ``keep_max_per_key``, but keep the minimum row."""
    return _keep_one_per_key(F.min, rows, key, order_by)


def symbol_bucket(num_buckets: int) -> Column:
    """Return the hash bucket of each row's ``symbol``, in ``[0, num_buckets)``."""
    return pmod(xxhash64("symbol"), lit(num_buckets)).cast("int")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough. Expects narrow, materialized input."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, which may be too large to broadcast.

    Spark's skew join optimization applies only if both sides come directly from a shuffle. An
    aggregate on the join key does not, so it is rebalanced first.
    """
    return rows.join(summary.hint("rebalance"), list(key), how)


def join_before_aggregate(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join ahead of an aggregation on the same or a finer key.

    Spark would otherwise reuse the join's partitioning for the aggregation, which disables skew
    join optimization. Packing the join key into a struct hides it from the optimizer.
    """
    packed = other.withColumn("packed_key", struct(*key)).drop(*key)
    return rows.join(packed, struct(*key) == col("packed_key"), how).drop("packed_key")


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return _null_safe_join(rows, other, key, "left_semi")


def with_key_not_in(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using null-safe equality."""
    return _null_safe_join(rows, other, key, "left_anti")


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    used_cols = [*key, *(expr for expr in order_by if isinstance(expr, str))]
    other_cols = [column for column in rows.columns if column not in used_cols]
    sort_exprs = [
        expr if isinstance(expr, str) else expr.alias(f"order_{position}")
        for position, expr in enumerate(order_by)
    ]
    deduped = rows.groupBy(*key).agg(
        agg_func(struct(*sort_exprs, *other_cols)).alias("winner")
    )
    return deduped.select(
        *(name if name in key else f"winner.{name}" for name in rows.columns)
    )


def _null_safe_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*(col(name).alias(f"other_{name}") for name in key))
    return rows.join(
        other_keys, [col(name).eqNullSafe(col(f"other_{name}")) for name in key], how
    )
