"""Point-in-time (as-of) joins and type 2 slowly changing dimension (SCD2) history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    join_keys: Sequence[str],
    time_column: str,
    valid_from_column: str,
) -> DataFrame:
    """Join each row to its key's latest ``history`` row with ``valid_from_column <= time_column``.

    Unmatched rows get nulls in the added columns. Both inputs are unioned and sorted per key, so the
    cost scales with the sum of their sizes rather than the product, as it would in a range join.
    """
    history_columns = [name for name in history.columns if name not in join_keys]
    lookups = df.withColumns({"at": col(time_column), "is_lookup": lit(True)})
    history_struct = struct(*history_columns).alias("fact")
    versions = history.select(
        *join_keys,
        col(valid_from_column).alias("at"),
        lit(False).alias("is_lookup"),
        history_struct,
    )
    key_window = Window.partitionBy(*join_keys).orderBy("at", "is_lookup")
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        lookups.unionByName(versions, allowMissingColumns=True)
        .withColumn("fact", last("fact", ignorenulls=True).over(running_window))
        .filter("is_lookup")
        .select(*df.columns, "fact.*")
    )


def build_scd2_history(
    observations: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive observations with equal ``tracked_columns`` into SCD2 versions.

    Expects one observation per key and timestamp. A version is valid from its first observation until
    the next version starts (null if it is current). ``n_observations`` counts the rows it covers.
    """
    key_window = Window.partitionBy(key).orderBy(time_column)
    state = struct(*tracked_columns)
    version_starts = observations.withColumns(
        {
            "position": row_number().over(key_window),
            "total": count("*").over(Window.partitionBy(key)),
            "is_change": ~state.eqNullSafe(lag(state).over(key_window)),
        }
    ).filter("is_change")
    next_position = coalesce(lead("position").over(key_window), col("total") + 1)
    return version_starts.select(
        key,
        col(time_column).alias("valid_from"),
        lead(time_column).over(key_window).alias("valid_to"),
        *tracked_columns,
        (next_position - col("position")).alias("n_observations"),
    )
