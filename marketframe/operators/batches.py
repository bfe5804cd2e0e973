"""Group-aligned Arrow batches for processing many small groups at once."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def map_groups(
    df: DataFrame,
    sort_cols: list[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches sorted by ``sort_cols``, never splitting a group across batches.

    The first sort column is the grouping key. It must not be null, and group sizes must be bounded.
    Unlike ``applyInArrow``, this incurs the JVM-to-Python overhead per batch rather than per group.
    """
    key = sort_cols[0]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group: list[pa.RecordBatch] = []
        for batch in batches:
            combined = pa.concat_batches([*pending_group, batch])
            last_group_start = pc.index(combined[key], combined[key][-1]).as_py()
            if last_group_start:
                yield from func(combined.slice(0, last_group_start))
            pending_group = [combined.slice(last_group_start)]
        for batch in pending_group:
            yield from func(batch)

    return (
        df.repartition(key)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(process_partition, schema)
    )
