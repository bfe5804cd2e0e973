"""Helpers for running Python and NumPy code on Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

Source = TypeVar("Source")
Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, source: Source, build: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Return a getter that tasks call to lazily compute and cache ``build(source)``.

    ``source`` is broadcast, so it must be plain data of bounded size. The result is built once per
    Python worker and reused by every task that runs on that worker.
    """
    broadcast_var = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to each row of an Arrow batch.

    Numeric arrays are passed as NumPy arrays (empty if null). Return structs as tuples.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(iter_python_values, columns))), arrow_type)

    return make_batch_udf(apply_to_batch, spark_type)


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create a vectorized Arrow UDF that is evaluated once per call site.

    It is marked nondeterministic so Spark does not duplicate it in downstream filters on its result.
    """
    return arrow_udf(func, return_type).asNondeterministic()


def iter_python_values(column: pa.Array) -> Iterator:
    """Iterate lazily over a column's values to avoid copying a whole batch of text at once."""
    if not pa.types.is_list(column.type):
        return (value.as_py() for value in column)
    values = column.values.to_numpy(zero_copy_only=False)
    return (values[start:end] for start, end in pairwise(column.offsets.to_pylist()))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Driver only, since it requires a Spark session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column as a flat byte array and its row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and row offsets. Inverse of ``flatten_binary_column``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_bytes(column: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a binary column into row slices, each at most ``target_bytes`` plus its last row."""
    row_offsets = flatten_binary_column(column)[1][:-1]
    slice_starts = np.flatnonzero(np.diff(row_offsets // target_bytes, prepend=-1))
    return (
        slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(column)])
    )


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about 1 MiB of ``text``, regardless of Spark's batch size."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], 1 << 20)
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and zero-based positions per group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )
