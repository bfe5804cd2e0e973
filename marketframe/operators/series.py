"""Skew-tolerant row-frame windows over each pair's time series."""

from collections.abc import Callable
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_last,
    col,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    struct,
)

from marketframe.functions.times import epoch_hour
from marketframe.operators.keyed import (
    broadcast_if_small,
    symbol_bucket,
    null_safe_semi_join,
    with_key_not_in,
)
from marketframe.sources.scratch import materialize

CHUNK_ROWS = 250_000
SHARD_ROWS = 500_000


class SeriesWindows:
    """Applies window functions to series with one row per ``symbol`` and ``price_timestamp``.

    A window processes a whole series in one task. That is fine for hourly data, but stored
    timestamps are not guaranteed to be hour-aligned, so a pair's row count is unbounded. Pairs with
    more than about ``chunk_rows`` rows are therefore split into chunks of that size, each padded
    with copies of the neighbouring rows its window frames need. Every other pair is one chunk.

    ``sized_by`` must contain every key of the DataFrames passed to ``apply``, and may contain
    duplicates. The stored table is the cheap choice: estimating its series lengths scans two
    columns and shuffles only HyperLogLog sketches.

    If ``buckets`` is set, each task gets about ``SHARD_ROWS`` rows, all from one symbol hash bucket.
    The result can then be written to a table with the same bucketing without another shuffle.
    """

    def __init__(
        self,
        sized_by: DataFrame,
        chunk_rows: int = CHUNK_ROWS,
        buckets: int | None = None,
    ):
        self._sized_by = sized_by
        self._chunk_rows = chunk_rows
        self._buckets = buckets

    @property
    def keeps_buckets(self) -> bool:
        """Whether each task gets rows from a single bucket. False if any pair is chunked."""
        return bool(self._buckets) and self._long_pairs is None

    def apply(
        self,
        df: DataFrame,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Return ``func(df, window)`` for a per-symbol window ordered by time, nulls last.

        ``func`` adds columns that read at most ``before`` preceding and ``after`` following rows.
        It may also read ``row_no``, the row's 1-based position in its full series.
        """
        if self.keeps_buckets:
            num_shards = self._buckets * ceil(
                (self._extent.total or 1) / (self._buckets * SHARD_ROWS)
            )
            sharded = df.withColumn("shard", symbol_bucket(num_shards)).repartitionById(
                num_shards, "shard"
            )
            result = func(
                _with_row_number(sharded, "shard"),
                _time_ordered_window("symbol", "shard"),
            )
            return result.drop("row_no", "shard")

        if self._long_pairs is None:
            symbol_window = _time_ordered_window("symbol")
            return func(_with_row_number(df), symbol_window).drop("row_no")

        short_series = _with_row_number(
            with_key_not_in(df, self._long_pairs, ["symbol"])
        )
        long_series = materialize(
            null_safe_semi_join(df, self._long_pairs, ["symbol"]), "long-series"
        )
        chunks = short_series.withColumns(
            {"home": lit(0), "chunk": lit(0)}
        ).unionByName(
            self._into_chunks(_with_row_number_by_minute(long_series), before, after)
        )
        result = func(chunks, _time_ordered_window("symbol", "chunk"))
        return result.filter(col("chunk") == col("home")).drop(
            "row_no", "home", "chunk"
        )

    @cached_property
    def _long_pairs(self) -> DataFrame | None:
        """The pairs to chunk, if any. An estimate suffices, as chunking never changes results."""
        if (self._extent.longest or 0) <= self._chunk_rows:
            return None
        long_pairs = (
            self._sizes().filter(col("times") > self._chunk_rows).select("symbol")
        )
        return broadcast_if_small(materialize(long_pairs, "long-pairs"))

    @cached_property
    def _extent(self) -> Row:
        total = F.sum("times").alias("total")
        longest = F.max("times").alias("longest")
        return self._sizes().agg(total, longest).first()

    def _sizes(self) -> DataFrame:
        return self._sized_by.groupBy("symbol").agg(
            approx_count_distinct("price_timestamp", rsd=0.15).alias("times")
        )

    def _into_chunks(
        self, numbered_df: DataFrame, before: int, after: int
    ) -> DataFrame:
        """Assign each row to its ``home`` chunk and replicate it to other chunks that read it."""
        first_chunk, home_chunk, last_chunk = (
            floor((col("row_no") + offset) / self._chunk_rows)
            for offset in (-after, 0, before)
        )
        return numbered_df.select(
            "*",
            home_chunk.alias("home"),
            explode(sequence(first_chunk, last_chunk)).alias("chunk"),
        )


def _time_ordered_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        asc_nulls_last("price_timestamp")
    )


def _with_row_number(df: DataFrame, *extra_partition_cols: str) -> DataFrame:
    row_no = row_number().over(_time_ordered_window("symbol", *extra_partition_cols))
    return df.withColumn("row_no", row_no.cast("bigint"))


def _with_row_number_by_minute(df: DataFrame) -> DataFrame:
    """Number the rows within each minute, then offset by the row count of all earlier minutes."""
    minute = epoch_hour("price_timestamp") * 60 + F.minute("price_timestamp")
    keyed_df = df.withColumn("cell", struct("symbol", minute.alias("minute")))
    minute_window = Window.partitionBy("cell.symbol").orderBy(
        asc_nulls_last("cell.minute")
    )
    offsets = (
        keyed_df.groupBy("cell")
        .count()
        .select(
            "cell", (F.sum("count").over(minute_window) - col("count")).alias("earlier")
        )
    )
    row_no = col("earlier") + row_number().over(_time_ordered_window("cell"))
    return keyed_df.join(offsets, "cell").select(*df.columns, row_no.alias("row_no"))
