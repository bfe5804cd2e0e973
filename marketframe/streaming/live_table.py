"""Base classes for live tables, providing the file stream source and checkpointing."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, timestamp_add
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions.times import add_hours, epoch_hour
from marketframe.models.staging import clean_assets, clean_fx_rates
from marketframe.operators.keyed import null_safe_semi_join, with_key_not_in
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import ASSETS, RATES, TableSpec
from marketframe.sources.scratch import cached
from marketframe.sources.table import Table

# Live tables change often, so they are partitioned by week or day, with this many buckets each.
LIVE_BUCKETS = 4

# By default Spark ignores a file that is a week older than the newest, such as one moved in late.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class LiveTable(ABC):
    """A table defined by ``spec`` under ``root``, streamed from files in the ``source`` schema."""

    source: ClassVar[TableSpec]
    spec: ClassVar[TableSpec]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = Table(spark, root, self.spec)
        self.tables = [self.table]

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the table. Must be idempotent: Spark retries failed batches."""

    def stored_versions(self, incoming_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``incoming_df``, which may be newer versions."""
        candidates_df = self.table.read_near(incoming_df, self.spec.time_column)
        return null_safe_semi_join(
            candidates_df, incoming_df.select(*self.spec.key).distinct(), self.spec.key
        )

    def start(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Stream from ``landing_dir``, resuming from the checkpoint stored with the table.

        With a trigger interval such as ``every="1 minute"`` the stream keeps running. Otherwise it
        processes the available files and stops. ``max_files`` limits the files per micro-batch.
        """
        reader = self.spark.readStream.schema(self.source.ddl).options(
            **_FILE_SOURCE_OPTIONS
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            reader.parquet(landing_dir)
            .writeStream.foreachBatch(lambda batch_df, _: self.absorb(batch_df))
            .option("checkpointLocation", f"{self.table.path}/progress")
            .trigger(**trigger)
            .start()
        )


class PricedTable(LiveTable):
    """A live table enriched with the asset names and FX rates in ``data_dir``.

    ``data_dir`` defaults to the table's own ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, data_dir: str | None = None):
        super().__init__(spark, root)
        self._data_dir = data_dir or root

    def lookups(self) -> tuple[DataFrame, DataFrame]:
        """Reload the staged FX rates and assets, picking up changes since the stream started."""
        rates_df, assets_df = (
            scan_source(self.spark, self._data_dir, spec) for spec in (RATES, ASSETS)
        )
        return clean_fx_rates(rates_df), clean_assets(assets_df)


class LiveTotals(LiveTable):
    """Aggregates of deduplicated events over one-hour windows.

    Each event is stored once in the ``seen`` table. A duplicate has its original's event time,
    however late it arrives, so a batch only reads its own partitions of that table. The affected
    windows are then recomputed from it, which also recovers from a failure between the two writes.
    The last key column of ``spec`` is the window start.
    """

    seen_spec: ClassVar[TableSpec]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.seen = Table(spark, self.table.path, self.seen_spec)
        self.tables.append(self.seen)

    @staticmethod
    @abstractmethod
    def events(batch_df: DataFrame) -> DataFrame:
        """Extract the deduplicated events to aggregate from a micro-batch."""

    @staticmethod
    @abstractmethod
    def totals(events_df: DataFrame) -> DataFrame:
        """Aggregate ``events_df`` by window into rows that match ``spec``."""

    def absorb(self, batch_df: DataFrame) -> None:
        with cached(self.events(batch_df)) as events_df:
            seen_df = self.seen.read_near(events_df, self.seen_spec.time_column)
            self.seen.append(with_key_not_in(events_df, seen_df, self.seen_spec.key))
            affected_windows_df = self.totals(events_df).select(*self.spec.key)
            recomputed_df = self.totals(self._events_around(affected_windows_df))
            self.table.upsert(
                null_safe_semi_join(recomputed_df, affected_windows_df, self.spec.key)
            )

    def _events_around(self, windows_df: DataFrame) -> DataFrame:
        """Read the stored events for the clock hours that overlap the given windows."""
        *series_columns, start_column = self.spec.key
        time_column = self.seen_spec.time_column
        inclusive_end = timestamp_add(
            "MICROSECOND", lit(-1), add_hours(start_column, 1)
        )
        bounds_df = windows_df.select(
            *series_columns,
            explode(array(start_column, inclusive_end)).alias(time_column),
        )
        candidates_df, hours_df = (
            df.withColumn("hour", epoch_hour(time_column))
            for df in (self.seen.read_near(bounds_df, time_column), bounds_df)
        )
        return null_safe_semi_join(candidates_df, hours_df, [*series_columns, "hour"])
