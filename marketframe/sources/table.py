"""Keyed Parquet tables with atomic commits.

Plain Parquet has no upsert, and a failed in-place overwrite loses data. Each change is therefore
written to new folders, then committed by adding a small manifest of the table's current folders.
Each folder belongs to one partition: one time period of one hash bucket of symbols::

    raw_klines/data/<write_id>/bucket=5/period=2025-03-01/part-*.parquet
    raw_klines/versions/0000000007.json

A change reads only the affected partitions, and an upsert rewrites only the folders with replaced
rows. Files are immutable and never deleted, so a DataFrame stays valid, and can be recomputed,
after later commits. Concurrent writers are not supported.

By default a write shuffles rows by partition (``gather``), as every task would otherwise write a
file to every partition. Rows read directly from a table are already clustered and can skip this.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract

from marketframe.functions.times import day_of, period_of, period_start
from marketframe.operators.keyed import (
    symbol_bucket,
    null_safe_semi_join,
    with_key_not_in,
)
from marketframe.operators.sieve import split_possible_matches
from marketframe.session import override_conf
from marketframe.sources.filesystem import Folder, iter_input_file_sizes
from marketframe.sources.parquet import parquet_writer
from marketframe.sources.schemas import TableSpec, create_empty_df
from marketframe.sources.scratch import create_scratch_folder

# These override the partitioning of the tables that a session creates: the period ("day", "week"
# or "month"), and the number of buckets for bucketed tables.
PERIOD_SETTING = "spark.marketframe.period"
BUCKETS_SETTING = "spark.marketframe.buckets"

# Up to this input size, a shuffle is cheaper than the extra scans and files needed to avoid it.
SMALL_BYTES_SETTING = "spark.marketframe.smallBytes"
SMALL_BYTES = 8 * 2**20

# Incremental writes leave small files; a partition is compacted once it has this many folders.
MAX_FOLDERS_PER_CELL = 48

# An upsert rebalances the folders that it rewrites once they average this many files.
MAX_FILES_PER_FOLDER = 48

# Files are sorted by key, so timestamps compress well with Parquet v2 delta encoding.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Unless capped, parallel file listing launches one task per folder. One task per core is enough.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Without a rebalance, each task sorts its whole input split, which takes ten times its file size.
_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
_MAX_SPLIT_BYTES = 32 * 2**20

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# (bucket, period), where None is a wildcard.
_PartitionKey = tuple[int | None, str | None]

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _TableVersion:
    number: int
    period: str
    folders: list[str]
    buckets: int = 1


class Table:
    """A versioned table defined by ``spec`` under ``root``. A missing table reads as empty."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._folder = Folder(spark, self.path)

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist."""
        return self._current().number

    def ensure(self) -> None:
        """Create an empty table if it does not exist."""
        version = self._current()
        if version.number == 0:
            self._publish(version, [])

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self._current().folders)

    def read_existing(self) -> DataFrame:
        """Like ``read``, but raise if the table is missing, so a wrong path is not read as empty."""
        return self._scan(self._existing().folders)

    def read_days(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read days ``first`` through ``last`` of an existing table, pruning other partitions."""
        version = self._existing()
        start = period_start(first, version.period).isoformat()
        end = last.isoformat()
        folders = [
            folder
            for folder in version.folders
            if start <= _parse_partition_key(folder)[1] <= end
        ]
        return self._scan(folders).filter(
            day_of(self.spec.time_column).between(str(first), end)
        )

    def read_near(self, df: DataFrame, time_column: str | None = None) -> DataFrame:
        """Read the partitions that match the ``symbol`` and ``time_column`` values in ``df``.

        All periods match if ``time_column`` is omitted, and all buckets if ``df`` has no symbol.
        """
        version = self._current()
        if not version.folders:
            return self._scan([])
        return self._scan(
            _folders_in_partitions(
                version.folders, _get_affected_partitions(df, time_column, version)
            )
        )

    def replace(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        version = self._current()
        new_folders = self._write(df, version, gather)
        self._publish(version, new_folders)
        return self._scan(new_folders)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` without checking for duplicate keys and return the written rows."""
        version = self._current()
        new_folders = self._write(df, version)
        if new_folders:
            self._publish(
                version, self._compacted(version.folders + new_folders, version)
            )
        return self._scan(new_folders)

    def upsert(
        self, batch_df: DataFrame, gather: bool = True, refresh: Transform | None = None
    ) -> DataFrame:
        """Upsert ``batch_df`` (one row per key), replacing all stored rows with a matching key.

        A key must always have the same symbol and time, as only the batch's partitions are
        searched. The batch is computed once and returned as written. ``refresh`` is applied to the
        remaining rows of each rewritten folder, so a pending update needs no second rewrite.
        """
        version = self._current()
        new_folders = self._write(batch_df, version, gather)
        updates_df = self._scan(new_folders)
        if new_folders:
            stale_folders = self._holding(
                _folders_in_partitions(
                    version.folders, set(map(_parse_partition_key, new_folders))
                ),
                updates_df,
            )
            folders = [
                folder for folder in version.folders if folder not in stale_folders
            ] + new_folders
            if stale_folders:
                folders += self._rewrite_without(
                    sorted(stale_folders), updates_df, version, refresh
                )
            self._publish(version, self._compacted(folders, version))
        return updates_df

    def rewrite_near(
        self, df: DataFrame, time_column: str, transform: Transform
    ) -> None:
        """Rewrite the partitions that ``read_near`` would read, applying ``transform``."""
        version = self._current()
        if partitions := _get_affected_partitions(df, time_column, version):
            stored = self._scan(_folders_in_partitions(version.folders, partitions))
            new_folders = self._write(
                transform(stored), version, gather=not is_large(stored)
            )
            self._publish(
                version,
                _folders_outside_partitions(version.folders, partitions) + new_folders,
            )

    def current_folders(self) -> list[str]:
        """Return the Parquet folder paths of the current snapshot, for external readers."""
        return self._paths(self._current().folders)

    def location(self) -> str:
        """Return an absolute glob for ``current_folders``, or an empty folder if there are none."""
        folders = self._current().folders
        if not folders:
            return self._folder.subfolder("empty")
        patterns = []
        for write_id in sorted({folder.partition("/")[0] for folder in folders}):
            active_folders = [
                folder for folder in folders if folder.startswith(write_id)
            ]
            patterns += (
                [f"{write_id}/*/*"]
                if len(active_folders) == len(self._list(write_id))
                else active_folders
            )
        return f"{self._folder.subfolder('data')}/{{{','.join(patterns)}}}"

    def unused_paths(self) -> list[str]:
        """List paths left by old versions and uncommitted writes, for retention cleanup."""
        folders = self._paths(
            sorted(set(self._list("*")) - set(self._current().folders))
        )
        old_manifests = self._folder.names("versions/*.json")[:-1]
        return folders + [f"{self.path}/versions/{name}" for name in old_manifests]

    def _current(self) -> _TableVersion:
        latest_manifest = self._folder.last_name("versions/*.json")
        if latest_manifest:
            return _TableVersion(
                **json.loads(self._folder.read_text(f"versions/{latest_manifest}"))
            )
        get_conf, spec = self.spark.conf.get, self.spec
        num_buckets = (
            int(get_conf(BUCKETS_SETTING, str(spec.buckets))) if spec.buckets else 1
        )
        return _TableVersion(0, get_conf(PERIOD_SETTING, spec.period), [], num_buckets)

    def _existing(self) -> _TableVersion:
        version = self._current()
        if version.number == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def _publish(self, base_version: _TableVersion, folders: list[str]) -> None:
        """Commit a new version. Fails if another writer has committed since ``base_version``."""
        version = replace(base_version, number=base_version.number + 1, folders=folders)
        self._folder.create_text(
            f"versions/{version.number:010}.json", json.dumps(asdict(version))
        )

    def _write(
        self, df: DataFrame, version: _TableVersion, gather: bool = True
    ) -> list[str]:
        write_id = uuid4().hex
        partition_columns = ("bucket", "period")
        sorted_df = self._placed(df, version, gather).sortWithinPartitions(
            *partition_columns, *self.spec.key
        )
        writer = (
            parquet_writer(sorted_df)
            .options(**_PARQUET_OPTIONS)
            .partitionBy(*partition_columns)
        )
        with nullcontext() if gather else _use_small_splits(self.spark):
            writer.save(f"{self.path}/data/{write_id}")
        return self._list(write_id)

    def _placed(self, df: DataFrame, version: _TableVersion, gather: bool) -> DataFrame:
        """Add the partition columns, and rebalance on them if ``gather`` is set.

        Rebalancing yields one file for a small partition and splits a large one across tasks.
        """
        time_column = self.spec.time_column
        period = period_of(time_column, version.period) if time_column else lit("all")
        partition_columns = {"bucket": _bucket_column(version), "period": period}
        output_df = df.to(self.spec.schema).withColumns(partition_columns)
        return output_df.hint("rebalance", *partition_columns) if gather else output_df

    def _rewrite_without(
        self,
        folders: list[str],
        updates_df: DataFrame,
        version: _TableVersion,
        refresh: Transform | None,
    ) -> list[str]:
        """Rewrite ``folders`` without the rows whose key is in ``updates_df``.

        Large folders are prefiltered so that only candidate matches are shuffled.
        """
        stored, key = self._scan(folders), self.spec.key
        is_fragmented = len(stored.inputFiles()) >= MAX_FILES_PER_FOLDER * len(folders)
        if gather := is_fragmented or not self._is_worth_sifting(stored):
            remaining_df = with_key_not_in(stored, updates_df, key)
        else:
            unmatched_df, candidates_df = split_possible_matches(
                stored, updates_df, key, self.spec.time_column
            )
            false_positives_df = self._placed(
                with_key_not_in(candidates_df, updates_df, key), version, gather=True
            )
            remaining_df = unmatched_df.unionByName(
                false_positives_df.select(unmatched_df.columns)
            )
        return self._write(
            refresh(remaining_df) if refresh else remaining_df, version, gather
        )

    def _is_worth_sifting(self, stored: DataFrame) -> bool:
        return self.spec.time_column in self.spec.key and is_large(stored)

    def _holding(self, folders: list[str], df: DataFrame) -> set[str]:
        """Return the ``folders`` that contain any key in ``df``, reading only the key columns.

        A table with no time column is assumed to be small, so all folders are returned and the
        rewrite compacts them.
        """
        if not folders or not self.spec.time_column:
            return set(folders)
        folder = regexp_extract("_metadata.file_path", r".*/data/(.*)/", 1).alias(
            "folder"
        )
        keys_df = self._scan(folders).select(*self.spec.key, folder)
        if self._is_worth_sifting(keys_df):
            _, keys_df = split_possible_matches(
                keys_df, df, self.spec.key, self.spec.time_column
            )
        matched_df = (
            null_safe_semi_join(keys_df, df, self.spec.key).select("folder").distinct()
        )
        return {name for (name,) in matched_df.collect()}

    def _compacted(self, folders: list[str], version: _TableVersion) -> list[str]:
        folder_counts = Counter(map(_parse_partition_key, folders))
        if fragmented := {
            partition
            for partition, n in folder_counts.items()
            if n >= MAX_FOLDERS_PER_CELL
        }:
            fragmented_df = self._scan(_folders_in_partitions(folders, fragmented))
            return _folders_outside_partitions(folders, fragmented) + self._write(
                fragmented_df, version
            )
        return folders

    def _list(self, write_id: str) -> list[str]:
        return self._folder.names(f"data/{write_id}/bucket=*/period=*", depth=3)

    def _paths(self, folders: list[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.spec.ddl)
        with override_conf(
            self.spark,
            _LISTING_PARALLELISM_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            return self.spark.read.schema(self.spec.ddl).parquet(*self._paths(folders))


def create_scratch_table(spark: SparkSession, spec: TableSpec) -> Table:
    """Create an empty table in shared scratch storage."""
    return Table(spark, create_scratch_folder(spark, spec.name), spec)


def is_large(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are large enough to justify avoiding a shuffle."""
    threshold_bytes = int(
        df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(SMALL_BYTES))
    )
    return any(
        total > threshold_bytes for total in accumulate(iter_input_file_sizes(df))
    )


def _use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    conf = spark._jvm.SparkConf(False).set(_SPLIT_SIZE, spark.conf.get(_SPLIT_SIZE))
    split_bytes = min(conf.getSizeAsBytes(_SPLIT_SIZE), _MAX_SPLIT_BYTES)
    return override_conf(spark, _SPLIT_SIZE, split_bytes)


def _bucket_column(version: _TableVersion) -> Column:
    return symbol_bucket(version.buckets) if version.buckets > 1 else lit(0)


def _get_affected_partitions(
    df: DataFrame, time_column: str | None, version: _TableVersion
) -> set[_PartitionKey]:
    """Collect the distinct partition keys of ``df``: at most one per bucket and day of history."""
    bucket = period = lit(None)
    if "symbol" in df.columns:
        bucket = _bucket_column(version)
    if time_column:
        period = coalesce(
            period_of(time_column, version.period).cast("string"), lit(_NULL_PARTITION)
        )
    partitions_df = df.select(bucket.alias("bucket"), period.alias("period")).distinct()
    return set(map(tuple, partitions_df.collect()))


def _parse_partition_key(folder: str) -> _PartitionKey:
    bucket, period = re.search(r"(?:bucket=(\d+)/)?period=(.*)", folder).groups("0")
    return int(bucket), period


def _is_in_partitions(folder: str, partitions: Collection[_PartitionKey]) -> bool:
    bucket, period = _parse_partition_key(folder)
    return any((b, p) in partitions for b in (bucket, None) for p in (period, None))


def _folders_in_partitions(
    folders: list[str], partitions: Collection[_PartitionKey]
) -> list[str]:
    return [folder for folder in folders if _is_in_partitions(folder, partitions)]


def _folders_outside_partitions(
    folders: list[str], partitions: Collection[_PartitionKey]
) -> list[str]:
    return [folder for folder in folders if not _is_in_partitions(folder, partitions)]
