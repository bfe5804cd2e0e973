"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import override_conf
from marketframe.sources.filesystem import Folder
from marketframe.sources.parquet import parquet_writer

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketframe-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    return Folder(spark, get_scratch_root(spark)).temporary_subfolder(label)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back.

    This truncates the lineage and gives Spark accurate size statistics for planning later joins.
    The upstream shuffle files are no longer needed, so Spark cleans them up immediately.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, label))


@contextmanager
def materialize_temporarily(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit. Use for large intermediate results."""
    scratch_folder = create_scratch_folder(df.sparkSession, label)
    try:
        yield _write_and_read_back(df, scratch_folder)
    finally:
        Folder(df.sparkSession, scratch_folder).remove("rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed.

    Unlike ``materialize``, this leaves no files, so it suits micro-batches of an unbounded stream.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    with override_conf(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        parquet_writer(df).save(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
