"""Spark session setup with tuned defaults, config overrides and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Table updates write many small files, so use all cores even when there are few rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Response bodies and text expand significantly when read, so keep file splits small.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Disable the relation cache so reads see a mart's current files after another session's rebuild.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session, config key) to the original value followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | int]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str = "marketframe", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The defaults affect performance only, not results."""
    settings = {**_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def override_conf(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value. Overrides from different threads may overlap."""
    with _overrides_lock:
        values = _overrides.setdefault((spark, key), [spark.conf.get(key)])
        values.append(value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[values.index(value, 1)]
            spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _overrides[spark, key]


def run_concurrently(
    spark: SparkSession, items: Sequence[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
