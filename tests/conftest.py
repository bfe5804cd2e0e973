"""Fixtures shared by all tests."""

import os

import pytest

from marketframe.session import build_session, override_conf
from marketframe.sources import table

# Test queries are too short to benefit from the optimizing JIT compiler.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create the shared SparkSession.

    Its time zone has a daylight-saving gap within the sample data, which must not affect results.
    """
    session = build_session(
        "marketframe-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def large_tables(spark):
    """Treat every table as large and disable automatic broadcast joins."""
    spark.conf.set("spark.marketframe.smallBytes", 0)
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
    spark.conf.unset("spark.marketframe.smallBytes")


@pytest.fixture
def table_writes(monkeypatch):
    """Capture the DataFrame of every table write so that tests can inspect its query plan."""
    writes, original_writer = [], table.parquet_writer

    def record_write(df):
        writes.append(df)
        return original_writer(df)

    monkeypatch.setattr(table, "parquet_writer", record_write)
    return writes
