"""Readers for the source datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.schemas import TableSpec
from marketframe.sources.table import Table


def scan_source(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the loader-managed table in ``data_dir`` if it exists, otherwise the plain Parquet."""
    table = Table(spark, data_dir, spec)
    return table.read() if table.version() > 0 else scan_plain(spark, data_dir, spec)


def scan_plain(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the file or folder ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")
