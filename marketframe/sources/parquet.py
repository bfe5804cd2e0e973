"""Parquet writer configuration."""

from pyspark.sql import DataFrame, DataFrameWriter


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns.

    Prices have high cardinality, so dictionary encoding would slow writes without saving space.
    """
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in double_columns
    }
    return rows.write.format("parquet").options(**encoding_options)
