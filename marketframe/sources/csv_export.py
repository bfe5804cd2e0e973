"""CSV exports for external tools, formatted so that text and numbers round-trip unchanged.

Each export is written to the next numbered folder under its root and supersedes earlier exports
only once complete. Readers never see a partial export, and a failure leaves earlier ones intact.
"""

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.filesystem import Folder

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` as the current export, one file per task, and return its path."""
    export_folder = Folder(df.sparkSession, root)
    last_version = export_folder.last_name("[0-9]" * 6)
    version = f"{int(last_version or 0) + 1:06}"
    df.write.options(**_CSV_OPTIONS, emptyValue="").csv(f"{root}/{version}")
    export_folder.create_text(f"{version}.complete", "")
    return f"{root}/{version}"


def read_export(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """Read the latest complete export with the declared schema. Empty strings are read as null."""
    marker = Folder(spark, root).last_name("*.complete")
    if marker is None:
        raise FileNotFoundError(f"no complete export under {root}")
    reader = spark.read.schema(ddl).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(f"{root}/{marker.removesuffix('.complete')}")
