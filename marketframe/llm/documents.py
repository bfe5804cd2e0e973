"""Helpers for building document keys and adding columns regardless of the input's other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Composite key that identifies a document and defines corpus order: its id and its text hash.
DOCUMENT_KEY = ["doc", "digest"]

_NULL_ID_SENTINEL = 2**63 - 1


def utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Return the non-null column expressions for ``DOCUMENT_KEY``."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), xxhash64(utf8_bytes()).alias("digest")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text`` as UTF-8 bytes."""
    return docs.select(*key_columns(), utf8_bytes().alias("text"))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest the input in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def unwrap_rows(wrapped_df: DataFrame, new_fields: Column) -> DataFrame:
    """Flatten the ``row`` and ``new_fields`` structs, preferring the latter on name collisions."""
    structs_df = wrapped_df.select("row", new_fields.alias("added"))
    columns = {
        name.lower(): col(struct_field.name)[name].alias(name)
        for struct_field in structs_df.schema
        for name in struct_field.dataType.names
    }
    return structs_df.select(*columns.values())


def annotate(docs: DataFrame, annotator: Callable[[Column], Column]) -> DataFrame:
    """Apply ``annotator`` to each text's bytes and add the returned struct's fields as columns."""
    return unwrap_rows(
        docs.select(struct("*").alias("row")), annotator(utf8_bytes("row.text"))
    )
