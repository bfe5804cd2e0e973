"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the input schema
and update ``n_chars`` where the text changes. Extra columns pass through unchanged regardless of
name, and empty input produces empty output. No stage truncates long texts. Ties between documents
are broken by ascending id, nulls last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from marketframe.llm.decontamination import find_contamination
from marketframe.llm.queries import (
    fit_and_score_quality,
    build_piece_report,
    read_table,
)
from marketframe.llm.simhash import drop_near_duplicates
from marketframe.llm.suffix_dedup import remove_repeated_substrings
from marketframe.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the classifier rejects. Null text scores as empty; duplicates score the same."""
    scored = fit_and_score_quality(
        _with_original_row(docs), read_table(spark, sf_dir, "labels")
    )
    return scored.filter(col("predicted") == 1).select("original.*")


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each SimHash group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings, preserving all rows and null texts."""
    deduped = remove_repeated_substrings(_with_original_row(docs), length=100)
    updated = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    output_row = when(col("n_removed") > 0, updated).otherwise(col("original"))
    return deduped.select(output_row.alias("current")).select("current.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of words overlap the benchmark. Null texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = find_contamination(
        _with_original_row(docs), benchmark, window=13, percent=5
    )
    return flagged.filter(~col("contaminated")).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a sequence. Null or empty text becomes a single EOS token."""
    return build_piece_report(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_dedup", deduplicate_by_simhash),
    ("suffix_dedup", remove_duplicate_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _apply(STAGES, spark, sf_dir)


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned documents before packing, ready to write in any output format."""
    return _apply(STAGES[:-1], spark, sf_dir)


def _apply(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_table(spark, sf_dir)
    for name, stage in stages:
        df = materialize(stage(spark, df, sf_dir), name)
    return df


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Copy each row into an ``original`` struct so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
