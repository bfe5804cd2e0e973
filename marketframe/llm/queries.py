"""Queries that run each operator on a full table in a data directory, with production settings.

Most return counts and checksums instead of the operators' output texts and token ids, so that two
runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    format_string,
    sha2,
    size,
)

from marketframe.llm.chat import (
    compute_conversation_digests,
    decode_conversations,
    format_conversations,
)
from marketframe.llm.decontamination import find_contamination
from marketframe.llm.packing import pack_documents, explode_pieces
from marketframe.llm.quality_classifier import fit_quality_model, score_quality
from marketframe.llm.quality_rules import apply_quality_rules, fit_log_ratios
from marketframe.llm.sentence_dedup import remove_repeated_sentences
from marketframe.llm.simhash import find_simhash_groups
from marketframe.llm.suffix_dedup import remove_repeated_substrings
from marketframe.llm.token_counts import count_tokens, read_vocabulary
from marketframe.llm.token_files import read_token_files, write_token_files
from marketframe.llm.tokenizing import resolve_tokenizer_path
from marketframe.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out of training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on the labelled training split, then score all ``docs``."""
    return score_quality(
        docs, fit_quality_model(docs.filter(~held_out()), labels), threshold=0.7
    )


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations, decode their token ids, and return counts and hashes of the result."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    formatted_df = format_conversations(turns, tokenizer_path)
    return compute_conversation_digests(
        decode_conversations(formatted_df, tokenizer_path)
    )


def build_piece_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token windows and return each piece's position and checksum."""
    sequences_df = pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1, window=2048
    )
    checksum = crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences_df).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_piece_report(read_table(spark, data_dir))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    groups_df = find_simhash_groups(read_table(spark, data_dir), shingle=3, radius=3)
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    return count_tokens(read_table(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removal counts and a hash of each remaining text."""
    return remove_repeated_substrings(read_table(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through scratch token files and return offsets, counts and checksums."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter flags, using good training documents as the trusted set."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    log_ratios = fit_log_ratios(
        docs, labels.filter((col("quality") == 1) & ~held_out())
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flagged_df = apply_quality_rules(docs, log_ratios)
    return flagged_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, predicted label and held-out flag."""
    scored_df = fit_and_score_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans and return each document's remaining text and removal counts."""
    removed_chars = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_sentences(read_table(spark, data_dir)).select(
        "doc_id",
        "text",
        "n_sentences",
        "n_removed_sentences",
        removed_chars.alias("n_removed_chars"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document are covered by benchmark 13-grams, and from which items."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_table(spark, data_dir), benchmark_df, window=13, percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
