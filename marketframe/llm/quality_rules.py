"""Quality filtering based on heuristic rules and similarity to trusted documents.

Similarity is the log-likelihood ratio of a document's hashed unigrams and bigrams under two
multinomials, fitted on the trusted documents and on the raw corpus (Xie et al., "Data Selection
for Language Models via Importance Resampling", 2023). This module does not resample: the ratio is
normalised by document length and compared with a threshold.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketframe.llm.documents import annotate, utf8_bytes
from marketframe.llm.text_statistics import (
    count_matching_bytes,
    count_duplicate_lines,
    count_repeated_words,
    count_word_characters,
)
from marketframe.llm.workers import make_row_udf, cache_per_worker, iter_python_values
from marketframe.operators.keyed import broadcast_if_small
from marketframe.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, log_ratio double"
)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, hash_bits: int = 18, smoothing: float = 3.0
) -> np.ndarray:
    """Estimate the trusted-to-raw log probability ratio for each of ``2 ** hash_bits`` buckets.

    All ``docs`` count as raw, and those whose ``doc_id`` is in ``trusted_ids`` also as trusted.
    Counts are pre-aggregated per task, so the shuffle and the model have a fixed size. Each bucket
    gets ``smoothing`` trusted pseudocounts and a proportional number of raw ones, so that n-grams
    too rare to estimate have a weight near 0.

    Null texts add no counts and duplicate rows are each counted. Null or duplicate trusted ids have
    no effect. If there are no trusted words, all log ratios are 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << hash_bits), np.int64)
        for batch in batches:
            for text, is_trusted in zip(*map(iter_python_values, batch.columns)):
                np.add.at(
                    counts[int(is_trusted)], ngram_buckets(text.split(), hash_bits), 1
                )
        nonzero = np.flatnonzero(counts.any(axis=0))
        raw_counts = counts.sum(axis=0)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": counts[1, nonzero],
            }
        )

    trusted_df = materialize(
        trusted_ids.select("doc_id", lit(True).alias("listed")).distinct(), "trusted"
    )
    flagged_df = docs.select("doc_id", "text").join(
        broadcast_if_small(trusted_df), "doc_id", "left"
    )
    texts_df = flagged_df.select(
        utf8_bytes().alias("text"), col("listed").isNotNull().alias("trusted")
    )
    partial_counts_df = texts_df.mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    buckets, *sums = (column.to_numpy() for column in totals.columns)
    raw_counts, target_counts = np.zeros((2, 1 << hash_bits))
    raw_counts[buckets], target_counts[buckets] = sums
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.2,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and filter flags to ``docs`` in a single pass, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_dup_lines`` and ``n_repeat_words``: see ``text_statistics``;
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``;
    - ``log_ratio``: the mean of ``log_ratios`` over the text's unigrams and bigrams;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated ones;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``threshold``.

    A document typical of the raw corpus has a log ratio near 0. A slightly negative threshold drops
    documents that differ from the trusted set, while a positive one selects the most similar.

    Null or empty texts get 0 for every metric and fail the base rules. Long texts are not
    truncated. Values equal to a limit pass, and duplicate rows get the same result. Empty input
    returns no rows.
    """
    hash_bits = len(log_ratios).bit_length() - 1
    get_log_ratios = cache_per_worker(docs.sparkSession, log_ratios, np.asarray)

    def compute_metrics(text: bytes) -> tuple:
        words = text.split()
        log_ratio = (
            float(get_log_ratios()[ngram_buckets(words, hash_bits)].mean())
            if words
            else 0.0
        )
        counts = (
            count_word_characters(text),
            count_matching_bytes(text, SYMBOLS),
            count_duplicate_lines(text),
        )
        return len(words), *counts, count_repeated_words(words), log_ratio

    metrics_df = annotate(docs, make_row_udf(compute_metrics, _METRICS_SCHEMA))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    should_keep = ~base_failed & (col("log_ratio") >= threshold)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": should_keep})


def ngram_buckets(words: list[bytes], hash_bits: int) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram in ``words``."""
    unigrams = np.fromiter(map(crc32, words), np.uint64, len(words))
    bigrams = unigrams[:-1] * _HASH_MULTIPLIERS[0] + unigrams[1:]
    return (
        np.concatenate([unigrams, bigrams]) * _HASH_MULTIPLIERS[1] >> (64 - hash_bits)
    ).view(np.int64)
