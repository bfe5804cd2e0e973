"""Deduplicate passages using sliding spans of whole sentences.

This follows Raffel et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text
Transformer" (2020). It is cheaper than ``suffix_dedup`` and keeps ordinary sentences intact.
Run-on text with no sentence boundaries, such as a transcript, is first split at word-hash
minimizers (content-defined chunking), so duplicates are split the same way wherever they start.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from marketframe.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    unwrap_rows,
    wrap_rows,
)
from marketframe.llm.spans import (
    SPANS_TYPE,
    as_structs,
    merge_spans,
    to_char_offsets,
    split_around_spans,
)
from marketframe.llm.workers import make_row_udf, iter_python_values, split_text_batches
from marketframe.operators.keyed import join_summary
from marketframe.sources.scratch import materialize, materialize_temporarily

# A sentence ends at a newline, terminal punctuation plus whitespace, or a full-width terminator.
_SENTENCE_END = re.compile(r"""\n\s*|[.!?]["')\]]*\s+|(?:。|！|？)\s*""".encode())
_WORD = re.compile(rb"\S+")

# Sentences with more words than this are run-ons, split into chunks of at most ``_PART_WORDS``.
_RUN_ON_WORDS = 50
_PART_WORDS = 10

_HASH_COLUMNS = ["hash_low", "hash_high"]
_SPAN_SCHEMA = "doc bigint, digest bigint, first int, beyond int, hash_low bigint, hash_high bigint"
_RESULT_SCHEMA = (
    f"text string, removed {SPANS_TYPE}, n_sentences bigint, n_removed_sentences bigint"
)


@dataclass(frozen=True)
class SpanRule:
    """Minimum size for consecutive sentences to qualify as a span.

    A span needs ``sentences`` sentences and ``min_words`` words, because runs of short sentences
    can match by chance. ``ample_words`` words always qualify, so a few long sentences also match.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30

    def spans(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield the start sentence index, exclusive end index and hash of each minimal span.

        Minimal spans are the shortest starting at each sentence and the shortest ending at each
        sentence. They fully cover any longer span, so longer spans do not need to be hashed.
        """
        words = [
            text[start:end].split() for start, end in pairwise(sentence_bounds(text))
        ]
        sentences = list(map(b" ".join, words))
        word_offsets = [0, *accumulate(map(len, words))]
        n_sentences = len(sentences)
        forward_spans = (
            (start, self._least_beyond(word_offsets, start))
            for start in range(n_sentences)
        )
        ranges = [(start, end) for start, end in forward_spans if end <= n_sentences]
        missing_ends = set(range(1, n_sentences + 1)).difference(
            end for _, end in ranges
        )
        ranges += [
            (self._greatest_first(word_offsets, end), end) for end in missing_ends
        ]
        for start, end in sorted(ranges):
            if start >= 0:
                yield start, end, xxh3_128_digest(b" ".join(sentences[start:end]))

    def _least_beyond(self, word_offsets: list[int], start: int) -> int:
        min_words_end = bisect_left(
            word_offsets, word_offsets[start] + self.min_words, start + 1
        )
        ample_words_end = bisect_left(
            word_offsets, word_offsets[start] + self.ample_words, start + 1
        )
        return min(max(start + self.sentences, min_words_end), ample_words_end)

    def _greatest_first(self, word_offsets: list[int], end: int) -> int:
        min_words_start = (
            bisect_right(word_offsets, word_offsets[end] - self.min_words, 0, end) - 1
        )
        ample_words_start = (
            bisect_right(word_offsets, word_offsets[end] - self.ample_words, 0, end) - 1
        )
        return max(min(end - self.sentences, min_words_start), ample_words_start)


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence covered by a span that also occurs earlier in the corpus.

    The first occurrence may be in an earlier document or earlier in the same one. Spans are
    compared by a 128-bit hash of their whitespace-normalised text. Adds or replaces these columns:

    - ``text``: the remaining text; sentences are removed along with their trailing whitespace;
    - ``removed``: the removed ranges, as code-point offsets into the original text;
    - ``n_sentences`` and ``n_removed_sentences``.

    Each span's first occurrence is computed with partial aggregation before the shuffle, and Spark
    can split skewed partitions in the join back to the spans when a span is very frequent.

    Null texts stay null, texts too short for a span are unchanged, and long texts are not
    truncated. Null ids sort last, and ties on id are broken by text hash. Duplicate rows count as
    one document and are not deduplicated against each other. Empty input returns no rows.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_spans(batch, rule) for batch in split_text_batches(batches))

    position = struct(*DOCUMENT_KEY, "first")
    with materialize_temporarily(
        select_keyed_texts(docs).mapInArrow(extract_spans, _SPAN_SCHEMA), "spans"
    ) as spans_df:
        span_stats_df = spans_df.groupBy(*_HASH_COLUMNS).agg(
            F.min(position).alias("earliest"), count("*").alias("n")
        )
        duplicate_hashes_df = materialize(
            span_stats_df.filter(col("n") > 1).drop("n"), "repeated-spans"
        )
        duplicates_df = join_summary(
            spans_df, duplicate_hashes_df, _HASH_COLUMNS
        ).filter(position != col("earliest"))
        spans_by_doc_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct("first", "beyond")).alias("spans")
        )
        removals_df = materialize(
            spans_by_doc_df.select(*DOCUMENT_KEY, "spans.first", "spans.beyond"),
            "repeats",
        )
    dedup_result = make_row_udf(_remove_sentences, _RESULT_SCHEMA)(
        col("row.text").cast("binary"), "first", "beyond"
    )
    return unwrap_rows(
        wrap_rows(docs).join(removals_df, DOCUMENT_KEY, "left"), dedup_result
    )


def sentence_bounds(text: bytes) -> list[int]:
    """Return the byte offsets of each sentence start and the text end, skipping leading whitespace."""
    start = len(text) - len(text.lstrip())
    bounds = [start, *(match.end() for match in _SENTENCE_END.finditer(text, start))]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    candidates = [
        (start, end)
        for start, end in pairwise(bounds)
        if end - start > 2 * _RUN_ON_WORDS
    ]
    run_ons = [
        (start, end)
        for start, end in candidates
        if len(text[start:end].split()) > _RUN_ON_WORDS
    ]
    return sorted(
        set(bounds).union(*(_minimizer_offsets(text, *run_on) for run_on in run_ons))
    )


def _minimizer_offsets(text: bytes, start: int, end: int) -> list[int]:
    """Return the byte offsets of words with the minimum hash in any ``_PART_WORDS``-word window."""
    word_starts = np.fromiter(
        (word.start() for word in _WORD.finditer(text, start, end)), np.int64
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, text[start:end].split()), np.uint64)
    min_indices = sliding_window_view(hashes, _PART_WORDS).argmin(axis=1)
    return np.unique(word_starts[min_indices + np.arange(len(min_indices))]).tolist()


def _hash_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    spans_by_row = [
        list(rule.spans(text)) for text in iter_python_values(batch["text"])
    ]
    row_indices = np.repeat(np.arange(len(spans_by_row)), list(map(len, spans_by_row)))
    spans = list(chain.from_iterable(spans_by_row))
    hashes = np.frombuffer(b"".join(digest for _, _, digest in spans), np.int64)
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
            "first": pa.array([start for start, _, _ in spans], pa.int32()),
            "beyond": pa.array([end for _, end, _ in spans], pa.int32()),
            **dict(zip(_HASH_COLUMNS, hashes.reshape(-1, 2).T)),
        }
    )


def _remove_sentences(
    text: bytes | None, span_starts: np.ndarray, span_ends: np.ndarray
) -> tuple:
    if text is None:
        return None, [], 0, 0
    bounds = sentence_bounds(text)
    if not len(span_starts):
        return text.decode(errors="replace"), [], len(bounds) - 1, 0
    span_starts, span_ends = merge_spans(span_starts, span_ends)
    byte_starts, byte_ends = np.take(bounds, [span_starts, span_ends])
    remaining_text = b"".join(split_around_spans(text, byte_starts, byte_ends)).decode(
        errors="replace"
    )
    removed_spans = as_structs(
        *to_char_offsets(text, np.array([byte_starts, byte_ends]))
    )
    return (
        remaining_text,
        removed_spans,
        len(bounds) - 1,
        int((span_ends - span_starts).sum()),
    )
