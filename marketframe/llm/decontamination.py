"""Detect benchmark contamination in training text with an Aho-Corasick automaton.

Both sides are normalised the same way: A to Z are lowercased, and each run of non-alphanumeric
ASCII characters becomes one space, so matching ignores case and punctuation.

An item's windows overlap, so indexing all of them would store every word many times. Instead, the
automaton stores each item once, in half-window chunks. Every window contains a full chunk, so there
are no false negatives, and candidate windows are verified against the words around each match.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from marketframe.llm.documents import DOCUMENT_KEY, unwrap_rows, utf8_bytes, wrap_rows
from marketframe.llm.spans import SPANS_TYPE, as_structs, merge_spans, to_char_offsets
from marketframe.llm.workers import make_row_udf, cache_per_worker
from marketframe.operators.keyed import join_summary
from marketframe.sources.schemas import create_empty_df
from marketframe.sources.scratch import materialize

_SPACE = 0x20
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

# ``starts`` and ``ends`` are the word offsets of the matched spans.
_MATCH_COLUMNS = ("starts", "ends", "item_ids")
_MATCH_SCHEMA = "starts array<bigint>, ends array<bigint>, item_ids array<string>"
_HITS_SCHEMA = f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, {_MATCH_SCHEMA}"

# Estimated per-item overhead, in addition to the text.
_ROW_BYTES = 8


@dataclass(frozen=True)
class _PatternIndex:
    """``automaton`` maps chunks to word counts, and ``owners`` maps patterns to item ids."""

    window: int
    automaton: ahocorasick.Automaton
    owners: dict[bytes, list[str | None]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    percent: int = 5,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Add columns to ``docs`` that measure each text's overlap with ``benchmark``.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as a question and an
    answer. Each n-gram of ``window`` words in a field is a pattern, and a field with fewer words
    is a single pattern. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count, and the number of words covered by a match;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``hit_spans``: the spans of matched words, as code-point offsets into the original text;
    - ``contaminated``: true if at least one word, and at least ``percent`` of all words, match.

    By default one automaton holds all items, and each text is scanned once with no shuffle. An
    automaton uses about 100 times the memory of its texts, so a benchmark over ``automaton_bytes``
    is split into shards of about that size. Each needs its own scan, but the result is the same.

    Null or empty text has no words and is not flagged, text is never truncated, and duplicate rows
    get the same result. A null or wordless field matches nothing, duplicate items count once, and
    an item with a null id matches words but is not listed. An empty benchmark flags no documents.
    """
    wrapped_df = wrap_rows(docs)
    empty_df = create_empty_df(
        docs.sparkSession, f"doc bigint, digest bigint, {_MATCH_SCHEMA}"
    )

    def scan_documents(items: DataFrame, prior_matches: DataFrame) -> DataFrame:
        merged_df = prior_matches.groupBy(*DOCUMENT_KEY).agg(
            *(flatten(collect_list(name)).alias(name) for name in _MATCH_COLUMNS)
        )
        return join_summary(wrapped_df, merged_df, DOCUMENT_KEY, "left").withColumn(
            "hits", _match_benchmark_items(items, window)
        )

    def find_matches(items: DataFrame) -> DataFrame:
        matched_df = (
            scan_documents(items, empty_df)
            .select(*DOCUMENT_KEY, "hits.*")
            .filter(col("n_hit") > 0)
        )
        return materialize(matched_df.select(*empty_df.columns).distinct(), "findings")

    *other_shards, last_shard = _split_benchmark(benchmark, fields, automaton_bytes)
    prior_matches = reduce(
        DataFrame.unionByName, map(find_matches, other_shards), empty_df
    )
    hits = col("hits")
    is_contaminated = (hits.n_hit > 0) & (100 * hits.n_hit >= percent * hits.n_words)
    result_struct = hits.dropFields("starts", "ends").withField(
        "contaminated", is_contaminated
    )
    return unwrap_rows(scan_documents(last_shard, prior_matches), result_struct)


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], shard_bytes: int
) -> list[DataFrame]:
    texts = explode(array(*map(utf8_bytes, fields))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts)
    n_shards = (
        items.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
    ) // shard_bytes + 1
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [items.filter(shard_id == i).distinct() for i in range(n_shards)]


def _match_benchmark_items(items: DataFrame, window: int) -> Column:
    """Match each text against ``items`` and merge the result with its prior matches."""
    collected_items = [(item_id, bytes(text)) for item_id, text in items.collect()]
    get_index = cache_per_worker(
        items.sparkSession,
        collected_items,
        partial(_build_pattern_index, window=window),
    )
    scan_udf = make_row_udf(lambda *row: _scan(get_index(), *row), _HITS_SCHEMA)
    return scan_udf(utf8_bytes("row.text"), *_MATCH_COLUMNS)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded_words(words: list[bytes]) -> str:
    """Join words with one character per byte, padding with spaces so only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_pattern_index(
    items: list[tuple[str | None, bytes]], window: int
) -> _PatternIndex:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    item_ids_by_pattern = {}
    for item_id, text in items:
        if not (words := _words(text)):
            continue
        pattern_len = min(window, len(words))
        chunk_len = pattern_len if pattern_len == len(words) else (window + 1) // 2
        for start in range(0, len(words) - chunk_len + 1, chunk_len):
            automaton.add_word(
                _join_padded_words(words[start : start + chunk_len]), chunk_len
            )
        for start in range(len(words) - pattern_len + 1):
            item_ids_by_pattern.setdefault(
                b" ".join(words[start : start + pattern_len]), []
            ).append(item_id)
    automaton.make_automaton()
    return _PatternIndex(window, automaton, item_ids_by_pattern)


def _find_occurrences(
    index: _PatternIndex, words: list[bytes]
) -> tuple[np.ndarray, set[bytes]]:
    """Return the ``[start, end)`` word span of each match, and the set of matched patterns."""
    matches = (
        list(index.automaton.iter(_join_padded_words(words))) if index.owners else []
    )
    candidate_spans = set()
    word_spans = []
    matched_patterns = set()
    if matches:
        match_end_offsets, lengths = zip(*matches)
        word_end_offsets = np.cumsum([len(word) + 1 for word in words])
        for end, length in zip(
            (np.searchsorted(word_end_offsets, match_end_offsets) + 1).tolist(), lengths
        ):
            last_end = min(end - length + index.window, len(words))
            window_ends = range(max(end, index.window), last_end + 1)
            candidate_spans.update(
                [(end - length, end)], ((e - index.window, e) for e in window_ends)
            )
    for start, end in candidate_spans:
        if (pattern := b" ".join(words[start:end])) in index.owners:
            word_spans.append((start, end))
            matched_patterns.add(pattern)
    return np.array(word_spans, np.int64).reshape(-1, 2), matched_patterns


def _scan(
    index: _PatternIndex,
    text: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    item_ids: np.ndarray,
) -> tuple:
    words = _words(text)
    word_spans, matched_patterns = _find_occurrences(index, words)
    if not matched_patterns and not len(starts):
        return len(words), 0, [], [], [], []
    starts, ends = merge_spans(
        np.append(starts, word_spans[:, 0]), np.append(ends, word_spans[:, 1])
    )
    matched_ids = sorted(
        set(item_ids).union(*map(index.owners.get, matched_patterns)) - {None}
    )
    char_spans = _to_text_offsets(text, starts, ends)
    return len(words), int((ends - starts).sum()), char_spans, starts, ends, matched_ids


def _to_text_offsets(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, int]]:
    """Convert word spans to character offsets in ``text``. Translation preserves byte positions."""
    in_word = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8) != _SPACE
    word_boundaries = to_char_offsets(
        text, np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    )
    return as_structs(word_boundaries[2 * starts], word_boundaries[2 * ends - 1])
