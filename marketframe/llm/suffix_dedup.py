"""Exact substring deduplication: remove all but the first occurrence of each long substring.

Duplicates are found using merged Burrows-Wheeler transforms. A single transform of the whole corpus
would shuffle every byte on each refinement pass, so the corpus is first partitioned by content:

1. Texts are split into runs of windows that share an anchor (see ``anchors``). Equal windows have
   equal anchors, so a run whose anchor occurs only once has no duplicates and is filtered out.
2. The bytes of the remaining runs become fragments. Identical fragments are indexed once, at their
   first position, so the cost of a passage does not grow with its number of copies. A fragment
   whose anchor is then unique needs no further comparison.
3. Fragments whose anchor is still skewed are split again using longer anchors. At the final level
   the anchor is the whole window, which leaves only one fragment per anchor.
4. Fragments are partitioned by anchor into groups of bounded size. Each group is sharded, and the
   shards' transforms are merged (see ``bwt``). Rows that share a whole window form an interval
   whose earliest row is that window's first occurrence. All other step 2 windows are duplicates.

Hashes are used only for partitioning. Duplicates are identified by comparing the actual bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from marketframe.llm.anchors import AnchorRuns, split_into_runs
from marketframe.llm.bwt import as_symbols, merge, transform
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
    split_around_spans,
)
from marketframe.llm.workers import (
    flatten_binary_column,
    make_row_udf,
    slice_by_bytes,
    split_text_batches,
)
from marketframe.operators.keyed import (
    broadcast_if_small,
    join_summary,
    keep_min_per_key,
)
from marketframe.sources.scratch import materialize, materialize_temporarily

_POSITION_SCHEMA = "doc bigint, digest bigint, start int"
_WINDOWS_SCHEMA = f"{_POSITION_SCHEMA}, end int"
_RUNS_SCHEMA = f"{_WINDOWS_SCHEMA}, anchor bigint, sightings int"
_FRAGMENTS_SCHEMA = f"{_POSITION_SCHEMA}, anchor bigint, sightings int, text binary"
_RESULT_SCHEMA = (
    f"text string, kept binary, removed {SPANS_TYPE}, n_bytes bigint, n_removed bigint"
)

_SYMBOLS_PER_PASS = 5


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 100,
    group_fragments: int = 2048,
    shard_bytes: int = 1 << 15,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that also occurs earlier in the corpus.

    Earlier means in a preceding document or at a lower offset in the same one. Matches may overlap
    but never cross documents, and are evaluated against the original input. Output columns:

    - ``kept``: the remaining bytes, and ``text``: those bytes decoded, dropping partial characters;
    - ``removed``: the maximal removed spans, as byte offsets into the original text;
    - ``n_bytes`` and ``n_removed``: the original and removed byte counts.

    ``group_fragments`` is the approximate number of fragments per merge, and ``shard_bytes`` is the
    shard size. They bound task memory and do not affect the result.

    A null text stays null and counts as 0 bytes. Texts shorter than ``length`` are unchanged, and
    long texts are searched in full. Null ids sort last, and equal ids are ordered by text hash.
    Duplicate rows count as one document and do not match each other. Empty input returns no rows.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = select_keyed_texts(docs)
    gram_sizes = sorted({-(-length // 3), length - length // 8, length})
    candidates = _find_candidate_windows(texts, length, gram_sizes[0])
    fragments = _extract_candidate_fragments(
        texts.join(candidates, DOCUMENT_KEY), length, gram_sizes[0]
    )
    fragments, num_fragments = _split_skewed_anchors(
        fragments, length, gram_sizes[1:], group_fragments
    )
    group_id = pmod(xxhash64("anchor"), lit(num_fragments // group_fragments + 1))
    first_windows = fragments.withColumn("group", group_id).groupBy("group")
    first_windows = first_windows.applyInArrow(
        lambda group: _find_first_windows(group, length, shard_bytes), _WINDOWS_SCHEMA
    )
    duplicate_spans = materialize(
        _find_duplicate_spans(candidates, first_windows, length), "repeats"
    )
    result_col = make_row_udf(_remove_spans, _RESULT_SCHEMA)(
        col("row.text").cast("binary"), "starts", "ends"
    )
    return unwrap_rows(
        wrap_rows(docs).join(duplicate_spans, DOCUMENT_KEY, "left"), result_col
    )


def find_first_occurrences(
    texts: pa.Array, length: int, shard_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each span of first-occurrence windows in ``texts``."""
    shards = [
        as_symbols(*flatten_binary_column(texts[rows]))
        for rows in slice_by_bytes(texts, shard_bytes)
    ]
    transforms, suffix_arrays = zip(*map(transform, shards))
    interleave, lcp = merge(transforms, length, _SYMBOLS_PER_PASS)

    shard_offsets = np.cumsum([0, *map(len, shards)])
    positions = np.concatenate(list(map(np.add, shard_offsets, suffix_arrays)))[
        interleave
    ]
    is_first = np.zeros(len(positions), bool)
    is_first[np.minimum.reduceat(positions, np.flatnonzero(lcp < length))] = True

    # No full window can start in the last ``length`` positions of a text, counting its terminator.
    offsets = flatten_binary_column(texts)[1] + np.arange(len(texts) + 1)
    is_first[(offsets[1:, None] - np.arange(1, length + 1)).ravel()] = False
    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return rows, starts - offsets[rows], ends - offsets[rows]


def _group_spans_by_document(windows: DataFrame) -> DataFrame:
    """Collect spans per document into ``starts`` and ``ends`` arrays, bounded by its byte count."""
    aggregations = (collect_set(name).alias(f"{name}s") for name in ("start", "end"))
    return windows.groupBy(*DOCUMENT_KEY).agg(*aggregations)


def _find_candidate_windows(texts: DataFrame, length: int, gram_size: int) -> DataFrame:
    """Find each document's windows whose anchor occurs more than once, without shuffling text."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            runs = split_into_runs(
                *flatten_binary_column(batch["text"]), length, gram_size
            )
            ends = runs.end.astype(np.int32)
            yield _placed(
                batch, runs.row, runs.start, end=ends, **_anchor_columns(runs)
            )

    merged_spans = make_row_udf(merge_spans, "starts array<int>, ends array<int>")(
        "starts", "ends"
    )
    with materialize_temporarily(
        texts.mapInArrow(extract_runs, _RUNS_SCHEMA), "runs"
    ) as runs:
        anchor_counts = runs.groupBy("anchor").agg(
            F.sum("sightings").alias("sightings")
        )
        repeated_anchors = anchor_counts.filter(col("sightings") > 1).select("anchor")
        spans_by_doc = _group_spans_by_document(
            join_summary(runs, repeated_anchors, ["anchor"], "left_semi")
        )
        candidates = spans_by_doc.select(
            *DOCUMENT_KEY, merged_spans.alias("windows")
        ).select(*DOCUMENT_KEY, "windows.*")
        return materialize(candidates, "suspects")


def _extract_candidate_fragments(
    texts: DataFrame, length: int, gram_size: int
) -> DataFrame:
    """Extract the fragments that cover the windows from ``starts`` to ``ends`` of each text."""

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            row_indices = batch["starts"].value_parent_indices().to_numpy()
            starts, ends = (
                batch[name].flatten().to_numpy() for name in ("starts", "ends")
            )
            passages = _extract_substrings(
                batch["text"], row_indices, starts, ends + length - 1
            )
            yield _split_into_fragments(
                _placed(batch, row_indices, starts, text=passages), length, gram_size
            )

    return texts.mapInArrow(extract_fragments, _FRAGMENTS_SCHEMA)


def _resplit_fragments(fragments: DataFrame, length: int, gram_size: int) -> DataFrame:
    def resplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_fragments(batch, length, gram_size)
            for batch in split_text_batches(batches)
        )

    return fragments.mapInArrow(resplit, _FRAGMENTS_SCHEMA)


def _split_skewed_anchors(
    fragments: DataFrame, length: int, larger_gram_sizes: list[int], most: int
) -> tuple[DataFrame, int]:
    """Return distinct fragments, up to ``most`` per anchor, and an upper bound on their count."""
    deduplicated = materialize(
        keep_min_per_key(fragments, ["anchor", "text"], [*DOCUMENT_KEY, "start"]),
        "fragments",
    )
    num_fragments = deduplicated.count()
    if not larger_gram_sizes:
        return deduplicated, num_fragments
    skewed_anchors = (
        deduplicated.groupBy("anchor")
        .count()
        .filter(col("count") > most)
        .select("anchor")
    )
    skewed_anchors = materialize(skewed_anchors, "crowded")
    if skewed_anchors.isEmpty():
        return deduplicated, num_fragments
    skewed_anchors = broadcast_if_small(skewed_anchors)
    refined = _resplit_fragments(
        deduplicated.join(skewed_anchors, "anchor", "left_semi"),
        length,
        larger_gram_sizes[0],
    )
    refined, num_refined = _split_skewed_anchors(
        refined, length, larger_gram_sizes[1:], most
    )
    return (
        deduplicated.join(skewed_anchors, "anchor", "left_anti").unionByName(refined),
        num_fragments + num_refined,
    )


def _find_duplicate_spans(
    candidates: DataFrame, first_windows: DataFrame, length: int
) -> DataFrame:
    """Return, per document, the byte spans of candidate windows that are not first occurrences."""

    def subtract_spans(starts, ends, first_starts, first_ends):
        starts, ends = merge_spans(
            np.append(starts, first_ends), np.append(ends, first_starts)
        )
        return merge_spans(starts, ends + length - 1)

    first_spans = _group_spans_by_document(first_windows).toDF(
        *DOCUMENT_KEY, "first_starts", "first_ends"
    )
    subtract_udf = make_row_udf(subtract_spans, "starts array<int>, ends array<int>")
    joined = candidates.join(first_spans, DOCUMENT_KEY, "left")
    duplicates = joined.select(
        *DOCUMENT_KEY,
        subtract_udf("starts", "ends", "first_starts", "first_ends").alias("spans"),
    )
    return duplicates.select(*DOCUMENT_KEY, "spans.*")


def _placed(
    batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a ``_POSITION_SCHEMA`` batch with extra ``columns`` from the keys at ``row_indices``."""
    key = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
    return pa.record_batch({**key, "start": starts.astype(np.int32), **columns})


def _anchor_columns(runs: AnchorRuns) -> dict[str, np.ndarray]:
    return {"anchor": runs.anchor, "sightings": runs.sightings}


def _extract_substrings(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    data, offsets = flatten_binary_column(texts)
    slices = map(
        slice,
        (offsets[row_indices] + starts).tolist(),
        (offsets[row_indices] + ends).tolist(),
    )
    return pa.array(list(map(data.tobytes().__getitem__, slices)), pa.binary())


def _split_into_fragments(
    passages: pa.RecordBatch, length: int, gram_size: int
) -> pa.RecordBatch:
    runs = split_into_runs(*flatten_binary_column(passages["text"]), length, gram_size)
    texts = _extract_substrings(
        passages["text"], runs.row, runs.start, runs.end + length - 1
    )
    starts = passages["start"].to_numpy()[runs.row] + runs.start
    return _placed(passages, runs.row, starts, **_anchor_columns(runs), text=texts)


def _find_first_windows(group: pa.Table, length: int, shard_bytes: int) -> pa.Table:
    """Return the spans of first-occurrence windows within a group of fragments."""
    sorted_group = group.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    )
    fragments = sorted_group.combine_chunks().to_batches()[0]
    _, anchor_indices = np.unique(fragments["anchor"], return_inverse=True)
    is_singleton = (
        np.bincount(anchor_indices, fragments["sightings"])[anchor_indices] == 1
    )
    singletons = fragments.filter(is_singleton)
    candidates = fragments.filter(~is_singleton)

    sizes = np.diff(flatten_binary_column(singletons["text"])[1])
    batches = [_windows(singletons, np.arange(len(singletons)), 0, sizes - length + 1)]
    if len(candidates):
        batches.append(
            _windows(
                candidates,
                *find_first_occurrences(candidates["text"], length, shard_bytes),
            )
        )
    return pa.Table.from_batches(batches)


def _windows(
    fragments: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray | int,
    ends: np.ndarray,
) -> pa.RecordBatch:
    offsets = fragments["start"].to_numpy()[row_indices]
    return _placed(
        fragments, row_indices, offsets + starts, end=(offsets + ends).astype(np.int32)
    )


def _remove_spans(text: bytes | None, starts: np.ndarray, ends: np.ndarray) -> tuple:
    if text is None:
        return None, b"", [], 0, 0
    segments = split_around_spans(text, starts, ends)
    kept_bytes = b"".join(segments)
    decoded = "".join(segment.decode(errors="ignore") for segment in segments)
    return (
        decoded,
        kept_bytes,
        as_structs(starts, ends),
        len(text),
        len(text) - len(kept_bytes),
    )
