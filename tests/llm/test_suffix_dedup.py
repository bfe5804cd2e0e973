"""Tests for BWT merging against a full suffix sort, and substring dedup against brute force."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from marketframe.llm import queries, suffix_dedup
from marketframe.llm.anchors import split_into_runs
from marketframe.llm.bwt import as_symbols, merge, transform
from marketframe.llm.suffix_dedup import remove_repeated_substrings
from marketframe.llm.workers import flatten_binary_column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    make_prose,
)
from tests.support import make_df, collect_sorted_rows


def reference_dedup(texts, length):
    """Return the remaining bytes and the removed byte spans for each text."""
    seen, results = set(), []
    for text in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(text[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (kept_bytes, [match.span() for match in re.finditer(b"\1+", removal_mask)])
        )
    return results


def run_suffix_dedup(rows, **options):
    result = remove_repeated_substrings(make_documents_df(rows), **options)
    return [
        (kept_bytes, spans)
        for _, kept_bytes, spans in collect_sorted_rows(
            result, "doc_id", "kept", "removed"
        )
    ]


def random_strings(rng, count, max_length, alphabet=b"\x00ab\xff"):
    return [
        bytes(rng.choices(alphabet, k=rng.randint(0, max_length))) for _ in range(count)
    ]


@pytest.mark.parametrize("limit", [1, 2, 5, 9, 14, 300])
def test_bwt_merge_matches_full_suffix_sort(limit):
    rng = random.Random(limit)
    for _ in range(40):
        pool = random_strings(rng, 6, 30, rng.choice([b"a", b"ab", b"\x00ab\xff"]))
        shards = [
            rng.choices(pool, k=rng.randint(1, 4)) for _ in range(rng.randint(1, 4))
        ]
        transforms, suffixes = [], []
        for strings in shards:
            bwt, suffix_array = transform(
                as_symbols(*flatten_binary_column(pa.array(strings, pa.binary())))
            )
            shard_suffixes = [
                string[start:] for string in strings for start in range(len(string) + 1)
            ]
            assert [shard_suffixes[position] for position in suffix_array] == sorted(
                shard_suffixes
            )
            transforms.append(bwt)
            suffixes += [suffix[:limit] for suffix in sorted(shard_suffixes)]
        interleave, lcp = merge(transforms, limit)
        merged = [suffixes[row] for row in interleave]
        assert sorted(interleave) == [*range(len(suffixes))] and merged == sorted(
            suffixes
        )
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])
        ]
        assert lcp.tolist() == [0, *expected_lcp]

        strided_interleave, strided_lcp = merge(transforms, limit, stride=3)
        assert strided_interleave.tolist() == interleave.tolist()
        assert ((strided_lcp == limit) == (lcp == limit)).all()
        assert ((strided_lcp <= lcp) & (lcp < strided_lcp + 3)).all()


@pytest.mark.parametrize("length, gram", [(1, 1), (9, 3), (20, 7), (20, 20)])
def test_every_window_is_in_one_run_and_equal_windows_share_an_anchor(length, gram):
    rng = random.Random(length + gram)
    texts = [*random_strings(rng, 300, 400, b"ab"), b"abc" * 900, b""]
    position_counts, anchors = Counter(), {}
    runs = split_into_runs(*flatten_binary_column(pa.array(texts)), length, gram)
    for row, start, end, anchor, occurrences in zip(*runs):
        windows = [texts[row][offset : offset + length] for offset in range(start, end)]
        position_counts.update((row, offset) for offset in range(start, end))
        assert occurrences > 1 or len(set(windows)) == len(windows)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
    all_positions = (
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    )
    assert position_counts == Counter(all_positions)


def test_matches_can_overlap_but_never_cross_document_boundaries():
    rows = make_document_rows(["aaaaaaa", "xxab", "cdyy", "abcd", "1abcd2abcd", "xab"])
    assert run_suffix_dedup(rows, length=4) == [
        (b"a", [(1, 7)]),
        (b"xxab", []),
        (b"cdyy", []),
        (b"abcd", []),
        (b"12", [(1, 5), (6, 10)]),
        (b"xab", []),
    ]


def test_handles_dense_duplicates_with_skewed_anchors_and_small_shards():
    texts = [text.decode() for text in random_strings(random.Random(5), 80, 200, b"ab")]
    options = {"length": 12, "group_fragments": 30, "shard_bytes": 100}
    assert run_suffix_dedup(make_document_rows(texts), **options) == reference_dedup(
        texts, 12
    )


def test_matches_reference_on_edge_cases_and_shared_boilerplate():
    boilerplate = make_prose(1, 60)
    line = make_prose(2, 12)[:70]
    texts = [
        f"{make_prose(n, 30)} {boilerplate} {make_prose(-n, 25)}{n} {line} {n}"
        for n in range(10, 110)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][5_000:9_000],
        boilerplate[:99],
        "éé" * 100,
    ]
    assert run_suffix_dedup(
        make_document_rows(texts), group_fragments=40
    ) == reference_dedup(texts, 100)


def test_splitting_skewed_anchors_caps_fragments_per_anchor():
    rng = random.Random(3)
    texts = [
        rng.randbytes(30) + b"boilerplate" * 8 + rng.randbytes(30) for _ in range(300)
    ]
    rows = [(n, 0, 0, text) for n, text in enumerate(texts)]
    passages = make_df("doc bigint, digest bigint, start int, text binary", rows)
    skewed_df = suffix_dedup._resplit_fragments(passages, 100, 34)
    balanced_df, _ = suffix_dedup._split_skewed_anchors(
        skewed_df, 100, [88, 100], most=10
    )
    max_counts = [
        max(Counter(collect_sorted_rows(df, "anchor")).values())
        for df in (skewed_df, balanced_df)
    ]
    assert max_counts[0] > 100 and max_counts[1] <= 10


def test_handles_null_and_duplicate_ids():
    rows = [(None, "first text"), (4, "first text"), (4, "first text"), (7, None)]
    docs = make_documents_df([*rows, (9, "one: shared"), (9, "two; shared")])
    result = remove_repeated_substrings(docs, length=5)
    texts = collect_sorted_rows(result, "doc_id", "text")
    assert texts[:3] + texts[5:] == [
        (4, "first text"),
        (4, "first text"),
        (7, None),
        (None, ""),
    ]
    assert texts[3:5] in (
        [(9, "one:"), (9, "two; shared")],
        [(9, "one: shared"), (9, "two;")],
    )
    assert {*collect_sorted_rows(result, "starts", "`a.b`")} == {
        ("extra starts", "extra a.b")
    }


def test_partial_utf8_character_is_dropped_from_text():
    result = remove_repeated_substrings(
        make_documents_df(make_document_rows(["abcé", "abcèd"])), length=4
    )
    assert collect_sorted_rows(result, "doc_id", "text", "kept")[1] == (
        1,
        "d",
        "è".encode()[1:] + b"d",
    )


def test_empty_input_returns_no_rows():
    assert run_suffix_dedup([]) == []


def test_query_matches_reference(spark, data_dir, sample):
    expected = []
    for (doc_id, text), (kept_bytes, removed_spans) in zip(
        sample.items(), reference_dedup(sample.values(), 100)
    ):
        n_bytes = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(removed_spans), digest)
        )
    assert collect_sorted_rows(queries.suffix_dedup(spark, data_dir)) == expected
