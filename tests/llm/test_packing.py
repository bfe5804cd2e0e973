"""Tests for best-fit decreasing bin packing and the resulting token sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketframe.llm import queries
from marketframe.llm.packing import best_fit_decreasing, pack_documents, explode_pieces
from marketframe.llm.queries import BYTE_TOKENIZER
from marketframe.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    make_prose,
)
from tests.support import collect_sorted_rows


def run_packing(docs, **options):
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1, **options
    )


def reference_bin_loads(lengths, window):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= window]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


def test_uses_best_fit_rather_than_first_fit():
    assert best_fit_decreasing([2, 7, 4, 4], window=10) == [[1], [2, 3, 0]]


@pytest.mark.parametrize("window", [1, 7, 16, 100])
def test_tree_search_matches_linear_scan(window):
    rng = random.Random(window)
    for _ in range(50):
        lengths = [rng.randint(1, window) for _ in range(rng.randrange(120))]
        bins = best_fit_decreasing(lengths, window)
        assert sorted(piece for members in bins for piece in members) == [
            *range(len(lengths))
        ]
        loads = sorted(sum(lengths[piece] for piece in members) for members in bins)
        assert loads == reference_bin_loads(lengths, window)


def test_every_token_is_packed_exactly_once(plain_ids):
    rows = make_document_rows(EDGE_CASE_TEXTS) + [
        (None, "no id"),
        (3, "same id"),
        (50, "twice"),
        (50, "twice"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*plain_ids(BYTE_TOKENIZER, text), 1]
        for start in range(0, len(ids), 64):
            expected[doc_id, start, len(ids), tuple(ids[start : start + 64])] += 1
    pieces = explode_pieces(
        run_packing(make_documents_df(rows), window=64, pool_bytes=50_000)
    ).collect()
    actual = (
        (p.doc_id, p.start, p.doc_tokens, tuple(np.frombuffer(p.ids, TOKEN_ID_DTYPE)))
        for p in pieces
    )
    assert Counter(actual) == expected


def test_tie_breaking_is_independent_of_input_partitioning():
    docs = make_documents_df(
        make_document_rows(make_prose(seed % 4, 9) for seed in range(200))
    )
    single_partition_df, multi_partition_df = (
        run_packing(docs.repartition(n), window=100, pool_bytes=5_000) for n in (1, 5)
    )
    assert collect_sorted_rows(
        explode_pieces(single_partition_df)
    ) == collect_sorted_rows(explode_pieces(multi_partition_df))


def test_duplicate_rows_are_distributed_across_pools():
    sequences = run_packing(
        make_documents_df([(1, "again")] * 3_000), pool_bytes=20_000
    ).collect()
    assert len(sequences) > 8
    assert max(len(sequence.pieces) for sequence in sequences) < 500
    assert sum(len(sequence.pieces) for sequence in sequences) == 3_000


def test_empty_input_returns_no_sequences():
    assert run_packing(make_documents_df([])).collect() == []


def test_query_packs_sequences_without_gaps(spark, data_dir, sample, plain_ids):
    ids_by_doc = {
        doc_id: [*plain_ids(BYTE_TOKENIZER, text), 1] for doc_id, text in sample.items()
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        queries.packing(spark, data_dir).collect(), key=lambda row: row.offset
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], TOKEN_ID_DTYPE
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
    assert max(sequence_lengths.values()) == 2048
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.995 * 2048 * len(sequence_lengths)
    )
