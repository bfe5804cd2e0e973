"""Tests for the base quality rules and the likelihood ratio between trusted and raw text."""

import math
from collections import Counter

import numpy as np
import pytest

from marketframe.llm import queries
from marketframe.llm.quality_rules import (
    apply_quality_rules,
    fit_log_ratios,
    ngram_buckets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    is_one_pass,
    make_low_quality_text,
    make_document_rows,
    make_prose,
)
from tests.support import assert_matches_sql, make_df, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_trusted_ids_df(doc_ids):
    return make_df("doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def test_metrics_match_hand_computed_values():
    texts = [
        None,
        " \n \n",
        "é# <b> x\n\n \n \né# <b> x\né# <b> x ",
        "a b c x a b c y",
        "a a a a",
    ]
    scored_df = apply_quality_rules(
        make_documents_df(make_document_rows(texts)), np.zeros(2)
    )
    assert collect_sorted_rows(scored_df, "doc_id", *COUNT_COLUMNS) == [
        (0, 0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0, 0),
        (2, 9, 18, 9, 1, 9),
        (3, 8, 8, 0, 0, 6),
        (4, 4, 4, 0, 0, 4),
    ]


def test_thresholds_are_inclusive():
    words = [f"w{n}" for n in range(99)]
    word_lists = (
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:44] + words[:15],
    )
    docs = make_documents_df(make_document_rows(map(" ".join, word_lists)))
    scored_df = apply_quality_rules(docs, np.full(4, -0.25), threshold=-0.25)
    assert collect_sorted_rows(scored_df, "doc_id", "base_failed", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]
    assert (
        apply_quality_rules(docs, np.full(4, -0.26), threshold=-0.25)
        .filter("kept")
        .isEmpty()
    )


def test_log_ratios_match_reference_on_edge_case_rows():
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(n, 200) for n in range(30)),
        *(make_low_quality_text(n, 200) for n in range(30)),
    ]
    rows = [
        *make_document_rows(texts),
        (100, make_prose(100, 80)),
        (100, make_prose(100, 80)),
        (None, make_prose(101, 80)),
    ]
    trusted_ids = [0, *range(8, 25), 100]
    buckets = [
        ngram_buckets((text or "").encode().split(), 16).tolist() for _, text in rows
    ]
    raw_counts = Counter(bucket for doc_buckets in buckets for bucket in doc_buckets)
    trusted_counts = Counter(
        bucket
        for (doc_id, _), doc_buckets in zip(rows, buckets)
        if doc_id in trusted_ids
        for bucket in doc_buckets
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((trusted_counts[b] + 3) / (raw_counts[b] * trusted_fraction + 3))
            for b in doc_buckets
        )
        / max(len(doc_buckets), 1)
        for doc_buckets in buckets
    ]
    docs = make_documents_df(rows)
    scored_df = apply_quality_rules(
        docs,
        fit_log_ratios(docs, make_trusted_ids_df([*trusted_ids, 9, None, 777]), 16),
    )
    _, ratios, kept = zip(
        *collect_sorted_rows(scored_df, "doc_id", "log_ratio", "kept")
    )
    assert ratios == pytest.approx(expected)
    assert kept == (False,) * 8 + (True,) * 31 + (False,) * 30 + (True,) * 3


def test_handles_empty_tables():
    assert not fit_log_ratios(
        make_documents_df([(1, make_prose(1, 60))]), make_trusted_ids_df([])
    ).any()
    ratios = fit_log_ratios(make_documents_df([]), make_trusted_ids_df([1]))
    assert apply_quality_rules(make_documents_df([]), ratios).collect() == []


def test_query_matches_sql_metrics_and_is_accurate_on_held_out_documents(
    spark, data_dir
):
    result = queries.quality_rules(spark, data_dir)
    assert is_one_pass(result)
    assert_matches_sql(
        result.drop("kept", "log_ratio"), "base_quality_measures", data_dir
    )
    labelled_df = result.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    held_out_rows = collect_sorted_rows(
        labelled_df.filter(queries.held_out() & ~result.base_failed), "quality", "kept"
    )
    for quality in (0, 1):
        is_correct = [
            kept == quality for label, kept in held_out_rows if label == quality
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
