"""Tests for the discriminant classifier against a reference formula and held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from marketframe.llm import queries
from marketframe.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    extract_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    is_one_pass,
    make_low_quality_text,
    make_document_rows,
    make_prose,
)
from tests.support import assert_rows, make_df, collect_sorted_rows

LABELS_DDL = "doc_id bigint, quality int"
TEXTS = [
    (make_low_quality_text if n < 20 else make_prose)(n, 60 + 7 * n) for n in range(60)
]


def reference_scores(negatives, positives, test_features, pooling=0.5, shrinkage=0.1):
    classes = (negatives, positives)
    train_features = np.vstack([negatives, positives])
    pooled_cov = sum(len(rows) * np.cov(rows.T, bias=True) for rows in classes) / len(
        train_features
    )
    log_scores = []
    for rows in classes:
        blended_cov = (1 - pooling) * np.cov(rows.T, bias=True) + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * train_features.var(axis=0) + 1e-6
        )
        centered = test_features - rows.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_scores.append(
            np.log(len(rows)) - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    return np.exp(log_scores[1] - np.logaddexp(*log_scores))


def test_scores_match_reference_on_edge_case_rows():
    labels = [(n, int(n >= 20)) for n in range(60)]
    labels += [(0, 0), (1, None), (None, 1), (2, 7), (99, 1)]
    model = fit_quality_model(
        make_documents_df(make_document_rows(TEXTS)), make_df(LABELS_DDL, labels)
    )
    texts = [*EDGE_CASE_TEXTS, make_low_quality_text(100, 150), make_prose(101, 150)]
    scored_df = score_quality(
        make_documents_df([*make_document_rows(texts), (None, texts[-1])]), model
    )
    train_features, test_features = (
        np.array([extract_features((text or "").encode()) for text in split])
        for split in (TEXTS, [*texts, texts[-1]])
    )
    _, scores, predicted = zip(
        *collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    )
    assert scores == pytest.approx(
        reference_scores(train_features[:20], train_features[20:], test_features),
        abs=1e-6,
    )
    assert scores[0] == scores[1] and predicted[-3:] == (0, 1, 1)


@pytest.mark.parametrize(
    "labels, score",
    [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0), ([(0, 0), (0, 1)], 0.5)],
)
def test_scores_with_insufficient_labels_and_threshold_is_inclusive(labels, score):
    docs = make_documents_df(make_document_rows(TEXTS[:2]))
    scored_df = score_quality(
        docs, fit_quality_model(docs, make_df(LABELS_DDL, labels)), threshold=0.5
    )
    assert (
        collect_sorted_rows(scored_df, "score", "predicted")
        == [(score, int(score > 0))] * 2
    )


def test_empty_input_returns_no_scores():
    assert (
        queries.fit_and_score_quality(
            make_documents_df([]), make_df(LABELS_DDL, [(1, 1)])
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels_without_leakage(spark, data_dir):
    result = queries.quality_classifier(spark, data_dir)
    labels = queries.read_table(spark, data_dir, "labels")
    assert is_one_pass(result)
    held_out_rows = collect_sorted_rows(
        result.join(labels, "doc_id").filter("held_out"), "quality", "predicted"
    )
    assert (
        sum(label == prediction for label, prediction in held_out_rows)
        >= 0.98 * len(held_out_rows)
        > 50
    )

    flipped_label = when(queries.held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    docs = queries.read_table(spark, data_dir).drop("lang", "source")
    rescored_df = queries.fit_and_score_quality(
        docs, labels.withColumn("quality", flipped_label)
    )
    assert_rows(
        rescored_df.select("doc_id", "score"),
        result.select("doc_id", "score"),
        rel=1e-6,
    )
