"""Score document quality with regularised quadratic discriminant analysis.

Good and bad documents are each modelled as a Gaussian over a small set of text features. Each
class covariance is shrunk towards the pooled covariance and then towards a diagonal (Friedman,
"Regularized Discriminant Analysis", 1989), which keeps it invertible with any number of examples.
"""

import math
from dataclasses import dataclass
from operator import eq
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, col, expr, struct

from marketframe.llm.documents import annotate, utf8_bytes
from marketframe.llm.text_statistics import (
    count_matching_bytes,
    count_duplicate_lines,
    count_word_characters,
)
from marketframe.llm.workers import make_batch_udf, make_row_udf, iter_python_values
from marketframe.operators.keyed import join_summary

_PROSE_PUNCTUATION = b".,;:'\"()-"
_CHARACTER_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    _PROSE_PUNCTUATION,
    punctuation.encode().translate(None, _PROSE_PUNCTUATION),
)
# Pseudocounts added to the denominators so that very short texts do not produce extreme ratios.
_EXTRA_WORDS, _EXTRA_CHARACTERS = 2, 10


def extract_features(text: bytes) -> list[float]:
    """Return log sizes and square roots of ratios, which are closer to Gaussian than raw counts."""
    words = text.split()
    n_lines = text.count(b"\n") + 1
    n_words = len(words) + _EXTRA_WORDS
    n_chars = count_word_characters(text) + _EXTRA_CHARACTERS
    ratios = (
        *(
            count_matching_bytes(text, char_class) / n_chars
            for char_class in _CHARACTER_CLASSES
        ),
        (len(words) - len(set(words))) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        count_duplicate_lines(text) / n_lines,
    )
    return [
        *map(math.log, (n_words, n_chars / n_words, n_words / n_lines)),
        *map(math.sqrt, ratios),
    ]


_NUM_FEATURES = len(extract_features(b""))


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: its prior, its mean, and the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        mahalanobis_sq = (
            np.linalg.solve(self.cholesky, (features - self.mean).T) ** 2
        ).sum(axis=0)
        return -0.5 * mahalanobis_sq - np.log(self.cholesky.diagonal()).sum()


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier whose class covariances are factorised once, at fit time."""

    bad: Gaussian
    good: Gaussian

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of ``extract_features`` output."""
        if not self.bad.prior or not self.good.prior:
            return np.full(len(features), float(not self.bad.prior))
        log_likelihood_ratio = self.good.log_density(features) - self.bad.log_density(
            features
        )
        log_odds = log_likelihood_ratio + math.log(self.good.prior / self.bad.prior)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooled_weight: float = 0.5,
    diagonal_weight: float = 0.1,
) -> QualityModel:
    """Fit a model on all ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``pooled_weight`` and ``diagonal_weight`` control the two covariance shrinkage steps. The label
    join shuffles only features, never texts, and only aggregated sums are collected to the driver.

    Null ids and other label values are ignored. Labels are deduplicated, and a document with both
    labels counts towards both classes. With no bad examples there is no basis for rejecting
    anything, so every score is 1; with only bad examples, every score is 0.
    """
    valid_labels_df = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    features = array_prepend(
        make_row_udf(extract_features, "array<double>")(utf8_bytes()), 1.0
    )
    train_df = join_summary(
        docs.select("doc_id", features.alias("x")), valid_labels_df, ["doc_id"]
    )
    rows, columns = np.triu_indices(_NUM_FEATURES + 1)
    sum_exprs = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in zip(rows, columns))
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for quality, sums in (
        train_df.groupBy("quality").agg(expr(f"array({sum_exprs})")).collect()
    ):
        moments[int(quality), rows, columns] = moments[int(quality), columns, rows] = (
            sums
        )
    return model_from_moments(moments, pooled_weight, diagonal_weight)


def model_from_moments(
    moments: np.ndarray, pooled_weight: float, diagonal_weight: float
) -> QualityModel:
    """Build a model from per-class sums of ``outer([1, *x], [1, *x])`` over the examples ``x``."""
    n_examples = max(moments[:, 0, 0].sum(), 1)
    priors = moments[:, 0, 0] / n_examples
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.tensordot(priors, covariances, axes=1)
    diagonal_cov = np.diag(_mean_and_covariance(moments.sum(axis=0))[1].diagonal())
    classes = []
    for prior, mean, cov in zip(priors, means, covariances):
        shrunk_cov = (1 - diagonal_weight) * (
            (1 - pooled_weight) * cov + pooled_weight * pooled_cov
        ) + diagonal_weight * diagonal_cov
        classes.append(
            Gaussian(
                prior,
                mean,
                np.linalg.cholesky(shrunk_cov + 1e-6 * np.eye(_NUM_FEATURES)),
            )
        )
    return QualityModel(*classes)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label: 1 if ``score >= threshold``, else 0.

    Scores depend only on the text, so identical texts get the same score. Null texts are treated as
    empty and long texts are not truncated. Empty input returns no rows. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array(
            [extract_features(text) for text in iter_python_values(texts)]
        )
        return pa.array(model.scores(features.reshape(-1, _NUM_FEATURES)))

    scored_df = annotate(
        docs,
        lambda text: struct(make_batch_udf(score_batch, "double")(text).alias("score")),
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
