"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on document metrics.

Each class is modelled as a Gaussian over the transformed metrics. Fitting needs only per-class sufficient statistics
(sums and cross products), which Spark aggregates over all labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.measures import METRICS, compute_text_metrics
from barwright.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    apply_text_udf,
    select_texts,
)

# Each entry is (numerator, denominator, typical ratio in prose).
_RATIO_FEATURES = [
    ("n_symbols", "word_chars", 0.001),
    ("n_exclamations", "word_chars", 0.001),
    ("n_stops", "word_chars", 0.015),
    ("n_digits", "word_chars", 0.005),
    ("n_garbled", "word_chars", 0.0),
    ("n_letters", "word_chars", 0.96),
    ("n_capitals", "n_letters", 0.03),
    ("n_words", "word_chars", 0.2),
    ("n_repeat_words", "n_words", 0.0),
    ("n_doubled_words", "n_words", 0.002),
    ("n_distinct_words", "n_words", 0.8),
    ("top_word_count", "n_words", 0.06),
    ("n_lines", "n_words", 0.03),
    ("n_dup_lines", "n_lines", 0.0),
]
# Pseudo-counts that smooth each ratio towards its typical value, so that very short texts do not get extreme ratios.
_SMOOTHING_COUNTS = {"word_chars": 100, "n_letters": 100, "n_words": 20, "n_lines": 2}
_NUM_FEATURES = len(_RATIO_FEATURES) + 1


def features(metrics: Columns) -> np.ndarray:
    """Build one feature row per document: log word count, and ratios arcsine-transformed to stabilise variance."""
    columns = [np.log1p(np.asarray(metrics["n_words"]))]
    for numerator, denominator, prior in _RATIO_FEATURES:
        pseudo_count = _SMOOTHING_COUNTS[denominator]
        ratio = (np.asarray(metrics[numerator]) + pseudo_count * prior) / (
            np.asarray(metrics[denominator]) + pseudo_count
        )
        columns.append(np.arcsin(np.sqrt(ratio)))
    return np.column_stack(columns)


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution. ``whitener`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, samples: np.ndarray) -> np.ndarray:
        """Return the log density of each sample, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((samples - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitener)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1. Null or empty texts are scored on zero counts."""
        return map_texts(
            select_texts(docs),
            lambda texts: self._scores(compute_text_metrics(texts)),
            "score double",
        )

    def score_measured(self, doc_metrics: DataFrame) -> DataFrame:
        """Like `score`, but for a table of precomputed metrics, such as the output of the quality rules."""

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                {"doc_id": batch["doc_id"], **self._scores(batch)} for batch in batches
            )

        return map_batches(
            doc_metrics.select("doc_id", *METRICS),
            score_batches,
            "doc_id long, score double",
        )

    def drop_poor(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep the rows scoring at least ``min_score``, preserving all columns. Each row is scored on its text only."""
        score = apply_text_udf(
            docs.sparkSession,
            lambda texts: self._scores(compute_text_metrics(texts))["score"],
            "double",
        )
        return docs.filter(score >= min_score)

    def _scores(self, metrics: Columns) -> Columns:
        samples = features(metrics)
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(samples)
            - self.poor.log_density(samples)
        )
        return {"score": np.exp(-np.logaddexp(0, -log_odds))}


def _sum_cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Accumulate a partition's per-class cross-product matrices of the features plus an intercept column."""
    cross_products = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        samples = np.column_stack([features(batch), np.ones(len(batch))])
        for label in (0, 1):
            class_samples = samples[np.asarray(batch["label"]) == label]
            cross_products[label] += class_samples.T @ class_samples
    yield {"cell": np.arange(cross_products.size), "total": cross_products.ravel()}


def _compute_moments(
    cross_products: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    count = cross_products[-1, -1]
    raw_moments = cross_products / max(count, 1)
    mean = raw_moments[-1, :-1]
    return count, mean, raw_moments[:-1, :-1] - np.outer(mean, mean)


def fit_quality_model(
    doc_metrics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on every document in ``doc_metrics`` that has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, and then towards the overall feature
    variances by ``shrinkage``, which keeps it positive definite. Other labels and nulls are ignored, duplicate labels
    count once, and a document with both labels counts for both classes. Unless both classes are present, every score
    is the smoothed proportion of label 1, which is 0.5 when there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    examples = doc_metrics.select("doc_id", *METRICS).join(
        valid_labels.distinct(), "doc_id"
    )
    cell_totals = (
        map_batches(examples, _sum_cross_products, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    cross_products = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for cell, total in cell_totals.collect():
        cross_products.flat[cell] = total

    counts, means, covariances = zip(*map(_compute_moments, cross_products))
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if min(counts) == 0:
        standard_normal = Gaussian.of(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))
        return QualityModel(standard_normal, standard_normal, prior_log_odds)
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    # The variance floor stops a feature that was constant in training from dominating the score if it varies later.
    diagonal_cov = np.diag(
        np.maximum(np.diag(_compute_moments(cross_products.sum(axis=0))[2]), 1e-4)
    )
    poor, good = (
        Gaussian.of(
            mean,
            (1 - shrinkage) * ((1 - pooling) * class_cov + pooling * pooled_cov)
            + shrinkage * diagonal_cov,
        )
        for mean, class_cov in zip(means, covariances)
    )
    return QualityModel(poor, good, prior_log_odds)
