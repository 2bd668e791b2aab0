"""Test the quality classifier against the regularized discriminant analysis formula and on held-out documents."""

import random

import numpy as np
import pytest

from barwright.llm import queries
from barwright.llm.discriminant import features, fit_quality_model
from barwright.llm.measures import measure, compute_text_metrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    random_prose,
)
from tests.support import collect_sorted_rows


def create_labels_df(spark, labels):
    return create_df(spark, labels, "doc_id long, quality int")


def test_scores_match_reference_formula(spark):
    rng = random.Random(1)
    # Make the classes overlap so that the scores do not all saturate at 0 or 1.
    texts = [
        random_prose(rng, rng.randint(20, 120 + 100 * (doc_id % 2)))
        for doc_id in range(80)
    ] + EDGE_CASE_TEXTS
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    docs_df = create_documents_df(spark, texts)
    ignored_labels = [*labels[:9], (80, None), (None, 1), (81, 7)]
    model = fit_quality_model(
        measure(docs_df),
        create_labels_df(spark, labels + ignored_labels),
        pooling=0.2,
        shrinkage=0.3,
    )

    feature_matrix = features(compute_text_metrics([text or "" for text in texts]))
    samples_by_class = [feature_matrix[label:80:2] for label in (0, 1)]
    pooled_covariance = (
        sum(np.cov(samples.T, bias=True) for samples in samples_by_class) / 2
    )
    log_densities = []
    for samples in samples_by_class:
        covariance = 0.7 * (
            0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_covariance
        )
        covariance += 0.3 * np.diag(np.maximum(feature_matrix[:80].var(axis=0), 1e-4))
        centred = feature_matrix - samples.mean(axis=0)
        squared_mahalanobis = (centred @ np.linalg.inv(covariance) * centred).sum(
            axis=1
        )
        log_densities.append(
            -(squared_mahalanobis + np.linalg.slogdet(covariance)[1]) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert ((expected > 0.05) & (expected < 0.95)).sum() > 10
    for scored_df in (model.score(docs_df), model.score_measured(measure(docs_df))):
        assert [score for _, score in collect_sorted_rows(scored_df)] == pytest.approx(
            expected, abs=1e-6
        )


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(3, 0)], 1 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, known, score):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS, (None, "a"), (None, "a"))
    model = fit_quality_model(measure(docs_df), create_labels_df(spark, known))
    assert [
        row[1] for row in collect_sorted_rows(model.score(docs_df))
    ] == pytest.approx([score] * (len(EDGE_CASE_TEXTS) + 2))
    assert collect_sorted_rows(model.score(create_documents_df(spark, []))) == []


def test_accuracy_on_held_out_documents(spark, sample_data):
    scored_df = queries.quality_scores(spark, sample_data).filter("held_out")
    predictions_and_labels = collect_sorted_rows(
        scored_df.join(queries.read_table(spark, sample_data, "labels"), "doc_id"),
        "predicted",
        "quality",
    )
    assert {quality for _, quality in predictions_and_labels} == {0, 1}
    assert (
        np.mean([predicted == quality for predicted, quality in predictions_and_labels])
        >= 0.95
    )
