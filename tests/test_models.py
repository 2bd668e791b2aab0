"""Tests for the models, using synthetic market data with known ground truth."""

import math

import numpy as np
import pytest

from barwright.models.bad_bars import score_bars
from barwright.models.clusters import cluster_listings
from barwright.models.direction import forecast_directions
from barwright.models.volume import forecast_volumes
from tests.support import (
    EDGE_CASE_BARS,
    make_bar,
    as_date,
    make_landed_row,
    create_landed_df,
    collect_sorted_rows,
    table,
    make_bars_from_returns,
    weekdays,
)

CUTOFF = "2017-01-01"
TRADING_DAYS = weekdays("2016-09-01", 110)


@pytest.fixture(scope="module")
def series() -> list[list[tuple]]:
    """Return bars per listing, with noisy volumes around its own baseline, mean-reverting returns and random gaps."""
    rng = np.random.default_rng(8)
    bar_series = []
    for i in range(12):
        shocks = rng.normal(0, 0.03, len(TRADING_DAYS) + 1)
        bars = make_bars_from_returns(
            f"S{i}", TRADING_DAYS, shocks[1:] - 0.5 * shocks[:-1]
        )
        volumes = np.exp(rng.normal(6 + i, 0.5, len(TRADING_DAYS))).astype(int).tolist()
        bar_series.append(
            [
                (*row[:7], volume)
                for row, volume in zip(bars, volumes)
                if rng.random() > 0.05
            ]
        )
    return bar_series


@pytest.fixture(scope="module")
def history(series) -> list[tuple]:
    return [row for bars in series for row in bars] * 2 + EDGE_CASE_BARS


def get_consecutive_bar_pairs(bars: list[tuple]) -> list[tuple[tuple, tuple]]:
    return [
        (prev, curr)
        for prev, curr in zip(bars, bars[1:])
        if TRADING_DAYS.index(curr[2]) == TRADING_DAYS.index(prev[2]) + 1
    ]


def test_volume_forecasts_beat_naive_baseline_without_lookahead(spark, series, history):
    forecasts = collect_sorted_rows(forecast_volumes(table(spark, history), CUTOFF))
    pairs = [
        pair
        for bars in series
        for pair in get_consecutive_bar_pairs(bars)
        if pair[1][2] >= as_date(CUTOFF)
    ]
    assert [row[:5] for row in forecasts] == sorted(
        (*curr[:3], prev[7], curr[7]) for prev, curr in pairs
    )
    previous, actual, predicted = np.log([row[3:] for row in forecasts]).T
    assert np.mean((predicted - actual) ** 2) < 0.65 * np.mean((previous - actual) ** 2)

    change_date = as_date("2017-01-16")
    modified_history = [
        (*row[:7], 7) if row[2] and row[2] >= change_date else row for row in history
    ]
    for original, modified in zip(
        forecasts,
        collect_sorted_rows(forecast_volumes(table(spark, modified_history), CUTOFF)),
    ):
        assert math.isclose(original[5], modified[5], rel_tol=1e-6) == (
            original[2] <= change_date
        )


def test_direction_forecasts_match_reference_logistic_regression(
    spark, series, history
):
    examples = []
    for bars in series:
        next_by_bar = dict(get_consecutive_bar_pairs(bars))
        for prev, curr in get_consecutive_bar_pairs(bars):
            features = [
                1,
                np.clip(100 * float(curr[6] / prev[6] - 1), -10, 10),
                math.log(curr[7] / prev[7]),
            ]
            next_bar = next_by_bar.get(curr)
            examples.append(
                (
                    curr,
                    features,
                    next_bar and next_bar[2],
                    next_bar and next_bar[6] > curr[6],
                )
            )
    training_set = [
        (features, label)
        for _, features, label_date, label in examples
        if label_date and label_date < as_date(CUTOFF)
    ]
    x = np.array([row[0] for row in training_set])
    y = np.array([row[1] for row in training_set])
    weights, penalty = np.zeros(3), np.diag([0.0, 1, 1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    expected = {
        (*curr[:3], label): 1 / (1 + math.exp(-weights @ features))
        for curr, features, _, label in examples
        if curr[2] >= as_date(CUTOFF)
    }
    forecasts = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            forecast_directions(table(spark, history), CUTOFF)
        )
    }
    assert forecasts == pytest.approx(expected, abs=1e-7)


def test_empty_or_single_class_training_set_yields_no_forecasts(spark, history):
    assert (
        collect_sorted_rows(forecast_volumes(table(spark, history), "2016-01-01")) == []
    )
    assert (
        collect_sorted_rows(
            forecast_directions(
                table(
                    spark,
                    make_bars_from_returns(
                        "RISING", TRADING_DAYS, [0.01] * len(TRADING_DAYS)
                    ),
                ),
                CUTOFF,
            )
        )
        == []
    )


def test_constant_volume_yields_constant_forecast(spark):
    forecasts = collect_sorted_rows(
        forecast_volumes(
            table(spark, [make_bar("A", day, volume=500) for day in TRADING_DAYS]),
            CUTOFF,
        )
    )
    assert forecasts and all(math.isclose(row[5], 500) for row in forecasts)


def test_listings_are_assigned_to_nearest_centroid(spark):
    rng = np.random.default_rng(9)
    listing_features = zip(
        np.exp(rng.normal(3, 1, 300)),
        np.exp(rng.normal(9, 2, 300)),
        rng.integers(1, 20, 300),
    )
    history = [
        make_bar(f"S{i}", day, close, int(volume) + 1)
        for i, (close, volume, bar_count) in enumerate(listing_features)
        for day in TRADING_DAYS[:bar_count]
    ]
    clustered = collect_sorted_rows(
        cluster_listings(table(spark, history + EDGE_CASE_BARS))
    )
    points, labels = np.array([row[2:5] for row in clustered]), np.array(
        [row[5] for row in clustered]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert len(clustered) == 300 and set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "closes", [[], [5] * 9, [5, 5, 6], [5] * 200 + [5.01, 5.02, 900, 9_000_000]]
)
def test_each_distinct_point_gets_own_cluster_when_at_most_k(spark, closes):
    history = [
        make_bar(f"S{i}", TRADING_DAYS[0], close) for i, close in enumerate(closes)
    ]
    clusters = collect_sorted_rows(cluster_listings(table(spark, history)), "cluster")
    assert len(clusters) == len(closes) and len(set(clusters)) == len(set(closes))


def test_bad_bars_score_high_and_real_price_moves_score_low(spark):
    rng = np.random.default_rng(10)
    past_days, (monday, tuesday, wednesday) = TRADING_DAYS[:-3], TRADING_DAYS[-3:]
    symbols = [f"S{i}" for i in range(20)]
    history = [
        make_bar(symbol, day, rng.normal(50, 0.3), int(rng.normal(900, 90)))
        for symbol in symbols
        for day in past_days
    ]
    # A market-wide 25% drop on the last day is valid, even though no later bar confirms it yet.
    valid_bars = [
        make_bar(symbol, day, 37.5 if day == wednesday else 50, 900)
        for symbol in symbols[3:]
        for day in TRADING_DAYS[-3:]
    ]
    valid_bars += [
        make_bar("S0", monday, 25, 1800),
        make_bar("S0", tuesday, 25, 1800),
        make_bar("S1", tuesday, 50, 900),
    ]
    valid_bars += [make_bar("S3", monday, 50, 5), make_bar("NEW", monday, 7)]
    reason_by_bad_bar = {
        make_bar("S1", monday, 500, 900): "price_jump",
        make_bar("S4", monday, 50, 900, high=505): "price_jump",
        make_bar("S2", monday, 50, 900_000_000): "volume_jump",
        make_bar("S2", tuesday, 50, 900, high=49): "bad_range",
        make_bar("S2", tuesday, 0, 900): "impossible_value",
        make_bar("S2", tuesday, 50, None): "missing_value",
        make_bar(None, tuesday): "unidentified",
    }
    landed_rows = [
        make_landed_row(1, line_no, "2017-02-01 22:00", row)
        for line_no, row in enumerate([*valid_bars, *reason_by_bad_bar])
    ]
    scored_df = score_bars(
        create_landed_df(spark, landed_rows), table(spark, history + EDGE_CASE_BARS)
    )
    scores = collect_sorted_rows(scored_df, "line_no", "score", "reason")
    assert [reason for _, _, reason in scores] == [None] * len(valid_bars) + list(
        reason_by_bad_bar.values()
    )
    assert max(score for _, score, _ in scores[: len(valid_bars)]) < 0.05
    assert min(score for _, score, _ in scores[len(valid_bars) :]) > 0.9


def test_mistyped_future_date_on_other_symbol_does_not_affect_scores(spark):
    history = [
        make_bar(symbol, day, 50) for symbol in "AB" for day in TRADING_DAYS[:-1]
    ]
    landed_df = create_landed_df(
        spark,
        [
            make_landed_row(
                1, 1, "2017-02-01 22:00", make_bar("A", TRADING_DAYS[-1], 500)
            )
        ],
    )
    scores = collect_sorted_rows(score_bars(landed_df, table(spark, history)))
    assert scores[0][-1] == "price_jump"
    assert (
        collect_sorted_rows(
            score_bars(
                landed_df, table(spark, [*history, make_bar("B", "2071-01-05", 50)])
            )
        )
        == scores
    )
