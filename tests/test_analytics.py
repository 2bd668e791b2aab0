"""Tests for analytics that SQL cannot express, checked against brute-force results on synthetic bars."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from barwright.operators.peers import find_correlated_peers, build_return_vectors
from barwright.operators.profiles import (
    approx_active_symbols,
    approx_column_stats,
    approx_volume_quantiles,
)
from barwright.operators.quality import suggest_bar_repairs
from barwright.operators.returns import find_return_outliers
from barwright.operators.signals import compute_exponential_averages
from barwright.operators.splits import (
    adjust_for_splits,
    compute_adjusted_statistics,
    resolve_announced_splits,
    compare_splits,
    detect_splits,
)
from barwright.schemas import BARS_SCHEMA, SPLIT_NOTICES_SCHEMA
from tests.support import (
    EDGE_CASE_BARS,
    assert_same_rows,
    make_bar,
    as_date,
    as_price,
    collect_sorted_rows,
    table,
    make_bars_from_returns,
    weekdays,
)


def compute_daily_returns(bars: list[tuple]) -> dict:
    return {
        curr[2]: float((curr[6] - prev[6]) / prev[6])
        for prev, curr in zip(bars, bars[1:])
    }


def test_iterative_sigma_clipping_finds_masked_outliers(spark):
    rng = random.Random(1)
    days = weekdays("2016-01-04", 150)
    jumps = {20: 9.0, 60: 0.9, 100: -0.15}
    bars_by_symbol = {
        "JUMPY": make_bars_from_returns(
            "JUMPY", days, [jumps.get(i, rng.gauss(0, 0.01)) for i in range(150)]
        ),
        "FLAT": make_bars_from_returns("FLAT", days, [0] * 150),
        "SHORT": make_bars_from_returns("SHORT", days[:2], [0, 5]),
    }
    expected = []
    for symbol, bars in bars_by_symbol.items():
        remaining, iteration = compute_daily_returns(bars), 0
        while len(remaining) >= 2:
            iteration += 1
            mean, threshold = statistics.mean(remaining.values()), 4 * statistics.stdev(
                remaining.values()
            )
            outlier_dates = [
                day for day, value in remaining.items() if abs(value - mean) > threshold
            ]
            if not outlier_dates:
                break
            expected += [
                ("NYSE", symbol, day, remaining.pop(day), iteration)
                for day in outlier_dates
            ]
    assert max(row[4] for row in expected) == 3
    history = [row for bars in bars_by_symbol.values() for row in bars]
    assert_same_rows(
        collect_sorted_rows(
            find_return_outliers(table(spark, history * 2 + EDGE_CASE_BARS))
        ),
        expected,
    )


def test_exponential_averages_stay_accurate_over_decades(spark):
    rng = random.Random(2)
    bars = [
        make_bar("A", day, rng.choice([-3, 0, 0.01, 50, 9_999_999.99]))
        for day in weekdays("1990-01-01", 6_000)
    ]
    expected = []
    fast_ema = float(bars[0][6])
    slow_ema = float(bars[0][6])
    for row in bars:
        fast_ema = (2 * float(row[6]) + fast_ema) / 3
        slow_ema = (2 * float(row[6]) + 199 * slow_ema) / 201
        expected.append((row[2], fast_ema, slow_ema))
    ema_df = compute_exponential_averages(table(spark, bars + EDGE_CASE_BARS), [2, 200])
    assert_same_rows(
        collect_sorted_rows(ema_df, "trade_date", "ema_2", "ema_200"), expected
    )


@pytest.fixture(scope="module")
def sector_market() -> dict[str, list[tuple]]:
    """Return bars by symbol: a third track one index, a third form correlated pairs, and the rest are independent."""
    rng = np.random.default_rng(6)
    days = weekdays("2016-01-04", 45)
    index_returns = rng.normal(0, 0.02, 45)
    trends = [index_returns] * 60 + [
        pair_trend for pair_trend in rng.normal(0, 0.02, (30, 45)) for _ in range(2)
    ]
    symbol_returns = [
        *(trend + rng.normal(0, 0.005, 45) for trend in trends),
        *rng.normal(0, 0.05, (60, 45)),
    ]
    bars_by_symbol = {
        f"S{i}": make_bars_from_returns(f"S{i}", days, returns)
        for i, returns in enumerate(symbol_returns)
    }
    return bars_by_symbol | {
        "YOUNG": make_bars_from_returns("YOUNG", days[:25], index_returns)
    }


@pytest.mark.parametrize("tile_rows", [3, 24, 2_000])
def test_correlated_peers_have_no_false_positives_and_high_recall(
    spark, sector_market, tile_rows
):
    vectors = {
        symbol: np.clip([*compute_daily_returns(bars).values()], -0.1, 0.1)
        for symbol, bars in sector_market.items()
    }
    unit_vectors = {
        symbol: vector / np.linalg.norm(vector)
        for symbol, vector in vectors.items()
        if np.count_nonzero(vector) >= 30
    }
    expected = {
        (a, b): unit_vectors[a] @ unit_vectors[b]
        for a in unit_vectors
        for b in unit_vectors
        if a != b and unit_vectors[a] @ unit_vectors[b] >= 0.9
    }
    history_df = table(
        spark, [row for bars in sector_market.values() for row in bars] + EDGE_CASE_BARS
    )

    actual = collect_sorted_rows(
        find_correlated_peers(history_df, tile_rows=tile_rows),
        "symbol",
        "peer_symbol",
        "similarity",
    )
    assert all(
        math.isclose(similarity, expected[symbol, peer])
        for symbol, peer, similarity in actual
    )
    assert len({row[:2] for row in actual}) == len(actual)
    assert max(Counter(row[0] for row in actual).values()) == 5
    assert len(actual) >= 0.99 * sum(
        min(count, 5) for count in Counter(symbol for symbol, _ in expected).values()
    )


def test_packed_vectors_use_less_than_half_the_unpacked_size(spark, sector_market):
    vectors = collect_sorted_rows(
        build_return_vectors(table(spark, sector_market["S0"] + sector_market["S70"])),
        "vector",
    )
    assert len(vectors) == 2 and all(len(vector) < 44 * 6 for vector, in vectors)


def test_packed_vectors_are_lossless_for_extreme_prices_and_dates(spark):
    rng = random.Random(8)
    days = weekdays("1969-11-03", 120)
    closes = [rng.choice([0.01, 0.02, 50, 51, 9_500_000, 9_999_999.99]) for _ in days]
    bar_series = [
        [make_bar(symbol, *day_and_close) for day_and_close in zip(days[:end], closes)]
        for symbol, end in (("A", 120), ("B", 110))
    ]
    long_vector, short_vector = (
        np.clip([*compute_daily_returns(bars).values()], -0.1, 0.1)
        for bars in bar_series
    )
    cosine = np.linalg.norm(short_vector) / np.linalg.norm(long_vector)
    actual = collect_sorted_rows(
        find_correlated_peers(table(spark, sum(bar_series, []))),
        "symbol",
        "peer_symbol",
        "similarity",
    )
    assert_same_rows(actual, [("A", "B", cosine), ("B", "A", cosine)])


def test_detects_and_adjusts_splits_but_ignores_crashes_and_bad_prices(spark):
    days = weekdays("2016-01-04", 60)

    def make_series(symbol: str, get_fields) -> list[tuple]:
        return [make_bar(symbol, day, **get_fields(i)) for i, day in enumerate(days)]

    def get_double_split_fields(i: int) -> dict:
        shares = 1 if i < 20 else 3 if i < 40 else 0.3
        return {"close": 90 / shares, "volume": int(1000 * shares)}

    def get_crash_fields(i: int) -> dict:
        return {
            "close": 40 if i < 30 else 20,
            "open": 40 if i <= 30 else 20,
            "high": 40,
            "volume": 1 + i,
        }

    history = [
        *make_series("SPLIT", get_double_split_fields),
        *make_series("CRASH", get_crash_fields),
        *make_series("GAP", lambda i: {"close": 40 if i < 30 else 21}),
        *make_series("QUIET", lambda i: {"close": 40 if i < 30 else 20.1}),
        *make_series(
            "SLIP",
            lambda i: {
                "close": 400 if i == 30 else 40,
                "volume": 1000 if i < 30 else 10,
            },
        ),
        *make_series(
            "PENNY",
            lambda i: {
                "close": 0.02 if i < 30 else 0.01,
                "volume": 100 if i < 30 else 200,
            },
        ),
    ]
    history_df = table(spark, history * 2 + EDGE_CASE_BARS)
    splits_df = detect_splits(history_df)
    assert collect_sorted_rows(
        splits_df, "symbol", "trade_date", "new_shares", "old_shares"
    ) == [
        ("QUIET", days[30], 2, 1),
        ("SPLIT", days[20], 3, 1),
        ("SPLIT", days[40], 1, 10),
    ]
    adjusted = collect_sorted_rows(
        adjust_for_splits(history_df, splits_df), *BARS_SCHEMA.names
    )
    assert {row[3:] for row in adjusted if row[1] == "SPLIT"} == {
        (*[as_price(300)] * 4, 300)
    }
    assert {row for row in history if row[1] not in ("SPLIT", "QUIET")} <= set(adjusted)


def test_adjusted_statistics_use_share_basis_as_of_run_date(spark):
    days = weekdays("2016-01-04", 300)
    shares = [1] * 200 + [2] * 90 + [6] * 10
    history_df = table(
        spark,
        [
            make_bar("A", day, 120 / count, 100 * count)
            for day, count in zip(days, shares)
        ]
        + EDGE_CASE_BARS,
    )
    columns = ["close", "low_52w", "high_52w", "moving_avg_200d", "close_change_52w"]
    assert collect_sorted_rows(
        compute_adjusted_statistics(history_df, "NYSE", days[285]), *columns
    ) == [(60, 60, 60, 60, 0)]


def test_detects_uncommon_split_ratios_exactly(spark):
    days = weekdays("2016-01-04", 20)
    ratios = [(1, 12), (1, 40), (2, 3), (4, 3), (5, 4), (9, 1), (17, 1)]
    history = [
        make_bar(
            f"{new_shares}:{old_shares}",
            day,
            36 * old_shares / new_shares if i >= 10 else 36,
        )
        for new_shares, old_shares in ratios
        for i, day in enumerate(days)
    ]
    actual = collect_sorted_rows(
        detect_splits(table(spark, history)),
        "new_shares",
        "old_shares",
        "trade_date",
        "confirmed",
    )
    assert actual == [(*ratio, days[10], True) for ratio in ratios]


def test_adjusts_for_splits_at_both_ends_of_52_week_window(spark):
    days = weekdays("2016-01-04", 300)
    run_date, year_ago = days[-1], days[-262]
    history = [make_bar("TODAY", day, 18 if day == run_date else 36) for day in days]
    history += [make_bar("SLIP", day, 360 if day == run_date else 36) for day in days]
    history += [
        make_bar("EARLY", day, 36 if day <= year_ago else 18)
        for day in days[:20] + days[-262:]
    ]
    columns = ["symbol", "prev_close", "high_52w", "unconfirmed_split"]
    assert collect_sorted_rows(
        compute_adjusted_statistics(table(spark, history), "NYSE", run_date), *columns
    ) == [
        ("EARLY", 18, 18, False),
        ("SLIP", 36, 360, False),
        ("TODAY", 18, 18, True),
    ]


def test_compares_detected_splits_with_active_notices(spark):
    days = weekdays("2016-01-04", 20)
    history_df = table(
        spark,
        [
            make_bar(symbol, day, 20 if day >= days[10] else 40)
            for symbol in "ABC"
            for day in days
        ],
    )
    announcements = [
        (1, "A", days[3], 2, 1, False),
        (1, "A", as_date("2016-01-16"), 200, 100, False),
        (2, "B", days[10], 2, 1, False),
        (3, "B", as_date("2016-01-17"), 1, 2, False),
        (4, "C", days[10], 2, 1, False),
        (4, "C", days[10], 2, 1, True),
        (5, "C", days[15], 3, 1, False),
        (6, "C", days[0], 3, 1, False),
        (7, "C", days[5], 0, 1, False),
        (8, "C", None, 2, 1, False),
    ]
    notices = [
        (i, action_id, datetime(2016, 1, 1), "NYSE", *rest)
        for i, (action_id, *rest) in enumerate(announcements)
    ]
    comparison_df = compare_splits(
        resolve_announced_splits(
            history_df, table(spark, notices, SPLIT_NOTICES_SCHEMA)
        ),
        detect_splits(history_df),
    )
    assert collect_sorted_rows(comparison_df.drop("xchange")) == [
        ("A", days[10], 200, 100, 2, 1, "matched"),
        ("B", days[10], 1, 2, 2, 1, "other_terms"),
        ("C", days[10], None, None, 2, 1, "unannounced"),
        ("C", days[15], 3, 1, None, None, "undetected"),
    ]


def test_suggests_only_unambiguous_repairs(spark):
    # These corrupted bars are synthetic test data.
    history = [
        make_bar("SWAP", "2017-01-03", 10, high=9, low=11),
        make_bar("SLIP", "2017-01-03", 1050, open=10, high=11, low=9),
        make_bar("WIDE", "2017-01-03", 1000, open=10, high=100, low=10),
        make_bar("LOST", "2017-01-03", 37, open=10, high=11, low=9),
        make_bar("GOOD", "2017-01-03"),
        make_bar("HIGH", "2017-01-03", high=1.05),
        make_bar("HIGH", "2017-01-04", high=105),
        make_bar("LOW", "2017-01-03", low=95),
    ]
    assert collect_sorted_rows(
        suggest_bar_repairs(table(spark, history * 2 + EDGE_CASE_BARS))
    ) == [
        (*make_bar("HIGH", "2017-01-03", high=10.5), "slipped_high"),
        (*make_bar("HIGH", "2017-01-04", high=10.5), "slipped_high"),
        (*make_bar("LOW", "2017-01-03", low=9.5), "slipped_low"),
        (
            *make_bar("SLIP", "2017-01-03", 10.5, open=10, high=11, low=9),
            "slipped_close",
        ),
        (*make_bar("SWAP", "2017-01-03", 10, high=11, low=9), "swapped_range"),
    ]


@pytest.fixture(scope="module")
def churning_market() -> list[tuple]:
    """Return bars for irregularly spaced sessions with a changing set of symbols."""
    rng = random.Random(7)
    days = [day for day in weekdays("1969-06-02", 500) if rng.random() < 0.08]
    return [
        make_bar(
            f"S{symbol_id}",
            day,
            rng.randint(1, 99_999) / 100,
            int(10 ** rng.uniform(0, 10)),
        )
        for i, day in enumerate(days)
        for symbol_id in rng.sample(
            range(i * 300, i * 300 + 2_000), rng.choice([1, 20, 1_500])
        )
    ]


def is_within_tolerance(estimate: int, values) -> bool:
    exact_count = len(set(values))
    return abs(estimate - exact_count) <= 0.03 * exact_count


def test_approx_active_symbols_are_within_tolerance(spark, churning_market):
    estimates = collect_sorted_rows(
        approx_active_symbols(table(spark, churning_market * 2 + EDGE_CASE_BARS))
    )
    assert [row[1] for row in estimates] == sorted({row[2] for row in churning_market})
    for _, trade_date, *counts in estimates:
        for window_days, estimate in zip((1, 30, 365), counts):
            assert is_within_tolerance(
                estimate,
                (
                    row[1]
                    for row in churning_market
                    if 0 <= (trade_date - row[2]).days < window_days
                ),
            )


def test_approx_column_stats_are_within_tolerance(spark, churning_market):
    history = [
        *churning_market,
        *EDGE_CASE_BARS,
        make_bar("", None, None, None, xchange="EMPTY"),
    ]
    profiles = collect_sorted_rows(
        approx_column_stats(table(spark, history), "xchange")
    )
    assert len(profiles) == 14
    for exchange, column, row_count, null_count, estimate in profiles:
        values = [
            row[BARS_SCHEMA.names.index(column)]
            for row in history
            if row[0] == exchange
        ]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert is_within_tolerance(
            estimate, (value for value in values if value is not None)
        )


def test_volume_quantiles_are_observed_values_within_rank_error(spark, churning_market):
    volumes_by_month = defaultdict(list)
    for row in churning_market:
        volumes_by_month[f"{row[2]:%Y-%m}"].append(row[7])
    estimates = collect_sorted_rows(
        approx_volume_quantiles(table(spark, churning_market * 2 + EDGE_CASE_BARS))
    )
    assert [row[1:3] for row in estimates] == [
        (month, len(volumes_by_month[month])) for month in sorted(volumes_by_month)
    ]
    for _, month, bar_count, *quantiles in estimates:
        ranked = list(enumerate(sorted(volumes_by_month[month]), 1))
        for probability, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert estimate in {
                volume
                for rank, volume in ranked
                if abs(rank - probability * bar_count) <= bar_count / 1000 + 1
            }


def test_volume_quantiles_preserve_values_beyond_double_precision(spark):
    assert collect_sorted_rows(
        approx_volume_quantiles(
            table(spark, [make_bar("A", "2017-01-03", volume=2**53 + 1)]), [50]
        )
    ) == [("NYSE", "2017-01", 1, 2**53 + 1)]
