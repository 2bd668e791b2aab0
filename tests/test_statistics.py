"""Tests for the daily statistics, checked against hand-computed values and a pure-Python reference."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from barwright.operators.sessions import compute_session_anchors
from tests.support import make_bar, as_date, in_order, collect_sorted_rows, table

RUN_DATE = "2017-02-01"
EXAMPLE_BARS = [
    make_bar("AAA", "2016-01-27", 5, 100, high=99, low=1),
    make_bar("AAA", "2016-02-01", 8, 1000, high=8.5, low=7.5),
    make_bar("AAA", "2016-07-15", 9, 2000, high=15, low=8.8),
    make_bar("AAA", "2016-12-14", 10, 3000),
    make_bar("AAA", "2017-01-03", 10.5, 4000),
    make_bar("AAA", "2017-01-20", 11, 5000),
    make_bar("AAA", "2017-01-23", 11, 0),
    make_bar("AAA", "2017-01-31", 11.5, 6000),
    make_bar("AAA", "2017-02-01", 12, 7002, open=11.5, high=12.3, low=11.4),
    make_bar("AAA", "2017-02-02", 40, 9000, high=50),
    make_bar("BBB", "2017-01-31", 19.5, 100, high=20, low=19),
    make_bar("BBB", "2017-02-01", 19.75, 101, open=19.5, high=20.25, low=19.25),
    make_bar("CCC", "2017-01-20", 3, 90),
    make_bar("CCC", "2017-02-01", 3, 50),
    make_bar("DDD", "2017-01-31", 0.5, 5),
    make_bar("DDD", "2017-02-01", 0.5, 0),
    make_bar("AAA", "2017-01-23", 100, 700, xchange="NASDAQ"),
]
EXPECTED_RECORDS = [
    "AAA,11.50,11.50,12.00,'11.40-12.30',7002,'7.5-15.0',0000005501,0000006001,'+50.00',000010.67,000011.00",
    "BBB,19.50,19.50,19.75,'19.25-20.25',101,'19.0-20.25',0000000101,0000000101,'+0.00',000019.63,000019.63",
]


def test_anchor_lookback_is_limited_to_370_days(spark):
    history = [
        make_bar("A", RUN_DATE),
        make_bar("A", "2016-01-28"),
        make_bar("A", RUN_DATE, xchange="X"),
        make_bar("A", "2016-01-27", xchange="X"),
    ]
    anchors_df = compute_session_anchors(table(spark, history), [365]).filter(
        f"trade_date = '{RUN_DATE}'"
    )
    assert collect_sorted_rows(anchors_df, "xchange", "anchor_date", "found") == [
        ("NYSE", as_date("2016-01-28"), True),
        ("X", as_date("2016-02-02"), False),
    ]


def brute_force_statistics(bars: list[tuple]) -> list[tuple]:
    def round_half_up(value: Decimal, precision: str) -> Decimal:
        return value.quantize(Decimal(precision), ROUND_HALF_UP)

    sessions = {row[2] for row in bars}
    results = []
    for exchange, symbol, trade_date, open_price, high, low, close, volume in bars:
        bars_by_date = {row[2]: row for row in bars if row[1] == symbol}
        anchors = {
            lookback: max(
                (
                    session
                    for session in sessions
                    if lookback <= (trade_date - session).days <= 370
                ),
                default=trade_date - timedelta(lookback),
            )
            for lookback in (1, 9, 29, 49, 199, 365)
        }
        if anchors[1] not in bars_by_date:
            continue
        windows = {
            lookback: [
                row
                for day, row in bars_by_date.items()
                if start_date <= day <= trade_date
            ]
            for lookback, start_date in anchors.items()
        }
        avg_volumes = [
            round_half_up(
                Decimal(sum(row[7] for row in windows[lookback]))
                / len(windows[lookback]),
                "1",
            )
            for lookback in (29, 9)
        ]
        moving_avgs = [
            round_half_up(
                sum(row[6] for row in windows[lookback]) / len(windows[lookback]),
                "0.01",
            )
            for lookback in (199, 49)
        ]
        start_close = (
            bars_by_date[anchors[365]][6] if anchors[365] in bars_by_date else close
        )
        range_52w = [
            min(row[5] for row in windows[365]),
            max(row[4] for row in windows[365]),
        ]
        change_52w = round_half_up(100 * (close - start_close) / start_close, "0.01")
        daily_values = [
            bars_by_date[anchors[1]][6],
            open_price,
            close,
            low,
            high,
            volume,
        ]
        results.append(
            (
                exchange,
                symbol,
                trade_date,
                *daily_values,
                *range_52w,
                *avg_volumes,
                change_52w,
                *moving_avgs,
            )
        )
    return in_order(results)


@pytest.fixture(scope="module")
def five_years() -> list[tuple]:
    """Return sparse bars around 1970, where epoch days change sign, with a trading halt of over a year."""
    rng = random.Random(5)
    days = [
        date(1967, 6, 1) + timedelta(offset)
        for offset in range(1900)
        if rng.random() < 0.3 and not 1100 < offset < 1480
    ]
    return [
        make_bar(
            symbol,
            day,
            rng.randint(1, 999) / 4,
            rng.randint(1, 9),
            high=rng.gauss(9, 99),
            low=rng.gauss(9, 99),
        )
        for day in days
        for symbol, trade_probability in (("A", 1), ("B", 0.6), ("C", 0.1))
        if rng.random() < trade_probability
    ]
