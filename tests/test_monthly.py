"""Tests for the monthly reports and their output files."""

import pytest

from barwright.operators import monthly
from barwright.plans.reports import write_monthly_reports
from tests.support import make_bar, read_output_lines, collect_sorted_rows, table

JANUARY_BARS = [
    make_bar("AAA", "2016-12-30", 99, 999_999),
    make_bar("AAA", "2017-01-03", 10, 4000, open=8),
    make_bar("AAA", "2017-01-31", 11, 0),
    make_bar("BBB", "2017-01-31", 19.5, 100, open=20),
    make_bar("C,C ", "2017-01-03", 4, 10),
    make_bar("C,C ", "2017-01-20", 3, 90, open=4),
    make_bar("DDD", "2017-01-03", 0, 0),
    make_bar("DDD", "2017-01-31", 0.5, 5, open=0.01),
    make_bar("AAA", "2017-01-03", 100, 700, xchange="NASDAQ"),
]


def test_report_files_are_in_rank_order(spark, tmp_path):
    write_monthly_reports(
        table(spark, JANUARY_BARS), str(tmp_path), "NYSE", "2017-01", count=4
    )

    def read_report(name: str) -> list[str]:
        return [
            line.removeprefix("NYSE,2017-01,")
            for line in read_output_lines(tmp_path / "NYSE" / "2017-01" / name)
        ]

    assert read_report(monthly.HIGH_VOLUME_REPORT) == [
        "AAA,4000",
        "BBB,100",
        '"C,C ",100',
        "DDD,5",
    ]
    assert read_report(monthly.LOW_VOLUME_REPORT) == [
        "DDD,5",
        "BBB,100",
        '"C,C ",100',
        "AAA,4000",
    ]
    assert read_report(monthly.HIGH_CHANGE_REPORT) == [
        '"C,C ",25.0',
        "BBB,0.0",
        "AAA,-10.0",
        "DDD,*",
    ]
    assert read_report(monthly.LOW_CHANGE_REPORT) == [
        "DDD,*",
        "AAA,-10.0",
        "BBB,0.0",
        '"C,C ",25.0',
    ]
    assert read_report(monthly.HIGH_INTRADAY_CHANGE_REPORT) == [
        "AAA,2017-01-03,8.00,10.00,25.00",
        "AAA,2017-01-31,11.00,11.00,0.00",
        '"C,C ",2017-01-03,4.00,4.00,0.00',
        "BBB,2017-01-31,20.00,19.50,-2.50",
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["NYSE"]

    write_monthly_reports(
        table(spark, JANUARY_BARS[:1]), str(tmp_path), "NYSE", "2017-01"
    )
    assert read_output_lines(tmp_path) == []


@pytest.mark.parametrize(
    "exchange, month",
    [("NYSE", "2017-13"), ("NYSE", "2017-1"), ("NYSE", None), ("a/b", "2017-01")],
)
def test_rejects_invalid_exchange_or_month(spark, tmp_path, exchange, month):
    with pytest.raises(ValueError):
        write_monthly_reports(
            table(spark, JANUARY_BARS), str(tmp_path), exchange, month
        )


def test_changes_equal_as_doubles_are_ranked_by_exact_value(spark):
    closes = {
        "A": (9_999_999.98, 0.01),
        "B": (9_999_999.99, 0.01),
        "C": (3, 1),
        "D": (6, 2),
    }
    history = [
        make_bar(symbol, f"2017-01-0{3 + i}", close)
        for symbol in closes
        for i, close in enumerate(closes[symbol])
    ]
    ranked = collect_sorted_rows(
        monthly.get_top_changes(table(spark, history), highest=True),
        "position",
        "symbol",
        "change_pct",
    )
    assert [symbol for _, symbol, _ in ranked] == ["B", "A", "C", "D"]
    assert ranked[0][2] == ranked[1][2]


def test_rollup_totals_match_at_every_level(spark):
    totals_df = (
        monthly.compute_volume_rollup(table(spark, JANUARY_BARS * 2))
        .groupBy("level")
        .sum()
    )
    assert collect_sorted_rows(totals_df) == [
        (level, 9, 7, 1_004_904)
        for level in ("all", "exchange", "exchange_month", "symbol_month")
    ]
