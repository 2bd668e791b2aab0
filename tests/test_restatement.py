"""Tests for how much data a statistics restatement reads and writes, and that edge-case rows do not affect it."""

from pathlib import Path

import pytest

from barwright.operators.sessions import newest_dates
from barwright.sources.tables import HistoryTable
from tests.support import (
    EDGE_CASE_BARS,
    make_bar,
    as_date,
    collect_sorted_rows,
    stop,
    table,
)

TRADING_DAYS = ["2016-11-30", "2016-12-01", "2016-12-30", "2017-01-03"]
EXISTING_BARS = [
    make_bar(symbol, day, xchange=exchange)
    for exchange in ("NASDAQ", "NYSE")
    for symbol in "AB"
    for day in TRADING_DAYS
]


def get_partition_dirs(paths) -> set[str]:
    return {"/".join(Path(path).parts[-3:-1]) for path in paths}


@pytest.mark.parametrize("by_month", [False, True], ids=["by_exchange", "by_month"])
def test_newest_dates_include_edge_case_rows_and_skip_emptied_partitions(
    spark, tmp_path, by_month
):
    history_table = HistoryTable(spark, str(tmp_path), by_month)
    assert history_table.newest_dates() == {}
    retained_bars = [
        *EXISTING_BARS,
        *EDGE_CASE_BARS,
        make_bar(None, "2017-01-04", volume=0),
        make_bar("A", None, xchange="UNDATED"),
    ]
    history_table.append(
        table(
            spark,
            [
                *retained_bars,
                make_bar("A", "2017-02-01"),
                make_bar("A", "2017-03-01", xchange="GONE"),
            ],
        )
    )
    history_table.rewrite(
        table(spark, retained_bars), ["NASDAQ", "NYSE", "UNDATED", "GONE"]
    )
    expected = {"NASDAQ": as_date("2017-01-03"), "NYSE": as_date("2017-01-04")}
    assert (
        history_table.newest_dates() == newest_dates(history_table.read()) == expected
    )
