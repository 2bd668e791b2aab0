"""Tests of report rows and schemas against hand-calculated results. All symbols and prices are synthetic."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barwright.operators import loading, monthly, profiles, quality, returns
from barwright.schemas import SYMBOL_FIELDS_SCHEMA, SYMBOLS_SCHEMA
from tests.support import (
    EDGE_CASE_BARS,
    assert_same_rows,
    make_bar,
    as_date,
    make_landed_row,
    create_landed_df,
    collect_sorted_rows,
    table,
)

RUN_DATE = "2017-02-01"


def assert_report(
    result_df: DataFrame, expected_ddl: str, expected_rows: list[tuple]
) -> None:
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(expected_ddl)
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected_rows)


def test_month_endpoints_return_full_bars_regardless_of_volume(spark):
    first_bar = make_bar("A", "2017-01-02", 20, 0, open=19, high=21, low=18)
    last_bar = make_bar("A", "2017-01-31", 15, 300)
    history = [
        first_bar,
        make_bar("A", "2017-01-16", 99),
        make_bar("A", "2017-01-31", 16, 200),
        last_bar,
    ]
    price_fields = [f"{name} decimal(9,2)" for name in ("open", "high", "low", "close")]
    endpoint_fields = [
        f"{prefix}_{field}"
        for prefix in ("first", "last")
        for field in ("date date", *price_fields, "volume long")
    ]
    assert_report(
        monthly.get_endpoint_bars(table(spark, history)),
        f"xchange string, symbol string, month string, {', '.join(endpoint_fields)}, change_pct double",
        [("NYSE", "A", "2017-01", *first_bar[2:], *last_bar[2:], 25.0)],
    )


def test_text_column_stats_count_characters_and_skip_nulls(spark):
    assert_report(
        profiles.profile_text_columns(
            table(
                spark,
                [("A", None), ("A", None), ("株式𝐙B", None)],
                SYMBOL_FIELDS_SCHEMA,
            )
        ),
        "column_name string, row_count long, null_count long, distinct_count long, avg_length double, max_length int",
        [("company", 3, 3, 0, None, None), ("symbol", 3, 0, 2, 2.0, 4)],
    )


def test_duplicate_key_reports_distinguish_exact_duplicates_from_versions(spark):
    history = [
        make_bar("A", RUN_DATE),
        make_bar("A", RUN_DATE),
        make_bar("A", RUN_DATE, None),
        make_bar("a", RUN_DATE),
        *EDGE_CASE_BARS[:3] * 2,
    ]
    assert_report(
        quality.find_duplicate_bar_keys(table(spark, history)),
        "xchange string, symbol string, trade_date date, row_count long, version_count long",
        [("NYSE", "A", as_date(RUN_DATE), 3, 2)],
    )
    symbol_rows = [
        ("NYSE", "A", "Acme"),
        ("NYSE", "A", "ACME"),
        ("NYSE", "A", None),
        ("NASDAQ", "A", "Acme"),
    ]
    assert_report(
        quality.find_duplicate_symbol_keys(
            table(spark, symbol_rows + [("NYSE", None, "Nobody")] * 2, SYMBOLS_SCHEMA)
        ),
        "xchange string, symbol string, row_count long, company_count long",
        [("NYSE", "A", 3, 2)],
    )


def test_reconcile_compares_latest_landed_row_with_all_stored_versions(spark):
    history = [
        make_bar("SAME", RUN_DATE, 1),
        make_bar("SAME", RUN_DATE, 2),
        make_bar("CHANGED", RUN_DATE),
        make_bar("ONLY", RUN_DATE),
        make_bar("A", "2017-01-31"),
    ]
    incoming_bars = [
        make_bar("SAME", RUN_DATE, 1),
        make_bar("CHANGED", RUN_DATE),
        make_bar("CHANGED", RUN_DATE, 11),
        make_bar("NEW", RUN_DATE),
        make_bar("NEWER", RUN_DATE),
    ]
    landed_df = create_landed_df(
        spark,
        [
            make_landed_row(1, line_number, RUN_DATE, row)
            for line_number, row in enumerate(incoming_bars)
        ],
    )
    assert_report(
        loading.reconcile(landed_df, table(spark, history)),
        "xchange string, trade_date date, new_keys long, same_keys long, changed_keys long, history_only_keys long",
        [("NYSE", as_date(RUN_DATE), 2, 1, 1, 1)],
    )


def test_betas_use_median_return_as_benchmark(spark):
    closes_by_symbol = {
        "FLAT": (100, 100, 100),
        "MARKET": (100, 110, 99),
        "TWICE": (100, 120, 96),
    }
    history = [
        make_bar(symbol, f"2017-01-0{3 + i}", close)
        for symbol, closes in closes_by_symbol.items()
        for i, close in enumerate(closes)
    ]
    assert_report(
        returns.compute_betas(table(spark, history + EDGE_CASE_BARS)),
        "xchange string, symbol string, pair_count long, beta double, correlation double",
        [
            ("NYSE", "FLAT", 2, 0.0, None),
            ("NYSE", "MARKET", 2, 1.0, 1.0),
            ("NYSE", "TWICE", 2, 2.0, 1.0),
        ],
    )


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    closes_by_symbol = {"A": (10, 10, 5, 0, 20, 10), "RISING": (1, 2)}
    history = [
        make_bar(symbol, f"2017-01-0{1 + i}", close)
        for symbol, closes in closes_by_symbol.items()
        for i, close in enumerate(closes)
    ]
    assert_report(
        returns.compute_max_drawdowns(table(spark, history + EDGE_CASE_BARS)),
        "xchange string, symbol string, peak_date date, peak_close decimal(9,2), "
        "trough_date date, trough_close decimal(9,2), drawdown double",
        [
            ("NYSE", "A", as_date("2017-01-01"), 10, as_date("2017-01-03"), 5, 0.5),
            ("NYSE", "RISING", as_date("2017-01-01"), 1, as_date("2017-01-01"), 1, 0.0),
        ],
    )
