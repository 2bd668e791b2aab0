"""End-to-end CLI tests, from spooled files to published statistics."""

import os

import pytest

from barwright.cli import main
from barwright.schemas import LANDED_ROWS_SCHEMA
from tests.support import (
    make_bar,
    make_landed_row,
    as_price,
    collect_sorted_rows,
    table,
    write_lines,
)


def test_streaming_commands_populate_tables_from_inbox(spark, market):
    def run_command(command: str, *options: str) -> None:
        assert (
            main(
                [
                    command,
                    market.root,
                    "NYSE",
                    "--inbox",
                    market.path("inbox"),
                    *options,
                ]
            )
            == 0
        )

    closes = {"03-Jan-2017": 10, "04-Jan-2017": 11, "05-Jan-2017": 15}
    landed_rows = [
        make_landed_row(1, i, "2017-01-05 22:00", make_bar("A", None, close))
        for i, close in enumerate(closes.values())
    ]
    inbox_df = table(
        spark,
        [(*row[:5], raw_date, *row[6:]) for row, raw_date in zip(landed_rows, closes)],
        LANDED_ROWS_SCHEMA,
    )
    inbox_df.write.parquet(market.path("inbox"))
    run_command("quarantine")
    run_command("watch-statistics", "--first", "2017-01-01")
    run_command("watch-quotes")
    run_command("watch-breakouts", "--date", "2017-01-04")
    run_command("merge")
    run_command("keep-revisions")

    def read_column(table_name: str, column: str) -> list:
        return [
            value
            for (value,) in collect_sorted_rows(
                spark.read.parquet(market.path(table_name)), column
            )
        ]

    assert read_column("quarantine", "verdict") == ["unlisted"] * 3
    assert (
        read_column("history", "close")
        == read_column("revisions", "close")
        == [10, 11, 15]
    )
    assert read_column("statistics", "prev_close") == [10, 11]
    assert (read_column("quotes", "close"), read_column("leaders", "total_volume")) == (
        [15],
        [300],
    )
    assert read_column("alerts", "threshold") == [11]


def test_migration_accounts_for_every_line_and_is_idempotent(spark, market):
    def make_record(symbol: str, volume: int, trade_date: str = "2015-11-16") -> str:
        return f"{symbol},1,1,1,'-1.005--0.5',{volume},'1-99999999',1,1,'+2.5',1,1,'NYSE','{trade_date}'"

    # The invalid lines are synthetic test data.
    archive_dir = market.path("archive")
    lines = [
        make_record("A", 9),
        make_record("A", 10),
        make_record("A", 10),
        make_record("*", 1),
        "A,1",
    ]
    write_lines(f"{archive_dir}/xchange=NYSE/trade_date=2015-11-16/part-0", lines)
    write_lines(
        f"{archive_dir}/xchange=NYSE/trade_date=2015-11-31/part-0",
        [make_record("A", 1, "2015-11-31")],
    )
    for _ in range(2):
        assert (
            main(
                [
                    "migrate-records",
                    market.root,
                    "NYSE",
                    "--database",
                    market.database,
                    "--source",
                    archive_dir,
                ]
            )
            == 0
        )
    columns = "volume", "day_low", "day_high", "low_52w", "high_52w", "close_change_52w"
    assert collect_sorted_rows(market.catalog().read("daily_statistics"), *columns) == [
        (10, as_price(-1.01), -0.5, 1, None, 2.5)
    ]
    reject_reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            spark.read.parquet(market.path("unmigrated_records")), "fault"
        )
    ]
    assert reject_reasons == [
        "bad_date",
        "field_count",
        "missing_symbol",
        "superseded",
        "superseded",
    ]


def test_handles_relative_root_and_exchange_without_files(spark, market):
    write_lines(
        f"{market.folders('spool')['NYSE']}/prices.txt",
        ["A,05-Jan-2017,10,10,10,10,100"],
    )
    for command in ("collect", "load", "create-tables"):
        assert (
            main(
                [
                    command,
                    os.path.relpath(market.root),
                    "NYSE",
                    "NASDAQ",
                    "--database",
                    market.database,
                ]
            )
            == 0
        )
    assert collect_sorted_rows(
        market.catalog().read("history"), "xchange", "symbol"
    ) == [("NYSE", "A")]
    assert collect_sorted_rows(market.catalog().read("landing"), "symbol") == [("A",)]


def test_failed_step_returns_nonzero_exit_code(spark, market, caplog):
    options = [
        "--first",
        "2017-01-05",
        "--last",
        "2017-01-06",
        "--jdbc-url",
        "jdbc:derby:memory:missing",
    ]
    assert (
        main(["backfill", market.root, "NYSE", "--database", market.database, *options])
        == 1
    )
    assert "the step 'export to database' failed" in caplog.text


@pytest.mark.parametrize(
    "arguments", [["NYSE"], ["--date", "2017-01-05"], ["NYSE", "--date", "yesterday"]]
)
def test_rejects_missing_or_malformed_arguments(tmp_path, arguments):
    with pytest.raises(SystemExit):
        main(["records", str(tmp_path), *arguments])


def test_query_writes_result_to_output_path(spark, sample_data, tmp_path):
    assert (
        main(
            [
                "query",
                "trading_calendar",
                sample_data,
                "--output",
                str(tmp_path / "calendar"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "calendar")).count() > 500
