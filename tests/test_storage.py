"""Tests for stored tables and their maintenance jobs, with a focus on recovery from partial failures."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from barwright.plans import maintenance
from barwright.plans.revisions import RevisionTable
from barwright.schemas import BARS_SCHEMA, SYMBOLS_SCHEMA
from barwright.sources import files
from barwright.sources.partitioned import PartitionedTable
from barwright.sources.tables import HistoryTable, null_key_table
from tests.support import (
    Stopped,
    make_bar,
    list_data_files,
    as_date,
    in_order,
    make_landed_row,
    create_landed_df,
    collect_sorted_rows,
    stop,
    table,
)

STORED_BARS = [
    make_bar("A", "2016-12-30"),
    make_bar("A", "2017-01-03", 1),
    make_bar("A", "2017-01-03", 2),
    make_bar("B", "2017-01-03"),
    make_bar("B", "2017-01-03"),
    make_bar(None, "2017-01-03"),
    make_bar("A", None),
    make_bar("A", "2017-01-03", xchange="NASDAQ"),
]
CORRECTIONS = [
    make_landed_row(9, 1, "2017-01-04 10:00", make_bar("A", "2017-01-03", 7)),
    make_landed_row(1, 1, "2017-01-04 11:00", make_bar("A", "2017-01-03", 8)),
    make_landed_row(1, 2, "2017-01-04 11:00", make_bar("A", "2017-01-03", None)),
    make_landed_row(1, 3, "2017-01-04 11:00", make_bar("C", "2017-02-01")),
    make_landed_row(1, 4, "2017-01-04 11:00", make_bar("A", None, 99)),
]
MERGED_BARS = in_order(
    [
        STORED_BARS[0],
        *STORED_BARS[3:],
        make_bar("A", "2017-01-03", None),
        make_bar("C", "2017-02-01"),
    ]
)


def simulate_crash_during_commit(table: PartitionedTable, _, partitions) -> None:
    """Simulate the worst-case crash: Spark has deleted the old partitions but not yet moved the new ones into place."""
    for partition in partitions:
        shutil.rmtree(table.folder(partition), ignore_errors=True)
    raise Stopped


@pytest.fixture(params=[False, True], ids=["by_exchange", "by_month"])
def history(request, spark, tmp_path) -> HistoryTable:
    root = str(tmp_path / "history")
    HistoryTable(spark, root, by_month=request.param).append(table(spark, STORED_BARS))
    reopened = HistoryTable(spark, root, by_month=not request.param)
    assert reopened.by_month == request.param
    return reopened


def test_history_reads_filter_by_date_and_exchange(history):
    assert collect_sorted_rows(
        history.read({"NYSE": (as_date("2016-12-15"), as_date("2017-01-02"))})
    ) == [STORED_BARS[0]]
    assert collect_sorted_rows(
        history.read_days([("NYSE", None), ("NASDAQ", as_date("2017-01-03"))])
    ) == in_order(STORED_BARS[-2:])
    assert collect_sorted_rows(history.read_exchanges(["NASDAQ", "UNKNOWN"])) == [
        STORED_BARS[-1]
    ]


def test_merge_rewrites_only_affected_partitions(spark, history):
    unaffected_files = [
        path
        for path in list_data_files(history.root)
        if "NASDAQ" in str(path) or "2016-12" in str(path)
    ]
    maintenance.merge_corrections(history, create_landed_df(spark, CORRECTIONS))
    assert collect_sorted_rows(history.read()) == MERGED_BARS
    assert all(path.exists() for path in unaffected_files)
    assert list((Path(history.root) / "_rewrites").iterdir()) == []


def test_single_correction_rewrites_one_month_partition_in_one_write(
    spark, market, monkeypatch
):
    history = market.history()
    original_save = DataFrameWriter.save
    writes = []
    history.append(table(spark, STORED_BARS))
    files_before = list_data_files(history.root)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda *args, **kwargs: writes.append(original_save(*args, **kwargs)),
    )
    maintenance.merge_corrections(history, create_landed_df(spark, CORRECTIONS[:1]))
    assert len(writes) == 1
    assert {path.parts[-3:-1] for path in files_before if not path.exists()} == {
        ("xchange=NYSE", "month=2017-01-01")
    }
    (superseded_dir,) = Path(history.root, "_superseded").iterdir()
    assert collect_sorted_rows(
        spark.read.parquet(f"{superseded_dir}/*/*"), "symbol"
    ) == in_order((row[1],) for row in STORED_BARS[1:6])


def test_stored_calendar_reflects_appends_and_upserts(spark, history):
    date_ranges = {"NYSE": (as_date("2016-12-31"), as_date("2017-02-28"))}
    for _ in range(2):
        assert history.sessions(date_ranges) == [("NYSE", as_date("2017-01-03"))]
    history.append(
        table(
            spark,
            [
                make_bar("A", "2017-01-04"),
                make_bar("A", "2017-01-05", volume=0),
                make_bar("A", "2017-03-01"),
            ],
        )
    )
    assert history.sessions(date_ranges) == [
        ("NYSE", as_date("2017-01-03")),
        ("NYSE", as_date("2017-01-04")),
    ]
    history.upsert(table(spark, [make_bar("A", "2017-01-04", volume=0)]))
    assert history.sessions(date_ranges) == [("NYSE", as_date("2017-01-03"))]


def test_rewrite_interrupted_during_commit_loses_no_data(spark, market, monkeypatch):
    symbols = market.symbols()
    symbol_rows = [("NYSE", "A", "Old"), ("NYSE", "B", "New")]
    symbols.append(table(spark, symbol_rows[:1], SYMBOLS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "_overwrite", simulate_crash_during_commit)
        symbols.rewrite(
            symbols.read().union(table(spark, symbol_rows[1:], SYMBOLS_SCHEMA))
        )
    assert collect_sorted_rows(symbols.read()) == symbol_rows
    symbols.append(table(spark, [], SYMBOLS_SCHEMA))
    assert (
        collect_sorted_rows(spark.read.parquet(symbols.root), *SYMBOLS_SCHEMA.names)
        == symbol_rows
    )


@pytest.mark.parametrize("moves", [0, 1])
def test_interrupted_merge_recovers_without_data_loss(
    spark, history, monkeypatch, moves
):
    side_effects = iter([files.move] * moves + [stop])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "move", lambda *args: next(side_effects)(*args))
        maintenance.merge_corrections(history, create_landed_df(spark, CORRECTIONS))
    assert collect_sorted_rows(HistoryTable(spark, history.root).read()) == MERGED_BARS

    maintenance.merge_corrections(history, create_landed_df(spark, CORRECTIONS))
    history.append(table(spark, [make_bar("D", "2017-01-03")]))
    assert collect_sorted_rows(
        spark.read.parquet(history.root), *BARS_SCHEMA.names
    ) == in_order([*MERGED_BARS, make_bar("D", "2017-01-03")])


def test_rewrite_with_failing_query_leaves_table_unchanged(history):
    with pytest.raises(Exception, match="unreadable"):
        history.rewrite(
            history.read().filter("assert_true(volume < 0, 'unreadable') IS NULL"),
            ["NYSE"],
        )
    assert collect_sorted_rows(history.read()) == in_order(STORED_BARS)
    assert list((Path(history.root) / "_rewrites").iterdir()) == []


def test_interrupted_compaction_recovers_without_data_loss(
    spark, history, tmp_path, monkeypatch
):
    def compact() -> None:
        maintenance.compact(history, "NYSE", str(tmp_path / "unkeyed"))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "rewrite", stop)
        compact()
    assert collect_sorted_rows(history.read()) == in_order(STORED_BARS)
    for _ in range(2):
        compact()
        assert collect_sorted_rows(history.read()) == in_order(
            [STORED_BARS[0], STORED_BARS[2], STORED_BARS[3], STORED_BARS[-1]]
        )
        assert collect_sorted_rows(
            null_key_table(spark, str(tmp_path / "unkeyed")).read(), *BARS_SCHEMA.names
        ) == in_order(STORED_BARS[5:7])


def test_append_ignores_temporary_files_from_killed_job(spark, market):
    history = market.history()
    history.append(table(spark, STORED_BARS[:1]))
    stale_task_dir = (
        Path(history.root)
        / "_temporary"
        / "0"
        / "task_201701010000_0001_m_000000"
        / "xchange=NYSE"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        list_data_files(history.root)[0], stale_task_dir / "part-00000-killed.parquet"
    )
    history.append(table(spark, STORED_BARS[1:2]))
    assert collect_sorted_rows(history.read()) == in_order(STORED_BARS[:2])


def test_symbol_refresh_replaces_lists_of_configured_exchanges(spark, market):
    symbols = market.symbols()
    symbols.append(
        table(
            spark,
            [("NYSE", "A", "Old"), ("NASDAQ", "B", "Gone"), ("OTHER", "C", "Kept")],
            SYMBOLS_SCHEMA,
        )
    )
    snapshot_df = table(
        spark,
        [("NYSE", "A", "New"), ("NYSE", "A", "Newer"), ("NYSE", None, "Nobody")],
        SYMBOLS_SCHEMA,
    )
    for expected_statuses in (
        [("A", "renamed"), ("B", "removed")],
        [("A", "unchanged")],
    ):
        changes_df = maintenance.refresh_symbol_lists(
            symbols, market.exchanges, snapshot_df
        )
        assert collect_sorted_rows(changes_df, "symbol", "status") == expected_statuses
        assert collect_sorted_rows(symbols.read()) == [
            ("NYSE", "A", "New"),
            ("OTHER", "C", "Kept"),
        ]


def test_revisions_are_independent_of_file_batching(spark, market):
    first_ts, second_ts, third_ts = (datetime(2017, 1, day) for day in (4, 5, 6))
    close_updates = [
        (first_ts, 1, 2),
        (first_ts, 2, 7),
        (second_ts, 1, 8),
        (second_ts, 2, 7),
        (third_ts, 1, 2),
    ]
    landed_rows = [
        make_landed_row(file_id, 1, str(timestamp), make_bar("A", "2017-01-03", close))
        for timestamp, file_id, close in close_updates
    ]
    revisions = RevisionTable(spark, market.path("revisions"))
    for batch in (landed_rows[:3], landed_rows[3:], landed_rows[2:3]):
        revisions.start(table(spark, STORED_BARS[1:3]))
        revisions.add(create_landed_df(spark, batch))
    assert collect_sorted_rows(
        revisions.read(), "version", "known_from", "known_until", "close"
    ) == [
        (1, None, first_ts, 2),
        (2, first_ts, third_ts, 7),
        (3, third_ts, None, 2),
    ]
    as_of_closes = [
        collect_sorted_rows(revisions.as_known_at(timestamp), "close")
        for timestamp in ("2000-01-01", first_ts, third_ts)
    ]
    assert as_of_closes == [[(2,)], [(7,)], [(2,)]]


FIRST_VERSIONS = in_order(
    [STORED_BARS[0], STORED_BARS[2], STORED_BARS[3], STORED_BARS[-1]]
)


@pytest.mark.parametrize(
    "stored, expected",
    [(STORED_BARS, FIRST_VERSIONS), (STORED_BARS[5:7], []), ([], [])],
    ids=["odd", "unkeyed", "empty"],
)
def test_revisions_are_initialized_in_one_write(
    spark, market, monkeypatch, stored, expected
):
    revisions = RevisionTable(spark, market.path("revisions"))
    original_save = DataFrameWriter.save
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda *args, **kwargs: writes.append(original_save(*args, **kwargs)),
    )
    revisions.start(table(spark, stored))
    assert len(writes) == 1
    assert collect_sorted_rows(revisions.read(), *BARS_SCHEMA.names, "version") == [
        (*row, 1) for row in expected
    ]

    revisions.add(create_landed_df(spark, CORRECTIONS))
    assert collect_sorted_rows(revisions.as_known_at("2017-01-01")) == expected
    assert len(collect_sorted_rows(revisions.read())) == len(expected) + 3
    assert not Path(revisions.storage.root, "_superseded").exists()


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_interrupted_revision_initialization_recovers_without_data_loss(
    spark, market, monkeypatch, moves
):
    revisions = RevisionTable(spark, market.path("revisions"))
    side_effects = iter([files.move] * moves + [stop])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "move", lambda *args: next(side_effects)(*args))
        patch.setattr(PartitionedTable, "_register", stop)
        revisions.start(table(spark, STORED_BARS))
    assert collect_sorted_rows(revisions.read(), *BARS_SCHEMA.names) == FIRST_VERSIONS

    revisions.start(table(spark, STORED_BARS))
    revisions.add(create_landed_df(spark, CORRECTIONS[3:]))
    stored_df = spark.read.parquet(revisions.storage.root)
    assert collect_sorted_rows(stored_df, *BARS_SCHEMA.names) == in_order(
        [*FIRST_VERSIONS, make_bar("C", "2017-02-01")]
    )
