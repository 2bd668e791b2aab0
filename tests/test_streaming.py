"""Tests that streaming queries give consistent results with one file per micro-batch and after mid-batch failures."""

import os
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from barwright.schemas import (
    BARS_SCHEMA,
    LANDED_BARS_SCHEMA,
    PRICE_TYPE,
    TEXT_TYPE,
    schema,
)
from barwright.sources.partitioned import PartitionedTable
from barwright.streaming import monitors
from tests.support import (
    Stopped,
    make_bar,
    list_data_files,
    as_date,
    in_order,
    make_landed_row,
    create_landed_df,
    collect_sorted_rows,
    table,
)

LANDED_FILES = [
    [
        make_landed_row(7, 1, "2017-02-08 22:00", make_bar("A", "2017-02-08", 11, 500)),
        make_landed_row(7, 2, "2017-02-08 22:00", make_bar("B", "2017-02-08", 10, 300)),
    ],
    [
        make_landed_row(2, 1, "2017-02-09 01:00", make_bar("A", "2017-02-08", 12, 50)),
        make_landed_row(2, 2, "2017-02-09 01:00", make_bar("A", "2017-02-07", 8, 20)),
    ],
]


@pytest.fixture
def deliver(spark, market) -> Callable[[list], DataFrame]:
    """Return a function that adds one file of bars to the inbox and returns a streaming DataFrame over all its files."""

    def land_file(bars: list) -> DataFrame:
        create_landed_df(spark, bars).coalesce(1).write.parquet(
            market.path("inbox"), mode="append"
        )
        return (
            spark.readStream.schema(LANDED_BARS_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(market.path("inbox"))
        )

    return land_file


@pytest.fixture
def stop_and_resume(monkeypatch) -> Callable:
    """Return a function that fails a query right after its first call to a given write method, then reruns it to completion."""

    def run(
        start_query: Callable, method_name: str, target: object = PartitionedTable
    ) -> None:
        original_write = getattr(target, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise Stopped

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(target, method_name, write_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.mark.parametrize(
    "files", [LANDED_FILES, LANDED_FILES[::-1]], ids=["in_order", "out_of_order"]
)
def test_latest_quotes_reflect_corrections(
    spark, market, deliver, stop_and_resume, files
):
    quotes = monitors.quote_table(spark, market.path("quotes"))
    stream_df = [deliver(bars) for bars in files][-1]
    stop_and_resume(
        lambda: monitors.maintain_latest_quotes(stream_df, quotes, market.checkpoint()),
        "rewrite",
    )
    assert collect_sorted_rows(quotes.read(), *BARS_SCHEMA.names) == [
        make_bar("A", "2017-02-08", 12, 50),
        make_bar("B", "2017-02-08", 10, 300),
    ]


def test_totals_count_corrected_bars_once(spark, market, deliver, stop_and_resume):
    totals = monitors.totals_table(spark, market.path("totals"))
    stream_df = [deliver(bars) for bars in LANDED_FILES[::-1]][-1]
    stop_and_resume(
        lambda: monitors.maintain_session_totals(
            stream_df, totals, market.checkpoint()
        ),
        "rewrite",
    )
    assert collect_sorted_rows(totals.read().drop("xchange", "month")) == [
        (as_date("2017-02-07"), 1, 1, 1, 20),
        (as_date("2017-02-08"), 3, 1, 2, 350),
    ]


def test_correction_reranks_volume_leaders(spark, market, deliver):
    leaders = monitors.leaders_table(spark, market.path("leaders"))
    for bars, expected in zip(
        LANDED_FILES, ([(1, "A", 500), (2, "B", 300)], [(1, "B", 300), (2, "A", 70)])
    ):
        monitors.maintain_volume_leaders(
            deliver(bars), leaders, market.checkpoint()
        ).awaitTermination()
        assert (
            collect_sorted_rows(leaders.read(), "position", "symbol", "total_volume")
            == expected
        )


def test_leaders_count_replayed_batch_once_and_keep_one_row_per_bar(
    spark, market, deliver, stop_and_resume
):
    leaders = monitors.leaders_table(spark, market.path("leaders"))
    stream_df = [deliver(bars) for bars in LANDED_FILES][-1]
    stop_and_resume(
        lambda: monitors.maintain_volume_leaders(
            stream_df, leaders, market.checkpoint()
        ),
        "rewrite",
    )
    unaffected_files = list_data_files(
        market.checkpoint("versions", "xchange=NYSE", "trade_date=2017-02-07")
    )
    deliver(
        [make_landed_row(3, 1, "2017-02-10", make_bar("B", "2017-02-08", volume=None))]
    )
    monitors.maintain_volume_leaders(
        stream_df, leaders, market.checkpoint()
    ).awaitTermination()
    assert collect_sorted_rows(
        leaders.read(), "position", "symbol", "total_volume"
    ) == [(1, "A", 70), (2, "B", None)]
    assert spark.read.parquet(market.checkpoint("versions")).count() == 3
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_alerts_are_not_duplicated_after_restart(
    spark, market, deliver, stop_and_resume
):
    ranges_df = table(
        spark,
        [("NYSE", "A", 9, 10)],
        schema(
            xchange=TEXT_TYPE, symbol=TEXT_TYPE, low_52w=PRICE_TYPE, high_52w=PRICE_TYPE
        ),
    )
    alerts = monitors.alert_table(spark, market.path("alerts"))
    stream_df = [deliver(bars) for bars in LANDED_FILES][-1]
    stop_and_resume(
        lambda: monitors.alert_on_breakouts(
            stream_df, ranges_df, "2017-02-06", alerts, market.checkpoint()
        ),
        "append",
    )
    assert collect_sorted_rows(alerts.read(), "trade_date", "side", "threshold") == [
        (as_date("2017-02-07"), "low", 9),
        (as_date("2017-02-08"), "high", 10),
    ]
