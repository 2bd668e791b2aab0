"""Restore an archived dataset to the files and tables that jobs read. Rows are never added or modified."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.market import Market
from barwright.operators.loading import normalize_landed_rows
from barwright.session import is_local_mode, new_scratch_dir
from barwright.sources import files
from barwright.sources.database import StatisticsDatabase
from barwright.sources.deliveries import ExchangeDirs
from barwright.sources.inbox import read_landed_rows
from barwright.sources.partitioned import PartitionedTable
from barwright.sources.tables import HistoryTable
from barwright.streaming.control import await_all

JDBC_URL_CONFIG_KEY = "spark.barwright.jdbc.url"


def create_scratch_market(spark: SparkSession, history_by_month: bool = True) -> Market:
    """Create an empty market in the shared scratch directory, with a unique database name."""
    database = f"market_{uuid.uuid4().hex[:12]}"
    return Market(
        spark,
        new_scratch_dir(spark),
        database=database,
        history_by_month=history_by_month,
    )


def create_scratch_database(market: Market) -> StatisticsDatabase:
    """Return a statistics database that uses new tables at the JDBC URL in ``spark.barwright.jdbc.url``.

    Local mode defaults to embedded in-memory Derby. Other modes require the URL, as remote executors cannot reach Derby.
    """
    url = market.spark.conf.get(JDBC_URL_CONFIG_KEY, None)
    if url is None and not is_local_mode(market.spark):
        raise RuntimeError(
            f"set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
        )
    embedded_url = f"jdbc:derby:memory:{market.database};create=true"
    return StatisticsDatabase(
        market.spark, url or embedded_url, table=f"{market.database}_statistics"
    )


def restore_history(market: Market, bars_df: DataFrame) -> HistoryTable:
    history_table = market.history()
    history_table.append(bars_df)
    return history_table


def restore_records(market: Market, lines_df: DataFrame) -> PartitionedTable:
    records_table = market.records()
    records_table.replace(lines_df)
    return records_table


def restore_files(
    market: Market,
    area: str,
    lines_df: DataFrame,
    extra_partition_cols: Sequence[str] = (),
) -> ExchangeDirs:
    """Append ``lines_df`` as text files under ``area``, partitioned by exchange and any ``extra_partition_cols``."""
    partition_cols = ["xchange", *extra_partition_cols]
    table = PartitionedTable(
        market.spark,
        market.path(area),
        lines_df[[*partition_cols, "line"]].schema,
        partition_cols,
        (),
        "text",
    )
    table.append(
        lines_df.hint("rebalance", *partition_cols)
        if extra_partition_cols
        else lines_df
    )
    for exchange_dir in market.folders(area).values():
        files.make_dir(market.spark, exchange_dir)
    return market.folders(area)


def replay(
    df: DataFrame,
    deliver: Callable[[DataFrame], object],
    start: Callable[[], Iterable[StreamingQuery]],
    split_time: str | None = None,
) -> None:
    """Deliver ``df`` in two batches by arrival time, running the streaming queries from ``start`` after each.

    ``split_time`` defaults to the approximate median arrival time. The second run resumes from the checkpoints.
    """
    split_time = (
        split_time
        or df.agg(F.percentile_approx("arrived_at", 0.5, 100).cast("string")).first()[0]
    )
    is_first_batch = F.col("arrived_at") < F.lit(split_time).cast("timestamp_ntz")
    for batch_df in (df.filter(is_first_batch), df.filter(~is_first_batch)):
        deliver(batch_df)
        await_all(start())


def replay_landed(
    market: Market, landed_df: DataFrame, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Use `replay` to deliver landed rows as Parquet files to a job that reads them as a stream of bars."""
    inbox_path = market.path("inbox")
    replay(
        landed_df,
        deliver=lambda batch_df: batch_df.write.parquet(inbox_path, mode="append"),
        start=lambda: [
            start(
                normalize_landed_rows(
                    read_landed_rows(market.spark, inbox_path, stream=True)
                )
            )
        ],
    )
