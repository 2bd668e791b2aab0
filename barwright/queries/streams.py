"""Streaming jobs, run against a replay of the dataset's deliveries with a restart halfway through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.dates import add_days
from barwright.operators.sessions import newest_dates
from barwright.queries import sql
from barwright.queries.defaults import RUN_DATE
from barwright.queries.restore import (
    replay,
    replay_landed,
    restore_files,
    restore_history,
    create_scratch_market,
)
from barwright.queries.statistics import DAILY_STATISTICS_SQL, daily_statistics
from barwright.schemas import BARS_SCHEMA
from barwright.session import store
from barwright.sources.dataset import Dataset
from barwright.sources.text import read_lines
from barwright.streaming import collect, load, monitors


def stream_spool_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy spool files to each exchange's landing directory as they arrive, and return the landed lines."""
    market = create_scratch_market(spark)
    label_columns = ["file_id"]
    spool_dirs = market.folders("spool")
    landing_dirs = market.folders("landing")
    replay(
        Dataset(spark, data_dir).spool_lines(),
        deliver=lambda batch_df: restore_files(
            market, "spool", batch_df, label_columns
        ),
        start=lambda: [
            collect.collect_spool(
                spark,
                exchange,
                spool_dirs[exchange],
                landing_dirs[exchange],
                market.checkpoint(exchange),
            )
            for exchange in market.exchanges
        ],
    )
    return read_lines(spark, landing_dirs)


STREAM_SPOOL_TO_LANDING_SQL = "SELECT xchange, line FROM spool_lines"


def stream_file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each spooled line with its source file, and return a manifest of per-file line and byte counts."""
    market = create_scratch_market(spark)
    label_columns = ["file_id"]

    def start_queries():
        return [
            collect.keep_manifest(
                spark,
                market.folders("spool"),
                market.path("manifest"),
                market.checkpoint(),
            )
        ]

    replay(
        Dataset(spark, data_dir).spool_lines(),
        lambda batch_df: restore_files(market, "spool", batch_df, label_columns),
        start_queries,
    )
    manifest_df = collect.read_manifest(spark, market.path("manifest"))
    return manifest_df.withColumn("file_id", F.col("file_id").cast("long"))


STREAM_FILE_PROVENANCE_SQL = """
    SELECT xchange, file_id, count(*) AS line_count, CAST(sum(strlen(line)) AS BIGINT) AS byte_count,
        count(*) FILTER (len(string_split(line, ',')) <> 7) AS odd_line_count
    FROM spool_lines GROUP BY ALL"""


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load price files as they land, skipping previously loaded bars, and return the history."""
    dataset = Dataset(spark, data_dir)
    market = create_scratch_market(spark)
    label_columns = ["arrived_at", "file_id"]
    history_table = restore_history(market, dataset.history())

    def start_queries():
        return [
            load.load_continuously(
                market.folders("landing"), history_table, market.checkpoint("load")
            )
        ]

    replay(
        dataset.spool_lines(),
        lambda batch_df: restore_files(market, "landing", batch_df, label_columns),
        start_queries,
    )
    return history_table.read()


STREAM_INCREMENTAL_LOAD_SQL = (
    f"SELECT * FROM {sql.history_with_first_loads(sql.with_trade_date(sql.SPOOL_ROWS))}"
)


def stream_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain statistics for sessions newer than the initial history as rows land, and return them."""
    dataset = Dataset(spark, data_dir)
    market = create_scratch_market(spark)
    history_table = restore_history(market, dataset.history())
    statistics_table = market.statistics()
    start_dates = {
        exchange: add_days(latest_date, 1)
        for exchange, latest_date in newest_dates(dataset.history()).items()
    }
    replay_landed(
        market,
        dataset.landed_rows(),
        lambda bars: load.keep_statistics(
            bars,
            history_table,
            statistics_table,
            start_dates,
            market.checkpoint("statistics"),
        ),
    )
    return statistics_table.read()


STREAM_DAILY_STATISTICS_SQL = sql.statistics(
    sql.history_with_first_loads(sql.LANDED_BARS, sql.HAS_VALID_KEY),
    "coalesce(trade_date > (SELECT max(trade_date) FROM bar_history h WHERE h.xchange = run.xchange), true)",
)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest traded bar for each listing as rows land, and return the quote table."""
    market = create_scratch_market(spark)
    quotes_table = monitors.quote_table(spark, market.path("quotes"))
    replay_landed(
        market,
        Dataset(spark, data_dir).landed_rows(),
        lambda bars: monitors.maintain_latest_quotes(
            bars, quotes_table, market.checkpoint("quotes")
        ),
    )
    return quotes_table.read().select(*BARS_SCHEMA.names)


STREAM_LATEST_QUOTES_SQL = f"""
    SELECT DISTINCT ON (xchange, symbol) {sql.BAR_COLUMNS} FROM {sql.LANDED_BARS}
    WHERE {sql.HAS_VALID_KEY} AND volume > 0 ORDER BY trade_date DESC, {sql.LAST_DELIVERY_ORDER}"""


def stream_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-session row, late row and symbol counts and total volume as rows land, and return them."""
    market = create_scratch_market(spark)
    totals_table = monitors.totals_table(spark, market.path("totals"))
    replay_landed(
        market,
        Dataset(spark, data_dir).landed_rows(),
        lambda bars: monitors.maintain_session_totals(
            bars, totals_table, market.checkpoint("totals")
        ),
    )
    return totals_table.read().drop("month")


STREAM_SESSION_TOTALS_SQL = f"""
    SELECT * FROM (
        SELECT xchange, trade_date, count(*) AS row_count,
            count(*) FILTER (CAST(arrived_at AS DATE) > trade_date) AS late_row_count,
            count(DISTINCT symbol) AS symbol_count
        FROM {sql.LANDED_BARS} WHERE {sql.HAS_VALID_KEY} GROUP BY ALL)
    JOIN (SELECT xchange, trade_date, CAST(sum(volume) AS BIGINT) AS total_volume
        FROM {sql.LAST_LANDED_BARS} GROUP BY ALL) USING (xchange, trade_date)"""


def stream_month_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten listings by volume per exchange and month as rows and corrections land, and return them."""
    market = create_scratch_market(spark)
    leaders_table = monitors.leaders_table(spark, market.path("leaders"))
    replay_landed(
        market,
        Dataset(spark, data_dir).landed_rows(),
        lambda bars: monitors.maintain_volume_leaders(
            bars, leaders_table, market.checkpoint("leaders")
        ),
    )
    return leaders_table.read()


STREAM_MONTH_VOLUME_LEADERS_SQL = sql.top_ten(
    f"""(SELECT xchange, {sql.MONTH} AS month, symbol, CAST(sum(volume) AS BIGINT) AS total_volume
        FROM {sql.LAST_LANDED_BARS} GROUP BY ALL)""",
    "xchange, month",
    "total_volume DESC NULLS LAST, symbol",
    "symbol, total_volume",
)


def stream_52w_breakouts(
    spark: SparkSession, data_dir: str, as_of: str = RUN_DATE
) -> DataFrame:
    """Emit an alert when a landed bar breaks out of its historical 52-week range, and return all alerts."""
    market = create_scratch_market(spark)
    alerts_table = monitors.alert_table(spark, market.path("alerts"))
    ranges_df = store(
        daily_statistics(spark, data_dir, as_of).select(
            "xchange", "symbol", "low_52w", "high_52w"
        )
    )
    replay_landed(
        market,
        Dataset(spark, data_dir).landed_rows(),
        lambda bars: monitors.alert_on_breakouts(
            bars, ranges_df, as_of, alerts_table, market.checkpoint("alerts")
        ),
    )
    return alerts_table.read()


STREAM_52W_BREAKOUTS_SQL = f"""
    WITH watched AS (
        SELECT l.*, low_52w, high_52w FROM {sql.LANDED_BARS} l JOIN ({DAILY_STATISTICS_SQL}) USING (xchange, symbol)
        WHERE l.volume > 0 AND l.trade_date > DATE '{RUN_DATE}')
    SELECT xchange, symbol, trade_date, 'high' AS side, high_52w AS threshold FROM watched WHERE high > high_52w
    UNION SELECT xchange, symbol, trade_date, 'low', low_52w FROM watched WHERE low < low_52w"""
