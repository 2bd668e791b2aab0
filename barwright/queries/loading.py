"""Queries that read price files, load them into the history table and apply corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.arguments import parse_date, parse_exchange
from barwright.operators.loading import ACCEPTED, normalize_landed_rows
from barwright.operators.sessions import filter_active_rows
from barwright.operators.statistics import rolling_statistics
from barwright.plans import load, maintenance, restatement
from barwright.plans.revisions import RevisionTable
from barwright.queries import sql
from barwright.queries.defaults import RUN_DATE
from barwright.queries.restore import (
    restore_files,
    restore_history,
    create_scratch_market,
)
from barwright.schemas import BAR_KEY
from barwright.sources.dataset import Dataset
from barwright.sources.text import read_price_files


def scan_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw price files into typed rows, with nulls for malformed fields."""
    landing_dirs = restore_files(
        create_scratch_market(spark), "landing", Dataset(spark, data_dir).spool_lines()
    )
    return read_price_files(spark, landing_dirs)


SCAN_LANDING_CSV_SQL = f"SELECT * EXCLUDE (arrived_at, file_id) FROM {sql.SPOOL_ROWS}"


def normalize_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize landed rows into bars, parsing the date string into a date column."""
    return normalize_landed_rows(Dataset(spark, data_dir).landed_rows()).drop(
        "arrived_at"
    )


NORMALIZE_LANDING_SQL = (
    f"SELECT file_id, line_no, {sql.BAR_COLUMNS} FROM {sql.LANDED_BARS}"
)


def load_exchange_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each exchange's price files to its partition of the history, and return the history."""
    dataset = Dataset(spark, data_dir)
    market = create_scratch_market(spark)
    history_table = restore_history(market, dataset.history())
    for exchange, landing_dir in restore_files(
        market, "landing", dataset.spool_lines()
    ).items():
        load.append_landed_files(history_table, exchange, landing_dir)
    return history_table.read()


LOAD_EXCHANGE_HISTORY_SQL = f"""
    SELECT {sql.BAR_COLUMNS} FROM bar_history
    UNION ALL SELECT {sql.BAR_COLUMNS} FROM {sql.with_trade_date(sql.SPOOL_ROWS)}"""


def active_exchange_bars(
    spark: SparkSession,
    data_dir: str,
    exchange: str = "NASDAQ",
    trade_date: str = RUN_DATE,
) -> DataFrame:
    """Return one exchange's traded rows within a run's lookback window, reading only its history partition."""
    history_table = restore_history(
        create_scratch_market(spark), Dataset(spark, data_dir).history()
    )
    return filter_active_rows(
        history_table.read_exchanges([parse_exchange(exchange)]), parse_date(trade_date)
    )


ACTIVE_EXCHANGE_BARS_SQL = f"""
    SELECT {sql.BAR_COLUMNS} FROM bar_history
    WHERE xchange = 'NASDAQ' AND volume > 0 AND trade_date >= DATE '{RUN_DATE}' - 370"""


def quarantine_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid landed rows as bars, quarantine invalid ones, and return each row's validation result."""
    dataset = Dataset(spark, data_dir)
    market = create_scratch_market(spark)
    accepted, rejected = load.quarantine(
        dataset.landed_rows(),
        dataset.symbols(),
        market.exchanges,
        market.path("accepted"),
        market.path("quarantine"),
    )
    stored_df = (
        accepted.read()
        .withColumn("verdict", F.lit(ACCEPTED))
        .unionByName(normalize_landed_rows(rejected.read()))
    )
    return stored_df.select("file_id", "line_no", *BAR_KEY, "verdict")


QUARANTINE_LANDING_ROWS_SQL = f"""
    SELECT file_id, line_no, xchange, symbol, trade_date,
        CASE WHEN symbol IS NULL THEN 'missing_symbol'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN open + high + low + close IS NULL OR volume IS NULL THEN 'missing_value'
            WHEN least(open, high, low, close) < 0 OR volume < 0 THEN 'negative_value'
            WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
            WHEN listed.symbol IS NULL THEN 'unlisted'
            ELSE 'accepted' END AS verdict
    FROM {sql.LANDED_BARS} LEFT JOIN {sql.LISTINGS} listed USING (xchange, symbol)"""


def merge_corrected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of each landed bar into the history, and return the history."""
    dataset = Dataset(spark, data_dir)
    history_table = restore_history(create_scratch_market(spark), dataset.history())
    maintenance.merge_corrections(
        history_table, normalize_landed_rows(dataset.landed_rows())
    )
    return history_table.read()


MERGE_CORRECTED_BARS_SQL = f"""
    SELECT {sql.BAR_COLUMNS} FROM bar_history ANTI JOIN {sql.LAST_LANDED_BARS} USING (xchange, symbol, trade_date)
    UNION ALL SELECT {sql.BAR_COLUMNS} FROM {sql.LAST_LANDED_BARS}"""


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history deduplicated by exchange, symbol and date, and return it."""
    market = create_scratch_market(spark)
    history_table = restore_history(market, Dataset(spark, data_dir).history())
    maintenance.compact(history_table, market.exchanges, market.path("unkeyed"))
    return history_table.read()


COMPACT_HISTORY_SQL = f"SELECT {sql.BAR_COLUMNS} FROM {sql.DEDUPLICATED_BARS}"


def restate_after_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statistics for the full history, load late-arriving bars, and return the restated statistics rows."""
    dataset = Dataset(spark, data_dir)
    market = create_scratch_market(spark)
    history_table = restore_history(market, dataset.history())
    market.statistics().replace(rolling_statistics(history_table.read()))
    return restatement.restate(
        history_table,
        market.statistics(),
        normalize_landed_rows(dataset.landed_rows()),
        market.path("restatements"),
    )


_LATE_BARS_SQL = f"""(SELECT * FROM {sql.LANDED_BARS} l WHERE symbol IS NOT NULL
    AND trade_date <= (SELECT max(trade_date) FROM bar_history h WHERE h.xchange = l.xchange))"""

RESTATE_AFTER_LATE_BARS_SQL = f"""
    WITH published AS (SELECT *, ({sql.MEASURE_COLUMNS}) AS measures FROM ({sql.statistics()})),
    restated AS (
        SELECT *, ({sql.MEASURE_COLUMNS}) AS measures
        FROM ({sql.statistics(sql.history_with_first_loads(_LATE_BARS_SQL))}))
    SELECT xchange, symbol, trade_date,
        CASE WHEN p.symbol IS NULL THEN 'added' WHEN r.symbol IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        r.* EXCLUDE (xchange, symbol, trade_date, measures)
    FROM published p FULL JOIN restated r USING (xchange, symbol, trade_date)
    WHERE p.measures IS DISTINCT FROM r.measures"""


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an SCD Type 2 table from the history, apply landed files, and return all versions with validity ranges."""
    dataset = Dataset(spark, data_dir)
    revision_table = RevisionTable(
        spark, create_scratch_market(spark).path("revisions")
    )
    revision_table.start(dataset.history())
    revision_table.add(normalize_landed_rows(dataset.landed_rows()))
    return revision_table.read()


BAR_REVISION_HISTORY_SQL = f"""
    WITH deliveries AS (
        SELECT {sql.BAR_COLUMNS}, CAST(NULL AS TIMESTAMP) AS known_from FROM {sql.DEDUPLICATED_BARS}
        UNION ALL
        (SELECT DISTINCT ON (xchange, symbol, trade_date, arrived_at) {sql.BAR_COLUMNS}, arrived_at
        FROM {sql.LANDED_BARS} WHERE {sql.HAS_VALID_KEY} ORDER BY {sql.LAST_DELIVERY_ORDER})),
    changes AS (
        SELECT *, (open, high, low, close, volume) AS bar FROM deliveries
        QUALIFY bar IS DISTINCT FROM
            lag(bar) OVER (PARTITION BY xchange, symbol, trade_date ORDER BY known_from NULLS FIRST))
    SELECT xchange, symbol, trade_date, CAST(row_number() OVER w AS INT) AS version, known_from,
        lead(known_from) OVER w AS known_until, open, high, low, close, volume
    FROM changes WINDOW w AS (PARTITION BY xchange, symbol, trade_date ORDER BY known_from NULLS FIRST)"""
