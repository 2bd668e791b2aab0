"""Data quality checks and profiling queries for the history and the symbol lists."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import loading, profiles, quality
from barwright.queries import sql
from barwright.queries.defaults import RUN_DATE
from barwright.sources.dataset import Dataset


def unlisted_symbol_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history rows whose symbol is missing from their exchange's symbol list."""
    dataset = Dataset(spark, data_dir)
    return quality.find_unlisted_rows(dataset.history(), dataset.symbols())


UNLISTED_SYMBOL_BARS_SQL = f"""
    SELECT {sql.BAR_COLUMNS} FROM bar_history ANTI JOIN {sql.SYMBOLS} USING (xchange, symbol)
    WHERE symbol IS NOT NULL"""


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the history, with the number of rows and distinct versions of each."""
    return quality.find_duplicate_bar_keys(Dataset(spark, data_dir).history())


DUPLICATE_BAR_KEYS_SQL = f"""
    SELECT xchange, symbol, trade_date, count(*) AS row_count,
        count(DISTINCT (open, high, low, close, volume)) AS version_count
    FROM bar_history WHERE {sql.HAS_VALID_KEY} GROUP BY ALL HAVING count(*) > 1"""


def duplicate_symbol_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate symbols in each symbol list, with the number of rows and distinct company names of each."""
    return quality.find_duplicate_symbol_keys(Dataset(spark, data_dir).symbols())


DUPLICATE_SYMBOL_KEYS_SQL = f"""
    SELECT xchange, symbol, count(*) AS row_count, count(DISTINCT company) AS company_count
    FROM {sql.SYMBOLS} WHERE symbol IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def repairable_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest merge-ready corrections for bars with a swapped high and low or a misplaced decimal point."""
    return quality.suggest_bar_repairs(Dataset(spark, data_dir).history())


REPAIRABLE_BARS_SQL = f"""
    WITH broken AS (
        SELECT * FROM {sql.DEDUPLICATED_BARS}
        WHERE open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high OR high >= 8 * low),
    scaled AS (SELECT *, unnest([0.01, 0.1, 10, 100]) AS factor FROM broken),
    edited AS (
        SELECT * REPLACE (low AS high, high AS low), 'swapped_range' AS repair FROM broken
        UNION ALL BY NAME
        SELECT * REPLACE (TRY_CAST(open * factor AS DECIMAL(9,2)) AS open), 'slipped_open' AS repair FROM scaled
        UNION ALL BY NAME
        SELECT * REPLACE (TRY_CAST(close * factor AS DECIMAL(9,2)) AS close), 'slipped_close' AS repair FROM scaled
        UNION ALL BY NAME
        SELECT * REPLACE (TRY_CAST(high * factor AS DECIMAL(9,2)) AS high), 'slipped_high' AS repair FROM scaled
        UNION ALL BY NAME
        SELECT * REPLACE (TRY_CAST(low * factor AS DECIMAL(9,2)) AS low), 'slipped_low' AS repair FROM scaled)
    SELECT {sql.BAR_COLUMNS}, repair FROM edited
    WHERE low > 0 AND high <= 2 * low AND open BETWEEN low AND high AND close BETWEEN low AND high
    QUALIFY count(*) OVER (PARTITION BY xchange, symbol, trade_date) = 1"""


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missed sessions, which exclude a listing from the daily statistics."""
    return quality.find_session_gaps(Dataset(spark, data_dir).history())


MISSING_SESSION_GAPS_SQL = f"""
    SELECT g.xchange, symbol, last_traded, resumed, CAST(count(*) AS INT) AS missed_sessions
    FROM (SELECT xchange, symbol, trade_date AS last_traded,
        lead(trade_date) OVER (PARTITION BY xchange, symbol ORDER BY trade_date) AS resumed
        FROM {sql.TRADED_BARS}) g
    JOIN {sql.SESSIONS} s ON s.xchange = g.xchange AND s.trade_date > last_traded AND s.trade_date < resumed
    GROUP BY ALL"""


def session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and symbols per exchange and day to detect missing files, holidays and duplicate loads."""
    return quality.compute_session_completeness(Dataset(spark, data_dir).history())


SESSION_COMPLETENESS_SQL = f"""
    WITH keyed AS (SELECT * FROM bar_history WHERE {sql.HAS_VALID_KEY}),
    days AS (
        SELECT xchange, CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE)
            AS trade_date
        FROM keyed GROUP BY xchange)
    SELECT xchange, trade_date, count(symbol) AS row_count, count(DISTINCT symbol) AS symbol_count,
        count(DISTINCT symbol) FILTER (volume > 0) AS traded_count,
        CASE WHEN traded_count > 0 THEN 'session' WHEN row_count > 0 THEN 'no_trades'
            WHEN isodow(trade_date) > 5 THEN 'weekend' ELSE 'missing' END AS status
    FROM days LEFT JOIN keyed USING (xchange, trade_date) GROUP BY xchange, trade_date"""


def idle_listed_symbols(
    spark: SparkSession, data_dir: str, as_of: str = RUN_DATE
) -> DataFrame:
    """Find symbols that are still listed but have not traded for 30 days."""
    dataset = Dataset(spark, data_dir)
    return quality.find_idle_listings(dataset.history(), dataset.symbols(), as_of)


IDLE_LISTED_SYMBOLS_SQL = f"""
    SELECT xchange, symbol, max(trade_date) AS last_traded,
        CAST(DATE '{RUN_DATE}' - max(trade_date) AS INT) AS idle_days
    FROM {sql.LISTINGS}
    LEFT JOIN (SELECT * FROM bar_history WHERE volume > 0 AND trade_date <= DATE '{RUN_DATE}')
        USING (xchange, symbol)
    GROUP BY ALL HAVING count(*) FILTER (trade_date >= DATE '{RUN_DATE}' - 29) = 0"""


def reconcile_landing_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed bars that are new, already loaded or in conflict with the history, per exchange and day."""
    dataset = Dataset(spark, data_dir)
    return loading.reconcile(
        loading.normalize_landed_rows(dataset.landed_rows()), dataset.history()
    )


RECONCILE_LANDING_WITH_HISTORY_SQL = f"""
    WITH keys AS (
        SELECT xchange, symbol, trade_date, count(l.symbol) > 0 AS landed, count(h.symbol) > 0 AS loaded,
            bool_or((l.open, l.high, l.low, l.close, l.volume)
                IS NOT DISTINCT FROM (h.open, h.high, h.low, h.close, h.volume)) AS agree
        FROM {sql.LAST_LANDED_BARS} l
        FULL JOIN (SELECT * FROM bar_history WHERE {sql.HAS_VALID_KEY}) h USING (xchange, symbol, trade_date)
        GROUP BY ALL)
    SELECT xchange, trade_date, count(*) FILTER (NOT loaded) AS new_keys,
        count(*) FILTER (landed AND loaded AND agree) AS same_keys,
        count(*) FILTER (landed AND loaded AND NOT agree) AS changed_keys,
        count(*) FILTER (NOT landed) AS history_only_keys
    FROM keys GROUP BY ALL HAVING bool_or(landed)"""


def approx_history_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every history column, per exchange."""
    return profiles.approx_column_stats(Dataset(spark, data_dir).history(), "xchange")


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded in each session and in its trailing 30 days and year."""
    return profiles.approx_active_symbols(Dataset(spark, data_dir).history())


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily volume quantiles per exchange and month, for setting liquidity thresholds."""
    return profiles.approx_volume_quantiles(Dataset(spark, data_dir).history())
