"""Queries for the trading calendar, daily statistics and derived reports."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import sessions, statistics
from barwright.queries import sql
from barwright.queries.defaults import RUN_DATE
from barwright.sources.dataset import EXCHANGES, Dataset

_RUN_DAYS_SQL = (
    f"(SELECT DISTINCT xchange, DATE '{RUN_DATE}' AS trade_date FROM bar_history)"
)
_BARS_AS_OF_RUN_SQL = f"""(SELECT b.*, a.* EXCLUDE (xchange, trade_date)
    FROM {sql.TRADED_BARS} b JOIN {sql.anchors(_RUN_DAYS_SQL)} a ON a.xchange = b.xchange
    WHERE b.trade_date <= a.trade_date)"""


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange's trading sessions, numbered from most recent to oldest."""
    return sessions.trading_calendar(Dataset(spark, data_dir).history())


TRADING_CALENDAR_SQL = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY xchange ORDER BY trade_date DESC) AS INT) AS recency,
        lag(trade_date) OVER (PARTITION BY xchange ORDER BY trade_date) AS previous_session
    FROM {sql.SESSIONS}"""


def session_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor (start) date of each lookback window for every trading session."""
    return sessions.compute_session_anchors(Dataset(spark, data_dir).history())


SESSION_ANCHORS_SQL = f"""
    SELECT d.xchange, d.trade_date, offset_days, d.trade_date - offset_days AS lookback_date,
        coalesce(max(s.trade_date), lookback_date) AS anchor_date, count(s.trade_date) > 0 AS found
    FROM (SELECT *, unnest([1, 9, 29, 49, 199, 365]) AS offset_days FROM {sql.SESSIONS}) d
    LEFT JOIN {sql.SESSIONS} s
        ON s.xchange = d.xchange AND s.trade_date BETWEEN d.trade_date - 370 AND d.trade_date - offset_days
    GROUP BY d.xchange, d.trade_date, offset_days"""


def daily_statistics(
    spark: SparkSession, data_dir: str, trade_date: str = RUN_DATE
) -> DataFrame:
    """Compute a date's previous close, day and 52-week ranges, average volumes, 52-week change and moving averages."""
    return statistics.daily_statistics(
        Dataset(spark, data_dir).history(), EXCHANGES, trade_date
    )


DAILY_STATISTICS_SQL = sql.statistics(dates=f"trade_date = DATE '{RUN_DATE}'")


def full_history_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for every trading session in the history."""
    return statistics.rolling_statistics(Dataset(spark, data_dir).history())


FULL_HISTORY_STATISTICS_SQL = sql.statistics()


def range_52w_with_dates(
    spark: SparkSession, data_dir: str, trade_date: str = RUN_DATE
) -> DataFrame:
    """Return each listing's 52-week high and low with their dates, including listings that no longer trade."""
    return statistics.year_ranges(Dataset(spark, data_dir).history(), trade_date)


RANGE_52W_WITH_DATES_SQL = f"""
    SELECT xchange, symbol, count(*) AS bar_count,
        max(high) AS high_52w,
        first(trade_date ORDER BY high DESC, trade_date DESC) FILTER (high IS NOT NULL) AS high_date,
        min(low) AS low_52w,
        first(trade_date ORDER BY low, trade_date DESC) FILTER (low IS NOT NULL) AS low_date
    FROM {_BARS_AS_OF_RUN_SQL} WHERE trade_date >= anchor_365 GROUP BY ALL"""


def trailing_volume_totals(
    spark: SparkSession, data_dir: str, trade_date: str = RUN_DATE
) -> DataFrame:
    """Compute each listing's total and unrounded average volume over the trailing 10-day and 30-day windows."""
    return statistics.trailing_volumes(Dataset(spark, data_dir).history(), trade_date)


TRAILING_VOLUME_TOTALS_SQL = f"""
    SELECT xchange, symbol, window_days, window_start, count(*) AS bar_count,
        CAST(sum(volume) AS BIGINT) AS total_volume, avg(volume) AS avg_volume
    FROM (SELECT *, unnest([10, 30]) AS window_days, unnest([anchor_9, anchor_29]) AS window_start
        FROM {_BARS_AS_OF_RUN_SQL})
    WHERE trade_date >= window_start GROUP BY ALL"""


def year_change_ranking(
    spark: SparkSession, data_dir: str, trade_date: str = RUN_DATE
) -> DataFrame:
    """Rank the listings within each exchange by 52-week change in closing price."""
    return statistics.year_change_ranking(
        Dataset(spark, data_dir).history(), trade_date
    )


YEAR_CHANGE_RANKING_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY xchange ORDER BY change_pct DESC) AS change_rank,
        (rank() OVER (PARTITION BY xchange ORDER BY change_pct) - 1) / count(*) OVER (PARTITION BY xchange)
            AS share_below
    FROM (SELECT xchange, symbol, s.trade_date AS start_date, s.close AS start_close, e.close AS end_close,
            {sql.rounded_change("s.close", "e.close")} AS change_pct
        FROM {_BARS_AS_OF_RUN_SQL} s JOIN {sql.TRADED_BARS} e USING (xchange, symbol)
        WHERE s.trade_date = s.anchor_365 AND e.trade_date = DATE '{RUN_DATE}' AND s.close > 0 AND e.close > 0)"""


def quote_sheet(
    spark: SparkSession, data_dir: str, trade_date: str = RUN_DATE
) -> DataFrame:
    """Enrich daily statistics with the company name, daily change and position of the close in its 52-week range."""
    return statistics.quote_sheet(
        daily_statistics(spark, data_dir, trade_date),
        Dataset(spark, data_dir).symbols(),
    )


QUOTE_SHEET_SQL = f"""
    SELECT xchange, symbol, company, prev_close, close, volume, low_52w, high_52w,
        {sql.relative_change("prev_close", "close")} AS change_pct,
        CAST(close - low_52w AS DOUBLE) / nullif(high_52w - low_52w, 0) AS range_position
    FROM ({DAILY_STATISTICS_SQL}) LEFT JOIN {sql.LISTINGS} USING (xchange, symbol)"""
