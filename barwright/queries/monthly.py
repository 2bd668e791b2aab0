"""Monthly aggregates and rankings over the full price history."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import bars, monthly
from barwright.plans.reports import write_monthly_reports
from barwright.queries import sql
from barwright.queries.defaults import REPORT_MONTH
from barwright.session import new_scratch_dir
from barwright.sources.dataset import EXCHANGES, Dataset

_MONTH_BARS_SQL = f"(SELECT *, {sql.MONTH} AS month FROM {sql.DEDUPLICATED_BARS})"
_MONTH_VOLUMES_SQL = f"""(SELECT xchange, month, symbol, CAST(sum(volume) AS BIGINT) AS total_volume
    FROM {_MONTH_BARS_SQL} GROUP BY ALL)"""
_EXACT_DECLINE_SQL = f"-({sql.change_sort_key('first_close', 'last_close')})"


def month_endpoint_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last bar per listing and month, with the percentage decline that the reports rank by."""
    return monthly.get_endpoint_bars(Dataset(spark, data_dir).history())


MONTH_ENDPOINT_BARS_SQL = f"""
    SELECT xchange, symbol, month,
        f.trade_date AS first_date, f.open AS first_open, f.high AS first_high, f.low AS first_low,
        f.close AS first_close, f.volume AS first_volume,
        l.trade_date AS last_date, l.open AS last_open, l.high AS last_high, l.low AS last_low,
        l.close AS last_close, l.volume AS last_volume,
        {sql.relative_change("f.close", "l.close", scale=-100)} AS change_pct
    FROM (SELECT DISTINCT ON (xchange, symbol, month) * FROM {_MONTH_BARS_SQL} ORDER BY trade_date) f
    JOIN (SELECT DISTINCT ON (xchange, symbol, month) * FROM {_MONTH_BARS_SQL} ORDER BY trade_date DESC) l
        USING (xchange, symbol, month)"""


def top_month_change_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest price declines per exchange and month."""
    return monthly.get_top_changes(Dataset(spark, data_dir).history(), highest=True)


TOP_MONTH_CHANGE_HIGH_SQL = sql.top_ten(
    f"({MONTH_ENDPOINT_BARS_SQL})",
    "xchange, month",
    f"{_EXACT_DECLINE_SQL} DESC NULLS LAST, symbol",
    "symbol, change_pct",
)


def top_month_change_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest price gains per exchange and month, with null changes ranked first."""
    return monthly.get_top_changes(Dataset(spark, data_dir).history(), highest=False)


TOP_MONTH_CHANGE_LOW_SQL = sql.top_ten(
    f"({MONTH_ENDPOINT_BARS_SQL})",
    "xchange, month",
    f"{_EXACT_DECLINE_SQL} NULLS FIRST, symbol",
    "symbol, change_pct",
)


def top_month_volume_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-volume listings per exchange and month."""
    return monthly.get_top_volumes(Dataset(spark, data_dir).history(), highest=True)


TOP_MONTH_VOLUME_HIGH_SQL = sql.top_ten(
    _MONTH_VOLUMES_SQL,
    "xchange, month",
    "total_volume DESC NULLS LAST, symbol",
    "symbol, total_volume",
)


def top_month_volume_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-volume listings per exchange and month, including those with no trades."""
    return monthly.get_top_volumes(Dataset(spark, data_dir).history(), highest=False)


TOP_MONTH_VOLUME_LOW_SQL = sql.top_ten(
    _MONTH_VOLUMES_SQL,
    "xchange, month",
    "total_volume NULLS FIRST, symbol",
    "symbol, total_volume",
)


def top_intraday_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten bars with the largest open-to-close gain per exchange and month."""
    return monthly.get_top_intraday_changes(Dataset(spark, data_dir).history())


TOP_INTRADAY_CHANGE_SQL = sql.top_ten(
    f"(SELECT *, {sql.rounded_change('open', 'close', 'DECIMAL(5,2)')} AS prcchgpct FROM {_MONTH_BARS_SQL})",
    "xchange, month",
    "prcchgpct DESC NULLS LAST, symbol, trade_date",
    "symbol, trade_date, open, close, prcchgpct",
)


def monthly_reports(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Write each exchange's five top-ten reports for the given month as CSV, and return all report rows."""
    return write_monthly_reports(
        Dataset(spark, data_dir).history(), new_scratch_dir(spark), EXCHANGES, month
    )


MONTHLY_REPORTS_SQL = f"""
    SELECT xchange, month, report, position, symbol, total_volume, change_pct, trade_date, open, close, prcchgpct
    FROM (SELECT 'Top10HighVolumeRpt' AS report, * FROM ({TOP_MONTH_VOLUME_HIGH_SQL})
        UNION ALL BY NAME SELECT 'Top10LowVolumeRpt' AS report, * FROM ({TOP_MONTH_VOLUME_LOW_SQL})
        UNION ALL BY NAME SELECT 'Top10HighPrcChgMonRpt' AS report, * FROM ({TOP_MONTH_CHANGE_HIGH_SQL})
        UNION ALL BY NAME SELECT 'Top10LowPrcChgMonRpt' AS report, * FROM ({TOP_MONTH_CHANGE_LOW_SQL})
        UNION ALL BY NAME SELECT 'Top10HighPrcChgDayRpt' AS report, * FROM ({TOP_INTRADAY_CHANGE_SQL}))
    WHERE month = '{REPORT_MONTH}'"""


def month_gainers_and_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per exchange and month, with gains as positive changes."""
    return monthly.get_gainers_and_losers(Dataset(spark, data_dir).history())


MONTH_GAINERS_AND_LOSERS_SQL = sql.top_movers(
    f"({MONTH_ENDPOINT_BARS_SQL})", "xchange, month", "first_close", "last_close"
)


def month_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume per listing and month, with exchange-month and exchange subtotals and a grand total."""
    return monthly.compute_volume_rollup(Dataset(spark, data_dir).history())


MONTH_VOLUME_ROLLUP_SQL = f"""
    SELECT CASE grouping(xchange, month, symbol)
            WHEN 0 THEN 'symbol_month' WHEN 1 THEN 'exchange_month' WHEN 3 THEN 'exchange' ELSE 'all'
        END AS level,
        xchange, month, symbol, count(*) AS bar_count, count(*) FILTER (volume > 0) AS traded_bar_count,
        CAST(sum(volume) AS BIGINT) AS total_volume
    FROM {_MONTH_BARS_SQL} GROUP BY ROLLUP (xchange, month, symbol) HAVING count(*) > 0"""


def month_volume_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's monthly volume rank and its month-over-month change."""
    return monthly.compute_volume_rank_changes(Dataset(spark, data_dir).history())


MONTH_VOLUME_RANK_MOVES_SQL = f"""
    WITH ranks AS (
        SELECT *, rank() OVER (PARTITION BY xchange, first_day ORDER BY total_volume DESC) AS volume_rank
        FROM (SELECT xchange, symbol, date_trunc('month', trade_date) AS first_day,
            CAST(sum(volume) AS BIGINT) AS total_volume FROM {sql.TRADED_BARS} GROUP BY ALL))
    SELECT r.xchange, r.symbol, strftime(r.first_day, '%Y-%m') AS month, r.total_volume, r.volume_rank,
        p.volume_rank AS previous_rank, p.volume_rank - r.volume_rank AS places_gained
    FROM ranks r LEFT JOIN ranks p
        ON p.xchange = r.xchange AND p.symbol = r.symbol AND p.first_day = r.first_day - INTERVAL 1 MONTH"""


def month_end_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed symbol's last traded close as of each month end, with the quote's age in days."""
    dataset = Dataset(spark, data_dir)
    return monthly.get_month_end_quotes(dataset.history(), dataset.symbols())


MONTH_END_QUOTES_SQL = f"""
    SELECT v.xchange, v.symbol, month_end, q.trade_date AS quote_date, q.close,
        CAST(month_end - q.trade_date AS INT) AS age_days
    FROM (SELECT * FROM {sql.LISTINGS}
        JOIN (SELECT DISTINCT xchange, last_day(trade_date) AS month_end FROM {sql.SESSIONS}) USING (xchange)) v
    ASOF LEFT JOIN (SELECT * FROM {sql.TRADED_BARS} WHERE close IS NOT NULL) q
        ON q.xchange = v.xchange AND q.symbol = v.symbol AND month_end >= q.trade_date"""


def weekly_and_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars."""
    return bars.resample_bars(Dataset(spark, data_dir).history())


WEEKLY_AND_MONTHLY_BARS_SQL = f"""
    SELECT xchange, symbol, period, CAST(date_trunc(period, trade_date) AS DATE) AS period_start,
        first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY trade_date) FILTER (close IS NOT NULL) AS close,
        CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bar_count
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM {sql.TRADED_BARS}) GROUP BY ALL"""
