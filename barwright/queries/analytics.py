"""Return, risk and signal queries over the full price history."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import peers, returns, signals, splits
from barwright.queries import sql
from barwright.queries.defaults import RUN_DATE
from barwright.sources.dataset import EXCHANGES, Dataset


def previous_session_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous close, daily change and opening gap for each bar."""
    return returns.compute_session_changes(Dataset(spark, data_dir).history())


PREVIOUS_SESSION_RETURNS_SQL = f"""
    SELECT xchange, symbol, trade_date, previous_session, prev_close, open, close,
        {sql.relative_change("prev_close", "close")} AS change_pct, {sql.relative_change("prev_close", "open")} AS gap_pct
    FROM {sql.SESSION_PAIRS}"""


def monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation, maximum and minimum of daily returns per listing and month."""
    return returns.compute_monthly_volatility(Dataset(spark, data_dir).history())


MONTHLY_VOLATILITY_SQL = f"""
    SELECT xchange, symbol, {sql.MONTH} AS month, count(*) AS return_count,
        stddev_samp(daily_return) AS volatility, max(daily_return) AS best_return,
        min(daily_return) AS worst_return
    FROM {sql.RETURNS} GROUP BY ALL HAVING count(*) >= 2"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancer and decliner counts, up and down volume, and the advance-decline line per session."""
    return returns.compute_market_breadth(Dataset(spark, data_dir).history())


MARKET_BREADTH_SQL = f"""
    SELECT *, CAST(sum(advancers - decliners) OVER (PARTITION BY xchange ORDER BY trade_date) AS BIGINT)
        AS advance_decline_line
    FROM (SELECT xchange, trade_date, count(*) FILTER (daily_return > 0) AS advancers,
            count(*) FILTER (daily_return < 0) AS decliners, count(*) FILTER (daily_return = 0) AS unchanged,
            CAST(sum(if(daily_return > 0, volume, 0)) AS BIGINT) AS up_volume,
            CAST(sum(if(daily_return < 0, volume, 0)) AS BIGINT) AS down_volume
        FROM {sql.SESSIONS} LEFT JOIN {sql.RETURNS} USING (xchange, trade_date) GROUP BY ALL)"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each session."""
    return returns.get_daily_movers(Dataset(spark, data_dir).history())


DAILY_TOP_MOVERS_SQL = sql.top_movers(
    sql.SESSION_PAIRS, "xchange, trade_date", "prev_close", "close"
)


def dual_listed_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closing prices and volumes for symbols that trade on both exchanges."""
    return returns.compute_dual_listed_spreads(
        Dataset(spark, data_dir).history(), EXCHANGES
    )


DUAL_LISTED_SPREADS_SQL = f"""
    SELECT symbol, count(*) AS shared_days, max(spread) AS max_spread,
        last(trade_date ORDER BY spread, trade_date) AS max_spread_date, CAST(avg(spread) AS DOUBLE) AS avg_spread,
        CAST(sum(nasdaq_volume) AS BIGINT) AS nasdaq_volume, CAST(sum(nyse_volume) AS BIGINT) AS nyse_volume
    FROM (SELECT symbol, trade_date, abs(a.close - b.close) AS spread, a.volume AS nasdaq_volume,
            b.volume AS nyse_volume
        FROM {sql.TRADED_BARS} a JOIN {sql.TRADED_BARS} b USING (symbol, trade_date)
        WHERE a.xchange = 'NASDAQ' AND b.xchange = 'NYSE')
    WHERE spread IS NOT NULL GROUP BY symbol"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's maximum peak-to-trough drawdown from closing prices."""
    return returns.compute_max_drawdowns(Dataset(spark, data_dir).history())


MAX_DRAWDOWN_SQL = f"""
    WITH bars AS (
        SELECT *, max(close) OVER (PARTITION BY xchange, symbol ORDER BY trade_date) AS peak
        FROM {sql.TRADED_BARS} WHERE close > 0),
    troughs AS (
        SELECT DISTINCT ON (xchange, symbol) * FROM bars ORDER BY {sql.change_sort_key("peak", "close")}, trade_date)
    SELECT xchange, symbol, min(p.trade_date) AS peak_date, t.peak AS peak_close, t.trade_date AS trough_date,
        t.close AS trough_close, {sql.relative_change("t.peak", "t.close", scale=-1)} AS drawdown
    FROM troughs t JOIN bars p USING (xchange, symbol) WHERE p.close = t.peak GROUP BY ALL"""


def symbol_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's beta and correlation against the median daily return of its exchange."""
    return returns.compute_betas(Dataset(spark, data_dir).history())


SYMBOL_BETA_SQL = f"""
    SELECT xchange, symbol, count(*) AS pair_count,
        if(count(DISTINCT market) > 1, regr_slope(daily_return, market), NULL) AS beta,
        if(count(DISTINCT market) > 1 AND count(DISTINCT daily_return) > 1, corr(daily_return, market), NULL)
            AS correlation
    FROM {sql.RETURNS}
    JOIN (SELECT xchange, trade_date, median(daily_return) AS market FROM {sql.RETURNS} GROUP BY ALL)
        USING (xchange, trade_date)
    GROUP BY ALL HAVING count(*) >= 2"""


def new_52w_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a listing set a new 52-week high or low."""
    return signals.find_new_highs_and_lows(Dataset(spark, data_dir).history())


NEW_52W_HIGHS_LOWS_SQL = f"""
    WITH measured AS {sql.lookback_measures()}
    SELECT xchange, symbol, trade_date, 'high' AS side, day_high AS price, earlier_high AS previous_extreme
    FROM measured WHERE day_high > earlier_high
    UNION ALL
    SELECT xchange, symbol, trade_date, 'low', day_low, earlier_low FROM measured WHERE day_low < earlier_low"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a listing's 50-day moving average crossed its 200-day moving average."""
    return signals.find_moving_average_crossovers(Dataset(spark, data_dir).history())


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
    SELECT xchange, symbol, trade_date, if(moving_avg_50d > moving_avg_200d, 'up', 'down') AS direction,
        moving_avg_50d, moving_avg_200d
    FROM {sql.lookback_measures()} WHERE moving_avg_50d <> moving_avg_200d
    QUALIFY direction <> lag(direction) OVER (PARTITION BY xchange, symbol ORDER BY trade_date)"""


def unusual_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a listing traded at least three times its 30-day average volume."""
    return signals.find_unusual_volumes(Dataset(spark, data_dir).history())


UNUSUAL_VOLUME_DAYS_SQL = f"""
    SELECT xchange, symbol, trade_date, volume, avg_volume_30d, volume / avg_volume_30d AS volume_ratio
    FROM {sql.lookback_measures()} WHERE volume >= 3 * CAST(avg_volume_30d AS HUGEINT)"""


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar and 200-bar exponential moving averages of each listing's close."""
    return signals.compute_exponential_averages(Dataset(spark, data_dir).history())


EXPONENTIAL_MOVING_AVERAGES_SQL = f"""
    SELECT xchange, symbol, trade_date, close,
        list_reduce(closes, lambda average, price: 2 / 51 * price + 49 / 51 * average) AS ema_50,
        list_reduce(closes, lambda average, price: 2 / 201 * price + 199 / 201 * average) AS ema_200
    FROM (SELECT *, list(CAST(close AS DOUBLE)) OVER (PARTITION BY xchange, symbol ORDER BY trade_date) AS closes
        FROM {sql.TRADED_BARS} WHERE close IS NOT NULL)"""


def clipped_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily return outliers by iteratively clipping each listing's most extreme returns."""
    return returns.find_return_outliers(Dataset(spark, data_dir).history())


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five peers per listing whose daily returns are highly correlated with its own."""
    return peers.find_correlated_peers(Dataset(spark, data_dir).history())


def share_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and reverse splits from the bars, for review against corporate announcements."""
    return splits.detect_splits(Dataset(spark, data_dir).history())


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the history to the current share basis so ranges, changes and averages are comparable across splits."""
    return splits.build_adjusted_history(Dataset(spark, data_dir).history())


def split_adjusted_statistics(
    spark: SparkSession, data_dir: str, trade_date: str = RUN_DATE
) -> DataFrame:
    """Compute split-adjusted daily statistics, so that splits do not distort price changes and ranges."""
    return splits.compute_adjusted_statistics(
        Dataset(spark, data_dir).history(), EXCHANGES, trade_date
    )
