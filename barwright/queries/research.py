"""Backtests and evaluations of the library's signals, rankings and detections against actual outcomes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import backtests, splits
from barwright.queries import sql
from barwright.queries.analytics import MOVING_AVERAGE_CROSSOVERS_SQL
from barwright.session import store
from barwright.sources.dataset import Dataset

_log = logging.getLogger(__name__)


def score_split_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detected splits with announced splits, and return every split with its match status."""
    dataset = Dataset(spark, data_dir)
    announced_df = splits.resolve_announced_splits(
        dataset.history(), dataset.split_notices()
    )
    scored_df = store(
        splits.compare_splits(announced_df, splits.detect_splits(dataset.history()))
    )
    for exchange, status, count in sorted(
        scored_df.groupBy("xchange", "status").count().collect()
    ):
        _log.info("%s: %d splits %s", exchange, count, status)
    return scored_df


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving average crossover strategy and return the outcome of each trade."""
    return backtests.backtest_crossovers(Dataset(spark, data_dir).history())


CROSSOVER_BACKTEST_SQL = f"""
    WITH bars AS MATERIALIZED {sql.TRADED_BARS},
    executed AS (
        SELECT s.xchange, s.symbol, s.trade_date AS signal_date, direction, min(b.trade_date) AS entry_date,
            arg_min(b.open, b.trade_date) AS entry_price
        FROM ({MOVING_AVERAGE_CROSSOVERS_SQL}) s JOIN bars b USING (xchange, symbol)
        WHERE b.trade_date > s.trade_date AND b.open > 0 GROUP BY ALL),
    trades AS (
        SELECT *, lead(entry_date) OVER w AS exit_date, lead(entry_price) OVER w AS sold_at FROM executed
        WINDOW w AS (PARTITION BY xchange, symbol ORDER BY signal_date) QUALIFY direction = 'up'),
    held AS (
        SELECT t.xchange, t.symbol, signal_date, entry_date, entry_price, exit_date,
            coalesce(max(sold_at), arg_max(close, trade_date) FILTER (close > 0), max(entry_price)) AS exit_price,
            count(trade_date) AS bars_held, min(close) FILTER (close > 0) AS lowest
        FROM trades t LEFT JOIN bars b ON b.xchange = t.xchange AND b.symbol = t.symbol
            AND trade_date >= entry_date AND trade_date < coalesce(exit_date, DATE 'infinity')
        GROUP BY ALL)
    SELECT * EXCLUDE (lowest), {sql.relative_change("entry_price", "exit_price", scale=1)} AS trade_return,
        {sql.relative_change("entry_price", "lowest", scale=1)} AS worst_return
    FROM held"""


def momentum_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-month return, turnover and compounded growth of each monthly momentum decile."""
    return backtests.build_momentum_portfolios(Dataset(spark, data_dir).history())


MOMENTUM_PORTFOLIOS_SQL = f"""
    WITH closes AS (
        SELECT xchange, symbol, {sql.MONTH} AS month, 12 * year(trade_date) + month(trade_date) AS number,
            arg_max(close, trade_date) AS close
        FROM {sql.TRADED_BARS} WHERE close > 0 GROUP BY ALL),
    gains AS (
        SELECT xchange, symbol, c.number, {sql.relative_change("p.close", "c.close", scale=1)} AS gain,
            {sql.change_sort_key("p.close", "c.close")} AS exact_gain
        FROM closes c JOIN closes p USING (xchange, symbol) WHERE c.number = p.number + 1),
    members AS (
        SELECT xchange, symbol, number + 1 AS number,
            CAST(10 * (row_number() OVER (PARTITION BY xchange, number ORDER BY exact_gain, symbol) - 1)
                // count(*) OVER (PARTITION BY xchange, number) + 1 AS INT) AS decile
        FROM gains),
    portfolios AS (
        SELECT xchange, month, decile, count(*) AS member_count, count(*) FILTER (gain IS NULL) AS stale_count,
            avg(coalesce(gain, 0)) AS portfolio_return, avg(if(stayed, 0, 1)) AS turnover
        FROM members
        JOIN (SELECT DISTINCT xchange, number, month FROM closes) USING (xchange, number)
        LEFT JOIN gains USING (xchange, symbol, number)
        LEFT JOIN (SELECT * REPLACE (number + 1 AS number), true AS stayed FROM members)
            USING (xchange, symbol, number, decile)
        GROUP BY ALL)
    SELECT *, product(1 + portfolio_return) OVER (PARTITION BY xchange, decile ORDER BY month) AS growth
    FROM portfolios"""
