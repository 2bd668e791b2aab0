"""Daily returns, and the risk and market metrics derived from them."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.dates import month_label, month_start
from barwright.functions.prices import (
    to_cents,
    exact_change_sort_keys,
    percent_change,
    relative_change,
)
from barwright.operators.bars import (
    listing_date_window,
    deduplicate_traded_bars_by_listing,
    filter_traded_rows,
)
from barwright.operators.ranking import exact_median, get_top_movers
from barwright.operators.sessions import join_previous_session, sessions
from barwright.schemas import BAR_KEY, LISTING_KEY, SESSION_KEY

_BASIS_POINT = 1e-4


def compute_session_changes(history: DataFrame) -> DataFrame:
    """Compute each bar's percent change and opening gap against the listing's close on the exchange's previous session."""
    bars = deduplicate_traded_bars_by_listing(history, ["open", "close"])
    return join_previous_session(bars, history, ["close"]).select(
        *BAR_KEY,
        "previous_session",
        "prev_close",
        "open",
        "close",
        percent_change("prev_close", "close").alias("change_pct"),
        percent_change("prev_close", "open").alias("gap_pct"),
    )


def compute_daily_returns(history: DataFrame) -> DataFrame:
    """Return the bars with a positive close on both their session and the previous one, adding ``daily_return``."""
    return (
        join_previous_session(
            deduplicate_traded_bars_by_listing(history, ["close", "volume"]),
            history,
            ["close", "volume"],
        )
        .filter((F.col("prev_close") > 0) & (F.col("close") > 0))
        .withColumn("daily_return", relative_change("prev_close", "close"))
    )


def compute_monthly_volatility(history: DataFrame) -> DataFrame:
    """Compute the sample standard deviation, maximum and minimum of daily returns per listing and month."""
    return (
        compute_daily_returns(history)
        .groupBy(*LISTING_KEY, month_start().alias("month"))
        .agg(
            F.count("*").alias("return_count"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.max("daily_return").alias("best_return"),
            F.min("daily_return").alias("worst_return"),
        )
        .filter(F.col("return_count") >= 2)
        .withColumn("month", month_label("month"))
    )


def compute_market_breadth(history: DataFrame) -> DataFrame:
    """Compute each session's advancer and decliner counts and volumes, with the cumulative advance-decline line."""
    is_advancer = F.col("daily_return") > 0
    is_decliner = F.col("daily_return") < 0
    session_totals = (
        compute_daily_returns(history)
        .groupBy(*SESSION_KEY)
        .agg(
            F.count_if(is_advancer).alias("advancers"),
            F.count_if(is_decliner).alias("decliners"),
            F.count_if(F.col("daily_return") == 0).alias("unchanged"),
            F.sum(F.when(is_advancer, F.col("volume"))).alias("up_volume"),
            F.sum(F.when(is_decliner, F.col("volume"))).alias("down_volume"),
        )
    )
    running_window = Window.partitionBy("xchange").orderBy("trade_date")
    return (
        sessions(history)
        .join(F.broadcast(session_totals), SESSION_KEY, "left")
        .fillna(0)
        .withColumn(
            "advance_decline_line",
            F.sum(F.col("advancers") - F.col("decliners")).over(running_window),
        )
    )


def get_daily_movers(history: DataFrame, top: int = 10) -> DataFrame:
    """Return each session's top gainers and losers relative to the previous close."""
    bars = join_previous_session(
        deduplicate_traded_bars_by_listing(history, ["close"]), history, ["close"]
    )
    return get_top_movers(bars, SESSION_KEY, "prev_close", "close", top)


def compute_betas(history: DataFrame) -> DataFrame:
    """Regress each listing's returns on the market return, defined as the median return of its exchange."""
    returns = compute_daily_returns(history).select(*BAR_KEY, "daily_return")
    market_returns = exact_median(returns, SESSION_KEY, "daily_return", _BASIS_POINT)

    def nonzero_stddev(column: str):
        return F.when(F.min(column) < F.max(column), F.stddev_pop(column))

    covariance = F.covar_pop("daily_return", "median")
    return (
        returns.join(F.broadcast(market_returns), SESSION_KEY)
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("pair_count"),
            F.try_divide(covariance, nonzero_stddev("median") ** 2).alias("beta"),
            F.try_divide(
                covariance, nonzero_stddev("median") * nonzero_stddev("daily_return")
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= 2)
    )


def compute_max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each listing's maximum drawdown from a prior peak close, breaking ties by the earliest trough."""
    running_window = listing_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_peak = F.min(
        F.struct((-F.col("close")).alias("negated"), "trade_date")
    ).over(running_window)
    columns = ["peak_date", "peak_close", "trough_date", "trough_close"]
    drawdown_sort_keys = [
        *exact_change_sort_keys("peak_close", "trough_close"),
        "trough_date",
    ]
    return (
        deduplicate_traded_bars_by_listing(history, ["close"])
        .filter(F.col("close") > 0)
        .withColumn("peak", running_peak)
        .selectExpr(
            *LISTING_KEY,
            "peak.trade_date AS peak_date",
            "-peak.negated AS peak_close",
            "trade_date AS trough_date",
            "close AS trough_close",
        )
        .groupBy("symbol", "xchange")
        .agg(
            F.min(
                F.struct(*drawdown_sort_keys, F.struct(*columns).alias("fall"))
            ).alias("deepest")
        )
        .select(*LISTING_KEY, "deepest.fall.*")
        .withColumn("drawdown", F.abs(relative_change("peak_close", "trough_close")))
    )


def compute_dual_listed_spreads(
    history: DataFrame, exchanges: tuple[str, str]
) -> DataFrame:
    """Compare each symbol's closes and volumes over the days on which it has a close on both exchanges."""

    def bar_for_exchange(exchange: str):
        return F.max(F.when(F.col("xchange") == exchange, F.struct("volume", "close")))

    # A single aggregation both deduplicates keys and pivots the two exchanges into columns.
    shared_days = (
        filter_traded_rows(history.filter(F.col("xchange").isin(*exchanges)))
        .groupBy("symbol", "trade_date")
        .agg(
            bar_for_exchange(exchanges[0]).alias("one"),
            bar_for_exchange(exchanges[1]).alias("other"),
        )
        .withColumn("spread", F.abs(F.col("one.close") - F.col("other.close")))
        .filter(F.col("spread").isNotNull())
    )
    return shared_days.groupBy("symbol").agg(
        F.count("*").alias("shared_days"),
        F.max("spread").alias("max_spread"),
        F.max(F.struct("spread", "trade_date"))
        .getField("trade_date")
        .alias("max_spread_date"),
        (F.sum(to_cents("spread")) / F.count("*") / 100).alias("avg_spread"),
        F.sum("one.volume").alias(f"{exchanges[0].lower()}_volume"),
        F.sum("other.volume").alias(f"{exchanges[1].lower()}_volume"),
    )


def find_return_outliers(history: DataFrame, num_stddevs: float = 4.0) -> DataFrame:
    """Find outlier returns by iterative sigma clipping, so that one large error cannot mask smaller ones.

    Each pass removes a listing's returns that lie more than ``num_stddevs`` standard deviations from the mean
    of its remaining returns, until a pass removes none. ``removed_in`` is the 1-based pass number. A listing has
    at most one return per day, so all its passes run in memory instead of as separate Spark jobs.
    """

    @F.arrow_udf("array<int>")
    def sigma_clip(series: pa.Array) -> pa.Array:
        """Return the pass that removes each return, or 0 if none does. Passes are vectorized over a batch's listings."""
        lengths = series.value_lengths().to_numpy()
        returns = series.flatten().to_numpy()
        listing_ids = np.repeat(np.arange(len(series)), lengths)
        removed_in = np.zeros(len(returns), np.int32)
        active_idx = np.arange(len(returns))
        for pass_number in count(1):
            group_ids = listing_ids[active_idx]
            group_sizes = np.bincount(group_ids)[group_ids]
            residuals = (
                returns[active_idx]
                - np.bincount(group_ids, returns[active_idx])[group_ids] / group_sizes
            )
            is_outlier = (
                residuals**2 * (group_sizes - 1)
                > num_stddevs**2 * np.bincount(group_ids, residuals**2)[group_ids]
            )
            if not is_outlier.any():
                return pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(lengths)).astype(np.int32), removed_in
                )
            removed_in[active_idx[is_outlier]] = pass_number
            active_idx = active_idx[
                ~is_outlier & np.isin(group_ids, group_ids[is_outlier])
            ]

    return (
        compute_daily_returns(history)
        .groupBy("symbol", "xchange")
        .agg(
            F.sort_array(F.collect_list(F.struct("trade_date", "daily_return"))).alias(
                "series"
            )
        )
        .withColumn("removed_in", sigma_clip("series.daily_return"))
        .select(*LISTING_KEY, F.inline(F.arrays_zip("series", "removed_in")))
        .filter("removed_in > 0")
        .select(*LISTING_KEY, "series.*", "removed_in")
    )
