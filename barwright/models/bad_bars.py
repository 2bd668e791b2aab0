"""Estimate the probability that each landed bar is a feed error rather than a real price move.

A real move, including a split, persists: the next close stays near the new price. An error is an isolated outlier.
Each bar is therefore compared with the best-matching neighbouring close, adjusted for the exchange's market move
between the two dates and scaled by the listing's own volatility.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.bars import (
    listing_date_window,
    filter_valid_keys,
    deduplicate_traded_bars,
)
from barwright.operators.joins import build_lookup_table
from barwright.operators.loading import (
    has_invalid_range,
    has_missing_value,
    has_valid_close,
)
from barwright.operators.ranking import exact_median
from barwright.schemas import BAR_KEY, BARS_SCHEMA, PRICE_COLUMNS, SESSION_KEY
from barwright.session import materialize

# Prior probability that a bar is an error.
_ERROR_RATE = 0.002
# Errors are modelled as log-uniform between 1/1000 and 1000 times the true value.
_ERROR_DENSITY = 1 / (2 * math.log(1_000))
# Student's t degrees of freedom for real moves. Returns are very heavy-tailed, while log volumes are close to normal.
_PRICE_DEGREES_OF_FREEDOM = 3
_VOLUME_DEGREES_OF_FREEDOM = 10
# Returns are clipped to this magnitude when estimating volatility, so that earlier errors do not mask new ones.
_RETURN_LIMIT = 0.15
# A listing's standard deviations are shrunk toward the typical values, which are weighted as this many bars.
_PRIOR_BARS = 5
_TYPICAL_VOLATILITY = 0.03
_TYPICAL_VOLUME_SPREAD = 1.0
# The daily market return is shrunk toward zero, as if this many additional listings had a zero return.
_PRIOR_PEERS = 2
# Row offsets of the closes that a bar is compared with. Two earlier closes are used, as one may also be an error.
_NEIGHBOUR_OFFSETS = (-2, -1, 1)
_TICK_SIZE = 0.01


def _build_time_series(landed_bars: DataFrame, history: DataFrame) -> DataFrame:
    """Return each listing's daily log close, log volume and log return (``move``) over the history and landed bars."""
    all_bars = history.select(*BARS_SCHEMA.names).unionByName(
        landed_bars.select(*BARS_SCHEMA.names)
    )
    return (
        deduplicate_traded_bars(all_bars.filter(has_valid_close()), ["close", "volume"])
        .selectExpr(*BAR_KEY, "ln(close) AS log_close", "ln(volume) AS log_volume")
        .withColumn(
            "move", F.col("log_close") - F.lag("log_close").over(listing_date_window())
        )
    )


def _compute_market_levels(time_series: DataFrame, landed_keys: DataFrame) -> DataFrame:
    """Compute the cumulative sum of each exchange's median log return, for every day that has a bar."""
    returns = time_series.filter(F.col("move").isNotNull())
    peer_counts = (
        time_series.unionByName(landed_keys, allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(F.count("move").alias("peers"))
    )
    # Subtract one because a listing cannot corroborate its own move.
    other_peers = F.greatest(F.col("peers") - 1, F.lit(0))
    market_return = F.zeroifnull("median") * other_peers / (other_peers + _PRIOR_PEERS)
    level = F.sum(market_return).over(
        Window.partitionBy("xchange").orderBy("trade_date")
    )
    sessions = peer_counts.join(
        F.broadcast(exact_median(returns, SESSION_KEY, "move", resolution=0.01)),
        SESSION_KEY,
        "left",
    )
    return sessions.select(*SESSION_KEY, level.alias("market_level"))


def _compute_expected_values(landed_bars: DataFrame, history: DataFrame) -> DataFrame:
    """For each landed key, compute the log closes implied by its neighbours, plus volatility and volume statistics."""
    date_window = listing_date_window()
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def implied_log_close(offset: int) -> Column:
        neighbour = F.expr(
            f"{'lead' if offset > 0 else 'lag'}(log_close - market_level, {abs(offset)}) IGNORE NULLS"
        )
        return neighbour.over(date_window) + F.col("market_level")

    def smoothed_stddev(value: Column, prior_stddev: float) -> Column:
        bar_count = F.count(value).over(full_window)
        sum_of_squares = F.zeroifnull(F.var_pop(value).over(full_window)) * bar_count
        return F.sqrt(
            (sum_of_squares + _PRIOR_BARS * prior_stddev**2) / (bar_count + _PRIOR_BARS)
        )

    clipped_return = F.signum("move") * F.least(F.abs("move"), F.lit(_RETURN_LIMIT))
    expected_columns = {
        "suggested": F.array(*map(implied_log_close, _NEIGHBOUR_OFFSETS)),
        "volatility": smoothed_stddev(clipped_return, _TYPICAL_VOLATILITY),
        "usual_log_volume": F.avg("log_volume").over(full_window),
        "volume_spread": smoothed_stddev(F.col("log_volume"), _TYPICAL_VOLUME_SPREAD),
    }
    time_series = materialize(_build_time_series(landed_bars, history))
    landed_keys = materialize(
        filter_valid_keys(landed_bars).select(*BAR_KEY).distinct()
    )
    expected_df = (
        time_series.join(
            landed_keys.withColumn("is_landed", F.lit(True)), BAR_KEY, "full"
        )
        .join(
            F.broadcast(_compute_market_levels(time_series, landed_keys)), SESSION_KEY
        )
        .withColumns(expected_columns)
        .filter("is_landed")
    )
    return build_lookup_table(
        expected_df, BAR_KEY, *(F.first(name).alias(name) for name in expected_columns)
    )


def _with_z_scores(df: DataFrame) -> DataFrame:
    """Add ``expected_close``, the implied close that best fits the bar, and the price and volume z-scores."""
    min_log_price = F.log(F.least(*PRICE_COLUMNS))
    max_log_price = F.log(F.greatest(*PRICE_COLUMNS))

    def with_deviation(level: Column) -> Column:
        return F.struct(
            F.greatest(max_log_price - level, level - min_log_price).alias("miss"),
            level.alias("level"),
        )

    return (
        df.withColumn(
            "nearest",
            F.array_min(F.transform(F.array_compact("suggested"), with_deviation)),
        )
        .withColumn("expected_close", F.exp("nearest.level"))
        # Include the tick size: one tick is a large relative move for a penny stock, but not an anomaly.
        .withColumn(
            "price_spread", F.hypot("volatility", _TICK_SIZE / F.col("expected_close"))
        )
        .withColumn("price_z", F.expr("nearest.miss / price_spread"))
        .withColumn(
            "volume_z", F.expr("(ln(volume) - usual_log_volume) / volume_spread")
        )
    )


def _error_probability(z: Column, stddev: Column, dof: int) -> Column:
    """Return the posterior probability of an error, modelling real moves as Student's t with the given ``stddev``."""
    norm_constant = (
        math.gamma((dof + 1) / 2) / math.gamma(dof / 2) / math.sqrt((dof - 2) * math.pi)
    )
    valid_weight = (
        (1 - _ERROR_RATE)
        * norm_constant
        / stddev
        * F.pow(1 + z * z / (dof - 2), -(dof + 1) / 2)
    )
    error_weight = _ERROR_RATE * _ERROR_DENSITY
    return F.coalesce(error_weight / (valid_weight + error_weight), F.lit(_ERROR_RATE))


def score_bars(landed_bars: DataFrame, history: DataFrame) -> DataFrame:
    """Assign each landed row an error ``score`` from 0 to 1, and the main ``reason`` if the score is at least 0.5.

    Invalid rows score 1. ``price_z`` is the z-score of the bar's price furthest from ``expected_close``.
    Only a positive ``volume_z`` raises the score, since an in-progress bar is sent with partial volume.
    """
    risk_columns = {
        "fault": F.when(F.isnull("symbol") | F.isnull("trade_date"), "unidentified")
        .when(has_missing_value(), "missing_value")
        .when(
            (F.least(*PRICE_COLUMNS) <= 0) | (F.col("volume") < 0), "impossible_value"
        )
        .when(has_invalid_range(), "bad_range"),
        "price_risk": _error_probability(
            F.col("price_z"), F.col("price_spread"), _PRICE_DEGREES_OF_FREEDOM
        ),
        "volume_risk": _error_probability(
            F.expr("greatest(volume_z, 0)"),
            F.col("volume_spread"),
            _VOLUME_DEGREES_OF_FREEDOM,
        ),
    }
    anomaly_reason = F.expr(
        "if(price_risk >= volume_risk, 'price_jump', 'volume_jump')"
    )
    return (
        _with_z_scores(
            landed_bars.join(
                _compute_expected_values(landed_bars, history), BAR_KEY, "left"
            )
        )
        .withColumns(risk_columns)
        .withColumn(
            "score",
            F.expr("if(fault IS NULL, 1 - (1 - price_risk) * (1 - volume_risk), 1)"),
        )
        .withColumn(
            "reason", F.coalesce("fault", F.when(F.col("score") >= 0.5, anomaly_reason))
        )
        .select(
            "file_id",
            "line_no",
            *BAR_KEY,
            "close",
            "expected_close",
            "price_z",
            "volume_z",
            "score",
            "reason",
        )
    )
