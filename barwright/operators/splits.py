"""Detect stock splits from bars and back-adjust earlier bars so that prices stay comparable."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.arguments import DateLike, Exchanges, parse_date, parse_exchanges
from barwright.functions.dates import date_literal
from barwright.operators.bars import (
    listing_window,
    deduplicate_bars,
    listing_date_window,
    deduplicate_traded_bars,
)
from barwright.operators.sessions import filter_rows_as_of, sessions
from barwright.operators.statistics import daily_statistics
from barwright.schemas import BAR_KEY, LISTING_KEY, PRICE_TYPE, PRICE_COLUMNS
from barwright.session import store

ADJUSTED_PRICE_TYPE = "decimal(20,4)"

# Candidate ratios in addition to N-for-1 and 1-for-N. Each applies to both forward and reverse splits.
_FRACTIONAL_RATIOS = [(3, 2), (5, 2), (7, 2), (4, 3), (5, 3), (5, 4), (7, 4)]
# Log-scale penalties for fractional ratios and uncommon integer ratios (e.g. 13), relative to common ones (2, 7, 25).
_FRACTIONAL_RATIO_PENALTY = 3.0
_UNCOMMON_RATIO_PENALTY = 1.0
_MAX_RATIO_TERM = 10_000

# Gaps and distances between prices are measured as natural logs of the price ratio.
_MIN_GAP = 0.2
# A listing's noise is the RMS of its overnight gaps, each clipped to this value, combined with cent rounding error.
_MAX_NOISE = 0.05
_ROUNDING_ERROR_STDDEV = 0.01 / math.sqrt(12)
# In units of noise: the minimum gap, and the margin added to `_CLOSE_MATCH_TOLERANCE` when volume supports the split.
_MIN_GAP_SIGMAS = 5
_LOOSE_MATCH_SIGMAS = 3
# Fractional ratios are so closely spaced that above this noise level every gap would match one.
_MAX_FRACTIONAL_RATIO_NOISE = 0.02
# Maximum gap-to-ratio error without volume support. Fractional ratios need an almost exact match, because news
# often moves a price by a similar amount.
_CLOSE_MATCH_TOLERANCE = 0.025
_EXACT_MATCH_TOLERANCE = 0.001
# Relative tolerance between the sustained shift in closing prices and the split size.
_SHIFT_TOLERANCE = 0.29
# Volume is noisy, so it only has to shift by this fraction of the split size to support a split.
_VOLUME_SHIFT_FRACTION = 0.3
# Number of bars on each side of a gap used to estimate the sustained price and volume levels.
_PRICE_WINDOW_BARS = 5
_VOLUME_WINDOW_BARS = 15


def _find_overnight_gaps(history: DataFrame) -> DataFrame:
    """Return bars that open far from the previous close, with their surrounding closes, volume shift and noise."""
    date_window = listing_date_window()

    def sorted_closes(offsets: range) -> Column:
        return F.sort_array(
            F.array_compact(
                F.array(
                    *(F.lead("price", offset).over(date_window) for offset in offsets)
                )
            )
        )

    def cumulative_log_volume(offset: int) -> Column:
        frame = date_window.rowsBetween(Window.unboundedPreceding, offset)
        total = F.coalesce(F.sum("log_volume").over(frame), F.lit(0.0))
        return F.struct(total.alias("total"), F.count("*").over(frame).alias("bars"))

    def mean_between(start: str, end: str) -> Column:
        return F.expr(
            f"try_divide({end}.total - {start}.total, {end}.bars - {start}.bars)"
        )

    window_columns = {
        "before": sorted_closes(range(-_PRICE_WINDOW_BARS, 0)),
        "after": sorted_closes(range(_PRICE_WINDOW_BARS)),
        "long_ago": cumulative_log_volume(-_VOLUME_WINDOW_BARS - 1),
        "yesterday": cumulative_log_volume(-1),
        "later": cumulative_log_volume(_VOLUME_WINDOW_BARS - 1),
    }
    mean_squared_gap = F.avg(
        F.expr(f"if(NOT is_gap, least(gap * gap, {_MAX_NOISE**2}D), NULL)")
    ).over(listing_window())
    rounding_error = _ROUNDING_ERROR_STDDEV * F.hypot(
        1 / F.col("previous"), 1 / F.col("opening")
    )
    return (
        deduplicate_traded_bars(history)
        .filter("close > 0")
        .selectExpr(
            *BAR_KEY,
            "double(close) AS price",
            "double(if(open > 0, open, close)) AS opening",
            "ln(volume) AS log_volume",
        )
        .withColumn("previous", F.lag("price").over(date_window))
        .withColumn("gap", F.expr("ln(previous / opening)"))
        .withColumn("is_gap", F.abs("gap") >= _MIN_GAP)
        # Few listings have any gaps, so filter to those before evaluating the many window functions below.
        .withColumns(
            {
                "ever_gaps": F.bool_or("is_gap").over(listing_window()),
                "usual_square": mean_squared_gap,
            }
        )
        .filter("ever_gaps")
        .withColumns(window_columns)
        .filter("is_gap")
        .withColumn(
            "volume_shift",
            mean_between("yesterday", "later") - mean_between("long_ago", "yesterday"),
        )
        .withColumn(
            "noise", F.hypot(F.sqrt(F.zeroifnull("usual_square")), rounding_error)
        )
    )


def _estimate_split_ratio() -> Column:
    """Return the ratio (``more`` to ``fewer`` shares) that best fits the gap, given the noise and rarity penalties."""
    observed_ratio = F.least(F.exp(F.abs("gap")), F.lit(_MAX_RATIO_TERM))

    def score_candidate(
        numerator: Column, denominator: Column | int, penalty: Column | float
    ) -> Column:
        error = F.abs(F.abs("gap") - F.log(numerator / denominator))
        cost = F.pow(error / F.col("noise"), 2) / 2 + penalty
        return F.struct(
            cost.alias("cost"),
            error.alias("miss"),
            numerator.alias("more"),
            F.lit(denominator).alias("fewer"),
        )

    def score_integer_candidate(step: Column) -> Column:
        numerator = F.greatest(F.round(observed_ratio / step) * step, F.lit(2)).cast(
            "int"
        )
        is_common = (numerator <= 10) | (
            numerator % F.when(numerator <= 50, 5).otherwise(25) == 0
        )
        return score_candidate(
            numerator, 1, F.when(is_common, 0.0).otherwise(_UNCOMMON_RATIO_PENALTY)
        )

    fractional_candidates = F.transform(
        F.lit([*map(list, _FRACTIONAL_RATIOS)]),
        lambda pair: score_candidate(pair[0], pair[1], _FRACTIONAL_RATIO_PENALTY),
    )
    return F.array_min(
        F.concat(
            F.transform(F.lit([1, 5, 25]), score_integer_candidate),
            fractional_candidates,
        )
    )


def detect_splits(history: DataFrame) -> DataFrame:
    """Return one row per split, dated on the first post-split bar, with its ``new_shares`` per ``old_shares``.

    A split appears as an overnight gap that matches a ratio of small integers, within the listing's own overnight
    noise. Two checks distinguish it from other price jumps:

    - a decimal point error lasts only one bar, so most closes on each side of the gap must stay near that side's level;
    - a split changes the share count, so volume must move opposite to the price, unless the ratio is almost exact.

    A split with only one bar before or after it, such as one on a listing's latest bar, is not ``confirmed``. If its
    ratio is a power of ten it could be a decimal point error, so it also requires volume support.
    """

    def majority_near_level(prices_column: str, level_column: str) -> Column:
        nearby_prices = F.filter(
            prices_column,
            lambda price: 2 * F.abs(F.log(price / F.col(level_column))) < F.abs("gap"),
        )
        return 2 * F.size(nearby_prices) > F.size(prices_column)

    def median(prices_column: str) -> Column:
        return F.expr(
            f"({prices_column}[int((size({prices_column}) - 1) div 2)] + {prices_column}[int(size({prices_column}) div 2)]) / 2"
        )

    numerator = F.col("terms.more")
    denominator = F.col("terms.fewer")
    is_forward_split = F.col("gap") > 0
    log_ratio = F.signum("gap") * F.log(numerator / denominator)
    has_volume_support = (
        F.col("volume_shift") / log_ratio >= _VOLUME_SHIFT_FRACTION
    ).eqNullSafe(True)
    extra_tolerance = F.when(
        has_volume_support, _LOOSE_MATCH_SIGMAS * F.col("noise") / denominator
    ).otherwise(0)
    is_confirmed = F.least(F.size("before"), F.size("after")) > 1
    return (
        _find_overnight_gaps(history)
        .filter(F.abs("gap") >= _MIN_GAP_SIGMAS * F.col("noise"))
        .filter(
            majority_near_level("before", "previous")
            & majority_near_level("after", "opening")
        )
        # Spark would inline a plain expression into each filter below. A generator (explode) is evaluated only once.
        .withColumn("terms", F.explode(F.array(_estimate_split_ratio())))
        .filter(
            F.col("terms.miss")
            <= F.when(denominator == 1, _CLOSE_MATCH_TOLERANCE).otherwise(
                _EXACT_MATCH_TOLERANCE
            )
            + extra_tolerance
        )
        .filter((denominator == 1) | (F.col("noise") <= _MAX_FRACTIONAL_RATIO_NOISE))
        .filter(
            F.abs(F.log(median("before") / median("after")) / log_ratio - 1)
            <= _SHIFT_TOLERANCE
        )
        .filter(
            is_confirmed | has_volume_support | ~numerator.isin(10, 100, 1_000, 10_000)
        )
        .select(
            *BAR_KEY,
            F.when(is_forward_split, numerator)
            .otherwise(denominator)
            .alias("new_shares"),
            F.when(is_forward_split, denominator)
            .otherwise(numerator)
            .alias("old_shares"),
            F.exp("gap").alias("observed_ratio"),
            is_confirmed.alias("confirmed"),
        )
    )


def resolve_announced_splits(history: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the active splits in ``notices``, each dated on its listing's first bar on or after the ex-date.

    The latest notice per action is used, and the action is dropped if that notice is a withdrawal or lacks positive
    share counts. If several splits map to the same bar, the latest notice wins. Splits that would fall on a listing's
    first bar or after its last are excluded, because they cannot be observed in the bars.
    """

    def latest_per_key(df: DataFrame, *key_columns: str) -> DataFrame:
        order_columns = ["announced_at", "notice_id"]
        value_columns = [
            name for name in df.columns if name not in (*order_columns, *key_columns)
        ]
        return (
            df.groupBy(*key_columns)
            .agg(F.max(F.struct(*order_columns, *value_columns)).alias("last"))
            .select(*key_columns, "last.*")
        )

    active_notices = latest_per_key(notices, "action_id").filter(
        "NOT withdrawn AND new_shares > 0 AND old_shares > 0"
    )
    bars = deduplicate_traded_bars(history, ["close"]).filter("close > 0")
    trading_days = bars.groupBy(*LISTING_KEY).agg(
        F.collect_list("trade_date").alias("days")
    )
    aligned_splits = (
        latest_per_key(active_notices, *LISTING_KEY, "ex_date")
        .join(trading_days, LISTING_KEY)
        .filter("array_min(days) < ex_date AND ex_date <= array_max(days)")
        .withColumn(
            "trade_date", F.expr("array_min(filter(days, day -> day >= ex_date))")
        )
    )
    return latest_per_key(aligned_splits.drop("days"), *BAR_KEY).select(
        *BAR_KEY, "new_shares", "old_shares"
    )


def compare_splits(announced: DataFrame, detected: DataFrame) -> DataFrame:
    """Full outer join announced and detected splits, returning both ratios and a reconciliation ``status``."""

    def select_ratio(splits: DataFrame, prefix: str) -> DataFrame:
        return splits.selectExpr(
            *BAR_KEY, f"new_shares AS {prefix}_new", f"old_shares AS {prefix}_old"
        )

    status = (
        F.when(F.isnull("detected_new"), "undetected")
        .when(F.isnull("announced_new"), "unannounced")
        .when(
            F.expr(
                "bigint(announced_new) * detected_old = bigint(detected_new) * announced_old"
            ),
            "matched",
        )
        .otherwise("other_terms")
    )
    return (
        select_ratio(announced, "announced")
        .join(select_ratio(detected, "detected"), BAR_KEY, "full")
        .withColumn("status", status)
    )


def adjust_for_splits(history: DataFrame, splits: DataFrame) -> DataFrame:
    """Return one bar per key, back-adjusted to the current share basis.

    ``split_factor`` is the number of current shares per share held on the bar's date; prices are
    divided by it and volume is multiplied by it. ``splits`` comes from `detect_splits`, or from a
    corporate actions table with the same columns and at most one row per key.
    """
    date_window = listing_date_window()
    forward_window = date_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    adjustment_periods = splits.select(
        *(F.col(name).alias(f"split_{name}") for name in LISTING_KEY),
        F.lag("trade_date").over(date_window).alias("since"),
        F.col("trade_date").alias("until"),
        F.product(F.col("new_shares") / F.col("old_shares"))
        .over(forward_window)
        .alias("split_factor"),
    )
    join_condition = F.expr(
        "xchange = split_xchange AND symbol = split_symbol AND trade_date < until AND nvl(trade_date >= since, true)"
    )
    # Positive volumes never round below one share. Other volumes are left unchanged.
    volume_sql = "if(volume > 0, greatest(round(volume * split_factor), 1), volume)"
    return (
        deduplicate_bars(history)
        .join(adjustment_periods, join_condition, "left")
        .selectExpr(
            *BAR_KEY,
            *(
                f"{_adjusted_column_sql(name, f'{name} / split_factor', ADJUSTED_PRICE_TYPE)} AS {name}"
                for name in PRICE_COLUMNS
            ),
            f"{_adjusted_column_sql('volume', volume_sql, 'bigint')} AS volume",
            "nvl(split_factor, 1) AS split_factor",
        )
    )


def _adjusted_column_sql(name: str, adjusted_sql: str, data_type: str) -> str:
    """Build the SQL for an adjusted column. Bars from a listing's last split onward keep their exact values."""
    return f"if(split_factor IS NULL, CAST({name} AS {data_type}), try_cast({adjusted_sql} AS {data_type}))"


def build_adjusted_history(history: DataFrame) -> DataFrame:
    """Detect splits in the history and return the split-adjusted bars."""
    # Materializing the splits gives Spark their size, so it can broadcast a small result and avoid shuffling the bars.
    return adjust_for_splits(history, store(detect_splits(history)))


def compute_adjusted_statistics(
    history: DataFrame, exchanges: Exchanges, trade_date: DateLike
) -> DataFrame:
    """Compute statistics for ``trade_date`` with earlier bars adjusted to its share basis. Later bars are ignored.

    ``unconfirmed_split`` flags listings that appear to have split on that date, based on a single bar.
    """
    trade_date = parse_date(trade_date)
    history = history.filter(F.col("xchange").isin(parse_exchanges(exchanges)))
    splits = store(
        detect_splits(history.filter(F.col("trade_date") <= date_literal(trade_date)))
    )
    lookback_bars = filter_rows_as_of(history, trade_date)
    adjusted_bars = adjust_for_splits(lookback_bars, splits).withColumns(
        {name: F.col(name).try_cast(PRICE_TYPE) for name in PRICE_COLUMNS}
    )
    split_flags = splits.select(
        *BAR_KEY, (~F.col("confirmed")).alias("unconfirmed_split")
    )
    return (
        daily_statistics(adjusted_bars, exchanges, trade_date, sessions(lookback_bars))
        .join(split_flags, BAR_KEY, "left")
        .fillna(False)
    )
