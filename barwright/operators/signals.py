"""Trading signals and technical indicators computed over each listing's full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators import rolling
from barwright.operators.bars import (
    listing_window,
    listing_date_window,
    deduplicate_traded_bars_by_listing,
)
from barwright.operators.sessions import (
    LOOKBACK_50D,
    LOOKBACK_30D,
    LOOKBACK_200D,
    LOOKBACK_52W,
    sessions,
)
from barwright.schemas import BAR_KEY, LISTING_KEY


def find_range_breakouts(bars: DataFrame) -> DataFrame:
    """Return one row for each ``side`` on which a bar breaks out of its ``low_52w`` to ``high_52w`` range."""

    def breakout_struct(side: str, is_breakout: Column) -> Column:
        price_fields = [
            F.col(side).alias("price"),
            F.col(f"{side}_52w").alias("previous_extreme"),
        ]
        return F.struct(
            F.lit(side).alias("side"), *price_fields, is_breakout.alias("broken")
        )

    is_new_high = F.col("high") > F.col("high_52w")
    is_new_low = F.col("low") < F.col("low_52w")
    return (
        bars.filter(is_new_high | is_new_low)
        .select(
            *BAR_KEY,
            F.inline(
                F.array(
                    breakout_struct("high", is_new_high),
                    breakout_struct("low", is_new_low),
                )
            ),
        )
        .filter("broken")
        .drop("broken")
    )


def find_new_highs_and_lows(history: DataFrame) -> DataFrame:
    """Return the bars that set a new high or low relative to their listing's previous 52 weeks."""
    bars = rolling.with_lookbacks(
        deduplicate_traded_bars_by_listing(history, ["high", "low"]),
        sessions(history),
        [LOOKBACK_52W],
    )
    return find_range_breakouts(rolling.with_year_range(bars, include_own_bar=False))


def with_crossovers(
    history: DataFrame, value_columns: Sequence[str] = ("close",)
) -> DataFrame:
    """Return every traded bar with its 50-day and 200-day moving averages and, on crossover days, a ``direction``.

    The direction is ``up`` when the 50-day average crosses above the 200-day average and ``down`` when it crosses
    below. Days on which the averages are equal are skipped, so a crossover is reported once they differ again.
    """
    lookbacks = [LOOKBACK_50D, LOOKBACK_200D]
    bars = rolling.with_lookbacks(
        deduplicate_traded_bars_by_listing(history, value_columns),
        sessions(history),
        lookbacks,
    )
    fast_avg = F.col("moving_avg_50d")
    slow_avg = F.col("moving_avg_200d")
    side = F.col("side")
    return (
        rolling.with_means(
            bars,
            moving_avg_50d=("close", LOOKBACK_50D),
            moving_avg_200d=("close", LOOKBACK_200D),
        )
        .withColumn(
            "side", F.when(fast_avg > slow_avg, "up").when(fast_avg < slow_avg, "down")
        )
        .withColumn(
            "direction",
            F.when(
                side != F.expr("lag(side) IGNORE NULLS").over(listing_date_window()),
                side,
            ),
        )
    )


def find_moving_average_crossovers(history: DataFrame) -> DataFrame:
    """Return the days on which the 50-day moving average crossed the 200-day moving average."""
    crossovers = with_crossovers(history).filter("direction IS NOT NULL")
    return crossovers.select(*BAR_KEY, "direction", "moving_avg_50d", "moving_avg_200d")


def find_unusual_volumes(history: DataFrame, min_ratio: int = 3) -> DataFrame:
    """Return bars with at least ``min_ratio`` times the published 30-day average volume (current bar included)."""
    bars = rolling.with_lookbacks(
        deduplicate_traded_bars_by_listing(history, ["volume"]),
        sessions(history),
        [LOOKBACK_30D],
    )
    return (
        rolling.with_means(bars, avg_volume_30d=("volume", LOOKBACK_30D))
        .filter(F.expr("volume div avg_volume_30d") >= min_ratio)
        .selectExpr(
            *BAR_KEY,
            "volume",
            "avg_volume_30d",
            "volume / avg_volume_30d AS volume_ratio",
        )
    )


def compute_exponential_averages(
    history: DataFrame, spans: Sequence[int] = (50, 200)
) -> DataFrame:
    """Add ``ema_<span>`` to every bar with a close. The EMA is seeded with the first close, and each bar is one step.

    With ``decay = 1 - 2/(span+1)``, the EMA after n steps is ``decay**n`` times the sum of its initial value
    and the terms ``(1-decay) * close / decay**step``, so it can be computed as a running sum. Those terms would
    overflow over a long history, so the step count resets every calendar year, and the totals of completed years
    are accumulated into the next year's initial value.
    """
    if min(spans) < 2:
        raise ValueError("a span must be at least 2")
    decay_factors = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    year_window = listing_window("year").orderBy("trade_date")
    preceding_window = (
        listing_window()
        .orderBy("year", "trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    close = F.col("close").cast("double")

    def year_to_date_sum(decay: float) -> Column:
        term = close * (1 - decay) / F.pow(decay, "step")
        return F.sum(term).over(
            year_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def ema_column(name: str, decay: float) -> Column:
        initial_value = F.aggregate(
            "finished_years",
            F.col("first_close"),
            lambda acc, year: (acc + year[name]) * F.pow(decay, year.step),
        )
        return F.coalesce(
            (initial_value + F.col(name)) * F.pow(decay, "step"), close
        ).alias(name)

    return (
        deduplicate_traded_bars_by_listing(history, ["close"])
        .filter(F.col("close").isNotNull())
        .withColumn("year", F.year("trade_date"))
        .withColumns(
            {
                "step": F.row_number().over(year_window),
                "next_date": F.lead("trade_date").over(year_window),
            }
        )
        .withColumns(
            {name: year_to_date_sum(decay) for name, decay in decay_factors.items()}
        )
        .withColumn(
            "year_end", F.when(F.isnull("next_date"), F.struct("step", *decay_factors))
        )
        .withColumns(
            {
                "finished_years": F.collect_list("year_end").over(preceding_window),
                "first_close": F.first(close).over(preceding_window),
            }
        )
        .select(
            *LISTING_KEY,
            "trade_date",
            "close",
            *(ema_column(name, decay) for name, decay in decay_factors.items()),
        )
    )
