"""Backtests of the published signals and rankings. Transaction costs and stock splits are ignored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.dates import month_label, month_start
from barwright.functions.prices import exact_change_sort_keys, relative_change
from barwright.operators.bars import (
    LISTING_SORT_COLUMNS,
    listing_window,
    deduplicate_traded_bars,
)
from barwright.operators.ranking import with_position
from barwright.operators.signals import with_crossovers
from barwright.schemas import LISTING_KEY
from barwright.session import store


def backtest_crossovers(history: DataFrame) -> DataFrame:
    """Return the trades from buying after the 50-day average crosses above the 200-day and selling when it reverses.

    A signal is executed at the first positive open after it, and is ignored if there is none. An open position is
    valued at its last positive close. ``worst_return`` is the return at the lowest positive close while it was held.
    """

    def execution_bar(signal_expr: str) -> Column:
        return F.expr(
            f"get(filter(bars, bar -> bar.trade_date > {signal_expr}.trade_date AND bar.open > 0), 0)"
        )

    def collect_sorted(column: Column) -> Column:
        return F.sort_array(F.collect_list(column))

    signal = F.when(F.col("direction").isNotNull(), F.struct("trade_date", "direction"))
    held_sql = "filter(bars, bar -> bar.trade_date >= entry.trade_date AND nvl(bar.trade_date < exit.trade_date, true))"
    return (
        with_crossovers(history, ["open", "close"])
        .groupBy(*LISTING_SORT_COLUMNS)
        .agg(
            collect_sorted(F.struct("trade_date", "open", "close")).alias("bars"),
            collect_sorted(signal).alias("signals"),
        )
        .select("*", F.posexplode("signals").alias("place", "signal"))
        .filter("signal.direction = 'up'")
        .withColumns(
            {
                "entry": execution_bar("signal"),
                "exit": execution_bar("get(signals, place + 1)"),
            }
        )
        .filter("entry IS NOT NULL")
        .withColumn("held", F.expr(held_sql))
        .withColumn("closes", F.expr("filter(held.close, close -> close > 0)"))
        .selectExpr(
            *LISTING_KEY,
            "signal.trade_date AS signal_date",
            "entry.trade_date AS entry_date",
            "entry.open AS entry_price",
            "exit.trade_date AS exit_date",
            "coalesce(exit.open, try_element_at(closes, -1), entry.open) AS exit_price",
            "bigint(size(held)) AS bars_held",
            "array_min(closes) AS lowest",
        )
        .withColumn("trade_return", relative_change("entry_price", "exit_price"))
        .withColumn("worst_return", relative_change("entry_price", "lowest"))
        .drop("lowest")
    )


def _adjacent_month_value(column: str, offset: int) -> Column:
    """Return the listing's ``column`` value for the next (1) or previous (-1) calendar month, or null if missing."""
    month_window = listing_window().orderBy("month")
    is_adjacent = F.lead("month", offset).over(month_window) == F.add_months(
        "month", offset
    )
    return F.when(is_adjacent, F.lead(column, offset).over(month_window))


def build_momentum_portfolios(history: DataFrame) -> DataFrame:
    """Rank each exchange's listings into deciles by monthly return (10 is best) and hold them for the next month.

    A monthly return compares the last positive closes of consecutive months. Members with no positive close in the
    holding month are counted in ``stale_count`` and get a zero return. ``turnover`` is the fraction of members that are
    new to the decile, and ``growth`` is the compounded value of one unit invested in the decile since inception.
    """
    bars = deduplicate_traded_bars(history, ["close"]).filter("close > 0")
    by_month = bars.groupBy(*LISTING_SORT_COLUMNS, month_start().alias("month"))
    monthly_closes = store(by_month.agg(F.max_by("close", "trade_date").alias("close")))
    candidates = (
        monthly_closes.withColumns(
            {
                "before": _adjacent_month_value("close", -1),
                "after": _adjacent_month_value("close", 1),
            }
        )
        .filter("before IS NOT NULL")
        .withColumn("month", F.add_months("month", 1))
        .join(
            F.broadcast(monthly_closes.select("xchange", "month").distinct()),
            ["xchange", "month"],
        )
    )
    ranked = with_position(
        candidates,
        ["xchange", "month"],
        [*exact_change_sort_keys("before", "close"), "symbol"],
    )
    cumulative_window = Window.partitionBy("xchange", "decile").orderBy("month")
    return (
        ranked.withColumn("decile", F.expr("int(10 * position div group_rows + 1)"))
        .withColumn(
            "is_new", ~F.col("decile").eqNullSafe(_adjacent_month_value("decile", -1))
        )
        .groupBy("xchange", "month", "decile")
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(F.isnull("after")).alias("stale_count"),
            F.avg(F.zeroifnull(relative_change("close", "after"))).alias(
                "portfolio_return"
            ),
            F.avg(F.col("is_new").cast("int")).alias("turnover"),
        )
        .withColumn(
            "growth", F.product(1 + F.col("portfolio_return")).over(cumulative_window)
        )
        .withColumn("month", month_label("month"))
    )
