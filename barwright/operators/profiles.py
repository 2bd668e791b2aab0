"""Column statistics and distributions. Statistics over the history table use fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.dates import month_label, month_start
from barwright.operators.bars import deduplicate_traded_bars, filter_traded_rows
from barwright.schemas import SESSION_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# A KLL sketch of this size has a rank error of about 0.02%, and stores integer values exactly.
_QUANTILE_SKETCH_SIZE = 16_000


def _build_hll_sketch(column: str) -> Column:
    # Hashing first lets the sketch accept any data type, and ensures that empty strings are counted.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_PRECISION_BITS
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts and length statistics for text columns. Returns one row per column, even for an empty table."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
            F.avg(F.length(name)).alias("avg_length"),
            F.max(F.length(name)).alias("max_length"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def approx_column_stats(df: DataFrame, group_by: str) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per group, for each column but ``group_by``."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_estimate(_build_hll_sketch(name)).alias("approx_distinct"),
        )
        for name in df.columns
        if name != group_by
    ]
    return (
        df.groupBy(group_by)
        .agg(F.array(*profiles).alias("profiles"))
        .select(group_by, F.inline("profiles"))
    )


def approx_active_symbols(
    history: DataFrame, window_days: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Estimate the distinct symbols traded in trailing windows of ``window_days`` calendar days ending at each session.

    Only one sketch per session is shuffled. To merge each sketch a few times rather than once per window that
    contains it, the calendar is split into blocks of the window's length. Each window is then a suffix of one
    block plus a prefix of the next, and both are computed as running unions.
    """
    daily_sketches = (
        filter_traded_rows(history)
        .groupBy("trade_date", "xchange")
        .agg(_build_hll_sketch("symbol").alias("sketch"))
        .repartition("xchange")
        .withColumn("days", F.explode(F.lit(list(window_days))))
    )
    # Emit two rows per session and window: the window's last day with the sketch, and its first day with a null.
    window_bounds = daily_sketches.selectExpr(
        *SESSION_KEY,
        "days",
        "stack(2, unix_date(trade_date), sketch, unix_date(trade_date) - days + 1, NULL) AS (day, sketch)",
    )
    block_window = Window.partitionBy(
        "xchange", "days", F.floor(F.col("day") / F.col("days"))
    )

    def running_union(order_by: Column) -> Column:
        running_window = block_window.orderBy(order_by)
        return F.when(
            F.count("sketch").over(running_window) > 0,
            F.hll_union_agg("sketch").over(running_window),
        )

    def estimate_symbol_count(days: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("days") == days, F.col("part")))
        return F.hll_sketch_estimate(merged).alias(f"symbols_{days}d")

    partial_sketch = F.when(F.isnull("sketch"), running_union(F.desc("day"))).otherwise(
        running_union(F.asc("day"))
    )
    return (
        window_bounds.withColumn("part", partial_sketch)
        .groupBy(*SESSION_KEY)
        .agg(*map(estimate_symbol_count, window_days))
    )


def approx_volume_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate volume quantiles of the traded bars for each exchange and month."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketch = f"kll_sketch_agg_bigint(volume, {_QUANTILE_SKETCH_SIZE})"
    quantiles = F.expr(
        f"kll_sketch_get_quantile_bigint({sketch}, array({probabilities}))"
    )
    return (
        deduplicate_traded_bars(history, ["volume"])
        .groupBy("xchange", month_start().alias("month"))
        .agg(F.count("*").alias("bar_count"), quantiles.alias("quantiles"))
        .select(
            "xchange",
            month_label("month").alias("month"),
            "bar_count",
            *(
                F.get("quantiles", index).alias(f"volume_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
