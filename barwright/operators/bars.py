"""Deduplicate raw history rows to one bar per exchange, symbol and date.

The history has no unique key: an in-progress bar may be sent thousands of times a day, so every analysis starts here.
Deduplication uses an aggregate, so map-side partial aggregation reduces a hot key to one row per task before the
shuffle. A listing then has at most one row per calendar day, which bounds every window and array keyed by listing.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.schemas import BAR_KEY, BAR_VALUE_COLUMNS, LISTING_KEY

# Deduplication keeps the version of a bar that sorts highest by these columns, with nulls lowest. An in-progress
# bar accumulates volume through the day, so this selects its latest state.
VERSION_ORDER = ["volume", "close", "high", "low", "open"]

# The symbol comes first because Spark sorts fastest when the leading column has high cardinality.
LISTING_SORT_COLUMNS = ["symbol", "xchange"]
_BAR_SORT_COLUMNS = ["symbol", "trade_date", "xchange"]

# A task can run several sorts over this many bars without spilling.
_ROWS_PER_TASK = 500_000


def listing_window(*extra_columns: str) -> WindowSpec:
    """Return an unordered window partitioned by listing and any ``extra_columns``."""
    return Window.partitionBy(*LISTING_SORT_COLUMNS, *extra_columns)


def listing_date_window() -> WindowSpec:
    return listing_window().orderBy("trade_date")


def filter_valid_keys(history: DataFrame) -> DataFrame:
    """Return the rows with a non-null symbol and trade date."""
    return history.filter("symbol IS NOT NULL AND trade_date IS NOT NULL")


def filter_null_keys(history: DataFrame) -> DataFrame:
    return history.filter("symbol IS NULL OR trade_date IS NULL")


def filter_traded_rows(history: DataFrame) -> DataFrame:
    """Return the rows with a valid key and a positive volume."""
    return filter_valid_keys(history).filter("volume > 0")


def deduplicate_bars(
    history: DataFrame, value_columns: Sequence[str] = tuple(BAR_VALUE_COLUMNS)
) -> DataFrame:
    """Return one bar per key, regardless of volume.

    Pass only the required ``value_columns`` to prune lower-priority columns from the scan and the shuffle.
    """
    order_columns = _get_dedup_order_columns(value_columns)
    by_key = filter_valid_keys(history).groupBy(*_BAR_SORT_COLUMNS)
    if order_columns == ["volume"]:
        return by_key.agg(F.max("volume").alias("volume")).select(*BAR_KEY, "volume")
    deduplicated = by_key.agg(F.max(F.struct(*order_columns)).alias("kept"))
    return deduplicated.select(*BAR_KEY, *(f"kept.{name}" for name in value_columns))


def deduplicate_traded_bars(
    history: DataFrame, value_columns: Sequence[str] = tuple(BAR_VALUE_COLUMNS)
) -> DataFrame:
    """Return one bar per key, keeping only bars with a positive volume."""
    return deduplicate_bars(history.filter("volume > 0"), value_columns)


def deduplicate_bars_by_listing(
    history: DataFrame, value_columns: Sequence[str] = tuple(BAR_VALUE_COLUMNS)
) -> DataFrame:
    """Like `deduplicate_bars`, but partitioned by listing so per-listing windows and aggregates need no extra shuffle.

    Rows are first counted per listing, which eagerly runs a Spark job. The counts set the number of partitions, because
    Spark would use the compressed size, and sorted bars are many times larger in memory. They also identify skewed
    listings, which must be deduplicated before repartitioning. All other rows are shuffled only once.
    """
    df = filter_valid_keys(history)
    order_columns = _get_dedup_order_columns(value_columns)
    skew_threshold = _ROWS_PER_TASK // 10
    aggregates = F.sum(F.least("count", F.lit(skew_threshold))), F.collect_list(
        F.when(F.col("count") > skew_threshold, F.col("symbol"))
    )
    exchange_stats = (
        df.groupBy(*LISTING_SORT_COLUMNS)
        .count()
        .groupBy("xchange")
        .agg(*aggregates)
        .collect()
    )
    num_rows = sum(count for _, count, _ in exchange_stats)
    # Filtering on the exchange enables partition pruning when scanning for its skewed listings.
    skew_filters = [
        F.col("xchange").eqNullSafe(exchange) & F.col("symbol").isin(symbols)
        for exchange, _, symbols in exchange_stats
        if symbols
    ]
    df = df.select(*BAR_KEY, *order_columns)
    if skew_filters:
        is_skewed = reduce(or_, skew_filters)
        df = df.filter(~is_skewed).unionByName(
            deduplicate_bars(df.filter(is_skewed), order_columns)
        )
    cores = history.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        min(
            math.ceil(num_rows / skew_threshold),
            cores * math.ceil(num_rows / cores / _ROWS_PER_TASK),
        )
        if num_rows
        else 1
    )
    # Use at least two partitions: with one, Spark would plan all later steps without a shuffle, however much data they add.
    return deduplicate_bars(
        df.repartition(max(num_partitions, 2), *LISTING_SORT_COLUMNS), value_columns
    )


def deduplicate_traded_bars_by_listing(
    history: DataFrame, value_columns: Sequence[str] = tuple(BAR_VALUE_COLUMNS)
) -> DataFrame:
    """Like `deduplicate_traded_bars`, but partitioned as in `deduplicate_bars_by_listing`."""
    return deduplicate_bars_by_listing(history.filter("volume > 0"), value_columns)


def _get_dedup_order_columns(value_columns: Sequence[str]) -> list[str]:
    """Return the shortest prefix of ``VERSION_ORDER`` that includes all ``value_columns``."""
    return VERSION_ORDER[: max(map(VERSION_ORDER.index, value_columns)) + 1]


def resample_bars(
    history: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate traded bars into weekly, monthly, quarterly or yearly bars. Null prices are skipped."""

    def date_if_not_null(price_column: str):
        return F.when(F.col(price_column).isNotNull(), F.col("trade_date"))

    period_structs = [
        F.struct(
            F.lit(period).alias("period"),
            F.trunc("trade_date", period).alias("period_start"),
        )
        for period in periods
    ]
    return (
        deduplicate_traded_bars(history)
        .select("*", F.inline(F.array(*period_structs)))
        .groupBy(*LISTING_KEY, "period", "period_start")
        .agg(
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )
