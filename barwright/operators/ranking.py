"""Exact order statistics over groups that are too large for one task, such as a whole exchange."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.prices import exact_change_sort_keys, percent_change
from barwright.session import store


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based ``position``.

    Spark applies the limit in every task before the shuffle, for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a full group is never shuffled to a single task.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def first_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(df, group_by, order_by, 1).drop("position")


def get_top_movers(
    df: DataFrame, group_by: Sequence[str], start: str, end: str, count: int
) -> DataFrame:
    """Return each group's top gainers and losers between the ``start`` and ``end`` prices, where both are positive."""
    direction = F.when(F.col(end) > F.col(start), 1).otherwise(-1)
    movers = df.filter(
        (F.col(start) > 0) & (F.col(end) > 0) & (F.col(start) != F.col(end))
    )
    movers = movers.withColumn(
        "side", F.when(direction > 0, "gainer").otherwise("loser")
    )
    order_by = [
        *((key * direction).desc() for key in exact_change_sort_keys(start, end)),
        "symbol",
    ]
    return top_n_per_group(movers, [*group_by, "side"], order_by, count).select(
        *group_by,
        "side",
        "position",
        "symbol",
        start,
        end,
        percent_change(start, end).alias("change_pct"),
    )


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group and the group size, ``group_rows``. ``order_by`` must have no ties.

    Groups are range-partitioned. Each partition is numbered independently, then offset by the group's row count
    in the preceding partitions.
    """
    partitioned = store(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_by)
    offsets = (
        partitioned.groupBy(*group_by, "slice")
        .count()
        .select(
            *group_by,
            "slice",
            (F.sum("count").over(group_window.orderBy("slice")) - F.col("count")).alias(
                "shift"
            ),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    position = (
        F.col("shift")
        + F.row_number().over(Window.partitionBy(*group_by, "slice").orderBy(*order_by))
        - 1
    )
    return (
        partitioned.join(offsets, [*group_by, "slice"])
        .withColumn("position", position)
        .drop("slice", "shift")
    )


def _value_bucket(value_column: str, resolution: float) -> Column:
    """Map values to ordered, log-scale buckets about 1.5% wide.

    Buckets stop narrowing once values are as small as ``resolution``. Values of either sign spanning twenty
    orders of magnitude need fewer than 6,000 buckets, regardless of the row count.
    """
    value = F.col(value_column).cast("double")
    return (F.signum(value) * F.floor(F.log1p(F.abs(value) / resolution) * 64)).cast(
        "int"
    )


def with_rank_counts(
    df: DataFrame, group_by: Sequence[str], value_column: str, resolution: float = 1.0
) -> DataFrame:
    """Add the number of rows in the group with a greater and a smaller non-null ``value_column``, and the group size.

    The new columns are ``rows_above``, ``rows_below`` and ``group_rows``. Ties are counted first. Each value
    bucket is then ranked independently and offset by the row count of the buckets above it. ``df`` is
    scanned more than once.
    """
    value_counts = df.groupBy(*group_by, value_column).agg(F.count("*").alias("tied"))
    value_counts = value_counts.withColumn(
        "value_range", _value_bucket(value_column, resolution)
    )

    group_window = Window.partitionBy(*group_by)
    cumulative_size = F.sum("size").over(group_window.orderBy(F.desc("value_range")))
    bucket_offsets = (
        value_counts.groupBy(*group_by, "value_range")
        .agg(F.sum("tied").alias("size"))
        .withColumns(
            {
                "shift": cumulative_size - F.col("size"),
                "group_rows": F.sum("size").over(group_window),
            }
        )
    )

    bucket_window = Window.partitionBy(*group_by, "value_range").orderBy(
        F.desc(value_column)
    )
    rows_at_or_above = F.col("shift") + F.sum("tied").over(bucket_window)
    rank_counts = value_counts.join(bucket_offsets, [*group_by, "value_range"]).select(
        *group_by,
        value_column,
        (rows_at_or_above - F.col("tied")).alias("rows_above"),
        (F.col("group_rows") - rows_at_or_above).alias("rows_below"),
        "group_rows",
    )
    return df.join(rank_counts, [*group_by, value_column])


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_column: str, resolution: float = 1.0
) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two if their count is even.

    Spark's built-in median holds all of a group's distinct values in one task. Here a histogram first finds the
    narrow range that contains the median. Clamping all values to that range preserves the median and
    leaves few distinct values. ``df`` is scanned twice.
    """
    group_window = Window.partitionBy(*group_by)
    histogram = (
        df.groupBy(
            *group_by, _value_bucket(value_column, resolution).alias("value_range")
        )
        .agg(
            F.count(value_column).alias("size"),
            F.min(value_column).alias("least"),
            F.max(value_column).alias("greatest"),
        )
        .withColumn("reached", F.sum("size").over(group_window.orderBy("value_range")))
        .withColumn("half", F.sum("size").over(group_window) / 2)
    )
    median_bounds = (
        histogram.filter(
            F.col("half").between(F.col("reached") - F.col("size"), F.col("reached"))
        )
        .groupBy(*group_by)
        .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    )
    return (
        df.join(median_bounds, list(group_by))
        .groupBy(
            *group_by,
            F.least(F.greatest(value_column, "least"), "greatest").alias("clamped"),
        )
        .agg(F.count(value_column).alias("size"))
        .groupBy(*group_by)
        .agg(F.percentile("clamped", 0.5, F.col("size")).alias("median"))
    )
