"""Streaming views of the landed bars: latest quotes, session totals, volume leaders and breakout alerts.

Deliveries are ordered by their own ``arrived_at``, ``file_id`` and ``line_no``, so the results do not depend on
how files are batched or the order in which they are read. Corrections can arrive arbitrarily late, so a watermark
could never evict streaming state. These jobs keep their state in tables instead, and each micro-batch reads only
the data it affects.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from barwright.arguments import DateLike, ExchangeDay, parse_date
from barwright.functions.dates import date_literal, month_label, in_exchange_days
from barwright.operators.bars import filter_valid_keys, filter_traded_rows
from barwright.operators.monthly import TOP_N
from barwright.operators.ranking import top_n_per_group
from barwright.operators.sessions import collect_exchange_days
from barwright.operators.signals import find_range_breakouts
from barwright.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    COUNT_TYPE,
    DATE_TYPE,
    DELIVERY_ORDER,
    LANDED_BARS_SCHEMA,
    LISTING_KEY,
    PRICE_TYPE,
    SESSION_KEY,
    TEXT_TYPE,
    schema,
)
from barwright.session import materialize
from barwright.sources.partitioned import Partition, PartitionedTable
from barwright.streaming.control import for_each_batch

_EXCHANGE_MONTH_KEY = ["xchange", "month"]
_ROW_COUNTS_SCHEMA = schema(row_count=COUNT_TYPE, late_row_count=COUNT_TYPE)
_BAR_VERSIONS_SCHEMA = StructType(
    [
        *(LANDED_BARS_SCHEMA[name] for name in (*BAR_KEY, *DELIVERY_ORDER, "volume")),
        *_ROW_COUNTS_SCHEMA,
        *schema(batch=COUNT_TYPE),
    ]
)
_MONTHLY_VOLUMES_SCHEMA = schema(
    xchange=TEXT_TYPE,
    month=TEXT_TYPE,
    symbol=TEXT_TYPE,
    total_volume=COUNT_TYPE,
    volume_count=COUNT_TYPE,
    batch=COUNT_TYPE,
)


def quote_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, LANDED_BARS_SCHEMA, ["xchange"])


def totals_table(spark: SparkSession, root: str) -> PartitionedTable:
    key_schema = schema(xchange=TEXT_TYPE, month=TEXT_TYPE, trade_date=DATE_TYPE)
    table_schema = StructType(
        [
            *key_schema,
            *_ROW_COUNTS_SCHEMA,
            *schema(symbol_count=COUNT_TYPE, total_volume=COUNT_TYPE),
        ]
    )
    return PartitionedTable(spark, root, table_schema, _EXCHANGE_MONTH_KEY)


def leaders_table(spark: SparkSession, root: str) -> PartitionedTable:
    table_schema = schema(
        xchange=TEXT_TYPE,
        month=TEXT_TYPE,
        position=IntegerType(),
        symbol=TEXT_TYPE,
        total_volume=COUNT_TYPE,
    )
    return PartitionedTable(spark, root, table_schema, _EXCHANGE_MONTH_KEY)


def alert_table(spark: SparkSession, root: str) -> PartitionedTable:
    table_schema = schema(
        xchange=TEXT_TYPE,
        symbol=TEXT_TYPE,
        trade_date=DATE_TYPE,
        side=TEXT_TYPE,
        threshold=PRICE_TYPE,
    )
    return PartitionedTable(
        spark, root, table_schema, ["xchange"], cluster_by=["trade_date"]
    )


def _aggregate_latest_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """For each key, return the ``value_columns`` of its latest row by ``order_by`` and the sums of ``sum_columns``."""
    sums = (F.sum(name).alias(name) for name in sum_columns)
    aggregated_df = df.groupBy(*key_columns).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("last"), *sums
    )
    return aggregated_df.select(*key_columns, "last.*", *sum_columns)


def maintain_latest_quotes(
    landed_bars_df: DataFrame,
    quotes: PartitionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest delivered version of each listing's most recent traded bar."""

    def get_latest_bars(bars_df: DataFrame) -> DataFrame:
        return _aggregate_latest_by_key(
            bars_df, LISTING_KEY, ["trade_date", *DELIVERY_ORDER], BAR_VALUE_COLUMNS
        )

    def upsert_quotes(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(get_latest_bars(filter_traded_rows(batch_df)))
        quotes.rewrite(
            get_latest_bars(
                quotes.read(quotes.partitions_of(updates_df)).unionByName(updates_df)
            )
        )

    return for_each_batch(landed_bars_df, upsert_quotes, checkpoint, every)


def _update_partitions_idempotently(
    table: PartitionedTable,
    partitions: Sequence[Partition],
    batch_id: int,
    update_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions with the result of ``update_fn``, unless ``batch_id`` has already been applied."""
    existing_df = table.read(partitions)
    if partitions and existing_df.filter(F.col("batch") == batch_id).isEmpty():
        table.rewrite(
            update_fn(existing_df.drop("batch")).withColumn("batch", F.lit(batch_id))
        )


class _BarStateStore:
    """The latest version and row counts of each bar, partitioned by exchange-day under the checkpoint directory.

    A correction can lower a total, so the current version of every bar must be retained.
    """

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.table = PartitionedTable(
            spark, f"{checkpoint}/versions", _BAR_VERSIONS_SCHEMA, SESSION_KEY
        )

    def entries(self, batch_df: DataFrame) -> DataFrame:
        is_late = F.col("arrived_at").cast("date") > F.col("trade_date")
        with_counts_df = filter_valid_keys(batch_df).withColumns(
            {"row_count": F.lit(1), "late_row_count": is_late.cast("int")}
        )
        return materialize(self.merged(with_counts_df))

    def merged(self, df: DataFrame) -> DataFrame:
        return _aggregate_latest_by_key(
            df,
            ["symbol", *SESSION_KEY],
            DELIVERY_ORDER,
            ["volume"],
            _ROW_COUNTS_SCHEMA.names,
        )

    def enter(
        self, updates_df: DataFrame, days: Sequence[ExchangeDay], batch_id: int
    ) -> None:
        _update_partitions_idempotently(
            self.table,
            days,
            batch_id,
            lambda existing_df: self.merged(existing_df.unionByName(updates_df)),
        )


def _get_month_partitions(days: Sequence[ExchangeDay]) -> list[Partition]:
    return sorted({(exchange, day.isoformat()[:7]) for exchange, day in days})


def maintain_session_totals(
    landed_bars_df: DataFrame,
    totals: PartitionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each exchange-day's row count, late row count, symbol count and current total volume.

    A row is late if it arrived after its trade date.
    """
    state_store = _BarStateStore(totals.spark, checkpoint)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = state_store.entries(batch_df)
        days = collect_exchange_days(updates_df)
        state_store.enter(updates_df, days, batch_id)
        updated_totals_df = (
            state_store.table.read(days)
            .groupBy(*SESSION_KEY, month_label("trade_date").alias("month"))
            .agg(
                *(F.sum(name).alias(name) for name in _ROW_COUNTS_SCHEMA.names),
                F.count("*").alias("symbol_count"),
                F.sum("volume").alias("total_volume"),
            )
        )
        totals.rewrite(
            totals.read(_get_month_partitions(days))
            .filter(~in_exchange_days(days))
            .unionByName(updated_totals_df)
        )

    return for_each_batch(landed_bars_df, update_totals, checkpoint, every)


def maintain_volume_leaders(
    landed_bars_df: DataFrame,
    leaders: PartitionedTable,
    checkpoint: str,
    count: int = TOP_N,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each exchange-month's top listings by volume, using incrementally updated running totals."""
    state_store = _BarStateStore(leaders.spark, checkpoint)
    volumes_table = PartitionedTable(
        leaders.spark,
        f"{checkpoint}/volumes",
        _MONTHLY_VOLUMES_SCHEMA,
        _EXCHANGE_MONTH_KEY,
    )

    def to_volume_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
        return versions_df.select(
            *LISTING_KEY,
            month_label("trade_date").alias("month"),
            (sign * F.col("volume")).alias("total_volume"),
            (sign * F.col("volume").isNotNull().cast("long")).alias("volume_count"),
        )

    def update_leaders(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = state_store.entries(batch_df)
        days = collect_exchange_days(updates_df)

        def apply_volume_deltas(existing_df: DataFrame) -> DataFrame:
            previous_df = state_store.table.read(days).drop("batch")
            combined_df = existing_df.unionByName(
                to_volume_deltas(previous_df, -1)
            ).unionByName(
                to_volume_deltas(
                    state_store.merged(previous_df.unionByName(updates_df)), 1
                )
            )
            sums = (
                F.sum(name).alias(name) for name in ("total_volume", "volume_count")
            )
            return combined_df.groupBy("symbol", *_EXCHANGE_MONTH_KEY).agg(*sums)

        # Update the totals first, because the deltas depend on the bar versions from before this batch.
        _update_partitions_idempotently(
            volumes_table, _get_month_partitions(days), batch_id, apply_volume_deltas
        )
        state_store.enter(updates_df, days, batch_id)
        volume_or_null = F.when(F.col("volume_count") > 0, F.col("total_volume"))
        totals_df = volumes_table.read(_get_month_partitions(days)).withColumn(
            "total_volume", volume_or_null
        )
        leaders.replace(
            top_n_per_group(
                totals_df,
                _EXCHANGE_MONTH_KEY,
                [F.desc_nulls_last("total_volume"), "symbol"],
                count,
            )
        )

    return for_each_batch(landed_bars_df, update_leaders, checkpoint, every)


def alert_on_breakouts(
    landed_bars_df: DataFrame,
    ranges_df: DataFrame,
    as_of: DateLike,
    alerts: PartitionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per listing, day and side when a bar dated after ``as_of`` breaks out of its 52-week range.

    ``ranges_df`` holds each listing's ``low_52w`` and ``high_52w`` as of ``as_of``. Every micro-batch reads it, so it
    should be materialized rather than recomputed. New alerts are deduplicated against those stored for the same days.
    """
    ranges_df = ranges_df.select(*LISTING_KEY, "low_52w", "high_52w")

    def append_new_alerts(batch_df: DataFrame, _: int) -> None:
        high_low_df = batch_df.groupBy(*BAR_KEY).agg(
            F.max("high").alias("high"), F.min("low").alias("low")
        )
        breakouts_df = find_range_breakouts(
            high_low_df.join(ranges_df, LISTING_KEY)
        ).withColumnRenamed("previous_extreme", "threshold")
        breakouts_df = materialize(breakouts_df)
        existing_alerts_df = alerts.read().filter(
            in_exchange_days(collect_exchange_days(breakouts_df))
        )
        alerts.append(
            breakouts_df.join(existing_alerts_df, [*BAR_KEY, "side"], "left_anti")
        )

    new_bars_df = filter_traded_rows(landed_bars_df).filter(
        F.col("trade_date") > date_literal(parse_date(as_of))
    )
    return for_each_batch(new_bars_df, append_new_alerts, checkpoint, every)
