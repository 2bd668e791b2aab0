"""Versioned bars with validity intervals (SCD Type 2), for reproducing past figures with point-in-time queries."""

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType, TimestampNTZType

from barwright.functions.dates import month_start, in_exchange_days
from barwright.operators.bars import deduplicate_bars, filter_valid_keys
from barwright.operators.sessions import collect_exchange_days
from barwright.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BARS_SCHEMA,
    DATE_TYPE,
    DELIVERY_ORDER,
    LANDED_BARS_SCHEMA,
    schema,
)
from barwright.session import ScratchSpace
from barwright.sources.partitioned import PartitionedTable

_TIMESTAMP_TYPE = TimestampNTZType()
# High-water mark per bar: the last delivery processed, whether or not it created a version.
_DELIVERY_ORDER_SCHEMA = StructType(
    [LANDED_BARS_SCHEMA[name] for name in DELIVERY_ORDER]
)
_VALIDITY_SCHEMA = schema(
    version=IntegerType(), known_from=_TIMESTAMP_TYPE, known_until=_TIMESTAMP_TYPE
)
_REVISIONS_SCHEMA = StructType(
    [
        *BARS_SCHEMA,
        *_VALIDITY_SCHEMA,
        *schema(seen=_DELIVERY_ORDER_SCHEMA, month=DATE_TYPE),
    ]
)


class RevisionTable:
    """Version history of all bars with a non-null symbol and date, partitioned by exchange and month.

    A version is valid from ``known_from`` (inclusive) to ``known_until`` (exclusive), both in UTC. A null
    ``known_from`` means the version predates the table; a null ``known_until`` means it is still current.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.storage = PartitionedTable(
            spark,
            root,
            _REVISIONS_SCHEMA,
            ["xchange", "month"],
            cluster_by=["trade_date"],
        )

    def read(self) -> DataFrame:
        return self.storage.read().select(
            *BAR_KEY, *_VALIDITY_SCHEMA.names, *BAR_VALUE_COLUMNS
        )

    def as_known_at(self, timestamp: datetime | str) -> DataFrame:
        """Return the version of each bar that was current at the given UTC timestamp."""
        as_of = F.lit(str(timestamp)).cast(_TIMESTAMP_TYPE)
        has_started = F.coalesce("known_from", as_of) <= as_of
        has_ended = (F.col("known_until") <= as_of).eqNullSafe(True)
        return self.read().filter(has_started & ~has_ended).select(*BARS_SCHEMA.names)

    def start(self, history: DataFrame) -> None:
        """Initialize the table with each bar in the history as version 1. Does nothing if already initialized."""
        if not self.storage.partitions():
            bars = deduplicate_bars(history).withColumns(
                {"version": F.lit(1), "month": month_start()}
            )
            # This moves staged partitions into place instead of writing them twice. An empty table has no old ones to retain.
            empty_table = dataclasses.replace(self.storage, keeps_superseded=True)
            empty_table.rewrite(
                empty_table.read().unionByName(bars, allowMissingColumns=True)
            )

    def add(self, landed_bars: DataFrame) -> None:
        """Create a version for each delivery that differs from the previous one, and close the superseded versions.

        Among deliveries with the same arrival time the last one wins, so a bar gets at most one version per file even
        if it is duplicated. Files must be added in arrival order, and adding the same file again is a no-op.
        """
        self.storage.finish_interrupted_rewrite()
        latest_delivery = F.max(
            F.struct(F.struct(*DELIVERY_ORDER).alias("seen"), *BAR_VALUE_COLUMNS)
        ).alias("last")
        updates = (
            filter_valid_keys(landed_bars)
            .groupBy(*BAR_KEY, F.col("arrived_at").alias("known_from"))
            .agg(latest_delivery)
        )
        with ScratchSpace(self.storage.spark) as scratch:
            updates = scratch.store(updates.select(*BAR_KEY, "known_from", "last.*"))
            affected_days = collect_exchange_days(updates)
            stored_versions = self.storage.read(
                {(exchange, day.replace(day=1)) for exchange, day in affected_days}
            )
            affected_versions = stored_versions.filter(
                in_exchange_days(affected_days)
            ).select(*updates.columns)
            self.storage.rewrite(
                stored_versions.filter(~in_exchange_days(affected_days)).unionByName(
                    _merge_versions(affected_versions, updates)
                )
            )


def _merge_versions(stored_versions: DataFrame, updates: DataFrame) -> DataFrame:
    bar_window = Window.partitionBy(*BAR_KEY)
    version_window = bar_window.orderBy("known_from", "is_new")
    bar_values = F.struct(*BAR_VALUE_COLUMNS)
    high_water_mark = F.max(F.when(~F.col("is_new"), F.col("seen"))).over(bar_window)
    return (
        stored_versions.withColumn("is_new", F.lit(False))
        .unionByName(updates.withColumn("is_new", F.lit(True)))
        .withColumn("is_resent", F.col("is_new") & (F.col("seen") <= high_water_mark))
        .withColumn("seen", F.max("seen").over(bar_window))
        .filter("is_resent IS NOT TRUE")
        .withColumn(
            "is_overtaken",
            F.lead("known_from").over(version_window) == F.col("known_from"),
        )
        .filter("is_overtaken IS NOT TRUE")
        .withColumn(
            "is_unchanged",
            bar_values.eqNullSafe(F.lag(bar_values).over(version_window)),
        )
        .filter("NOT is_unchanged")
        .withColumns(
            {
                "version": F.row_number().over(version_window),
                "known_until": F.lead("known_from").over(version_window),
            }
        )
        .withColumn("month", month_start())
        .select(*_REVISIONS_SCHEMA.names)
    )
