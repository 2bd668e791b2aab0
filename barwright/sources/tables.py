"""Table definitions for market data: bar history, statistics and symbol lists."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwright.arguments import ExchangeDay, DateRanges
from barwright.functions.dates import in_date_ranges, month_start, in_exchange_days
from barwright.operators.bars import filter_traded_rows
from barwright.operators.sessions import collect_exchange_days, newest_dates
from barwright.schemas import (
    BAR_KEY,
    BARS_SCHEMA,
    DATE_TYPE,
    RECORD_LINES_SCHEMA,
    SESSION_KEY,
    STATISTICS_SCHEMA,
    SYMBOLS_SCHEMA,
    TEXT_TYPE,
    schema,
)
from barwright.sources import files
from barwright.sources.partitioned import PartitionedTable

_CALENDAR_BYTES = 1 << 26


class HistoryTable:
    """All loaded bars, stored as Parquet partitioned by exchange and sorted by date. Key uniqueness is not enforced.

    Each exchange is subpartitioned by month, so a correction rewrites only the affected months. ``by_month`` can only
    be disabled when the table is created: a table that already has data keeps its existing layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        by_month: bool = True,
        catalog_name: str | None = None,
    ) -> None:
        self.spark, self.root = spark, root
        exchange_table = PartitionedTable(spark, root, BARS_SCHEMA, ["xchange"])
        marker_path = f"{root}/_UNDIVIDED"
        first_entries = [
            next(files.list_dir(spark, exchange_table.folder(partition)), "month=")
            for partition in exchange_table.partitions()
        ]
        if not by_month and not first_entries:
            files.write_file(spark, marker_path)
        self.by_month = all(
            name.startswith("month=") for name in first_entries
        ) and not files.exists(spark, marker_path)
        month_schema = schema(month=DATE_TYPE) if self.by_month else schema()
        self.storage = PartitionedTable(
            spark,
            root,
            StructType([*BARS_SCHEMA, *month_schema]),
            ["xchange", *month_schema.names],
            cluster_by=["trade_date"],
            catalog_name=catalog_name,
            keeps_superseded=True,
        )

    def read(self, date_ranges: DateRanges | None = None) -> DataFrame:
        """Read all rows, or only those in each exchange's date range."""
        if date_ranges is None:
            return self.storage.read().select(*BARS_SCHEMA.names)
        df = self.storage.read([(exchange,) for exchange in date_ranges]).filter(
            in_date_ranges(date_ranges)
        )
        if self.by_month:
            month_ranges = {
                exchange: (start.replace(day=1), end)
                for exchange, (start, end) in date_ranges.items()
            }
            df = df.filter(in_date_ranges(month_ranges, "month"))
        return df.select(*BARS_SCHEMA.names)

    def read_exchanges(self, exchanges: Iterable[str]) -> DataFrame:
        """Read the given exchanges without listing the directories of the others."""
        return self.storage.read([(exchange,) for exchange in exchanges]).select(
            *BARS_SCHEMA.names
        )

    def read_days(self, days: Iterable[ExchangeDay]) -> DataFrame:
        """Read the given exchange-days. A day of None selects the rows with a null date."""
        days = list(days)
        return (
            self.storage.read(self._partitions_of(days))
            .filter(in_exchange_days(days))
            .select(*BARS_SCHEMA.names)
        )

    def newest_dates(self) -> dict[str, date]:
        """Return the latest date of each exchange that has dated rows, reading only its last non-empty partition."""
        dated_partitions = (
            partition
            for partition in self.storage.partitions()
            if None not in partition[1:]
        )
        latest_dates, remaining = {}, sorted(
            dated_partitions, key=lambda partition: partition[1:]
        )
        # A rewrite can leave a partition empty, in which case fall back to the previous one.
        while remaining:
            latest_partitions = {
                partition[0]: partition for partition in remaining
            }.values()
            latest_dates |= newest_dates(self.storage.read(latest_partitions))
            remaining = [
                partition
                for partition in remaining
                if partition[0] not in latest_dates
                and partition not in latest_partitions
            ]
        return latest_dates

    def sessions(self, date_ranges: DateRanges) -> list[ExchangeDay]:
        """Return the trading sessions in each exchange's date range, using the cached calendar.

        Each partition caches its session dates in a small sidecar file, along with a fingerprint of its data files.
        Only partitions whose cache is missing or stale are scanned, so the result is always up to date.
        """
        self.storage.finish_interrupted_rewrite()
        month_ranges = {
            exchange: (str(start.replace(day=1)), str(end))
            for exchange, (start, end) in date_ranges.items()
        }
        session_days, stale_partitions = [], {}
        for partition in self.storage.partitions():
            exchange, *month_values = partition
            start, end = month_ranges.get(exchange, (None, None))
            if start and all(month and start <= month <= end for month in month_values):
                fingerprint = self.storage.state(partition)
                path = self._calendar_file(partition)
                cached_lines = (
                    files.exists(self.spark, path)
                    and files.read_first_bytes(
                        self.spark, path, _CALENDAR_BYTES
                    ).split()
                )
                if cached_lines and cached_lines[-1].decode() == fingerprint:
                    session_days += [
                        (exchange, date.fromisoformat(day.decode()))
                        for day in cached_lines[:-1]
                    ]
                else:
                    stale_partitions[partition] = fingerprint

        days_by_partition = defaultdict(list)
        for exchange, day in (
            collect_exchange_days(
                filter_traded_rows(self.storage.read(stale_partitions))
            )
            if stale_partitions
            else []
        ):
            days_by_partition[self._partition_of(exchange, day)].append(str(day))
            session_days.append((exchange, day))
        for partition, fingerprint in stale_partitions.items():
            # Write the fingerprint last so a truncated file is never treated as valid.
            content = "\n".join([*days_by_partition[partition], fingerprint])
            files.write_file(
                self.spark, self._calendar_file(partition), content.encode()
            )
        return sorted(
            (exchange, day)
            for exchange, day in session_days
            if date_ranges[exchange][0] <= day <= date_ranges[exchange][1]
        )

    def append(self, bars_df: DataFrame) -> None:
        self.storage.append(self._with_month(bars_df))

    def upsert(self, bars_df: DataFrame) -> None:
        """Insert the bars, replacing all existing rows with the same key. ``bars_df`` is evaluated more than once."""
        self.storage.finish_interrupted_rewrite()
        days = collect_exchange_days(bars_df)
        existing_df = self.storage.read(self._partitions_of(days))
        # Only rows on the affected days can be replaced, so limit the anti join to those.
        is_affected = in_exchange_days(days).eqNullSafe(True)
        unmatched_df = existing_df.filter(is_affected).join(
            bars_df, BAR_KEY, "left_anti"
        )
        self.storage.rewrite(
            existing_df.filter(~is_affected)
            .unionByName(unmatched_df)
            .unionByName(self._with_month(bars_df))
        )

    def rewrite(self, bars_df: DataFrame, exchanges: Collection[str]) -> None:
        """Replace all rows of the given exchanges with ``bars_df``, which may be derived from those rows."""
        partitions = [
            partition
            for partition in self.storage.partitions()
            if partition[0] in exchanges
        ]
        self.storage.rewrite(self._with_month(bars_df), partitions)

    def _with_month(self, bars_df: DataFrame) -> DataFrame:
        return bars_df.withColumn("month", month_start()).select(
            *self.storage.schema.names
        )

    def _partition_of(self, exchange: str, day: date | None) -> tuple:
        return (
            (exchange, day and str(day.replace(day=1)))
            if self.by_month
            else (exchange,)
        )

    def _partitions_of(self, days: Iterable[ExchangeDay]) -> set[tuple]:
        return {self._partition_of(exchange, day) for exchange, day in days}

    def _calendar_file(self, partition: tuple) -> str:
        return f"{self.storage.folder(partition)}/_sessions"


def statistics_table(
    spark: SparkSession, root: str, catalog_name: str | None = None
) -> PartitionedTable:
    """Return the table of typed daily statistics, partitioned by exchange-day."""
    return PartitionedTable(
        spark, root, STATISTICS_SCHEMA, SESSION_KEY, catalog_name=catalog_name
    )


def record_lines_table(
    spark: SparkSession, root: str, catalog_name: str | None = None
) -> PartitionedTable:
    """Return the table of daily statistics stored as text lines, partitioned by exchange-day."""
    return PartitionedTable(
        spark,
        root,
        RECORD_LINES_SCHEMA,
        SESSION_KEY,
        file_format="text",
        catalog_name=catalog_name,
    )


def rejected_record_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of record lines rejected during export, with the rejection reason in ``fault``."""
    return PartitionedTable(
        spark,
        root,
        StructType([*RECORD_LINES_SCHEMA, *schema(fault=TEXT_TYPE)]),
        SESSION_KEY,
    )


def symbol_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, SYMBOLS_SCHEMA, ["xchange"])


def null_key_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of null-key rows quarantined by compaction, partitioned by the source history's ``state``."""
    return PartitionedTable(
        spark, root, StructType([*BARS_SCHEMA, *schema(state=TEXT_TYPE)]), ["state"]
    )


def list_partitions_in_spans(
    table: PartitionedTable, date_ranges: DateRanges
) -> list[tuple[str, str]]:
    """List the table's exchange-day partitions that fall within the date ranges."""
    bounds = {
        exchange: (start.isoformat(), end.isoformat())
        for exchange, (start, end) in date_ranges.items()
    }
    return [
        (exchange, day)
        for exchange, day in table.partitions()
        if exchange in bounds and bounds[exchange][0] <= day <= bounds[exchange][1]
    ]
