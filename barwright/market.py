"""Storage layout for a market's files and tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from barwright.sources.catalog import MarketCatalog, lines_table_name
from barwright.sources.dataset import EXCHANGES
from barwright.sources.deliveries import ExchangeDirs, get_exchange_dirs
from barwright.sources.partitioned import PartitionedTable
from barwright.sources.tables import (
    HistoryTable,
    record_lines_table,
    rejected_record_table,
    statistics_table,
    symbol_table,
)


@dataclass(frozen=True)
class Market:
    """The default layout under one ``root``. Jobs accept individual paths and tables, so custom layouts also work."""

    spark: SparkSession
    root: str
    exchanges: tuple[str, ...] = EXCHANGES
    database: str = "market"
    history_by_month: bool = True

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def folders(self, zone: str) -> ExchangeDirs:
        """Return each exchange's directory in ``zone``, one of ``spool``, ``landing`` or ``symbol_lists``."""
        return get_exchange_dirs(self.path(zone), self.exchanges)

    def checkpoint(self, *parts: str) -> str:
        return self.path("checkpoints", *parts)

    def history(self) -> HistoryTable:
        return HistoryTable(
            self.spark,
            self.path("history"),
            self.history_by_month,
            f"{self.database}.history",
        )

    def statistics(self) -> PartitionedTable:
        return statistics_table(
            self.spark, self.path("statistics"), f"{self.database}.daily_statistics"
        )

    def records(self) -> PartitionedTable:
        return record_lines_table(
            self.spark,
            self.path("records"),
            f"{self.database}.{lines_table_name('statistics')}",
        )

    def rejected_records(self) -> PartitionedTable:
        return rejected_record_table(self.spark, self.path("rejected_records"))

    def symbols(self) -> PartitionedTable:
        return symbol_table(self.spark, self.path("symbols"))

    def catalog(self) -> MarketCatalog:
        return MarketCatalog(self.spark, self.database, self.path("warehouse"))
