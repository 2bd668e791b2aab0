"""Readers for a market's history, symbol lists and pending deliveries, archived as Parquet tables in a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwright.operators.symbols import union_exchange_tables
from barwright.schemas import (
    BARS_SCHEMA,
    DELIVERED_LINES_SCHEMA,
    LANDED_ROWS_SCHEMA,
    RECORD_LINES_SCHEMA,
    SPLIT_NOTICES_SCHEMA,
    SYMBOL_FIELDS_SCHEMA,
    TEXT_TYPE,
    schema,
)

EXCHANGES = ("NASDAQ", "NYSE")


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def history(self) -> DataFrame:
        """Read all bars loaded so far."""
        return self._table("bar_history", BARS_SCHEMA)

    def landed_rows(self) -> DataFrame:
        """Read the rows that have landed but have not been loaded yet."""
        return self._table("landing_bars", LANDED_ROWS_SCHEMA)

    def spool_lines(self) -> DataFrame:
        """Read the raw lines of price files that have not been collected from the spool yet."""
        return self._table("spool_lines", DELIVERED_LINES_SCHEMA)

    def symbol_list(self, exchange: str) -> DataFrame:
        return self._table(symbol_table_name(exchange), SYMBOL_FIELDS_SCHEMA)

    def symbols(self) -> DataFrame:
        """Return the union of the current symbol lists of all exchanges."""
        return union_exchange_tables(
            {exchange: self.symbol_list(exchange) for exchange in EXCHANGES}
        )

    def symbol_list_lines(self) -> DataFrame:
        """Read the raw lines of the incoming symbol list snapshot."""
        return self._table(
            "symbol_list_lines", schema(xchange=TEXT_TYPE, line=TEXT_TYPE)
        )

    def record_lines(self) -> DataFrame:
        """Read the raw lines of previously published statistics files."""
        return self._table("statistics_lines", RECORD_LINES_SCHEMA)

    def split_notices(self) -> DataFrame:
        """Read stock split announcements, including splits that may not have taken effect."""
        return self._table("split_notices", SPLIT_NOTICES_SCHEMA)

    def _table(self, name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{name}.parquet"
        )


def symbol_table_name(exchange: str) -> str:
    return f"{exchange.lower()}_symbols"
