"""Register market tables in the Spark catalog so that they can be queried with SQL.

All tables are external: creating or dropping one never modifies its files. Text files are exposed as a table of raw
lines plus a typed view that parses them exactly as the library does, which Spark's CSV tables would not.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.arguments import parse_exchange, validate_identifier
from barwright.operators.profiles import profile_text_columns
from barwright.schemas import SESSION_KEY, TEXT_TYPE, schema
from barwright.sources import files
from barwright.sources.deliveries import ExchangeDirs
from barwright.sources.partitioned import PartitionedTable
from barwright.sources.text import (
    PRICE_FORMAT,
    RECORD_FORMAT,
    SYMBOL_FORMAT,
    LineFormat,
)

_COLUMN_STATISTICS = "column_statistics"


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def lines_table_name(view_name: str) -> str:
    """Return the name of the raw lines table that backs a typed view."""
    return f"{view_name}_lines"


class MarketCatalog:
    """A catalog database, created if it does not exist. All ``declare_*`` methods are idempotent."""

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.database = validate_identifier(database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {self._location(location)}"
        )

    def qualified(self, name: str) -> str:
        return f"{self.database}.{validate_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def declare_landing(self, root: str) -> None:
        """Create the ``landing`` view over the price files of all exchanges, leaving dates unparsed."""
        self._declare_text(
            "landing", PRICE_FORMAT, root, options={"recursiveFileLookup": "true"}
        )

    def declare_symbols(self, exchange_dirs: ExchangeDirs) -> None:
        """Create a ``symbols_<exchange>`` view with column statistics per list, and a ``symbols`` union view."""
        view_names = {
            exchange: f"symbols_{parse_exchange(exchange).lower()}"
            for exchange in exchange_dirs
        }
        for exchange, name in view_names.items():
            self._declare_text(name, SYMBOL_FORMAT, exchange_dirs[exchange])
            self._analyze(name)
        union_query = " UNION ALL ".join(
            f"SELECT {_sql_literal(exchange)} AS xchange, symbol, company FROM {self.qualified(name)}"
            for exchange, name in view_names.items()
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.qualified('symbols')} AS {union_query}"
        )

    def declare_records(self, root: str) -> None:
        """Create the ``statistics`` view over the published text records."""
        self._declare_text("statistics", RECORD_FORMAT, root, SESSION_KEY)

    def declare_table(self, name: str, table: PartitionedTable) -> None:
        self._declare(
            name, table.schema, table.file_format, table.root, table.partition_by
        )

    def drop(self, name: str) -> None:
        """Drop a table and any typed view over it, for example to recreate it. Data files are kept."""
        backing_table = self._table_of(name)
        if backing_table != self.qualified(name):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {backing_table}")

    def column_statistics(self, name: str) -> dict[str, dict]:
        """Return a symbol list's per-column counts and lengths, as stored when it was last declared."""
        property_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(name)} ({_COLUMN_STATISTICS})"
        )
        return json.loads(property_df.first()["value"])

    def register_all(self, name: str) -> None:
        """Discover all of a table's partition directories and register them in the catalog."""
        self.spark.catalog.recoverPartitions(self._table_of(name))

    def register_days(
        self, name: str, partition_values: Iterable[Sequence[object]]
    ) -> None:
        """Register the given (exchange, trade date) partitions without listing the rest of the table."""
        partition_specs = " ".join(
            f"PARTITION (xchange = {_sql_literal(exchange)}, trade_date = {_sql_literal(trade_date)})"
            for exchange, trade_date in partition_values
        )
        backing_table = self._table_of(name)
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(backing_table)

    def partitions(self, name: str) -> DataFrame:
        """Return the registered partitions of a partitioned table, with their values as strings."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._table_of(name)}")
        partition_values = F.str_to_map("partition", F.lit("/"), F.lit("="))
        return partitions_df.select(
            *(
                partition_values[column].alias(column)
                for column in self._partition_columns(name)
            )
        )

    def sizes(self, name: str) -> DataFrame:
        """Return a single row with the ``row_count`` and registered partition count of a table or view."""
        partition_count = (
            self.partitions(name).count() if self._partition_columns(name) else 0
        )
        return self.read(name).agg(
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            F.lit(partition_count).cast("long").alias("partition_count"),
        )

    def _partition_columns(self, name: str) -> list[str]:
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self._table_of(name)} AS JSON"
        ).first()[0]
        return json.loads(metadata_json).get("partition_columns", [])

    def _table_of(self, name: str) -> str:
        """Return the qualified name of the backing table for a typed view, or of the table itself otherwise."""
        lines_table = self.qualified(lines_table_name(name))
        return (
            lines_table
            if self.spark.catalog.tableExists(lines_table)
            else self.qualified(name)
        )

    def _analyze(self, view_name: str) -> None:
        """Record the backing table's size for the optimizer, and store column statistics as a view property."""
        self.spark.sql(
            f"ANALYZE TABLE {self._table_of(view_name)} COMPUTE STATISTICS NOSCAN"
        )
        self.spark.catalog.refreshTable(self._table_of(view_name))
        column_stats = {
            row.column_name: row.asDict()
            for row in profile_text_columns(self.read(view_name)).collect()
        }
        stats_property = (
            f"{_COLUMN_STATISTICS} = {_sql_literal(json.dumps(column_stats))}"
        )
        self.spark.sql(
            f"ALTER VIEW {self.qualified(view_name)} SET TBLPROPERTIES ({stats_property})"
        )

    def _declare_text(
        self,
        name: str,
        line_format: LineFormat,
        location: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        lines_schema = schema(line=TEXT_TYPE, **dict.fromkeys(partition_by, TEXT_TYPE))
        self._declare(
            lines_table_name(name),
            lines_schema,
            "text",
            location,
            partition_by,
            options,
        )
        query = line_format.query(
            self.qualified(lines_table_name(name)), list(partition_by)
        )
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}")

    def _declare(
        self,
        name: str,
        table_schema: StructType,
        file_format: str,
        location: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in table_schema
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns_ddl}) USING {file_format}"
        ]
        if options:
            clauses.append(
                f"OPTIONS ({', '.join(f'{key} {_sql_literal(value)}' for key, value in options.items())})"
            )
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
        files.make_dir(self.spark, location)
        self.spark.sql(" ".join([*clauses, self._location(location)]))

    def _location(self, path: str) -> str:
        # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
        return f"LOCATION {_sql_literal(files.qualify_path(self.spark, path))}"
