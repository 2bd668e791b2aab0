"""Readers for price files, symbol lists and statistics records.

The formats have no header or escaping, and use ``*`` for a missing value. Blank lines are skipped. Every other
line produces one row, with missing or malformed fields set to null and extra fields ignored. Lines are parsed
with SQL expressions because Spark's CSV reader is more lenient about numbers than these formats allow.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.functions.parsing import is_blank, parse_field, unquote
from barwright.schemas import (
    HISTORY_FIELDS_SCHEMA,
    PRICE_FIELDS_SCHEMA,
    RECORD_FIELDS_SCHEMA,
    SYMBOL_FIELDS_SCHEMA,
)
from barwright.sources.deliveries import ExchangeDirs, read_deliveries


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format for parsing a ``line`` into typed ``fields``, which may be ``quoted``."""

    fields: StructType
    separator: str = ","
    quoted: bool = False

    def parse(self, lines_df: DataFrame, skip_blank: bool = True) -> DataFrame:
        """Replace the ``line`` column with the parsed fields."""
        df = lines_df.filter(f"NOT {is_blank('line')}") if skip_blank else lines_df
        passthrough_columns = [name for name in lines_df.columns if name != "line"]
        for projection in self._steps():
            df = df.selectExpr(*passthrough_columns, *projection)
        return df

    def query(self, table: str, passthrough_columns: list[str]) -> str:
        """Build the SQL equivalent of `parse` for a table of lines, preserving ``passthrough_columns``."""
        query = f"SELECT * FROM {table} WHERE NOT {is_blank('line')}"
        for projection in self._steps():
            query = f"SELECT {', '.join([*projection, *passthrough_columns])} FROM ({query})"
        return query

    def _steps(self) -> list[list[str]]:
        field_exprs = [f"get(fields, {index})" for index in range(len(self.fields))]
        return [
            [f"split(line, '{self.separator}', {len(self.fields) + 1}) AS fields"],
            [
                f"{unquote(expr) if self.quoted else expr} AS {name}"
                for expr, name in zip(field_exprs, self.fields.names)
            ],
            [
                f"{parse_field(field.name, field.dataType)} AS {field.name}"
                for field in self.fields
            ],
        ]


PRICE_FORMAT = LineFormat(PRICE_FIELDS_SCHEMA)
SYMBOL_FORMAT = LineFormat(SYMBOL_FIELDS_SCHEMA, r"\t")
RECORD_FORMAT = LineFormat(RECORD_FIELDS_SCHEMA, quoted=True)


def record_rejection_reason() -> Column:
    """Return the reason to reject a record ``line`` from export, or null if it is valid.

    The line must have the expected field count and match the ``xchange`` and ``trade_date`` of its partition.
    """
    num_fields = len(RECORD_FIELDS_SCHEMA)
    split_expr = f"split(line, ',', {num_fields + 3})"
    return (
        F.when(F.size(F.expr(split_expr)) != num_fields + 2, "field_count")
        .when(
            F.expr(unquote(f"get({split_expr}, {num_fields})")) != F.col("xchange"),
            "other_exchange",
        )
        .when(
            F.expr(unquote(f"get({split_expr}, {num_fields + 1})"))
            != F.col("trade_date"),
            "other_date",
        )
    )


def read_lines(spark: SparkSession, exchange_dirs: ExchangeDirs) -> DataFrame:
    """Read every ``line`` of the files in each exchange's directory."""
    return read_deliveries(spark, exchange_dirs).select("xchange", "line")


def read_price_files(spark: SparkSession, exchange_dirs: ExchangeDirs) -> DataFrame:
    return PRICE_FORMAT.parse(read_lines(spark, exchange_dirs))


def read_history_files(spark: SparkSession, exchange_dirs: ExchangeDirs) -> DataFrame:
    """Read bar history stored as text: price lines with ISO dates such as 2017-02-01."""
    return LineFormat(HISTORY_FIELDS_SCHEMA).parse(read_lines(spark, exchange_dirs))


def read_symbol_files(spark: SparkSession, exchange_dirs: ExchangeDirs) -> DataFrame:
    return SYMBOL_FORMAT.parse(read_lines(spark, exchange_dirs))
