"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.schemas import BARS_SCHEMA, LANDED_BARS_SCHEMA


def as_price(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def as_date(value: date | str | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def weekdays(start_date: str, count: int) -> list[date]:
    days = (as_date(start_date) + timedelta(offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count]


def make_bar(
    symbol, trade_date, close=10, volume=100, xchange="NYSE", **prices
) -> tuple:
    """Build a row of the bar history table. Open, high and low default to the close."""
    open_high_low = [
        as_price(prices.get(name, close)) for name in ("open", "high", "low")
    ]
    return (
        xchange,
        symbol,
        as_date(trade_date),
        *open_high_low,
        as_price(close),
        volume,
    )


def make_bars_from_returns(
    symbol: str, days: Sequence[date], returns: Iterable[float]
) -> list[tuple]:
    """Build bars whose closes compound the given returns from a base price of 100."""
    closes = accumulate(
        returns, lambda close, daily_return: close * (1 + daily_return), initial=100
    )
    return [make_bar(symbol, day, close) for day, close in zip(days, list(closes)[1:])]


# Rows that every analysis of traded bars must exclude.
EDGE_CASE_BARS = [
    make_bar(None, "2016-01-09"),
    make_bar("UNDATED", None),
    make_bar("Symbol", None, None, None),
    make_bar("IDLE", "2016-01-10", volume=0),
    make_bar("IDLE", "2016-01-16", volume=-1),
    make_bar("IDLE", "2016-01-17", volume=None),
]


def make_landed_row(file_id: int, line_no: int, arrived_at: str, bar: tuple) -> tuple:
    return (file_id, line_no, bar[0], datetime.fromisoformat(arrived_at), *bar[1:])


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType = BARS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_landed_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, LANDED_BARS_SCHEMA)


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(statement)


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    assert result_df.dtypes == [
        (name, spark_types.get(str(duckdb_type), str(duckdb_type).lower()))
        for name, duckdb_type, *_ in expected.description
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def write_lines(path: Path | str, lines: Iterable[str]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_data_files(directory: Path | str) -> list[Path]:
    """List the Spark part files under a directory, skipping subdirectories that start with "." or "_"."""
    paths = Path(directory).rglob("part-*")
    return sorted(
        path
        for path in paths
        if not any(part[0] in "._" for part in path.relative_to(directory).parts)
    )


def read_output_lines(directory: Path | str) -> list[str]:
    return [
        line
        for path in list_data_files(directory)
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_, **__):
    raise Stopped
