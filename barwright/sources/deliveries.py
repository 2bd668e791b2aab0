"""Read text files as deliveries, in arrival order.

A file's arrival time is its modification time, with ties broken by path. A feed can set the arrival time or file ID
explicitly, and can deliver one file in several parts, by writing to subdirectories like
``arrived_at=2017-02-06 22%3A00/file_id=7``.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from barwright.arguments import Exchanges, parse_exchanges
from barwright.operators.symbols import union_exchange_tables
from barwright.schemas import COUNT_TYPE, TEXT_TYPE, schema
from barwright.session import create_literal_df
from barwright.sources import files
from barwright.sources.inbox import delivery_reader

# Maps each exchange to its input directory.
ExchangeDirs = Mapping[str, str]

_BYTE_ORDER_MARK = "\ufeff"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_METADATA_SCHEMA = schema(
    source_file=TEXT_TYPE,
    xchange=TEXT_TYPE,
    arrived_at=TimestampNTZType(),
    file_id=COUNT_TYPE,
    file_name=TEXT_TYPE,
)


class DeliveredFile(NamedTuple):
    """A delivered file, or one part of a delivery. The first four fields are the delivery's identity and sort key."""

    arrived_at: datetime
    stated_id: tuple[int, ...]
    name: str
    xchange: str
    path: str
    url: str

    @classmethod
    def of(cls, xchange: str, path: str, url: str, micros: int) -> "DeliveredFile":
        path_metadata = dict(re.findall(r"/(arrived_at|file_id)=([^/]+)(?=/)", path))
        arrived_at = datetime(1970, 1, 1) + timedelta(microseconds=micros)
        if "arrived_at" in path_metadata:
            explicit_time = datetime.fromisoformat(unquote(path_metadata["arrived_at"]))
            arrived_at = (
                explicit_time.astimezone(UTC).replace(tzinfo=None)
                if explicit_time.tzinfo
                else explicit_time
            )
        explicit_id = (
            (int(path_metadata["file_id"]),) if "file_id" in path_metadata else ()
        )
        return cls(
            arrived_at,
            explicit_id,
            path_metadata.get("file_id", path),
            xchange,
            path,
            url,
        )


def get_exchange_dirs(root: str, exchanges: Exchanges) -> ExchangeDirs:
    return {
        exchange: f"{root}/xchange={exchange}"
        for exchange in parse_exchanges(exchanges)
    }


def list_files(
    spark: SparkSession, exchange_dirs: ExchangeDirs, stream: bool = False
) -> DataFrame:
    """List files recursively without opening them, one row per file. With ``stream``, emit a row per new file."""

    def list_dir_files(directory: str) -> DataFrame:
        # An exchange with no deliveries yet has no directory to monitor, so create it.
        files.make_dir(spark, directory)
        listing_df = delivery_reader(spark, stream).load(
            directory, "binaryFile", _FILE_LISTING_SCHEMA, recursiveFileLookup=True
        )
        return listing_df.selectExpr(
            "path",
            "_metadata.file_path AS url",
            "unix_micros(modificationTime) AS micros",
        )

    return union_exchange_tables(
        {
            exchange: list_dir_files(directory)
            for exchange, directory in exchange_dirs.items()
        }
    )


def in_order(listing_df: DataFrame) -> list[DeliveredFile]:
    return sorted(DeliveredFile.of(**row.asDict()) for row in listing_df.collect())


def _group_by_delivery(
    sorted_files: Sequence[DeliveredFile],
) -> Iterator[list[DeliveredFile]]:
    return (list(parts) for _, parts in groupby(sorted_files, lambda file: file[:4]))


def batch_files(
    sorted_files: Sequence[DeliveredFile], files_per_batch: int
) -> Iterator[list[DeliveredFile]]:
    """Split files into batches of about ``files_per_batch``, keeping the parts of each delivery together."""
    batch = []
    for parts in _group_by_delivery(sorted_files):
        batch += parts
        if len(batch) >= files_per_batch:
            yield batch
            batch = []
    if batch:
        yield batch


def line_order_window() -> WindowSpec:
    """Return a window that orders the rows of `read_delivered_lines` within each file split.

    Spark limits the size of a split, so each window partition is bounded.
    """
    return Window.partitionBy("source_file", "split_start").orderBy("position")


def read_delivered_lines(
    spark: SparkSession, sorted_files: Sequence[DeliveredFile], first_id: int = 0
) -> DataFrame:
    """Read each ``line`` of the files with ``xchange``, ``arrived_at``, ``file_id``, ``file_name`` and ``source_file``.

    Deliveries without an explicit ID are numbered by their position, starting from ``first_id``.
    """
    metadata_rows = [
        (
            file.url,
            file.xchange,
            file.arrived_at,
            *(file.stated_id or [default_id]),
            file.name,
        )
        for default_id, parts in enumerate(_group_by_delivery(sorted_files), first_id)
        for file in parts
    ]
    escaped_paths = [
        re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", file.path) for file in sorted_files
    ]
    lines_df = spark.read.text(escaped_paths).selectExpr(
        "value AS line",
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split_start",
    )

    def add_position(df: DataFrame) -> DataFrame:
        return df.withColumn("position", F.monotonically_increasing_id())

    # Spark's reader strips a leading byte order mark (BOM), so restore it.
    bom = _BYTE_ORDER_MARK.encode()
    if bom_urls := [
        file.url
        for file in sorted_files
        if files.read_first_bytes(spark, file.path, len(bom)) == bom
    ]:
        has_bom = F.col("source_file").isin(bom_urls)
        is_first_line = (F.col("split_start") == 0) & (
            F.row_number().over(line_order_window()) == 1
        )
        restored_line = F.concat(
            F.when(is_first_line, _BYTE_ORDER_MARK).otherwise(""), "line"
        )
        lines_df = add_position(lines_df.filter(~has_bom)).union(
            add_position(lines_df.filter(has_bom)).withColumn("line", restored_line)
        )
    else:
        lines_df = add_position(lines_df)
    return lines_df.join(
        create_literal_df(spark, metadata_rows, _FILE_METADATA_SCHEMA), "source_file"
    )


def read_deliveries(spark: SparkSession, exchange_dirs: ExchangeDirs) -> DataFrame:
    """Read all files in the exchange directories with `read_delivered_lines`."""
    return read_delivered_lines(spark, in_order(list_files(spark, exchange_dirs)))
