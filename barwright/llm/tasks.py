"""Helpers for running vectorized code in Spark tasks over size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from barwright.llm.arrays import lengths_to_offsets, run_start_mask
from barwright.session import get_shared_dir
from barwright.sources.files import WorkDir, write_file

Columns = Mapping[str, object]

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# A hash table of this many narrow rows takes under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text(), *extra_cols)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small, so that joining it does not shuffle the text.

    Triggers a count, so ``df`` should already be materialized. The threshold assumes narrow rows.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prefilter_by_ids(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to ``target_ids`` with a broadcast semi join, avoiding a shuffle.

    If there are too many IDs to broadcast, ``docs`` is returned unfiltered.
    """
    ids = target_ids.select("doc_id")
    return (
        docs.join(F.broadcast(ids), "doc_id", "left_semi")
        if ids.count() <= MAX_BROADCAST_ROWS
        else docs
    )


@cache
def _distribute_library(context: SparkContext) -> None:
    """Ship this package to the executors so they can import it without installing it.

    Does nothing when running from a zip file, since that was already submitted with the job.
    """
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    work_dir = WorkDir(spark, get_shared_dir(spark))
    work_dir.remove_on_exit()
    write_file(spark, f"{work_dir.path}/barwright-tasks.zip", buffer.getvalue())
    context.addPyFile(f"{work_dir.path}/barwright-tasks.zip")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `DataFrame.mapInArrow` with a function that yields mappings of column names to lists or arrays."""
    _distribute_library(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Like `map_batches`, but call ``func`` once per ``key`` group. The caller must bound the group size."""
    _distribute_library(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(key).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), schema=arrow_schema), schema
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices that each total less than ``limit``, excluding their last item."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield ``(chunk, texts)`` pairs, where each chunk holds about `CHUNK_BYTES` in its sanitized ``text`` column."""
    # Allocate and free one large block so that the C allocator reuses memory for smaller ones instead of calling mmap.
    np.empty(30 << 20, np.uint8)
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[row_slice], batch["text"][row_slice].to_pylist()


def map_texts(
    df: DataFrame, func: Callable[[list[str]], Columns], schema: str
) -> DataFrame:
    """Replace the sanitized ``text`` column with the ``schema`` columns that ``func`` computes from a list of texts."""
    passthrough_schema = df.drop("text").schema

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, texts in iter_text_chunks(batches):
            yield {
                **{name: chunk[name] for name in passthrough_schema.names},
                **func(texts),
            }

    return map_batches(
        df,
        append_columns,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[list[str]], Sequence], data_type: str
) -> Column:
    """Apply ``func`` to chunks of the sanitized ``text`` column as an Arrow UDF. Other columns stay in the JVM."""
    _distribute_library(spark.sparkContext)
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    @F.arrow_udf(data_type)
    def compute(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.chunked_array(
            [pa.array(func(strings), arrow_type) for _, strings in chunks], arrow_type
        ).combine_chunks()

    return compute(sanitize_text())
