"""SparkSession setup and shared storage for intermediate job results."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.sources.files import WorkDir

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "barwright", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for running jobs. The library produces the same results in any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session in local mode may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="barwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path under the shared directory."""
    return f"{get_shared_dir(spark)}/barwright-{uuid.uuid4().hex}"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so that Spark knows its exact size."""
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory.

    The result survives executor loss and is unaffected by later changes to its source tables.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


class ScratchSpace:
    """Storage for a job's intermediate tables, in a new subdirectory of the shared directory.

    Tables are written as Parquet so that Spark knows their actual size. A checkpoint retains the estimated size,
    which can lead to a poor join strategy. The directory is deleted on leaving a ``with`` block, or otherwise when
    the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = WorkDir(spark, get_shared_dir(spark))
        self._folder.remove_on_exit()
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` as a Parquet table and clean up the shuffle files used to compute it."""
        spark = rows.sparkSession
        table_name = uuid.uuid4().hex
        with temporary_conf(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            rows.write.parquet(
                f"{self._folder.path}/{table_name}", partitionBy=list(partition_by)
            )
        stored_df = spark.read.schema(rows.schema).parquet(
            f"{self._folder.path}/{table_name}"
        )
        self._names[stored_df] = table_name
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by `store`. They must not be read afterwards."""
        for table in tables:
            self._folder.remove(self._names.pop(table))


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is retained until the application exits."""
    return ScratchSpace(rows.sparkSession).store(rows, *partition_by)
