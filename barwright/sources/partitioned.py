"""Tables stored as Hive-style ``column=value`` directories, with writes that can recover from a crash.

Concurrent writers to the same table are not supported.
"""

import dataclasses
import random
import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barwright.sources import files

# The values of a table's partition columns, or a prefix of them.
Partition = Sequence[object]

# Spark's directory name for a null partition value, and the characters it escapes in other values.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
# Spark's readers skip names that start with an underscore.
_REWRITES = "_rewrites"
_SUPERSEDED = "_superseded"
_READY = "_READY"
_DONE = "_DONE"
# Prices and volumes have too many distinct values to benefit from dictionary encoding. Parquet v2 bit-packs them.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*columns).limit(0)


@dataclasses.dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table under ``root``. Files are sorted by ``cluster_by`` to enable data skipping on those columns.

    If the catalog has a table called ``catalog_name``, every write registers all partitions with it. With
    ``keeps_superseded``, `rewrite` writes each row only once and deletes nothing: it archives the old partitions in
    the ``_superseded`` directory, where they stay until cleaned up manually, and moves the new ones into place.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: Sequence[str]
    cluster_by: Sequence[str] = ()
    file_format: str = "parquet"
    catalog_name: str | None = None
    keeps_superseded: bool = False

    def partitions(self) -> list[tuple[str | None, ...]]:
        """List the stored partitions, with their values as strings."""
        staging_table = self._interrupted_rewrite()
        return list(
            dict.fromkeys(
                self._listed() + (staging_table._listed() if staging_table else [])
            )
        )

    def has(self, partition: Partition) -> bool:
        return files.exists(self.spark, self.folder(partition))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return df.select(*self.partition_by).distinct().collect()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A table that was never written reads as empty."""
        staging_table = self._interrupted_rewrite()
        if staging_table is None:
            return self._scan([()] if partitions is None else partitions)
        prefixes = (
            [()] if partitions is None else list(map(_stringify_partition, partitions))
        )
        selected = {
            partition
            for partition in self.partitions()
            if any(partition[: len(prefix)] == prefix for prefix in prefixes)
        }
        return self._scan(selected.difference(staging_table._listed())).unionByName(
            staging_table._scan(selected)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without a shuffle."""
        self.finish_interrupted_rewrite()
        # Use a random attempt ID so this write cannot commit task output left behind by a killed job.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        ).save(self.root, mode="append")
        self._register()

    def replace(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows.

        Use this for data that can be recomputed after a crash. For data read from this table, use `rewrite`.
        """
        self.finish_interrupted_rewrite()
        self._overwrite(self._balanced(df), partitions)
        self._register()

    def rewrite(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite partitions like `replace`, but crash-safely, so ``df`` may be read from this table.

        The new partitions are first written in full to a staging directory and marked as ready. That marker is the
        commit point: if the job fails while publishing them, `read` uses the staged data and the next write finishes
        publishing it.
        """
        self.finish_interrupted_rewrite()
        staging_dir = files.WorkDir(self.spark, f"{self.root}/{_REWRITES}")
        staging_table = dataclasses.replace(self, root=staging_dir.path)
        try:
            staging_table._writer(self._balanced(df)).save(
                staging_table.root, mode="append"
            )
        except Exception:
            staging_dir.remove()
            raise
        for empty_partition in set(map(_stringify_partition, partitions)).difference(
            staging_table._listed()
        ):
            files.make_dir(self.spark, staging_table.folder(empty_partition))
        files.write_file(self.spark, f"{staging_table.root}/{_READY}")
        self._bring_in(staging_table)
        # Delete the marker first so a partially deleted directory is never mistaken for an interrupted rewrite.
        staging_dir.remove(_READY)
        staging_dir.remove()

    def folder(self, partition: Partition) -> str:
        segments = (
            f"{name}={_escape_partition_value(value)}"
            for name, value in zip(self.partition_by, _stringify_partition(partition))
        )
        return "/".join([self.root, *segments])

    def state(self, partition: Partition) -> str:
        """Return a fingerprint that changes with every write to the partition."""
        return files.fingerprint(self._names_in(partition))

    def _listed(self) -> list[tuple[str | None, ...]]:
        partitions: list[tuple[str | None, ...]] = [()]
        for column in self.partition_by:
            partitions = [
                (*parent, None if value == _NULL_PARTITION_NAME else unquote(value))
                for parent in partitions
                for name, _, value in (
                    entry.partition("=") for entry in self._names_in(parent)
                )
                if name == column
            ]
        return partitions

    def _names_in(self, partition: Partition) -> Iterator[str]:
        return files.list_dir(self.spark, self.folder(partition))

    def _scan(self, partitions: Iterable[Partition]) -> DataFrame:
        paths = sorted(
            {self.folder(partition) for partition in partitions if self.has(partition)}
        )
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.root
        )
        if self.file_format == "text" and not df.inputFiles():
            # With no files, Spark cannot discover the partition columns and would treat them as data columns.
            return create_empty_df(self.spark, self.schema)
        return df.select(*self.schema.names)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return df.select(*self.schema.names).hint(
            "rebalance", *self.partition_by, *self.cluster_by
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.select(*self.schema.names).sortWithinPartitions(
            *self.partition_by, *self.cluster_by
        )
        options = _PARQUET_OPTIONS if self.file_format == "parquet" else {}
        return (
            sorted_df.write.format(self.file_format)
            .options(**options)
            .partitionBy(*self.partition_by)
        )

    def _overwrite(self, df: DataFrame, partitions: Iterable[Partition]) -> None:
        old_files = {
            _stringify_partition(partition): next(self._names_in(partition), None)
            for partition in partitions
        }
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(
            self.root, mode="overwrite"
        )
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        for partition, old_file in old_files.items():
            if old_file and files.exists(
                self.spark, f"{self.folder(partition)}/{old_file}"
            ):
                empty_df = create_empty_df(self.spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.save(
                    self.folder(partition), self.file_format, mode="overwrite"
                )

    def _bring_in(self, staging_table: "PartitionedTable") -> None:
        if self.keeps_superseded:
            archive_table = dataclasses.replace(
                self,
                root=f"{self.root}/{_SUPERSEDED}/{staging_table.root.rpartition('/')[2]}",
            )
            for partition in staging_table._listed():
                if self.has(partition):
                    files.move(
                        self.spark,
                        self.folder(partition),
                        archive_table.folder(partition),
                    )
                files.move(
                    self.spark, staging_table.folder(partition), self.folder(partition)
                )
        else:
            self._overwrite(staging_table._scan([()]), staging_table._listed())
        self._register()

    def _register(self) -> None:
        if self.catalog_name and self.spark.catalog.tableExists(self.catalog_name):
            self.spark.catalog.recoverPartitions(self.catalog_name)

    def _interrupted_rewrite(self) -> "PartitionedTable | None":
        for name in files.list_dir(self.spark, f"{self.root}/{_REWRITES}"):
            staging_path = f"{self.root}/{_REWRITES}/{name}"
            if files.exists(
                self.spark, f"{staging_path}/{_READY}"
            ) and not files.exists(self.spark, f"{staging_path}/{_DONE}"):
                return dataclasses.replace(self, root=staging_path)
        return None

    def finish_interrupted_rewrite(self) -> None:
        """Publish the staged partitions of an interrupted rewrite, if there is one.

        Every write calls this first. It can move files, so a job that writes back to the table it reads must call it
        before reading.
        """
        if staging_table := self._interrupted_rewrite():
            self._bring_in(staging_table)
            files.write_file(self.spark, f"{staging_table.root}/{_DONE}")


def _stringify_partition(partition: Partition) -> tuple[str | None, ...]:
    return tuple(None if value is None else str(value) for value in partition)


def _escape_partition_value(value: str | None) -> str:
    return (
        _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        if value
        else _NULL_PARTITION_NAME
    )
