"""File operations that Spark's readers and writers do not provide. They work on any Hadoop file system."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names of the directory entries visible to Spark's readers, or nothing if the directory is missing.

    Entries are fetched lazily, so getting the first one is cheap even in a large directory.
    """
    fs, hadoop_path = _resolve_path(spark, directory)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if name[0] not in "._":
                yield name


def make_dir(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def fingerprint(names: Iterable[str]) -> str:
    """Return a short, order-independent hash of the file names."""
    return hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest()[:16]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not already exist."""
    fs, source_path = _resolve_path(spark, source)
    target_path = _resolve_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


class WorkDir:
    """A uniquely named working directory that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"
        make_dir(spark, self.path)

    def remove(self, entry: str = "") -> None:
        """Delete one entry or, by default, the whole directory."""
        fs, hadoop_path = _resolve_path(self._spark, f"{self.path}/{entry}")
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def remove_on_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
