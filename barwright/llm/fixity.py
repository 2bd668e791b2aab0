"""Fixity audit of replicated web archives using Merkle trees.

Each file's tree is built entirely in the task that reads it, so no archive bytes are shuffled. Leaves are records.
Internal nodes cover fixed offset ranges, so they stay comparable across replicas regardless of corruption. Comparison
starts at the roots and descends only into branches that differ.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.tasks import Columns, map_batches
from barwright.llm.warc import read_archive_files, split_records
from barwright.session import store

# Log2 of the offset range covered by a node at each level: one record's start, 64 KiB, 4 MiB, 256 MiB, the whole file.
_RANGE_BITS = [0, 16, 22, 28, 34]
ROOT_LEVEL = len(_RANGE_BITS) - 1

_NODE_SCHEMA = "replica string, file string, level int, offset long, length long, digest binary, intact boolean, url string"


def _build_parent_node(start_offset: int, children: list[dict]) -> dict:
    payload = b"".join(
        child["offset"].to_bytes(8) + child["digest"] for child in children
    )
    return {
        "offset": start_offset,
        "length": sum(child["length"] for child in children),
        "digest": hashlib.sha256(b"\x01" + payload).digest(),
        "intact": all(child["intact"] for child in children),
        "url": None,
    }


def build_merkle_levels(data: bytes) -> Iterator[list[dict]]:
    """Yield each level of a file's Merkle tree, bottom-up. Leaves and internal nodes use different hash prefixes."""
    nodes = [
        {
            "offset": record.offset,
            "length": record.length,
            "digest": hashlib.sha256(
                b"\x00" + data[record.offset : record.offset + record.length]
            ).digest(),
            "intact": record.intact,
            "url": record.url,
        }
        for record in split_records(data)
    ]
    yield nodes
    for bits in _RANGE_BITS[1:]:
        nodes_by_range = groupby(nodes, lambda node: node["offset"] >> bits << bits)
        nodes = [
            _build_parent_node(start, list(children))
            for start, children in nodes_by_range
        ]
        yield nodes


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for replica, file, content in zip(
            batch["replica"].to_pylist(), batch["file"].to_pylist(), batch["content"]
        ):
            for level, nodes in enumerate(build_merkle_levels(content.as_py())):
                rows = [
                    {"replica": replica, "file": file, "level": level, **node}
                    for node in nodes
                ]
                yield {name: [row[name] for row in rows] for name in rows[0]}


def build_merkle_trees(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Return one row per Merkle tree node for every archive in ``replicas``, a mapping of name to directory.

    Each node has a ``level``, the start ``offset`` of its range, the total ``length`` of the records starting in that
    range, their SHA-256 ``digest``, and whether all of them are ``intact``. Trees persisted by level can be compared
    again later, or against another site's trees, without rereading the archives.
    """
    replica_dfs = [
        read_archive_files(spark, path).withColumn("replica", F.lit(name))
        for name, path in replicas.items()
    ]
    return map_batches(reduce(DataFrame.union, replica_dfs), _build_trees, _NODE_SCHEMA)


def find_suspect_records(trees: DataFrame, replica_count: int) -> DataFrame:
    """Return the leaves under branches that differ between replicas, are missing from one, or are corrupt."""
    nodes = trees.filter(F.col("level") == ROOT_LEVEL)
    for level in range(ROOT_LEVEL, 0, -1):
        versions = nodes.groupBy("file", "offset", "digest", "intact").count()
        suspect_nodes = versions.filter(
            (F.col("count") < replica_count) | ~F.col("intact")
        )
        bits = _RANGE_BITS[level]
        children = trees.filter(F.col("level") == level - 1).withColumn(
            "parent", F.shiftright("offset", bits)
        )
        parents = suspect_nodes.select(
            "file", F.shiftright("offset", bits).alias("parent")
        )
        nodes = children.join(parents, ["file", "parent"], "left_semi").drop("parent")
    return nodes


def compare_trees(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return a ``finding`` for each bad record in a ``replica``, with its ``file``, ``offset`` and ``length``.

    - ``damaged``: the byte range contains no intact record.
    - ``missing``: the replica lacks an intact record that at least half have. ``repair_from`` has it at that offset.
    - ``outvoted``: the record is intact, but fewer than half of the replicas have it.
    - ``moved``: most replicas with the record have it at another offset, e.g. after bytes were deleted or inserted.

    With two replicas that have different intact records at the same offset, each is missing the other's record. If a
    file is lost, all of its records are reported as missing.
    """
    replica_count = len(replicas)
    holders = F.collect_set("replica").over(Window.partitionBy("file", "digest"))
    records = find_suspect_records(trees, replica_count).withColumn("holders", holders)
    versions = records.groupBy(
        "file", "digest", "offset", "length", "intact", "url"
    ).agg(F.collect_set("replica").alias("here"), F.first("holders").alias("holders"))
    has_quorum = F.col("intact") & (2 * F.size("holders") >= replica_count)
    source_replica = F.array_min("holders")
    missing_replicas = F.array_except(F.lit(list(replicas)), "holders")
    cases = {
        "damaged": F.when(~F.col("intact"), F.col("here")),
        "missing": F.when(
            has_quorum & F.array_contains("here", source_replica), missing_replicas
        ),
        "outvoted": F.when(F.col("intact") & ~has_quorum, F.col("here")),
        "moved": F.when(
            has_quorum & (2 * F.size("here") <= F.size("holders")), F.col("here")
        ),
    }
    findings = F.array(
        *(
            F.struct(F.lit(name).alias("finding"), affected.alias("affected"))
            for name, affected in cases.items()
        )
    )
    repair_from = F.when(F.col("finding") == "missing", source_replica).alias(
        "repair_from"
    )
    return versions.select("*", F.inline(findings)).select(
        F.explode("affected").alias("replica"),
        "file",
        "offset",
        "length",
        "finding",
        "url",
        repair_from,
    )


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Read each archive in ``replicas`` once and run `compare_trees`. Healthy or empty replicas produce no rows."""
    if not replicas:
        raise ValueError("expected at least one replica")
    return compare_trees(
        store(build_merkle_trees(spark, replicas), "level"), list(replicas)
    )
