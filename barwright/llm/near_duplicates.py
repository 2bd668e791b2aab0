"""Near-duplicate document detection using a Chosen Path set similarity join.

1. Documents with identical shingle sets are deduplicated to one representative, the one with the lowest id.
2. Representatives descend the top levels of every tree. Most share no node with another and need no further work.
3. Within each shared node, every document proposes its best candidates. Verifying these few pairs already connects
   large groups of duplicates, at a cost linear in their size.
4. Nodes that still contain several groups are split until they are small, then compared exhaustively. A node that is
   still large at the maximum depth is compared in tiles, so no candidates are dropped.

Comparisons within a node use small bitmaps that give an upper bound on similarity, and every candidate pair is verified
against the full shingle sets.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import lengths_to_segment_ids
from barwright.llm.chosen_path import (
    MINWISE_TOKENS,
    STEPS,
    ChosenPathForest,
    build_parity_bitmap,
    compute_similarity_upper_bounds,
)
from barwright.llm.tasks import (
    Columns,
    broadcast_if_small,
    map_batches,
    map_texts,
    sanitize_text,
    select_texts,
)
from barwright.operators.components import find_connected_components
from barwright.operators.joins import build_lookup_table
from barwright.session import ScratchSpace, store

_INITIAL_BLOCK_SIZE = 96
_EDGES_PER_TASK = 1_000_000
_SURROGATE_ID_START = 1 << 62


def find_near_duplicate_groups(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    leaf_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each document is represented by the set of 64-bit hashes of its word shingles, after splitting on ASCII whitespace
    and lowercasing A to Z. A text with too few words forms a single shingle. Two documents are linked if their
    similarity meets the threshold of ``forest``. ``component_id`` is the lowest id in the connected component, and
    that document is ``kept``. There are no false positives, and a pair exactly at the threshold is found with at least
    the forest's recall.

    Texts without words are never linked. Neither are rows with a null id, which are kept and have a null component.
    Duplicate rows get the same result. Rows with the same id but different texts may merge each other's groups.
    """
    texts = select_texts(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(texts, forest))
        is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        representative_aggs = [
            F.min("doc_id").alias("doc_id"),
            F.first("tokens").alias("tokens"),
        ]
        representatives = scratch.store(
            sketches.filter(is_linkable)
            .groupBy("fingerprint")
            .agg(*representative_aggs)
        )
        roots = _SimilarityJoin(
            texts, representatives, forest, leaf_size, scratch
        ).components()

        groups = _with_group(representatives.drop("tokens"), roots).select(
            "fingerprint", "group"
        )
        component_id = F.when(is_linkable, F.col("group")).otherwise(F.col("doc_id"))
        is_kept = component_id.eqNullSafe(F.col("doc_id"))
        joined_df = sketches.join(groups, "fingerprint", "left")
        return store(
            joined_df.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, forest: ChosenPathForest = ChosenPathForest()
) -> DataFrame:
    """Keep the row with the lowest id from each group found by `find_near_duplicate_groups`, with all its columns.

    Duplicate rows collapse to one. Rows with a null id, and different texts sharing an id, are each grouped by their
    own text, so a row is dropped only if a near duplicate of it is kept. Texts without words are kept once per id.
    """
    keyed_df = _assign_unique_ids(docs)
    by_id = find_near_duplicate_groups(keyed_df, forest).groupBy("doc_id")
    id_stats = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    affected_ids = store(id_stats.filter("NOT kept OR rows > 1").drop("rows"))
    rows = keyed_df.drop("text")
    repeated_ids = affected_ids.filter("kept")
    deduplicated_df = rows.join(broadcast_if_small(affected_ids), "doc_id", "left_anti")
    if not repeated_ids.isEmpty():
        deduplicated_df = deduplicated_df.union(
            rows.join(
                broadcast_if_small(repeated_ids), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduplicated_df.select("row.*")


def _assign_unique_ids(docs: DataFrame) -> DataFrame:
    """Return each original ``row`` as a struct, with its ``text`` and a ``doc_id`` that no other text shares.

    When different texts share an id, one of them keeps it. The others, and rows with a null id, get a large surrogate
    id derived from the text hash.
    """
    rows = select_texts(
        docs, F.xxhash64(sanitize_text()).alias("hash"), F.struct("*").alias("row")
    )
    hash_ranges = rows.groupBy("doc_id").agg(
        F.min("hash").alias("least"), F.max("hash").alias("greatest")
    )
    conflicting_ids = broadcast_if_small(
        store(hash_ranges.filter("least < greatest").drop("greatest"))
    )
    original_id = F.when(F.col("hash") == F.coalesce("least", "hash"), F.col("doc_id"))
    surrogate_id = F.shiftrightunsigned("hash", 2) + _SURROGATE_ID_START
    return rows.join(conflicting_ids, "doc_id", "left").select(
        F.coalesce(original_id, surrogate_id).alias("doc_id"), "text", "row"
    )


def _compute_sketches(texts: DataFrame, forest: ChosenPathForest) -> DataFrame:
    def sketch_batch(strings: list[str]) -> Columns:
        shingle_sets = forest.shingle_sets(strings)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "tokens": [forest.minwise_tokens(shingles) for shingles in shingle_sets],
        }

    return map_texts(
        texts, sketch_batch, "n_shingles long, fingerprint binary, tokens binary"
    )


def _compute_shingle_sets(texts: DataFrame, forest: ChosenPathForest) -> DataFrame:
    def shingle_batch(strings: list[str]) -> Columns:
        shingle_sets = forest.shingle_sets(strings)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
            "bitmap": [build_parity_bitmap(shingles) for shingles in shingle_sets],
        }

    return map_texts(
        texts, shingle_batch, "n_shingles long, shingles array<long>, bitmap binary"
    ).filter("n_shingles > 0")


def _expand_child_nodes(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Expand rows of ``doc_id``, ``tokens`` and parent ``nodes`` into one row per ``node`` reached in the next step."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = np.frombuffer(
                b"".join(batch["tokens"].to_pylist()), np.uint16
            ).reshape(-1, MINWISE_TOKENS)
            parents = batch["nodes"].flatten().to_numpy().view(np.uint64)
            children, row_indices = forest.descend(
                parents,
                lengths_to_segment_ids(batch["nodes"].value_lengths().to_numpy()),
                tokens,
            )
            yield {
                "node": children.view(np.int64),
                "doc_id": batch["doc_id"].take(row_indices),
            }

    return map_batches(
        members.select("doc_id", "tokens", "nodes"),
        expand_batches,
        "node long, doc_id long",
    )


def _with_group(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.withColumn("group", F.coalesce("root", "doc_id")).drop("root")


def _assign_block(member_count: Column, block_size: int) -> Column:
    """Hash a document into one of the ``ceil(member_count / block_size)`` blocks of its node."""
    return F.pmod(F.xxhash64("node", "doc_id"), F.ceil(member_count / block_size))


def _select_best_candidates(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row with a nonzero bound, select the first nonzero column and the column with the highest bound."""
    rows = np.flatnonzero(bounds.any(axis=1))
    return np.tile(rows, 2), np.concatenate(
        [(bounds[rows] > 0).argmax(axis=1), bounds[rows].argmax(axis=1)]
    )


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], similarity: float, choose: Callable
) -> Iterator[Columns]:
    """Compare all cross-group pairs in each leaf, and apply ``choose`` to those whose bound reaches ``similarity``."""
    for batch in batches:
        members, candidates = batch["members"].flatten(), []
        ids, groups, sizes = (
            members.field(name).to_numpy() for name in ("doc_id", "group", "n_shingles")
        )
        ends = np.cumsum(batch["members"].value_lengths().to_numpy())
        unique_leaves = {
            ids[start:end].tobytes(): slice(start, end)
            for start, end in zip([0, *ends], ends)
        }
        for leaf in unique_leaves.values():
            group_ids, counts = np.unique(groups[leaf], return_counts=True)
            outside_largest = np.flatnonzero(groups[leaf] != group_ids[counts.argmax()])
            bounds = compute_similarity_upper_bounds(
                sizes[leaf], members.field("bitmap")[leaf].to_pylist(), outside_largest
            )
            left, right = choose(
                bounds
                * (
                    (bounds >= similarity)
                    & (groups[leaf][outside_largest, None] != groups[leaf])
                )
            )
            candidates.append(
                (
                    ids[leaf][outside_largest[left]],
                    ids[leaf][right],
                    bounds[left, right],
                )
            )
        if candidates:
            yield dict(
                zip(
                    ["doc_id", "partner", "bound"],
                    map(np.concatenate, zip(*candidates)),
                )
            )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace a partition's edges with star graphs that have the same connected components."""
    pairs = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not pairs:
        return
    ids, edges = np.unique(np.concatenate(pairs), return_inverse=True)
    root = np.arange(len(ids))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield {"doc_id": ids, "partner": ids[root]}


class _SimilarityJoin:
    """Similarity self-join over ``representatives``, which has one document per distinct shingle set."""

    def __init__(
        self,
        texts: DataFrame,
        representatives: DataFrame,
        forest: ChosenPathForest,
        leaf_size: int,
        scratch: ScratchSpace,
    ):
        self.forest = forest
        self.leaf_size = leaf_size
        self.scratch = scratch
        self.tokens = representatives.select("doc_id", "tokens")
        members = scratch.store(
            _expand_child_nodes(
                self.tokens.withColumn("nodes", F.lit(forest.roots())), forest
            )
        )
        node_stats = build_lookup_table(
            members,
            ["node"],
            F.count("*").alias("size"),
            F.min("doc_id").alias("first"),
        )
        self.members = scratch.store(
            members.join(node_stats.filter("size > 1"), "node")
        )
        scratch.release(members)
        candidate_ids = broadcast_if_small(
            scratch.store(self.members.select("doc_id").distinct())
        )
        self.sets = scratch.store(
            _compute_shingle_sets(
                texts.join(candidate_ids, "doc_id", "left_semi"), forest
            )
        )

    def components(self) -> DataFrame:
        """Return the component ``root`` of each document (``node``) that is connected to a lower id."""
        candidates = self._compare(self._first_blocks(), _select_best_candidates)
        best_partners = F.array_distinct(
            F.array(F.min("partner"), F.max_by("partner", "bound"))
        )
        best_candidates = candidates.groupBy("doc_id").agg(
            F.explode(best_partners).alias("partner")
        )
        roots = self._connect(self._confirmed(best_candidates))

        remaining_candidates = self._compare(
            self._leaves(_with_group(self.members, roots)), np.nonzero
        )
        return self._connect(self._confirmed(remaining_candidates).union(roots))

    def _first_blocks(self) -> DataFrame:
        """Split each node into small blocks, adding its lowest-id document (the likely original) to every block."""
        blocks = self.members.withColumn(
            "leaf",
            F.xxhash64("node", _assign_block(F.col("size"), _INITIAL_BLOCK_SIZE)),
        )
        first_docs = (
            blocks.filter(F.col("size") > _INITIAL_BLOCK_SIZE)
            .select("leaf", F.col("first").alias("doc_id"))
            .distinct()
        )
        return (
            blocks.select("leaf", "doc_id")
            .union(first_docs)
            .withColumn("group", F.col("doc_id"))
        )

    def _leaves(self, members: DataFrame) -> DataFrame:
        """Split nodes that contain several groups until they fit ``leaf_size``, tiling any that never do."""
        members = self._in_mixed_nodes(members.select("node", "doc_id", "group"))
        leaves = []
        for step in range(1, STEPS + 1):
            is_large = F.col("size") > self.leaf_size
            leaves.append(
                members.filter(~is_large).select(
                    F.col("node").alias("leaf"), "doc_id", "group"
                )
            )
            large_node_members = members.filter(is_large)
            if large_node_members.isEmpty():
                break
            if step == STEPS:
                leaves.append(self._tiles(large_node_members))
            else:
                nodes_by_doc = large_node_members.groupBy("doc_id", "group").agg(
                    F.collect_list("node").alias("nodes")
                )
                nodes_by_doc = self.scratch.store(
                    nodes_by_doc.join(self.tokens, "doc_id")
                )
                children = _expand_child_nodes(nodes_by_doc, self.forest).join(
                    nodes_by_doc.select("doc_id", "group"), "doc_id"
                )
                members = self._in_mixed_nodes(children)
        return reduce(DataFrame.union, leaves)

    def _in_mixed_nodes(self, members: DataFrame) -> DataFrame:
        is_mixed = (F.min("group") < F.max("group")).alias("mixed")
        node_stats = build_lookup_table(
            members, ["node"], F.count("*").alias("size"), is_mixed
        )
        return self.scratch.store(
            members.join(node_stats.filter("mixed").drop("mixed"), "node")
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Build two-block leaves that cover every pair in a node, except pairs within its largest group."""
        group_sizes = members.groupBy("node", "group").count()
        largest_groups = build_lookup_table(
            group_sizes, ["node"], F.max(F.struct("count", "group")).alias("largest")
        )
        in_largest = F.col("group") == F.col("largest.group")
        largest_size = F.col("largest.count")
        rest_size = F.col("size") - largest_size
        n_rest_blocks = F.ceil(rest_size / self.leaf_size)
        n_largest_blocks = F.ceil(largest_size / self.leaf_size)
        largest_block_id = _assign_block(largest_size, self.leaf_size)
        rest_block_id = _assign_block(rest_size, self.leaf_size)
        block_id = F.when(in_largest, n_rest_blocks + largest_block_id).otherwise(
            rest_block_id
        )
        paired_block_ids = F.sequence(
            F.lit(0),
            n_rest_blocks + F.when(in_largest, 0).otherwise(n_largest_blocks) - 1,
        )
        tile_id = F.xxhash64(
            "node", F.least(block_id, "met"), F.greatest(block_id, "met")
        )
        exploded_df = members.join(largest_groups, "node").withColumn(
            "met", F.explode(paired_block_ids)
        )
        return exploded_df.select(tile_id.alias("leaf"), "doc_id", "group")

    def _compare(self, leaves: DataFrame, choose: Callable) -> DataFrame:
        member = F.struct("doc_id", "group", "n_shingles", "bitmap")
        # Leaves are small but CPU-intensive, so set the partition count explicitly to stop AQE coalescing by size.
        num_partitions = int(
            leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        with_bitmaps = leaves.join(self.sets.drop("shingles"), "doc_id").repartition(
            num_partitions, "leaf"
        )
        members_by_leaf = with_bitmaps.groupBy("leaf").agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )
        compare = partial(
            _compare_leaves,
            similarity=self.forest.similarity_percent / 100,
            choose=choose,
        )
        return map_batches(
            members_by_leaf, compare, "doc_id long, partner long, bound double"
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        ordered_pair = F.greatest("doc_id", "partner").alias("doc_id"), F.least(
            "doc_id", "partner"
        ).alias("partner")
        shingle_sets = self.sets.select("doc_id", "shingles")
        joined_df = self.scratch.store(pairs.select(*ordered_pair).distinct()).join(
            shingle_sets, "doc_id"
        )
        joined_df = joined_df.join(shingle_sets.toDF("partner", "other"), "partner")
        intersection_size = F.size(F.array_intersect("shingles", "other")).cast("long")
        percent = self.forest.similarity_percent
        total_size = F.size("shingles").cast("long") + F.size("other")
        return joined_df.filter(
            (100 + percent) * intersection_size >= percent * total_size
        ).select("doc_id", "partner")

    def _connect(self, edges: DataFrame) -> DataFrame:
        """Find connected components. Contracting edges within bounded-size partitions first saves most iterations."""
        edges = self.scratch.store(edges)
        partitioned_edges = edges.repartition(1 + edges.count() // _EDGES_PER_TASK)
        return find_connected_components(
            map_batches(
                partitioned_edges, _contract_edges, "doc_id long, partner long"
            ),
            self.scratch,
        )
