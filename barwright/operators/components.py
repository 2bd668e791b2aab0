"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step aggregates a minimum per node and joins it back, so adjacency lists are never collected. The number of
iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.joins import build_lookup_table
from barwright.session import ScratchSpace


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("node").alias("hub"), F.col("root").alias("neighbour"))
    backward = F.struct(F.col("root").alias("hub"), F.col("node").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, backward)))


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return build_lookup_table(edges, ["node"], F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_get_min_roots(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(F.count("*").alias("links"), F.min("neighbour").alias("least"))
    )
    return nodes.filter(
        (F.col("least") < F.col("hub")) & (F.col("links") > 1)
    ).isEmpty()


def find_connected_components(
    edges: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``edges`` must have two non-null columns of the same type. The result is stored as a table in ``scratch``.
    """
    scratch = scratch or ScratchSpace(edges.sparkSession)
    endpoint_columns = edges.columns
    current_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    current_edges = scratch.store(
        current_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = scratch.store(_small_star(_large_star(current_edges)))
        scratch.release(previous_edges)
    return current_edges
