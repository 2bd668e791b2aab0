"""Find listings with correlated returns using locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Each listing's returns form a unit vector. Random hyperplanes (Charikar, 2002) hash the vectors into buckets in
several hash tables, so that similar vectors very likely collide at least once. Only members of the same bucket are
compared, by exact cosine similarity, so there are no false positives.

Each task compares at most one fixed-size tile. An oversized bucket is split into chunks, and pairs are first
compared within each chunk. For members that still have too few peers, the bucket is rehashed with additional
hyperplanes, and those members probe every chunk of the sub-buckets they hash to.
"""

import math
import zlib
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.prices import to_cents
from barwright.operators.joins import build_lookup_table
from barwright.operators.ranking import top_n_per_group
from barwright.operators.returns import compute_daily_returns
from barwright.schemas import LISTING_KEY
from barwright.session import materialize

# Returns are clipped to this magnitude, so that a shared stock split or feed error cannot make two listings similar.
_MAX_ABS_RETURN = 0.1
_MIN_RETURN_COUNT = 30
# A member is replicated for every chunk it is compared with, so probe-phase chunks are this many times larger.
_PROBE_FACTOR = 4
_SIMILARITY_BATCH_SIZE = 1 << 21
_PAIR_KEY = [*LISTING_KEY, "peer_xchange", "peer_symbol"]
_PAIR_SCHEMA = "xchange string, symbol string, peer_xchange string, peer_symbol string, similarity double"


def build_return_vectors(history: DataFrame) -> DataFrame:
    """Encode each listing's non-zero returns as a binary ``vector``.

    The vector stores the days and the closes in cents, delta-encoded and compressed. This reproduces the returns
    exactly in a fraction of their size, which matters because the vector is replicated for every hash table.
    """

    @F.pandas_udf("binary")
    def encode_vectors(
        days: pd.Series, prev_closes: pd.Series, closes: pd.Series
    ) -> pd.Series:
        def encode_vector(
            day: np.ndarray, prev_close: np.ndarray, close: np.ndarray
        ) -> bytes:
            deltas = np.array([day, prev_close, close - prev_close], "<i4")
            deltas[:2, 1:] -= [day[:-1], close[:-1]]
            # Zigzag encoding and byte shuffling turn most bytes into runs of zeros, which compress well.
            zigzag = (deltas << 1 ^ deltas >> 31).astype("<i4")
            return zlib.compress(
                zigzag.view(np.uint8).reshape(-1, 4).T.tobytes(), wbits=-zlib.MAX_WBITS
            )

        return pd.Series(
            list(map(encode_vector, days, prev_closes, closes)), dtype=object
        )

    closes = to_cents("prev_close").alias("start"), to_cents("close").alias("end")
    entry = F.struct(F.unix_date("trade_date").alias("day"), *closes)
    return (
        compute_daily_returns(history)
        .where(F.col("daily_return") != 0)
        .groupBy("symbol", "xchange")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .where(F.size("entries") >= _MIN_RETURN_COUNT)
        .select(
            *LISTING_KEY,
            encode_vectors("entries.day", "entries.start", "entries.end").alias(
                "vector"
            ),
        )
    )


def find_correlated_peers(
    history: DataFrame,
    threshold: float = 0.9,
    top: int = 5,
    recall: float = 0.99,
    tile_rows: int = 2_000,
) -> DataFrame:
    """Find up to ``top`` peers per listing, on any exchange, with a cosine similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher probability.
    """
    vectors = materialize(build_return_vectors(history))
    # Choose the number of hash bits so that an average bucket fills a quarter of a tile.
    bits = math.ceil(math.log2(max(4 * vectors.count() / tile_rows, 1)))
    lsh_hashes, compare_tile = _make_lsh_functions(threshold, top)

    def split_buckets(df: DataFrame, bits: int, seed: int) -> DataFrame:
        """Hash each row's vector to a sub-bucket of its current ``bucket``, emitting one row per hash table."""
        hashed = df.select(
            "*",
            F.posexplode(
                lsh_hashes(
                    bits, _count_required_hash_tables(bits, threshold, recall), seed
                )
            ),
        )
        return hashed.withColumn("bucket", F.xxhash64("bucket", "pos", "col")).drop(
            "vector", "pos", "col"
        )

    def find_similar_pairs(tiles: DataFrame) -> DataFrame:
        with_vectors = tiles.join(vectors, LISTING_KEY)
        return with_vectors.groupBy("bucket", "chunk", "visiting_chunk").applyInPandas(
            compare_tile, _PAIR_SCHEMA
        )

    def get_top_peers(pairs: DataFrame) -> DataFrame:
        distinct_pairs = pairs.groupBy(*_PAIR_KEY).agg(
            F.max("similarity").alias("similarity")
        )
        order_by = [F.desc("similarity"), "peer_xchange", "peer_symbol"]
        return top_n_per_group(distinct_pairs, LISTING_KEY, order_by, top)

    members = _chunked(
        materialize(
            split_buckets(vectors.withColumn("bucket", F.lit(0)), bits, seed=0)
        ),
        tile_rows,
    )
    peers = get_top_peers(
        find_similar_pairs(
            _assign_tile_roles(members, F.col("chunk"), seeks=True, offers=True)
        )
    )

    oversized = (
        members.where(F.col("chunks") > 1)
        .withColumn("more_bits", 2 * F.floor(F.log2("chunks")))
        .drop("chunks")
    )
    if extra_bit_counts := [
        row.more_bits for row in oversized.select("more_bits").distinct().collect()
    ]:
        peers = materialize(peers)
        candidate_dfs = []
        for extra_bits in extra_bit_counts:
            subset = oversized.where(F.col("more_bits") == extra_bits)
            # Rehashing replicates each member once per hash table, versus once per chunk without it.
            should_split = _count_required_hash_tables(
                extra_bits, threshold, recall
            ) < 2 ** (extra_bits / 2)
            candidate_dfs.append(
                split_buckets(subset.join(vectors, LISTING_KEY), extra_bits, seed=1)
                if should_split
                else subset
            )
        probe_tile_rows = _PROBE_FACTOR * tile_rows
        candidates = _chunked(
            materialize(reduce(DataFrame.unionByName, candidate_dfs)), probe_tile_rows
        )
        probes = candidates.join(
            peers.where(F.col("position") == top), LISTING_KEY, "left_anti"
        )
        peers = get_top_peers(
            peers.drop("position").unionByName(
                find_similar_pairs(
                    _build_probe_tiles(candidates, probes, probe_tile_rows)
                )
            )
        )
    return peers.drop("position")


def _count_required_hash_tables(bits: int, threshold: float, recall: float) -> int:
    """Return how many tables of ``bits`` hyperplanes make a pair at the threshold collide with probability ``recall``."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def _chunked(members: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each bucket's members into ``chunks`` chunks of at most roughly ``tile_rows`` rows."""
    chunk_counts = build_lookup_table(
        members, ["bucket"], F.ceil(F.count("*") / tile_rows).alias("chunks")
    )
    return members.join(chunk_counts, "bucket").withColumn(
        "chunk", F.pmod(F.xxhash64("bucket", *LISTING_KEY), "chunks")
    )


def _assign_tile_roles(
    members: DataFrame, probe_chunk: Column, seeks: bool, offers: bool
) -> DataFrame:
    """Assign members to tiles as probes (``seeks``), candidate peers (``offers``), or both."""
    roles = [F.lit(seeks).alias("seeks"), F.lit(offers).alias("offers")]
    return members.select(
        *LISTING_KEY, "bucket", "chunk", probe_chunk.alias("visiting_chunk"), *roles
    )


def _build_probe_tiles(
    candidates: DataFrame, probes: DataFrame, tile_rows: int
) -> DataFrame:
    """Build one tile for every combination of a probe chunk and a candidate chunk in the same bucket."""

    def explode_chunk_ids(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    probes = _chunked(
        probes.select(*LISTING_KEY, "bucket", F.col("chunks").alias("host_chunks")),
        tile_rows,
    )
    probes = probes.withColumnsRenamed(
        {"chunk": "own_chunk", "chunks": "visiting_chunks"}
    )
    probed_buckets = build_lookup_table(
        probes, ["bucket"], F.max("visiting_chunks").alias("visiting_chunks")
    )
    probe_rows = _assign_tile_roles(
        probes.withColumn("chunk", explode_chunk_ids("host_chunks")),
        F.col("own_chunk"),
        True,
        False,
    )
    candidate_rows = _assign_tile_roles(
        candidates.join(probed_buckets, "bucket"),
        explode_chunk_ids("visiting_chunks"),
        False,
        True,
    )
    # Deduplicate members with both roles in a tile so their vector is joined only once. That join reuses this shuffle.
    grouped = (
        probe_rows.unionByName(candidate_rows)
        .repartition(*LISTING_KEY)
        .groupBy(*LISTING_KEY, "bucket", "chunk", "visiting_chunk")
    )
    return grouped.agg(
        F.bool_or("seeks").alias("seeks"), F.bool_or("offers").alias("offers")
    )


def _make_lsh_functions(
    threshold: float, top: int
) -> tuple[Callable[..., Column], Callable[[pd.DataFrame], pd.DataFrame]]:
    """Return two functions: one computes each vector's hash per table, the other finds the similar pairs in a tile.

    They are closures so that Spark serializes them by value, and executors do not need this package installed.
    """

    def decode_unit_vectors(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        byte_planes = [
            np.frombuffer(zlib.decompress(vector, -zlib.MAX_WBITS), np.uint8).reshape(
                12, -1
            )
            for vector in vectors
        ]
        lengths = np.array([planes.shape[1] for planes in byte_planes])
        zigzag = np.stack(np.hstack(byte_planes).reshape(4, 3, -1), axis=-1).view(
            "<i4"
        )[..., 0]
        day_deltas, gaps, changes = zigzag >> 1 ^ -(zigzag & 1)

        def cumsum_per_vector(deltas: np.ndarray) -> np.ndarray:
            totals = np.cumsum(deltas, dtype=np.int64)
            offsets = np.cumsum(lengths) - lengths
            return totals - np.repeat(totals[offsets] - deltas[offsets], lengths)

        columns, all_days = pd.factorize(cumsum_per_vector(day_deltas), sort=True)
        returns = np.clip(
            changes / (cumsum_per_vector(gaps + changes) - changes),
            -_MAX_ABS_RETURN,
            _MAX_ABS_RETURN,
        )
        matrix = np.zeros((len(lengths), len(all_days)))
        matrix[np.repeat(np.arange(len(lengths)), lengths), columns] = returns
        return all_days, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def lsh_hashes(bits: int, num_tables: int, seed: int) -> Column:
        @F.pandas_udf("array<bigint>")
        def hash_vectors(vectors: pd.Series) -> pd.Series:
            all_days, matrix = decode_unit_vectors(vectors)
            # Seeding by day gives every task the same hyperplanes, regardless of which days are in its batch.
            generators = (
                np.random.default_rng([day, seed]) for day in all_days.astype("uint32")
            )
            hyperplanes = np.array(
                [
                    generator.standard_normal(num_tables * bits)
                    for generator in generators
                ]
            )
            return pd.Series(
                list(
                    (matrix @ hyperplanes > 0).reshape(len(matrix), num_tables, bits)
                    @ (1 << np.arange(bits))
                )
            )

        return hash_vectors("vector")

    def compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
        _, matrix = decode_unit_vectors(tile["vector"])
        probe_idx = np.flatnonzero(tile["seeks"])
        candidate_idx = np.flatnonzero(tile["offers"])
        listing_ids = tile.groupby(LISTING_KEY).ngroup().to_numpy()
        candidate_matrix = matrix[candidate_idx].T
        matches = []
        for batch in np.array_split(
            probe_idx, 1 + len(probe_idx) * len(candidate_idx) // _SIMILARITY_BATCH_SIZE
        ):
            similarities = matrix[batch] @ candidate_matrix
            similarities[listing_ids[batch, None] == listing_ids[candidate_idx]] = (
                -np.inf
            )
            rows = np.flatnonzero((similarities >= threshold).any(axis=1))
            nearest = np.argsort(-similarities[rows], axis=1)[:, :top]
            rows = np.repeat(rows, nearest.shape[1])
            columns = nearest.ravel()
            matches.append(
                (batch[rows], candidate_idx[columns], similarities[rows, columns])
            )

        listing_idx, peer_idx, similarities = map(np.concatenate, zip(*matches))
        listing_keys = tile[LISTING_KEY].to_numpy()
        pairs = pd.DataFrame(
            np.hstack([listing_keys[listing_idx], listing_keys[peer_idx]]),
            columns=_PAIR_KEY,
        )
        pairs["similarity"] = np.minimum(similarities, 1.0)
        return pairs[pairs["similarity"] >= threshold]

    return lsh_hashes, compare_tile
