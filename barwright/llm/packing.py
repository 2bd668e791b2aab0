"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Crainic, Perboli, Rei and Tadei, 2011). Only token
counts are shuffled. They are hash-partitioned evenly into shards of bounded size, each packed by a single task.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import lengths_to_segment_ids
from barwright.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    sanitize_text,
    iter_text_chunks,
    select_texts,
)
from barwright.llm.tokenizer import Tokenizer
from barwright.session import ScratchSpace, store

_PIECE_SCHEMA = "doc_id long, text_hash long, token_start long, n_tokens int"
_PLAN_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, capacity int, offset int"


def estimate_transformer_costs(
    lengths: Iterable[int], overhead: float = 256, model_width: int = 4096
) -> dict[int, float]:
    """Estimate the cost of each sequence length, in tokens: fixed overhead plus token count plus causal attention."""
    return {
        length: overhead + length + length**2 / (12 * model_width) for length in lengths
    }


DEFAULT_COSTS = estimate_transformer_costs([512, 1024, 2048, 4096, 8192])


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin and offset, and each bin's capacity. ``sizes`` must be in descending order.

    Each item goes into the open bin where it leaves the least free space. If it fits in none, a new bin is opened at
    the capacity with the lowest cost per token. Finally, each bin is resized to the cheapest capacity that fits.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    loads, bins, offsets = [], [], []
    for size in sizes:
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = next(capacity for capacity in by_unit_cost if capacity >= size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bins,
        offsets,
        [next(capacity for capacity in by_cost if capacity >= load) for load in loads],
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_texts(docs, F.xxhash64(sanitize_text()).alias("text_hash"))


def _split_into_pieces(
    token_counts: DataFrame, max_length: int, most_copies: int
) -> DataFrame:
    """Split documents into pieces with a ``copies`` count. Heavily duplicated rows are split further to avoid skew."""

    def explode_ranges(
        df: DataFrame, total_col: str, step: int, start_col: str, size_col: str
    ) -> DataFrame:
        exploded = df.withColumn(
            start_col,
            F.explode(F.sequence(F.lit(0), F.col(total_col) - 1, F.lit(step))),
        )
        return exploded.withColumn(
            size_col,
            F.least(F.col(total_col) - F.col(start_col), F.lit(step)).cast("int"),
        ).drop(total_col)

    pieces = explode_ranges(
        token_counts.groupBy(*token_counts.columns).count(),
        "total",
        max_length,
        "token_start",
        "n_tokens",
    )
    return explode_ranges(pieces, "count", most_copies, "first_copy", "copies")


def plan_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign every token of every document to a sequence whose length is one of the keys of ``costs``.

    Each output row takes ``n_tokens`` tokens from ``token_start`` of the document keyed by ``doc_id`` and
    ``text_hash``, and places them at ``offset`` in sequence ``sequence_id`` of length ``capacity``. Every document
    ends with an end-of-text token, which is the only token of a null or empty document. Only documents over the
    maximum length are split, into pieces of that length plus a remainder. Duplicate rows are all packed, and ties are
    broken by id, so the plan is deterministic.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "expected at least one sequence length, and only positive ones"
        )
    max_length = max(costs)

    def count_tokens(texts: list[str]) -> Columns:
        return {"total": [len(tokenizer.encode(text)) + 1 for text in texts]}

    def pack_shard(shard: pa.Table) -> Columns:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "text_hash", "token_start")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
        shard = shard.take(
            lengths_to_segment_ids(shard["copies"].to_numpy())
        ).combine_chunks()
        bins, offsets, capacities = map(
            np.array, pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        )
        base_id = shard["shard"][0].as_py() << 32
        assignments = {
            "sequence_id": base_id + bins,
            "capacity": capacities[bins],
            "offset": offsets,
        }
        return dict(zip(shard.column_names, shard.columns)) | assignments

    with ScratchSpace(docs.sparkSession) as scratch:
        token_counts = map_texts(_with_text_hash(docs), count_tokens, "total long")
        pieces = scratch.store(
            _split_into_pieces(
                token_counts, max_length, most_copies=1 + shard_pieces // 16
            )
        )
        num_pieces = pieces.agg(F.sum("copies")).first()[0] or 0
        shard_id = F.pmod(F.xxhash64(*pieces.columns), 1 + num_pieces // shard_pieces)
        return store(
            map_groups(
                pieces.withColumn("shard", shard_id), "shard", pack_shard, _PLAN_SCHEMA
            )
        )


def build_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the sequences of a plan, with their ``input_ids`` and ``segment_ids`` that number the pieces from 1.

    Each sequence is padded to its ``capacity`` with end-of-text tokens, which have segment id 0.
    """
    max_length = plan.agg(F.max("n_tokens")).first()[0] or 1

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, texts in iter_text_chunks(batches):
            row_indices, starts, pieces = [], [], []
            for row_index, text in enumerate(texts):
                tokens = [*tokenizer.encode(text), tokenizer.end_of_text]
                for start in range(0, len(tokens), max_length):
                    row_indices.append(row_index)
                    starts.append(start)
                    pieces.append(tokens[start : start + max_length])
            doc_keys = {
                name: chunk[name].take(row_indices) for name in ("doc_id", "text_hash")
            }
            yield doc_keys | {"token_start": starts, "tokens": pieces}

    piece_key = F.struct("doc_id", "text_hash", "token_start").alias("piece")
    schema = "doc_id long, text_hash long, token_start long, tokens array<int>"
    piece_tokens = map_batches(
        _with_text_hash(docs).distinct(), tokenize_and_split, schema
    ).select(piece_key, "tokens")
    joined = plan.select(piece_key, "sequence_id", "capacity", "offset").join(
        piece_tokens, "piece"
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "tokens")))["tokens"]
    segment_ids = F.transform(
        "pieces", lambda piece, i: F.array_repeat(i + 1, F.size(piece))
    )
    pad_length = F.col("capacity") - F.size(F.flatten("pieces"))
    return (
        joined.groupBy("sequence_id", "capacity")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "capacity",
            F.concat(
                F.flatten("pieces"),
                F.array_repeat(F.lit(tokenizer.end_of_text), pad_length),
            ).alias("input_ids"),
            F.concat(
                F.flatten(segment_ids), F.array_repeat(F.lit(0), pad_length)
            ).alias("segment_ids"),
        )
    )
