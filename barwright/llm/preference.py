"""Build preference pairs for training: a shared prompt, plus chosen and rejected completions with loss masks."""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import lengths_to_offsets
from barwright.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    broadcast_if_small,
    map_batches,
    sanitize_text,
    slice_by_size,
)
from barwright.llm.tokenizer import Tokenizer
from barwright.operators.joins import build_lookup_table
from barwright.session import store

_SIDES = {"chosen": 1, "rejected": 2}
_PART_KEY = ["conv_id", "part_turn", "part_slice"]
_MAX_TURN = 2**63 - 1
_PAIR_SCHEMA = """
    conv_id long, part_turn long, part_slice long, usable boolean, n_prompt_turns int,
    prompt string, chosen string, rejected string, prompt_ids array<int>,
    chosen_ids array<int>, chosen_mask array<tinyint>, rejected_ids array<int>, rejected_mask array<tinyint>
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, role, newline, text, ``end``, newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(
        self, turn_lists: pa.ListArray, tokenizer: Tokenizer
    ) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Render each list of turns as text, token IDs and a loss mask.

        The mask is 1 for the trained role's text and end-of-turn tokens, and 0 elsewhere.
        """
        roles, texts = (
            turn_lists.flatten().field(name).to_pylist() for name in ("role", "text")
        )
        newline_ids = tokenizer.encode("\n")
        headers = {
            role: [tokenizer.start_of_turn, *tokenizer.encode(role), *newline_ids]
            for role in set(roles)
        }
        token_ids, lengths = array("i"), []
        for role, text in zip(roles, texts):
            for segment in (
                headers[role],
                [*tokenizer.encode(text), tokenizer.end_of_turn],
                newline_ids,
            ):
                token_ids.fromlist(segment)
                lengths.append(len(segment))
        segment_mask = np.zeros((len(roles), 3), np.int8)
        segment_mask[:, 1] = [role == self.trained_role for role in roles]

        turn_offsets = lengths_to_offsets(turn_lists.value_lengths().to_numpy())
        token_offsets = lengths_to_offsets(lengths)[3 * turn_offsets]
        rendered = pa.array(
            [
                f"{self.start}{role}\n{text}{self.end}\n"
                for role, text in zip(roles, texts)
            ],
            pa.string(),
        )
        return (
            pc.binary_join(pa.ListArray.from_arrays(turn_offsets, rendered), ""),
            pa.ListArray.from_arrays(token_offsets, np.asarray(token_ids)),
            pa.ListArray.from_arrays(token_offsets, np.repeat(segment_mask, lengths)),
        )


def _select_turns(conversations: DataFrame, side: int) -> DataFrame:
    role = F.coalesce(F.nullif(sanitize_text("role"), F.lit("")), F.lit("unknown"))
    text = sanitize_text()
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    turn_key = F.struct(turn.alias("turn"), F.xxhash64(role, text).alias("digest"))
    columns = (
        F.col("conv_id").cast("long"),
        turn_key.alias("place"),
        F.lit(side).alias("side"),
        role.alias("role"),
        text,
    )
    return conversations.select(*columns).filter("conv_id IS NOT NULL")


def _find_divergence_points(turn_index: DataFrame) -> DataFrame:
    """Find each pair's divergence point (``fork``): the first turn key that is not present on both sides.

    A pair is ``usable`` if both sides have a turn of the trained role at or after that point.
    """
    divergence = F.min(F.when(F.col("sides") != sum(_SIDES.values()), F.col("place")))
    chosen_trainable, rejected_trainable = (
        F.max(
            F.when(
                F.col("trained") & (F.col("sides").bitwiseAND(side) != 0),
                F.col("place"),
            )
        )
        >= divergence
        for side in _SIDES.values()
    )
    usable = F.coalesce(chosen_trainable & rejected_trainable, F.lit(False))
    return build_lookup_table(
        turn_index,
        ["conv_id"],
        divergence.alias("fork"),
        usable.alias("usable"),
        F.count("*").alias("turns"),
    )


def _turn_block(turns_per_part: int) -> Column:
    return F.expr(f"place.turn div {turns_per_part:d}").alias("block")


def _assign_parts(
    turns: DataFrame, block_stats: DataFrame, turns_per_part: int
) -> DataFrame:
    """Split long pairs into parts by turn number.

    If duplicate turn numbers make a block too large, split it further by individual turn number and content hash.
    """
    slice_count = F.ceil(F.col("count") / turns_per_part)
    oversized = slice_count > 1
    first_turn = (
        F.when(oversized, F.col("place.turn"))
        .when(~oversized, F.col("first_turn"))
        .otherwise(0)
    )
    hash_bucket = F.when(
        oversized, F.floor((F.col("place.digest") / 2.0**64 + 0.5) * slice_count)
    ).otherwise(0)
    joined = turns.select("*", _turn_block(turns_per_part)).join(
        block_stats, ["conv_id", "block"], "left"
    )
    return joined.select(
        *turns.columns, first_turn.alias("part_turn"), hash_bucket.alias("part_slice")
    )


def _format_pairs(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, template: ChatTemplate
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in slice_by_size(batch["bytes"].to_numpy(), CHUNK_BYTES):
            chunk = batch[row_slice]
            result = {name: chunk[name] for name in [*_PART_KEY, "usable"]}
            result["n_prompt_turns"] = chunk["prompt"].value_lengths()
            for name in ("prompt", *_SIDES):
                result |= zip(
                    [name, f"{name}_ids", f"{name}_mask"],
                    template.render(chunk[name], tokenizer),
                )
            yield result


def build_preference_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Pair chosen and rejected conversations (``conv_id``, ``turn``, ``role``, ``text``) by ``conv_id``.

    The longest common prefix of turns, compared by number, role and text, is rendered once as ``prompt`` and
    ``prompt_ids``. The remaining turns on each side form its completion, with ``_ids`` and ``_mask`` columns of equal
    length. A pair is ``usable`` if both completions contain a turn of the trained role. This excludes identical
    conversations, pairs where one is a prefix of the other, and unmatched conversations.

    Each pair produces one row, unless it has more than ``turns_per_part`` distinct turns. It is then split into parts
    of roughly that size; concatenate their strings and arrays in (``part_turn``, ``part_slice``) order to rebuild it.

    Duplicate rows are removed. Distinct turns with the same number are all kept, in a deterministic order, and null
    turn numbers sort last. Null text becomes an empty string, a null role becomes ``unknown``, and rows with a null
    ``conv_id`` are dropped.
    """
    turns = _select_turns(chosen, _SIDES["chosen"]).union(
        _select_turns(rejected, _SIDES["rejected"])
    )
    is_trained = F.bool_or(F.col("role") == template.trained_role)
    turn_index = store(
        turns.groupBy("conv_id", "place").agg(
            F.bit_or("side").alias("sides"), is_trained.alias("trained")
        )
    )
    divergences = store(_find_divergence_points(turn_index))
    long_pair_turns = turn_index.join(
        divergences.filter(F.col("turns") > turns_per_part), "conv_id", "left_semi"
    )
    block_aggs = F.count("*").alias("count"), F.min("place.turn").alias("first_turn")
    block_stats = broadcast_if_small(
        store(
            long_pair_turns.groupBy("conv_id", _turn_block(turns_per_part)).agg(
                *block_aggs
            )
        )
    )

    # Key the divergence points by part to match the grouped turns' partitioning, so the text is shuffled only once.
    parts = build_lookup_table(
        _assign_parts(turn_index, block_stats, turns_per_part), _PART_KEY
    ).join(divergences.drop("turns"), "conv_id")
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("place", "side", "role", "text"))
    )
    grouped = _assign_parts(turns, block_stats, turns_per_part).groupBy(*_PART_KEY)
    grouped = grouped.agg(
        sorted_turns.alias("turns"), F.sum(F.octet_length("text") + 1).alias("bytes")
    )

    def filter_turns(side: str, is_completion: bool) -> Column:
        def is_in_section(turn: Column) -> Column:
            has_diverged = F.coalesce(turn["place"] >= F.col("fork"), F.lit(False))
            return (turn["side"] == _SIDES[side]) & (has_diverged == is_completion)

        return F.filter("turns", is_in_section)

    sections = filter_turns("chosen", False).alias("prompt"), *(
        filter_turns(side, True).alias(side) for side in _SIDES
    )
    pairs = grouped.join(parts, _PART_KEY).select(
        *_PART_KEY, "usable", "bytes", *sections
    )
    return map_batches(
        pairs,
        partial(_format_pairs, tokenizer=tokenizer, template=template),
        _PAIR_SCHEMA,
    )
