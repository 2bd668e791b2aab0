"""Test best-fit bin packing against a linear scan, and the lossless round trip between texts and packed sequences."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.packing import pack_best_fit, build_sequences, plan_sequences
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, random_prose
from tests.support import collect_sorted_rows

COST_BY_LENGTH = {32: 40, 128: 135, 256: 300}


def test_new_bins_use_lowest_cost_per_token_and_shrink_to_fit():
    assert pack_best_fit([200, 100, 50, 28, 20, 6], COST_BY_LENGTH) == (
        [0, 1, 0, 1, 2, 0],
        [0, 0, 200, 100, 0, 250],
        [256, 128, 32],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 256)))
def test_best_fit_matches_linear_scan(sizes):
    sizes = sorted(sizes, reverse=True)
    free_space = []
    expected = []
    for size in sizes:
        if max(free_space, default=0) < size:
            free_space.append(128 if size <= 128 else 256)
        expected.append(
            min(
                (remaining, bin_id)
                for bin_id, remaining in enumerate(free_space)
                if remaining >= size
            )[1]
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COST_BY_LENGTH)[0] == expected


def test_chunked_encoding_of_long_texts_preserves_tokens(tokenizer):
    text = random_prose(random.Random(1), 20_000).replace("a ", "a  \n  ")
    assert tokenizer.encode(text) == tokenizer.encoding.encode_ordinary(text)
    long_run_text = "é" * 40_000 + " " * 40_000 + "<|endoftext|>"
    assert tokenizer.encoding.decode(tokenizer.encode(long_run_text)) == long_run_text


def test_every_token_is_packed_exactly_once(spark, tokenizer):
    rng = random.Random(2)
    texts = [
        random_prose(rng, int(rng.lognormvariate(3, 1)) + 1) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    docs_df = create_documents_df(spark, texts, (None, "no id"), (3, texts[3]))
    plan_df = plan_sequences(docs_df, tokenizer, COST_BY_LENGTH, shard_pieces=120)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(docs_df, plan_df, tokenizer).collect()
    }
    assert len({sequence_id >> 32 for sequence_id in sequences}) == 3
    assert all(
        len(row.input_ids) == len(row.segment_ids) == row.capacity in COST_BY_LENGTH
        for row in sequences.values()
    )

    chunks_by_doc = defaultdict(dict)
    for chunk in plan_df.collect():
        sequence = sequences[chunk.sequence_id]
        token_slice = slice(chunk.offset, chunk.offset + chunk.n_tokens)
        assert (
            sequence.segment_ids.count(sequence.segment_ids[chunk.offset])
            == chunk.n_tokens
        )
        chunks_by_doc[chunk.doc_id][chunk.token_start] = sequence.input_ids[token_slice]
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        *tokens, last_token = [
            token
            for start in sorted(chunks_by_doc[doc_id])
            for token in chunks_by_doc[doc_id][start]
        ]
        assert (tokenizer.encoding.decode(tokens), last_token) == (
            text or "",
            tokenizer.end_of_text,
        )

    num_packed_tokens = sum(
        segment_id > 0 for row in sequences.values() for segment_id in row.segment_ids
    )
    assert num_packed_tokens == sum(
        len(tokenizer.encode(text or "")) + 1 for text in [*texts, "no id", texts[3]]
    )
    assert num_packed_tokens > 0.98 * sum(row.capacity for row in sequences.values())
    assert collect_sorted_rows(
        plan_sequences(
            docs_df.repartition(2), tokenizer, COST_BY_LENGTH, shard_pieces=120
        )
    ) == collect_sorted_rows(plan_df)


def test_heavily_duplicated_row_does_not_skew_shards(spark, tokenizer):
    docs_df = create_documents_df(
        spark, ["one two"] * 2_000, *[(None, "again")] * 1_000
    )
    plan_rows = collect_sorted_rows(
        plan_sequences(docs_df, tokenizer, COST_BY_LENGTH, shard_pieces=100),
        "sequence_id",
        "offset",
        "doc_id",
    )
    assert len({row[:2] for row in plan_rows}) == len(plan_rows) == 3_000
    assert sum(doc_id is None for *_, doc_id in plan_rows) == 1_000
    assert max(Counter(row[0] >> 32 for row in plan_rows).values()) < 200


def test_empty_input_returns_no_sequences(spark, tokenizer):
    docs_df = create_documents_df(spark, [])
    assert (
        collect_sorted_rows(
            build_sequences(docs_df, plan_sequences(docs_df, tokenizer), tokenizer)
        )
        == []
    )
