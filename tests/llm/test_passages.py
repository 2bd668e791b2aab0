"""Tests for compact windows and repeated passage detection, checked against brute-force results."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.alignment import ExcerptIndex
from barwright.llm.arrays import lengths_to_offsets, mix64
from barwright.llm.compact_windows import compute_compact_windows
from barwright.llm.passages import (
    PassageSearch,
    _deduplicate_excerpts,
    _find_duplicate_cells,
    _join_source_cells,
    remove_passages,
    find_repeated_passages,
)
from barwright.llm.text import TextBatch
from barwright.session import store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    shingle_set,
    word_ngrams,
    split_words,
)
from tests.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1), st.integers(1, 8)
)
def test_each_passage_maps_to_one_window_with_its_min_hash(texts, width):
    hashes = mix64(np.array(sum(texts, []), np.uint64))
    offsets = lengths_to_offsets([len(text) for text in texts])
    actual = [
        (start, end, hashes[min_index])
        for left, min_index, right in compute_compact_windows(hashes, offsets, width)
        for start in range(left, min_index + 1)
        for end in range(max(min_index + 1, start + width), right + 1)
    ]
    assert sorted(actual) == [
        (start, end, hashes[start:end].min())
        for text_start, text_end in zip(offsets, offsets[1:])
        for start in range(text_start, text_end)
        for end in range(start + width, text_end + 1)
    ]


def assert_sound_and_complete(docs, texts, passages_df):
    """Assert that reported similarities are correct and no two documents share a 50-gram after passage removal."""
    passages = collect_sorted_rows(passages_df)
    for doc_id, start, end, source_id, source_start, source_end, similarity in passages:
        shingles = shingle_set(texts[doc_id][start:end], 5)
        source_shingles = shingle_set(texts[source_id][source_start:source_end], 5)
        assert source_id < doc_id and len(split_words(texts[doc_id][start:end])) >= 50
        assert (
            0.8
            <= similarity
            == pytest.approx(
                len(shingles & source_shingles) / len(shingles | source_shingles)
            )
        )
    cleaned_df = remove_passages(docs, passages_df)
    assert cleaned_df.columns == docs.columns
    ngram_doc_counts = Counter()
    for doc_id, text in set(
        collect_sorted_rows(cleaned_df.filter("doc_id IS NOT NULL"), "doc_id", "text")
    ):
        removed_offsets = {
            offset
            for row in passages
            if row[0] == doc_id
            for offset in range(row[1], row[2])
        }
        assert text == (
            texts[doc_id]
            and "".join(
                char for n, char in enumerate(texts[doc_id]) if n not in removed_offsets
            )
        )
        ngram_doc_counts.update(set(word_ngrams(split_words(text), 50)))
    assert max(ngram_doc_counts.values()) == 1


def test_finds_repeated_passages_and_ignores_short_ones(spark):
    rng = random.Random(1)
    shortest, too_short, longer = (random_words(rng, count) for count in (50, 49, 150))
    edited = [
        *longer[:40],
        "other",
        *longer[41:80],
        "an",
        "insertion",
        *longer[80:118],
        *longer[119:],
    ]

    def pad_passage(words: list[str], prefix_length: int = 30) -> str:
        markers = [f"edge{rng.random()}" for _ in range(2)]
        return " ".join(
            [
                *random_words(rng, prefix_length),
                markers[0],
                *words,
                markers[1],
                *random_words(rng, 60),
            ]
        )

    texts = [
        pad_passage(longer),
        pad_passage(edited),
        pad_passage(too_short),
        pad_passage(too_short),
        "again " * 3_000,
    ]
    texts += [pad_passage(shortest, prefix_length) for prefix_length in range(40)] + [
        pad_passage(shortest, 60_000),
        texts[0],
        *EDGE_CASE_TEXTS,
    ]
    docs = create_documents_df(
        spark, texts, (None, texts[0]), (2, texts[2]), (6, texts[6])
    )
    passages_df = find_repeated_passages(docs)
    excerpts = [
        (row[0], row[3], texts[row[0]][row[1] : row[2]])
        for row in collect_sorted_rows(passages_df)
    ]
    duplicates = [(doc_id, 5, " ".join(shortest)) for doc_id in range(6, 46)]
    assert excerpts == [(1, 0, " ".join(edited)), *duplicates, (46, 0, texts[0])]
    assert_sound_and_complete(docs, texts, passages_df)


def test_finds_exact_duplicate_despite_earlier_partial_matches(spark):
    rng, texts = random.Random(2), []
    for _ in range(25):
        passage = random_words(rng, 52)
        for part in (passage[:46], passage[6:], passage, passage):
            texts.append(
                " ".join(
                    [f"{word}-{len(texts)}" for word in range(30)]
                    + part
                    + [f"end-{len(texts)}"] * 30
                )
            )
    docs = create_documents_df(spark, texts)
    passages_df = find_repeated_passages(docs, PassageSearch(bands=1))
    assert collect_sorted_rows(passages_df, "doc_id", "source_doc_id") == [
        (doc_id, doc_id - 1) for doc_id in range(3, 100, 4)
    ]
    assert_sound_and_complete(docs, texts, passages_df)


@pytest.mark.parametrize("options", [{}, {"tile_chars": 300}])
def test_finds_near_duplicate_despite_earlier_version(spark, options):
    # Synthetic version chains, in which the third version is similar to the second but not to the first.
    rng, texts = random.Random(3), []
    for _ in range(100):
        words = random_words(rng, 70)
        for position in (10, 25, 45):
            words[position] = f"changed{len(texts)}"
            texts.append(" ".join(words))
    docs = create_documents_df(spark, texts)
    passages_df = find_repeated_passages(docs, PassageSearch(**options))
    # MinHash can miss a pair by chance, but every pair that shares a signature must be found.
    cells = PassageSearch().band_cells(
        pa.record_batch({"doc_id": range(300)}), TextBatch(texts)
    )
    signatures = [
        set(cells["signature"][cells["doc_id"] == doc_id]) for doc_id in range(300)
    ]
    expected = [
        (n, n - 1, 0, len(texts[n]))
        for n in range(300)
        if n % 3 and signatures[n] & signatures[n - 1]
    ]
    assert len(expected) == 199
    assert (
        collect_sorted_rows(passages_df, "doc_id", "source_doc_id", "start", "end")
        == expected
    )
    assert_sound_and_complete(docs, texts, passages_df)


def run_tile_verification(
    tiles: list[list[str]], monkeypatch
) -> tuple[list[tuple], list[int]]:
    """Verify each tile's last text and return the (doc_id, source_doc_id) matches and the pair count per step."""
    pair_counts = []
    original_matches = ExcerptIndex._matches
    rows = []
    monkeypatch.setattr(
        ExcerptIndex,
        "_matches",
        lambda *args: pair_counts.append(len(args[1])) or original_matches(*args),
    )
    for tile, texts in enumerate(tiles):
        masks = [None] * (len(texts) - 1) + [b"\x01" * (len(texts[-1].split()) - 4)]
        for text, fresh_mask in zip(texts, masks):
            rows.append(
                {
                    "tile": tile,
                    "doc_id": len(rows),
                    "start": 0,
                    "text": text,
                    "fresh": fresh_mask,
                }
            )
    batches = PassageSearch().verify_tiles(
        iter(pa.Table.from_pylist(rows).to_batches(100))
    )
    return (
        sorted(
            pair
            for batch in batches
            for pair in zip(batch["doc_id"], batch["source_doc_id"])
        ),
        pair_counts,
    )


def test_small_tiles_are_batched_without_cross_tile_matches(monkeypatch):
    # Synthetic texts. Every second tile lacks the matching source that its neighbour contains.
    rng = random.Random(4)
    texts = [" ".join(random_words(rng, 60)) for _ in range(601)]
    tiles = [
        [source, texts[0], text] for text in texts[1:] for source in (text, texts[0])
    ]
    pairs, pair_counts = run_tile_verification(tiles, monkeypatch)
    assert pairs == [(source_id + 2, source_id) for source_id in range(0, 3_600, 6)]
    assert len(pair_counts) < 20


def test_sources_with_same_insufficient_overlap_are_pruned_together(monkeypatch):
    # Synthetic texts that all share a run of words just below the minimum passage length.
    rng = random.Random(5)
    texts = [
        "again " * 45 + " ".join([f"end{i}", *random_words(rng, 9)])
        for i in range(2_000)
    ]
    pairs, pair_counts = run_tile_verification([[*texts, texts[-1]]], monkeypatch)
    assert pairs == [(2_000, 1_999)]
    assert sum(pair_counts) == 2


def test_skips_sources_with_no_later_unconfirmed_cell(monkeypatch):
    batch_sizes = []
    original_shingles = PassageSearch.shingles
    text = " ".join(random_words(random.Random(6), 60))
    monkeypatch.setattr(
        PassageSearch,
        "shingles",
        lambda *args: batch_sizes.append(len(args[1])) or original_shingles(*args),
    )
    cells = [
        (0, 1, None),
        (0, 2, None),
        (0, 2, b"\x01" * 56),
        (0, 3, None),
        (1, 0, None),
    ]
    tiles = pa.Table.from_pylist(
        [
            {
                "tile": tile,
                "doc_id": doc_id,
                "start": 0,
                "text": text,
                "fresh": fresh_mask,
            }
            for tile, doc_id, fresh_mask in cells
        ]
    )
    for input_table, expected in ((tiles, [(2, 1)]), (tiles[4:], [])):
        (result,) = PassageSearch().verify_tiles(iter(input_table.to_batches()))
        assert list(zip(result["doc_id"], result["source_doc_id"])) == expected
    assert batch_sizes == [2, 0]


def test_identical_and_case_variant_excerpts_give_same_passages():
    texts = [
        "",
        " ",
        *(
            " \v" + "\f".join(f"wé\xa0\x1c{n}" for n in range(size)) + "\r\n"
            for size in (49, 50, 51)
        ),
    ]

    def verify_against(sources: list[str]) -> list[tuple]:
        locations = {
            "doc_id": range(5),
            "start": [3] * 5,
            "source_doc_id": [-1] * 5,
            "source_start": [8] * 5,
        }
        batches = PassageSearch().verify(
            iter([pa.record_batch(locations | {"text": texts, "source_text": sources})])
        )
        return [
            row
            for batch in batches
            for row in zip(*(batch[name] for name in sorted(batch)))
        ]

    assert verify_against(texts) == verify_against(
        [text.replace("w", "W") for text in texts]
    )
    assert [row[0] for row in verify_against(texts)] == [3, 4]


def test_long_excerpts_are_compared_with_few_searches(monkeypatch):
    search_counts = []
    original_next = ExcerptIndex._next
    monkeypatch.setattr(
        ExcerptIndex,
        "_next",
        lambda *args: search_counts.append(len(args[1])) or original_next(*args),
    )
    words = TextBatch([" ".join(f"word{i}" for i in range(20_000))] * 2).words()
    passages = ExcerptIndex(words, np.zeros(2, int), 46, 0.8).similar_passages(
        np.array([1]), np.array([0])
    )
    assert passages.tolist() == [(0, 20_000, 40_000, 0, 20_000, 1.0)]
    assert sum(search_counts) < 4_000


def test_finds_source_cells_across_partitions_without_second_aggregation(spark):
    # Synthetic texts of frequent and rare words, with some rows duplicated.
    rng = random.Random(7)
    texts = [
        (
            n - 20,
            " ".join(f"{rng.randrange(rng.choice([5, 900])):03}" for _ in range(30)),
        )
        for n in range(60)
    ]
    texts += texts[::7]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    docs = docs.selectExpr(
        "*", "array(named_struct('start', 0, 'end', length(text))) AS shared"
    )
    pairs_df = _join_source_cells(
        store(
            _find_duplicate_cells(docs, PassageSearch(shingle_words=1).shingle_cells, 4)
        )
    )

    words = [
        (doc_id, 4 * position, word)
        for doc_id, text in texts
        for position, word in enumerate(text.split())
    ]
    first_seen = {
        word: (doc_id, start) for doc_id, start, word in sorted(words, reverse=True)
    }
    expected = Counter(
        (doc_id, start, *first_seen[word])
        for doc_id, start, word in words
        if first_seen[word][0] < doc_id
    )
    assert (
        Counter(
            collect_sorted_rows(
                pairs_df, "doc_id", "start", "source_doc_id", "source_start"
            )
        )
        == expected
    )
    assert "Aggregate" not in pairs_df._jdf.queryExecution().optimizedPlan().toString()


def test_only_shared_spans_are_tokenized(monkeypatch):
    char_counts, original_words = [], TextBatch.words
    monkeypatch.setattr(
        TextBatch,
        "words",
        lambda texts, **kwargs: char_counts.append(len(texts.points))
        or original_words(texts, **kwargs),
    )
    texts = TextBatch(
        ["one two three four five " + "more " * 1_000, "six seven", "eight nine"]
    )
    # The first span starts and ends mid-word, and the second extends past the end of its text.
    shared_spans = [
        [{"start": 1, "end": 21}],
        [{"start": 0, "end": 99}],
        [{"start": 0, "end": 10}],
    ]
    batch = pa.record_batch({"doc_id": [1, 2, 3], "shared": shared_spans})
    cells = PassageSearch(shingle_words=2).shingle_cells(batch, texts)
    assert cells[["doc_id", "start", "end"]].tolist() == [
        (1, 4, 13),
        (1, 8, 18),
        (2, 0, 9),
        (3, 0, 10),
    ]
    assert sum(char_counts) < 100


def test_word_hash_is_independent_of_text_length():
    lengths = [0, *range((1 << 20) - 7, (1 << 20) - 3)]
    assert (
        len(
            {
                TextBatch([" " * length + "word"]).words().hashes.item()
                for length in lengths
            }
        )
        == 1
    )


def test_fresh_mask_marks_every_occurrence_of_a_seen_shingle():
    search = PassageSearch()
    text = " ".join(["again"] * 60)
    seen_hashes = search.shingles(TextBatch([text])).hashes.view(np.int64)[:1].tolist()
    shared_spans = pa.array([[{"start": 0, "end": len(text), "signature": 1}]] * 2)
    columns = {
        "doc_id": [1, 2],
        "text": [text] * 2,
        "shared": shared_spans,
        "seen": [[], seen_hashes],
    }
    (cells,) = search.open_cells(
        iter(
            [
                pa.record_batch(
                    columns | {"confirmed": pa.array([[], []], shared_spans.type)}
                )
            ]
        )
    )
    assert list(zip(cells["doc_id"], cells["fresh"])) == [(2, b"\x01" * 56)]


def test_excerpts_are_extracted_by_character_offset_in_one_pass(spark):
    docs = spark.createDataFrame(
        [
            (1, "añ😀 one two", [(0, 3, 7), (4, 7, 7), (8, 11, 8)]),
            (2, "one 😀😀", [(0, 3, 7), (4, 9, 7)]),
            (3, "", []),
        ],
        "doc_id long, text string, shared array<struct<start: int, end: int, signature: long>>",
    )
    excerpts_df = _deduplicate_excerpts(
        docs, spark.createDataFrame([(7,), (7,)], "signature long")
    )
    assert collect_sorted_rows(excerpts_df) == [
        (7, 1, 0, "añ😀"),
        (7, 1, 4, "one"),
        (7, 2, 4, "😀😀"),
    ]
    assert (
        "substring" not in excerpts_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_empty_and_short_documents_have_no_passages(spark, texts):
    assert (
        collect_sorted_rows(find_repeated_passages(create_documents_df(spark, texts)))
        == []
    )
