"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from barwright.llm.arrays import mix64
from barwright.llm.chosen_path import (
    STEPS,
    ChosenPathForest,
    build_parity_bitmap,
    compute_similarity_upper_bounds,
)
from barwright.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    random_words,
    shingle_set,
)
from tests.support import in_order, collect_sorted_rows


def brute_force_groups(texts: list, forest: ChosenPathForest) -> list[tuple]:
    shingle_sets = [shingle_set(text, forest.shingle_words) for text in texts]
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= forest.similarity_percent * len(
            left | right
        ):
            min_id, max_id = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


@pytest.fixture(scope="module")
def corpus() -> list:
    """Build a corpus of variants above, below and at the similarity threshold, a chain of edits and edge cases."""
    rng = random.Random(1)
    original = random_words(rng, 120)
    edit_chain = [random_words(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    distinct_words = [f"p{i}" for i in range(22)]
    long_doc = random_words(rng, 5_000)
    word_lists = (
        [original] * 5
        + [replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(60)]
        + edit_chain
    )
    word_lists += [
        distinct_words,
        distinct_words[:19],
        distinct_words[4:],
        long_doc,
        replace_random_words(rng, long_doc, 50),
        *(random_words(rng, 40) for _ in range(30)),
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["Two WORDS", "two\nwords", "É a b", "é a b"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "forest, leaf_size",
    [(ChosenPathForest(3, 85), 1024), (ChosenPathForest(), 6)],
    ids=["leaves", "tiles"],
)
def test_groups_match_brute_force(spark, corpus, forest, leaf_size):
    expected = brute_force_groups(corpus, forest)
    docs_df = create_documents_df(spark, corpus, (7, corpus[7]), (None, "two words"))
    actual = collect_sorted_rows(find_near_duplicate_groups(docs_df, forest, leaf_size))
    assert actual == in_order([*expected, expected[7], (None, 1, None, True)])


def test_drops_only_duplicates_with_null_or_repeated_ids(spark):
    rng = random.Random(2)
    first, second, third, fourth, fifth = (
        " ".join(random_words(rng, 80)) for _ in range(5)
    )
    originals = [
        (1, first),
        (2, second),
        (2, third),
        (None, fourth),
        (7, fifth),
        (8, None),
        (9, None),
    ]
    duplicates = [
        (1, first),
        (3, f"{first} more"),
        (None, f"{first} again"),
        (None, fourth),
        (7, first),
        (8, None),
    ]
    docs_df = create_documents_df(spark, [], *originals, *duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == in_order(originals)


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )


def test_pairs_at_threshold_collide_at_target_recall():
    forest = ChosenPathForest(3, 80, recall=0.9)
    collisions = 0
    for trial in range(400):
        shingles = mix64(np.arange(200) + 1_000 * trial)
        token_bytes = forest.minwise_tokens(shingles[:180]) + forest.minwise_tokens(
            shingles[20:]
        )
        tokens = np.frombuffer(token_bytes, np.uint16).reshape(2, -1)
        nodes = np.tile(np.array(forest.roots()).view(np.uint64), 2)
        set_ids = np.repeat([0, 1], forest.trees)
        for _ in range(STEPS):
            nodes, set_ids = forest.descend(nodes, set_ids, tokens)
        collisions += len(np.intersect1d(nodes[set_ids == 0], nodes[set_ids == 1])) > 0
    assert 0.86 <= collisions / 400 <= 0.97


def test_bitmap_bounds_never_underestimate_similarity_and_are_tight_near_threshold():
    spans = [
        (0, 80),
        (0, 90),
        (5, 90),
        (0, 1_300),
        (100, 1_400),
        (0, 1_400),
        (5_000, 5_090),
    ]
    shingle_sets = [set(range(*span)) for span in spans]
    bitmaps = [build_parity_bitmap(mix64(np.arange(*span))) for span in spans]
    bounds = compute_similarity_upper_bounds(
        np.array([len(shingles) for shingles in shingle_sets]),
        bitmaps,
        np.arange(len(shingle_sets)),
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        jaccard = len(left & right) / len(left | right)
        assert jaccard <= bounds[i, j] == bounds[j, i] <= max(jaccard + 0.03, 0.5)
