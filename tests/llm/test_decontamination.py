"""Test block-max WAND against brute-force scoring, and detection of injected leaks. Benchmark items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from barwright.llm.bm25 import MAX_SCORE, Bm25Index
from barwright.llm.decontamination import drop_leaks, find_leaks, split_items
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    create_df,
    random_words,
)
from tests.support import in_order, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.15, 0.5, 0.9])
def test_search_returns_exactly_the_entries_above_threshold(threshold):
    rng = np.random.default_rng(1)
    entries = [(rng.zipf(1.3, rng.integers(1, 30)) % 300).tolist() for _ in range(150)]
    queries = [
        set(rng.zipf(1.3, 40) % 300) | set(entries[i][: i % 25]) for i in range(150)
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean([*map(len, entries)])

    def bm25(query: set, entry: list) -> float:
        return sum(
            math.log(1 + (150 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
            if term in query
        )

    max_scores = [bm25(set(entry), entry) for entry in entries]
    expected = {
        (q, e): bm25(queries[q], entries[e]) / max_scores[e]
        for q in range(150)
        for e in range(150)
    }
    index = Bm25Index(
        np.concatenate(entries), np.array([*map(len, entries)]), threshold
    )
    query_ids, terms = np.array(
        [(i, term) for i, query in enumerate(queries) for term in query & set(doc_freq)]
    ).T
    hits = index.search(query_ids, np.searchsorted(index.vocabulary, terms))
    actual = {
        (query, entry): score / MAX_SCORE for query, entry, score in hits.tolist()
    }
    assert len(actual) == len(hits) > 100
    assert {pair for pair, score in expected.items() if score >= threshold} <= set(
        actual
    )
    assert all(
        score >= threshold - 1e-6 and abs(score - expected[pair]) < 1e-4
        for pair, score in actual.items()
    )


@pytest.mark.parametrize("index_chars", [4_000_000, 6_000])
def test_finds_injected_leaks_without_false_positives(spark, index_chars):
    rng = random.Random(2)
    items = [(random_words(rng, 30), random_words(rng, 8)) for _ in range(40)]
    items += [
        (random_words(rng, 400), random_words(rng, 100)),
        (random_words(rng, 14), random_words(rng, 45)),
    ]
    items += [(random_words(rng, 20), ["42"])]
    item_words = [question + answer for question, answer in items]
    injected = [
        (0, item_words[0], "question_and_answer"),
        (1, [f"«{word.upper()}»," for word in item_words[1]], "question_and_answer"),
        (
            2,
            replace_random_words(rng, items[2][0], 2) + items[2][1],
            "question_and_answer",
        ),
        (3, items[3][0], "question"),
        (4, sorted(item_words[4]), None),
        (5, item_words[5][:6], None),
        (40, item_words[40], "question_and_answer"),
        (41, items[41][0], "question"),
        (41, items[41][1], "answer"),
        (42, [*items[42][0], "Answer:", "42"], "question_and_answer"),
    ]
    injected += [(6, item_words[6], "question_and_answer")] * 70
    texts = [
        " ".join(
            random_words(rng, 20 + doc_id) + words + random_words(rng, doc_id % 3 * 90)
        )
        for doc_id, (_, words, _) in enumerate(injected)
    ]
    texts += [" ".join(random_words(rng, 60_000) + item_words[7]), *EDGE_CASE_TEXTS]
    item_rows = [
        (item_id, " ".join(question), " ".join(answer))
        for item_id, (question, answer) in enumerate(items)
    ]
    benchmark_df = create_df(
        spark,
        [*item_rows, item_rows[0], (90, None, None), (None, "", "?")],
        BENCHMARK_SCHEMA,
    )

    leaks_df = find_leaks(
        create_documents_df(spark, texts, (None, texts[0])),
        benchmark_df,
        index_chars=index_chars,
    )
    expected = [
        (doc_id, item_id, leak_type)
        for doc_id, (item_id, _, leak_type) in enumerate(injected)
        if leak_type
    ]
    full_leak = "question_and_answer"
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "leaked") == [
        (None, 0, full_leak),
        *expected,
        (len(injected), 7, full_leak),
    ]


def test_any_13_gram_match_is_a_leak_regardless_of_item_length(spark):
    words = [f"term{i}" for i in range(500)]
    item = " ".join(words[:400]), " ".join(words[400:])
    excerpts = [words[start : start + 13] for start in range(488)] + [
        words[100:300],
        words[:12],
        words[394:406],
    ]
    docs_df = create_documents_df(
        spark,
        [" ".join(["filler"] * i + excerpt) for i, excerpt in enumerate(excerpts)],
    )
    leaks_df = find_leaks(
        docs_df, create_df(spark, [(1, *item), (2, *item)], BENCHMARK_SCHEMA)
    )
    leak_types = ["question"] * 394 + ["answer"] * 94 + ["question"]
    expected = [
        (doc_id, item_id, leak_type)
        for doc_id, leak_type in enumerate(leak_types)
        for item_id in (1, 2)
    ]
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "leaked") == expected
    assert (
        collect_sorted_rows(
            leaks_df.filter("doc_id = 488"), "question_overlap", "answer_overlap"
        )
        == [(0.5, 0)] * 2
    )


def test_finds_short_answer_without_its_long_question(spark):
    rng = random.Random(4)
    items = [(random_words(rng, 50), random_words(rng, 8 + i % 5)) for i in range(20)]
    texts = [
        " ".join(random_words(rng, 70) + answer + random_words(rng, 70))
        for _, answer in items
    ]
    item_rows = [
        (item_id, " ".join(question), " ".join(answer))
        for item_id, (question, answer) in enumerate(items)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts), create_df(spark, item_rows, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "leaked") == [
        (i, i, "answer") for i in range(20)
    ]


@pytest.mark.parametrize("index_chars", [4_000_000, 1_500])
def test_drop_leaks_keeps_clean_rows_that_share_a_contaminated_doc_id(
    spark, index_chars
):
    rng = random.Random(3)
    items = [(item_id, " ".join(random_words(rng, 30)), "42") for item_id in range(20)]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, " ".join(random_words(rng, 50)))] * 2,
    ]
    contaminated_rows = [
        (item_id or None, f"Quiz: {question} {answer}")
        for item_id, question, answer in items
    ]
    docs_df = create_documents_df(spark, [], *clean_rows, *contaminated_rows)
    decontaminated_df = drop_leaks(
        docs_df, create_df(spark, items, BENCHMARK_SCHEMA), index_chars=index_chars
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(decontaminated_df, "doc_id", "text") == in_order(
        clean_rows
    )


def test_splits_items_at_last_question_mark_or_before_last_quarter(spark):
    texts = ["Why? How? Because.", "one two three four five six seven", "word", None]
    assert collect_sorted_rows(
        split_items(create_df(spark, enumerate(texts), "item_id long, text string"))
    ) == [
        (0, "Why? How?", " Because."),
        (1, "one two three four five six", " seven"),
        (2, "word", ""),
        (3, "", ""),
    ]


def test_empty_input_returns_no_leaks(spark):
    assert (
        collect_sorted_rows(
            find_leaks(
                create_documents_df(spark, EDGE_CASE_TEXTS),
                create_df(spark, [], BENCHMARK_SCHEMA),
            )
        )
        == []
    )
    for texts in ([], [None], ["unrelated"]):
        assert (
            collect_sorted_rows(
                find_leaks(
                    create_documents_df(spark, texts),
                    create_df(spark, [(1, "a b c", None)], BENCHMARK_SCHEMA),
                )
            )
            == []
        )
