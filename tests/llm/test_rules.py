"""Tests for text metrics against a brute-force reference, and for policies and ablations against rule results."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import rules
from barwright.llm.measures import measure, compute_text_metrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_prose,
    word_ngrams,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_metrics(text: str) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    repeated_positions = {
        start + n
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_doubled_words": sum(
            word == next_word for word, next_word in word_ngrams(words, 2)
        ),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
    }


def assert_metrics_match_reference(texts: list[str]) -> None:
    metrics = compute_text_metrics(texts)
    for i, expected in enumerate(map(reference_metrics, texts)):
        assert {name: metrics[name][i] for name in expected} == expected


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aÉ𝐙#|\xa0 \t\r\n", "a b c d ", "a a a a "]), max_size=40
        ),
        min_size=1,
    )
)
def test_metrics_match_brute_force(fragment_lists):
    assert_metrics_match_reference(["".join(fragments) for fragments in fragment_lists])


def test_metrics_are_exact_for_long_and_thue_morse_texts():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    long_text = random_prose(random.Random(1), 60_000)
    assert_metrics_match_reference(
        [
            f"{thue_morse}\n{complement}",
            f"{long_text}\n{long_text[:500]}",
            *filter(None, EDGE_CASE_TEXTS),
        ]
    )


def test_invalid_utf8_counts_as_garbled(spark):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF2062' AS string) AS text")
    assert collect_sorted_rows(measure(docs), "n_words", "n_garbled") == [(2, 1)]


def test_policies_and_ablations_match_stored_failure_bits(spark, tmp_path):
    clean_text = random_prose(random.Random(2), 90)
    # The low-quality and abusive texts are synthetic.
    expected_failures = {
        clean_text: [],
        clean_text.upper(): ["shouting"],
        clean_text.replace(" ", " | "): ["symbol_heavy", "one_word_dominates"],
        f"{clean_text} {clean_text}".replace("\n", " "): ["repeated_windows"],
        f"{clean_text} You STUPID idiot.": ["abusive"],
        clean_text.replace(" ", "! "): ["exclamatory"],
        None: ["too_short"],
    }
    rule_results_df = rules.build_rule_results(
        create_documents_df(spark, expected_failures, (None, "")),
        str(tmp_path / "ledger"),
    )
    expected_bitmasks = [
        rules.get_rule_bitmask(names)
        for names in [["too_short"], *expected_failures.values()]
    ]
    assert [
        row[1] for row in collect_sorted_rows(rule_results_df, "doc_id", "failure_bits")
    ] == expected_bitmasks
    assert collect_sorted_rows(
        rules.apply_policy(rule_results_df).filter("kept"), "doc_id", "policy"
    ) == [(0, "2"), (5, "2")]
    assert (
        rules.apply_policy(rule_results_df, rules.MINIMAL_POLICY).filter("kept").count()
        == 5
    )

    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(rules.compute_ablations(rule_results_df))
    }
    assert len(report) == 2 * len(rules.RULES)
    assert report["2", "shouting"] == (1, 2, 1, 90, 0)
    assert report["2", "too_short"] == (2, 2, 2, 0, 0)
    assert report["2", "exclamatory"] == (1, 2, 0, 0, 1)
    assert report["1", "abusive"] == (1, 5, 0, 0, 1)


def test_minimal_policy_threshold_boundaries(spark):
    def make_text_with_repeat(word_count: int) -> str:
        return " ".join(
            map(str, [*range(9), *range(9), *range(100, 100 + word_count - 18)])
        )

    texts = [
        " ".join(map(str, range(19))),
        " ".join(map(str, range(20))),
        make_text_with_repeat(59),
        make_text_with_repeat(60),
    ]
    decisions_df = rules.apply_policy(
        rules.build_rule_results(create_documents_df(spark, texts, (3, texts[3]))),
        rules.MINIMAL_POLICY,
    )
    assert collect_sorted_rows(decisions_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
        (3, True),
    ]


def test_empty_input_returns_empty_rule_results_and_ablations(spark):
    rule_results_df = rules.build_rule_results(create_documents_df(spark, []))
    assert (
        collect_sorted_rows(rules.apply_policy(rule_results_df))
        == collect_sorted_rows(rules.compute_ablations(rule_results_df))
        == []
    )
