"""Test Kneser-Ney models against the recursive formula, and language identification on held-out synthetic text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barwright.llm import queries
from barwright.llm.kneser_ney import (
    extract_char_ngrams,
    compute_cross_entropies,
    compute_probabilities,
)
from barwright.llm.language import fit_language_identifier
from tests.llm.support import create_documents_df, create_df, random_prose
from tests.support import collect_sorted_rows

SYLLABLES_BY_LANGUAGE = {
    "aa": "th er on an re he in ed",
    "bb": "sch ung ei en ß ä ch er",
    "cc": "да ни ко ст ра ов",
}


def create_labelled_df(spark, rows):
    return create_df(spark, rows, "text string, lang string")


def reference_char_ngrams(text: str) -> list[str]:
    padded_text = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded_text[start : start + 4] for start in range(len(padded_text) - 3)]


def test_cross_entropy_matches_recursive_formula(spark):
    training_texts = ["The cat, the hat & the Bat.", "Éé that 12 thé", "a", "a"]
    counts = {
        4: Counter(
            ngram for text in training_texts for ngram in reference_char_ngrams(text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(counts[len(ngram)][ngram] - 0.75, 0)
            + 0.75 * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    models = fit_language_identifier(
        create_labelled_df(
            spark, [(text, "aa") for text in training_texts] + [("zzz", None)]
        )
    ).models
    texts = ["the mat", "THÉ?", "zq", "a"]
    expected = [
        np.mean(
            [-math.log2(probability(ngram)) for ngram in reference_char_ngrams(text)]
        )
        for text in texts
    ]
    assert compute_cross_entropies(models, texts)[0][:, 0] == pytest.approx(expected)


def test_models_sharded_across_broadcasts_match_unsharded_scores(spark):
    rng = random.Random(4)
    training_df = create_labelled_df(
        spark,
        [
            (random_prose(rng, 40, syllables), lang)
            for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
            for _ in range(40)
        ],
    )
    docs_df = create_documents_df(
        spark,
        [
            None,
            "12",
            "𝐙株 zq",
            *(
                random_prose(rng, 30, syllables)
                for syllables in SYLLABLES_BY_LANGUAGE.values()
            ),
        ],
    )
    unsharded = fit_language_identifier(training_df)
    sharded = fit_language_identifier(training_df, shard_grams=1_000)
    assert len(sharded.models.shards) > 1
    assert sharded.greatest_excess == pytest.approx(unsharded.greatest_excess)
    assert collect_sorted_rows(sharded.identify(docs_df)) == [
        pytest.approx(row) for row in collect_sorted_rows(unsharded.identify(docs_df))
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    training_rows = [
        (random_prose(rng, rng.randint(3, 80), syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(700)
    ]
    return fit_language_identifier(
        create_labelled_df(spark, [*training_rows, (None, "dd"), ("123", "dd")]),
        max_grams=1_500,
    )


def test_probabilities_sum_to_one_after_ngram_pruning(identifier):
    assert sum(len(model.shares.hashes) for model in identifier.models) == 1_500
    for ngram in extract_char_ngrams(["ther schq"])[0]:
        continuations = ngram >> 16 << 16 | np.arange(1 << 16, dtype=np.uint64)
        assert compute_probabilities(identifier.models, continuations).sum(
            axis=1
        ) == pytest.approx([1, 1, 1])


def test_accepts_known_languages_and_rejects_unknown_language(spark, identifier):
    rng = random.Random(2)
    expected_langs = [*SYLLABLES_BY_LANGUAGE] * 100
    texts = [
        random_prose(rng, rng.randint(5, 300), SYLLABLES_BY_LANGUAGE[lang])
        for lang in expected_langs
    ]
    texts += [random_prose(rng, 60, "ka mi to ru an er") for _ in range(20)]
    predictions = collect_sorted_rows(
        identifier.identify(create_documents_df(spark, texts)),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert [lang for _, lang, _ in predictions[:300]] == expected_langs
    assert sum(rejected for _, _, rejected in predictions[:300]) <= 20
    assert all(rejected for _, _, rejected in predictions[300:])


def test_scores_full_text_and_marks_text_without_letters_undetermined(
    spark, identifier
):
    rng = random.Random(3)
    mostly_bb_text = random_prose(
        rng, 20_000, SYLLABLES_BY_LANGUAGE["aa"]
    ) + random_prose(rng, 60_000, SYLLABLES_BY_LANGUAGE["bb"])
    docs_df = create_documents_df(
        spark, [None, "", "12 ?́", "𝐙株", mostly_bb_text], (None, None)
    )
    predictions = collect_sorted_rows(
        identifier.identify(docs_df), "doc_id", "lang_pred", "score"
    )
    assert predictions[:4] == [(doc_id, "und", 0) for doc_id in (None, 0, 1, 2)]
    assert (
        predictions[4][1] in SYLLABLES_BY_LANGUAGE and 1 / 3 <= predictions[4][2] <= 1
    )
    assert predictions[5] == (4, "bb", 1)


def test_empty_training_set_predicts_undetermined(spark):
    untrained = fit_language_identifier(create_labelled_df(spark, []))
    assert collect_sorted_rows(
        untrained.identify(create_documents_df(spark, ["text"]))
    ) == [(0, "und", 0, None, True)]
    assert collect_sorted_rows(untrained.identify(create_documents_df(spark, []))) == []


def test_accuracy_on_held_out_documents(spark, sample_data):
    predictions_df = queries.language_predictions(spark, sample_data).filter("held_out")
    predictions_and_labels = collect_sorted_rows(
        predictions_df.join(
            queries.read_table(spark, sample_data, "documents"), "doc_id"
        ),
        "lang_pred",
        "lang",
    )
    assert (
        np.mean([lang_pred == lang for lang_pred, lang in predictions_and_labels])
        >= 0.97
    )
