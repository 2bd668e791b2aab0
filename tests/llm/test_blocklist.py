"""Test learned blocklists, including on held-out documents. The slurs are made up for the tests."""

import random

import pytest

from barwright.llm import queries
from barwright.llm.blocklist import learn_blocklist
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    random_prose,
)
from tests.support import collect_sorted_rows

SLURS = ["blörk", "grumpf", "зюзя"]


def create_labels_df(spark, labels):
    return create_df(spark, labels, "doc_id long, toxic int")


def generate_corpus(num_docs: int) -> list[str]:
    """Generate random documents, appending two slurs to every tenth one."""
    rng = random.Random(1)
    suffixes = [
        " ".join(rng.sample(SLURS, 2)).title() if doc_id % 10 == 0 else ""
        for doc_id in range(num_docs)
    ]
    return [f"{random_prose(rng, 60)} {suffix}" for suffix in suffixes]


def test_duplicated_toxic_text_does_not_blocklist_benign_words(spark):
    texts = generate_corpus(400)
    duplicates = [(1_000 + i, f"{texts[0]} {i % 50}") for i in range(200)]
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(400)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        labels[3],
        (500, 1),
        (501, 0),
    ]
    docs_df = create_documents_df(
        spark,
        texts,
        *duplicates,
        (None, texts[1]),
        (10, texts[10]),
        (500, None),
        (501, "long " * 70_000),
    )
    assert (
        sorted(
            learn_blocklist(docs_df, create_labels_df(spark, labels + edge_case_labels))
        )
        == SLURS
    )


def test_learned_blocklist_drops_unlabelled_toxic_documents_without_false_positives(
    spark, tmp_path
):
    create_documents_df(spark, generate_corpus(900)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.rule_verdicts(spark, str(tmp_path)).filter("NOT kept").isEmpty()
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(600)]
    create_labels_df(spark, labels).write.parquet(f"{tmp_path}/labels.parquet")
    dropped_ids = collect_sorted_rows(
        queries.rule_verdicts(spark, str(tmp_path)).filter("NOT kept"), "doc_id"
    )
    assert dropped_ids == [(doc_id,) for doc_id in range(0, 900, 10)]


@pytest.mark.parametrize(
    "texts, known",
    [
        ([], [(0, 1), (1, 0)]),
        (EDGE_CASE_TEXTS, []),
        (SLURS, [(0, 1)]),
        (EDGE_CASE_TEXTS, [(0, 1), (4, 0)]),
    ],
)
def test_insufficient_training_data_returns_empty_blocklist(spark, texts, known):
    assert (
        learn_blocklist(
            create_documents_df(spark, texts), create_labels_df(spark, known)
        )
        == []
    )
