"""Tests for the corpus pipeline stages. The low-quality texts, benchmark item and email address are synthetic."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from barwright.session import store
from tests.llm.support import create_documents_df, create_df, random_prose
from tests.support import in_order, collect_sorted_rows


def write_corpus(spark, data_dir, docs, labels, benchmark_items) -> str:
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_its_target_content(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = random_prose(rng, 30)
    clean_texts = [random_prose(rng, rng.randint(100, 300)) for _ in range(40)]
    low_quality_texts = [random_prose(rng, 150).replace(" ", "### ") for _ in range(20)]
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} Then more.",
        f"{random_prose(rng, 99)} {benchmark_item}",
        f"{random_prose(rng, 99)} jo@example.com",
        None,
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 60, 2)] + [(64, 1)]
    docs = create_documents_df(
        spark,
        clean_texts + low_quality_texts + injected_texts,
        (5, clean_texts[5]),
        (None, clean_texts[6]),
    )
    data_dir = write_corpus(spark, tmp_path, docs, labels, [benchmark_item, None])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_by_stage[0] == [None, *sorted([*range(40), 5, *range(60, 65)])]
    assert ids_by_stage[1] == [*range(40), 62, 63, 64]
    assert ids_by_stage[2] == ids_by_stage[3] == [*range(40), 63, 64]
    redacted_text = injected_texts[3].replace("jo@example.com", "[EMAIL]")
    assert collect_sorted_rows(docs.filter("doc_id >= 63"), "text", "n_chars") == [
        (None, None),
        (redacted_text, len(redacted_text)),
    ]
    assert collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_filters_keep_clean_rows_with_null_or_duplicate_ids_without_shuffling(
    spark, tmp_path
):
    rng = random.Random(2)
    benchmark_item = random_prose(rng, 30)
    clean_texts = [random_prose(rng, rng.randint(100, 300)) for _ in range(33)]
    low_quality_texts = [random_prose(rng, 150).replace(" ", "### ") for _ in range(10)]
    edge_case_rows = [
        (None, clean_texts[30]),
        (50, clean_texts[31]),
        (51, clean_texts[32]),
    ]
    docs = create_documents_df(
        spark,
        clean_texts[:30] + low_quality_texts,
        *edge_case_rows,
        (None, low_quality_texts[0]),
        (50, low_quality_texts[1]),
        (51, f"{clean_texts[0]} {benchmark_item}"),
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id < 30)) for doc_id in range(40)],
        [benchmark_item],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage in (
        corpus_pipeline.filter_by_quality,
        corpus_pipeline.drop_contaminated_documents,
    ):
        docs = stage(spark, docs, data_dir)
    assert collect_sorted_rows(docs, "doc_id", "text") == in_order(
        [*enumerate(clean_texts[:30]), *edge_case_rows]
    )
    assert "Exchange" not in docs._jdf.queryExecution().executedPlan().toString()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(
                spark,
                write_corpus(spark, tmp_path, create_documents_df(spark, []), [], []),
            )
        )
        == []
    )
