"""Predefined queries over a corpus directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import decontamination, near_duplicates, passages, rules
from barwright.llm.blocklist import learn_blocklist
from barwright.llm.chosen_path import ChosenPathForest
from barwright.llm.discriminant import fit_quality_model
from barwright.llm.language import fit_language_identifier
from barwright.llm.measures import measure
from barwright.llm.packing import plan_sequences
from barwright.llm.pii import fit_span_classifier
from barwright.llm.pii_labelers import BASE_KINDS
from barwright.llm.tokenizer import Tokenizer
from barwright.session import store
from barwright.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_holdout() -> Column:
    """Flag the holdout set: the third of the documents excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), items)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and results under the minimal and standard policies.

    If the corpus has a ``labels`` table, its training split is used to extend the blocklist.
    """
    docs = read_table(spark, data_dir, "documents")
    blocklist = list(rules.INSULTS)
    if files.exists(spark, f"{data_dir}/labels.parquet"):
        blocklist += learn_blocklist(
            docs, read_table(spark, data_dir, "labels").filter(~_is_holdout())
        )
    results = rules.apply_policy(rules.build_rule_results(docs, blocklist=blocklist))
    base_failed = rules.fails_any(rules.MINIMAL_POLICY.fatal).alias("base_failed")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 85% of their three-word shingles."""
    forest = ChosenPathForest(shingle_words=3, similarity_percent=85)
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), forest
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model fitted on the training split."""
    metrics = store(measure(read_table(spark, data_dir, "documents")))
    model = fit_quality_model(
        metrics, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score_measured(metrics).select(
        "doc_id", _is_holdout(), "score", predicted
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a SHA-256 digest of the `BASE_KINDS` spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in BASE_KINDS
    ]
    digest = F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias(
        "base_sha256"
    )
    return (
        fit_span_classifier(docs)
        .find(docs)
        .select(
            "doc_id", *counts, digest, serialize_spans(F.col("spans")).alias("spans")
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in packed sequences of 512 to 8,192 tokens."""
    return plan_sequences(read_table(spark, data_dir, "documents"), Tokenizer.load())


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_identifier(docs.filter(~_is_holdout())).identify(docs)
    return predictions.select("doc_id", _is_holdout(), *predictions.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every passage of 50 or more words that is an exact or near duplicate of one in an earlier document."""
    return passages.find_repeated_passages(read_table(spark, data_dir, "documents"))
