"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory, which holds the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. Null text
is treated as empty but stays null, and empty input produces empty output. Each row is evaluated on its own text, even
if its ``doc_id`` is missing or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.decontamination import drop_leaks, split_items
from barwright.llm.discriminant import fit_quality_model
from barwright.llm.measures import measure
from barwright.llm.near_duplicates import drop_near_duplicates
from barwright.llm.packing import plan_sequences
from barwright.llm.pii import fit_span_classifier
from barwright.llm.queries import read_table
from barwright.llm.tasks import prefilter_by_ids
from barwright.llm.tokenizer import Tokenizer
from barwright.session import ScratchSpace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` rates as more likely low quality than high quality."""
    labels_df = read_table(spark, sf_dir, "labels")
    with ScratchSpace(spark) as scratch:
        # Materialize the features first: extracting them and fitting in the same task would start two Python workers
        # per core, which then stay alive.
        features_df = scratch.store(measure(prefilter_by_ids(docs, labels_df)))
        return fit_quality_model(features_df, labels_df).drop_poor(docs)


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest-ID row of each group."""
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_leaks(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column is present."""
    redacted_df = fit_span_classifier(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return plan_sequences(docs, Tokenizer.load())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("personal_data", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the `STAGES` on ``documents``. Each stage's output is written to Parquet and read back for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.release(previous_docs)
    return docs
