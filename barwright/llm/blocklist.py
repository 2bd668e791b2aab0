"""Learn the word blocklist for the toxicity quality rule from labelled documents in any language."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import mix64, duplicate_masks
from barwright.llm.chosen_path import ChosenPathForest
from barwright.llm.tasks import (
    Columns,
    broadcast_if_small,
    map_batches,
    map_texts,
    iter_text_chunks,
    select_texts,
)
from barwright.llm.text import TextBatch
from barwright.session import ScratchSpace

# Matches the number of blocklisted words a document must contain to trigger the rule.
_MIN_CANDIDATE_COUNT = 2
_SKETCH_SHINGLES = 32


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch], spelled: bool
) -> Iterator[Columns]:
    for chunk, texts in iter_text_chunks(batches):
        text_batch = TextBatch(texts)
        terms = text_batch.terms()
        _, keep_mask = duplicate_masks(terms.hashes + mix64(terms.owners))
        columns = {
            "doc_id": chunk["doc_id"].take(terms.owners[keep_mask]),
            "key": terms.hashes[keep_mask].view(np.int64),
        }
        if spelled:
            folded = text_batch.folded().tobytes().decode("utf-32-le")
            columns["word"] = [
                folded[start:end]
                for start, end in zip(terms.starts[keep_mask], terms.ends[keep_mask])
            ]
        yield columns


def _get_document_words(docs: DataFrame, spelled: bool = False) -> DataFrame:
    """Return one row per document and distinct word, with its hash as ``key`` and, if ``spelled``, the ``word``."""
    schema = "doc_id long, key long" + (", word string" if spelled else "")
    return map_batches(docs, partial(_extract_distinct_words, spelled=spelled), schema)


def _get_original_doc_ids(docs: DataFrame) -> DataFrame:
    """Return the ids of the documents that remain after dropping exact and near duplicates.

    A document is kept if it has the lowest id for a majority of the shingle hashes in its bottom-k sketch.
    """

    def compute_sketches(texts: list[str]) -> Columns:
        return {
            "least": [
                hashes[:_SKETCH_SHINGLES].view(np.int64)
                for hashes in ChosenPathForest().shingle_sets(texts)
            ]
        }

    doc_struct = F.struct("doc_id", F.size("least").alias("size")).alias("holder")
    shingles = map_texts(docs, compute_sketches, "least array<long>").select(
        doc_struct, F.explode("least").alias("shingle")
    )
    first_seen_counts = (
        shingles.groupBy("shingle")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
    )
    return first_seen_counts.filter("2 * count > holder.size").select("holder.doc_id")


def _toxicity_z_score(
    toxic_words: DataFrame, non_toxic_words: DataFrame, baseline_rate: float
) -> DataFrame:
    """For each word, compute the z-score of the toxic rate of the documents containing it against ``baseline_rate``."""
    words = toxic_words.select("key", F.lit(1).alias("toxic")).union(
        non_toxic_words.select("key", F.lit(0))
    )
    standard_error = F.sqrt(baseline_rate * (1 - baseline_rate) / F.count("*"))
    return words.groupBy("key").agg(
        ((F.avg("toxic") - baseline_rate) / standard_error).alias("evidence")
    )


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    lift: float = 8,
    min_z_score: float = 2,
    max_words: int = 100_000,
) -> list[str]:
    """Learn the words that predict ``toxic`` = 1 in ``labels``, using the full text of every labelled document.

    A word is a candidate if it occurs in toxic documents over ``lift`` times as often as in non-toxic ones, by a margin
    of at least ``min_z_score`` standard errors. Exact and near duplicates of a toxic text count once, since otherwise
    all of its words would qualify. Each toxic document then votes for its two candidates with the highest z-scores,
    and up to ``max_words`` words with the most votes are returned.

    Labels other than 0 and 1 and rows without an id are ignored, and a document with both labels counts as toxic. Null
    texts have no words. The result is empty unless both classes are present.
    """
    if lift <= 0:
        raise ValueError("lift must be positive")
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        labelled_docs = select_texts(docs).join(
            broadcast_if_small(scratch.store(valid_labels)), "doc_id"
        )
        toxic_docs = scratch.store(labelled_docs.filter("toxic = 1"))
        non_toxic_docs = labelled_docs.filter("toxic = 0")
        original_ids = scratch.store(_get_original_doc_ids(toxic_docs))
        n_toxic = original_ids.count()
        n_non_toxic = non_toxic_docs.count()
        if not n_toxic or not n_non_toxic:
            return []
        toxic_words = scratch.store(
            _get_document_words(
                toxic_docs.join(original_ids, "doc_id", "left_semi"), spelled=True
            ).distinct()
        )
        z_scores = _toxicity_z_score(
            toxic_words,
            _get_document_words(non_toxic_docs),
            lift * n_toxic / (lift * n_toxic + n_non_toxic),
        )
        candidates = toxic_words.join(
            scratch.store(z_scores.filter(F.col("evidence") >= min_z_score)), "key"
        )
        rank = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.desc("evidence"), "word")
        )
        votes = (
            candidates.withColumn("place", rank)
            .filter(F.col("place") <= _MIN_CANDIDATE_COUNT)
            .groupBy("word")
            .count()
        )
        return [
            row.word
            for row in votes.orderBy(F.desc("count"), "word").limit(max_words).collect()
        ]
