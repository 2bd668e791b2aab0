"""Detect benchmark contamination in training documents.

Benchmark items are loaded into a BM25 index that is broadcast to the executors. Every document passage queries it,
and candidates that reach the score threshold are verified by the n-gram overlap of their question and answer with the
passages. A long verbatim n-gram is a leak however little of the item it covers, so those are also looked up by hash.
The documents are scanned without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    lengths_to_offsets,
    span_coverage_mask,
    distinct,
    find,
    hash_spans,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from barwright.llm.bm25 import MAX_SCORE, Bm25Index
from barwright.llm.tasks import (
    Columns,
    map_batches,
    sanitize_text,
    iter_text_chunks,
    apply_text_udf,
    select_texts,
)
from barwright.llm.text import TextBatch, Tokens
from barwright.session import ScratchSpace

INDEX_CHARS = 4_000_000

_LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, leaked string"
_LEAK_TYPES = np.array(["nothing", "question", "answer", "question_and_answer"])


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for leak detection. Words are case-insensitive sequences of letters and digits."""

    # Passages are twice this long and overlap by half. Longer items are indexed in chunks, so each fits in a passage.
    piece_words: int = 64
    # Minimum BM25 score to retrieve an item or chunk, as a fraction of its score against itself.
    score: float = 0.5
    # A question or answer has leaked if this fraction of its words is covered by matching n-grams of length `run_words`.
    overlap: float = 0.6
    run_words: int = 3
    # Minimum matched words when only the question or only the answer matches, since fewer could be coincidence.
    lone_words: int = 8
    # An exact match of this many consecutive words is always a leak, attributed to the part containing most of them.
    verbatim_words: int = 13


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text`` into ``question`` and ``answer`` columns.

    The question ends at the last question mark. An item without one is treated as a completion task, and its answer
    starts at the first word in the last quarter of the text.
    """
    text = sanitize_text()
    question_end = F.length(text) - F.length(F.substring_index(text, "?", -1))
    three_quarters = F.ceil(F.length(text) * 0.75).cast("int")
    word_end = three_quarters + F.length(
        F.regexp_extract(F.substr(text, three_quarters + 1), r"^\S*", 0)
    )
    split_pos = F.when(question_end > 0, question_end).otherwise(word_end)
    return benchmark.select(
        "item_id",
        F.left(text, split_pos).alias("question"),
        F.substr(text, split_pos + 1).alias("answer"),
    )


class _BenchmarkIndex:
    """Retrieves and verifies benchmark items. Part ``2 * n`` is item ``n``'s question and ``2 * n + 1`` its answer."""

    def __init__(
        self, item_ids: list[int | None], parts: Tokens, criteria: LeakCriteria
    ) -> None:
        self.item_ids = pa.array(item_ids, pa.int64())
        self.test = criteria
        self.part_words = parts.counts

        # Also index questions and answers separately, since either one alone may miss the full item's threshold.
        full_items = replace(parts, bounds=parts.bounds[::2])
        standalone_parts = np.flatnonzero(
            (parts.counts >= criteria.lone_words)
            & (parts.counts < np.repeat(full_items.counts, 2))
        )
        item_idx = np.concatenate([np.arange(len(item_ids)), standalone_parts // 2])
        starts = np.concatenate(
            [full_items.bounds[:-1], parts.bounds[standalone_parts]]
        )
        lengths = np.concatenate([full_items.counts, parts.counts[standalone_parts]])
        n_chunks = -(-lengths // criteria.piece_words)
        span_idx = lengths_to_segment_ids(n_chunks)
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        begin, end = (
            lengths[span_idx] * boundary // n_chunks[span_idx]
            for boundary in (chunk_idx, chunk_idx + 1)
        )
        self.item_of_entry = item_idx[span_idx]
        self.index = Bm25Index(
            parts.hashes[concat_ranges(starts[span_idx] + begin, end - begin)],
            end - begin,
            criteria.score,
        )

        self.run_words = np.clip(parts.counts, 1, criteria.run_words)
        self.run_counts = parts.counts - self.run_words + 1
        self.run_bounds = lengths_to_offsets(self.run_counts)
        ngram_starts = concat_ranges(parts.bounds[:-1], self.run_counts)
        self.runs = hash_spans(
            parts.hashes,
            ngram_starts,
            ngram_starts + np.repeat(self.run_words, self.run_counts),
        )

        verbatim_ngrams = full_items.shingles(criteria.verbatim_words)
        part_idx = parts.owners[
            concat_ranges(full_items.bounds[:-1], verbatim_ngrams.counts)
            + criteria.verbatim_words // 2
        ]
        self.verbatim, ngram_idx = np.unique(
            verbatim_ngrams.hashes, return_inverse=True
        )
        ngram_idx, self.verbatim_parts = np.divmod(
            distinct(ngram_idx * len(self.part_words) + part_idx), len(self.part_words)
        )
        self.verbatim_bounds = lengths_to_offsets(np.bincount(ngram_idx))

    def leaks(self, doc_ids: pa.Array, words: Tokens) -> Columns:
        verbatim_docs, verbatim_parts, context_mask = self._quotations(words)
        doc_idx, item_idx, scores, passage_mask = self._retrieve(
            words, verbatim_docs, verbatim_parts // 2
        )
        candidate_positions = np.flatnonzero(passage_mask | context_mask)
        part_idx = (2 * item_idx[:, None] + [0, 1]).ravel()
        match_counts = self._words_found(
            words, candidate_positions, np.repeat(doc_idx, 2), part_idx
        ).reshape(-1, 2)
        part_lengths = self.part_words[part_idx].reshape(-1, 2)
        overlap = match_counts / np.maximum(part_lengths, 1)
        lookup_keys = np.repeat(doc_idx, 2) * len(self.part_words) + part_idx
        is_verbatim = find(
            verbatim_docs * len(self.part_words) + verbatim_parts, lookup_keys
        )[0].reshape(-1, 2)
        is_leaked = (overlap >= self.test.overlap) | is_verbatim
        is_confirmed = (is_leaked | (part_lengths == 0)).all(axis=1) | (
            (match_counts * is_leaked).sum(axis=1) >= self.test.lone_words
        )
        is_confirmed |= is_verbatim.any(axis=1)
        return {
            "doc_id": doc_ids.take(doc_idx[is_confirmed]),
            "item_id": self.item_ids.take(item_idx[is_confirmed]),
            "score": np.minimum(scores[is_confirmed] / MAX_SCORE, 1),
            "question_overlap": overlap[is_confirmed, 0],
            "answer_overlap": overlap[is_confirmed, 1],
            "leaked": _LEAK_TYPES[is_leaked[is_confirmed] @ [1, 2]],
        }

    def _quotations(self, words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted (document, part) pairs that share a verbatim n-gram, and a mask of the surrounding words."""
        ngrams = words.shingles(self.test.verbatim_words)
        is_match, ngram_idx = find(self.verbatim, ngrams.hashes)
        doc_idx = ngrams.owners[is_match]
        match_starts = concat_ranges(words.bounds[:-1], ngrams.counts)[is_match]
        starts = np.maximum(match_starts - self.test.piece_words, words.bounds[doc_idx])
        ends = np.minimum(
            match_starts + self.test.verbatim_words + self.test.piece_words,
            words.bounds[doc_idx + 1],
        )

        doc_idx, ngram_idx = np.divmod(
            distinct(doc_idx * len(self.verbatim) + ngram_idx), len(self.verbatim)
        )
        counts = self.verbatim_bounds[ngram_idx + 1] - self.verbatim_bounds[ngram_idx]
        part_idx = self.verbatim_parts[
            concat_ranges(self.verbatim_bounds[ngram_idx], counts)
        ]
        pair_keys = distinct(
            np.repeat(doc_idx, counts) * len(self.part_words) + part_idx
        )
        return *np.divmod(pair_keys, len(self.part_words)), span_coverage_mask(
            starts, ends, len(words.hashes)
        )

    def _retrieve(
        self, words: Tokens, verbatim_docs: np.ndarray, verbatim_items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate (document, item) pairs, their best BM25 scores and a mask of the matching passages.

        The pairs given by ``verbatim_docs`` and ``verbatim_items`` are included with the maximum score.
        """
        stride = self.test.piece_words
        n_passages = np.maximum((words.counts - 1) // stride, 1)
        passage_offsets = lengths_to_offsets(n_passages)
        in_vocabulary, term_ids = find(self.index.vocabulary, words.hashes)
        term_docs = words.owners[in_vocabulary]
        stride_idx = (np.flatnonzero(in_vocabulary) - words.bounds[term_docs]) // stride
        query_ids = [
            passage_offsets[term_docs]
            + np.clip(stride_idx - lag, 0, n_passages[term_docs] - 1)
            for lag in (0, 1)
        ]
        passage_idx, entry_idx, scores = self.index.search(
            np.concatenate(query_ids), np.tile(term_ids, 2)
        ).T

        doc_idx = lengths_to_segment_ids(n_passages)[passage_idx]
        starts = (
            words.bounds[doc_idx] + (passage_idx - passage_offsets[doc_idx]) * stride
        )
        passage_mask = span_coverage_mask(
            starts,
            np.minimum(starts + 2 * stride, words.bounds[doc_idx + 1]),
            len(words.hashes),
        )
        doc_idx = np.append(doc_idx, verbatim_docs)
        item_idx = np.append(self.item_of_entry[entry_idx], verbatim_items)
        pair_keys, pair_idx = np.unique(
            doc_idx * len(self.item_ids) + item_idx, return_inverse=True
        )
        best_scores = np.zeros(len(pair_keys), np.int64)
        np.maximum.at(
            best_scores,
            pair_idx,
            np.append(scores, np.full(len(verbatim_items), MAX_SCORE)),
        )
        return *np.divmod(pair_keys, len(self.item_ids)), best_scores, passage_mask

    def _words_found(
        self,
        words: Tokens,
        positions: np.ndarray,
        doc_idx: np.ndarray,
        part_idx: np.ndarray,
    ) -> np.ndarray:
        """For each (document, part) pair, count the part's words covered by document n-grams starting at ``positions``."""
        doc_ngram_keys = []
        for width in range(1, self.test.run_words + 1):
            ngram_starts = positions[
                positions + width <= words.bounds[words.owners[positions] + 1]
            ]
            doc_ngram_keys.append(
                hash_spans(words.hashes, ngram_starts, ngram_starts + width)
                + mix64(words.owners[ngram_starts])
            )
        ngram_counts = self.run_counts[part_idx]
        part_lengths = self.part_words[part_idx]
        pair_idx = lengths_to_segment_ids(ngram_counts)
        lookup_keys = (
            self.runs[concat_ranges(self.run_bounds[part_idx], ngram_counts)]
            + mix64(doc_idx)[pair_idx]
        )
        is_match, _ = find(distinct(np.concatenate(doc_ngram_keys)), lookup_keys)
        starts = concat_ranges(lengths_to_offsets(part_lengths)[:-1], ngram_counts)[
            is_match
        ]
        is_covered = span_coverage_mask(
            starts,
            starts + self.run_words[part_idx][pair_idx[is_match]],
            part_lengths.sum(),
        )
        return np.bincount(
            lengths_to_segment_ids(part_lengths)[is_covered], minlength=len(part_idx)
        )


def _build_broadcast_indexes(
    items: DataFrame, criteria: LeakCriteria, index_chars: int
) -> Iterator[Broadcast]:
    """Hash-partition the items into shards of about ``index_chars`` characters and broadcast an index for each."""
    items = items.select(
        F.col("item_id").cast("long"),
        sanitize_text("question"),
        sanitize_text("answer"),
    ).distinct()
    total_chars = (
        items.agg(F.sum(F.length("question") + F.length("answer") + 1)).first()[0] or 0
    )
    n_shards = -(-total_chars // index_chars)
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), n_shards) == shard
        ).collect()
        parts = TextBatch(
            [part for item in shard_items for part in (item.question, item.answer)]
        ).terms()
        if len(parts.hashes):
            yield items.sparkSession.sparkContext.broadcast(
                _BenchmarkIndex([item.item_id for item in shard_items], parts, criteria)
            )


def _leak_free_mask(texts: list[str], index: Broadcast) -> np.ndarray:
    row_ids = np.arange(len(texts))
    return ~np.isin(
        row_ids,
        index.value.leaks(pa.array(row_ids), TextBatch(texts).terms())["doc_id"],
    )


def _scan(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[Columns]:
    for chunk, texts in iter_text_chunks(batches):
        yield index.value.leaks(chunk["doc_id"], TextBatch(texts).terms())


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Return one row per document and leaked benchmark item. ``items`` has ``item_id``, ``question`` and ``answer``.

    Each row has the best passage ``score``, the fractions ``question_overlap`` and ``answer_overlap``, and the leak
    type in ``leaked``: ``question``, ``answer`` or ``question_and_answer``. Clean documents produce no rows. An exact
    match of ``criteria.verbatim_words`` consecutive words always produces a row, with a score of 1.

    Each index covers about ``index_chars`` characters of items, which limits how much is collected and broadcast at
    once. A larger benchmark is sharded, with one pass over the documents per shard. Null texts are treated as empty,
    and items without words match nothing. Duplicate items count once, while duplicate documents are each reported.
    """
    indexes = _build_broadcast_indexes(items, criteria, index_chars)
    shard_leaks = [
        map_batches(select_texts(docs), partial(_scan, index=index), _LEAK_SCHEMA)
        for index in indexes
    ]
    return (
        reduce(DataFrame.union, shard_leaks)
        if shard_leaks
        else docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)
    )


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Drop the rows that `find_leaks` would report, preserving all columns. Each row is evaluated on its text only.

    With several indexes, the remaining rows are materialised between passes, so that no task loads more than one index.
    """
    scratch = ScratchSpace(docs.sparkSession)
    materialised = []
    for i, index in enumerate(_build_broadcast_indexes(items, criteria, index_chars)):
        if i:
            docs = scratch.store(docs)
            scratch.release(*materialised)
            materialised = [docs]
        docs = docs.filter(
            apply_text_udf(
                docs.sparkSession, partial(_leak_free_mask, index=index), "boolean"
            )
        )
    return docs
