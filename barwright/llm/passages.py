"""Find passages that are exact or near duplicates of a passage in an earlier document.

1. Compact windows split each text into cells, whose passages share the same MinHash signature for one LSH band.
2. Most cells have a signature that is unique in the corpus. These are dropped in one compact shuffle, which also
   flags the first cell of every remaining signature.
3. The text of every other cell is verified against the first cell with its signature. This takes one comparison per
   copy, no matter how many documents share the passage.
4. The first cell may contain only part of the passage, so shared spans that are still unconfirmed are compared again
   using hashes of whole passages. This guarantees that every exact duplicate is found.
5. The first cell may also contain a different version of the passage, so a cell that is still unconfirmed is verified
   in tiles against every distinct earlier excerpt with its signature, until it is confirmed. A cell is pruned only if
   it could not match even the union of all earlier excerpts, which avoids pairwise comparison of frequent short lines.
   Within a tile, an excerpt that overlaps too little with a cell rules out all others with the same shared shingles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.alignment import ExcerptIndex
from barwright.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find,
    mix64,
    generate_hash_multipliers,
    lengths_to_segment_ids,
    run_start_mask,
)
from barwright.llm.compact_windows import may_share_passage, compute_signature_cells
from barwright.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    broadcast_if_small,
    prefilter_by_ids,
    map_batches,
    map_groups,
    sanitize_text,
    slice_by_size,
    iter_text_chunks,
    select_texts,
)
from barwright.llm.text import TextBatch, Tokens
from barwright.operators.joins import build_lookup_table
from barwright.session import ScratchSpace, store

# Among cells with the same signature: sorts first, is known to follow another document's cell, is one of more than two.
_FLAG_FIELDS = [("is_first", "?"), ("is_later", "?"), ("is_common", "?")]
_CELL_DTYPE = np.dtype(
    [
        ("signature", "i8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        *_FLAG_FIELDS,
    ]
)
_CELL_SCHEMA = "signature long, doc_id long, start int, end int, is_first boolean, is_later boolean, is_common boolean"
_PASSAGE_COLUMNS = [
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "similarity",
]
_PASSAGE_SCHEMA = "doc_id long, start int, end int, source_doc_id long, source_start int, source_end int, similarity double"
_CELL_EXCERPT_SCHEMA = "signature long, doc_id long, start int, text string"
_OPEN_CELL_SCHEMA = f"{_CELL_EXCERPT_SCHEMA}, fresh binary"
_CELL_BUFFER_SIZE = 1 << 19
_VERIFY_BATCH_BYTES = 1 << 19
_TEXT_BYTES_PER_BUCKET = 1 << 22


@dataclass(frozen=True)
class PassageSearch:
    """Parameters and batch-level steps of the duplicate passage search.

    Passages have at least ``words`` words and are compared as sets of shingles. Two passages become a candidate pair
    when all ``hashes_per_band`` MinHash values match in at least one of the ``bands``.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    hashes_per_band: int = 2
    seed: int = 0
    # Approximate number of excerpt characters on each side of a tile. Signatures with more text span several tiles.
    tile_chars: int = 1 << 20

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.words - self.shingle_words + 1

    def shingles(self, texts: TextBatch) -> Tokens:
        return texts.words(lower_ascii=True).shingles(self.shingle_words)

    def band_cells(self, chunk: pa.RecordBatch, texts: TextBatch) -> np.ndarray:
        """Return the cells of all bands, padded for verification. Cells of the first band have odd signatures."""
        shingles, cell_arrays = self.shingles(texts), []
        hash_functions = generate_hash_multipliers(
            self.bands * self.hashes_per_band, self.seed
        ).reshape(self.bands, -1)
        for band, multipliers in enumerate(hash_functions):
            signatures, start_idx, end_idx = compute_signature_cells(
                shingles, multipliers, self.width
            )
            text_idx = shingles.owners[start_idx]
            start_idx = np.maximum(
                start_idx - self.width // 2, shingles.bounds[text_idx]
            )
            end_idx = np.minimum(
                end_idx + self.width // 2, shingles.bounds[text_idx + 1]
            )
            signatures = signatures << 1 | (band == 0)
            cell_arrays.append(
                _build_cells(
                    chunk,
                    texts,
                    text_idx,
                    signatures,
                    shingles.starts[start_idx],
                    shingles.ends[end_idx - 1],
                )
            )
        return np.concatenate(cell_arrays)

    def exact_cells(self, chunk: pa.RecordBatch, texts: TextBatch) -> np.ndarray:
        """Return a cell for each minimum-length passage within a ``shared`` span but not a ``confirmed`` one."""
        starts, ends = _get_span_offsets(texts, chunk["shared"])
        is_unconfirmed = ~_within_spans_mask(
            starts, ends, _get_span_offsets(texts, chunk["confirmed"])
        )
        passages = _extract_span_shingles(
            texts, starts[is_unconfirmed], ends[is_unconfirmed], self.words
        )
        mask = _within_spans_mask(passages.starts, passages.ends, (starts, ends))
        mask &= ~_within_spans_mask(
            passages.starts, passages.ends, _get_span_offsets(texts, chunk["confirmed"])
        )
        columns = passages.owners, passages.hashes, passages.starts, passages.ends
        return _build_cells(chunk, texts, *(column[mask] for column in columns))

    def shingle_cells(self, chunk: pa.RecordBatch, texts: TextBatch) -> np.ndarray:
        """Return a cell for each shingle within a ``shared`` span."""
        shared_spans = _get_span_offsets(texts, chunk["shared"])
        shingles = _extract_span_shingles(texts, *shared_spans, self.shingle_words)
        mask = _within_spans_mask(shingles.starts, shingles.ends, shared_spans)
        columns = shingles.owners, shingles.hashes, shingles.starts, shingles.ends
        return _build_cells(chunk, texts, *(column[mask] for column in columns))

    def open_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the ``shared`` cells where shingles ``seen`` in earlier documents could form an additional passage.

        Each open cell includes its excerpt and a ``fresh`` mask of the shingles that are seen but not ``confirmed``.
        """
        for chunk, strings in iter_text_chunks(batches):
            texts, cells = TextBatch(strings), chunk["shared"].flatten()
            shingles = _extract_span_shingles(
                texts, *_get_span_offsets(texts, chunk["shared"]), self.shingle_words
            )
            text_idx = lengths_to_segment_ids(
                chunk["shared"].value_lengths().to_numpy()
            )
            seen = _listed(shingles, chunk["seen"])
            fresh = seen & ~_within_spans_mask(
                shingles.starts,
                shingles.ends,
                _get_span_offsets(texts, chunk["confirmed"]),
            )
            starts, ends = (cells.field(name).to_numpy() for name in ("start", "end"))
            start_idx = np.searchsorted(
                shingles.starts, starts + texts.bounds[text_idx]
            )
            end_idx = np.searchsorted(
                shingles.ends, ends + texts.bounds[text_idx], "right"
            )
            end_idx = np.minimum(end_idx, shingles.bounds[text_idx + 1])
            open_idx = np.flatnonzero(
                self._may_add_passage(seen, fresh, start_idx, end_idx)
            )
            yield {
                "signature": cells.field("signature").to_numpy()[open_idx],
                "doc_id": chunk["doc_id"].to_numpy()[text_idx[open_idx]],
                "start": starts[open_idx],
                "text": [strings[text_idx[i]][starts[i] : ends[i]] for i in open_idx],
                "fresh": [fresh[start_idx[i] : end_idx[i]].tobytes() for i in open_idx],
            }

    def _may_add_passage(
        self,
        seen: np.ndarray,
        fresh: np.ndarray,
        start_idx: np.ndarray,
        end_idx: np.ndarray,
    ) -> np.ndarray:
        """Evaluate `may_share_passage` for each range of shingles, batching ranges of similar length."""
        fresh_cumsum = lengths_to_offsets(fresh)
        size_classes = np.frexp(end_idx - start_idx)[1]
        is_candidate = fresh_cumsum[end_idx] > fresh_cumsum[start_idx]
        for size_class in distinct(size_classes[is_candidate]):
            cell_idx = np.flatnonzero(is_candidate & (size_classes == size_class))
            positions = start_idx[cell_idx, None] + np.arange(
                (end_idx - start_idx)[cell_idx].max()
            )
            shared = seen.take(positions, mode="clip") & (
                positions < end_idx[cell_idx, None]
            )
            is_candidate[cell_idx] = may_share_passage(
                shared, fresh.take(positions, mode="clip"), self.width, self.similarity
            )
        return is_candidate

    def verify_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the passages that confirm ``fresh`` shingles of open cells. Rows with a null mask are the sources.

        Rows must be sorted by ``tile`` and ``doc_id``. Most tiles are tiny, so they are verified in batches.
        """
        for rows in map(_drop_late_sources, _rebatch_by_tile(batches)):
            texts = TextBatch(rows["text"].to_pylist())
            is_tile_start = run_start_mask(rows["tile"].to_numpy())
            shingles = self.shingles(texts)
            doc_ids = rows["doc_id"].to_numpy()
            is_open = rows["fresh"].is_valid().to_numpy()
            fresh = np.zeros(len(shingles.hashes), bool)
            fresh[is_open[shingles.owners]] = np.frombuffer(
                b"".join(rows["fresh"].drop_null().to_pylist()), bool
            )
            boundaries = np.column_stack(
                [is_tile_start, is_tile_start | run_start_mask(doc_ids)]
            )
            source_ranges = np.maximum.accumulate(
                boundaries * np.arange(len(rows))[:, None]
            )
            index = ExcerptIndex(
                shingles, source_ranges[:, 0], self.width, self.similarity
            )
            matches = index.confirming_passages(
                np.flatnonzero(is_open), fresh, source_ranges[is_open]
            )
            yield _to_document_spans(
                matches, shingles, doc_ids, rows["start"].to_numpy() - texts.bounds[:-1]
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the passages that each excerpt shares with its source excerpt."""
        for batch in batches:
            is_identical = pc.equal(batch["text"], batch["source_text"])
            yield from self._verify_copies(batch.filter(is_identical))
            yield from self._verify_versions(batch.filter(pc.invert(is_identical)))

    def _verify_copies(self, pairs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield one passage, from first word to last, for each pair of identical excerpts with enough words."""
        for chunk, strings in iter_text_chunks([pairs]):
            chunk = chunk.filter(
                [
                    len(text.encode().split(maxsplit=self.words)) >= self.words
                    for text in strings
                ]
            )
            texts = chunk["text"]
            starts = (
                pc.utf8_length(texts).to_numpy()
                - pc.utf8_length(pc.ascii_ltrim_whitespace(texts)).to_numpy()
            )
            ends = pc.utf8_length(pc.ascii_rtrim_whitespace(texts)).to_numpy()
            columns = {"similarity": np.ones(len(chunk))}
            for prefix in ("", "source_"):
                doc_ids = chunk[f"{prefix}doc_id"].to_numpy()
                offsets = chunk[f"{prefix}start"].to_numpy()
                columns |= {
                    f"{prefix}doc_id": doc_ids,
                    f"{prefix}start": starts + offsets,
                    f"{prefix}end": ends + offsets,
                }
            yield columns

    def _verify_versions(self, pairs: pa.RecordBatch) -> Iterator[Columns]:
        for chunk, strings in iter_text_chunks([pairs]):
            texts = TextBatch([*strings, *chunk["source_text"].to_pylist()])
            pair_idx = np.arange(len(chunk))
            shingles = self.shingles(texts)
            doc_ids, starts = (
                np.append(chunk[name], chunk[f"source_{name}"])
                for name in ("doc_id", "start")
            )
            index = ExcerptIndex(
                shingles, np.tile(pair_idx, 2), self.width, self.similarity
            )
            matches = index.similar_passages(pair_idx, pair_idx + len(pair_idx))
            yield _to_document_spans(
                matches, shingles, doc_ids, starts - texts.bounds[:-1]
            )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``tile`` into tables of a few text chunks each, without splitting any tile."""
    buffer = []
    for chunk, _ in iter_text_chunks(batches):
        last_tile_start = np.flatnonzero(run_start_mask(chunk["tile"].to_numpy()))[-1]
        if (
            sum(part.nbytes for part in buffer) >= _VERIFY_BATCH_BYTES
            and buffer[-1]["tile"][-1] != chunk["tile"][-1]
        ):
            yield pa.Table.from_batches([*buffer, chunk[:last_tile_start]])
            buffer, chunk = [], chunk[last_tile_start:]
        buffer.append(chunk)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _drop_late_sources(rows: pa.Table) -> pa.Table:
    """Drop sources that precede no open cell in their tile, as only earlier documents count. Expects complete tiles."""
    is_tile_start = run_start_mask(rows["tile"].to_numpy())
    doc_ids = rows["doc_id"].to_numpy()
    is_open = rows["fresh"].is_valid().to_numpy()
    max_open_ids = np.maximum.reduceat(
        np.where(is_open, doc_ids, doc_ids.min()), np.flatnonzero(is_tile_start)
    )
    return rows.filter(is_open | (doc_ids < max_open_ids[np.cumsum(is_tile_start) - 1]))


def _to_document_spans(
    matches: np.ndarray, shingles: Tokens, doc_ids: np.ndarray, offsets: np.ndarray
) -> Columns:
    """Convert matches to character spans. ``offsets`` map each excerpt's positions to positions in its document."""
    columns = {"similarity": matches["score"].copy()}
    for prefix in ("", "source_"):
        first = matches[f"{prefix}start"]
        last = matches[f"{prefix}end"] - 1
        text_idx = shingles.owners[first]
        columns[f"{prefix}doc_id"] = doc_ids[text_idx]
        columns[f"{prefix}start"] = shingles.starts[first] + offsets[text_idx]
        columns[f"{prefix}end"] = shingles.ends[last] + offsets[text_idx]
    return columns


def _build_cells(
    chunk: pa.RecordBatch,
    texts: TextBatch,
    text_idx: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    cells = np.zeros(len(text_idx), _CELL_DTYPE)
    cells["signature"], cells["doc_id"] = (
        hashes.view(np.int64),
        chunk["doc_id"].to_numpy()[text_idx],
    )
    cells["start"], cells["end"] = (
        starts - texts.bounds[text_idx],
        ends - texts.bounds[text_idx],
    )
    cells["is_first"] = True
    return cells


def _get_span_offsets(texts: TextBatch, spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the start and end offsets of each text's spans in `TextBatch.points`.

    Spans are clipped to the text length, since they may come from a longer text with the same id.
    """
    text_idx = lengths_to_segment_ids(spans.value_lengths().to_numpy())
    endpoints = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    return tuple(
        np.minimum(endpoint, texts.lengths[text_idx]) + texts.bounds[text_idx]
        for endpoint in endpoints
    )


def _within_spans_mask(
    starts: np.ndarray, ends: np.ndarray, spans: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return whether each range is within a span from `_get_span_offsets`. Both must be sorted by start."""
    running_max_end = np.concatenate([[0], np.maximum.accumulate(spans[1])])
    return (
        np.repeat(
            running_max_end,
            np.diff(np.searchsorted(starts, spans[0]), prepend=0, append=len(starts)),
        )
        >= ends
    )


def _extract_span_shingles(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray, width: int
) -> Tokens:
    """Return a superset of the shingles within spans from `_get_span_offsets`, without tokenizing the other text."""
    # Pad by one character on each side, so a word that crosses a span boundary does not appear to be inside the span.
    starts, ends = np.maximum(starts - 1, 0), np.maximum.accumulate(ends) + 1
    is_group_start = (starts > np.roll(ends, 1)) | run_start_mask(
        np.searchsorted(texts.bounds, ends)
    )
    starts, ends = starts[is_group_start], ends[np.roll(is_group_start, -1)]
    excerpts = TextBatch(
        [
            str(texts.points[start:end], "utf-32-le")
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    shingles = excerpts.words(lower_ascii=True).shingles(width)
    offsets = np.repeat(starts - excerpts.bounds[:-1], shingles.counts)
    starts, ends = shingles.starts + offsets, shingles.ends + offsets
    return Tokens(shingles.hashes, starts, ends, np.searchsorted(starts, texts.bounds))


def _listed(shingles: Tokens, hashes: pa.ListArray) -> np.ndarray:
    """Return whether each shingle is in its text's list of ``hashes``."""
    flat_hashes = hashes.flatten().to_numpy().view(np.uint64)
    salts = mix64(np.arange(len(hashes)))
    keys = np.sort(flat_hashes ^ np.repeat(salts, hashes.value_lengths().to_numpy()))
    return find(keys, shingles.hashes ^ np.repeat(salts, shingles.counts))[0]


def _flag_duplicate_cells(cells: np.ndarray) -> np.ndarray:
    """Update the flags of cells that share a signature in place, and return the indices of those cells."""
    order = np.argsort(cells["signature"])
    counts = np.diff(
        np.flatnonzero(run_start_mask(cells["signature"][order])), append=len(cells)
    )
    order, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
    duplicates = cells.take(order)
    group_starts = lengths_to_offsets(counts)[:-1]

    def is_group_min(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(np.minimum.reduceat(values, group_starts), counts)

    is_later = duplicates["is_later"] | ~is_group_min(duplicates["doc_id"])
    is_first = duplicates["is_first"] & ~is_later
    for values in (duplicates["start"], duplicates["end"], order):
        is_first &= is_group_min(np.where(is_first, values, np.iinfo(values.dtype).max))
    is_common = np.repeat(
        (counts > 2) | np.logical_or.reduceat(duplicates["is_common"], group_starts),
        counts,
    )
    cells["is_first"][order], cells["is_later"][order], cells["is_common"][order] = (
        is_first,
        is_later,
        is_common,
    )
    return order


def _partition_cells(cells: np.ndarray, num_buckets: int) -> Columns:
    """Hash-partition cells by signature, returning one serialized row per bucket.

    Only the first cell of a common signature has to go to its bucket. The rest are known duplicates and are spread
    round-robin, so frequent passages cannot cause skew.
    """
    _flag_duplicate_cells(cells)
    is_representative = cells["is_first"] | ~cells["is_common"]
    bucket_ids = (
        np.where(is_representative, cells["signature"] >> 1, np.arange(len(cells)))
        % num_buckets
    )
    # NumPy sorts narrow integer types in linear time.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    # Store bytes of the same significance together for better compression.
    rows = cells.take(order).view(np.uint8).reshape(-1, _CELL_DTYPE.itemsize)
    return {
        "bucket": bucket_ids[order[bucket_starts]],
        "cells": [part.T.tobytes() for part in np.split(rows, bucket_starts)[1:]],
    }


def _find_bucket_duplicates(bucket: pa.Table) -> Columns:
    byte_planes = [
        np.frombuffer(blob, np.uint8).reshape(_CELL_DTYPE.itemsize, -1)
        for blob in bucket["cells"].to_pylist()
    ]
    cells = np.hstack(byte_planes).T.ravel().view(_CELL_DTYPE)
    duplicate_idx = _flag_duplicate_cells(cells)
    is_duplicate = cells["is_common"].copy()
    is_duplicate[duplicate_idx] = True
    cells = cells.compress(is_duplicate)
    return {name: np.ascontiguousarray(cells[name]) for name in _CELL_DTYPE.names}


def _find_duplicate_cells(
    texts: DataFrame,
    extract_cells: Callable[[pa.RecordBatch, TextBatch], np.ndarray],
    num_buckets: int,
) -> DataFrame:
    """Return the cells whose signature occurs more than once in ``texts``.

    If a document shares a signature with an earlier one, at least one of its cells with that signature is flagged
    ``is_later``.
    """

    def partition_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for chunk, strings in iter_text_chunks(batches):
            buffer.append(extract_cells(chunk, TextBatch(strings)))
            if sum(map(len, buffer)) >= _CELL_BUFFER_SIZE:
                yield _partition_cells(np.concatenate(buffer), num_buckets)
                buffer = []
        if buffer:
            yield _partition_cells(np.concatenate(buffer), num_buckets)

    return map_groups(
        map_batches(texts, partition_batches, "bucket long, cells binary"),
        "bucket",
        _find_bucket_duplicates,
        _CELL_SCHEMA,
    )


def _join_source_cells(cells: DataFrame) -> DataFrame:
    """Join each cell to the first cell with its signature, keeping pairs whose source is an earlier document."""
    first_cells = cells.filter("is_first").select("signature", "doc_id", "start", "end")
    sources = first_cells.toDF(
        "signature", "source_doc_id", "source_start", "source_end"
    )
    return (
        cells.filter("NOT is_first")
        .join(sources, "signature")
        .filter("source_doc_id < doc_id")
    )


def _span_bounds_aggregates() -> list[Column]:
    start_cols = ("start", "source_start")
    end_cols = ("end", "source_end")
    return [
        *(F.min(name).alias(name) for name in start_cols),
        *(F.max(name).alias(name) for name in end_cols),
    ]


def _join_excerpts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach the excerpts of both documents to each pair, using a single join for both sides."""
    prefixes = ("", "source_")
    span_cols = ("doc_id", "start", "end")
    pair_key = F.struct("doc_id", "start", "source_doc_id", "source_start").alias(
        "pair"
    )
    spans = F.array(
        *(
            F.struct(*(F.col(prefix + name).alias(name) for name in span_cols))
            for prefix in prefixes
        )
    )
    excerpt = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    excerpts = (
        pairs.select(pair_key, F.inline(spans))
        .join(texts, "doc_id")
        .select("pair", "doc_id", excerpt.alias("text"))
    )
    text_aggs = [
        F.expr(f"max(if(doc_id = pair.{prefix}doc_id, text, NULL))").alias(
            f"{prefix}text"
        )
        for prefix in prefixes
    ]
    return (
        excerpts.groupBy("pair").agg(*text_aggs).select("pair.*", "text", "source_text")
    )


def _get_unconfirmed_spans(cells: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Collect each document's ``shared`` and ``confirmed`` spans.

    Exact duplicates match in every band, so only the first band is needed.
    """
    shared = cells.filter(F.col("signature") % 2 != 0).select(
        "doc_id", "start", "end", F.lit("shared").alias("kind")
    )
    spans = shared.union(confirmed.select("doc_id", "start", "end", F.lit("confirmed")))
    span_aggs = [
        F.sort_array(
            F.collect_list(F.when(F.col("kind") == kind, F.struct("start", "end")))
        ).alias(kind)
        for kind in ("shared", "confirmed")
    ]
    return spans.groupBy("doc_id").agg(*span_aggs)


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Merge exact matches that are consecutive in both documents."""
    window = Window.partitionBy("doc_id", "source_doc_id").orderBy("start")
    continues_run = (F.col("start") < F.lag("end").over(window)) & F.col(
        "source_start"
    ).between(F.lag("source_start").over(window), F.lag("source_end").over(window))
    flagged = matches.withColumn("breaks", ~F.coalesce(continues_run, F.lit(False)))
    runs = flagged.withColumn("run", F.count_if("breaks").over(window)).groupBy(
        "doc_id", "source_doc_id", "run"
    )
    return runs.agg(*_span_bounds_aggregates(), F.lit(1.0).alias("similarity")).select(
        *_PASSAGE_COLUMNS
    )


def _get_unresolved_spans(cells: DataFrame, passages: DataFrame) -> DataFrame:
    """Collect each document's cells with unresolved signatures as ``shared``, along with its ``confirmed`` spans.

    A signature is resolved if it has only two cells, which were already compared, or if all later cells are confirmed.
    """
    cells = cells.filter("is_common")
    confirmed_spans = build_lookup_table(
        passages,
        ["doc_id"],
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("confirmed"),
    )
    is_confirmed = F.exists(
        "confirmed",
        lambda span: (span["start"] <= F.col("start")) & (F.col("end") <= span["end"]),
    )
    last_open = F.max(
        F.when(~F.coalesce(is_confirmed, F.lit(False)), F.col("doc_id"))
    ).alias("last_open")
    aggregates = F.min("doc_id").alias("first"), last_open
    signatures = build_lookup_table(
        cells.join(confirmed_spans, "doc_id", "left"), ["signature"], *aggregates
    )
    unresolved_cells = cells.join(
        signatures.filter("last_open > first"), "signature"
    ).filter("doc_id <= last_open")
    shared = F.sort_array(F.collect_set(F.struct("start", "end", "signature"))).alias(
        "shared"
    )
    doc_spans = (
        unresolved_cells.groupBy("doc_id")
        .agg(shared)
        .join(confirmed_spans, "doc_id", "left")
    )
    return doc_spans.withColumn("confirmed", F.coalesce("confirmed", F.array()))


def _extract_cell_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the text of each ``shared`` cell. Spark's ``substring`` would rescan the document for every cell."""
    for chunk, strings in iter_text_chunks(batches):
        cells, text_idx = chunk["shared"].flatten(), lengths_to_segment_ids(
            chunk["shared"].value_lengths().to_numpy()
        )
        signatures, starts, ends = (
            cells.field(name).to_numpy() for name in ("signature", "start", "end")
        )
        for part in slice_by_size(ends - starts, CHUNK_BYTES):
            spans = zip(
                text_idx[part].tolist(), starts[part].tolist(), ends[part].tolist()
            )
            yield {
                "signature": signatures[part],
                "doc_id": chunk["doc_id"].to_numpy()[text_idx[part]],
                "start": starts[part],
                "text": [strings[i][start:end] for i, start, end in spans],
            }


def _deduplicate_excerpts(
    unresolved_docs: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return the first occurrence of each distinct excerpt for each of the given signatures."""
    cells = map_batches(
        unresolved_docs.select("doc_id", "text", "shared"),
        _extract_cell_excerpts,
        _CELL_EXCERPT_SCHEMA,
    )
    grouped = cells.join(signatures, "signature", "left_semi").groupBy(
        "signature", "text"
    )
    return grouped.agg(F.min(F.struct("doc_id", "start")).alias("first")).select(
        "signature", "first.*", "text"
    )


def _tiles(open_cells: DataFrame, sources: DataFrame, tile_chars: int) -> DataFrame:
    """Assign excerpts to tiles, so each open cell shares exactly one ``tile`` with each source of its signature."""
    excerpts = open_cells.unionByName(sources, allowMissingColumns=True)
    is_open = F.col("fresh").isNotNull()
    axes = {"row": is_open, "column": ~is_open}
    tile_counts = [
        F.ceil(F.sum(F.when(on_axis, F.length("text"))) / tile_chars).alias(axis)
        for axis, on_axis in axes.items()
    ]
    # Each of these signatures has more than one tile of text, so there are few enough to broadcast.
    skewed_signatures = (
        excerpts.groupBy("signature").agg(*tile_counts).filter(F.greatest(*axes) > 1)
    )
    tiled = excerpts.join(F.broadcast(skewed_signatures), "signature", "left").fillna(
        1, list(axes)
    )
    for axis, on_axis in axes.items():
        salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), axis))
        all_salts = F.sequence(F.lit(0), F.col(axis) - 1)
        tiled = tiled.withColumn(
            axis, F.explode(F.when(on_axis, salt).otherwise(all_salts))
        )
    return tiled.select(
        F.xxhash64("signature", *axes).alias("tile"), "doc_id", "start", "text", "fresh"
    )


def _match_unresolved_cells(
    unresolved_docs: DataFrame,
    search: PassageSearch,
    num_buckets: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the passages that cells from `_get_unresolved_spans` share with any earlier cell of the same signature."""
    shingles = _find_duplicate_cells(
        unresolved_docs, search.shingle_cells, num_buckets
    ).filter("is_later")
    seen = shingles.groupBy("doc_id").agg(F.collect_list("signature").alias("seen"))
    open_cells = scratch.store(
        map_batches(
            unresolved_docs.join(seen, "doc_id"), search.open_cells, _OPEN_CELL_SCHEMA
        )
    )
    sources = scratch.store(
        _deduplicate_excerpts(
            unresolved_docs, broadcast_if_small(open_cells.select("signature"))
        )
    )
    tiles = _tiles(open_cells, sources, search.tile_chars)
    tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "doc_id", "start", "text"
    )
    fragments = scratch.store(map_batches(tiles, search.verify_tiles, _PASSAGE_SCHEMA))
    # A passage longer than a cell is found in fragments. Verifying their bounding span recovers the full passage.
    pairs = fragments.groupBy("doc_id", "source_doc_id").agg(*_span_bounds_aggregates())
    doc_ids = fragments.select(
        F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")
    )
    texts = prefilter_by_ids(unresolved_docs.select("doc_id", "text"), doc_ids)
    return fragments.union(
        map_batches(_join_excerpts(pairs, texts), search.verify, _PASSAGE_SCHEMA)
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage. Among identical spans, keep the one with the earliest source."""
    source_cols = "source_doc_id", "source_start", "source_end"
    window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), *source_cols)
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reach", max_previous_end)
        .filter("reach IS NULL OR end > reach")
        .drop("reach")
    )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row for each passage that duplicates a passage in a document with a lower id.

    The passage spans ``start`` to ``end`` in ``doc_id``, and ``similarity`` is its Jaccard similarity to the span from
    ``source_start`` to ``source_end`` in ``source_doc_id``. Words are split on ASCII whitespace, and A to Z are
    lowercased. A document's passages may overlap. Outside them, no run of ``search.words`` words occurs in two documents.

    Duplicates within a document or between rows with the same id are ignored. Null or short texts and rows with a
    null id produce no passages.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    with ScratchSpace(spark) as scratch:
        cells = scratch.store(
            _find_duplicate_cells(texts, search.band_cells, num_buckets)
        )
        pairs = scratch.store(
            _join_source_cells(cells)
            .groupBy("doc_id", "source_doc_id")
            .agg(*_span_bounds_aggregates())
        )
        candidate_ids = scratch.store(
            pairs.select(
                F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")
            ).distinct()
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        )
        confirmed = scratch.store(
            map_batches(
                _join_excerpts(pairs, candidate_texts), search.verify, _PASSAGE_SCHEMA
            )
        )

        unconfirmed_docs = _get_unconfirmed_spans(cells, confirmed).join(
            candidate_texts, "doc_id"
        )
        exact_cells = scratch.store(
            _find_duplicate_cells(unconfirmed_docs, search.exact_cells, num_buckets)
        )
        passages = scratch.store(
            confirmed.union(_merge_adjacent_matches(_join_source_cells(exact_cells)))
        )

        unresolved_docs = scratch.store(
            _get_unresolved_spans(cells, passages).join(candidate_texts, "doc_id")
        )
        scratch.release(cells, exact_cells)
        return store(
            _drop_nested_passages(
                passages.union(
                    _match_unresolved_cells(
                        unresolved_docs, search, num_buckets, scratch
                    )
                )
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from each document's ``text``, preserving all other columns."""
    spans_by_doc = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts")
    )
    text = sanitize_text("doc.text")

    def remove_span(acc: Column, span: Column) -> Column:
        text_before = F.substring(
            text, acc["done"] + 1, F.greatest(span["start"] - acc["done"], F.lit(0))
        )
        position = F.greatest(acc["done"], span["end"])
        return F.struct(
            F.concat(acc["kept"], text_before).alias("kept"), position.alias("done")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["kept"], F.substr(text, acc["done"] + 1))

    cleaned_text = F.aggregate(
        "cuts",
        F.struct(F.lit("").alias("kept"), F.lit(0).alias("done")),
        remove_span,
        append_remainder,
    )
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(
        spans_by_doc, "doc_id", "left"
    )
    return joined.select(
        F.col("doc")
        .withField("text", F.coalesce(cleaned_text, "doc.text"))
        .alias("doc")
    ).select("doc.*")
