"""A BM25 inverted index that uses block-max WAND to return every entry that reaches a score threshold.

Blocks are aligned ranges of entries (Dimopoulos, Nepomnyachiy and Suel, 2013). The block maxima of a query's terms
first prune whole blocks, and WAND then traverses the postings of the remaining ones. Queries are processed in
batches, so that each step is a single vectorised operation.
"""

from collections.abc import Iterator

import numpy as np

from barwright.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

# Scores are integers, so that upper bounds and sums compare exactly. An entry's self-score is approximately this value.
MAX_SCORE = 1 << 20

_BLOCK_SIZE = 8
_GRID_CELLS = 1 << 15


class _BlockMaxIndex:
    """The maximum impact and the postings offset for each (term, block) pair that has postings."""

    def __init__(self, postings: np.ndarray, impacts: np.ndarray) -> None:
        starts = np.flatnonzero(run_start_mask(postings // _BLOCK_SIZE))
        self.keys = postings[starts] // _BLOCK_SIZE
        self.maxima = np.maximum.reduceat(impacts, starts)
        self.bounds = np.append(starts, len(postings))


def _segmented_cumsum(values: np.ndarray, is_segment_start: np.ndarray) -> np.ndarray:
    """Compute a cumulative sum that resets at each segment start. Values must be non-negative."""
    sums = np.cumsum(values)
    return sums - np.maximum.accumulate(np.where(is_segment_start, sums - values, 0))


class Bm25Index:
    """A BM25 index built from the entries' concatenated ``term_hashes`` and their ``lengths``.

    Each BM25 score is normalised by the entry's score against itself, so that a single ``threshold`` works for both
    short and long entries.
    """

    def __init__(
        self,
        term_hashes: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
        k1: float = 1.2,
        b: float = 0.75,
    ):
        self.threshold = round(threshold * MAX_SCORE)
        self.blocks = -(-len(lengths) // _BLOCK_SIZE)
        self.slots = self.blocks * _BLOCK_SIZE
        # Sort by length: entries of similar length have similar impacts, which keeps the block maxima tight.
        self.entry_in_slot = np.argsort(lengths, kind="stable")
        self.vocabulary, term_ids = np.unique(term_hashes, return_inverse=True)
        occurrences = (
            term_ids * self.slots
            + np.argsort(self.entry_in_slot)[lengths_to_segment_ids(lengths)]
        )
        self.postings, term_freq = np.unique(occurrences, return_counts=True)

        term, slot = np.divmod(self.postings, self.slots)
        doc_freq = np.bincount(term)[term]
        idf = np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
        saturation = k1 * (
            1 - b + b * lengths[self.entry_in_slot[slot]] / lengths.mean()
        )
        weights = idf * term_freq * (k1 + 1) / (term_freq + saturation)
        self.impacts = np.ceil(
            MAX_SCORE * weights / np.bincount(slot, weights)[slot]
        ).astype(np.int64)
        self.all_terms = _BlockMaxIndex(self.postings, self.impacts)

        # Block pruning adds a fixed allowance for an entry's most common terms, so it can skip their long posting lists.
        self.allowance = self.threshold // 4
        order = np.lexsort((-doc_freq, slot))
        essential_idx = np.sort(
            order[
                _segmented_cumsum(self.impacts[order], run_start_mask(slot[order]))
                > self.allowance
            ]
        )
        self.telling_terms = _BlockMaxIndex(
            self.postings[essential_idx], self.impacts[essential_idx]
        )
        first_keys = np.arange(len(self.vocabulary) + 1) * self.blocks
        self.telling_bounds = np.searchsorted(self.telling_terms.keys, first_keys)

    def search(self, query_ids: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return a (query, entry, score) row for every match that reaches the threshold.

        Query ``query_ids[n]`` contains the term at index ``term_ids[n]`` of `vocabulary`. Duplicate terms count once.
        """
        query_ids, term_ids = np.divmod(
            distinct(query_ids * len(self.vocabulary) + term_ids), len(self.vocabulary)
        )
        batch_size = max(1, _GRID_CELLS // self.blocks)
        hits = [np.empty((0, 3), np.int64)]
        for batch_start in range(0, query_ids.max(initial=-1) + 1, batch_size):
            batch = slice(
                *np.searchsorted(query_ids, [batch_start, batch_start + batch_size])
            )
            counts = np.bincount(query_ids[batch] - batch_start)
            query, block = self._live_blocks(
                query_ids[batch] - batch_start, term_ids[batch]
            )
            pair_terms = term_ids[batch][
                concat_ranges(lengths_to_offsets(counts)[query], counts[query])
            ]
            pair_ids = lengths_to_segment_ids(counts[query])
            has_postings, list_ids = find(
                self.all_terms.keys, pair_terms * self.blocks + block[pair_ids]
            )
            for pair, slot, score in self._wand(pair_ids[has_postings], list_ids):
                hits.append(
                    np.column_stack(
                        [batch_start + query[pair], self.entry_in_slot[slot], score]
                    )
                )
        return np.concatenate(hits)

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) pairs whose score upper bound reaches the threshold."""
        starts = self.telling_bounds[term_ids]
        counts = self.telling_bounds[term_ids + 1] - starts
        list_ids = concat_ranges(starts, counts)
        cells = (
            np.repeat((query_ids - term_ids) * self.blocks, counts)
            + self.telling_terms.keys[list_ids]
        )
        upper_bounds = np.bincount(cells, self.telling_terms.maxima[list_ids])
        return np.divmod(
            np.flatnonzero(upper_bounds + self.allowance >= self.threshold), self.blocks
        )

    def _wand(
        self, pair_ids: np.ndarray, list_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND for each (query, block) pair, advancing one cursor per posting list and scoring only the pivots."""
        cursors = self.all_terms.bounds[list_ids]
        while len(pair_ids):
            slots = self.postings[cursors] % self.slots
            order = np.argsort(pair_ids * self.slots + slots)
            pair_ids = pair_ids[order]
            list_ids = list_ids[order]
            cursors = cursors[order]
            slots = slots[order]
            is_group_start = run_start_mask(pair_ids)
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1

            # The pivot is the first entry at which the cursors' cumulative block maxima reach the threshold.
            reaches_threshold = (
                _segmented_cumsum(self.all_terms.maxima[list_ids], is_group_start)
                >= self.threshold
            )
            pivots = np.minimum.reduceat(
                np.where(reaches_threshold, slots, self.slots), group_starts
            )
            is_aligned = slots[group_starts] == pivots
            scores = np.add.reduceat(
                self.impacts[cursors] * (slots == pivots[group_ids]), group_starts
            )
            is_hit = is_aligned & (scores >= self.threshold)
            yield pair_ids[group_starts[is_hit]], pivots[is_hit], scores[is_hit]

            active = np.flatnonzero(pivots[group_ids] < self.slots)
            skip = np.maximum(
                (pivots + is_aligned)[group_ids[active]] - slots[active], 0
            )
            cursors[active] = np.searchsorted(
                self.postings, self.postings[cursors[active]] + skip
            )
            active = active[
                cursors[active] < self.all_terms.bounds[list_ids[active] + 1]
            ]
            pair_ids = pair_ids[active]
            list_ids = list_ids[active]
            cursors = cursors[active]
