"""Vectorized text alignment that finds shared passages across many pairs of excerpts at once."""

from collections.abc import Callable, Iterator

import numpy as np

from barwright.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from barwright.llm.tasks import slice_by_size
from barwright.llm.text import Tokens

# A span of a pair's target excerpt and its best-matching source span, as positions in the tokens of all excerpts.
MATCH_DTYPE = np.dtype(
    [
        *(
            (name, "i8")
            for name in ("pair", "start", "end", "source_start", "source_end")
        ),
        ("score", "f8"),
    ]
)
_COMPARISON_BATCH_TOKENS = 1 << 17
_POSTINGS_BATCH_SIZE = 1 << 19
_SLOTS_PER_TOKEN = 16
_EMPTY, _CROWDED = -1, -2
_LOW_32_BITS_MASK = 0xFFFFFFFF


class ExcerptIndex:
    """Inverted index of token positions per group, for comparing excerpts that have the same group ID.

    A passage is a span of at least ``width`` tokens that starts and ends with shared tokens, and whose Jaccard
    similarity to a span of its source is at least ``similarity``.
    """

    def __init__(
        self, tokens: Tokens, group_ids: np.ndarray, width: int, similarity: float
    ) -> None:
        self.tokens = tokens
        self.width = width
        self.similarity = similarity
        self._keys = tokens.hashes ^ mix64(group_ids)[tokens.owners]
        order = np.argsort(self._keys)
        # Each index entry packs a token ID into the upper 32 bits and one of its positions into the lower 32 bits.
        token_ids = np.cumsum(is_run_start := run_start_mask(self._keys[order])) << 32
        self._index = np.append(np.sort(token_ids + order), np.iinfo(np.int64).max)
        self._places = self._index[:-1] - token_ids
        self._numbers = np.empty_like(token_ids)
        self._previous = np.empty_like(token_ids)
        self._numbers[self._places] = token_ids
        self._previous[self._places] = np.where(
            is_run_start, -1, np.roll(self._places, 1)
        )
        # Few tokens repeat within an excerpt, so distinct counts only need to examine the repeats.
        self._again = np.flatnonzero(
            self._previous >= np.repeat(tokens.bounds[:-1], tokens.counts)
        )
        self._comes_again = np.zeros(len(order), bool)
        self._comes_again[self._previous[self._again]] = True
        # A per-excerpt hash table of token positions serves most lookups; only collisions need a binary search.
        self._offsets = (self._keys >> 36).view(np.int64)
        positions = np.arange(len(order))
        self._slot_counts = _SLOTS_PER_TOKEN * tokens.counts + 1
        self._slot_bounds = lengths_to_offsets(self._slot_counts)
        slots = self._slot(positions, np.arange(len(group_ids)), tokens.counts)
        self._slots = np.full(self._slot_bounds[-1], _EMPTY, np.int32)
        self._slots[slots] = positions
        self._slots[slots[self._slots[slots] != positions]] = _CROWDED

    def similar_passages(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return a `MATCH_DTYPE` record for each passage that a target excerpt shares with its paired source."""
        matches = self._matches(targets, sources, np.ones(len(self._keys), bool))
        return matches[self._is_passage(matches)]

    def confirming_passages(
        self, targets: np.ndarray, unconfirmed: np.ndarray, source_ranges: np.ndarray
    ) -> np.ndarray:
        """Return a `MATCH_DTYPE` record for each passage that is the first to share an ``unconfirmed`` target token.

        All excerpts not in ``targets`` are sources. Each row of ``source_ranges`` is the half-open range of sources to
        try for one target, and its end must not be greater than that target's index.
        """
        excerpt_ids = self.tokens.owners
        unconfirmed = unconfirmed.copy()
        results = [np.empty(0, MATCH_DTYPE)]
        is_source = np.ones(len(self.tokens.counts), bool)
        is_source[targets] = False
        source_positions = self._places[is_source[excerpt_ids[self._places]]]
        postings = self._numbers[source_positions] + excerpt_ids[source_positions]
        postings, posting_sources = (
            postings[is_run_start := run_start_mask(postings)],
            excerpt_ids[source_positions[is_run_start]],
        )

        positions, target_idx = _expand_ranges(
            self.tokens.bounds[targets], self.tokens.bounds[targets + 1]
        )
        previous = self._previous[positions]
        # Count only a token's first occurrence in each excerpt, and only if an earlier excerpt also contains it.
        is_counted = (previous >= 0) & (
            previous < self.tokens.bounds[targets][target_idx]
        )
        positions, target_idx = positions[is_counted], target_idx[is_counted]
        lows, highs = (
            np.searchsorted(postings, self._numbers[positions] + bound[target_idx])
            for bound in source_ranges.T
        )
        positions, target_idx, lows, highs = (
            column[lows < highs] for column in (positions, target_idx, lows, highs)
        )
        source_counts = source_ranges[:, 1] - source_ranges[:, 0]
        for batch in slice_by_size(
            np.bincount(target_idx, highs - lows, len(targets)).astype(np.int64)
            + source_counts,
            _POSTINGS_BATCH_SIZE,
        ):
            token_slice = slice(*np.searchsorted(target_idx, [batch.start, batch.stop]))
            pair_counts = highs[token_slice] - lows[token_slice]
            shifts = (
                lengths_to_offsets(source_counts[batch])[:-1] - source_ranges[batch, 0]
            )
            pair_ids = posting_sources.take(
                concat_ranges(lows[token_slice], pair_counts)
            )
            pair_ids += np.repeat(
                shifts[target_idx[token_slice] - batch.start], pair_counts
            )
            sources, pair_target_idx = _expand_ranges(*source_ranges[batch].T)
            results.extend(
                self._confirm(
                    targets[batch][pair_target_idx],
                    sources,
                    positions[token_slice],
                    pair_counts,
                    pair_ids,
                    unconfirmed,
                )
            )
        return np.concatenate(results)

    def _confirm(
        self,
        targets: np.ndarray,
        sources: np.ndarray,
        shared_positions: np.ndarray,
        pair_counts: np.ndarray,
        pair_ids: np.ndarray,
        unconfirmed: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Try each target's sources in order, in growing batches, and clear confirmed tokens from ``unconfirmed``.

        ``shared_positions`` holds the first position of each shared token. ``pair_ids`` lists the pairs that share each
        token, in consecutive segments of length ``pair_counts``. Candidate spans depend only on the shared tokens, so
        a source that yields no candidates prunes every other source that shares the same set of tokens.
        """
        if not len(targets):
            return
        bounds = self.tokens.bounds
        unique_targets = targets[run_start_mask(targets)]
        positions, _ = _expand_ranges(
            bounds[unique_targets], bounds[unique_targets + 1]
        )
        first_positions = positions - bounds[unique_targets[0]]
        excerpt_starts = bounds[self.tokens.owners[positions]]
        repeats = np.flatnonzero(self._previous[positions] >= excerpt_starts)
        first_positions[repeats] = (
            self._next(positions[repeats], excerpt_starts[repeats])
            - bounds[unique_targets[0]]
        )
        signatures = targets.astype(np.uint64)
        pair_offsets = lengths_to_offsets(pair_counts)
        np.add.at(
            signatures, pair_ids, np.repeat(self._keys[shared_positions], pair_counts)
        )

        def count_by_pair(tokens: np.ndarray) -> np.ndarray:
            return np.bincount(
                pair_ids.take(concat_ranges(pair_offsets[tokens], pair_counts[tokens])),
                minlength=len(targets),
            )

        shared_positions = shared_positions - bounds[unique_targets[0]]
        active_tokens = np.arange(len(shared_positions))
        active_counts = np.bincount(pair_ids, minlength=len(targets))
        overlaps = active_counts + count_by_pair(
            find(shared_positions, first_positions[repeats])[1]
        )
        pending = np.flatnonzero(overlaps >= self.similarity * self.width)
        batch_size = 1
        while len(pending):
            is_active = (
                np.bincount(first_positions, unconfirmed[positions])[
                    shared_positions[active_tokens]
                ]
                > 0
            )
            active_tokens, active_counts = active_tokens[
                is_active
            ], active_counts - count_by_pair(active_tokens[~is_active])
            pending = pending[active_counts[pending] > 0]
            in_batch = np.ones(len(pending), bool)
            in_batch[batch_size:] = (
                targets[pending[batch_size:]] != targets[pending[:-batch_size]]
            )
            batch = pending[in_batch]
            pending = pending[~in_batch]
            batch_size = 4 * batch_size

            matches = self._matches(targets[batch], sources[batch], unconfirmed)
            passages = matches[self._is_passage(matches)]
            while len(passages := passages[self._shares(passages, unconfirmed)]):
                is_first = run_start_mask(self.tokens.owners[passages["start"]])
                confirmed = passages[is_first]
                passages = passages[~is_first]
                unconfirmed[
                    concat_ranges(
                        confirmed["start"], confirmed["end"] - confirmed["start"]
                    )
                ] = False
                yield confirmed
            if len(pending):
                exhausted = np.delete(
                    batch, matches["pair"][self._shares(matches, unconfirmed)]
                )
                pending = pending[
                    ~find(distinct(signatures[exhausted]), signatures[pending])[0]
                ]

    def _next(self, positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each token's first position at or after its start, or a value past all positions if there is none."""
        token_ids = self._numbers[positions]
        return self._index[np.searchsorted(self._index, token_ids + starts)] - token_ids

    def _slot(
        self, positions: np.ndarray, excerpts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Hash the next ``counts`` tokens at ``positions`` to slots of each excerpt. Longer excerpts have more slots."""
        slots = self._offsets.take(positions)
        slots *= np.repeat(self._slot_counts[excerpts], counts)
        slots >>= 28
        slots += np.repeat(self._slot_bounds[excerpts], counts)
        return slots

    def _locate(
        self, positions: np.ndarray, excerpts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the first occurrence in each excerpt of the next ``counts`` tokens at ``positions``, or -1 if absent."""
        found = self._slots.take(self._slot(positions, excerpts, counts))
        collisions = np.flatnonzero(found == _CROWDED)
        found = (found + 1) * (
            self._keys.take(found, mode="clip") == self._keys.take(positions)
        ) - 1
        collision_excerpts = np.repeat(
            excerpts, np.diff(np.searchsorted(collisions, lengths_to_offsets(counts)))
        )
        next_positions = self._next(
            positions[collisions], self.tokens.bounds[collision_excerpts]
        )
        found[collisions] = np.where(
            next_positions < self.tokens.bounds[collision_excerpts + 1],
            next_positions,
            -1,
        )
        return found

    def _repeats(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of tokens that already occurred in their span, and the span index of each."""
        repeat_idx, span_ids = _expand_ranges(
            np.searchsorted(self._again, starts), np.searchsorted(self._again, ends)
        )
        positions = self._again[repeat_idx]
        return (
            positions[in_span := self._previous[positions] >= starts[span_ids]],
            span_ids[in_span],
        )

    def _shares(self, matches: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return whether each match contains a token selected by ``mask`` that also occurs in its source."""
        # A match starts and ends with shared tokens, so checking its endpoints resolves most cases.
        has_shared = mask[matches["start"]] | mask[matches["end"] - 1]
        positions, match_ids = _expand_ranges(
            matches["start"], np.where(has_shared, matches["start"], matches["end"])
        )
        positions, match_ids = (
            positions[is_selected := mask[positions]],
            match_ids[is_selected],
        )
        sources = self.tokens.owners[matches["source_start"]]
        counts = np.bincount(match_ids, minlength=len(matches))
        has_shared[match_ids[self._locate(positions, sources, counts) >= 0]] = True
        return has_shared

    def _is_passage(self, matches: np.ndarray) -> np.ndarray:
        is_long_enough = (
            matches["source_end"] - matches["source_start"]
            >= self.similarity * self.width
        )
        return is_long_enough & (matches["score"] >= self.similarity)

    def _matches(
        self, targets: np.ndarray, sources: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return a match for every candidate span that shares a token selected by ``mask``, ordered by pair."""
        results = [np.empty(0, MATCH_DTYPE)]
        for batch in slice_by_size(
            self.tokens.counts[targets] + self.tokens.counts[sources],
            _COMPARISON_BATCH_TOKENS,
        ):
            excerpt_starts = self.tokens.bounds[targets[batch]]
            counts = self.tokens.counts[targets[batch]]
            positions = concat_ranges(excerpt_starts, counts)
            bounds = lengths_to_offsets(counts)
            source_positions, shifts = (
                self._locate(positions, sources[batch], counts),
                bounds[:-1] - excerpt_starts,
            )

            def verify_spans(
                pair_ids: np.ndarray,
                starts: np.ndarray,
                ends: np.ndarray,
                shared_counts: np.ndarray,
            ) -> np.ndarray:
                starts = starts - shifts[pair_ids]
                ends = ends - shifts[pair_ids]
                repeats, span_ids = self._repeats(starts, ends)
                distinct_counts = (
                    ends - starts - np.bincount(span_ids, minlength=len(pair_ids))
                )
                overlaps = shared_counts - np.bincount(
                    span_ids[
                        source_positions[repeats + shifts[pair_ids][span_ids]] >= 0
                    ],
                    minlength=len(pair_ids),
                )
                # The fraction of distinct tokens found in the source is an upper bound on the Jaccard similarity.
                candidates = np.flatnonzero(
                    overlaps / distinct_counts >= self.similarity
                )
                accepted = np.zeros(len(pair_ids), bool)
                span_sources = sources[batch][pair_ids]
                for chunk in (
                    candidates[chunk_slice]
                    for chunk_slice in slice_by_size(
                        self.tokens.counts[span_sources[candidates]],
                        _POSTINGS_BATCH_SIZE,
                    )
                ):
                    first_positions = source_positions.take(
                        concat_ranges(
                            starts[chunk] + shifts[pair_ids[chunk]],
                            ends[chunk] - starts[chunk],
                        )
                    )
                    matches = self._closest(
                        starts[chunk],
                        ends[chunk],
                        distinct_counts[chunk],
                        first_positions[first_positions >= 0],
                        shared_counts[chunk],
                    )
                    matches["pair"], accepted[chunk] = pair_ids[
                        chunk
                    ] + batch.start, self._is_passage(matches)
                    results.append(matches)
                return accepted

            self._cut(source_positions >= 0, mask.take(positions), bounds, verify_spans)
        matches = np.concatenate(results)
        return matches[np.lexsort((matches["start"], matches["pair"]))]

    def _cut(
        self,
        is_shared: np.ndarray,
        mask: np.ndarray,
        bounds: np.ndarray,
        verify_spans: Callable,
    ) -> None:
        """Pass the span of shared tokens within each pair's ``bounds`` to ``verify_spans``, if any is in ``mask``.

        A span that is rejected, has too few shared tokens, or has a gap of at least half the width is split at its
        widest gap, and both parts are retried.
        """
        continues_run = np.append(False, is_shared)
        continues_run[bounds] = False
        run_starts = np.flatnonzero(is_shared & ~continues_run[:-1])
        continues_run[:-1] &= is_shared
        run_ends = np.flatnonzero(is_shared & ~continues_run[1:]) + 1
        shared_cumsum = lengths_to_offsets(run_ends - run_starts)
        pair_ids = np.searchsorted(bounds, run_starts, "right") - 1
        gaps = run_starts[1:] - run_ends[:-1]
        first_run = np.flatnonzero(run_start_mask(pair_ids))
        stop_run = np.append(first_run, len(run_starts))[1:]
        selected_cumsum = lengths_to_offsets(
            np.logical_or.reduceat(is_shared & mask, run_starts)
        )
        while True:
            is_active = (
                run_ends[stop_run - 1] - run_starts[first_run] >= self.width
            ) & (selected_cumsum[stop_run] > selected_cumsum[first_run])
            if not is_active.any():
                return
            first_run = first_run[is_active]
            stop_run = stop_run[is_active]
            starts = run_starts[first_run]
            ends = run_ends[stop_run - 1]
            max_gaps = np.zeros(len(first_run), np.int64)
            gap_idx, span_ids = _expand_ranges(first_run, stop_run - 1)
            np.maximum.at(max_gaps, span_ids, gaps[gap_idx])
            shared_counts = shared_cumsum[stop_run] - shared_cumsum[first_run]
            candidates = np.flatnonzero(
                (shared_counts >= self.similarity * (ends - starts))
                & (2 * max_gaps < self.width)
            )
            should_split = max_gaps > 0
            should_split[
                candidates[
                    verify_spans(
                        pair_ids[first_run[candidates]],
                        starts[candidates],
                        ends[candidates],
                        shared_counts[candidates],
                    )
                ]
            ] = False

            is_max_gap = gaps[gap_idx] == max_gaps[span_ids]
            tie_counts = np.bincount(span_ids[is_max_gap], minlength=len(first_run))
            split_points = (
                gap_idx[is_max_gap][
                    (lengths_to_offsets(tie_counts)[:-1] + tie_counts // 2)[
                        should_split
                    ]
                ]
                + 1
            )
            first_run = np.concatenate([first_run[should_split], split_points])
            stop_run = np.concatenate([split_points, stop_run[should_split]])

    def _all_places(
        self, first_positions: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Expand ``first_positions``, grouped into ``counts`` per span, to all occurrences within the same excerpt.

        The result is sorted. Each entry packs a span index into the upper 32 bits and a position into the lower 32.
        """
        entries = distinct(
            np.repeat(np.arange(len(counts)) << 32, counts) + first_positions
        )
        span_ids, positions = np.divmod(
            entries[self._comes_again.take(entries & _LOW_32_BITS_MASK)], 1 << 32
        )
        search_bounds = (
            positions + 1,
            self.tokens.bounds[self.tokens.owners[positions] + 1],
        )
        repeat_idx, tokens = _expand_ranges(
            *(
                np.searchsorted(self._index, self._numbers[positions] + bound)
                for bound in search_bounds
            )
        )
        return np.sort(
            np.append(entries, (span_ids[tokens] << 32) + self._places[repeat_idx]),
            kind="stable",
        )

    def _closest(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        distinct_counts: np.ndarray,
        first_positions: np.ndarray,
        shared_counts: np.ndarray,
    ) -> np.ndarray:
        """Match each target span to the source span of at most the same length that contains the most shared tokens.

        Each target span has ``distinct_counts`` distinct tokens and ``shared_counts`` shared tokens. Consecutive
        segments of ``first_positions`` give the first occurrence of those shared tokens in the source.
        """
        entries = self._all_places(first_positions, shared_counts)
        span_offsets = np.searchsorted(entries, np.arange(len(starts) + 1) << 32)
        low = span_offsets[:-1].copy()
        high = span_offsets[1:].copy()
        # A sliding-window search is only needed where the shared tokens are spread wider than the target span.
        wide_spans = np.flatnonzero(entries[high - 1] - entries[low] >= ends - starts)
        window_starts, span_ids = _expand_ranges(low[wide_spans], high[wide_spans])
        window_counts = (
            np.searchsorted(
                entries, entries[window_starts] + (ends - starts)[wide_spans][span_ids]
            )
            - window_starts
        )
        best = np.flatnonzero(
            window_counts
            == np.maximum.reduceat(
                window_counts, np.flatnonzero(run_start_mask(span_ids))
            )[span_ids]
        )
        best = best[run_start_mask(span_ids[best])]
        low[wide_spans], high[wide_spans] = (
            window_starts[best],
            window_starts[best] + window_counts[best],
        )

        matches = np.zeros(len(starts), MATCH_DTYPE)
        source_starts = entries[low] & _LOW_32_BITS_MASK
        source_ends = (entries[high - 1] & _LOW_32_BITS_MASK) + 1
        repeats, span_ids = self._repeats(source_starts, source_ends)
        intersection_sizes = (
            high
            - low
            - np.bincount(
                span_ids[find(entries, (span_ids << 32) + repeats)[0]],
                minlength=len(starts),
            )
        )
        source_only_counts = (
            source_ends
            - source_starts
            - np.bincount(span_ids, minlength=len(starts))
            - intersection_sizes
        )
        (
            matches["start"],
            matches["end"],
            matches["source_start"],
            matches["source_end"],
        ) = (starts, ends, source_starts, source_ends)
        matches["score"] = intersection_sizes / (distinct_counts + source_only_counts)
        return matches


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated integers of several half-open ranges, and the range index of each."""
    return concat_ranges(starts, ends - starts), lengths_to_segment_ids(ends - starts)
