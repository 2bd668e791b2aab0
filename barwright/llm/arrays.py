"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from functools import cache

import numpy as np
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_POLYNOMIAL_LENGTH = 64
_POWER_CACHE_SIZE = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers. Each permutes already mixed values differently, so it acts as a hash function."""
    return (
        mix64(mix64(np.full(count, seed)) + np.arange(1, count + 1, dtype=np.uint64))
        | 1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the values that occur more than once, and one representative of each distinct value."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_duplicate = np.empty_like(is_run_start)
    is_representative = np.empty_like(is_run_start)
    is_duplicate[order], is_representative[order] = (
        ~(is_run_start & np.roll(is_run_start, -1)),
        is_run_start,
    )
    return is_duplicate, is_representative


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search an ascending array, returning a mask of the targets found and the indices of those matches."""
    indices = np.searchsorted(sorted_values, targets)
    found = (
        sorted_values.take(indices, mode="clip") == targets
        if len(sorted_values)
        else np.zeros(len(targets), bool)
    )
    return found, indices[found]


def _compute_powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _HASH_BASE, np.uint64))


@cache
def _get_cached_powers() -> np.ndarray:
    return _compute_powers(_POWER_CACHE_SIZE)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit hash of the unsigned values in each span.

    Short spans use a polynomial hash, which costs two prefix sum lookups. Long spans use XXH3, because polynomial
    hashes modulo a power of two collide on certain long, regular sequences.
    """
    powers = (
        _get_cached_powers()
        if len(values) < _POWER_CACHE_SIZE
        else _compute_powers(len(values) + 1)
    )
    prefix_sums = np.empty(len(values) + 1, np.uint64)
    prefix_sums[0] = 0
    np.multiply(values, powers[: len(values)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_power = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))
    lengths = ends - starts
    hashes = (prefix_sums.take(ends) - prefix_sums.take(starts)) * powers.take(
        len(values) - starts
    )
    hashes = mix64(hashes * inverse_power + lengths.astype(np.uint64))
    long_idx = np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH)
    spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(values[start:end]) for start, end in spans), np.uint64
    )
    return hashes
