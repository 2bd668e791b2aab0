"""Compute MinHashes for all passages of a text with compact windows (Feng and Deng, 2021; Peng, Wang and Deng, 2023)."""

import numpy as np

from barwright.llm.arrays import distinct, mix64, run_start_mask
from barwright.llm.text import Tokens

_LOW_32_BITS_MASK = 0xFFFFFFFF
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


def compute_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the nodes of each text's Cartesian tree that span at least ``width`` tokens, in token order.

    Each row holds a node's start, the position of its minimum hash and its end. Every passage within the node that
    includes that position has the same MinHash, so about 2n / width rows cover all passages of an n-token text.
    """
    # Break ties by hashed position, which keeps the tree shallow when a text repeats a single token.
    keys = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    keys.view("<u4")[::2] = np.arange(len(keys), dtype=np.uint32) * _HASH_MULTIPLIER
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.empty((0, 4), np.int64)]
    while len(spans := spans.compress(spans[:, 1] - spans[:, 0] >= width, axis=0)):
        min_pos = (
            np.minimum.reduceat(keys, spans.ravel())[::2] * _HASH_MULTIPLIER_INVERSE
            & _LOW_32_BITS_MASK
        ).view(np.int64)
        children = np.empty((len(spans), 4), np.int64)
        children[:, 0], children[:, 1], children[:, 2], children[:, 3] = (
            spans[:, 0],
            min_pos,
            min_pos + 1,
            spans[:, 1],
        )
        levels.append(children)
        spans = children.reshape(-1, 2)
    windows = np.concatenate(levels)
    return windows.take(np.argsort(windows[:, 1]), axis=0)[:, [0, 1, 3]]


def compute_signature_cells(
    tokens: Tokens, multipliers: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect the compact windows of several hash functions.

    A *cell* is a maximal span in which all passages of ``width`` tokens have the same MinHash under each function.
    Returns each cell's signature (a hash of those MinHashes), start position and end position.
    """
    intervals = []
    for multiplier in multipliers:
        hashes = tokens.hashes * multiplier
        window_starts, min_pos, _ = compute_compact_windows(
            hashes, tokens.bounds, width
        ).T
        intervals.append(
            (np.maximum(window_starts, min_pos - width + 1), hashes[min_pos])
        )
    starts = distinct(
        np.concatenate([interval_starts for interval_starts, _ in intervals])
    )
    signatures = np.zeros(len(starts), np.uint64)
    for interval_starts, min_hashes in intervals:
        signatures = mix64(
            signatures
            + min_hashes[np.searchsorted(interval_starts, starts, "right") - 1]
        )
    is_cell_start = run_start_mask(signatures) | run_start_mask(tokens.owners[starts])
    signatures = signatures[is_cell_start]
    starts = starts[is_cell_start]
    next_starts = np.append(starts, len(tokens.hashes))[1:]
    return (
        signatures,
        starts,
        np.minimum(next_starts - 1 + width, tokens.bounds[tokens.owners[starts] + 1]),
    )


def may_share_passage(
    is_shared: np.ndarray, is_new: np.ndarray, width: int, similarity: float
) -> np.ndarray:
    """For each row of ``is_shared``, check whether a matching passage could contain a token that is shared and new.

    A false result rules out such a passage for any source that contains only these shared tokens or a subset of them.
    """
    positions = np.arange(is_shared.shape[-1])
    prefix_scores = np.cumsum(is_shared, axis=-1) - similarity * positions
    prefix_min = np.minimum.accumulate(
        np.where(is_shared, prefix_scores, np.inf), axis=-1
    )
    last_new = np.maximum.accumulate(
        np.where(is_shared & is_new, positions, -1), axis=-1
    )
    last_start = np.minimum(positions - width + 1, last_new)
    margin = (
        prefix_scores
        - np.take_along_axis(prefix_min, np.maximum(last_start, 0), axis=-1)
        + 1
        - similarity
    )
    return (is_shared & (last_start >= 0) & (margin > -1e-6)).any(axis=-1)
