"""Executor-side building blocks of the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018)."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np

from barwright.llm.arrays import distinct, mix64, generate_hash_multipliers
from barwright.llm.text import TextBatch

MINWISE_TOKENS = 128
# Tree levels expanded between shuffles. The maximum depth is LEVELS_PER_STEP * STEPS.
LEVELS_PER_STEP = 3
STEPS = 3

_MAX_BITMAP_WIDTH = 1 << 17
_COMPARISON_BATCH_WORDS = 1 << 18


@dataclass(frozen=True)
class ChosenPathForest:
    """Independent trees that recursively bucket sets of word shingles by their MinHash tokens.

    Each node samples ``1 / similarity`` tokens on average, and has a child for every value of each sampled token. Two
    sets with that Jaccard similarity therefore share one child in expectation, while less similar sets soon diverge.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    recall: float = 0.9999
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 50 <= self.similarity_percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "expected a shingle of a word or more, 50 to 100 percent and a recall between 0 and 1"
            )

    @property
    def _second_branch(self) -> float:
        """The probability that a node samples two tokens rather than one."""
        return 100 / self.similarity_percent - 1

    @cached_property
    def trees(self) -> int:
        """The number of trees needed for a pair at the threshold to collide at full depth with probability ``recall``."""
        similarity = self.similarity_percent / 100
        match_counts = np.arange(MINWISE_TOKENS + 1)
        binomial_coeffs = np.array(
            [math.comb(MINWISE_TOKENS, count) for count in match_counts], float
        )
        match_probs = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (MINWISE_TOKENS - match_counts)
        )
        survival_probs = np.ones(len(match_counts))
        for _ in range(LEVELS_PER_STEP * STEPS):
            branch_probs = survival_probs * match_counts / MINWISE_TOKENS
            survival_probs = branch_probs + self._second_branch * branch_probs * (
                1 - branch_probs
            )
        n_trees = 1
        while match_probs @ (1 - survival_probs) ** n_trees > 1 - self.recall:
            n_trees += 1
        return n_trees

    def shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        shingles = (
            TextBatch(texts)
            .words(lower_ascii=True)
            .shingles(self.shingle_words, or_whole=True)
        )
        return [distinct(shingles.hashes[shingles.of(i)]) for i in range(len(texts))]

    @cached_property
    def _permutations(self) -> np.ndarray:
        return generate_hash_multipliers(MINWISE_TOKENS, self.seed).astype(np.uint32)[
            :, None
        ]

    def minwise_tokens(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature, keeping the low 16 bits of the minimum under each permutation."""
        min_hashes = np.full(MINWISE_TOKENS, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), 1024):
            permuted = self._permutations * shingles[start : start + 1024].astype(
                np.uint32
            )
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return min_hashes.astype(np.uint16).tobytes()

    def roots(self) -> list[int]:
        return (
            generate_hash_multipliers(self.trees, self.seed + 1).view(np.int64).tolist()
        )

    def descend(
        self, node_ids: np.ndarray, set_ids: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node and set ids reached after descending one step. ``set_ids`` index the rows of ``tokens``.

        A node's id is a hash of its path, and determines which tokens it samples.
        """
        for _ in range(LEVELS_PER_STEP):
            branching_idx = np.flatnonzero(
                mix64(node_ids) < self._second_branch * 2.0**64
            )
            draws = mix64(np.concatenate([node_ids + 1, node_ids[branching_idx] + 2]))
            set_ids = np.concatenate([set_ids, set_ids[branching_idx]])
            node_ids = mix64(draws + tokens[set_ids, draws % MINWISE_TOKENS])
        return node_ids, set_ids


def build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which a bit is set if an odd number of shingles hash to it.

    The width is a power of two, at a few bits per shingle. The Hamming distance between two bitmaps is a lower bound
    on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2017).
    """
    width = min(1 << max(3 * len(shingles), 255).bit_length(), _MAX_BITMAP_WIDTH)
    return np.packbits(
        np.bincount((shingles % width).astype(np.int64), minlength=width) & 1
    ).tobytes()


def _group_by_width(bitmaps: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group bitmaps by width, returning each group's indices and its bitmaps as rows of 64-bit words."""
    indices_by_width = defaultdict(list)
    for i, bitmap in enumerate(bitmaps):
        indices_by_width[len(bitmap)].append(i)
    return [
        (
            np.array(indices),
            np.frombuffer(b"".join(bitmaps[i] for i in indices), np.uint64).reshape(
                len(indices), -1
            ),
        )
        for indices in indices_by_width.values()
    ]


def _fold_bitmaps(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold bitmaps down to ``width`` 64-bit words, which is equivalent to building them at that width."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)


def compute_similarity_upper_bounds(
    sizes: np.ndarray, bitmaps: Sequence[bytes], probe_ids: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the Jaccard similarity between each set in ``probe_ids`` and every set in the node."""
    distances = np.empty((len(probe_ids), len(sizes)), np.int64)
    for (rows, left), (columns, right) in product(
        _group_by_width([bitmaps[i] for i in probe_ids]), _group_by_width(bitmaps)
    ):
        width = min(left.shape[1], right.shape[1])
        left = _fold_bitmaps(left, width)
        right = _fold_bitmaps(right, width)
        batch_size = max(1, _COMPARISON_BATCH_WORDS // right.size)
        for start in range(0, len(rows), batch_size):
            popcounts = np.bitwise_count(left[start : start + batch_size, None] ^ right)
            distances[rows[start : start + batch_size, None], columns] = popcounts.sum(
                axis=2, dtype=np.uint32
            )
    distances = np.maximum(distances, np.abs(sizes[probe_ids, None] - sizes))
    size_sums = sizes[probe_ids, None] + sizes
    return (size_sums - distances) / (size_sums + distances)
