"""Vectorized tokenization and hashing of text batches, represented as arrays of code points."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from barwright.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    lengths_to_segment_ids,
    concat_ranges,
    find_true_runs,
)

# Higher Unicode planes contain no letters or digits.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000


class CharClass(IntEnum):
    """Character classes. Values of UPPER and above are letters."""

    OTHER = 0
    MARK = 1
    DIGIT = 2
    UPPER = 3
    LETTER = 4


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _all_characters() -> str:
    return (
        np.arange(_NUM_CLASSIFIED_CODE_POINTS, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "replace")
    )


@cache
def _build_char_class_table() -> np.ndarray:
    table = np.zeros(_NUM_CLASSIFIED_CODE_POINTS, np.uint8)
    characters = _all_characters()
    for char_class, category in (
        (CharClass.MARK, "M"),
        (CharClass.DIGIT, "N"),
        (CharClass.LETTER, "L"),
        (CharClass.UPPER, "Lu"),
    ):
        for match in regex.finditer(rf"\p{{{category}}}+", characters):
            table[match.start() : match.end()] = char_class
    return table


@cache
def _build_case_fold_offsets() -> np.ndarray:
    """Return the offset to add to each code point, modulo 2**32, to case-fold it (uppercase, then lowercase)."""
    folded = pc.utf8_lower(pc.utf8_upper(pa.scalar(_all_characters()))).as_py()
    return to_code_points(folded) - np.arange(
        _NUM_CLASSIFIED_CODE_POINTS, dtype=np.uint32
    )


@dataclass(frozen=True)
class Tokens:
    """The words or shingles of a batch of texts. Text ``n`` has the tokens from ``bounds[n]`` to ``bounds[n + 1]``.

    ``starts`` and ``ends`` are offsets into `TextBatch.points`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return lengths_to_segment_ids(self.counts)

    def of(self, text: int) -> slice:
        return slice(self.bounds[text], self.bounds[text + 1])

    def shingles(self, width: int, or_whole: bool = False) -> "Tokens":
        """Return all shingles of ``width`` consecutive tokens.

        With ``or_whole``, a text that has at least one token but fewer than ``width`` produces a single shingle.
        """
        counts = np.maximum(self.counts - width + 1, or_whole & (self.counts > 0))
        start_idx = concat_ranges(self.bounds[:-1], counts)
        end_idx = np.minimum(start_idx + width, np.repeat(self.bounds[1:], counts))
        hashes = hash_spans(self.hashes, start_idx, end_idx)
        return Tokens(
            hashes,
            self.starts[start_idx],
            self.ends[end_idx - 1],
            lengths_to_offsets(counts),
        )


class TextBatch:
    """A batch of concatenated, newline-terminated texts. Text ``n`` starts at ``points[bounds[n]]``."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.points = to_code_points("\n".join([*texts, ""]))
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = lengths_to_offsets(self.lengths + 1)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def kinds(self) -> np.ndarray:
        return _build_char_class_table().take(self.points, mode="clip")

    def folded(self) -> np.ndarray:
        """Return the case-folded code points."""
        return self.points + _build_case_fold_offsets().take(self.points, mode="clip")

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the code points selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def words(self, lower_ascii: bool = False) -> Tokens:
        """Split on ASCII whitespace, optionally lowercasing A to Z."""
        code_points = self.points
        # Bytes are faster to compare, and unsigned wraparound checks both ends of a range in one comparison.
        ascii_codes = code_points.astype(np.uint8) * (code_points < 0x80)
        token_mask = (ascii_codes != ord(" ")) & (
            ascii_codes - ord("\t") > ord("\r") - ord("\t")
        )
        if lower_ascii:
            code_points = code_points + (
                ascii_codes - ord("A") <= ord("Z") - ord("A")
            ) * np.uint8(ord("a") - ord("A"))
        return self._tokens(code_points, token_mask)

    def terms(self) -> Tokens:
        """Return normalized terms for content comparison: case-folded runs of letters, marks and digits."""
        return self._tokens(self.folded(), self.kinds > 0)

    def lines(self) -> Tokens:
        """Split on newlines, skipping empty lines."""
        return self._tokens(self.points, self.points != ord("\n"))

    def _tokens(self, code_points: np.ndarray, token_mask: np.ndarray) -> Tokens:
        starts, ends = find_true_runs(token_mask)
        return Tokens(
            hash_spans(code_points, starts, ends),
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
        )
