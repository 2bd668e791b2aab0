"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

An n-gram is packed into one integer as up to four 16-bit symbols, with the predicted symbol in the lowest bits. No
symbol is zero, so n-grams of different orders never collide and can share one table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import lengths_to_offsets, find, mix64, lengths_to_segment_ids
from barwright.llm.text import CharClass, TextBatch

ORDER = 4
DISCOUNT = 0.75

_BITS_PER_SYMBOL = 16
_SPACE = ord(" ")

SYMBOLS = range(1 << _BITS_PER_SYMBOL)


def extract_char_ngrams(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol and the n-gram count per text. Texts without letters have none.

    Symbols are case-folded letters and marks; each run of other characters collapses to one space. Code points above
    16 bits are mapped into the surrogate range, which never occurs in a text.
    """
    texts = TextBatch(strings)
    is_letter = texts.kinds >= CharClass.UPPER.value
    is_word_char = is_letter | (texts.kinds == CharClass.MARK.value)
    keep_mask = (is_word_char | np.roll(is_word_char, 1)) & np.repeat(
        texts.count(is_letter) > 0, texts.lengths + 1
    )
    symbols = np.where(is_word_char, texts.folded(), _SPACE)[keep_mask]
    is_non_bmp = symbols >> _BITS_PER_SYMBOL > 0
    symbols[is_non_bmp] = 0xD800 + symbols[is_non_bmp] % 0x800

    counts = texts.count(keep_mask)
    indices = np.arange(len(symbols)) + (ORDER - 1) * lengths_to_segment_ids(counts)
    padded = np.full(len(symbols) + (ORDER - 1) * (len(texts) + 1), _SPACE, np.uint64)
    padded[indices + ORDER - 1] = symbols
    ngrams = np.zeros(len(padded) - ORDER + 1, np.uint64)
    for position in range(ORDER):
        ngrams = ngrams << _BITS_PER_SYMBOL | padded[position : position + len(ngrams)]
    return ngrams[indices], counts


def _ngram_suffix(length: int) -> Column:
    return (
        F.col("gram")
        if length == ORDER
        else F.col("gram").bitwiseAND((1 << _BITS_PER_SYMBOL * length) - 1)
    )


def previous_symbol() -> Column:
    """Return the symbol preceding the predicted one in ``gram``, or zero for a unigram."""
    return F.shiftrightunsigned(_ngram_suffix(2), _BITS_PER_SYMBOL)


def compute_discounted_probabilities(counts: DataFrame) -> DataFrame:
    """Compute the discounted probability (``share``) of the n-grams of every order.

    The input has a ``count`` per ``lang`` and highest-order ``gram``. Lower orders use continuation counts: the number
    of distinct preceding symbols. Each context's window partition is bounded by the alphabet size.
    """
    suffixes = [
        F.struct(_ngram_suffix(n).alias("gram"), _ngram_suffix(n + 1).alias("longer"))
        for n in range(1, ORDER)
    ]
    by_suffix = counts.select("lang", "count", F.inline(F.array(*suffixes))).groupBy(
        "lang", "gram"
    )
    continuation_counts = by_suffix.agg(
        F.sum("count").alias("count"), F.count_distinct("longer").alias("weight")
    )
    ngrams = counts.withColumn("weight", F.col("count")).unionByName(
        continuation_counts
    )
    context_window = Window.partitionBy(
        "lang", F.shiftrightunsigned("gram", _BITS_PER_SYMBOL)
    )
    probability = (F.col("weight") - DISCOUNT) / F.sum("weight").over(context_window)
    return ngrams.select("lang", "gram", "count", probability.alias("share"))


@dataclass(frozen=True)
class HashArray:
    """Lookup table backed by a sorted array of key hashes and a parallel array of values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        order = np.argsort(mix64(keys))
        return cls(mix64(keys)[order], values[order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        found, indices = find(self.hashes, hashes)
        values = np.full(len(hashes), default)
        values[found] = self.values[indices]
        return values


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities per n-gram (``shares``) and backoff weights per context (``leftovers``)."""

    shares: HashArray
    leftovers: HashArray

    @classmethod
    def of(cls, ngrams: np.ndarray, probabilities: np.ndarray) -> "CharacterModel":
        """Build a model. The mass of omitted n-grams goes to the backoff weight, so probabilities always sum to one."""
        order = np.argsort(ngrams)
        contexts, context_ids = np.unique(
            ngrams[order] >> _BITS_PER_SYMBOL, return_inverse=True
        )
        return cls(
            HashArray.of(ngrams, probabilities),
            HashArray.of(contexts, 1 - np.bincount(context_ids, probabilities[order])),
        )


def compute_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each highest-order n-gram's last symbol given its context, one row per model."""
    result = np.full((len(models), len(ngrams)), 2.0**-_BITS_PER_SYMBOL)
    for order in range(1, ORDER + 1):
        suffixes, suffix_ids = np.unique(
            ngrams & np.uint64((1 << _BITS_PER_SYMBOL * order) - 1), return_inverse=True
        )
        suffix_hashes = mix64(suffixes)
        context_hashes = mix64(suffixes >> _BITS_PER_SYMBOL)
        for row, model in zip(result, models):
            row *= model.leftovers.get(context_hashes, 1.0)[suffix_ids]
            row += model.shares.get(suffix_hashes, 0.0)[suffix_ids]
    return result


def compute_cross_entropies(
    models: Sequence[CharacterModel],
    strings: Sequence[str],
    context_range: range = SYMBOLS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-model matrix of cross-entropies in bits per symbol, and the symbol count per text.

    Only symbols whose previous symbol is in ``context_range`` contribute, so results for ranges that partition
    `SYMBOLS` sum to the full cross-entropy.
    """
    ngrams, counts = extract_char_ngrams(strings)
    encoded = pa.array(ngrams).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    starts = lengths_to_offsets(counts[counts > 0])[:-1]
    bits = np.zeros((len(strings), len(models)))
    unique_ngrams = encoded.dictionary.to_numpy()
    previous = (unique_ngrams >> _BITS_PER_SYMBOL) % len(SYMBOLS)
    in_range = (previous >= context_range.start) & (previous < context_range.stop)
    surprisal = np.zeros(len(unique_ngrams))
    for model_index, probability in enumerate(
        compute_probabilities(models, unique_ngrams[in_range])
    ):
        surprisal[in_range] = -np.log2(probability)
        bits[counts > 0, model_index] = np.add.reduceat(surprisal[ngram_ids], starts)
    return bits / np.maximum(counts, 1)[:, None], counts
