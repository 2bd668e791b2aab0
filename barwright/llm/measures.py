"""Text metrics shared by the quality rules and the quality classifier."""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from barwright.llm.arrays import (
    span_coverage_mask,
    distinct,
    find,
    mix64,
    duplicate_masks,
    run_start_mask,
)
from barwright.llm.tasks import Columns, map_texts, select_texts
from barwright.llm.text import CharClass, TextBatch, Tokens, to_code_points

REPEAT_WINDOW = 8

METRICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "characters in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words in any {REPEAT_WINDOW}-word window that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
    "n_doubled_words": "words that equal the word before them",
    "n_letters": "letters",
    "n_capitals": "capital letters",
    "n_digits": "digits",
    "n_stops": "full stops, question marks and exclamation marks",
    "n_exclamations": "exclamation marks",
    "n_garbled": "control characters other than white space, and U+FFFD",
    "n_blocked_words": "words on the given blocklist, in any case",
}


def _count_characters(texts: TextBatch) -> Columns:
    punctuation_indices = np.flatnonzero(
        (texts.kinds == 0) & (texts.points != ord(" "))
    )

    def count_matches(characters: str) -> np.ndarray:
        match_indices = punctuation_indices[
            np.isin(texts.points[punctuation_indices], to_code_points(characters))
        ]
        return np.diff(np.searchsorted(match_indices, texts.bounds))

    return {
        "n_symbols": count_matches("#*$%&|<>"),
        "n_stops": count_matches(".?!。？！।؟"),
        "n_exclamations": count_matches("!！"),
        "n_garbled": count_matches(
            "".join(map(chr, [*range(9), *range(14, 32), 127, 0xFFFD]))
        ),
        "n_letters": texts.lengths
        + 1
        - texts.count(texts.kinds < CharClass.UPPER.value),
        "n_capitals": texts.count(texts.kinds == CharClass.UPPER.value),
        "n_digits": texts.count(texts.kinds == CharClass.DIGIT.value),
    }


def _hash_tokens_per_text(tokens: Tokens) -> np.ndarray:
    """Return token hashes salted by text index, so equal tokens match only within the same text."""
    return tokens.hashes + np.repeat(
        mix64(np.arange(len(tokens.counts))), tokens.counts
    )


def _count_per_text(tokens: Tokens, selection: np.ndarray) -> np.ndarray:
    return np.bincount(tokens.owners[selection], minlength=len(tokens.counts))


def _compute_word_metrics(words: Tokens) -> Columns:
    keys = _hash_tokens_per_text(words)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    top_counts = np.zeros_like(words.counts)
    np.maximum.at(
        top_counts,
        words.owners[order[run_starts]],
        np.diff(run_starts, append=len(keys)),
    )
    windows = words.shingles(REPEAT_WINDOW)
    repeat_starts = np.searchsorted(
        words.starts, windows.starts[duplicate_masks(_hash_tokens_per_text(windows))[0]]
    )
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(
            words.owners, words.ends - words.starts, len(top_counts)
        ).astype(np.int64),
        "n_distinct_words": _count_per_text(words, order[run_starts]),
        "top_word_count": top_counts,
        "n_doubled_words": _count_per_text(words, ~run_start_mask(keys)),
        "n_repeat_words": _count_per_text(
            words,
            span_coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(keys)),
        ),
    }


def _compute_line_metrics(lines: Tokens, words: Tokens) -> Columns:
    non_blank = np.flatnonzero(
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    )
    _, distinct_mask = duplicate_masks(_hash_tokens_per_text(lines)[non_blank])
    return {
        "n_lines": _count_per_text(lines, non_blank),
        "n_dup_lines": _count_per_text(lines, non_blank[~distinct_mask]),
    }


@lru_cache(maxsize=1)
def _hash_blocklist(blocklist: tuple[str, ...]) -> np.ndarray:
    return distinct(TextBatch(blocklist).terms().hashes)


def _count_blocked_words(texts: TextBatch, blocklist: Sequence[str]) -> np.ndarray:
    if not blocklist:
        return np.zeros_like(texts.lengths)
    terms = texts.terms()
    return _count_per_text(
        terms, find(_hash_blocklist(tuple(blocklist)), terms.hashes)[0]
    )


def compute_text_metrics(
    strings: Sequence[str], blocklist: Sequence[str] = ()
) -> Columns:
    """Compute the `METRICS` for each text. Words, windows and lines are compared by their 64-bit hashes."""
    texts = TextBatch(strings)
    words = texts.words()
    return {
        **_compute_word_metrics(words),
        **_compute_line_metrics(texts.lines(), words),
        **_count_characters(texts),
        "n_blocked_words": _count_blocked_words(texts, blocklist),
    }


def measure(docs: DataFrame, blocklist: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id`` and the `METRICS` per document, in one pass without a shuffle. Empty texts get all zeros."""
    schema = ", ".join(f"{name} long" for name in METRICS)
    return map_texts(
        select_texts(docs), lambda texts: compute_text_metrics(texts, blocklist), schema
    )
