"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "kept",
    "count",
    "start",
    "node",
    "tokens",
    "n_words",
    "spans",
    "doc",
    "cuts",
    "side",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÀB\xa0c d \x00 𝐙𝐙 株式会社",
    "x" * 3_000,
    "12 34",
    "\n\n",
]


def create_df(
    spark: SparkSession, data: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = table(spark, data, StructType.fromDDL(schema_ddl)).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Create a documents DataFrame from ``texts`` (IDs starting at 0) and ``extra_rows`` of ``(doc_id, text)``."""
    return create_df(
        spark, [*enumerate(texts), *extra_rows], "doc_id long, text string"
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, of which about a third are stop words and the rest are rare."""
    stop_words = [
        "the",
        "of",
        "and",
        "to",
        "in",
        "a",
        "is",
        "that",
        "it",
        "for",
        "was",
        "on",
    ]
    return [
        rng.choice(stop_words) if rng.random() < 0.33 else f"wé{rng.randrange(20_000)}"
        for _ in range(count)
    ]


def random_prose(
    rng: random.Random,
    count: int,
    syllables: str = "th er on an re he in ed nd ha at en es or",
) -> str:
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.randrange(10**9)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
