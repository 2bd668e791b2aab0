"""A byte-level BPE tokenizer that is serialized to the executors together with its vocabulary."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property
from pathlib import Path

import regex
import tiktoken

# The pre-tokenization regex that public byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

_CHUNK_CHARS = 1 << 14
_LAST_WORD_START = regex.compile(r"(?r) \S")


@cache
def _load_encoding(vocabulary: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    return tiktoken.Encoding(
        "barwright", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split text into chunks at word boundaries, which does not affect tokenization.

    A very long run with no boundary is split mid-word, because running BPE merges on all of it would take minutes.
    """
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        boundary = _LAST_WORD_START.search(text, start + 1, start + _CHUNK_CHARS)
        end = boundary.start() if boundary else start + _CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer whose special token IDs follow the vocabulary's IDs.

    Encoding never produces a special token, even if the text contains its name.
    """

    vocabulary: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tiktoken ranks file. Defaults to `DEFAULT_VOCABULARY` in the ``$TOKENIZER_DIR`` directory."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes(),
            pattern,
        )

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.vocabulary, self.pattern)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return _load_encoding(self.vocabulary, self.pattern)

    @property
    def end_of_text(self) -> int:
        return self.encoding.n_vocab

    @property
    def start_of_turn(self) -> int:
        return self.end_of_text + 1

    @property
    def end_of_turn(self) -> int:
        return self.end_of_text + 2

    def encode(self, text: str) -> list[int]:
        token_ids = []
        for chunk in _split_into_chunks(text):
            token_ids += self.encoding.encode_ordinary(chunk)
        return token_ids
