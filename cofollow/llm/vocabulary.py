"""Byte-pair encoding (BPE) vocabularies in tiktoken's rank format."""

import base64
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import regex
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that byte-level BPE vocabularies use to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on whitespace runs about ten times this long.
_LONG_WHITESPACE_RUN = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file. It is serialized with each task, so executors do not need the file."""

    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a rank file, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(Path(path).read_bytes(), pattern)

    @property
    def first_free_id(self) -> int:
        """The largest token id in the vocabulary plus one."""
        return max(map(int, self.ranks.split()[1::2])) + 1

    def encoding(self) -> tiktoken.Encoding:
        """Return the tokenizer, which is cached per process."""
        return _build_encoding(self)

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids. Very long whitespace runs trigger equivalent pre-tokenization outside tiktoken."""
        if len(text) < _LONG_WHITESPACE_RUN or not regex.search(
            rf"(?<!\s)\s{{{_LONG_WHITESPACE_RUN}}}", text
        ):
            return self.encoding().encode_ordinary(text)
        encode_piece = Vocabulary(self.ranks, "(?s).+").encoding().encode_ordinary
        return [
            token
            for piece in regex.finditer(self.pattern, text)
            for token in encode_piece(piece[0])
        ]


@lru_cache(maxsize=2)
def _build_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    fields = vocabulary.ranks.split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    return tiktoken.Encoding(
        "ranks", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
