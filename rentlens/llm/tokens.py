"""Byte-pair tokenizers on the executors.

The vocabulary file is read once where the job starts and sent to the tasks,
so executors need no copy of their own.
"""

from __future__ import annotations

import base64
import hashlib
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

# How the byte-level vocabulary cuts a text before merging: contractions, words,
# numbers and signs with the space before them, then white space.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
         r"|\s++$|\s+(?!\S)|\s")
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, special: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=dict(special),
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


@dataclass
class Tokenizer:
    """A rank file (base64 token and rank in each line) and its special tokens.

    A special token's string inside a text becomes that token. Nothing is
    added at either end, and nothing is cut off."""

    path: str
    special: dict[str, int] = field(default_factory=lambda: {END_OF_TEXT: 50256})

    def __post_init__(self) -> None:
        with open(self.path, "rb") as f:
            self._ranks = f.read()
        self._key = tuple(sorted(self.special.items()))
        self.size = len(self._ranks.splitlines()) + len(self.special)
        self.version = hashlib.sha256(
            self._ranks + repr((self._key, SPLIT)).encode()).hexdigest()[:16]

    def send(self, spark: SparkSession):
        """An ``encode(text)`` function for use inside tasks."""
        ranks, key = spark.sparkContext.broadcast(self._ranks), self._key

        def encode(text: str | None) -> np.ndarray:
            if not text:
                return np.zeros(0, np.uint32)
            return _encoding(ranks.value, key).encode_to_numpy(text, allowed_special="all")
        return encode
