"""Words of many texts at once, as arrays of positions and 64-bit hashes.

Texts are laid end to end as UTF-8 bytes. A word is a run of bytes outside a
set of ASCII separators, so splitting bytes equals splitting characters. The
hash of a word is a polynomial in its bytes modulo 2^64, read from prefix
sums, then mixed; equal words have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 4 << 20
BLOCK = 1 << 18
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

# ASCII bytes that end a word: white space only, or all but digits and a-z.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """``first[i]:first[i + 1]`` are the words of text ``i``; word ``j`` is
    ``data[starts[j]:ends[j]]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        raw = np.frombuffer(self.data, np.uint8)
        at = np.zeros(len(self.starts), np.uint64)
        to = np.zeros(len(self.starts), np.uint64)
        back = np.zeros(len(self.starts), np.uint64)
        carry = 0
        for lo in range(0, len(raw), BLOCK):
            part = raw[lo:lo + BLOCK].astype(np.uint64) + np.uint64(1)
            up = np.uint64(pow(BASE, lo, 1 << 64))
            sums = np.empty(len(part) + 1, np.uint64)
            sums[0] = carry
            np.multiply(part, _UP[:len(part)] * up, out=sums[1:])
            np.add.accumulate(sums, out=sums)
            a, b = np.searchsorted(self.starts, [lo, lo + BLOCK])
            at[a:b] = sums[self.starts[a:b] - lo]
            back[a:b] = (_DOWN[self.starts[a:b] - lo]
                         * np.uint64(pow(BASE, -lo, 1 << 64)))
            a, b = np.searchsorted(self.ends, [lo, lo + BLOCK])
            to[a:b] = sums[self.ends[a:b] - lo]
            carry = sums[-1]
        return mix((to - at) * back)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: list[str | None], separators: bytes, lower: bool = False) -> Words:
    """Find the words of every text; None has none."""
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(coded) + b" "
    if lower:
        data = data.translate(LOWER)
    table = np.ones(256, np.int8)
    table[list(separators)] = 0
    inside = table[np.frombuffer(data, np.uint8)]
    edges = np.diff(inside, prepend=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    begins = np.cumsum([0] + [len(c) + 1 for c in coded])
    return Words(data, starts, ends, np.searchsorted(starts, begins))


def grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; a run may cross
    from one text into the next, see :func:`whole`."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= np.uint64(BASE)
        out += hashes[k:k + n]
    return mix(out)


def whole(words: Words, width: int) -> np.ndarray:
    """Marks the runs of ``width`` words that lie in one text."""
    n = max(0, len(words.starts) - width + 1)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:n]
    return np.arange(n) + width <= ends


def chunks(texts: list[str | None], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` of about ``limit`` characters, so that arrays over
    their bytes stay small; a longer text gets a slice of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > limit:
            yield slice(begin, i)
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield slice(begin, len(texts))
