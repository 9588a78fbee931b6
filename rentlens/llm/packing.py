"""Packing of tokenized documents into sequences of fixed length.

Only lengths matter for packing, so the plan is made from the number of
pieces of each length: one row per length, however large the corpus. The plan
lists patterns of lengths that fill a sequence and how often each is used. A
piece then finds its place from its length and its rank among equal lengths.

Patterns follow best-two-fit: a sequence is filled greedily with the longest
pieces that fit; then its smallest piece gives way to two unpacked ones if
together they fill the widened gap more tightly.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.ordered import number_rows
from rentlens.llm.stored import store
from rentlens.llm.tokens import Tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RANKS = 1 << 44


def _largest(free: np.ndarray) -> np.ndarray:
    """For each length the greatest free length up to it, or 0."""
    at = np.arange(len(free))
    return np.maximum.accumulate(np.where(free > 0, at, 0))


def _fill(free: np.ndarray, capacity: int) -> list[int]:
    """One sequence from the free lengths, longest first."""
    free, chosen, gap = free.copy(), [], capacity
    while gap and (best := int(_largest(free[:gap + 1])[-1])):
        chosen.append(best)
        free[best] -= 1
        gap -= best
    if gap and len(chosen) > 1:
        room = gap + chosen[-1]
        first = np.flatnonzero(free[:room] > 0)
        second = _largest(free)[room - first]
        # A length with one piece left cannot be used twice.
        twice = (second == first) & (free[first] < 2)
        second[twice] = _largest(free)[first[twice] - 1]
        sums = np.where(second > 0, first + second, 0)
        if len(sums) and sums.max() > chosen[-1]:
            k = int(sums.argmax())
            chosen[-1:] = sorted((int(first[k]), int(second[k])), reverse=True)
    return sorted(chosen, reverse=True)


@dataclass
class Plan:
    """Where pieces go: entry ``i`` holds the ranks from ``keys[i]`` (length
    times RANKS plus rank) on, ``uses[i]`` of them in each sequence."""

    keys: np.ndarray
    uses: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length * RANKS + rank
        i = np.searchsorted(self.keys, key, "right") - 1
        k = key - self.keys[i]
        return self.sequence[i] + k // self.uses[i], self.offset[i] + k % self.uses[i] * length


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Best-two-fit over ``counts`` pieces of each length up to ``capacity``."""
    free = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        free[length] = n
    taken = np.zeros_like(free)
    entries, sequences = [], 0
    while free.any():
        lengths, uses = np.unique(_fill(free, capacity), return_counts=True)
        times = int((free[lengths] // uses).min())
        offset = 0
        for length, use in zip(lengths[::-1], uses[::-1]):
            entries.append((length * RANKS + taken[length], use, sequences, offset))
            offset += length * use
        free[lengths] -= uses * times
        taken[lengths] += uses * times
        sequences += times
    table = np.array(sorted(entries), np.int64).reshape(-1, 4)
    return Plan(*table.T, sequences)


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens. All but the first of a
    long document are full, so that only one piece needs company."""
    head = n % capacity or capacity
    return [(0, min(n, head)), *((at, capacity) for at in range(head, n, capacity))]


def encode_pieces(docs: DataFrame, tokenizer: Tokenizer, capacity: int, end: int,
                  with_ids: bool = False) -> DataFrame:
    """Tokens of each ``text`` followed by ``end``, cut into pieces; a null text
    is the end token alone. ``with_ids`` adds the token ids as an array."""
    encode = tokenizer.send(docs.sparkSession)

    def pieces(frames):
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].array, frame["text"]):
                ids = np.append(encode(text), np.uint32(end)).astype("<u4")
                for k, (at, n) in enumerate(cut(len(ids), capacity)):
                    part = ids[at:at + n]
                    rows.append((None if pd.isna(doc_id) else int(doc_id), k, at, n,
                                 zlib.crc32(part.tobytes()),
                                 *([part.astype(np.int32)] if with_ids else [])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            out = pd.DataFrame(rows, columns=names[:5 + with_ids])
            yield out.astype({"doc_id": "Int64"})

    schema = PIECES + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInPandas(pieces, schema)


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, capacity: int = 1024,
                   end: int = 2, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Reads ``doc_id`` and ``text`` only. Sequences are numbered from 0, and the
    pieces of each fill it from offset 0 without gaps."""
    pieces = store(encode_pieces(docs, tokenizer, capacity, end, with_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))
    before = np.zeros(capacity + 2, np.int64)
    for length, n in counts.items():
        before[length + 1] = n
    before = before.cumsum()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, row: pd.Series) -> pd.DataFrame:
        size = length.to_numpy()
        sequence, offset = plan.value.place(size, row.to_numpy() - before[size])
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = number_rows(pieces, "length", "doc_id", "piece", "ids_crc32")
    return (numbered.withColumn("_at", place.asNondeterministic()("length", "row"))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))
