"""Benchmark passages inside training documents, found by winnowing.

Every window of a benchmark item leaves one fingerprint, the smallest hash
among its shorter word runs. Documents keep the smallest hash of each of
their windows too, so any passage as long as a window shares a fingerprint.
Where fingerprints meet, the windows around are compared in full, and
neighbouring hits grow together into the whole shared passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.stored import store
from rentlens.llm.words import NOT_ALPHANUMERIC, chunks, grams, mix, split_words, whole

RESULT = "n_words long, n_hit long, spans array<long>, items array<string>"
FILTER_BITS = 20
TOP = np.uint64((1 << 64) - 1)


def _sliding(values: np.ndarray, width: int, keep) -> np.ndarray:
    """``keep`` (minimum or maximum) of each ``width`` neighbours."""
    n = len(values) - width + 1
    out = values[:n].copy()
    for k in range(1, width):
        keep(out, values[k:k + n], out=out)
    return out


@dataclass
class Windows:
    """All windows of one length: their hashes, sorted, with the items that
    hold each, and the fingerprints that lead to them."""

    length: int
    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray
    prints: np.ndarray
    near: np.ndarray

    @property
    def run(self) -> int:
        return (self.length + 1) // 2

    def find(self, hashes: np.ndarray, inside, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows that occur here, and their index."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if size < self.length:
            return none
        runs = np.where(inside(self.run), grams(hashes, self.run), TOP)
        span = self.length - self.run + 1
        least = _sliding(runs, span, np.minimum)
        # A run is a fingerprint if it is the least of any window around it.
        padded = np.concatenate([np.zeros(span - 1, np.uint64), least,
                                 np.zeros(span - 1, np.uint64)])
        kept = runs == _sliding(padded, span, np.maximum)
        at = np.flatnonzero(kept & self.near[runs & np.uint64((1 << FILTER_BITS) - 1)])
        at = at[np.isin(runs[at], self.prints)]
        if not len(at):
            return none
        starts = np.unique((at[:, None] - np.arange(span)).ravel())
        starts = starts[(starts >= 0) & (starts <= size - self.length)]
        starts = starts[inside(self.length)[starts]]
        full = np.zeros(len(starts), np.uint64)
        for k in range(self.length):
            full = full * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + k]
        full = mix(full)
        index = np.searchsorted(self.hashes, full)
        hit = self.hashes[np.minimum(index, len(self.hashes) - 1)] == full
        return starts[hit], index[hit]


def index_items(texts: list[str | None], window: int) -> list[Windows]:
    """Windows of ``window`` words; an item with fewer words is one window."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    hashes, sizes = words.hashes(), np.diff(words.first)
    out = []
    for length in sorted({min(int(n), window) for n in sizes if n}):
        mine = whole(words, length)
        owner = words.text_of_word()[:len(mine)]
        mine &= (sizes[owner] == length) | (length == window)
        at = np.flatnonzero(mine)
        full, run = grams(hashes, length)[at], (length + 1) // 2
        pairs = np.unique(np.array([full, owner[at].astype(np.uint64)]), axis=1)
        unique, first = np.unique(pairs[0], return_index=True)
        prints = np.unique(_sliding(grams(hashes, run), length - run + 1, np.minimum)[at])
        near = np.zeros(1 << FILTER_BITS, bool)
        near[prints & np.uint64((1 << FILTER_BITS) - 1)] = True
        out.append(Windows(length, unique, np.append(first, pairs.shape[1]),
                           pairs[1].astype(np.int64), prints, near))
    return out


def _merge(spans: np.ndarray) -> np.ndarray:
    """Sorted (start, end) pairs with overlapping and touching ones joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, -1)]])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_bytes: int = 64 << 20, name: str = "contamination") -> DataFrame:
    """Add a struct column: ``n_words``, ``n_hit`` words inside any benchmark
    window, the hit ``spans`` (start, end, start, ... in words) and the sorted
    ``items`` whose windows occur.

    Words are runs of digits, ASCII letters (case ignored) and all characters
    beyond ASCII. Null and empty texts have none; items without words match
    nothing; an item with a null id marks words but is not listed. The
    benchmark's distinct texts are compared with all documents in blocks of about
    ``block_bytes``, one after another. A column called ``name`` is replaced."""
    spark = docs.sparkSession
    # Items with one text share an entry, however many there are.
    items = (benchmark.where("text IS NOT NULL").groupBy("text")
             .agg(F.collect_set(F.col("item_id").cast("string")).alias("names")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    out = docs
    spans, found = F.array().cast("array<long>"), F.array().cast("array<string>")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(
            ([r["names"] for r in part], index_items([r["text"] for r in part], window)))
        out = out.withColumn(name, _scanner(sent).asNondeterministic()("text", spans, found))
        if blocks > 1:
            # The result is written, so tasks and executors hold one block at a time.
            out = store(out, "contamination")
            sent.unpersist()
        spans, found = F.col(f"{name}.spans"), F.col(f"{name}.items")
    return out


def _scanner(sent):
    """Compare texts with the block ``sent`` and add to what was found before."""
    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series, spans: pd.Series, found: pd.Series) -> pd.DataFrame:
        names, index = sent.value
        rows = []
        for cut in chunks(texts):
            rows += _scan(list(texts[cut]), list(spans[cut]), list(found[cut]), names, index)
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])
    return scan


def _scan(texts, spans, found, names, index) -> list[tuple]:
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    hashes, owner = words.hashes(), words.text_of_word()
    masks: dict[int, np.ndarray] = {}

    def inside(width: int) -> np.ndarray:
        if width not in masks:
            masks[width] = whole(words, width)
        return masks[width]

    hits: dict[int, list[np.ndarray]] = {}
    items: dict[int, set[str]] = {}
    for windows in index:
        starts, which = windows.find(hashes, inside, len(hashes))
        docs = owner[starts]
        for cut in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(docs)) + 1):
            if len(cut):
                doc = int(docs[cut[0]])
                at = starts[cut] - words.first[doc]
                hits.setdefault(doc, []).append(np.column_stack([at, at + windows.length]))
                held = {int(i) for w in np.unique(which[cut])
                        for i in windows.items[windows.first[w]:windows.first[w + 1]]}
                items.setdefault(doc, set()).update(n for i in held for n in names[i])
    out = []
    for doc, n in enumerate(np.diff(words.first)):
        all_spans = [np.asarray(spans[doc], np.int64).reshape(-1, 2), *hits.get(doc, [])]
        merged = np.concatenate(all_spans)
        if len(merged):
            merged = _merge(merged)
        out.append((int(n), int((merged[:, 1] - merged[:, 0]).sum()), merged.ravel(),
                    sorted({*found[doc], *items.get(doc, ())})))
    return out
