"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of whole-number vectors. Most are never computed.
Vectors are rotated at random and written as one-bit codes: the signs of the
vector, how well they align with it, then the same for what they leave over. The
popcount of two codes gives their inner product, and the stored alignments turn
a few of these into an estimate. The Cauchy-Schwarz inequality bounds what the
codes left over, so the true score lies in a known interval. Only rows whose
interval may still reach the result are scored.

Anchors are searched in blocks of bounded size, each against all rows. Every
task keeps the best rows it has met, and only those move.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.ordered import number_rows
from rentlens.llm.stored import empty, store

CODES = 6
FIRST = 2                   # codes that all rows are estimated from
BLOCK_NUMBERS = 1 << 20     # vector components in a block of anchors
TILE = 1 << 19              # pairs estimated at once
LIMIT = 1 << 26             # components must be smaller, so that scores fit 64 bits
ENCODED = "id long, label long, vector binary, signs binary, lengths binary"
FOUND = "anchor long, slot int, id long, score long"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, "
          "positive_score long, negative_score long")


@dataclass
class Codes:
    """Rows with their vectors, and per code a row of 64-bit sign words, the
    alignments and the length of what the codes so far leave over."""

    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    signs: np.ndarray       # (codes, rows, words)
    along: np.ndarray       # (codes, rows)
    over: np.ndarray        # (codes, rows)
    norm: np.ndarray

    @staticmethod
    def read(batch, dims: int) -> Codes:
        def table(name, kind):
            flat = np.frombuffer(b"".join(batch[name].to_pylist()), kind)
            return flat.reshape(len(batch["id"]), -1)
        signs = table("signs", np.uint64).reshape(len(batch["id"]), CODES, -1)
        lengths = table("lengths", np.float64).T
        return Codes(np.asarray(batch["id"]), np.asarray(batch["label"]),
                     table("vector", "<i4").reshape(-1, dims),
                     np.ascontiguousarray(signs.transpose(1, 0, 2)),
                     np.ascontiguousarray(lengths[:CODES]),
                     np.ascontiguousarray(lengths[CODES:2 * CODES]), lengths[-1].copy())

    def part(self, rows: slice) -> Codes:
        return Codes(self.id[rows], self.label[rows], self.vector[rows], self.signs[:, rows],
                     self.along[:, rows], self.over[:, rows], self.norm[rows])


def encode(vectors: np.ndarray, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sign words (rows, codes, words) and, per row, the alignments, the lengths
    left over and the length of the vector."""
    rows, dims = vectors.shape
    wide = -(-dims // 64) * 64
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((wide, wide)))[0]
    rest = vectors @ turn[:dims]
    signs, along, over = [], [], []
    for _ in range(CODES):
        up = rest >= 0
        size = np.abs(rest).mean(1)
        rest -= np.where(up, size[:, None], -size[:, None])
        signs.append(np.packbits(up, axis=1).view(np.uint64))
        along.append(size)
        over.append(np.linalg.norm(rest, axis=1))
    norm = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return np.stack(signs, 1), np.stack([*along, *over, norm], 1)


def encode_rows(rows: DataFrame, scale: float, dims: int) -> DataFrame:
    """``rows`` (id, label, embedding) as codes, with components floor(scale * x)."""
    def run(batches):
        for batch in batches:
            x = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            whole = np.floor(scale * x.astype(np.float64))
            signs, lengths = encode(whole)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"],
                 *(pa.array([r.tobytes() for r in part], pa.binary())
                   for part in (whole.astype("<i4"), signs, lengths))],
                [c.split()[0] for c in ENCODED.split(", ")])

    return rows.mapInArrow(run, ENCODED)


class Best:
    """The ``keep`` highest scores of each anchor and slot, ties to the least id.
    A slot takes scores from ``least`` to ``most``."""

    def __init__(self, least: np.ndarray, most: np.ndarray, keep: int):
        self.least, self.most, self.keep = least, most, keep
        self.bar = least.astype(np.float64)     # what a new score must reach
        self.rows = [np.zeros((3, 0), np.int64)] * least.shape[1]   # anchor, id, score

    def wanted(self, anchor, low, high) -> np.ndarray:
        """Marks the pairs whose interval may hold a score for some slot."""
        return np.logical_or.reduce([(high >= self.bar[anchor, s]) & (low <= self.most[anchor, s])
                                     for s in range(self.bar.shape[1])])

    def add(self, anchor, ids, score) -> None:
        for s in range(self.bar.shape[1]):
            fits = (score >= self.bar[anchor, s]) & (score <= self.most[anchor, s])
            if not fits.any():
                continue
            rows = np.hstack([self.rows[s], np.stack([anchor, ids, score])[:, fits]])
            rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
            begins = np.searchsorted(rows[0], rows[0])
            rank = np.arange(rows.shape[1]) - begins
            self.rows[s] = rows[:, rank < self.keep]
            last = rows[:, rank == self.keep - 1]
            self.bar[last[0], s] = last[2]


def estimate(a: Codes, i, b: Codes, j, code: int) -> np.ndarray:
    """Inner products of one code of ``b[j]`` with all codes of ``a[i]``."""
    wide, total = 64 * a.signs.shape[2], 0
    for k in range(CODES):
        apart = np.bitwise_count(a.signs[k][i] ^ b.signs[code][j]).sum(-1, dtype=np.int32) \
            if a.signs.shape[2] > 1 else np.bitwise_count(a.signs[k][i] ^ b.signs[code][j])[..., 0]
        total = total + a.along[k][i] * (wide - 2.0 * apart)
    return total * b.along[code][j]


def scan(anchors: Codes, rows: Codes, best: Best, same_label: bool) -> None:
    """Add the scores of ``rows`` that ``best`` may need."""
    # All codes of the anchor, so its own remainder is small.
    own = anchors.over[CODES - 1]
    height = max(1, TILE // max(1, len(rows.id)))
    for top in range(0, len(anchors.id), height):
        i = np.arange(top, min(top + height, len(anchors.id)))
        alike = anchors.label[i, None] == rows.label
        allowed = (alike == same_label) & (anchors.id[i, None] != rows.id)
        i, j = np.nonzero(allowed)
        i += top
        guess = np.zeros(len(i))
        for code in range(CODES):
            guess = guess + estimate(anchors, i, rows, j, code)
            if code + 1 < FIRST:
                continue
            left = rows.over[code][j]
            # |<x, q> - guess| <= |x left over| |q| + |x in codes| |q left over|
            error = 1e-6 + (1 + 1e-9) * (left * anchors.norm[i] + (rows.norm[j] + left) * own[i])
            stays = best.wanted(i, guess - error, guess + error)
            i, j, guess = i[stays], j[stays], guess[stays]
        for k in range(0, len(i), TILE // 8):
            part = slice(k, k + TILE // 8)
            score = np.einsum("ij,ij->i", anchors.vector[i[part]], rows.vector[j[part]],
                              dtype=np.int64)
            best.add(i[part], rows.id[j[part]], score)


def search(stored: DataFrame, anchors: Codes, dims: int, least: np.ndarray, most: np.ndarray,
           keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best rows of ``stored`` for each anchor and slot, ranked."""
    sent = stored.sparkSession.sparkContext.broadcast((anchors, least, most))

    def run(batches):
        anchors, least, most = sent.value
        best, step = Best(least, most, keep), 64
        for batch in batches:
            rows, at = Codes.read(batch, dims), 0
            while at < len(rows.id):            # few rows first, to raise the bar early
                scan(anchors, rows.part(slice(at, at + step)), best, same_label)
                at += step
                step = min(2 * step, 4096)
        for slot, (anchor, ids, score) in enumerate(best.rows):
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(np.full(len(ids), slot, np.int32)), pa.array(ids),
                 pa.array(score)], ["anchor", "slot", "id", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (stored.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= keep))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, scale: float = 256,
                        positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and positive, the best negatives within a range of scores.

    ``rows`` holds ``vec_id``, ``embedding`` and a whole-number ``label``;
    ``is_anchor`` marks the rows to search for. Scores are inner products of
    ``floor(scale * x)``; higher is better, ties go to the smaller ``vec_id``. The
    positives are the first ``positives`` rows of the anchor's label with another
    id; their negatives are rows of other labels that score between the two
    ``percent`` of the positive.

    Rows with a null id, label, vector or component take no part, nor do those
    with a component that is not finite or not below 2^26 when scaled, or with
    another length than most vectors. Rows that repeat an id count one by one."""
    spark = rows.sparkSession
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LIMIT,
                                                      F.lit(False)))
    rows = rows.withColumn("_anchor", is_anchor).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        "embedding", "_anchor").where("id IS NOT NULL AND label IS NOT NULL").where(
            fine & (F.size("embedding") > 0))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    if common is None:
        return empty(spark, RESULT)
    dims = common["n"]
    rows = rows.where(F.size("embedding") == dims)
    stored = store(encode_rows(rows.select("id", "label", "embedding"), scale, dims), "codes")
    anchors = number_rows(encode_rows(rows.where("_anchor").select("id", "label", "embedding"),
                                      scale, dims), "id", "label")
    size = max(1, BLOCK_NUMBERS // dims)
    results = []
    for first in range(0, anchors.count(), size):
        block = anchors.where(F.col("row").between(first, first + size - 1)).drop("row")
        codes = Codes.read(pa.Table.from_pandas(block.toPandas()), dims)
        n = len(codes.id)
        every = np.iinfo(np.int64)
        near = store(search(stored, codes, dims, np.full((n, 1), every.min),
                            np.full((n, 1), every.max), positives, True), "positives")
        # One row for each anchor of the block and positive.
        found = near.toPandas()
        least, most = (np.full((n, positives), v) for v in (every.max, every.min))
        at, slot, score = (found[c].to_numpy() for c in ("anchor", "rank", "score"))
        least[at, slot - 1] = -(-percent[0] * score // 100)
        most[at, slot - 1] = percent[1] * score // 100
        hard = search(stored, codes, dims, least, most, negatives, False)
        ids = spark.createDataFrame(pd.DataFrame({"anchor": np.arange(n), "anchor_id": codes.id}))
        positive = near.select("anchor", (F.col("rank") - 1).alias("slot"),
                               F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        results.append(store(
            hard.join(positive, ["anchor", "slot"]).join(ids, "anchor").select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    out = results[0] if results else empty(spark, RESULT)
    for more in results[1:]:
        out = out.union(more)
    return out
