"""Packing that keeps a mixture of sources in every sequence.

Each source is a queue of tokens in the order of its documents. Deficit
round-robin fills one sequence after another: in every turn a queue earns its
share of the sequence, gives as many whole tokens as it has earned, and carries
the rest to the next turn. Some queues give one token more to fill the
sequence and start the next turn in debt.

Shares are whole numbers of tokens over a cycle of sequences. No queue's debt
reaches a whole token, so all are even when a cycle ends, and the next one is
the same again. The plan therefore holds a few cycles and how often each is
repeated, however large the corpus. A document finds its places from the number
of tokens before it in its queue, in whatever task it lies.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.stored import store
from rentlens.llm.tokens import Tokenizer

ENCODED = ("doc_id long, source string, task int, before long, doc_tokens long, ids binary")
PIECES = ("doc_id long, source string, start long, length long, ids_crc32 long, "
          "doc_tokens long, sequence_id long, offset long")
TARGET_UNITS = 10 ** 9


@dataclass
class Cycle:
    """Sequences ``first`` to ``first + times * len(places) - 1``, by queue:
    ``begin`` tokens lie before them and each cycle takes ``quota``; ``taken``
    lists what a cycle took before each sequence, ``places`` where it goes."""

    first: int
    times: int
    begin: list[int]
    quota: list[int]
    taken: list[list[int]]
    places: list[list[int]]


def apportion(total: int, weights: list[int], left: list[int]) -> list[int]:
    """Split ``total`` in proportion to ``weights`` into whole numbers, none of
    them above ``left``; ``total`` is at most their sum."""
    quota, open_ = [0] * len(left), [i for i, n in enumerate(left) if n]
    while True:
        whole = sum(weights[i] for i in open_)
        dry = [i for i in open_ if weights[i] * total > left[i] * whole]
        if not dry:
            break
        for i in dry:
            quota[i] = left[i]
            total -= left[i]
        open_ = [i for i in open_ if i not in dry]
    for i in open_:
        quota[i] = weights[i] * total // whole
    by_rest = sorted(open_, key=lambda i: -(weights[i] * total % whole))
    for i in by_rest[:total - sum(quota[i] for i in open_)]:
        quota[i] += 1
    return quota


def round_robin(quota: list[int], turns: int) -> np.ndarray:
    """Tokens that each queue gives in each turn; ``quota`` over all turns, and
    equally many tokens in every turn."""
    earned = np.array(quota, np.int64)
    size = int(earned.sum()) // turns
    deficit = np.zeros_like(earned)             # in parts of a token, ``turns`` to one
    given = np.zeros((turns, len(quota)), np.int64)
    for take in given:
        deficit += earned
        take[:] = np.maximum(deficit // turns, 0)
        over = int(take.sum()) - size
        while over > 0:                         # made up for by queues in debt
            most = take.argmax()
            back = min(over, int(take[most]))
            take[most] -= back
            over -= back
        deficit -= take * turns
        if over < 0:
            more = np.argsort(-deficit, kind="stable")[:-over]
            take[more] += 1
            deficit[more] -= turns
    return given


def plan_mixture(tokens: list[int], size: int, targets: list[float] | None = None) -> list[Cycle]:
    """Cycles of full sequences of ``size`` tokens, then shorter ones for the rest.

    Without ``targets`` every sequence has the mixture of the whole corpus. With
    them it has that mixture until a queue is empty, then that of the others;
    queues with the target 0 wait for the rest. What is left in the end fills
    sequences whose lengths are powers of two."""
    left, used, cycles, first = list(tokens), [0] * len(tokens), [], 0
    longest = min(1024, max(1, (1 << 22) // max(1, len(tokens)) ** 2))
    while total := sum(left):
        weights = left if targets is None else [round(t * TARGET_UNITS) or 1 for t in targets]
        turns, length = 1, min(size, 1 << (total.bit_length() - 1))
        if total >= size:
            whole = sum(w for w, n in zip(weights, left) if n)
            until_dry = min(n * whole // (w * size) for w, n in zip(weights, left) if n)
            turns, length = max(1, min(longest, until_dry)), size
        quota = apportion(turns * length, weights, left)
        times = min(n // q for n, q in zip(left, quota) if q)
        given = round_robin(quota, turns)
        taken = np.vstack([np.zeros_like(given[:1]), given.cumsum(0)])
        cycles.append(Cycle(first, times, used, quota, taken.T.tolist(),
                            (given.cumsum(1) - given).T.tolist()))
        used = [u + q * times for u, q in zip(used, quota)]
        left = [n - q * times for n, q in zip(left, quota)]
        first += turns * times
    return cycles


def find_places(cycles: list[Cycle], begins: list[int], queue: int, at: int, n: int):
    """(length, sequence, offset) of each piece of the ``n`` tokens that follow
    the first ``at`` of a queue; ``begins`` are that queue's of all cycles."""
    while n:
        cycle = cycles[bisect_right(begins, at) - 1]
        round_, within = divmod(at - cycle.begin[queue], cycle.quota[queue])
        taken = cycle.taken[queue]
        turn = bisect_right(taken, within) - 1
        length = min(n, taken[turn + 1] - within)
        yield (length, cycle.first + round_ * (len(taken) - 1) + turn,
               cycle.places[queue][turn] + within - taken[turn])
        at += length
        n -= length


def encode_queues(docs: DataFrame, tokenizer: Tokenizer, end: int) -> DataFrame:
    """Token ids of every document, and how many tokens of its source lie
    before it in its task."""
    encode = tokenizer.send(docs.sparkSession)

    def run(batches):
        task, total = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            before, sizes, ids = [], [], []
            for source, text in zip(batch["source"].to_pylist(), batch["text"]):
                found = np.append(encode(text.as_py()), np.uint32(end)).astype("<u4")
                before.append(total[source])
                sizes.append(len(found))
                ids.append(found.tobytes())
                total[source] += len(found)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([task] * len(ids), pa.int32()),
                 pa.array(before, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(ids, pa.binary())],
                ["doc_id", "source", "task", "before", "doc_tokens", "ids"])

    return docs.mapInArrow(run, ENCODED)


def pack_mixture(docs: DataFrame, tokenizer: Tokenizer, size: int = 1024, end: int = 0,
                 targets: dict[str | None, float] | None = None,
                 with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Reads ``doc_id``, ``text`` and ``source``. A null text is the ``end`` token
    alone, and documents without a source are a source of their own. ``targets``
    gives sources their share of the tokens in a sequence (0 if not named), by
    default their share of the corpus. Documents are cut wherever a sequence
    ends. All sequences are full but the last few, whose lengths are powers of
    two. ``with_ids`` adds the token ids as an array. One number for each source
    visits the driver, so sources should be kinds of text, not single pages."""
    spark = docs.sparkSession
    stored = store(encode_queues(
        docs.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string")),
        tokenizer, end), "queues")
    tasks = store(stored.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n")), "tasks")
    totals = sorted(((r["source"], r["n"]) for r in
                     tasks.groupBy("source").agg(F.sum("n").alias("n")).collect()),
                    key=lambda r: (r[0] is not None, r[0]))
    queues = {source: i for i, (source, _) in enumerate(totals)}
    cycles = plan_mixture([n for _, n in totals], size,
                          None if targets is None else [targets.get(s, 0) for s, _ in totals])
    plan = spark.sparkContext.broadcast(
        (queues, cycles, [[c.begin[q] for c in cycles] for q in range(len(queues))]))

    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    begins = tasks.select(F.col("source").alias("_source"), F.col("task").alias("_task"),
                          F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_begin"))
    placed = stored.join(begins, (F.col("task") == F.col("_task"))
                         & F.col("source").eqNullSafe(F.col("_source")))

    def place(batches):
        queues, cycles, begins = plan.value
        for batch in batches:
            ids, at = batch["ids"], batch["at"].to_pylist()
            rows, pieces, crcs, parts = [], [], [], []
            for k, source in enumerate(batch["source"].to_pylist()):
                raw, start, q = memoryview(ids[k].as_buffer()), 0, queues[source]
                for length, sequence, offset in find_places(cycles, begins[q], q, at[k],
                                                            len(raw) // 4):
                    part = raw[4 * start:4 * (start + length)]
                    rows.append(k)
                    pieces.append((start, length, sequence, offset))
                    crcs.append(zlib.crc32(part))
                    if with_ids:
                        parts.append(np.frombuffer(part, "<i4"))
                    start += length
            start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 4).T
            own = batch.select(["doc_id", "source", "doc_tokens"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own["doc_id"], own["source"], pa.array(start), pa.array(length),
                 pa.array(crcs, pa.int64()), own["doc_tokens"], pa.array(sequence),
                 pa.array(offset), *([pa.array(parts, pa.list_(pa.int32()))] if with_ids else [])],
                [c.split()[0] for c in schema.split(", ")])

    schema = PIECES + ", ids array<int>" * with_ids
    return placed.select("doc_id", "source", "doc_tokens", "ids",
                         (F.col("before") + F.col("_begin")).alias("at")).mapInArrow(place, schema)
