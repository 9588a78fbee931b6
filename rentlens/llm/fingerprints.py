"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text answer in constant time whether two
spans are equal, and by binary search how far two texts agree from given
positions. A fingerprint keeps the hash of the whole text and short marks of
some prefixes and suffixes, with lengths in geometric steps, so two
fingerprints alone tell about how much two texts share at their ends.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two primes below 2^31 keep products within 64 bits; together they give 62 bits.
PRIMES = np.array([[2147483647], [2147483629]], np.uint64)
BASES = ((1_103_515_245, 2_147_483_647), (1_220_703_125, 2_147_483_629))
# Code points hashed at a time: only the hashes grow with a text, not the steps to them.
BLOCK = 1 << 16
GRID = np.unique(np.floor(2 ** (np.arange(0, 31 * 4) / 4)).astype(np.int64))
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def _powers(step: int, n: int) -> np.ndarray:
    """The first ``n`` powers of both bases to the ``step``."""
    out = np.ones((2, 1), np.uint64)
    while (k := out.shape[1]) < n:
        more = np.array([[pow(b, step * k, p)] for b, p in BASES], np.uint64)
        out = np.hstack([out, out * more % PRIMES])
    return out[:, :n]


UP, DOWN = _powers(1, BLOCK), _powers(-1, BLOCK)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Prefixes:
    """Hashes of all prefixes of a sequence of code points."""

    def __init__(self, codes: np.ndarray) -> None:
        self.n = len(codes)
        blocks = self.n // BLOCK + 1
        self.down = _powers(-BLOCK, blocks)
        self.sums = np.zeros((2, self.n + 1), np.uint32)
        for at, up in zip(range(0, self.n, BLOCK), _powers(BLOCK, blocks).T):
            part = codes[at:at + BLOCK].astype(np.uint64) + np.uint64(1)
            terms = part * UP[:, :len(part)] % PRIMES
            if at:
                terms = terms * up[:, None] % PRIMES
            terms[:, 0] += self.sums[:, at]
            self.sums[:, at + 1:at + 1 + len(part)] = np.cumsum(terms, axis=1) % PRIMES

    def span(self, start, end) -> np.ndarray:
        """Hash of the span, independent of where it starts."""
        primes = PRIMES[:, 0].reshape(-1, *[1] * np.ndim(end))
        back = DOWN[:, start % BLOCK] * self.down[:, start // BLOCK] % primes
        both = (self.sums[:, end] + primes - self.sums[:, start]) * back % primes
        return (both[0] << np.uint64(31)) ^ both[1]

    def common(self, at: int, other: "Prefixes", other_at: int) -> int:
        """How many code points agree from the two positions on."""
        low, high = 0, min(self.n - at, other.n - other_at)
        while low < high:
            mid = (low + high + 1) // 2
            if self.span(at, at + mid) == other.span(other_at, other_at + mid):
                low = mid
            else:
                high = mid - 1
        return low

    def fingerprint(self) -> str:
        """Length, whole hash, then 16-bit marks of prefixes and of suffixes."""
        lengths = GRID[GRID <= self.n]
        starts = np.append(np.zeros_like(lengths), self.n - lengths)
        marks = self.span(starts, np.append(lengths, np.full_like(lengths, self.n)))
        short = (marks ^ (marks >> np.uint64(31))).astype("<u2").tobytes()
        return (f"{self.n:x}.{int(self.span(0, self.n)):016x}."
                f"{base64.b64encode(short).decode()}")


def likeness(a: str, b: str) -> float:
    """Share of the longer text that both fingerprints' texts have in common
    at their two ends, rounded down to the marks: 1 for equal texts."""
    n, whole, marks = a.split(".")
    m, other_whole, other_marks = b.split(".")
    if (n, whole) == (m, other_whole):
        return 1.0
    n, m = int(n, 16), int(m, 16)
    one = np.frombuffer(base64.b64decode(marks), "<u2").reshape(2, -1)
    two = np.frombuffer(base64.b64decode(other_marks), "<u2").reshape(2, -1)
    shared = 0
    for mine, its in zip(one, two):
        low, high = 0, min(len(mine), len(its))
        while low < high:
            mid = (low + high + 1) // 2
            low, high = (mid, high) if mine[mid - 1] == its[mid - 1] else (low, mid - 1)
        shared += int(GRID[low - 1]) if low else 0
    return min(shared, n, m) / max(n, m)


def replace_end(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the next one's start."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _compare(frame_rows, following) -> tuple:
    doc_id, text, mark = frame_rows
    edited = replace_end(text, following[1])
    edited_mark = Prefixes(code_points(edited)).fingerprint()
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            mark, edited_mark, likeness(mark, edited_mark), likeness(mark, following[2]))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every ``text`` and an edited version that ends like the next.

    The next document is the one with the next smaller ``doc_id``; the first
    follows the last, and a single document follows itself. A null text counts
    as empty; null ids come last, and equal ids are ordered by their text.

    Documents are dealt out by ranges of ids. The first of each range is also
    sent to the range before it, so that every document meets its successor in
    one task and whole texts are moved once."""
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(sorted(set(rows.select(F.percentile_approx(
        "key", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0] or [])))

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "right").astype(np.int32))

    tops = sorted(tuple(r) for r in rows.select("key").groupBy(part_of("key").alias("part"))
                  .agg(F.max("key")).collect())
    # The greatest id of a part is wanted by the part above; that of the top one by the lowest.
    wanted = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, keys.to_numpy(), "right")
        return pd.Series([[p, wanted[k]] if k in wanted else [p] for p, k in zip(own, keys)])

    sent = (rows.select("doc_id", "text", "key",
                        F.posexplode(places.asNondeterministic()("key")).alias("guest", "part"))
            .repartitionById(len(cuts) + 1, F.col("part"))
            .sortWithinPartitions("guest", F.desc("key"), F.xxhash64("text"), "text"))

    def walk(frames):
        before, guest_seen = None, False
        for frame in frames:
            out = []
            for doc_id, text, guest in zip(frame["doc_id"].array, frame["text"], frame["guest"]):
                if guest_seen:
                    break
                mark = Prefixes(code_points(text)).fingerprint()
                row = (None if pd.isna(doc_id) else int(doc_id), text, mark)
                if before is not None:
                    out.append(_compare(before, row))
                before, guest_seen = row, bool(guest)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")]
                               ).astype({"doc_id": "Int64"})

    return sent.select("doc_id", "text", "guest").mapInPandas(walk, RESULT)
