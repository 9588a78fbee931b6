"""Near duplicates by consistent weighted sampling over word shingles.

A text is a weighted set: its runs of five words, each weighing its count
times its inverse document frequency. Improved consistent weighted sampling
draws samples that two texts share with a probability equal to their weighted
Jaccard similarity. Bands of samples bring similar texts together, and the
similarity itself decides.

Texts meet in buckets, of which some hold a large part of the corpus. There
each text is first compared with the one that has most in common with all.
Where a bucket still holds several groups, its texts are joined on their rarest
shingles, of which any two similar texts share one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.components import connected_components
from rentlens.llm.stored import store
from rentlens.llm.words import NOT_ALPHANUMERIC, chunks, grams, mix, split_words, whole

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 16
# Share of the pairs exactly at the threshold that may meet in no bucket.
MISSED = 0.002
# Shingles are counted in so many cells to tell rare ones.
CELLS = 1 << 20
# Shingles in fewer than one text in a hundred all get the full weight.
COMMON = 0.01
CHUNK = 1 << 20
ONE = float(1 << 64)


def digest(text: str) -> Column:
    return F.unhex(F.md5(text))


@dataclass
class Shingles:
    """Distinct shingles of several texts, ordered by text, with their counts."""

    text: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Where each text that has shingles begins."""
        return np.flatnonzero(np.diff(self.text, prepend=-1))


def shingles_of(texts: list[str | None]) -> Shingles:
    """Shingles of each text; one of fewer than five words is a single shingle."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    hashes, owner = words.hashes(), words.text_of_word()
    inside = whole(words, SHINGLE)
    found, text = grams(hashes, SHINGLE)[inside], owner[:len(inside)][inside]
    sizes = np.diff(words.first)
    for size in range(1, SHINGLE):
        at = words.first[:-1][sizes == size]
        if len(at):
            short = mix(grams(hashes, size)[at] + np.uint64(size))
            found, text = np.append(found, short), np.append(text, owner[at])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return Shingles(text[at], found[at], np.diff(np.append(at, len(found))))


@dataclass
class Frequencies:
    """Shares of texts that hold the common shingles, sorted by hash."""

    hashes: np.ndarray
    shares: np.ndarray

    def weights(self, s: Shingles) -> np.ndarray:
        idf = np.ones(len(s.hashes))
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, s.hashes), len(self.hashes) - 1)
            common = self.hashes[at] == s.hashes
            idf[common] = np.maximum(0.05, np.log(self.shares[at[common]]) / np.log(COMMON))
        return s.counts * idf


def _distinct_openings(s: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """The least shingle of each text, and the texts that come first with theirs."""
    least = s.hashes[s.first]
    return least, np.unique(least, return_index=True)[1]


def shingle_frequencies(docs: DataFrame) -> Frequencies:
    """Document frequencies of all shingles found in COMMON of the texts or more.

    Texts that share their least shingle count as one, or else the passages of
    a much-copied text would weigh less than the edits that tell copies apart.
    A shingle that is common overall reaches half that share in the groups of
    texts that hold most of its occurrences, so only such candidates are sent;
    there are at most 2 / COMMON times the shingles of an average text. They
    are then counted exactly."""
    spark = docs.sparkSession
    texts = docs.select("text").where("text IS NOT NULL")

    def candidates(frames):
        for frame in frames:
            for cut in chunks(list(frame["text"])):
                s = shingles_of(list(frame["text"][cut]))
                if not len(s.hashes):
                    continue
                _, once = _distinct_openings(s)
                sizes = np.diff(np.append(s.first, len(s.hashes)))
                kept = np.repeat(np.isin(np.arange(len(s.first)), once), sizes)
                hashes, n = np.unique(s.hashes[kept], return_counts=True)
                often = n >= max(1, COMMON / 2 * (cut.stop - cut.start))
                yield pd.DataFrame({"hash": hashes[often].view(np.int64), "n": n[often]})

    total = texts.count()
    rows = (texts.mapInPandas(candidates, "hash long, n long").groupBy("hash")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= max(2, COMMON / 2 * total))
            .select("hash").toPandas())
    sent = spark.sparkContext.broadcast(np.sort(rows["hash"].to_numpy(np.int64).view(np.uint64)))

    def occurrences(frames):
        for frame in frames:
            for cut in chunks(list(frame["text"])):
                s = shingles_of(list(frame["text"][cut]))
                if len(s.hashes):
                    sizes = np.diff(np.append(s.first, len(s.hashes)))
                    least = np.repeat(s.hashes[s.first], sizes)
                    common = np.isin(s.hashes, sent.value)
                    yield pd.DataFrame({"hash": s.hashes[common].view(np.int64),
                                        "least": least[common].view(np.int64)})

    if not len(rows):
        return Frequencies(np.zeros(0, np.uint64), np.zeros(0))
    exact = (texts.mapInPandas(occurrences, "hash long, least long").distinct()
             .groupBy("hash").count().where(F.col("count") >= COMMON * total).toPandas())
    hashes = exact["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Frequencies(hashes[order], exact["count"].to_numpy(float)[order] / total)


def _rescale(x: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
    """Sampling keys of shingles whose weight is not one.

    The method draws r and c from Gamma(2, 1) and b from [0, 1) for each
    shingle, and takes the least c exp(-r (t - b + 1)) with t = floor(ln w / r
    + b). At weight one that key is exponential, and so can be read straight
    off a hash; r, b and c follow from it and two more exponential draws."""
    key = -np.log1p(-(x.astype(float) + 0.5) / ONE * (1 - 1e-16))
    draw = [-np.log((mix(x + np.uint64(k)).astype(float) + 0.5) / ONE) for k in (1, 2)]
    c = key + draw[0]
    spread = np.log(c / key)
    r = spread + draw[1]
    b = 1 - spread / r
    t = np.floor(log_weight / r + b)
    moved = -np.expm1(-c * np.exp(-r * (t - b + 1)))
    return np.where(t == 0, x, np.minimum(moved * ONE, ONE * (1 - 1e-15)).astype(np.uint64))


def samples_per_band(threshold: float) -> int:
    """The most samples a band can join so that texts with a similarity of
    ``threshold`` still meet: more of them make smaller buckets."""
    fitting = [n for n in range(1, 11) if (1 - threshold ** n) ** BANDS <= MISSED]
    if threshold > 1 or not fitting:
        raise ValueError(f"A similarity from 0.33 to 1 can be searched for, not {threshold}")
    return fitting[-1]


def band_keys(s: Shingles, weights: np.ndarray, size: int) -> np.ndarray:
    """One row of BANDS hashes, each of ``size`` samples, for each text that has
    shingles."""
    first, other = s.first, np.flatnonzero(weights != 1)
    logs = np.log(weights[other])
    keys = np.zeros((len(first), BANDS), np.uint64)
    for k in range(BANDS * size):
        x = s.hashes * np.uint64(2 * k + 0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        if len(other):
            x[other] = _rescale(x[other], logs)
        keys[:, k // size] = mix(keys[:, k // size] + np.minimum.reduceat(x, first))
    return keys


def similarity(left: list[str], right: list[str], frequencies: Frequencies) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    sides = [shingles_of(left), shingles_of(right)]
    weights = [frequencies.weights(s) for s in sides]
    pair = np.concatenate([s.text for s in sides])
    hashes = np.concatenate([s.hashes for s in sides])
    w = np.concatenate(weights)
    order = np.lexsort((hashes, pair))
    pair, hashes, w = pair[order], hashes[order], w[order]
    same = np.flatnonzero((pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(pair[same], np.minimum(w[same], w[same + 1]), len(left))
    return shared / np.maximum(np.bincount(pair, w, len(left)) - shared, 1e-12)


def _verified(pairs: DataFrame, texts: DataFrame, frequencies, threshold: float) -> DataFrame:
    """The (node, leader) pairs whose texts are similar enough."""
    def compare(frames):
        for frame in frames:
            left, right = list(frame["text"]), list(frame["leader_text"])
            for cut in chunks([a + b for a, b in zip(left, right)]):
                alike = similarity(left[cut], right[cut], frequencies.value) >= threshold
                yield frame[["node", "leader"]][cut][alike]

    leaders = texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
    return store(pairs.join(texts, "node").join(leaders, "leader")
                 .select("node", "leader", "text", "leader_text")
                 .mapInPandas(compare, "node binary, leader binary"), "similar-texts")


def _links(bands: DataFrame, texts: DataFrame, frequencies, threshold: float) -> DataFrame:
    """Links between distinct texts that share a bucket and are similar."""
    members = bands.select("node", F.posexplode("bands").alias("band", "key"))
    sizes = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    crowded = store(members.join(sizes, ["band", "key"]), "crowded-buckets")
    central = crowded.groupBy("node").agg(F.sum("size").alias("centre"))
    near = store(texts.join(central, "node", "left_semi"), "candidate-texts")
    ranked = crowded.join(central, "node").select("node", "band", "key", "centre")
    leaders = ranked.groupBy("band", "key").agg(F.max_by("node", F.struct("centre", "node"))
                                                .alias("leader"))
    pairs = ranked.join(leaders, ["band", "key"]).where("node != leader")
    tried = store(pairs.select("node", "leader").distinct(), "pairs")
    links = _verified(tried, near, frequencies, threshold)

    # A bucket whose texts form several groups may hide links between them.
    roots = _roots(central, links)
    mixed = (crowded.where("size > 2").join(roots, "node").groupBy("band", "key")
             .agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed"))
    members = crowded.join(mixed, ["band", "key"], "left_semi").select("node").distinct()
    waiting = store(near.join(members, "node").join(roots, "node"), "waiting-texts")
    pairs = store(_rare_pairs(waiting, frequencies, threshold), "pairs")
    # One link joins two groups, so each text first tries its best partner in each.
    best = store(pairs.groupBy("node", "root").agg(F.max_by("leader", "shared").alias("leader"))
                 .select("node", "leader"), "pairs")
    links = links.union(_verified(best, near, frequencies, threshold))
    roots = store(_roots(central, links), "roots")
    others = roots.select(F.col("node").alias("leader"), F.col("root").alias("other"))
    left = (pairs.select("node", "leader").join(best, ["node", "leader"], "left_anti")
            .join(roots, "node").join(others, "leader").where("root != other")
            .select(F.least("node", "leader").alias("node"),
                    F.greatest("node", "leader").alias("leader")).distinct())
    return links.union(_verified(left, near, frequencies, threshold))


def _roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and the ``root`` of its group, which is itself if it has no link."""
    linked = connected_components(links.select(F.col("node").alias("a"),
                                               F.col("leader").alias("b")))
    return nodes.select("node").join(linked, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))


def _rare_pairs(texts: DataFrame, frequencies, threshold: float) -> DataFrame:
    """All pairs of ``texts`` (node, root, text) with different roots that may be
    similar: ``node``, ``leader``, the leader's ``root`` and the number of rare
    shingles they have ``shared``.

    Similar texts share threshold / (1 + threshold) of their joint weight. With
    the shingles of every text in one order, rare ones first, all they share lies
    at or behind the first shared one; so that one comes early in both texts, and
    earlier still in the lighter one. The order decides only how many pairs meet."""
    part = threshold / (1 + threshold) * (1 - 1e-9)

    def count(frames):
        for frame in frames:
            for cut in chunks(list(frame["text"])):
                cells = shingles_of(list(frame["text"][cut])).hashes % np.uint64(CELLS)
                cell, n = np.unique(cells.astype(np.int64), return_counts=True)
                yield pd.DataFrame({"cell": cell, "n": n})

    counted = (texts.select("text").mapInPandas(count, "cell long, n long").groupBy("cell")
               .agg(F.sum("n").alias("n")).toPandas())
    usual = np.zeros(CELLS, np.int64)
    usual[counted["cell"].to_numpy(np.int64)] = counted["n"]
    sent = texts.sparkSession.sparkContext.broadcast(usual)

    def rarest(frames):
        for frame in frames:
            for cut in chunks(list(frame["text"])):
                s = shingles_of(list(frame["text"][cut]))
                often = sent.value[(s.hashes % np.uint64(CELLS)).astype(np.int64)]
                order = np.lexsort((s.hashes, often, s.text))
                w = frequencies.value.weights(s)[order]
                sizes = np.diff(np.append(s.first, len(w)))
                total = np.repeat(np.add.reduceat(w, s.first), sizes)
                before = np.cumsum(w) - w
                rest = total - before + np.repeat(before[s.first], sizes)
                early = rest >= threshold * (1 - 1e-9) * total
                rows = frame[["node", "root"]][cut].iloc[s.text[early]]
                yield rows.assign(hash=s.hashes[order][early].view(np.int64),
                                  total=total[early], rest=rest[early])

    rows = store(texts.mapInPandas(
        rarest, "node binary, root binary, hash long, total double, rest double"), "rare-shingles")
    # Texts of the largest group around a shingle need not meet each other.
    groups = (rows.groupBy("hash", "root").count().groupBy("hash")
              .agg(F.max_by("root", "count").alias("top"), F.count("*").alias("groups"))
              .where("groups > 1").select("hash", "top"))
    rows = store(rows.join(groups, "hash").withColumn(
        "light", F.col("rest") >= 2 * part * F.col("total")), "shared-shingles")
    ours = rows.where("root != top").select("hash", "node", "light", F.col("root").alias("_root"),
                                            F.col("total").alias("_total"),
                                            F.col("rest").alias("_rest"))
    theirs = rows.select("hash", F.col("node").alias("leader"), "root", "total", "rest",
                         F.col("light").alias("_light"))
    fits = ((F.col("root") != F.col("_root"))
            & (F.least("rest", "_rest") >= part * (F.col("total") + F.col("_total"))))
    met = (ours.where("light").join(theirs, "hash").where(fits)
           .union(ours.where("NOT light").join(theirs.where("_light"), "hash").where(fits)))
    return met.groupBy("node", "leader", "root").agg(F.count("*").alias("shared"))


def _grouped(docs: DataFrame, threshold: float) -> DataFrame:
    """``doc_id``, ``node`` (the digest of the text) and ``root`` (the digest that
    stands for the group) per row; a text without words has neither digest."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    size = samples_per_band(threshold)
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(rows))

    @F.pandas_udf("array<long>")
    def sample(texts: pd.Series) -> pd.Series:
        out = []
        for cut in chunks(list(texts), CHUNK):
            s = shingles_of(list(texts[cut]))
            found: list = [None] * (cut.stop - cut.start)
            if len(s.hashes):
                keys = band_keys(s, frequencies.value.weights(s), size).view(np.int64)
                for at, row in zip(s.text[s.first], keys):
                    found[at] = row
            out += found
        return pd.Series(out)

    drawn = store(rows.select("doc_id", digest("text").alias("node"),
                              sample.asNondeterministic()("text").alias("bands")), "samples")
    # Equal texts are one node, so a text copied a million times is compared once.
    bands = drawn.where("bands IS NOT NULL").groupBy("node").agg(F.first("bands").alias("bands"))
    texts = (rows.withColumn("node", digest("text")).groupBy("node")
             .agg(F.first("text").alias("text")))
    links = _links(store(bands, "distinct-texts"), texts, frequencies, threshold)

    roots = connected_components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    groups = drawn.select("doc_id", F.when(F.col("bands").isNotNull(), F.col("node")).alias("node"))
    return store(groups.join(roots, "node", "left")
                 .select("doc_id", "node", F.coalesce("root", "node").alias("root")), "groups")


def group_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group_id``, the least ``doc_id`` of its group, per row.

    Texts belong together if they are equal, or if a chain of texts leads from
    one to the other whose neighbours have a similarity of ``threshold`` or more.
    Case and punctuation do not count. A text without words, empty or null, is
    no one's duplicate: its ``group_id`` is its own ``doc_id``. A row whose id
    is null takes part and gets the id of its group, if that has any."""
    groups = _grouped(docs, threshold)
    least = groups.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("group_id"))
    return groups.join(least, "root", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def without_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    The row with the least ``doc_id`` stays; a null id comes last. Rows are told
    apart by id and text together, so a repeated id costs no other text its
    place, and rows that agree in both count as one. Texts without words stay."""
    groups = _grouped(docs, threshold)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    first = groups.where("root IS NOT NULL").groupBy("root").agg(F.min(place).alias("first"))
    copies = (groups.join(first, "root").where(place != F.col("first"))
              .select(F.col("doc_id").alias("_id"), F.col("node").alias("_copy")).distinct())
    known = docs.withColumn("_node", digest("text"))
    return (known.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.col("_node") == F.col("_copy")), "left_anti")
            .dropDuplicates(["doc_id", "_node"]).select(docs.columns))
