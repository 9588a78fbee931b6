"""Removal of passages that repeat an earlier passage word for word.

Every document is a reference, indexed by its non-overlapping blocks of ten
words, and a probe, with all of its runs of ten words. A repeat of twenty
words covers at least one whole block of the earlier text, so probes find all
of them. Hits are then extended: windows of twenty words around them are
compared exactly, and the windows that also start earlier, joined where they
overlap, are the maximal repeats.

Both comparisons bring equal hashes together. They travel as arrays, one for
each chunk of text and group of hashes, at a few bytes per word. A chunk sends
a hash once and settles its own repeats itself, so a passage that a third of
all documents share costs one entry per chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.stored import store
from rentlens.llm.words import WHITE_SPACE, chunks, grams, mix, split_words, whole

WINDOW = 20
BLOCK = WINDOW // 2
CHUNK = 4 << 20
# Text bytes whose hashes one task compares at a time.
GROUP_BYTES = 16 << 20
# Rows that a chunk of text sends at most; more parts are reached in two steps.
FAN = 512
SENT = "part int, hashes binary, ids binary, marks binary, sizes binary, places binary"
FOUND = "id long, mark long, near array<int>"
LAST = (1 << 63) - 1


def _planes(places: np.ndarray) -> bytes:
    """Low bytes first, then the higher ones, which are nearly all alike."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _places(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _row(part: int, hashes: bytes | None, doc, place, ids, marks) -> tuple:
    """Entries sorted by document, with each document named once."""
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    sizes = np.diff(np.append(first, len(doc))).astype("<u4")
    return (part, hashes, ids[doc[first]].tobytes(), marks[doc[first]].tobytes(),
            sizes.tobytes(), _planes(place))


def _deal(part, tags, doc, place, ids, marks):
    """One row for each part that occurs; entries must come document by document."""
    order = np.argsort(part, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(at):
            yield _row(int(part[at[0]]), None if tags is None else tags[at].tobytes(),
                       doc[at], place[at], ids, marks)


def _send(hashes, doc, place, ids, marks, parts: int, blocks: bool):
    """Entries of one chunk as rows for each part, and those settled here.

    With ``blocks``, hashes are only candidates: they shrink to 32 bits, of
    which the last tells reference blocks, and all local repeats are hits.
    Otherwise all but the first of equal windows are."""
    keys = (place, ids[doc], hashes) if blocks else (marks[doc], place, ids[doc], hashes)
    order = np.lexsort(keys)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    first = ~same[:-1]
    if not blocks:
        # Other texts with the id and place of the first are as early as it is.
        tied = ~_not_first(same[:-1], ids[doc][order], place[order])
        first |= tied & np.append(True, marks[doc][order[1:]] != marks[doc][order[:-1]])
    sent = np.sort(order[first])
    settled = np.sort(order[same[:-1] | same[1:]] if blocks else order[_not_first(
        same[:-1], ids[doc][order], place[order])])
    tags = hashes // np.uint64(parts)
    if blocks:
        aligned = place % BLOCK == 0
        # The one entry sent speaks for all equal ones.
        group = np.cumsum(~same[:-1]) - 1
        any_aligned = np.bincount(group, aligned[order]) > 0
        flags = np.empty(len(order), bool)
        flags[order] = any_aligned[group]
        tags = ((tags << np.uint64(1)) | flags).astype("<u4")
    part = (hashes % np.uint64(parts)).astype(np.int64)[sent]
    yield from _deal(part, tags[sent], doc[sent], place[sent], ids, marks)
    if len(settled):
        yield _row(int(hashes[0] % np.uint64(parts)), None, doc[settled], place[settled],
                   ids, marks)


def _not_first(same: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Of entries sorted by hash, id and place: those that come after the first
    of their hash. Rows that repeat an id and place do not."""
    begin = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    return same & ((ids != ids[begin]) | (places != places[begin]))


def _unpack(rows: pd.DataFrame):
    """Ids and marks of the documents in ``rows``; document and place of each entry."""
    ids, marks, sizes = (np.frombuffer(b"".join(rows[k]), t)
                         for k, t in (("ids", "<i8"), ("marks", "<i8"), ("sizes", "<u4")))
    places = np.concatenate([_places(p) for p in rows["places"]])
    return ids, marks, np.repeat(np.arange(len(ids)), sizes), places


def _spread(rows: pd.DataFrame, fine: int, blocks: bool):
    """Send entries of one part on to ``fine`` parts within it."""
    ids, marks, doc, places = _unpack(rows)
    tags = np.frombuffer(b"".join(rows["hashes"]), "<u4" if blocks else "<u8")
    part = int(rows["part"].iloc[0]) * fine + ((tags >> 1 if blocks else tags) % fine).astype(np.int64)
    return _deal(part, tags, doc, places, ids, marks)


def _meet(rows: pd.DataFrame, parts: int, blocks: bool):
    """Compare all entries of one part and send the hits on, by document."""
    ids, marks, doc, places = _unpack(rows)
    tags = np.frombuffer(b"".join(rows["hashes"]), "<u4" if blocks else "<u8")
    if blocks:
        order = np.argsort(tags, kind="stable")
        key = tags[order] >> 1
    else:
        order = np.lexsort((places, ids[doc], tags))
        key = tags[order]
    same = np.append(False, key[1:] == key[:-1])
    if blocks:
        group = np.cumsum(~same) - 1
        hit = (np.bincount(group) > 1) & (np.bincount(group, tags[order] & 1) > 0)
        found = np.sort(order[hit[group]])
    else:
        found = np.sort(order[_not_first(same, ids[doc][order], places[order])])
    return _return(doc[found], places[found], ids, marks, parts)


def _return(doc, places, ids, marks, parts: int):
    part = (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    return _deal(part[doc], None, doc, places, ids, marks)


def _gather(rows: pd.DataFrame) -> pa.RecordBatch:
    """All hits of each document as one list."""
    ids, marks, doc, places = _unpack(rows)
    order = np.lexsort((marks[doc], ids[doc]))
    id_, mark = ids[doc][order], marks[doc][order]
    first = np.flatnonzero(np.append(True, (id_[1:] != id_[:-1]) | (mark[1:] != mark[:-1])))
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()),
                                     pa.array(places[order].astype(np.int32)))
    return pa.record_batch([pa.array(id_[first]), pa.array(mark[first]), lists],
                           names=["id", "mark", "near"])


def _compare(docs: DataFrame, parts: int, blocks: bool, fan: int) -> DataFrame:
    """Places of ``docs`` (id, mark, text, near) whose run of words also occurs
    elsewhere (``blocks``) or starts earlier, by document.

    Without ``blocks`` only windows that hold one of the places ``near`` count."""
    width = BLOCK if blocks else WINDOW
    coarse = min(parts, fan)
    fine = -(-parts // coarse)
    parts = coarse * fine
    columns = [c.split()[0] for c in SENT.split(", ")]

    def send(frames):
        for frame in frames:
            ids = frame["id"].to_numpy(np.int64)
            marks = frame["mark"].to_numpy(np.int64)
            for cut in chunks(list(frame["text"]), CHUNK):
                words = split_words(list(frame["text"][cut]), WHITE_SPACE)
                use = whole(words, width)
                doc = words.text_of_word()[:len(use)]
                if not blocks:
                    use &= _around(words.first, frame["near"][cut], len(use))
                at = np.flatnonzero(use)
                if len(at):
                    hashes = grams(words.hashes(), width)[at]
                    yield pd.DataFrame(list(_send(
                        hashes, doc[at], at - words.first[doc[at]], ids[cut], marks[cut],
                        coarse, blocks)), columns=columns)

    def spread(frames):
        for frame in frames:
            settled = frame["hashes"].isna()
            done, waiting = frame[settled], frame[~settled]
            yield done.assign(part=done["part"] * fine)
            # As many rows at a time as hold the entries of a chunk.
            sizes = waiting["hashes"].str.len().cumsum() // CHUNK
            for _, rows in waiting.groupby(["part", sizes]):
                yield pd.DataFrame(list(_spread(rows, fine, blocks)), columns=columns)

    def meet(frames):
        waiting = []
        for frame in frames:
            settled = frame["hashes"].isna()
            for _, row in frame[settled].groupby(level=0):
                ids, marks, doc, places = _unpack(row)
                yield pd.DataFrame(list(_return(doc, places, ids, marks, parts)), columns=columns)
            waiting.append(frame[~settled])
        if waiting and len(rows := pd.concat(waiting)):
            yield pd.DataFrame(list(_meet(rows, parts, blocks)), columns=columns)

    def gather(batches):
        frames = [b.to_pandas() for b in batches if b.num_rows]
        if frames:
            yield _gather(pd.concat(frames))

    sent = docs.mapInPandas(send, SENT)
    if fine > 1:
        sent = sent.repartitionById(coarse, F.col("part")).mapInPandas(spread, SENT)
    return (sent.repartitionById(parts, F.col("part"))
            .mapInPandas(meet, SENT).repartitionById(parts, F.col("part"))
            .mapInArrow(gather, FOUND))


def _around(first: np.ndarray, near: pd.Series, n: int) -> np.ndarray:
    """Marks windows that hold a run of BLOCK words starting at a place in ``near``."""
    edges = np.zeros(n + WINDOW + 1, np.int64)
    places = np.concatenate([np.asarray(p, np.int64) + at for p, at in zip(near, first)]
                            or [np.zeros(0, np.int64)])
    np.add.at(edges, np.maximum(places - (WINDOW - BLOCK), 0), 1)
    np.add.at(edges, np.minimum(places + 1, n + WINDOW), -1)
    return np.cumsum(edges)[:n] > 0


def cut_words(text: str, places: np.ndarray | None) -> tuple[int, int, str]:
    """Remove the windows that start at ``places``. What is left keeps its
    layout, with one space where something was cut out."""
    words = split_words([text], WHITE_SPACE)
    n = len(words.starts)
    if places is None or not len(places):
        return n, 0, text
    edges = np.zeros(n + 1, np.int64)
    places = np.unique(places)
    edges[places] += 1
    edges[places + WINDOW] -= 1
    gone = np.cumsum(edges)[:n] > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    runs = [words.data[words.starts[a]:words.ends[b - 1]] for a, b in turns.reshape(-1, 2)]
    return n, int(gone.sum()), b" ".join(runs).decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame, group_bytes: int = GROUP_BYTES, fan: int = FAN) -> DataFrame:
    """Cut every word out of ``text`` that lies in a window of WINDOW words
    whose words also start earlier: in a document with a smaller ``doc_id``,
    or further up in the same one. All windows are judged on the given texts.

    Adds ``n_words`` and ``n_removed``; columns of these names are replaced.
    Words are separated by ASCII white space. Null texts stay null and have no
    words. Null ids come last. Rows with the same id count as one document,
    and rows that are equal in id and text keep and lose the same words."""
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(max(size // group_bytes + 1, 8))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id")
    rows = docs.select(key, F.xxhash64("text").alias("mark"), text.alias("text"))

    hits = store(_compare(rows, parts, True, fan), "block-hits")
    repeats = store(_compare(rows.join(hits, ["id", "mark"]), parts, False, fan), "repeats")

    @F.pandas_udf("n_words long, n_removed long, text string")
    def clean(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_words(t or "", p) for t, p in zip(texts, places)],
                            columns=["n_words", "n_removed", "text"])

    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    keyed = docs.withColumns({"_id": key, "_mark": F.xxhash64("text")})
    found = repeats.select(F.col("id").alias("_id"), F.col("mark").alias("_mark"),
                           F.col("near").alias("_near"))
    return (keyed.join(found, ["_id", "_mark"], "left")
            .withColumn("_clean", clean.asNondeterministic()("text", "_near"))
            .select(*others, F.when(F.col("text").isNotNull(), F.col("_clean.text")).alias("text"),
                    "_clean.n_words", "_clean.n_removed"))
