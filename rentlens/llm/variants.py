"""Spelling variants: words one edit apart, led to the most common form.

A word becomes a vector of letter-group counts. One inserted letter adds one to
a count, one deleted letter takes one away, and a replaced letter may do both,
so two words one edit apart differ by a surplus of one and a deficit of one at
most. Words stand in a trie whose levels are the groups. A search goes down
depth first while its budget lasts and compares the words it ends at.

The first levels of the trie are spent in Spark: words with the same first
counts share a block, and a word searches the blocks within its budget. The
more words there are, the more levels serve as the key, and a large block is
dealt to several tries, so that each stays small.
"""

from __future__ import annotations

from itertools import groupby
from operator import ne

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.stored import store

# Letters counted together, common ones first; all others form one more group.
GROUPS = ("e", "n", "i", "r", "s", "a", "t", "l", "o", "u", "d", "cm", "gh", "pbv", "fkw")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "A-Za-zÀ-ÿ"
TRIE_WORDS = 20_000
LEAF_WORDS = 16
PAIRS = 1 << 19
ENDS = 24
# What a row of a block is for: held in its trie, or a word to search for.
HELD, ASKS_OWN, ASKS_OTHERS = range(3)

_GROUP_OF = np.full(257, len(GROUPS), np.int64)
for _i, _letters in enumerate(GROUPS):
    _GROUP_OF[[ord(c) for c in _letters]] = _i
# One factor for each group, so that a change of counts is a change of the key.
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, len(GROUPS) + 1)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row for each word: its letters in each group."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    of_word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    width = len(GROUPS) + 1
    cells = of_word * width + _GROUP_OF[np.minimum(codes, 256)]
    return np.bincount(cells, minlength=len(words) * width).reshape(-1, width).astype(np.int32)


def block_keys(words: list[str], levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word, and the blocks to search for words one edit away:
    its own, those with one letter more, and those where a letter of an earlier
    group gave way to one of a later group (0 if the word has none). All other
    pairs are found from their other word."""
    counts = letter_counts(words)
    counts = np.hstack([counts[:, :levels], counts[:, levels:].sum(1, keepdims=True)])
    factors = _FACTORS[:levels + 1]
    own = (counts * factors).sum(1)
    near = [own, *(own + f for f in factors)]
    near += [np.where(counts[:, less] > 0, own - factors[less] + factors[more], 0)
             for more in range(levels + 1) for less in range(more)]
    return own, np.stack(near, 1)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(map(ne, a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) != 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:]


def word_ends(words: list[str], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last ``ENDS`` letters of each word, one byte each, the
    last ones backwards. Rows end in ``pad``, which is no letter."""
    def table(parts: list[str]) -> np.ndarray:
        raw = "".join(p[:ENDS].ljust(ENDS + 1, chr(pad)) for p in parts)
        codes = np.frombuffer(raw.encode("utf-32-le", "surrogatepass"), np.uint32)
        return codes.astype(np.uint8).reshape(-1, ENDS + 1)
    return table(words), table([w[:-ENDS - 1:-1] for w in words])


class Trie:
    """Words by letter-group counts. Sorted by their counts, the words below a
    node lie side by side, so a node is a range of rows and a depth."""

    def __init__(self, words: list[str]):
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts = counts[order]
        self.words = [words[i] for i in order]
        self.lengths = self.counts.sum(1)
        self.ends = word_ends(self.words, 0)

    def search(self, words: list[str]):
        """(index in ``words``, index in ``self.words``) of all pairs one edit apart."""
        wanted = letter_counts(words)
        lengths, ends = wanted.sum(1), word_ends(words, 1)
        everyone = np.arange(len(words))
        nodes = [(0, len(self.words), 0, everyone, 0 * everyone, 0 * everyone)]
        while nodes:
            lo, hi, depth, who, surplus, deficit = nodes.pop()
            if hi - lo <= LEAF_WORDS or depth == len(GROUPS):
                step = max(1, PAIRS // (hi - lo))
                for k in range(0, len(who), step):
                    part = slice(k, k + step)
                    apart = self.counts[lo:hi, depth:] - wanted[who[part], None, depth:]
                    i, j = np.nonzero(
                        (surplus[part, None] + np.maximum(apart, 0).sum(2) <= 1)
                        & (deficit[part, None] - np.minimum(apart, 0).sum(2) <= 1))
                    i, j = who[part][i], j + lo
                    # What two words share at both ends leaves out one letter at most.
                    alike = sum((mine[j] != theirs[i]).argmax(1)
                                for mine, theirs in zip(self.ends, ends))
                    longer = np.maximum(self.lengths[j], lengths[i])
                    maybe = (alike >= longer - 1) | (longer > ENDS)
                    for a, b in zip(i[maybe].tolist(), j[maybe].tolist()):
                        if one_edit(words[a], self.words[b]):
                            yield a, b
                continue
            column = self.counts[lo:hi, depth]
            begin = 0
            for end in np.flatnonzero(np.diff(column, append=-1)) + 1:
                apart = column[begin] - wanted[who, depth]
                more, less = surplus + np.maximum(apart, 0), deficit - np.minimum(apart, 0)
                alive = (more <= 1) & (less <= 1)
                if alive.any():
                    nodes.append((lo + begin, lo + end, depth + 1, who[alive], more[alive],
                                  less[alive]))
                begin = end


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of the Latin words of all texts, with A-Z in lower case.
    A word is a whole run of letters. Counts are added up before rows move."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{min_length},}})"))
    spelled = docs.select(F.explode(runs).alias("spelled")).groupBy("spelled").count()
    return (spelled.groupBy(F.translate("spelled", UPPER, LOWER).alias("word"))
            .agg(F.sum("count").alias("n")).where(F.col("n") >= min_count))


def near_words(words: DataFrame, trie_words: int = TRIE_WORDS) -> DataFrame:
    """``word``, the number of words one edit away and the most common of them
    (the first of equals), for each of ``words`` (word, n) that has any.

    Each word of ``words`` must be there once."""
    levels, many = 1, words.count()
    while levels < len(GROUPS) and many > trie_words * 3 ** (levels - 1):
        levels += 1

    def spread(frames):
        for frame in frames:
            own, near = block_keys(list(frame["word"]), levels)
            row, col = np.nonzero(near)
            asked = frame.take(row)
            yield pd.DataFrame({"key": own, "role": HELD, **frame})
            yield pd.DataFrame({"key": near[row, col], "role": np.where(col, ASKS_OTHERS, ASKS_OWN),
                                "word": asked["word"].array, "n": asked["n"].array})

    dealt = words.select("word", "n").mapInPandas(spread, "key long, role int, word string, n long")
    held = F.col("role") == HELD
    blocks = dealt.where(held).groupBy("key").agg(
        F.ceil(F.count(F.lit(1)) / trie_words).cast("int").alias("tries"))
    every = F.sequence(F.lit(0), F.col("tries") - 1)
    one = F.array(F.pmod(F.xxhash64("word"), "tries").cast("int"))
    rows = dealt.join(blocks, "key").select(
        "key", F.explode(F.when(held, one).otherwise(every)).alias("trie"), "role", "word", "n")

    def search(frames):
        block, words, sizes, trie = None, [], [], None
        for frame in frames:
            found, at = {}, 0

            def note(word, other, n):
                count, best = found.get(word, (0, (0, "")))
                found[word] = (count + 1, min(best, (-n, other)))

            for (key, number, role), run in groupby(zip(frame["key"], frame["trie"], frame["role"])):
                part = frame.iloc[at:at + sum(1 for _ in run)]
                at += len(part)
                if block != (key, number):
                    block, words, sizes, trie = (key, number), [], [], None
                if role == HELD:
                    words += list(part["word"])
                    sizes += list(part["n"])
                    continue
                if trie is None:
                    trie, n = Trie(words), dict(zip(words, sizes))
                asked, own_n = list(part["word"]), list(part["n"])
                for i, j in trie.search(asked):
                    other = trie.words[j]
                    note(asked[i], other, n[other])
                    if role == ASKS_OTHERS:
                        note(other, asked[i], own_n[i])
            yield pd.DataFrame([(w, c, -b[0], b[1]) for w, (c, b) in found.items()],
                               columns=["word", "n_near", "form_n", "form"])

    found = (rows.repartition("key", "trie").sortWithinPartitions("key", "trie", "role")
             .mapInPandas(search, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from ``word`` by its form,
    that form's form and so on, for ``forms`` (word, form) without circles.
    Every round doubles the way gone."""
    roots = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        above = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        after = store(roots.join(above, F.col("root") == F.col("_at"), "left").select(
            "word", F.coalesce("_next", "root").alias("root"),
            F.col("_next").isNotNull().alias("moved")), "roots")
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5,
                   ratio: int = 5) -> DataFrame:
    """``word``, its ``form``, its ``root``, ``n``, ``n_near`` and ``form_n``.

    A word's form is the most common word one edit away, if that is ``ratio``
    times as common or more; else it is null. The root is where the forms lead,
    or the word itself. Reads ``text`` only; null and empty texts have no words."""
    words = store(count_words(docs, min_length, min_count), "words")
    near = store(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c)
          for c in ("form", "form_n")]), "near-words")
    roots = follow_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
