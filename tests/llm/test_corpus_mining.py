"""Spelling variants, hard negatives and mixed sequences on small, odd rows."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm import variants
from rentlens.llm.hard_negatives import mine_hard_negatives
from rentlens.llm.mixture import find_places, pack_mixture, plan_mixture, round_robin
from rentlens.llm.tokens import Tokenizer


# -- spelling variants ----------------------------------------------------
def one_edit(a, b):
    ways = {a[:k] + a[k + 1:] for k in range(len(a))}
    back = {b[:k] + b[k + 1:] for k in range(len(b))}
    swapped = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return b in ways or a in back or swapped


@pytest.mark.parametrize("trie_words", [20_000, 7])
def test_near_words_equal_comparing_all_pairs(spark, trie_words):
    rng = random.Random(trie_words)
    words = {"".join(rng.choices("abeé", k=rng.randint(1, 5))) for _ in range(250)}
    # Long words, signs outside the letter groups, and many words with equal counts.
    words |= {"x" * 70, "x" * 71, "x" * 35 + "y" + "x" * 35, "漢字", "漢", "a b", "ab"}
    words |= {"".join(p) for p in ("abcde", "abced", "abdce", "badce", "abcdé")}
    n = {w: rng.randint(1, 40) for w in sorted(words)}
    table = spark.createDataFrame(list(n.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in variants.near_words(table, trie_words).collect()}
    for w in n:
        near = [v for v in n if one_edit(w, v)]
        best = min(((-n[v], v) for v in near), default=None)
        assert got.get(w) == (best and (len(near), best[1], -best[0])), w


def test_variants_lead_to_the_common_form(spark):
    # Made-up spellings: "strasse" is common, its variants are rare, and one of
    # them has a rarer variant of its own.
    counts = {"Strasse": 150, "strase": 6, "STRASE": 4, "strae": 99, "strasee": 30, "strasexe": 5,
              "lonely": 5, "fewer": 9, "seldom": 4}
    texts = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",), ("1 ... ß",)]
    got = {r.word: tuple(r)[1:] for r in variants.group_variants(
        spark.createDataFrame(texts, "text string")).collect()}
    assert got == {
        "strasse": (None, "strasse", 150, 2, None), "strase": ("strasse", "strasse", 10, 2, 150),
        "strasee": ("strasse", "strasse", 30, 3, 150), "strasexe": ("strasee", "strasse", 5, 1, 30),
        "lonely": (None, "lonely", 5, 0, None)}
    none = spark.createDataFrame([], "text string")
    assert variants.group_variants(none).count() == 0


# -- hard negatives -------------------------------------------------------
@pytest.mark.parametrize("dims", [3, 70])
def test_negatives_equal_scoring_all_rows(spark, dims):
    rng = np.random.default_rng(dims)
    rows = [(k, rng.integers(-3, 4, dims).tolist(), int(rng.integers(0, 3))) for k in range(300)]
    rows += [(300 + k, rows[k % 2][1], k % 3) for k in range(100)]      # many equal vectors
    odd = [(None, [1.0] * dims, 1), (900, None, 1), (901, [1.0] * dims, None), (902, [1.0], 1),
           (903, [None] * dims, 1), (904, [math.nan] * dims, 1), (905, [math.inf] * dims, 1),
           (906, [], 1), (907, [1e30] * dims, 1)]
    rows = [(i, [float(x) for x in v], lab, "clash") for i, v, lab in rows]
    table = spark.createDataFrame(rows + [(*r, "clash") for r in odd],
                                  "vec_id long, embedding array<float>, label int, rank string")
    got = mine_hard_negatives(table, F.col("vec_id") % 50 == 0, scale=2).collect()
    x, labels = np.array([r[1] for r in rows], np.int64) * 2, np.array([r[2] for r in rows])
    expected = []
    for i in range(0, 400, 50):
        score = x @ x[i]
        order = [k for k in np.lexsort((np.arange(400), -score)) if k != i]
        for p in [k for k in order if labels[k] == labels[i]][:5]:
            near = [k for k in order if labels[k] != labels[i]
                    and 30 * score[p] <= 100 * score[k] <= 90 * score[p]][:10]
            expected += [(i, p, n + 1, k, score[p], score[k]) for n, k in enumerate(near)]
    assert sorted(map(tuple, got)) == sorted(tuple(map(int, r)) for r in expected)
    assert mine_hard_negatives(table.where("vec_id > 900"), F.lit(True)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


# -- mixed sequences ------------------------------------------------------
def test_turns_are_full_and_never_a_token_off():
    rng = np.random.default_rng(3)
    for queues in (1, 2, 9, 40):
        quota = np.bincount(rng.choice(queues, 64 * 50, p=rng.dirichlet([0.3] * queues)),
                            minlength=queues)
        given = round_robin(list(quota), 64)
        assert (given >= 0).all() and (given.sum(1) == 50).all() and (given.sum(0) == quota).all()
        if queues < 10:
            due = np.arange(1, 65)[:, None] * quota / 64
            assert (given.cumsum(0) - due < 1 + 1e-9).all()


@pytest.mark.parametrize("targets", [None, [0.5, 0.5, 0]])
def test_sequences_keep_the_mixture(targets):
    tokens, size = [90_001, 30_007, 5], 100
    cycles, taken = plan_mixture(tokens, size, targets), defaultdict(Counter)
    for queue, n in enumerate(tokens):
        begins = [c.begin[queue] for c in cycles]
        for length, sequence, _ in find_places(cycles, begins, queue, 0, n):
            taken[sequence][queue] += length
    full = sum(tokens) // size
    assert all(taken[s].total() == size for s in range(full))
    assert sum(taken[s].total() for s in range(full, len(taken))) == sum(tokens) % size
    if targets is None:
        assert all(abs(taken[s][0] - 75) <= 1 for s in range(full))
    else:       # Half and half, until the second source is used up.
        assert all(taken[s][0] == taken[s][1] == 50 for s in range(600))
        assert all(taken[s][1] == 0 for s in range(601, full))


def test_pieces_cover_every_document_once(spark):
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["word " * 3000, "", None, "a b c", "a b c", "漢字 ½ <|endoftext|>"]
    rows = [(k if k != 3 else None, t, s, "x") for s in ("web", None, "books")
            for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length string")
    for df in (docs.repartition(5), docs.limit(0)):
        pieces = pack_mixture(df, tokenizer, 64, with_ids=True).collect()
        ends, whole = Counter(), defaultdict(int)
        for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends[r.sequence_id] and len(r.ids) == r.length
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            ends[r.sequence_id] += r.length
            whole[r.source] += r.length
        assert all(n == 64 or n & (n - 1) == 0 for n in ends.values())
        assert len(set(whole.values())) <= 1 and len(pieces) >= df.count()
