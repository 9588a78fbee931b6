"""The methods behind the corpus operators, apart from Spark."""

import os

import numpy as np
import pytest

from rentlens.llm import queries as Q
from rentlens.llm.fingerprints import BASES, BLOCK, Prefixes, code_points
from rentlens.llm.language import codewords
from rentlens.llm.near_duplicates import (Frequencies, band_keys, samples_per_band, shingles_of,
                                          similarity)
from rentlens.llm.packing import cut, plan_sequences
from rentlens.llm.sharding import permute
from rentlens.llm.token_files import SequenceReader, SequenceWriter
from rentlens.llm.toxicity import Lexicon


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_complete_and_reversible(n):
    places = permute(np.arange(n), n, seed=3)
    assert sorted(places) == list(range(n))
    assert list(permute(places, n, seed=3, back=True)) == list(range(n))


def test_codewords_differ_in_many_bits():
    for n, least in ((3, 2), (4, 4), (7, 32), (20, 10)):
        codes = codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart) >= least


def test_plan_uses_every_piece_and_wastes_little():
    rng = np.random.default_rng(1)
    counts = {int(k): int(v) for k, v in zip(*np.unique(rng.integers(1, 101, 5000),
                                                        return_counts=True))}
    plan = plan_sequences(counts, 100)
    assert plan.sequences <= 1.01 * sum(k * v for k, v in counts.items()) / 100 + 1
    spans = [(s, o, n) for n, v in counts.items()
             for s, o in zip(*plan.place(np.full(v, n), np.arange(v)))]
    ends = {}
    for s, o, n in sorted(spans):
        assert o == ends.get(s, 0)
        ends[s] = o + n
    assert len(ends) == plan.sequences and max(ends.values()) <= 100


def test_only_the_first_piece_is_short():
    assert cut(2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)]
    assert cut(1024, 1024) == [(0, 1024)] and cut(1, 1024) == [(0, 1)]


def test_lexicon_allows_one_slip_in_longer_terms():
    # Invented misspellings, also of first letters, stems and long words.
    lexicon = Lexicon(["idiot$", "scum$", "lowei", "pathet", "goodfornothing$"])
    for word, kind in (("idiot", 2), ("idio", 1), ("idxot", 1), ("iddiot", 1), ("idiots", 1),
                       ("ixxot", 0), ("scun", 0), ("loweinder", 2), ("lowen", 0), ("ediot", 1),
                       ("diot", 1), ("patetically", 1), ("bathetic", 1), ("patent", 0),
                       ("goodfornothing", 2), ("goodfornothng", 1), ("goodfornothings", 1), ("goodfor", 0)):
        assert lexicon.match(word) == kind, word


def test_common_extension():
    one, two = Prefixes(code_points("xxabcdefg")), Prefixes(code_points("abcdezz"))
    assert one.common(2, two, 0) == 5 and one.common(0, two, 0) == 0
    assert one.span(2, 7) == two.span(0, 5) and one.span(2, 8) != two.span(0, 6)


def test_prefix_hashes_of_a_text_longer_than_a_block():
    text = "".join(chr(97 + k * k % 23) for k in range(BLOCK + 999)) * 3
    hashes, period = Prefixes(code_points(text)), BLOCK + 999
    assert hashes.common(5, hashes, 5 + period) == 2 * period - 5
    changed = text[:2 * BLOCK] + "#" + text[2 * BLOCK + 1:]
    assert Prefixes(code_points(changed)).common(7, hashes, 7) == 2 * BLOCK - 7
    plain = [sum((ord(c) + 1) * pow(b, i, p) for i, c in enumerate(text[-50:])) % p
             for b, p in BASES]
    assert int(hashes.span(len(text) - 50, len(text))) == plain[0] << 31 ^ plain[1]


def test_samples_agree_as_often_as_weighted_sets_do():
    # Made-up pairs of texts that share nine of ten words; the shares of bands that
    # agree are averaged, as one pair has few bands.
    agree, expected = [], []
    for pair in range(120):
        words = [f"w{pair}x{k}" for k in range(400)]
        texts = [" ".join(words), " ".join(words[:360] + [f"v{k}" for k in range(40)])]
        s = shingles_of(texts)
        known = np.unique(s.hashes[::3])
        weights = Frequencies(known, np.full(len(known), 0.2))
        keys = band_keys(s, weights.weights(s), 5)
        agree.append((keys[0] == keys[1]).mean())
        expected.append(similarity(texts[:1], texts[1:], weights)[0] ** 5)
    # A band agrees if all of its samples do: 1,920 bands, a deviation of 0.011.
    assert 0.2 < np.mean(expected) < 0.6
    assert abs(np.mean(agree) - np.mean(expected)) < 0.04


def test_bands_follow_the_threshold():
    assert [samples_per_band(t) for t in (0.5, 0.7, 0.8, 1)] == [1, 3, 5, 10]
    for threshold in (0.2, 1.1):
        with pytest.raises(ValueError):
            samples_per_band(threshold)


def test_sequences_are_read_without_copying(tmp_path):
    out = SequenceWriter(str(tmp_path), 8, wide=False)
    docs = [(3, np.arange(5000)), (None, np.arange(3)), (9, np.arange(20))]
    for doc_id, ids in docs:
        out.add(doc_id, ids)
    path, n, tokens = out.close()
    reader = SequenceReader(str(tmp_path), path)
    assert (n, tokens) == (3, 5023)
    assert [(d, s, list(i)) for d, s, i in reader.texts()] == \
        [(3, 0, list(range(5000))), (None, 5000, [0, 1, 2]), (9, 5003, list(range(20)))]
    ids, mask = reader.sequence(627)
    assert not ids.flags.owndata and list(mask) == [True] * 7 + [False]


def test_held_out_accuracy(spark, sf01):
    rows = Q.document_languages(spark, sf01).where("held_out").select("doc_id", "lang_pred")
    docs = Q.documents(spark, sf01).select("doc_id", "lang").where("lang IS NOT NULL")
    pairs = rows.join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in pairs]) > 0.95
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).where("toxic IS NOT NULL")
    found = Q.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    bad = [r.score for r in found if r.toxic]
    good = [r.score for r in found if not r.toxic]
    assert np.mean([(a > b) + (a == b) / 2 for a in bad for b in good]) > 0.75
