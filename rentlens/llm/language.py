"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a linear classifier over
hashed character n-grams tells the languages with a 1 from those with a 0. A
text goes to the language whose codeword costs least under the logistic loss
of all bits together, so a few wrong bits are outvoted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
BLOCK_CHARS = 1 << 19
RESULT = "language string, score double, ambiguous boolean"


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 per language. Up to seven languages get every way
    to part them in two; more get the best of some random codes."""
    if n < 2:
        return np.ones((n, 0))
    if n <= 7:
        return np.array([(1, *bits) for bits in product((-1, 1), repeat=n - 1)
                         if -1 in bits]).T
    rng = np.random.default_rng(n)
    width = 10 * int(np.ceil(np.log2(n)))
    codes = [rng.choice((-1, 1), (n, width)) for _ in range(200)]
    codes = [c[:, np.abs(c.sum(0)) < n] for c in codes]
    return max(codes, key=lambda c: -(c @ c.T - c.shape[1] * np.eye(n)).max())


def _buckets(text: str):
    """Hashed 1- to 3-grams of the lower-cased text, block by block."""
    text = text.lower()
    for at in range(0, len(text), BLOCK_CHARS):
        part = text[at:at + BLOCK_CHARS + 2].encode("utf-32-le", "surrogatepass")
        c = np.frombuffer(part, np.uint32)
        one = c * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ c[1:]) * np.uint32(0x85EBCA77)
        three = (two[:-1] ^ c[2:]) * np.uint32(0xC2B2AE3D)
        yield np.concatenate([one[:BLOCK_CHARS], two[:BLOCK_CHARS], three]) >> np.uint32(17)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        total, n = np.zeros(self.codes.shape[1]), 0
        for b in _buckets(text):
            total += self.weights[b].sum(0)
            n += len(b)
        # Neighbouring n-grams overlap, so evidence grows more slowly than their number.
        margins = total / np.sqrt(n)
        loss = np.logaddexp(0, -self.codes * margins).sum(1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(loss.argmin())
        return self.languages[best], float(share[best]), bool(share[best] < 0.75)


def fit_language_model(docs: DataFrame, per_language: int = 4000) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of labelled rows.

    At most about ``per_language`` rows of each language are used, chosen by a
    hash of the text, so the result does not depend on how rows are stored.
    Rows with a null in either column teach nothing; no rows give a model that
    answers ``und``."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], codewords(0), np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items()
                           for x in (k, min(1.0, per_language / n))])
    ticket = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = known.where(ticket < share[F.col("lang")])

    def profiles(frames):
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                seen = list(_buckets(text))
                if seen:
                    counts = sum(np.bincount(b, minlength=BUCKETS) for b in seen)
                    sums.setdefault(lang, np.zeros(BUCKETS))
                    sums[lang] += counts / counts.sum()
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "weight": total[used]})

    rows = (sample.mapInPandas(profiles, "lang string, bucket int, weight double")
            .groupBy("lang", "bucket").agg(F.sum("weight").alias("weight")).toPandas())
    languages = sorted(set(rows["lang"]))
    profile = np.zeros((len(languages), BUCKETS))
    profile[[languages.index(x) for x in rows["lang"]], rows["bucket"]] = rows["weight"]
    profile /= np.maximum(profile.sum(1, keepdims=True), 1e-12)
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    for bit, column in enumerate(codes.T):
        yes, no = profile[column > 0].mean(0), profile[column < 0].mean(0)
        weights[:, bit] = np.log((yes + 1e-5) / (no + 1e-5))
    return LanguageModel(languages, codes, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> Column:
    """A struct column (language, score, ambiguous) for the whole ``text``.

    ``und`` with score 0 stands for a null text and for one without letters."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def classify(texts: pd.Series) -> pd.DataFrame:
        found = [sent.value.classify(t) for t in texts]
        return pd.DataFrame(found, columns=["language", "score", "ambiguous"])
    return classify.asNondeterministic()(docs["text"])
