"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned: words and stems that occur again and again in texts
marked toxic and clearly less often elsewhere. Its terms form a trie, and a Levenshtein
automaton runs over the trie, so one walk along a word compares it with every
term at once, with one slip allowed in longer terms. Each match is judged in
the window of words around it: quotation marks speak for a report about abuse,
further terms nearby for abuse itself. A logistic model weighs these signs.

Some scripts put no spaces between words. There a term may begin at any character,
so each character counts as the start of a word of up to MAX_STEM characters.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.stored import store

END = "$"
MIN_STEM, MAX_STEM = 4, 12
# Thai, Lao, Burmese, Khmer, Japanese syllables and Chinese characters.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30fa\u30fc-\u30ff"
            "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff")
MIN_UNSPACED = 2
SPACED_WORD = re.compile(r"\w+")
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
RUN = re.compile(f"[{UNSPACED}]{{1,{MAX_STEM}}}")
FUZZY_FROM = 5
CONTEXT = 8
QUOTES = re.compile("[\"“”„«»‹›「」『』]")
MEMORY = 1 << 19
# Signs and intercept of a model that learned nothing: every text scores 0.27.
UNTAUGHT = np.array([0, 0, 0, 0, 0, -1.0])


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    if is_spaced(text):
        return SPACED_WORD.findall(text)
    return [text[a:b] for a, b in places_of(text)]


def is_spaced(text: str) -> bool:
    return text.isascii() or not RUN.search(text)


def places_of(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each word of a lower-case text."""
    if is_spaced(text):
        yield from (m.span() for m in SPACED_WORD.finditer(text))
        return
    for m in WORD.finditer(text):
        run = RUN.match(text, m.start())
        yield run.span() if run else m.span()


def terms_of(word: str) -> set[str]:
    """The stems a word begins with, and the word itself where it has an end."""
    if RUN.match(word):
        return {word[:n] for n in range(MIN_UNSPACED, len(word) + 1)}
    ended = word + END
    return {ended} | {ended[:n] for n in range(MIN_STEM, min(len(ended), MAX_STEM) + 1)}


@dataclass
class Lexicon:
    """A trie of terms. A term ending in ``$`` is a whole word; any other is a
    stem and matches all words that begin with it."""

    terms: list[str]
    trie: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term in self.terms:
            node = 0
            for ch in term:
                if ch not in self.trie[node]:
                    self.trie.append({})
                    self.trie[node][ch] = len(self.trie) - 1
                node = self.trie[node][ch]
            self.ends[node] = term
        self._steps: dict[tuple[frozenset, str], frozenset] = {}
        self._known: dict[str, int] = {}

    def _step(self, states: frozenset, ch: str) -> frozenset:
        """States are (node, slips so far). The next character may fit, be
        wrong, be one too many, or follow one that is missing."""
        out = set()
        for node, slips in states:
            below = self.trie[node]
            if ch in below:
                out.add((below[ch], slips))
            if not slips:
                out.add((node, 1))
                for other, child in below.items():
                    if other != ch and other != END:
                        out.add((child, 1))
                        if ch in self.trie[child]:
                            out.add((self.trie[child][ch], 1))
        return frozenset(out)

    def match(self, word: str) -> int:
        """2 for a term as written, 1 for a longer term with one slip, else 0."""
        if (found := self._known.get(word)) is None:
            if len(self._known) >= MEMORY:
                self._known.clear()
            found = self._known[word] = self._walk(word)
        return found

    def _walk(self, word: str) -> int:
        states, best = frozenset([(0, 0)]), 0
        for ch in word + END:
            key = states, ch
            if (after := self._steps.get(key)) is None:
                if len(self._steps) >= MEMORY:
                    self._steps.clear()
                after = self._steps[key] = self._step(states, ch)
            states = after
            for node, slips in states:
                if node in self.ends:
                    term = self.ends[node]
                    if not slips:
                        return 2
                    if len(term) > FUZZY_FROM:
                        best = 1
            if not states:
                break
        return best

    def signs(self, text: str | None) -> np.ndarray:
        """Plain, misspelled, quoted and clustered matches, and their density."""
        text = (text or "").lower()
        words = words_of(text)
        hits = {w for w in set(words) if self.match(w)}
        if not hits:
            return np.zeros(5)
        at, spans = [], []
        for i, (a, b) in enumerate(places_of(text)):
            if text[a:b] in hits:
                at.append(i)
                spans.append((a, b))
        place = np.array(at)
        near = np.diff(place) <= CONTEXT
        cluster = np.append(near, False) | np.append(False, near)
        quoted = np.array([bool(QUOTES.search(text, max(0, a - 40), a)
                                and QUOTES.search(text, b, b + 40)) for a, b in spans])
        kind = np.array([self.match(text[a:b]) for a, b in spans])
        return np.array([np.log1p(((kind == 2) & ~quoted).sum()),
                         np.log1p(((kind == 1) & ~quoted).sum()), np.log1p(quoted.sum()),
                         np.log1p(cluster.sum()), 10 * len(at) / (len(words) + 10)])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.weights @ np.append(self.lexicon.signs(text), 1))))


def learn_terms(sample: DataFrame, min_texts: int = 5) -> list[str]:
    """Stems and words that mark toxic texts in ``sample`` (text, toxic).

    A term is at least e times as frequent in toxic texts as in others, and so
    clearly that chance would bring up less than one such term in all. Whether
    it is only quoted is for the other signs to tell. A term counts once per
    text, and texts that share their least word triple count as one, so that
    copies of a text do not make its words suspicious."""
    def stems(frames):
        for frame in frames:
            rows = []
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = words_of(text)
                triples = zip(words, words[1:], words[2:])
                copy = min((hash_text(" ".join(t)) for t in triples),
                           default=hash_text(" ".join(words)))
                found = set().union(*map(terms_of, set(words)))
                rows.append((copy, int(toxic), list(found)))
            yield pd.DataFrame(rows, columns=["copy", "toxic", "terms"])

    seen = sample.mapInPandas(stems, "copy long, toxic int, terms array<string>")
    once = store(seen.dropDuplicates(["copy", "toxic"]), "toxicity-terms")
    total = {r["toxic"]: r["count"] for r in once.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return []
    toxic = F.sum("toxic")
    counts = store(once.select("toxic", F.explode("terms").alias("term")).groupBy("term")
                   .agg(toxic.alias("bad"), (F.count("*") - toxic).alias("good"))
                   .where(F.col("bad") >= min_texts), "toxicity-counts")
    bad, good, both = F.col("bad"), F.col("good"), F.col("bad") + F.col("good")
    share = total[1] / (total[0] + total[1])
    odds = F.log((bad + 0.5) / (total[1] + 1)) - F.log((good + 0.5) / (total[0] + 1))
    # Twice the log likelihood ratio; chance exceeds x with a probability below exp(-x / 2).
    proof = 2 * (bad * F.log(bad / (both * share))
                 + good * F.log(F.greatest(good, F.lit(1)) / (both * (1 - share))))
    rows = (counts.withColumn("proof", proof)
            .where((odds > 1) & (F.col("proof") > 2 * np.log(max(1, counts.count())))).collect())
    return choose_terms({r["term"]: (r["bad"], r["proof"]) for r in rows})


def hash_text(text: str) -> int:
    """A hash that is the same in every Python process."""
    raw = text.encode("utf-8", "surrogatepass")
    return zlib.crc32(raw) << 31 | zlib.adler32(raw) >> 1


def choose_terms(found: dict[str, tuple[int, float]]) -> list[str]:
    """All whole words, and of the stems that contain each other the one with
    the best proof. ``found`` has the number of texts and the proof of each.

    A stem is spelled as far as nearly all of its texts agree, so that ``idio``
    becomes ``idiot``."""
    below: dict[str, list[str]] = {}
    for term in found:
        below.setdefault(term[:-1][:MAX_STEM], []).append(term)
    out = {term for term in found if term[-1] == END}
    stems, passed = set(), set()
    for term in sorted(found.keys() - out, key=lambda t: (-found[t][1], len(t), t)):
        if term in passed or any(term[:n] in stems for n in range(MIN_UNSPACED, len(term))):
            continue
        while longer := [t for t in below.get(term, ()) if found[t][0] >= 0.95 * found[term][0]]:
            term = longer[0]
        stems.add(term)
        passed.update(term[:n] for n in range(MIN_UNSPACED, len(term)))
    return sorted(out | stems)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 6000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Uses at most about ``per_label`` texts of each label, chosen by a hash of
    their id; scores still follow the ratio of the labels in the whole table.
    Null labels and texts teach nothing. Without any text labelled harmless there
    is nothing to tell toxic ones from, and every text gets the same low score."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    kept = [min(1.0, per_label / max(1, sizes.get(k, 0))) for k in (0, 1)]
    share = F.when(F.col("toxic") == 1, kept[1]).otherwise(kept[0])
    ticket = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    # At most a few times per_label pairs of numbers, whatever the tables' size.
    chosen = F.broadcast(known.where(ticket < share))
    sample = store(docs.select("doc_id", "text").where("text IS NOT NULL")
                   .join(chosen, "doc_id").repartition("doc_id"), "toxicity-sample")
    lexicon = Lexicon(learn_terms(sample))

    def signs(frames):
        for frame in frames:
            yield pd.DataFrame({"signs": [lexicon.signs(t) for t in frame["text"]],
                                "toxic": frame["toxic"]})

    rows = sample.mapInPandas(signs, "signs array<double>, toxic int").toPandas()
    if rows["toxic"].all():
        return ToxicityModel(lexicon, UNTAUGHT)
    weights = fit_logistic(np.stack(rows["signs"]), rows["toxic"].to_numpy(float))
    weights[-1] += np.log(kept[0] / kept[1])
    return ToxicityModel(lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    """A column with the score (0 to 1) of the whole ``text``; null and empty
    texts get the score of a text without any match."""
    sent = docs.sparkSession.sparkContext.broadcast((model.lexicon.terms, model.weights))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms, weights = sent.value
        ready = ToxicityModel(Lexicon(terms), weights)
        for texts in parts:
            yield texts.map(ready.score, na_action=None).astype(float)
    return score.asNondeterministic()(docs["text"])
