"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton over folded text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED = 12000  # labelled texts that the lexicon is learned from
TERMS = 5000  # terms it may have
STEMS = 200_000  # word beginnings considered, the most frequent in toxic texts
STEM = (3, 12)  # shortest and longest term, in characters
SUPPORT = 4  # toxic texts that a term must occur in
LIFT = 3.0  # log odds from which a term is kept

# Letters of other scripts that look like Latin ones.
_LOOKALIKES = dict(zip("авеёікмнорѕтухсјԁԛԝαβεικνορτυχ", "abeeikmhopstyxcjdqwabeikvoptux", strict=True))
# Digits and signs written for letters. As 1 may stand for i or l, l is read as i everywhere.
_SUBSTITUTES = dict(zip("013457@$l", "oieastasi", strict=True))
_FOLD = {ord(k): v for k, v in (_LOOKALIKES | _SUBSTITUTES).items()}
_FOLD |= {ord(c): " " for c in "\t\n\v\f\r.,;:!?\"'()[]{}<>|*#%&/\\+=~^`-_"}
_FOLD |= {0xFF41 + k: chr(97 + k) for k in range(26)}  # full-width letters
_FOLD |= {c: None for c in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}  # invisible characters


def fold(text: str | None) -> str:
    """Lower case, look-alike letters and substituted digits as plain letters, punctuation as spaces, spaces at both ends."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass
class Lexicon:
    """Terms (word beginnings) with weights, phrases in which they do not count, and the logistic curve of the score."""

    weights: dict[str, float]
    exceptions: Sequence[str] = ()
    slope: float = 4.0
    offset: float = -2.0
    _found: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_found": None}  # every process builds its own automaton

    def _automaton(self) -> ahocorasick.Automaton:
        if self._found is None:
            self._found = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._found.add_word(f" {term}", (len(term), weight))
            for phrase in self.exceptions:
                self._found.add_word(f" {phrase} ", (len(phrase) + 1, None))
            self._found.make_automaton()
        return self._found

    def density(self, text: str | None) -> float:
        """Weight of the terms in a text outside exception phrases, over a norm that grows with the logarithm of its length."""
        folded, hits, excused = fold(text), [], []
        if not self.weights:
            return 0.0
        for end, (length, weight) in self._automaton().iter(folded):
            if weight is None:
                excused.append((end - length, end))
            else:
                hits.append((end - length + 1, weight))
        total = sum(w for at, w in hits if not any(low <= at <= high for low, high in excused))
        return total / (8 + math.log2(8 + folded.count(" ")))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-min(50.0, self.slope * self.density(text) + self.offset)))


def _stems(text: str | None) -> set[str]:
    return {word[:n] for word in set(fold(text).split()) for n in range(STEM[0], min(len(word), STEM[1]) + 1)}


def _counted(texts: DataFrame, terms_of: Callable[[str | None], set[str]]) -> DataFrame:
    """Number of texts that hold each term which ``terms_of`` finds: ``term``, ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(terms_of(text.as_py()))
        yield pa.record_batch({"term": pa.array(total, pa.string()), "texts": pa.array(total.values(), pa.int64())})

    counted = texts.select("text").mapInArrow(count, "term string, texts long")
    return counted.groupBy("term").agg(F.sum("texts").alias("texts"))


def _by_term(counted: DataFrame) -> dict[str, int]:
    return {row["term"]: row["texts"] for row in counted.collect()}


def learn_lexicon(labelled: DataFrame, exceptions: Sequence[str] = ()) -> Lexicon:
    """Learn terms, weights and exceptions from ``text`` and ``label`` (1 is toxic), at most ``LABELLED`` rows.

    A term is the beginning of a word. Its weight is the logarithm of how much likelier it is in a toxic text than in another. Of
    terms that begin alike the longest is kept that loses no or few toxic texts. Words that begin like a
    term but occur in other texts only, twice or more, become exceptions, beside the given phrases.
    """
    toxic, clean = labelled.where("label = 1"), labelled.where("label = 0")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    bad = _by_term(_counted(toxic, _stems).where(F.col("texts") >= SUPPORT).orderBy(F.col("texts").desc(), "term").limit(STEMS))
    stems = frozenset(bad)
    good = _by_term(_counted(clean, lambda text: _stems(text) & stems))

    def weight(term: str) -> float:
        return math.log((bad[term] + 0.1) / (sizes.get(1, 0) + 1)) - math.log((good.get(term, 0) + 0.5) / (sizes.get(0, 0) + 1))

    strong = {t: weight(t) for t in bad if weight(t) >= LIFT}
    kept: dict[str, float] = {}
    for term in sorted(strong, key=lambda t: (len(t), t)):
        if any(term[:n] in kept for n in range(STEM[0], len(term))):
            continue
        kept[term] = strong[term]
    longer: dict[str, list[str]] = {}
    for term in strong:
        longer.setdefault(term[:-1], []).append(term)

    def better(more: str, term: str) -> bool:
        """A longer term that loses next to no toxic text, or few of them and many others."""
        return bad[more] >= 0.98 * bad[term] or (bad[more] >= 0.7 * bad[term] and strong[more] > strong[term] + 0.5)

    longest: dict[str, float] = {}
    for term, value in kept.items():
        while more := [t for t in longer.get(term, []) if better(t, term)]:
            term = max(more, key=lambda t: (bad[t], t))
            value = strong[term]
        longest[term] = value
    top = dict(sorted(longest.items(), key=lambda kv: (-kv[1], kv[0]))[:TERMS])

    terms = frozenset(top)

    def whole_words(text: str | None) -> set[str]:
        return {w for w in set(fold(text).split()) if any(w[:n] in terms for n in range(STEM[0], STEM[1] + 1))}

    seen = _by_term(_counted(toxic, whole_words))
    excused = [w for w, texts in _by_term(_counted(clean, whole_words)).items() if texts >= 2 and w not in seen]
    lexicon = Lexicon(top, tuple(sorted({*excused, *(fold(e).strip() for e in exceptions)})))
    return _calibrate(lexicon, labelled)


def _calibrate(lexicon: Lexicon, labelled: DataFrame) -> Lexicon:
    """Fit the logistic curve from density to label on the labelled texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            densities = [lexicon.density(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({"x": pa.array(densities, pa.float64()), "y": batch.column("label").cast(pa.float64())})

    found = labelled.select("text", "label").mapInArrow(measure, "x double, y double").toPandas().sort_values(["x", "y"])
    x = np.column_stack([found["x"], np.ones(len(found))])
    y, beta = found["y"].to_numpy(), np.array([lexicon.slope, lexicon.offset])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (y - p) - 0.01 * beta
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
    if np.isfinite(beta).all() and beta[0] > 0:
        lexicon.slope, lexicon.offset = float(beta[0]), float(beta[1])
    return lexicon


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Toxicity from 0 to 1 of every whole text: ``doc_id``, ``score``.

    Null and empty texts match nothing and get the lowest score. Equal texts get equal scores.
    """
    held = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [held.value.score(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_below(documents: DataFrame, lexicon: Lexicon, limit: float) -> DataFrame:
    """Rows of ``documents``, with all their columns, whose ``text`` scores below ``limit``.

    Filters while reading, without a join, so rows with null or repeated ids are judged by their own text.
    """
    held = documents.sparkSession.sparkContext.broadcast(lexicon)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([held.value.score(text.as_py()) < limit for text in batch.column("text")], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
