"""Text quality by votes of the nearest labelled texts in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm.text_rules import kind_buckets
from aerolake.llm.words import Texts, slices, words_of

LABELLED = 6000  # labelled texts that may vote
BUCKETS = 2048
TOPICS = 48
NEIGHBOURS = 25
BLOCK = 256  # documents compared at once
_SLICE = 1 << 20


def features(texts: Texts) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed n-grams, and of words that repeat the one before."""
    buckets, at = kind_buckets(texts)
    words = words_of(texts, lower=True)
    out = np.zeros((texts.rows, BUCKETS + 1), dtype=np.float32)
    for row in range(texts.rows):
        own = buckets[at[row] : at[row + 1]]
        if len(own):
            out[row, :BUCKETS] = np.bincount(own % BUCKETS, minlength=BUCKETS) / len(own)
        said = words.hashes[words.at[row] : words.at[row + 1]]
        if len(said) > 1:
            out[row, BUCKETS] = (said[1:] == said[:-1]).mean()
    return np.sqrt(out)


class VoteModel:
    """Labelled vectors in the space of the strongest ``TOPICS`` singular directions."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray) -> None:
        self.mean = vectors.mean(axis=0)
        centred = (vectors - self.mean).astype(np.float64)
        _, directions = np.linalg.eigh(centred.T @ centred)
        self.topics = directions[:, ::-1][:, :TOPICS].astype(np.float32)
        self.labels = labels.astype(np.float32)
        self.voters = self._place(vectors)

    def _place(self, vectors: np.ndarray) -> np.ndarray:
        placed = (vectors - self.mean) @ self.topics
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest voters, weighted by cosine similarity."""
        cosines = self._place(vectors) @ self.voters.T
        count = min(NEIGHBOURS, cosines.shape[1])
        near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6)
        return (weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1)


def score_quality(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every text from 0 to 1: the higher, the likelier its label is 1.

    ``labelled`` has ``text`` and ``label`` and at most ``LABELLED`` rows (more are refused, as the vectors are
    broadcast). Returns ``doc_id`` and ``score`` per row of ``documents``, in blocks of exact cosine products.

    Null and empty texts have a vector without n-grams and get the votes nearest to it. Equal texts get equal scores. Without labelled
    rows every score is 0.5.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), _SLICE):
                rows = features(part)
                yield pa.record_batch(
                    {"vector": [r.tobytes() for r in rows], "label": batch.column("label").slice(part.first, part.rows)}
                )

    rows = labelled.select("text", "label").limit(LABELLED + 1).mapInArrow(vectors, "vector binary, label int").toPandas()
    if len(rows) > LABELLED:
        raise ValueError(f"at most {LABELLED} labelled rows can vote")
    model = None
    if len(rows):
        rows = rows.sort_values(["label", "vector"])
        model = VoteModel(np.stack([np.frombuffer(v, np.float32) for v in rows["vector"]]), rows["label"].to_numpy())
    held = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), _SLICE):
                scores = np.full(part.rows, 0.5)
                for start in range(0, part.rows if held.value else 0, BLOCK):
                    stop = min(part.rows, start + BLOCK)
                    low, high = part.bounds[start], part.bounds[stop]
                    block = Texts(start, part.data[low:high], part.bounds[start : stop + 1] - low)
                    scores[start:stop] = held.value.score(features(block))
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(part.first, part.rows), "score": scores})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
