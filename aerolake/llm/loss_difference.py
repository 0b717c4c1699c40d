"""Score texts by the difference of their cross-entropy under a target and a background language model.

Both models know every word and every pair of neighbouring words, so their counts are distributed and grow
with the texts. Texts are dealt to blocks. A block sends each of its distinct words and pairs once to the range of keys
where it is counted, and gets the counts of all texts back in the same order. Both steps read the texts from one shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import mix, slices, words_of

BLOCK_BYTES = 1 << 23  # text of a block, or its longest single text
WEIGHT = 20.0  # occurrences of a history at which its pairs weigh as much as single words
START = np.uint64(1)  # the word before the first word of a text
STEPS = 1 << 24  # losses are summed in whole steps of a nat, so that equal texts get equal sums

_PLACE = {"kind": pa.int32(), "range": pa.int32(), "block": pa.int32()}
_PIECES = _PLACE | {"keys": pa.binary(), "background": pa.binary(), "target": pa.binary()}
_COUNTS = _PLACE | {"background": pa.binary(), "target": pa.binary(), "n_background": pa.int64(), "n_target": pa.int64(), "n_distinct": pa.int64()}


def _table(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(types.items())})


def _schema(types: dict[str, pa.DataType]) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in types.items())


def _packed(values: np.ndarray) -> bytes:
    """64-bit values byte plane by byte plane, which compresses well if they are sorted or small."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type = np.int64) -> list[np.ndarray]:
    planes = (np.frombuffer(one.as_py(), np.uint8).reshape(8, -1) for one in column)
    return [np.ascontiguousarray(one.T).view(kind).ravel() for one in planes]


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words, ``START`` before each text's first; where the texts' own words are; keys of their pairs; words per text."""
    found = [words_of(part, lower=True) for part in slices(texts)]
    words = np.concatenate([np.zeros(0, np.uint64), *(one.hashes for one in found)])
    count = np.concatenate([np.zeros(0, np.int64), *(np.diff(one.at) for one in found)])
    first = (np.cumsum(count) - count)[count > 0]
    own = np.flatnonzero(np.insert(np.ones(len(words), bool), first, False))
    words = np.insert(words, first, START)
    return words, own, mix(words[own - 1]) + words[own], count


def _pieces(texts: pa.Table, ranges: int) -> pa.Table:
    """Distinct keys of a block and how often all its texts and its target texts hold them, cut into ranges of keys."""
    marked, block = texts.column("marks"), texts.column("block")[0].as_py()
    target = texts.filter(marked).column("doc_id").combine_chunks()
    texts = texts.filter(pc.invert(marked))
    words, own, pairs, count = _grams(texts.column("text"))
    wanted = pc.is_in(texts.column("doc_id"), value_set=target.drop_null(), skip_nulls=True).to_numpy()
    sides = np.repeat(wanted, count + (count > 0)), np.repeat(wanted, count)
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)
    rows = []
    for kind, (grams, side) in enumerate(zip((words, pairs), sides, strict=True)):
        keys, place, times = np.unique(grams, return_inverse=True, return_counts=True)
        good = np.bincount(place[side], minlength=len(keys))
        cuts = [0, *np.searchsorted(keys, edges), len(keys)]
        for at, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            # Every range of words answers every block, as its totals are needed there.
            if low < high or kind == 0:
                rows.append((kind, at, block, *(_packed(one[low:high]) for one in (keys, times, good))))
    return _table(rows, _PIECES)


def _count(group: pa.Table) -> pa.Table:
    """Occurrences of a range's keys in all blocks, for each block in the order of its own keys; and the range's totals."""
    keys = _unpacked(group.column("keys"), np.uint64)
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = [
        np.bincount(place, np.concatenate(_unpacked(group.column(side))), len(found)).astype(np.int64) for side in ("background", "target")
    ]
    head = group.column("kind")[0].as_py(), group.column("range")[0].as_py()
    totals = (*(int(one.sum()) for one in sums), len(found))
    places = np.split(place, np.cumsum([len(one) for one in keys])[:-1])
    blocks = group.column("block").to_pylist()
    return _table([(*head, block, *(_packed(one[own]) for one in sums), *totals) for block, own in zip(blocks, places, strict=True)], _COUNTS)


def score_loss_difference(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Cross-entropy of every text under both models.

    ``target`` holds the ``doc_id`` of the documents of the wanted kind; the background model counts all ``documents``. Both are
    word-pair models over one vocabulary, all words of the documents, and mix a pair's probability with the
    word's own frequency. The start of a text counts as a word before it, and its end as one more outcome. Returns per row
    ``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` (nats per word) and ``difference`` (target less
    background: the lower, the more the text resembles the target).

    A null, empty or blank text has no loss: its losses and difference are null. Equal texts get equal scores.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    # Marks of the target travel to the blocks of their documents, so that texts move only once.
    kind = documents.schema["doc_id"].dataType.simpleString()
    ids = target.where("doc_id is not null").select(F.col("doc_id").cast(kind).alias("doc_id"))
    marks = ids.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("marks"))
    rows = documents.select("doc_id", "text", F.lit(False).alias("marks")).union(marks)
    dealt = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    texts = rows.withColumn("block", F.pmod(dealt, F.lit(blocks)).cast("int"))

    def send(group: pa.Table) -> pa.Table:
        return _pieces(group, blocks)

    def score(group: pa.Table, counts: pa.Table) -> pa.Table:
        group = group.filter(pc.invert(group.column("marks")))
        words, own, pairs, count = _grams(group.column("text"))
        places = [np.unique(keys, return_inverse=True)[1] for keys in (words, pairs)]
        counts = counts.sort_by([("kind", "ascending"), ("range", "ascending")])
        kinds = [counts.filter(pc.equal(counts.column("kind"), kind)) for kind in range(2)]
        vocabulary = pc.sum(kinds[0].column("n_distinct")).as_py()
        ends, none, means = np.cumsum(count), count == 0, []
        for side in ("target", "background"):
            word, pair = (
                np.concatenate([np.zeros(0, np.int64), *_unpacked(one.column(side))])[place] for one, place in zip(kinds, places, strict=True)
            )
            single = (word[own] + 1) / (pc.sum(kinds[0].column(f"n_{side}")).as_py() + vocabulary)
            losses = -np.log((pair + WEIGHT * single) / (word[own - 1] + WEIGHT))
            reached = np.concatenate([[0], np.cumsum(np.rint(losses * STEPS).astype(np.int64))])
            means.append((reached[ends] - reached[ends - count]) / STEPS / np.maximum(count, 1))
        return pa.table(
            {
                "doc_id": group.column("doc_id"),
                "n_words": count,
                "target_loss": pa.array(means[0], mask=none),
                "background_loss": pa.array(means[1], mask=none),
                "difference": pa.array(means[0] - means[1], mask=none),
            }
        )

    counts = texts.groupBy("block").applyInArrow(send, _schema(_PIECES)).groupBy("kind", "range").applyInArrow(_count, _schema(_COUNTS))
    schema = f"doc_id {kind}, n_words long, target_loss double, background_loss double, difference double"
    return texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)
