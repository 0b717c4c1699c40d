"""Find benchmark passages in training documents by spaced-seed hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import NOT_ALPHANUMERIC, Texts, distinct, mix, slices, words_of

SPAN = 13  # words of an overlap
CHANGES = 2  # words of it that may differ
BLOCK_ITEMS_WORDS = 2_000_000  # benchmark words held by the executors at once; a larger benchmark takes more passes

# The positions of a window fall into CHANGES + 2 interleaved groups. A mask ignores CHANGES of the groups and hashes
# the rest, so whichever CHANGES words differ, some mask sees none of them.
GROUPS = CHANGES + 2
MASKS = list(combinations(range(GROUPS), GROUPS - CHANGES))
_POSITION = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """One row of window hashes per mask, for every window of ``SPAN`` words."""
    count = len(words) - SPAN + 1
    if count <= 0:
        return np.zeros((len(MASKS), 0), dtype=np.uint64)
    parts = np.zeros((GROUPS, count), dtype=np.uint64)
    for place in range(SPAN):
        parts[place % GROUPS] += words[place : place + count] * _POSITION[place]
    return np.stack([mix(sum(parts[g] for g in mask) + np.uint64(k)) for k, mask in enumerate(MASKS)])


class _Benchmark:
    """Word hashes of a block of items, with the windows that each seed hash stands for."""

    def __init__(self, items: pd.DataFrame) -> None:
        self.ids, words, seeds, places = [], [], [], []
        at = 0
        for part in slices(pa.array(items["text"], pa.string())):
            found = words_of(part, NOT_ALPHANUMERIC, lower=True)
            for row in range(part.rows):
                own = found.hashes[found.at[row] : found.at[row + 1]]
                hashes = seed_hashes(own)
                seeds.append(hashes.ravel())
                places.append(np.tile(np.arange(at, at + hashes.shape[1]), len(MASKS)))
                words.append(own)
                self.ids.append(items["item_id"].iloc[part.first + row])
                at += len(own)
        self.words = np.concatenate(words)
        self.item_at = np.cumsum([0, *map(len, words)])
        seeds, places = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.places = seeds[order], places[order]
        self.known = np.zeros(1 << 22, dtype=bool)
        self.known[self.seeds & np.uint64((1 << 22) - 1)] = True

    def windows(self, words: np.ndarray, hashes: np.ndarray) -> set[tuple[int, int]]:
        """(item, document word) of every window that matches in all but ``CHANGES`` words."""
        _, at = np.nonzero(self.known[hashes & np.uint64((1 << 22) - 1)])
        near = hashes[:, distinct(at)] if len(at) else hashes[:, :0]
        at = distinct(at)
        out = set()
        for row in near:
            low, high = np.searchsorted(self.seeds, row, "left"), np.searchsorted(self.seeds, row, "right")
            for k in np.flatnonzero(high > low):
                start = int(at[k])
                for place in distinct(self.places[low[k] : high[k]]):
                    same = (self.words[place : place + SPAN] == words[start : start + SPAN]).sum()
                    if same >= SPAN - CHANGES:
                        out.add((int(np.searchsorted(self.item_at, place, "right")) - 1, start))
        return out


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document and item.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``,
    ``n_words`` (words of the document inside matching windows) and ``first_word`` (position of the first, from 0).

    Words are runs of letters and digits, compared without case. An overlap is a window of ``SPAN`` words of the item that
    the document repeats with at most ``CHANGES`` words replaced. Documents without one are not returned.

    The benchmark's hashes go to the executors in blocks of ``BLOCK_ITEMS_WORDS`` words; every block meets
    every document, and no document text is shuffled. Items of fewer than ``SPAN`` words,
    null or empty texts hold no overlap. Repeated rows give repeated results. A row without doc_id is judged like any other.
    """
    kinds = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    found = documents.sparkSession.createDataFrame([], f"{kinds}, n_words long, first_word long")
    for items in _blocks(benchmark):
        found = found.union(_search(documents.select("doc_id", "text"), items, found.schema))
    return found


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of a benchmark item. Every row is judged by its own text, whatever its id."""
    for items in _blocks(benchmark):
        documents = _keep_clean(documents, items)
    return documents


def _blocks(benchmark: DataFrame) -> Iterator[_Benchmark]:
    """The benchmark in blocks of about ``BLOCK_ITEMS_WORDS`` words."""
    sized = benchmark.where("text is not null").select("item_id", "text", F.size(F.split("text", "[^a-zA-Z0-9]+")).alias("words"))
    blocks = max(1, -(-(sized.agg(F.sum("words")).first()[0] or 0) // BLOCK_ITEMS_WORDS))
    for block in range(blocks):
        items = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toPandas()
        if len(items):
            yield _Benchmark(items)


def _matches(part: Texts, items: _Benchmark) -> Iterator[tuple[int, dict[int, list[int]]]]:
    """Rows of a slice that hold passages, with the places of the matching windows by item."""
    found = words_of(part, NOT_ALPHANUMERIC, lower=True)
    hashes = seed_hashes(found.hashes)
    maybe = items.known[hashes & np.uint64((1 << 22) - 1)].any(axis=0)
    for row in distinct(np.searchsorted(found.at, np.flatnonzero(maybe), "right") - 1):
        start, stop = found.at[row], found.at[row + 1]
        if stop - start < SPAN:
            continue
        by_item: dict[int, list[int]] = {}
        for item, at in items.windows(found.hashes[start:stop], hashes[:, start : stop - SPAN + 1]):
            by_item.setdefault(item, []).append(at)
        if by_item:
            yield int(row), by_item


def _keep_clean(documents: DataFrame, benchmark: _Benchmark) -> DataFrame:
    held = documents.sparkSession.sparkContext.broadcast(benchmark)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, dtype=bool)
            for part in slices(batch.column("text")):
                clean[[part.first + row for row, _ in _matches(part, held.value)]] = False
            yield batch.filter(pa.array(clean))

    return documents.mapInArrow(keep, documents.schema)


def _search(texts: DataFrame, benchmark: _Benchmark, schema) -> DataFrame:
    held = texts.sparkSession.sparkContext.broadcast(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = held.value
        for batch in batches:
            rows, matched, covered, first = [], [], [], []
            for part in slices(batch.column("text")):
                for row, by_item in _matches(part, items):
                    for item, starts in sorted(by_item.items()):
                        rows.append(part.first + row)
                        matched.append(items.ids[item])
                        covered.append(len({at + k for at in starts for k in range(SPAN)}))
                        first.append(min(starts))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    "item_id": pa.array(matched, None if matched else pa.int64()),
                    "n_words": pa.array(covered, pa.int64()),
                    "first_word": pa.array(first, pa.int64()),
                }
            ) if rows else pa.RecordBatch.from_pylist([], schema=empty)

    from pyspark.sql.pandas.types import to_arrow_schema

    empty = to_arrow_schema(schema)
    return texts.mapInArrow(search, schema)
