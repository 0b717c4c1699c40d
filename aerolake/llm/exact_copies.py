"""Exact duplicates by Patricia tries: byte strings are compared as a whole, never by a hash alone.

1. Every task inserts the texts it reads into a trie. A terminal node keeps its owner, the row that stays of the texts
   that end there. A text that many rows repeat so leaves its task once, whatever share of the table it has.
2. The distinct texts are partitioned by length and content hash, sorted by Spark, which spills where needed, and
   inserted into one trie for each length. Subtrees that the sorted texts have passed can't change; they are written
   out and dropped, so a task holds one batch and the path to its last text.
3. Rows find their group by the terminal of their own task, a key that never holds more rows than one batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aerolake.session import materialize

ROWS = "terminal long, doc_id long, first boolean, text_sha256 string, length long, copies long, text binary"
GROUPS = "terminal long, owner long, keep_id long, group_size long"


class Node:
    """A trie node: the bytes that lead to it, its children by their first byte, and the entry of a text that ends here."""

    __slots__ = ("children", "entry", "label")

    def __init__(self, label: bytes) -> None:
        self.label, self.children, self.entry = label, {}, None


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Number of bytes that ``label`` shares with ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed radix trie of byte strings."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def terminal(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made if absent."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                return child
            if not text.startswith(child.label, at):
                shared = _shared(child.label, text, at)
                upper = node.children[text[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
            at += len(child.label)
            node = child
        return node

    def take_before(self, text: bytes) -> Iterator:
        """Remove all entries whose texts sort before ``text`` and return them."""
        node, at = self.root, 0
        while at < len(text):
            if node.entry is not None:
                yield node.entry
                node.entry = None
            for first in [b for b in node.children if b < text[at]]:
                yield from entries(node.children.pop(first))
            node = node.children.get(text[at])
            if node is None or not text.startswith(node.label, at):
                return
            at += len(node.label)


def entries(top: Node) -> Iterator:
    """All entries at and below a node."""
    waiting = [top]
    while waiting:
        node = waiting.pop()
        if node.entry is not None:
            yield node.entry
        waiting.extend(node.children.values())


def _inserter(keep_largest: bool):
    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terminal = TaskContext.get().partitionId() << 40
        for batch in batches:
            trie, places = Trie(), []
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for row, text in enumerate(texts):
                node = trie.terminal(text)
                if node.entry is None:
                    terminal += 1
                    node.entry = [terminal, row, 0, hashlib.sha256(text).hexdigest()]
                elif _stays(ids[row], ids[node.entry[1]], keep_largest):
                    node.entry[1] = row
                node.entry[2] += 1
                places.append(node.entry)
            first = [entry[1] == row for row, entry in enumerate(places)]
            yield pa.record_batch(
                {
                    "terminal": pa.array([e[0] for e in places], pa.int64()),
                    "doc_id": pa.array(ids, pa.int64()),
                    "first": pa.array(first, pa.bool_()),
                    "text_sha256": pa.array([e[3] for e in places], pa.string()),
                    "length": pa.array([len(t) for t in texts], pa.int64()),
                    "copies": pa.array([e[2] if f else None for e, f in zip(places, first)], pa.int64()),
                    "text": pa.array([t if f else None for t, f in zip(texts, first)], pa.binary()),
                }
            )

    return insert


def _stays(challenger: int | None, owner: int | None, keep_largest: bool) -> bool:
    """Whether ``challenger`` takes the place of ``owner``. Missing ids stay only where all are missing."""
    if challenger is None or owner is None:
        return owner is None and challenger is not None
    return challenger > owner if keep_largest else challenger < owner


def _merger(keep_largest: bool):
    def grouped(found: Iterator) -> pa.RecordBatch:
        rows = [(terminal, owner, keep, size) for owner, keep, size, terminals in found for terminal in terminals]
        names = ["terminal", "owner", "keep_id", "group_size"]
        return pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], names=names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, length = Trie(), None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("length", "text", "terminal", "doc_id", "copies")]
            text = None
            for size, text, terminal, doc_id, copies in zip(*columns):
                if size != length:
                    yield grouped(entries(trie.root))
                    trie, length = Trie(), size
                node = trie.terminal(text)
                if node.entry is None:
                    node.entry = [terminal, doc_id, 0, []]
                elif _stays(doc_id, node.entry[1], keep_largest):
                    node.entry[:2] = terminal, doc_id
                node.entry[2] += copies
                node.entry[3].append(terminal)
            if text is not None:
                yield grouped(trie.take_before(text))
        yield grouped(entries(trie.root))

    return merge


def find_exact_copies(documents: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Group rows whose ``text`` is the same byte for byte, and choose the row of each group that stays.

    One row per document: ``doc_id``, ``keep_id`` (id of the row that stays: the smallest of the group, or the largest),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty. Exactly one row of a group is kept, also
    where ids repeat; a row without an id is kept only if no row of its group has one. Other columns are ignored.
    """
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "cast(coalesce(text, '') as binary) text")
    rows = materialize(texts.mapInArrow(_inserter(keep_largest), ROWS), "texts-by-task")
    distinct = rows.where("first").select("length", "text_sha256", "text", "terminal", "doc_id", "copies")
    sorted_texts = distinct.repartition("length", "text_sha256").sortWithinPartitions("length", "text")
    groups = sorted_texts.drop("text_sha256").mapInArrow(_merger(keep_largest), GROUPS)
    members = rows.select("terminal", "doc_id", "first", "text_sha256")
    return members.join(groups, "terminal").selectExpr(
        "doc_id", "keep_id", "group_size", "first and terminal = owner as kept", "text_sha256"
    )
