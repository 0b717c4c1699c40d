"""Cheapest repair of damaged conversations, by generalised LR parsing of their roles.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn::

    dialog -> (nothing) | pairs | pairs system        pairs -> assistant user | pairs assistant user

The grammar is written, and turns are read, from the last to the first: equally cheap repairs then differ in an edit
that has just been made, so the order of whole edit strings follows from it and from the order of the strings after it.
All repairs are parsed at once. Their stacks form a graph with one node for each turn and stack top; where several
repairs reach the same top, the one of least cost and then least edit string stays. Fronts of such tops recur, so the
step from one front to the next is computed once and then looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tops of the parser's stack, with every reduction done: nothing read, an assistant turn that waits for its user turn,
# whole pairs, and a system turn before them.
EMPTY, ANSWER, PAIRS, OPENED = range(4)
SHIFT = {(EMPTY, "a"): ANSWER, (PAIRS, "a"): ANSWER, (ANSWER, "u"): PAIRS, (PAIRS, "s"): OPENED}
COMPLETE = (EMPTY, PAIRS, OPENED)
ROLES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn is free

EDITS = "conv_id long, position long, turn long, role string, text string, fault string, edit string, new_role string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
VISIBLE = r"[^\x20\x09-\x0D]"


def _front(found: dict[int, tuple]) -> tuple[tuple, int, tuple]:
    """Add insertions before the turn, drop hopeless tops, and number the others by the order of their edit strings.

    ``found`` maps a top to (cost, edits at this turn, order of the edits after it, top after it).
    """
    for _ in range(3):
        for top, (cost, edits, order, after) in list(found.items()):
            for role in ROLES:
                above = SHIFT.get((top, role))
                if above is not None:
                    offer = (cost + INSERT, "I" + edits, order, after)
                    found[above] = min(offer, found.get(above, offer))
    # Whole pairs can be continued like nothing read or a system turn read, so dearer ones of those can't win.
    kept = {top: f for top, f in found.items() if top in (ANSWER, PAIRS) or f[0] <= found[PAIRS][0]}
    least = min(f[0] for f in kept.values())
    by_edits = sorted(kept, key=lambda top: kept[top][1:3])
    front = tuple((kept[top][0] - least, by_edits.index(top)) if top in kept else None for top in range(4))
    return front, least, tuple((kept[top][1], kept[top][3]) if top in kept else None for top in range(4))


START = _front({EMPTY: (0, "", 0, EMPTY)})


@lru_cache(maxsize=100_000)
def _read_turn(front: tuple, initial: str, fault: str | None) -> tuple[tuple, int, tuple]:
    """The front before a turn, from the one after it: new front, cost added to all, and each top's edits and successor."""
    found: dict[int, tuple] = {}

    def offer(top: int, *repair) -> None:
        found[top] = min(repair, found.get(top, repair))

    for after, node in enumerate(front):
        if node is None:
            continue
        cost, order = node
        offer(after, cost + DELETE, "D", order, after)
        if fault in ("blank", "duplicate"):
            continue
        cost += TRUNCATED if fault == "truncated" else 0
        for role in "sua":
            top = SHIFT.get((after, role))
            if top is not None and role == initial:
                offer(top, cost, "K", order, after)
            elif top is not None and role in ROLES:
                offer(top, cost + REROLE, "R", order, after)
    return _front(found)


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, list[str]]:
    """Cost and edits of the cheapest repair, the least edit string among equals.

    ``turns`` are (role initial, fault). Each turn's edits are any insertions before it and its own edit, such as ``IK``;
    a last string holds the insertions at the end.
    """
    front, total, _ = START
    graph = []
    for initial, fault in reversed(turns):
        front, cost, links = _read_turn(front, initial if initial in ("s", "u", "a") else "", fault)
        total += cost
        graph.append(links)
    top = min((front[top], top) for top in COMPLETE if front[top] is not None)[1]
    total += front[top][0]
    edits = []
    for links in reversed(graph):
        found, top = links[top]
        edits.append(found)
    return total, [*edits, START[2][top][0]]


class _Rows:
    """Output rows of a batch, kept by column."""

    def __init__(self, ddl: str) -> None:
        kinds = {"long": pa.int64(), "string": pa.string()}
        self.schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in ddl.split(", "))])
        self.rows: list[tuple] = []

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [()] * len(self.schema)
        self.rows = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, self.schema)], schema=self.schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each conversation, first the turns without texts arrive, then those with them, to which the edits are applied."""
    out, turns, edits, place, asks = _Rows(EDITS), [], [], 0, True
    for batch in batches:
        for conv_id, with_text, position, turn, role, text, fault in zip(*[c.to_pylist() for c in batch.columns]):
            if not with_text:
                turns.append((role[:1], fault))
                continue
            if turns:
                edits, turns, place, asks = cheapest_edits(turns)[1], [], 0, True
            for edit in edits[place]:
                new_role = None if edit == "D" else role if edit == "K" else ROLES["u" if asks else "a"]
                if new_role is not None:
                    asks = new_role[:1] != "u"
                if edit == "I":
                    out.rows.append((conv_id, position, None, None, "", None, edit, new_role))
                else:
                    out.rows.append((conv_id, position, turn, role, text, fault, edit, new_role))
            place += 1
            if place == len(edits) - 1:
                for edit in edits[place]:
                    out.rows.append((conv_id, position + 1, None, None, "", None, edit, ROLES["u" if asks else "a"]))
                    asks = not asks
        yield out.take()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find each conversation's faults and the cheapest edits that make its roles sound.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text reads as one space. Turns are ordered by
    ``turn``, nulls first, then by role and text. A turn's ``fault`` is the first that applies: ``blank`` (no visible
    character), ``duplicate`` (role and text seen earlier) or ``truncated`` (no closing ``.``, ``!`` or ``?``).

    Returns one row for each edit, in order within ``conv_id``: ``edit`` is K (keep), R (rerole), D (delete) or I (insert a
    turn without text), ``new_role`` the role in the repaired conversation, null for deleted turns. Blank and duplicate
    turns are always deleted. Rows without ``conv_id`` form one conversation; an empty table gives no rows.

    A conversation passes through one task as a stream, which holds a few bytes for each of its turns, not their texts.
    """
    rows = turns.selectExpr(
        "cast(conv_id as long) conv_id", "cast(turn as long) turn", "coalesce(role, ' ') role", "coalesce(text, ' ') text"
    ).repartition("conv_id")
    turn = F.col("turn").asc_nulls_first()
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(turn))
    last = F.regexp_extract("text", rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(F.col("seen") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy(turn, "role", "text", "seen")).cast("long")
    found = rows.withColumn("seen", seen).select("conv_id", position.alias("position"), "turn", "role", "text", fault.alias("fault"))
    twice = found.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "conv_id", "with_text", "position", "turn", "role", F.when(F.col("with_text"), F.col("text")).alias("text"), "fault"
    )
    return twice.sortWithinPartitions("conv_id", "with_text", "position").mapInArrow(_repair, EDITS)


class _Conversation:
    """Figures of one conversation, updated with each edit."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.cost, self.illegal, self.audit = conv_id, 0, 0, []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.first, self.last, self.initial = 0, None, None, None
        self.repaired, self.empty = hashlib.sha256(), True

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and turn != self.last:
                self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn
            if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
        if new_role is not None:
            self.repaired.update(("" if self.empty else "\n").encode() + f"{new_role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, current = _Rows(REPORT), None
    for batch in batches:
        for conv_id, _, *edit in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    out.rows.append(current.row())
                current = _Conversation(conv_id)
            current.add(*edit)
        yield out.take()
    if current is not None:
        out.rows.append(current.row())
    yield out.take()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the repair's cost and edit string, and a digest of the repaired conversation.

    Takes the rows of :func:`repair_conversations` as they come, without a shuffle in between: digests need their order.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that can't follow each other, and
    ``repaired_sha256`` is taken over the repaired turns as ``role:text`` lines.
    """
    return edits.mapInArrow(_report, REPORT)
