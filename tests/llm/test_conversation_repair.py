"""Conversation repair against an exhaustive search. All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from aerolake.llm.conversation_repair import cheapest_edits, repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, position int, fault string, edit int"
SOUND = re.compile("(s?(ua)+)?")


def search(turns):
    """Least (cost, edit string) over all edit sequences, in order of cost and then of the string."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, place, roles = heapq.heappop(waiting)
        if place == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        # Only what is still open matters: whether pairs have begun, and the last role.
        state = (place, roles[:1] == "s", len(roles) > 1, roles[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, edits + "I", place, roles + role))
        if place < len(turns):
            role, fault = turns[place]
            heapq.heappush(waiting, (cost + 3, edits + "D", place + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(waiting, (cost + more, edits + "K", place + 1, roles + role))
                for new in "ua":
                    heapq.heappush(waiting, (cost + more + 2, edits + "R", place + 1, roles + new))


def test_cheapest_edits_match_exhaustive_search():
    rng = random.Random(3)
    faults = [None, None, None, "blank", "duplicate", "truncated"]
    for _ in range(3000):
        turns = [(rng.choice("suuaaax"), rng.choice(faults)) for _ in range(rng.randrange(9))]
        cost, edits = cheapest_edits(turns)
        assert (cost, "".join(edits)) == search(turns), turns
        assert len(edits) == len(turns) + 1


def test_long_conversations_take_time_in_proportion():
    cost, edits = cheapest_edits([("u", None)] * 300_001)
    assert cost == 300_002 and len(edits) == 300_002


def reports(spark, rows):
    turns = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], SCHEMA)
    return {r["conv_id"]: r.asDict() for r in repair_reports(repair_conversations(turns)).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_of_made_up_conversations(spark):
    got = reports(
        spark,
        [
            (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
            (2, 0, "user", "One?"), (2, 3, "user", "Two"), (2, 3, "user", "Two"), (2, 5, "assistant", " \t"),
            (3, None, None, None), (3, None, "user", None),
            (None, 7, "tool", "Seven."), (None, 8, "assistant", "é" * 70_000 + "."),
        ],
    )
    assert got[1] == {
        "conv_id": 1, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "KKK",
        "repaired_sha256": digest("system:Be kind.", "user:Hi!", "assistant:Hello. \n"),
    }
    # The second question, cut off, becomes the answer: 2 for the role and 1 for the cut.
    assert got[2] == {
        "conv_id": 2, "gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 9, "audit": "KRDD",
        "repaired_sha256": digest("user:One?", "assistant:Two"),
    }
    assert got[3]["audit"] == "DD" and got[3]["gaps"] == 0 and got[3]["repaired_sha256"] == digest()
    assert got[None]["audit"] == "RK" and got[None]["repaired_sha256"] == digest("user:Seven.", "assistant:" + "é" * 70_000 + ".")


def test_inserted_turns_and_a_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        rows = [(5, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(1001)]
        turns = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], SCHEMA).repartition(5)
        edits = repair_conversations(turns).orderBy("position").collect()
        got = reports(spark, rows)[5]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [e["text"] for e in edits[:1001]] == [r[3] for r in rows]
    assert (edits[-1]["edit"], edits[-1]["new_role"], edits[-1]["text"]) == ("I", "assistant", "")
    assert got["audit"] == "K" * 1001 + "I" and got["cost"] == 2
    assert got["repaired_sha256"] == digest(*[f"{r[2]}:{r[3]}" for r in rows], "assistant:")


def test_no_turns_give_no_reports(spark):
    assert reports(spark, []) == {}
