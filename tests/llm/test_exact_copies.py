"""Exact copies against a plain dictionary of texts. All texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from aerolake.llm.exact_copies import Trie, entries, find_exact_copies

SCHEMA = "doc_id long, text string, terminal long, owner string, first int, length string"


def copies(spark, rows, **options):
    documents = spark.createDataFrame([(*r, 1, "x", 2, "y") for r in rows], SCHEMA).repartition(4)
    return find_exact_copies(documents, **options).collect()


@pytest.mark.parametrize("keep_largest", [False, True])
def test_groups_match_a_dictionary(spark, keep_largest):
    rng = random.Random(8)
    texts = ["", "a", "ab", "aba", "abb", "é", "e", "long " * 30_000, "long " * 29_999 + "lonG ", "A", " a", "a ", "a\x00", "a\n"]
    rows = [(k, rng.choice(texts)) for k in range(300)] + [(k, "hot") for k in range(300, 500)] + [(500, None)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = {}
    for text, ids in groups.items():
        stays = max(ids) if keep_largest else min(ids)
        for doc_id in ids:
            expected[doc_id] = (stays, len(ids), doc_id == stays, hashlib.sha256(text.encode()).hexdigest())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        got = copies(spark, rows, keep_largest=keep_largest)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == expected


def test_repeated_and_missing_ids_keep_one_row(spark):
    got = copies(spark, [(1, "x"), (1, "x"), (None, "x"), (None, "y"), (None, "y")])
    assert len(got) == 5
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in got if r["kept"] and r["doc_id"]) == [(1, 1, 3)]
    assert [(r["keep_id"], r["group_size"]) for r in got if r["kept"] and r["doc_id"] is None] == [(None, 2)]
    assert copies(spark, []) == []


def test_trie_splits_edges_and_gives_up_passed_subtrees():
    rng = random.Random(4)
    texts = sorted({bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(400)})
    trie = Trie()
    for text in rng.sample(texts, len(texts)):
        assert trie.terminal(text).entry is None
        trie.terminal(text).entry = text
    assert all(trie.terminal(text).entry == text for text in texts)
    middle = texts[len(texts) // 2]
    assert sorted(trie.take_before(middle)) == texts[: len(texts) // 2]
    assert sorted(entries(trie.root)) == texts[len(texts) // 2 :]
