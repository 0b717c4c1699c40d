"""The dataset manifest against a plain tree built in memory. All rows are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from aerolake.llm.dataset_manifest import BLOCK, dataset_manifest, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def walk(found, at, node):
    """Siblings on the way up, and the root that ``node`` leads to."""
    siblings = ""
    for nodes in found[:-1]:
        pair = nodes[at - at % 2 : at - at % 2 + 2]
        siblings += "".join(pair[: at % 2] + pair[at % 2 + 1 :])
        pair[at % 2] = node
        node, at = sha(*pair), at // 2
    return siblings, node


def expected(rows):
    """Rows of (doc_id, tree, digest, received) to the manifest's, with the tree's plain definition."""
    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    members = {n: sorted((r for r in rows if r[1] == n), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])) for n in names}
    trees = {n: climb([r[2] for r in members[n]]) for n in names}
    top = climb([trees[n][-1][0] for n in names])
    found = []
    for place, name in enumerate(names):
        for at, (doc_id, _, digest, received) in enumerate(members[name]):
            inner, node = walk(trees[name], at, received)
            outer, root = walk(top, place, node)
            found.append((doc_id, digest, trees[name][-1][0], top[-1][0], sha(inner + outer), root, root == top[-1][0]))
    return sorted(found, key=str)


def manifest(spark, rows):
    leaves = spark.createDataFrame(rows, "doc_id long, tree string, digest string, received string").withColumn("at", F.lit(1))
    return sorted(map(tuple, dataset_manifest(leaves).collect()), key=str)


def leaf(k, changed=False):
    return sha(f"row {k}"), sha(f"row {k}{' changed' if changed else ''}")


def test_trees_of_all_sizes_with_odd_rows(spark):
    rows = [(k, "b", *leaf(k, k % 3 == 0)) for k in range(13)] + [(k, "a", *leaf(k)) for k in range(100, 108)]
    rows += [(7, None, *leaf(200)), (None, "é", *leaf(201, True)), (None, "é", *leaf(202)), (5, "é", *leaf(203)), (5, "é", *leaf(203))]
    assert manifest(spark, rows) == expected(rows)


def test_a_tree_of_several_blocks(spark):
    rows = [(k, "a", *leaf(k, k % 7 == 0)) for k in range(2 * BLOCK + 5)] + [(k, "b", *leaf(k)) for k in range(3)]
    assert manifest(spark, rows) == expected(rows)


def test_one_row_and_no_rows(spark):
    assert manifest(spark, [(1, "a", *leaf(1))]) == [(1, leaf(1)[0], leaf(1)[0], leaf(1)[0], sha(), leaf(1)[0], True)]
    assert manifest(spark, []) == []


def test_row_digest_tells_nulls_from_texts(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "-", ""), (None, "", "x" * 100_000)], "a long, b string, c string")
    got = [r[0] for r in rows.select(row_digest("a", "b", "c")).collect()]
    assert got == [sha("1:1-2:é"), sha("1:11:-0:"), sha("-0:100000:" + "x" * 100_000)]
