"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Rows are hashed where they are read; only digests move. The leaves of each tree are cut into blocks of ``BLOCK``
consecutive ones. Each block is hashed up to its own root by one group, the roots form the next, much smaller layer,
and so on up to one root. Proofs come down the same layers.

Within a block, every parent keeps copies of its hash state, one from before each child. To put a changed child in
place, folding resumes the copy for that place and adds the changed digest and the siblings to the right of it; nothing
left of it is hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.operators.numbering import sequence_id
from aerolake.session import materialize

FANOUT = 2
LEVELS = 12
BLOCK = FANOUT**LEVELS  # leaves in a block
NODE = "tree long, at long, size long, digest string"
PATH = "tree long, at long, digest string, subroot string, root string, left array<string>, right array<string>"
PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for a null."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Level:
    """One level of a block: its nodes, and for each node the state of its parent's hash before the node is added."""

    def __init__(self, nodes: list[bytes]) -> None:
        self.nodes, self.states, self.parents = nodes, [], []
        for first in range(0, len(nodes), FANOUT):
            state = hashlib.sha256()
            for node in nodes[first : first + FANOUT]:
                self.states.append(state.copy())
                state.update(node)
            self.parents.append(state.hexdigest().encode())

    def siblings(self, at: int) -> tuple[bytes, bytes]:
        """Digests to the left and to the right of a node, under the same parent."""
        first = at - at % FANOUT
        return b"".join(self.nodes[first:at]), b"".join(self.nodes[at + 1 : first + FANOUT])


def levels(nodes: list[bytes], size: int) -> list[Level]:
    """The levels of a block. ``size`` counts the nodes of the whole layer: a block that is its whole tree ends at one node."""
    found: list[Level] = []
    while len(nodes) > 1 if size <= BLOCK else len(found) < LEVELS:
        found.append(Level(nodes))
        nodes = found[-1].parents
    return found


def _resume(state, node: bytes, right: bytes) -> bytes:
    """The parent's digest with ``node`` in the place that ``state`` was kept for."""
    state = state.copy()
    state.update(node + right)
    return state.hexdigest().encode()


def _block(table: pa.Table) -> pa.Table:
    return table.sort_by("at")


def _digests(block: pa.Table) -> list[bytes]:
    return [d.encode() for d in block.column("digest").to_pylist()]


def _block_root(table: pa.Table) -> pa.Table:
    block = _block(table)
    size, nodes = block.column("size")[0].as_py(), _digests(block)
    found = levels(nodes, size)
    root = (found[-1].parents if found else nodes)[0].decode()
    row = {"tree": block.column("tree")[0].as_py(), "at": block.column("at")[0].as_py() // BLOCK}
    return pa.Table.from_pylist([row | {"size": -(-size // BLOCK), "digest": root}], _arrow_schema(NODE))


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in ddl.split(", "))])


def _node_paths(table: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings on the way from each node of a block to the root."""
    if not table.num_rows:
        return _arrow_schema(PATH).empty_table()
    block, top = _block(table), above.to_pylist()[0]
    found, rows = levels(_digests(block), block.column("size")[0].as_py()), []
    for at, node in enumerate(block.to_pylist()):
        sides = []
        for level in found:
            sides.append(level.siblings(at))
            at //= FANOUT
        left, right = ([side[k].decode() for side in sides] for k in (0, 1))
        row = {"tree": node["tree"], "at": node["at"], "digest": node["digest"], "subroot": top["subroot"], "root": top["root"]}
        rows.append(row | {"left": left + top["left"], "right": right + top["right"]})
    return pa.Table.from_pylist(rows, _arrow_schema(PATH))


def _proofs(table: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf's proof, and the root that its received digest leads to."""
    if not table.num_rows:
        return _arrow_schema(PROOF).empty_table()
    block, top = _block(table), above.to_pylist()[0]
    leaves, received = _digests(block), block.column("received").to_pylist()
    found = levels(leaves, block.column("size")[0].as_py())
    # Parents above the block: their states before the block's own root, shared by all its leaves.
    upper = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(top["left"], top["right"])]
    rest = "".join(left + right for left, right in zip(top["left"], top["right"])).encode()
    proofs, roots = [], []
    for at, node in enumerate(received):
        node, proof = node.encode(), hashlib.sha256()
        for level in found:
            left, right = level.siblings(at)
            proof.update(left + right)
            node = _resume(level.states[at], node, right)
            at //= FANOUT
        for state, right in upper:
            node = _resume(state, node, right)
        proof.update(rest)
        proofs.append(proof.hexdigest())
        roots.append(node.decode())
    same = [top["subroot"]] * len(leaves), [top["root"]] * len(leaves)
    columns = [block.column("doc_id").to_pylist(), block.column("digest").to_pylist(), *same, proofs, roots]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _arrow_schema(PROOF))], schema=_arrow_schema(PROOF))


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, their blocks' roots, those roots' blocks' roots, ... until every tree has one node."""
    found = [nodes]
    while not found[-1].where("size > 1").isEmpty():
        blocks = found[-1].select("tree", "at", "size", "digest").groupBy("tree", F.expr(f"at div {BLOCK}"))
        found.append(materialize(blocks.applyInArrow(_block_root, NODE), "block-roots"))
    return found


def _come_down(layers: list[DataFrame], paths: DataFrame, last: Callable, schema: str) -> DataFrame:
    """From the paths of the trees' roots to those of the first layer, which ``last`` turns into rows of ``schema``."""
    for depth in reversed(range(len(layers) - 1)):
        function, ddl = (last, schema) if depth == 0 else (_node_paths, PATH)
        blocks = layers[depth].withColumn("block", F.expr(f"at div {BLOCK}")).groupBy("tree", "block")
        paths = blocks.cogroup(paths.groupBy("tree", "at")).applyInArrow(function, ddl)
    return paths


def dataset_manifest(leaves: DataFrame) -> DataFrame:
    """Build the tree of a dataset and check received rows against it.

    ``leaves`` has ``doc_id``, ``tree`` (text: the part of the dataset that a row belongs to, such as its language),
    ``digest`` (:func:`row_digest` of the row) and ``received`` (that of the copy to check). Leaves are ordered by
    ``doc_id`` within their tree, nulls first, and by digest where ids repeat. Consecutive pairs are hashed together
    until one digest is left, the tree's ``subroot``; the subroots, ordered by tree with nulls first, give ``root`` alike.

    Returns one row per leaf: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (over all siblings on the way
    to the root), ``folded_root`` (the root that ``received`` leads to) and ``verified``. An empty table gives no rows.
    """
    hashed = materialize(leaves.selectExpr("cast(doc_id as long) doc_id", "tree", "digest", "received"), "leaves")
    first = F.col("tree").asc_nulls_first()
    numbered = sequence_id(hashed, [first, F.col("doc_id").asc_nulls_first(), "digest", "received"], "place")
    trees = numbered.groupBy("tree").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    trees = sequence_id(trees, [first], "number").withColumnRenamed("tree", "name")
    placed = numbered.join(trees, F.col("tree").eqNullSafe(F.col("name"))).selectExpr(
        "number as tree", "place - start as at", "size", "digest", "received", "doc_id"
    )
    layers = _layers(placed)
    count = trees.count()
    subroots = layers[-1].selectExpr("0L as tree", "tree as at", f"{count}L as size", "digest")
    upper = _layers(subroots)
    none = F.array().cast("array<string>")
    root = upper[-1].select(
        "tree", "at", "digest", F.lit("").alias("subroot"), F.col("digest").alias("root"), none.alias("left"), none.alias("right")
    )
    paths = _come_down(upper, root, _node_paths, PATH)
    tops = materialize(paths.selectExpr("at as tree", "0L as at", "digest", "digest as subroot", "root", "left", "right"), "subroots")
    if len(layers) == 1:  # no tree has more than one leaf
        layers.append(layers[0])
    proofs = _come_down(layers, tops, _proofs, PROOF)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
