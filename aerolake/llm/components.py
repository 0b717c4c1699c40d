"""Connected components of a link table, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``a``, ``b`` in; one row ``node``, ``component`` (its smallest reachable node) per linked node out.

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains halve each round. Labels are written to
    the checkpoint folder between rounds, which keeps plans short and survives
    the loss of an executor. Nodes without links are not returned.
    """
    edges = materialize(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges"
    )
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        hooked = labels.join(near, "node").select(
            "node", F.col("label").alias("before"), F.least("label", "near").alias("label")
        )
        roots = labels.select(F.col("node").alias("label"), F.col("label").alias("root"))
        moved = materialize(
            hooked.join(roots, "label").select("node", "before", F.least("label", "root").alias("label")), "labels"
        )
        labels = moved.select("node", "label")
        if moved.where("label <> before").isEmpty():
            return labels.withColumnRenamed("label", "component")
