"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.session import materialize


def held_out(modulus: int, remainder: int) -> Column:
    """True for the documents whose id's CRC-32 leaves ``remainder``; their labels are for testing only."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). An id with both labels counts as 1; null ids and labels are left
    out. The chosen ids (``limit`` at most) are broadcast, so no other text moves.
    """
    chosen = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return materialize(
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"), "labelled"
    )
