"""Deal documents to training shards by sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import materialize

RANGES = 256
SAMPLE = 100_000  # keys that a sample aims at; its error only makes ranges uneven, which later steps even out
PIECES = 64


def _range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Number of splitters at or below ``key``, as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], _range_of(key, splitters[:middle], first)).otherwise(
        _range_of(key, splitters[middle + 1 :], first + middle + 1)
    )


def shard_documents(documents: DataFrame, shards: int = 16, seed: int = 11) -> DataFrame:
    """Assign every row to one of ``shards`` shards of nearly equal bytes, with a gapless slot in it.

    Takes ``doc_id`` and ``text``. Returns per row ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``.

    Rows are ordered by a key made of the text's checksum and a hash of the id, so equal texts lie together and a
    shard's order is shuffled against the input's. Keys sampled in proportion to size give splitters, which cut the order into
    ranges of about equal bytes. A range that holds more than twice its share (one text repeated very often) is cut
    again at quantiles of its own keys. Running totals over the ranges give every row its place in the whole order, and
    the place in bytes decides the shard. Shards differ by about one document. Equal texts share a
    shard unless a boundary falls among them.

    A null text has size 1 and the checksum of an empty text. Rows that repeat id and text take neighbouring slots. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(F.encode(text, "UTF-8"))
    key = F.shiftleft(crc, 31).bitwiseOR(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 31)))
    rows = materialize(
        documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), crc.alias("text_crc32"), key.alias("key")),
        "shard-keys",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0

    chance = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "key"), F.lit(1 << 40)) / float(1 << 40)
    sampled = rows.where(chance * total < F.col("size") * float(SAMPLE))
    cuts = [k / RANGES for k in range(1, RANGES)]
    splitters = sorted(set(sampled.agg(F.percentile_approx("key", cuts, 20 * RANGES)).first()[0] or []))
    ranged = rows.withColumn("range", _range_of(F.col("key"), splitters))

    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    overfull = sizes.where(F.col("bytes") > 2 * total / RANGES).select("range")
    inner = [k / PIECES for k in range(1, PIECES)]
    finer = ranged.join(overfull, "range").groupBy("range").agg(F.percentile_approx("key", inner, 20 * PIECES).alias("cuts"))
    piece = F.coalesce(F.size(F.filter("cuts", lambda cut: cut <= F.col("key"))), F.lit(0))
    placed = materialize(
        ranged.join(F.broadcast(finer), "range", "left")  # at most RANGES rows
        .withColumn("piece", F.when(F.col("cuts").isNull(), 0).otherwise(piece))
        .drop("cuts"),
        "shard-ranges",
    )

    # At most RANGES * PIECES totals, whatever the number of documents.
    earlier = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "range",
        "piece",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "piece").orderBy("key", "doc_id", "size")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    ordered = placed.join(F.broadcast(starts), ["range", "piece"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
    )
    ordered = materialize(ordered, "shard-places")
    firsts = ordered.groupBy("shard").agg(F.min("place").alias("first"))
    return ordered.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
