"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import materialize

MOST_COPIES = 3
SLOTS = 4096  # ranges of the documents' ranks, summed before anything is sorted


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source its size, weight and target size.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on. Targets share the
    total size by weight. A target stops at ``most_copies`` times its source's size and
    the others take the excess by weight. The sources full at the end are those that fill first, so
    one pass in the order of capacity by weight finds them. One row per source is ranked in one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    weighted = sources.withColumns(
        {
            "weight": (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1,
            "capacity": F.col("source_size") * most_copies,
        }
    )
    order = Window.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # What each unit of weight gets if exactly the sources before this one are full.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("capacity").over(upto), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    ranked = weighted.withColumn("share", share)
    level = F.max(F.when(F.col("share") * F.col("weight") <= F.col("capacity"), F.col("share"))).over(everything)
    return ranked.withColumn("level", level).select(
        "source",
        "source_size",
        "documents",
        "weight",
        F.least(F.col("capacity").cast("double"), F.coalesce(F.col("level") * F.col("weight"), "capacity")).alias("target"),
    )


def _key():
    """The source in a form that is never null, so that a null source joins like any other."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _measured(documents: DataFrame, seed: int) -> DataFrame:
    """The documents with their words (``__size``) and a random number from 0 to 1 (``__u``) of id and text, as odds."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return documents.withColumns({"__size": words, "__odds": u / (1 - u)})


def _place(mean: str):
    """A document's place in its source's order, from 0 to 1: random odds over inclusion odds, which grow with its size."""
    rank = F.col("__odds") * F.col(mean) / F.greatest("__size", F.lit(1))
    return rank / (1 + rank)


def source_limits(documents: DataFrame, most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """One row per source: ``key``, ``source_size``, ``target``, ``mean`` size, certain copies (``whole``) and the place up
    to which documents get one copy more (``stop``).

    Sizes are summed by narrow ranges of places first. Only documents of the one range in which a source reaches its
    target are sorted, so a hot source is spread over many tasks.
    """
    measured = _measured(documents, seed).select(F.col("source"), "__size", "__odds")
    sizes = materialize(measured, "document-sizes")
    targets = source_targets(sizes.withColumnRenamed("__size", "size"), most_copies)
    filled = F.col("source_size") > 0
    targets = targets.select(
        _key().alias("key"),
        "source_size",
        "target",
        F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0)).alias("mean"),
        F.when(filled, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("whole"),
    )
    targets = materialize(targets.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")
    placed = sizes.withColumn("key", _key()).join(targets, "key").withColumn("place", _place("mean"))
    placed = placed.withColumn("slot", F.floor(F.col("place") * SLOTS))

    slots = placed.groupBy("key", "slot", "left").agg(F.sum("__size").alias("slot_size"))
    before = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("slot_size").over(before), F.lit(0)))
    reached = slots.where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("slot_size")))
    edge = placed.drop("left").join(reached, ["key", "slot"])
    upto = F.sum("__size").over(Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    # A document counts if its middle lies within what is still to be taken.
    over = edge.withColumn("middle", F.col("before") + upto - F.col("__size") / 2)
    next_slot = (F.col("slot") + 1) / SLOTS
    stops = over.groupBy("key").agg(F.min(F.when(F.col("middle") > F.col("left"), F.col("place")).otherwise(next_slot)).alias("stop"))
    limits = targets.join(stops, "key", "left").withColumn("stop", F.coalesce("stop", F.lit(2.0)))
    return materialize(limits, "source-limits")


def with_copies(documents: DataFrame, limits: DataFrame, seed: int = 7) -> DataFrame:
    """The documents with ``__size`` and ``__copies``, decided row by row: only the sources' limits are joined."""
    known = limits.select(*[F.col(c).alias(f"__{c}") for c in limits.columns])
    joined = _measured(documents, seed).join(known, _key() == F.col("__key"))
    extra = F.when(_place("__mean") < F.col("__stop"), 1).otherwise(0)
    return joined.withColumn("__copies", (F.col("__whole") + extra).cast("long"))


def mix_sources(documents: DataFrame, most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``text``, ``source``. Returns per row ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (``copies`` times ``size``).

    A source whose target is r times its size gives every document floor(r) certain copies. The rest is drawn by Pareto
    order sampling: documents rank by the odds of a random number over their inclusion odds, which are in proportion to
    their size, and the first ones get one copy more, as many as bring the source's words nearest to its target. Ids and
    texts decide the random number, so reruns agree and rows that share an id are drawn apart.

    Texts that are null or have no word have size 0 and are taken with 0 words. Rows that repeat id and text are taken
    alike. A null source is a source.
    """
    taken = with_copies(documents.select("doc_id", "source", "text"), source_limits(documents, most_copies, seed), seed)
    return taken.select(
        "doc_id",
        "source",
        F.col("__size").alias("size"),
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        F.col("__copies").alias("copies"),
        (F.col("__copies") * F.col("__size")).alias("taken"),
    )


def take_mix(documents: DataFrame, most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """Each document as often as the mix takes it. No text is shuffled."""
    taken = with_copies(documents, source_limits(documents, most_copies, seed), seed).where("__copies > 0")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(documents.columns)
