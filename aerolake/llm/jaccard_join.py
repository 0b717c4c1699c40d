"""Jaccard join of documents on word shingles, as a metric-space join.

Jaccard distance is a metric, so distances to a pivot bound distances between
documents. The join uses that in three steps:

1.  Documents with equal shingle sets become one class; classes are joined.
2.  Classes are dealt to regions. Two unrelated texts are at distance 1 from
    each other and from every document, so documents alone cannot part them. The
    first regions therefore belong to single shingles: a class lies in the
    regions of its first shingles in one global order, as many as a link
    could lack (see :func:`_keys`), so linked classes almost surely share a region.
3.  Each region takes a member as pivot and measures every other member exactly.
    Members within the threshold are linked through the pivot. By the triangle inequality a
    member outside can only be linked to members whose own distance lies in a
    window around its own; members outside every window leave the region and the rest join
    again under a new pivot. Regions that have become small are joined member by member.

Links are exact: candidates are compared on their whole shingle sets. Shortened key
lists and samples pick the candidates; they miss a linked pair with a chance below 1e-7.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.words import Texts, distinct, mix, ngram_hashes, slices, words_of
from aerolake.session import materialize, materialize_alone, new_table_path

BLOCK = 1 << 22  # shingles counted together when looking for common ones
COMMON = 1 << 20  # a shingle is common above this share of all shingles, so at most so many are
MISS = 1e-15  # chance, per linked pair, that a shortened key list shares no key
SHARED_KEYS = 5  # keys that a linked pair shares at least if their lists are shortened (chance of fewer: below 1e-7)
SKETCH = 32  # smallest hashes kept of each set, an even sample of it
LINKED_SHARE = 10  # of them that a pair at 80 % shares at least (chance of fewer: below 1e-9)
WINDOW_SHARE = 5  # and a pair at twice the distance (below 1e-7)
SMALL_REGION = 200  # members that are joined without a further pivot
PIVOT_ROUNDS = 2
BLOCK_COLUMNS = 4096  # shingles compared at once within a large region


def shingle_sets(texts: Texts, words: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct shingle hashes; a text of fewer words is one shingle, none without words."""
    found = words_of(texts, lower=True)
    windows = ngram_hashes(found.hashes, words)
    for first, last in zip(found.at[:-1], found.at[1:], strict=True):
        count = last - first
        if count >= words:
            yield distinct(windows[first : last - words + 1])
        else:
            yield ngram_hashes(found.hashes[first:last], max(1, int(count)))


def _common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Shingles that hold more than 1 / ``COMMON`` of all shingle occurrences, sorted; at most ``COMMON`` by count.

    They only shape the order of the keys, which any order would serve.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(sets: list[np.ndarray]) -> pa.RecordBatch:
            every = np.concatenate(sets)
            every.sort()
            edges = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1], [True]]))
            times = np.diff(edges)
            kept = times >= 2
            return pa.record_batch(
                {
                    "shingle": np.append(every[edges[:-1][kept]].view(np.int64), 0),
                    "times": np.append(times[kept], 0).astype(np.int64),
                    "total": np.append(np.zeros(int(kept.sum()), np.int64), len(every)),
                }
            )

        held, size = [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                for one in shingle_sets(part, words):
                    held.append(one)
                    size += len(one)
                if size >= BLOCK:
                    yield emit(held)
                    held, size = [], 0
        if size:
            yield emit(held)

    found = materialize(texts.select("text").mapInArrow(counts, "shingle long, times long, total long"), "shingle-counts")
    total = found.agg(F.sum("total")).first()[0] or 0
    often = found.groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") > max(64, total // COMMON))
    return np.sort(often.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _keys(shingles: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles whose regions a class joins, and the percentage of its shingles that are common.

    Order: by hash, common shingles last. A linked partner holds at least
    ``percent`` of the set, so among one more than the rest, one is shared for
    certain. As hashes are random, far fewer do: each is missing with a chance
    of ``miss`` at most, and the list stops where the chance that all are falls below ``MISS``.
    """
    at = np.searchsorted(common, shingles)
    often = common[np.minimum(at, len(common) - 1)] == shingles if len(common) else np.zeros(len(shingles), bool)
    size, rare = len(shingles), int(len(shingles) - often.sum())
    enough = (100 - percent) * size // 100 + 1
    miss = (100 - percent) / percent * size / max(rare, 1)
    if miss < 0.9:
        enough = min(enough, math.ceil(math.log(MISS) / math.log(miss)))
    return np.concatenate([shingles[~often][:enough], shingles[often][: max(0, enough - rare)]]), 100 * (size - rare) // size


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.array(np.concatenate(values)))


def _sketches(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, 128-bit hash of the set, share of common shingles, keys, smallest hashes."""
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts, words))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                sizes, low, high, shares, keys, least = [], [], [], [], [], []
                for one in shingle_sets(part, words):
                    sizes.append(len(one))
                    low.append(one.sum(dtype=np.uint64))
                    high.append(mix(one ^ np.uint64(words)).sum(dtype=np.uint64))
                    listed, share = _keys(one, common.value, percent) if len(one) else (one, 0)
                    keys.append(listed.view(np.int64))
                    shares.append(share)
                    least.append(one[:SKETCH].view(np.int64))
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(part.first, part.rows),
                        "size": pa.array(sizes, pa.int64()),
                        "low": np.array(low, np.uint64).view(np.int64),
                        "high": np.array(high, np.uint64).view(np.int64),
                        "share": pa.array(shares, pa.int32()),
                        "keys": _lists(keys),
                        "sketch": _lists(least),
                    }
                )

    return texts.mapInArrow(sketch, "doc_id long, size long, low long, high long, share int, keys array<long>, sketch array<long>")


def _measure(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Exact set sizes of the intersection and union of each pair ``a``, ``b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, united = [], []
            left = (one for part in slices(batch.column("text_a")) for one in shingle_sets(part, words))
            right = (one for part in slices(batch.column("text_b")) for one in shingle_sets(part, words))
            for one, other in zip(left, right, strict=True):
                both = np.sort(np.concatenate([one, other]))
                same = int((both[1:] == both[:-1]).sum())
                shared.append(same)
                united.append(len(both) - same)
            yield pa.record_batch(
                {
                    "a": batch.column("a"),
                    "b": batch.column("b"),
                    "shared": pa.array(shared, pa.int64()),
                    "united": pa.array(united, pa.int64()),
                }
            )

    def texts_of(side: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))

    with_both = materialize(pairs, "pairs").join(texts_of("b"), "b").join(texts_of("a"), "a")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, shared long, united long")


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80, count_links: bool = False) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more on ``words``-word shingles.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, its own without any). With ``count_links`` also ``n_links``, the number of other
    documents that the document is linked to; for this, all members of a group are compared with each other.

    Texts are lower-cased (A-Z) and split at ASCII white space. A text of fewer
    words is one shingle. A null, empty or blank text has no shingle and no link. A row
    without doc_id keeps a null component and links nothing. Rows that repeat a doc_id
    are one document with several texts.

    The result is stored under the checkpoint folder; all tables on the way to it are removed.
    """
    return materialize_alone(
        documents.sparkSession, lambda: _components(documents, words, percent, count_links), "near-duplicate-groups"
    )


def _components(documents: DataFrame, words: int, percent: int, count_links: bool) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = materialize(_sketches(texts, words, percent), "shingle-sets")
    content = ["size", "low", "high"]
    classes = materialize(
        sets.where("doc_id is not null and size > 0")
        .groupBy(*content)
        .agg(F.min("doc_id").alias("node"), F.first("share").alias("share"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")),
        "shingle-classes",
    )
    regions = _regions(classes, percent)
    samples = classes.select("node", "size", "sketch")
    with _in_place(texts, "doc_id", regions) as placed_texts, _in_place(samples, "node", regions) as placed_samples:
        grouped = connected_components(materialize(_links(regions, placed_samples, placed_texts, words, percent), "links"))
        named = classes.select(*content, "node").join(grouped, "node", "left")
        if count_links:
            copies = sets.where("doc_id is not null and size > 0").groupBy(*content).agg(F.countDistinct("doc_id").alias("copies"))
            named = materialize(named.join(copies, content), "named-classes")
            linked = materialize(_link_counts(named.where("component is not null"), placed_texts, words, percent), "link-counts")
            named = named.join(linked, "node", "left").withColumn("n_links", F.coalesce("linked", F.lit(0)) + F.col("copies") - 1)
    counted = [F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links")] if count_links else []
    named = named.withColumn("component_id", F.coalesce("component", "node")).select(*content, "component_id", *["n_links"] * count_links)
    return sets.join(named, content, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        *counted,
    )


def _link_counts(classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per class ``node`` the number of documents in ``linked`` classes.

    All links lie within components. Members of a large one are dealt to blocks, and every two blocks meet in a group of
    their own. Groups return counts, not links, whose number grows with the square of a component.
    """
    members = classes.groupBy("node").agg(F.first("component").alias("component"), F.max("copies").alias("copies"))
    crowds = members.groupBy("component").agg(F.ceil(F.count("*") / SMALL_REGION).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    dealt = members.join(crowds, "component").select("component", "node", "copies", block.alias("block"), partner)
    dealt = dealt.withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}).drop("partner")

    def count(group: pa.Table) -> pa.Table:
        sets = [one for part in slices(group.column("text").combine_chunks()) for one in shingle_sets(part, words)]
        sizes, shared = np.array([len(one) for one in sets]), _shared(sets)
        a, b = np.nonzero((shared > 0) & (100 * shared >= percent * (sizes[:, None] + sizes - shared)))
        nodes, first, place = np.unique(group.column("node").to_numpy(), return_index=True, return_inverse=True)
        # A document with several texts is linked once.
        linked = np.zeros((len(nodes), len(nodes)), dtype=bool)
        linked[place[a], place[b]] = True
        np.fill_diagonal(linked, False)
        blocks, copies = group.column("block").to_numpy()[first], group.column("copies").to_numpy()[first]
        if group.column("low")[0] != group.column("high")[0]:
            linked &= blocks[:, None] != blocks
        return pa.table({"node": nodes, "linked": linked @ copies})

    with_texts = dealt.join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
    counts = with_texts.groupBy("component", "low", "high").applyInArrow(count, "node long, linked long")
    return counts.groupBy("node").agg(F.sum("linked").alias("linked"))


def _regions(classes: DataFrame, percent: int) -> DataFrame:
    """Each class in the regions of its keys; regions of one class are left out.

    Unrelated texts share a phrase now and then, the more often the more texts there are. Classes that share fewer keys with
    all others than a link needs have no link, and are left out too.
    """
    listed = F.size("keys")
    shortened = listed < F.floor((100 - percent) * F.col("size") / 100) + 1
    needed = F.when(shortened, F.least(F.lit(SHARED_KEYS), F.floor(listed / SHARED_KEYS))).otherwise(1)
    regions = materialize(_crowded(classes.select(F.explode("keys").alias("key"), "node", "size", "share", needed.alias("needed"))), "shared-keys")
    linkable = regions.groupBy("node").agg(F.count("*").alias("keys"), F.min("needed").alias("needed")).where("keys >= needed")
    return materialize(_crowded(regions.drop("needed").join(linkable.select("node"), "node")), "regions")


def _crowded(regions: DataFrame) -> DataFrame:
    return regions.join(regions.groupBy("key").count().where("count > 1").select("key"), "key")


@contextmanager
def _stored_by(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Rows as a table bucketed by ``key``, so that joins on it move the other side only.

    The table's files lie in the checkpoint folder; its catalog entry lasts as long as the context.
    """
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stored_by_{key}_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, key).saveAsTable(name, format="parquet", path=new_table_path(spark, name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _in_place(rows: DataFrame, key: str, regions: DataFrame) -> AbstractContextManager[DataFrame]:
    """Rows of the classes in regions, stored by ``key``, as every round joins texts and samples by document.

    The merge join deals the rows by ``key`` already, so they move once.
    """
    involved = regions.select(F.col("node").alias(key)).distinct()
    return _stored_by(rows.join(involved.hint("merge"), key, "left_semi"), key)


def _links(regions: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes that connect every two classes which a chain of links joins."""
    reach = 1 - percent / 100
    links = texts.sparkSession.createDataFrame([], "a long, b long")
    for turn in range(PIVOT_ROUNDS):
        # First the member with the most common shingles, which resembles most copies; then any, so that the
        # regions which a group of copies shares try different ones.
        leads = F.col("share").cast("long") if turn == 0 else F.xxhash64("key", "node")
        pivots = regions.groupBy("key").agg(
            F.max(F.struct(leads.alias("leads"), (-F.col("node")).alias("node"), F.col("size").alias("of"))).alias("pivot")
        )
        cells = regions.join(pivots, "key").select(
            "key", "node", "size", "share", (-F.col("pivot.node")).alias("pivot"), F.col("pivot.of").alias("of")
        )
        cells = cells.where("node <> pivot")
        # Sizes or samples put most pairs so far apart that no window joins them; the others are measured.
        apart = 1 - F.least("size", "of") / F.greatest("size", "of")
        pairs = cells.where(apart <= 2 * reach).select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
        pairs = pairs.join(sketches.select(F.col("node").alias("a"), F.struct("size", "sketch").alias("one")), "a")
        pairs = pairs.join(sketches.select(F.col("node").alias("b"), F.struct("size", "sketch").alias("other")), "b")
        pairs = pairs.where(_alike("one", "other", WINDOW_SHARE, 1 - 2 * reach)).select("a", "b")
        measured = materialize(_measure(pairs, texts, words), "distances")
        links = links.union(_linked(measured, percent))
        distance = measured.select(
            F.col("a").alias("node"), F.col("b").alias("pivot"), (1 - F.col("shared") / F.col("united")).alias("distance")
        )
        placed = cells.join(distance, ["node", "pivot"], "left").withColumn("distance", F.coalesce("distance", F.greatest(apart, F.lit(2 * reach))))
        outside = F.col("distance") > reach
        nearest = placed.where(outside).groupBy("key").agg(F.min("distance").alias("nearest"))
        # A member inside is linked to the pivot. It stays only if its window reaches a member outside.
        left = placed.join(nearest, "key").where(outside | (F.col("distance") >= F.col("nearest") - reach - 1e-9))
        known = connected_components(links) if turn else _pivots_of(links)
        regions = materialize(_apart(left.select("key", "node", "size", "share"), known), "regions")
        if regions.groupBy("key").count().where(F.col("count") > SMALL_REGION).isEmpty():
            break

    crowds = regions.groupBy("key").agg(F.ceil(F.count("*") / SMALL_REGION).cast("int").alias("blocks"))
    regions = regions.join(crowds, "key")
    large = regions.where("blocks > 1").select("key", "node", "component", "blocks").join(sketches, "node")
    links = links.union(_joined_in_blocks(large, texts, words, percent))

    rest = regions.where("blocks = 1").select("key", "node", "component").join(sketches, "node")
    # Linked sets differ in size by a factor of at most 100 / percent, so by one step of this scale.
    step = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / percent))
    one = rest.withColumn("step", step).alias("one")
    other = rest.withColumn("step", F.explode(F.array(step - 1, step, step + 1))).alias("other")
    near = (
        (F.col("one.component") < F.col("other.component"))
        & (F.least("one.size", "other.size") * 100 >= F.greatest("one.size", "other.size") * percent)
        & _alike("one", "other", LINKED_SHARE, percent / 100)
    )
    pairs = one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.step") == F.col("other.step")) & near)
    pairs = pairs.select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
    return links.union(_linked(_measure(pairs.distinct(), texts, words), percent))


def _joined_in_blocks(regions: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links in large regions between members of different components.

    Members are dealt to blocks, and every two blocks of a region meet in a group of their own. So a group holds
    ``2 * SMALL_REGION`` members or so however large the region is, and only links leave it. Groups compare samples
    first, and only members that resemble another one bring their texts.
    """
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    dealt = regions.select("key", "node", "component", "size", "sketch", block.alias("block"), partner).select(
        "key", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "node", "component", "size", "sketch"
    )

    def resembling(group: pa.Table) -> pa.Table:
        samples = group.column("sketch").combine_chunks()
        sets = np.split(samples.flatten().to_numpy(), np.cumsum(samples.value_lengths().to_numpy())[:-1])
        sizes, components = group.column("size").to_numpy(), group.column("component").to_numpy()
        enough = np.minimum(LINKED_SHARE, np.minimum(sizes[:, None], sizes) * percent // 100)
        near = (_shared(sets) >= enough) & (components[:, None] != components)
        return group.drop_columns(["size", "sketch"]).filter(pa.array(near.any(axis=1)))

    def link(group: pa.Table) -> pa.Table:
        nodes, components = group.column("node").to_numpy(), group.column("component").to_numpy()
        sets = [one for part in slices(group.column("text")) for one in shingle_sets(part, words)]
        sizes, shared = np.array([len(one) for one in sets]), _shared(sets)
        united = sizes[:, None] + sizes - shared
        a, b = np.nonzero((100 * shared >= percent * united) & (components[:, None] < components))
        return pa.table({"a": nodes[a], "b": nodes[b]})

    near = dealt.groupBy("key", "low", "high").applyInArrow(resembling, "key long, low int, high int, node long, component long")
    members = materialize(near, "resembling").join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
    return members.groupBy("key", "low", "high").applyInArrow(link, "a long, b long")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of values that each two of the sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = int((times > 1).sum())
    for start in range(0, width, BLOCK_COLUMNS):
        own = (times[place] > 1) & (column[place] >= start) & (column[place] < start + BLOCK_COLUMNS)
        has = np.zeros((len(sets), min(BLOCK_COLUMNS, width - start)), dtype=np.float32)
        has[owners[own], column[place[own]] - start] = 1
        shared += has @ has.T
    return shared


def _linked(measured: DataFrame, percent: int) -> DataFrame:
    return measured.where(F.col("shared") * 100 >= F.col("united") * percent).select("a", "b")


def _alike(one: str, other: str, shared: int, similarity: float) -> Column:
    """Whether two sets can be so similar, by the hashes that their samples share. Small sets are their own sample."""
    smaller = F.least(f"{one}.size", f"{other}.size")
    return F.size(F.array_intersect(f"{one}.sketch", f"{other}.sketch")) >= F.least(F.lit(shared), F.floor(smaller * similarity))


def _pivots_of(links: DataFrame) -> DataFrame:
    """Components as far as two steps along the links to pivots show them, which is nearly all after one round."""
    first = links.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("step"))
    second = first.select(F.col("node").alias("step"), F.col("step").alias("component"))
    return first.join(second, "step", "left").select("node", F.coalesce("component", "step").alias("component"))


def _apart(regions: DataFrame, known: DataFrame) -> DataFrame:
    """Regions that still hold more than one component, with each member's component."""
    named = regions.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return named.join(mixed.select("key"), "key")
