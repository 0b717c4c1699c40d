"""Turn a document table into training shards: drop toxic texts, near duplicates and benchmark passages, mix sources, shard.

Every stage takes a session, the documents its predecessor kept and the folder with the other tables. Each result
is written as Parquet and read back as the next stage's input, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm.decontaminate import without_passages
from aerolake.llm.jaccard_join import jaccard_components
from aerolake.llm.queries import TOXIC_FROM, toxic_lexicon
from aerolake.llm.sharding import shard_documents
from aerolake.llm.source_mix import take_mix
from aerolake.llm.toxicity import keep_below
from aerolake.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the limit of the toxicity query. Texts without words stay."""
    return keep_below(docs, toxic_lexicon(spark, sf_dir), TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    A row that repeats another's doc_id and text goes too. Rows without doc_id stay.
    """
    named = docs.where("doc_id is not null")
    groups = jaccard_components(named)
    # Texts move at every size, as the number of copies grows with the documents.
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct().hint("merge")
    kept = named.join(copies, "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(again)
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return without_passages(docs, benchmark)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it. Texts without words follow their source's whole copies."""
    return take_mix(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every row of the mix."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
