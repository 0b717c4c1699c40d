"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes a session and the folder that holds ``documents``, ``labels``, ``pages``, ``benchmark`` and
``conversations`` as Parquet tables, and returns the operator's result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.decontaminate import find_contamination
from aerolake.llm.exact_copies import find_exact_copies
from aerolake.llm.jaccard_join import jaccard_components
from aerolake.llm.labelled import held_out, labelled_sample
from aerolake.llm.loss_difference import score_loss_difference
from aerolake.llm.quality_votes import LABELLED as VOTERS
from aerolake.llm.quality_votes import score_quality
from aerolake.llm.sharding import shard_documents
from aerolake.llm.source_mix import mix_sources
from aerolake.llm.text_rules import judge_texts
from aerolake.llm.toxicity import LABELLED as LEXICON_TEXTS
from aerolake.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from aerolake.llm.url_rules import DEFAULT_RULES, judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of 5-word shingles, the smallest doc_id of its group and its number of near duplicates."""
    return jaccard_components(_table(spark, folder, "documents"), count_links=True)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with set source weights takes from each document."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal bytes, with each document's slot."""
    shards = shard_documents(_table(spark, folder, "documents"))
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by host and path rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, host string, path string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


TOXIC_FROM = 0.7


def trusted_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents labelled as good. Texts are joined by a shuffle at every size, as labels grow with the documents."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id").hint("shuffle_merge")
    return _table(spark, folder, "documents").select("doc_id", "text").join(good, "doc_id", "left_semi")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of every text, and whether it is kept."""
    return judge_texts(_table(spark, folder, "documents"), trusted_texts(spark, folder))


def domain_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy of every text under a model of good texts and one of all texts."""
    return score_loss_difference(_table(spark, folder, "documents"), _table(spark, folder, "labels").where("quality = 1"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text from 0 to 1, learned from the labels outside the held-out fifth."""
    documents, held = _table(spark, folder, "documents"), held_out(5, 0)
    labels = _table(spark, folder, "labels").where(~held).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(documents, labelled_sample(documents, labels, VOTERS))
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxic_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Lexicon learned from the labels outside the held-out third."""
    labels = _table(spark, folder, "labels").where(~held_out(3, 1)).select("doc_id", F.col("toxic").alias("label"))
    return learn_lexicon(labelled_sample(_table(spark, folder, "documents"), labels, LEXICON_TEXTS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text from 0 to 1."""
    scores = score_toxicity(_table(spark, folder, "documents"), toxic_lexicon(spark, folder))
    return scores.select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text; the newest, the one with the largest doc_id, stays."""
    return find_exact_copies(_table(spark, folder, "documents"), keep_largest=True)
