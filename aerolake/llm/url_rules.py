"""Allow and block rules for URLs, looked up by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (verdict, host, path)
DEFAULT_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expression(host: str, path: str) -> Column:
    return F.concat(F.length(host), F.lit(":"), host, path).alias("expression")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``verdict`` (allow or block), ``host`` (lower case) and ``path``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule wins; if one
    rule is listed with both verdicts, allow wins. URLs that no rule fits get ``otherwise`` and a null rule.

    Each distinct host and path is expanded into the expressions that a rule could state: host suffixes of as
    many labels, and path prefixes of as many characters, as some rule has. They
    meet the rules in an equi-join on the first four bytes of a digest; equal full digests confirm the hit.

    A null URL or one without ``://`` has an empty host and path, which no rule fits. Repeated
    rows stay repeated. Columns named ``host``, ``path``, ``rule`` or ``verdict`` are replaced.
    """
    listed = rules.where("host <> ''").select(
        F.concat("host", "path").alias("rule"), _expression("host", "path"), "verdict", "host", "path"
    )
    digest = F.sha2("expression", 256)
    listed = listed.withColumns({"digest": digest, "short": F.substring(digest, 1, 8)})
    shape = listed.agg(
        F.collect_set(F.size(F.split("host", "[.]"))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()

    judged = pages.drop("host", "path", "rule", "verdict")
    judged = judged.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not shape.labels:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    places = judged.select("host", "path").where("host <> ''").distinct()
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in sorted(shape.labels)]))
    prefixes = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in sorted(shape.lengths)]))
    expressions = places.withColumn("part", F.explode(hosts)).withColumn("prefix", F.explode(prefixes))
    expressions = expressions.select("host", "path", _expression("part", "prefix"))
    expressions = expressions.withColumns({"digest": digest, "short": F.substring(digest, 1, 8)})

    hits = expressions.alias("e").join(listed.alias("r"), F.col("e.short") == F.col("r.short")).where("e.digest = r.digest")
    best = F.max(F.struct(F.length("r.rule").alias("length"), (F.col("r.verdict") == "allow").alias("allowed"), "r.rule", "r.verdict"))
    decided = hits.groupBy("e.host", "e.path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")
    return judged.join(decided, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
