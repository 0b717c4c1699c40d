"""Publish the model as versions that share their unchanged files.

A version is a manifest that lists the files of every table. A new version writes only the parts whose rows changed and
lists the others where they are; small tables are one part, flights one part for each day. A version becomes current for
all tables at once, when its line is added to the log, and earlier versions stay readable. Nothing is overwritten.

Flight ids follow the date, so one late flight moves the ids of all later days. Files therefore hold each flight's place
within its day, and the manifest holds the first id of the day: days that only move keep their files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.numbering import range_count
from aerolake.schema import TABLE_COLUMNS, ddl
from aerolake.sinks.versioned import new_version, read_log

LOG, MANIFESTS = "_versions", "_manifests"
LOG_SCHEMA = "version string"
WHOLE = "all"  # the part of a table that isn't divided
NO_DATE = "none"
TASKS_A_SLICE = 128  # parts are cut into one slice for every so many tasks that write them


class Part(NamedTuple):
    """Stored rows of one table. ``first_id`` and ``ids`` (how many ids it takes) are set for days of flights."""

    table_name: str
    part: str
    path: str | None
    format: str
    rows: int
    digest: str
    first_id: int | None = None
    ids: int | None = None


MANIFEST_SCHEMA = (
    "table_name string, part string, path string, format string, rows bigint, digest string, first_id bigint, ids bigint"
)


def day(column: str = "DATE") -> Column:
    """Name of the part that holds a date's rows."""
    return F.coalesce(F.date_format(column, "yyyy-MM-dd"), F.lit(NO_DATE))


def history(spark: SparkSession, base: str) -> list[str]:
    """Names of all committed versions, oldest first."""
    log = read_log(spark, f"{base.rstrip('/')}/{LOG}", LOG_SCHEMA)
    return sorted({row["version"] for row in log.collect()}) if log is not None else []


def parts_of(spark: SparkSession, base: str, version: str | None = None) -> list[Part]:
    """The manifest of a version, by default the current one; empty if nothing was ever published."""
    known = history(spark, base)
    if version is None and not known:
        return []
    chosen = version or known[-1]
    if chosen not in known:
        raise ValueError(f"{base} holds no version {chosen}")
    rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{base.rstrip('/')}/{MANIFESTS}/{chosen}").collect()
    return [Part(*row) for row in rows]


def commit(spark: SparkSession, base: str, parts: Iterable[Part]) -> str:
    """Make ``parts`` the current version. Committing what is current already changes nothing."""
    parts, known = sorted(parts), history(spark, base)
    if known and parts == sorted(parts_of(spark, base)):
        return known[-1]
    version = new_version()
    spark.createDataFrame(parts, MANIFEST_SCHEMA).coalesce(1).write.json(f"{base.rstrip('/')}/{MANIFESTS}/{version}")
    spark.createDataFrame([(version,)], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{base.rstrip('/')}/{LOG}")
    return version


def figures(df: DataFrame, part: Column | None = None) -> dict[str, tuple[int, str]]:
    """Rows and a digest of the content of each part. Digests don't depend on the order of rows."""
    code = F.xxhash64(*df.columns)
    halves = [F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(code, 32))]
    found = df.groupBy((F.lit(WHOLE) if part is None else part).alias("part")).agg(F.count("*"), *halves).collect()
    return {name: (rows, f"{low:x}-{high:x}") for name, rows, low, high in found}


def dealt_by_part(df: DataFrame, part: Column, tasks: int) -> DataFrame:
    """Rows with their ``part``, dealt to ``tasks`` by it. Each task sorts its rows by part to write them.

    Large inputs have more tasks than parts, so parts are cut into slices that different tasks write.
    """
    slices = -(-tasks // TASKS_A_SLICE)
    piece = [F.pmod(F.xxhash64(*df.columns), F.lit(slices))] if slices > 1 else []
    return df.withColumn("part", part).repartition(tasks, "part", *piece)


def write_parts(df: DataFrame, base: str, table: str, part: Column | None = None, fmt: str = "parquet") -> list[Part]:
    """Write rows to a new folder, divided by ``part``. No reader sees them before a commit lists them."""
    root = f"{base.rstrip('/')}/{table}/{new_version()}"
    writer = df.write if part is None else dealt_by_part(df, part, range_count(df)).write.partitionBy("part")
    writer.format(fmt).save(root)
    stored = df.sparkSession.read.format(fmt).schema(df.schema).load(root).select(df.columns)
    found = figures(stored, part)
    if part is None:
        rows, digest = found.get(WHOLE, (0, ""))
        return [Part(table, WHOLE, root, fmt, rows, digest)]
    return [Part(table, name, f"{root}/part={name}", fmt, rows, digest) for name, (rows, digest) in found.items()]


def settle(before: Iterable[Part], fresh: Iterable[Part]) -> list[Part]:
    """``fresh``, with parts of ``before`` in place of new ones that hold the same rows."""
    known = {(p.table_name, p.part): p for p in before}
    return [old if (old := known.get(p[:2])) and p._replace(path=old.path) == old else p for p in fresh]


def read_parts(spark: SparkSession, parts: Sequence[Part], schema: str) -> DataFrame:
    """Rows of the given parts of one table as stored."""
    stored = [part for part in parts if part.path]
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.format(stored[0].format).schema(schema).load([part.path for part in stored])


def read_table(spark: SparkSession, base: str, table: str, version: str | None = None) -> DataFrame:
    """A table of the model, as published in ``version`` (by default the current one)."""
    parts = [part for part in parts_of(spark, base, version) if part.table_name == table]
    if not parts:
        raise FileNotFoundError(f"{table} was never published under {base}")
    rows = read_parts(spark, parts, ddl(table))
    if table != "flight":
        return rows
    # One row for each calendar day at most, so it is always small enough to broadcast.
    days = [(part.part, part.first_id) for part in parts if part.path]
    starts = spark.createDataFrame(days, "day string, first_id bigint")
    placed = rows.join(F.broadcast(starts), day() == F.col("day"))
    return placed.withColumn("ID", F.col("ID") + F.col("first_id")).select(rows.columns)


def by_day(flight: DataFrame) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Flights with ids counted from 0 within their day, and each day's first id and number of ids."""
    found = flight.groupBy(day().alias("day")).agg(F.min("ID").alias("first_id"), F.max("ID").alias("last")).collect()
    starts = flight.sparkSession.createDataFrame([(d, first) for d, first, _ in found], "day string, first_id bigint")
    placed = flight.join(F.broadcast(starts), day() == F.col("day"))
    days = {d: (first, last - first + 1) for d, first, last in found}
    return placed.withColumn("ID", F.col("ID") - F.col("first_id")).select(flight.columns), days


def changed_parts(df: DataFrame, base: str, table: str, before: Iterable[Part], part: Column | None = None, fmt: str = "parquet") -> list[Part]:
    """Parts of ``df``'s rows: those of ``before`` that hold the same rows, and new ones for the others."""
    known = {p.part: p for p in before if p.table_name == table and p.format == fmt}
    if not known:
        return write_parts(df, base, table, part, fmt)
    kept, fresh = [], []
    for name, (rows, digest) in figures(df, part).items():
        old = known.get(name)
        if old is not None and (old.rows, old.digest) == (rows, digest):
            kept.append(old)
        else:
            fresh.append(name)
    if part is None and kept:
        return kept
    if part is not None and not fresh:
        return kept
    return kept + write_parts(df if part is None else df.where(part.isin(fresh)), base, table, part, fmt)


def publish(tables: dict[str, DataFrame], base: str, fmt: str = "parquet") -> list[tuple[str, int]]:
    """Publish tables of the model as a new version, in the given order; returns each one's number of rows.

    Days of flights and whole tables that the current version holds already are not written again.
    """
    spark = next(iter(tables.values())).sparkSession
    before, parts = parts_of(spark, base), []
    for table, df in tables.items():
        if table == "flight":
            placed, days = by_day(df.select([name for name, _ in TABLE_COLUMNS[table]]))
            found = changed_parts(placed, base, table, before, day(), fmt)
            parts += [p._replace(first_id=days[p.part][0], ids=days[p.part][1]) for p in found]
            if not found:
                parts.append(Part(table, NO_DATE, None, fmt, 0, "", 0, 0))
        else:
            parts += changed_parts(df, base, table, before, None, fmt)
    commit(spark, base, parts)
    return [(table, sum(p.rows for p in parts if p.table_name == table)) for table in tables]
