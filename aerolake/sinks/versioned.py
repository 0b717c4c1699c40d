"""Publish tables as immutable versions with a commit log, so readers never see half a table.

Each write goes to a fresh folder ``<base>/<table>/<version>``; only after it
has completed is a one-line commit record appended under ``<base>/_commits``.
Readers resolve a table through its newest commit. A job stopped mid-write
leaves an uncommitted folder that no reader sees, and a rerun publishes a new
version whole. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.session import checkpoint_dir

COMMITS = "_commits"
_COMMIT_SCHEMA = "table_name string, path string, version string, format string, rows bigint"


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def output_base(spark: SparkSession, job: str) -> str:
    """Default output folder of a job: ``aerolake.output.dir`` if set, else under the checkpoint folder."""
    configured = spark.conf.get("aerolake.output.dir", None)
    root = configured or f"{checkpoint_dir(spark).rstrip('/')}/aerolake-output"
    return f"{root.rstrip('/')}/{job}"


def publish(df: DataFrame, base: str, table: str, fmt: str = "parquet", version: str | None = None) -> tuple[str, int]:
    """Write ``df`` as a new version of ``table`` under ``base`` and commit it.

    Returns the version folder and the number of rows read back from it.
    """
    spark = df.sparkSession
    version = version or new_version()
    path = f"{base.rstrip('/')}/{table}/{version}"
    df.write.format(fmt).mode("errorifexists").save(path)
    rows = spark.read.format(fmt).load(path).count()
    record = spark.createDataFrame([(table, path, version, fmt, rows)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{base.rstrip('/')}/{COMMITS}")
    return path, rows


def publish_many(
    tables: dict[str, DataFrame], base: str, fmt: str = "parquet", version: str | None = None
) -> list[tuple[str, int]]:
    """Write several tables, in the given order, and commit them together in one record file.

    Readers see either all of the new versions or none of them. Returns (table, rows) pairs.
    """
    spark = next(iter(tables.values())).sparkSession
    version = version or new_version()
    records = []
    for table, df in tables.items():
        path = f"{base.rstrip('/')}/{table}/{version}"
        df.write.format(fmt).mode("errorifexists").save(path)
        records.append((table, path, version, fmt, spark.read.format(fmt).load(path).count()))
    spark.createDataFrame(records, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
        f"{base.rstrip('/')}/{COMMITS}"
    )
    return [(r[0], r[4]) for r in records]


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A log folder of JSON records, or None if nothing was ever written there. Any other failure is raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def versions(spark: SparkSession, base: str) -> DataFrame:
    """Every committed version: ``version`` (1 for the oldest), ``table_name``, ``path``, ``format``, ``is_current``."""
    commits = read_log(spark, f"{base.rstrip('/')}/{COMMITS}", _COMMIT_SCHEMA)
    if commits is None:
        raise FileNotFoundError(f"nothing was published under {base}")
    number = F.dense_rank().over(Window.partitionBy("table_name").orderBy("version")).alias("version")
    latest = F.max("version").over(Window.partitionBy("table_name"))
    return commits.select(number, "table_name", "path", "format", (F.col("version") == latest).alias("is_current"))


def current_version(spark: SparkSession, base: str, table: str) -> dict | None:
    """The newest commit record of ``table``, or None if it was never published."""
    commits = read_log(spark, f"{base.rstrip('/')}/{COMMITS}", _COMMIT_SCHEMA)
    if commits is None:
        return None
    latest = commits.where(F.col("table_name") == table).orderBy(F.col("version").desc()).limit(1).collect()
    return latest[0].asDict() if latest else None


def read_published(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read the committed version of ``table``."""
    record = current_version(spark, base, table)
    if record is None:
        raise FileNotFoundError(f"{table} was never published under {base}")
    return spark.read.format(record["format"]).load(record["path"])
