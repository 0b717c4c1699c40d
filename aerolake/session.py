"""Session settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution re-plans joins and splits skewed
# partitions at run time; the session time zone keeps DATE arithmetic stable. Tables
# stored by day have hundreds of folders, which a few tasks list faster than one each.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Removes a query's shuffle files when it ends; otherwise they stay until the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables that the running step of this thread has written, if they are to go when it ends.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def build_session(app_name: str = "aerolake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (used by the command line)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. Jobs
    that cut lineage need it; it must be a filesystem every executor can reach.
    Only a session on a local master, whose executor is this process, gets a temporary folder where none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a folder shared by all executors"
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but the result is a columnar table:
    later scans prune columns, push filters into row groups and give the planner
    real sizes for choosing broadcast joins. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_table_path(spark: SparkSession, name: str) -> str:
    """A new folder for a table under the checkpoint folder."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/aerolake-tables/{name}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return path


def materialize_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """:func:`materialize` what ``build`` returns, and remove the tables that it wrote on the way.

    Shuffle files go after each query of ``build``. So a job of many steps holds the disk of its largest step, not of all.
    Tables written in other threads stay.
    """
    before, written = spark.conf.get(SHUFFLE_CLEANUP), []
    outer = _passing.set(written)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows = build()
        _passing.reset(outer)
        outer = None
        return materialize(rows, name)
    finally:
        if outer is not None:
            _passing.reset(outer)
        spark.conf.set(SHUFFLE_CLEANUP, before)
        for path in written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def together(*tasks: Callable) -> list:
    """Run steps that don't need each other at the same time, so that small jobs don't wait for one another."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        return [running.result() for running in [pool.submit(task) for task in tasks]]
