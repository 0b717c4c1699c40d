"""Whole files as a stream: a landed file may be written in many parts, but arrives once, by one record.

A delivery writes its rows to a new folder and then adds one record to the folder's list of arrivals. The stream follows
that list, so it sees a delivery when it is complete, and each of its batches is one delivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerolake.sinks.versioned import new_version

ARRIVALS = "_arrivals"
ARRIVAL_SCHEMA = "file_name string, path string"


def announce(spark: SparkSession, landing_dir: str, file_name: str, path: str) -> None:
    """Record that a file has arrived whole at ``path``, a Parquet folder."""
    record = spark.createDataFrame([(file_name, path)], ARRIVAL_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{landing_dir.rstrip('/')}/{ARRIVALS}")


def deliver(rows: DataFrame, landing_dir: str, file_name: str) -> None:
    """Land the rows of one file, in as many parts as they come, and announce it."""
    path = f"{landing_dir.rstrip('/')}/files/{new_version()}"
    rows.write.parquet(path)
    announce(rows.sparkSession, landing_dir, file_name, path)


def follow_arrivals(
    spark: SparkSession, landing_dir: str, schema: str, checkpoint_location: str, apply: Callable[[DataFrame, str], None]
) -> None:
    """Call ``apply`` with the rows and name of each file that has arrived and was not applied yet, one after another.

    After a stop the file that was being applied comes again, so ``apply`` must bear repeats.
    """

    def each(batch: DataFrame, _: int) -> None:
        for arrival in batch.orderBy("file_name").collect():
            apply(batch.sparkSession.read.schema(schema).parquet(arrival["path"]), arrival["file_name"])

    arrivals = spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", 1).json(f"{landing_dir.rstrip('/')}/{ARRIVALS}")
    query = arrivals.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
