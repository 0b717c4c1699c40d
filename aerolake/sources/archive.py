"""Deliveries of raw feeds: CSV files in zip archives or in plain folders, read as the five feed tables.

A task only unpacks archives into the texts of their members. Splitting, typing and numbering lines is left to Spark.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.session import materialize
from aerolake.sources.csv_files import list_files, read_csv_contents, read_csv_lines
from aerolake.sources.feeds import FEED_TABLES
from aerolake.sources.ontime import ONTIME_COLUMNS
from aerolake.sources.weather import WEATHER_MEASURES

ONTIME_FILE = r"ONTIME_REPORTING_.*"
# Files that every delivery must hold, and the feed that each belongs to.
NAMED_FILES = {
    "airport_weather_2019.csv": "station_weather",
    "airport_weather_2020.csv": "station_weather",
    "airports_list.csv": "airport_list",
    "AIRPORT_COORDINATES.csv": "airport_coords",
    "CARRIER_DECODE.csv": "carrier_codes",
}
NAME = [("ORIGIN_AIRPORT_ID", "int"), ("DISPLAY_AIRPORT_NAME", "string")]
FEED_COLUMNS = {
    "ontime_reports": list(ONTIME_COLUMNS),
    "station_weather": [("STATION", "string"), ("NAME", "string"), ("DATE", "string"), *[(m, "double") for m in WEATHER_MEASURES]],
    "airport_list": [*NAME, ("ORIGIN_CITY_NAME", "string"), ("NAME", "string")],
    "airport_coords": [*NAME, ("LATITUDE", "double"), ("LONGITUDE", "double")],
    "carrier_codes": [("AIRLINE_ID", "int"), ("UNIQUE_CARRIER", "string"), ("UNIQUE_CARRIER_NAME", "string")],
}


def feed_pattern(feed: str) -> str:
    """Names of a feed's files."""
    return ONTIME_FILE if feed == "ontime_reports" else "|".join(re.escape(n) for n, f in NAMED_FILES.items() if f == feed)


def _check_complete(delivery: object, names: Sequence[str]) -> None:
    missing = sorted(set(NAMED_FILES) - set(names))
    if missing:
        raise ValueError(f"delivery {delivery} lacks the files {', '.join(missing)}")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """The feeds' files in zip archives: ``archive_id`` and ``content`` in; ``file_id`` (the archive's), ``file_name``, ``content`` out.

    Other members are left out. An archive that lacks one of the named files fails the job.
    """
    wanted = re.compile("|".join([ONTIME_FILE, *map(re.escape, NAMED_FILES)]))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    _check_complete(archive_id, archive.namelist())
                    for name in filter(wanted.fullmatch, archive.namelist()):
                        text = archive.read(name).decode("utf-8")
                        yield pa.record_batch([pa.array([v]) for v in (archive_id, name, text)], names=["file_id", "file_name", "content"])

    ids = archives.selectExpr("cast(archive_id as long) archive_id", "content").repartition("archive_id")
    return materialize(ids.mapInArrow(unpack, "file_id long, file_name string, content string"), "csv-files")


def read_unpacked(files: DataFrame) -> dict[str, DataFrame]:
    """Each feed's typed lines, with ``file_id``, ``file_name`` and ``line_no`` within the file."""
    spread = files.repartition("file_id", "file_name")
    return {
        feed: read_csv_contents(spread.where(F.col("file_name").rlike(f"^({feed_pattern(feed)})$")), FEED_COLUMNS[feed])
        for feed in FEED_TABLES
    }


def read_folders(spark: SparkSession, paths: Sequence[str] | str) -> dict[str, DataFrame]:
    """The same from plain CSV files; ``file_id`` is the folder that holds the file. Every folder must be complete."""
    folders: dict[str, list[str]] = {}
    for path in list_files(spark, paths):
        folder, name = path.rsplit("/", 1)
        folders.setdefault(folder, []).append(name)
    for folder, names in folders.items():
        _check_complete(folder, names)
    folder = F.regexp_replace("path", "/[^/]*$", "")
    return {
        feed: read_csv_lines(spark, paths, FEED_COLUMNS[feed], f"({feed_pattern(feed)})$").withColumn("file_id", folder).drop("path")
        for feed in FEED_TABLES
    }


def as_one_delivery(lines: DataFrame) -> DataFrame:
    """Files of one name as one file: lines of later deliveries (by ``file_id``) are numbered on from the earlier ones."""
    sizes = lines.groupBy("file_name", "file_id").agg(F.max("line_no").alias("size"))
    earlier = Window.partitionBy("file_name").orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_name", "file_id", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    numbered = lines.join(starts, ["file_name", "file_id"]).withColumn("line_no", F.col("line_no") + F.col("start"))
    return numbered.drop("start", "file_id")


def write_feeds(feeds: dict[str, DataFrame], out_dir: str) -> None:
    """Write each feed as ``out_dir/<feed>.parquet``."""
    for feed, lines in feeds.items():
        lines.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{feed}.parquet")


def read_archives(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Zip files as rows of ``archive_id``, in the order of their paths, and ``content``."""
    found = spark.read.format("binaryFile").load(paths)
    numbers = Window.orderBy("path")
    order = found.select("path").withColumn("archive_id", F.row_number().over(numbers))
    return found.join(order, "path").select("archive_id", "content")
