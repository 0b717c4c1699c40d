"""Locating the raw feeds.

Each feed is one table under a source folder, stored as Parquet with the feed's
own column names plus ``file_name`` and ``line_no``, which give every line's
source file and position and so fix source order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = ("ontime_reports", "station_weather", "airport_list", "airport_coords", "carrier_codes")


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def select_by_name(df: DataFrame, spec: Sequence[tuple[str, str]], feed: str) -> DataFrame:
    """Keep the ``(name, type)`` columns of ``spec``, matching names case-insensitively.

    Fails when a required column is missing, so a reordered or renamed header can
    never shift values into the wrong column.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [name for name, _ in spec if name.lower() not in by_lower]
    if missing:
        raise ValueError(f"{feed}: missing required columns {missing}")
    return df.select(*[F.col(f"`{by_lower[name.lower()]}`").cast(dtype).alias(name) for name, dtype in spec])
