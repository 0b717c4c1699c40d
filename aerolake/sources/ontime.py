"""On-time report ingest: typed lines with the year their file states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sources.feeds import select_by_name

# The on-time feed columns the model reads, with their types (clocks are HHMM numbers).
ONTIME_COLUMNS = [
    ("MONTH", "int"),
    ("DAY_OF_MONTH", "int"),
    ("DAY_OF_WEEK", "int"),
    ("ORIGIN_AIRPORT_ID", "int"),
    ("DEST_AIRPORT_ID", "int"),
    ("OP_UNIQUE_CARRIER", "string"),
    ("TAIL_NUM", "string"),
    ("OP_CARRIER_FL_NUM", "int"),
    ("CRS_DEP_TIME", "double"),
    ("DEP_TIME", "double"),
    ("CRS_ARR_TIME", "double"),
    ("ARR_TIME", "double"),
    ("CANCELLED", "double"),
    ("DISTANCE", "double"),
    ("CARRIER_DELAY", "double"),
    ("WEATHER_DELAY", "double"),
    ("NAS_DELAY", "double"),
    ("SECURITY_DELAY", "double"),
]

# Files whose name contains this year hold that year's reports; all others the base year.
LATER_YEAR = 2020
BASE_YEAR = 2019


def file_year(file_name) -> F.Column:
    """The report year a file name states: 2020 if it contains '2020', else 2019."""
    return F.when(file_name.contains(str(LATER_YEAR)), F.lit(LATER_YEAR)).otherwise(F.lit(BASE_YEAR))


def ontime_ingest(raw: DataFrame) -> DataFrame:
    """Typed on-time lines: every line kept, with ``YEAR`` from its file name.

    Columns are chosen by name, case-insensitively; nothing is filtered or
    re-coded. Source order is ``file_name`` then ``line_no``.
    """
    typed = select_by_name(raw, [("file_name", "string"), ("line_no", "bigint"), *ONTIME_COLUMNS], "ontime")
    return typed.select(
        "file_name", "line_no", file_year(F.col("file_name")).alias("YEAR"), *[c for c, _ in ONTIME_COLUMNS]
    )
