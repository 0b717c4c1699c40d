"""The aircraft inventory feed: a windows-1252 CSV of airframes, read into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.sources.csv_files import read_csv_feed

INVENTORY_ENCODING = "windows-1252"

# Inventory columns read by default, with their types; files may hold more, in any order.
INVENTORY_COLUMNS = [
    ("YEAR", "int"),
    ("CARRIER", "string"),
    ("CARRIER_NAME", "string"),
    ("MANUFACTURE_YEAR", "int"),
    ("TAIL_NUMBER", "string"),
    ("NUMBER_OF_SEATS", "int"),
    ("MANUFACTURER", "string"),
    ("MODEL", "string"),
    ("OPERATING_STATUS", "string"),
]


def read_fleet_inventory(spark: SparkSession, paths, columns=INVENTORY_COLUMNS) -> DataFrame:
    """Typed inventory rows decoded from windows-1252, with their file and line; text is kept as written."""
    return read_csv_feed(spark, paths, columns, encoding=INVENTORY_ENCODING)
