"""Weather ingest: both yearly files stacked, dates parsed, station names cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.dates import parse_feed_date
from aerolake.functions.text import clean_station_name
from aerolake.sources.feeds import select_by_name

# Daily measures and the ten weather-type flags (WT01 is fog), in feed order.
WEATHER_MEASURES = ["AWND", "PGTM", "PRCP", "TSUN", "SNOW", "SNWD", "TAVG", "TMAX", "TMIN"] + [
    f"WT{i:02d}" for i in range(1, 11)
]


def weather_ingest(raw: DataFrame) -> DataFrame:
    """One row per weather line: parsed DATE, cleaned NAME, measures unchanged."""
    spec = [("file_name", "string"), ("line_no", "bigint"), ("STATION", "string"), ("NAME", "string"), ("DATE", "string")]
    spec += [(m, "double") for m in WEATHER_MEASURES]
    typed = select_by_name(raw, spec, "weather")
    return typed.select(
        "file_name",
        "line_no",
        "STATION",
        clean_station_name(F.col("NAME")).alias("NAME"),
        parse_feed_date(F.col("DATE")).alias("DATE"),
        *WEATHER_MEASURES,
    )
