"""The weather table: station days linked to airports by cleaned name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.numeric import round_half_up_int
from aerolake.operators.numbering import sequence_id
from aerolake.schema import conform

DOUBLE_MEASURES = ["AWND", "PGTM", "PRCP"]
INTEGER_MEASURES = ["SNOW", "SNWD", "TAVG", "TMAX", "TMIN"] + [f"WT{i:02d}" for i in range(1, 11)]


def build_weather(weather_lines: DataFrame, airport: DataFrame) -> DataFrame:
    """Link ingested weather lines to airports whose name equals the cleaned station name.

    Unlinked and null-named lines drop out; both years stay. WEATHER_ID numbers
    rows from 0 by AIRPORT_ID, DATE, STATION, then source order. Integer
    measures are rounded half away from zero; TSUN is kept as text.
    """
    names = airport.select("AIRPORT_ID", F.col("AIRPORT_NAME"))
    linked = weather_lines.join(names, weather_lines["NAME"] == names["AIRPORT_NAME"], "inner").select(
        "file_name",
        "line_no",
        "STATION",
        "DATE",
        *DOUBLE_MEASURES,
        F.col("TSUN").cast("string").alias("TSUN"),
        *[round_half_up_int(F.col(c)).alias(c) for c in INTEGER_MEASURES],
        "AIRPORT_ID",
    )
    numbered = sequence_id(linked, ["AIRPORT_ID", "DATE", "STATION", "file_name", "line_no"], "WEATHER_ID")
    return conform(numbered, "weather")
