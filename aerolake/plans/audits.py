"""Audits of the lookup feeds: conflicting codes and names, and station links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.text import clean_station_name
from aerolake.operators.grouping import first_row_by


def carrier_decode_conflicts(carrier_codes: DataFrame) -> DataFrame:
    """Codes owned by several airline ids, and airline ids with several (code, name) pairs.

    Columns: kind ('code' or 'airline'), value (the code, or the id as text),
    variants (distinct counterparts) and first_line (smallest line involved).
    Repeated lines count once; a null name counts as a value.
    """
    codes = (
        carrier_codes.groupBy("UNIQUE_CARRIER")
        .agg(F.countDistinct("AIRLINE_ID").alias("variants"), F.min("line_no").alias("first_line"))
        .where(F.col("variants") >= 2)
        .select(F.lit("code").alias("kind"), F.col("UNIQUE_CARRIER").alias("value"), "variants", "first_line")
    )
    airlines = (
        carrier_codes.groupBy("AIRLINE_ID")
        .agg(
            F.countDistinct(F.struct("UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME")).alias("variants"),
            F.min("line_no").alias("first_line"),
        )
        .where(F.col("variants") >= 2)
        .select(
            F.lit("airline").alias("kind"), F.col("AIRLINE_ID").cast("string").alias("value"), "variants", "first_line"
        )
    )
    return codes.unionByName(airlines).select(
        "kind", "value", F.col("variants").cast("long"), F.col("first_line").cast("long")
    )


def airport_name_conflicts(airport_list: DataFrame, airport_coords: DataFrame) -> DataFrame:
    """Airport ids whose list lines disagree on (name, city, NAME), or whose coordinate rows carry other names."""
    listed = (
        airport_list.groupBy("ORIGIN_AIRPORT_ID")
        .agg(
            F.countDistinct(F.struct("DISPLAY_AIRPORT_NAME", "ORIGIN_CITY_NAME", "NAME")).alias("variants"),
            F.min("line_no").alias("first_line"),
        )
        .where(F.col("variants") >= 2)
        .withColumn("source", F.lit("list"))
    )
    coords = (
        airport_coords.groupBy("ORIGIN_AIRPORT_ID")
        .agg(
            F.countDistinct(F.struct("DISPLAY_AIRPORT_NAME")).alias("variants"),
            F.min("line_no").alias("first_line"),
        )
        .where(F.col("variants") >= 2)
        .withColumn("source", F.lit("coords"))
    )
    return listed.unionByName(coords).select(
        F.col("ORIGIN_AIRPORT_ID").cast("int"),
        "source",
        F.col("variants").cast("long"),
        F.col("first_line").cast("long"),
    )


def weather_station_link_audit(station_weather: DataFrame, airport: DataFrame) -> DataFrame:
    """Per station: cleaned name of its first line, the airport it links to, its line count,
    and how many distinct stations share that airport.

    ``airport`` is the unscoped airport table; a name shared by several airports
    links to the lowest id.
    """
    firsts = first_row_by(station_weather, ["STATION"], ["file_name", "line_no"], ["NAME"])
    counts = station_weather.groupBy("STATION").agg(F.count(F.lit(1)).alias("lines"))
    by_name = airport.groupBy(F.col("AIRPORT_NAME").alias("cleaned_name")).agg(F.min("AIRPORT_ID").alias("AIRPORT_ID"))
    stations = (
        firsts.select("STATION", clean_station_name(F.col("NAME")).alias("cleaned_name"))
        .join(by_name, "cleaned_name", "left")
        .join(counts, "STATION")
    )
    per_airport = (
        stations.where(F.col("AIRPORT_ID").isNotNull())
        .groupBy("AIRPORT_ID")
        .agg(F.countDistinct("STATION").alias("stations_at_airport"))
    )
    return stations.join(per_airport, "AIRPORT_ID", "left").select(
        "STATION",
        "cleaned_name",
        F.col("AIRPORT_ID").cast("int"),
        F.col("lines").cast("long"),
        F.col("stations_at_airport").cast("long"),
    )
