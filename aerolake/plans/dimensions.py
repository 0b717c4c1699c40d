"""Dimension builds: location, airport, airline and aircraft, all unscoped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.text import city_state
from aerolake.operators.grouping import first_non_null, first_row_by
from aerolake.operators.numbering import first_position_id, first_seen_id
from aerolake.schema import conform

SOURCE_ORDER = ["file_name", "line_no"]


def build_location(airport_list: DataFrame) -> DataFrame:
    """One row per distinct (CITY, STATE) split of the airport list's city names.

    LOCATION_ID is the 1-based position (in ``line_no`` order) of the first line
    giving the pair, so ids have gaps. Nothing is trimmed: STATE keeps its
    leading space and is null without a comma.
    """
    city, state = city_state(F.col("ORIGIN_CITY_NAME"))
    places = airport_list.select(city.alias("CITY"), state.alias("STATE"), "line_no")
    return conform(first_position_id(places, ["CITY", "STATE"], ["line_no"], "LOCATION_ID"), "location")


def collapse_coordinates(airport_coords: DataFrame) -> DataFrame:
    """Collapse each airport's coordinate history to first non-null values per column.

    Afterwards, of rows equal in name, latitude and longitude (nulls equal),
    only the lowest id survives.
    """
    cols = ["DISPLAY_AIRPORT_NAME", "LATITUDE", "LONGITUDE"]
    firsts = first_non_null(airport_coords, ["ORIGIN_AIRPORT_ID"], ["line_no"], cols)
    merged = firsts.groupBy(*cols).agg(F.min("ORIGIN_AIRPORT_ID").alias("ORIGIN_AIRPORT_ID"))
    return merged.select(
        F.col("ORIGIN_AIRPORT_ID").cast("int"),
        F.col("DISPLAY_AIRPORT_NAME").cast("string"),
        F.col("LATITUDE").cast("double"),
        F.col("LONGITUDE").cast("double"),
    )


def build_airport(airport_coords: DataFrame, airport_list: DataFrame, location: DataFrame) -> DataFrame:
    """Airports whose collapsed coordinates match an airport-list line on id and name.

    The first matching line by ``line_no`` supplies the city, whose location id is
    attached (null city parts match null). An airport whose collapsed name is not
    listed under its id is lost.
    """
    coords = collapse_coordinates(airport_coords)
    listed = first_row_by(
        airport_list, ["ORIGIN_AIRPORT_ID", "DISPLAY_AIRPORT_NAME"], ["line_no"], ["ORIGIN_CITY_NAME"]
    )
    city, state = city_state(F.col("ORIGIN_CITY_NAME"))
    matched = coords.join(listed, ["ORIGIN_AIRPORT_ID", "DISPLAY_AIRPORT_NAME"], "inner").select(
        "ORIGIN_AIRPORT_ID", "DISPLAY_AIRPORT_NAME", "LATITUDE", "LONGITUDE", city.alias("CITY"), state.alias("STATE")
    )
    loc = location.select(
        F.col("LOCATION_ID"), F.col("CITY").alias("L_CITY"), F.col("STATE").alias("L_STATE")
    )
    joined = matched.join(
        loc,
        matched["CITY"].eqNullSafe(loc["L_CITY"]) & matched["STATE"].eqNullSafe(loc["L_STATE"]),
        "left",
    )
    return conform(
        joined.withColumnsRenamed({"ORIGIN_AIRPORT_ID": "AIRPORT_ID", "DISPLAY_AIRPORT_NAME": "AIRPORT_NAME"}),
        "airport",
    )


def airline_first_lines(carrier_codes: DataFrame) -> DataFrame:
    """One row per AIRLINE_ID with its first line's code and name, and that first line_no."""
    firsts = first_row_by(carrier_codes, ["AIRLINE_ID"], ["line_no"], ["UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "line_no"])
    return firsts.withColumnRenamed("line_no", "first_line")


def build_airline(carrier_codes: DataFrame) -> DataFrame:
    """The carrier dimension: one row per AIRLINE_ID, valued from its first line."""
    return conform(airline_first_lines(carrier_codes), "airline")


def carrier_lookup(carrier_codes: DataFrame) -> DataFrame:
    """Code to airline: of the airlines whose (first-line) code is this code, the earliest listed."""
    firsts = airline_first_lines(carrier_codes)
    return firsts.groupBy("UNIQUE_CARRIER").agg(
        F.min_by("AIRLINE_ID", "first_line").alias("AIRLINE_ID")
    )


def aircraft_keys(ontime: DataFrame, carrier_codes: DataFrame) -> DataFrame:
    """Numbered (carrier code, flight number) pairs with their airline, plus the join keys.

    Pairs are numbered 1, 2, ... by first line in source order over every line.
    UNIQUE_CARRIER and AIRLINE_ID come from the airline and are null for an
    unknown code. ``FL_NUM`` keeps the integer flight number for joining.
    """
    pairs = first_seen_id(
        ontime.select("OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", *SOURCE_ORDER),
        ["OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM"],
        SOURCE_ORDER,
        "AIRCRAFT_ID",
    )
    lookup = carrier_lookup(carrier_codes)
    joined = pairs.join(lookup, pairs["OP_UNIQUE_CARRIER"] == lookup["UNIQUE_CARRIER"], "left")
    return joined.select(
        "AIRCRAFT_ID",
        F.lit(None).cast("string").alias("TAIL_NUM"),
        F.col("OP_CARRIER_FL_NUM").cast("string").alias("OP_CARRIER_FL_NUM"),
        lookup["UNIQUE_CARRIER"],
        lookup["AIRLINE_ID"].cast("int").alias("AIRLINE_ID"),
        F.col("OP_UNIQUE_CARRIER").alias("CODE"),
        pairs["OP_CARRIER_FL_NUM"].alias("FL_NUM"),
    )


def build_aircraft(ontime: DataFrame, carrier_codes: DataFrame) -> DataFrame:
    """The aircraft dimension (one row per carrier code and flight number), unscoped."""
    return conform(aircraft_keys(ontime, carrier_codes), "aircraft")
