"""Scoping: restrict the model to chosen airlines and one year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.dates import year_range

# The two carriers and the year the published model covers.
DEFAULT_AIRLINE_IDS = (19790, 19805)
DEFAULT_YEAR = 2019


def scope_tables(
    airline: DataFrame,
    aircraft: DataFrame,
    flight: DataFrame,
    airport: DataFrame,
    location: DataFrame,
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS,
    year: int = DEFAULT_YEAR,
) -> dict[str, DataFrame]:
    """Keep the listed airlines, their aircraft, their flights in ``year``, and touched airports.

    Nothing is renumbered. Airports are kept when a kept flight leaves from or
    arrives at them, locations when a kept airport lies there. Membership tests
    are semi-joins on small key sets, never collected to the driver. Applying
    this twice gives the same tables.
    """
    ids = list(airline_ids)
    kept_airline = airline.where(F.col("AIRLINE_ID").isin(ids))
    kept_aircraft = aircraft.where(F.col("AIRLINE_ID").isin(ids))
    kept_flight = flight.where(year_range("DATE", year)).join(
        F.broadcast(kept_aircraft.select("AIRCRAFT_ID")), "AIRCRAFT_ID", "left_semi"
    ).select(*flight.columns)
    touched = kept_flight.select(
        F.explode(F.array("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID")).alias("AIRPORT_ID")
    ).distinct()
    kept_airport = airport.join(touched, "AIRPORT_ID", "left_semi")
    kept_location = location.join(kept_airport.select("LOCATION_ID"), "LOCATION_ID", "left_semi")
    return {
        "airline": kept_airline,
        "aircraft": kept_aircraft,
        "flight": kept_flight,
        "airport": kept_airport,
        "location": kept_location,
    }
