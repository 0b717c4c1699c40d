"""Delay and weather reports over the normalized model.

Clocks are minutes since midnight compared without dates, so a null clock
fails every comparison. Each report first reduces the flight fact with a
map-side partial aggregate to the keys it joins on (aircraft, airport, date),
so the fact table is never shuffled row by row and a hub airport's rows are
combined before they leave their task. The joins then run on those small
aggregates, and the counts are re-weighted by the matching dimension or
weather rows, which gives exactly the row counts of the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.clocks import clock_diff, format_clock, rollover_diff
from aerolake.functions.dates import year_range
from aerolake.functions.numeric import percent_half_up, rounded_mean
from aerolake.operators.numbering import sequence_id
from aerolake.plans.model import Model

# Parameters the reports use unless told otherwise.
ARRIVAL_CITY_THRESHOLD = 999
FOG_DELAY_THRESHOLD = 30
SNOW_THRESHOLD = 3
TOP_K = 5
REPORT_YEAR = 2019


def late_departure() -> Column:
    return F.col("CRS_DEP_TIME") < F.col("DEP_TIME")


def late_arrival() -> Column:
    return F.col("CRS_ARR_TIME") < F.col("ARR_TIME")


# The keys that each report's flights are summed by.
SUM_KEYS = {
    "knock_on_delays": ["AIRCRAFT_ID", "DEST_AIRPORT_ID"],
    "avg_departure_delay": ["AIRCRAFT_ID", "ORIGIN_AIRPORT_ID"],
    "fog_cancellations": ["ORIGIN_AIRPORT_ID", "DATE"],
    "arrival_delays_by_city": ["DEST_AIRPORT_ID"],
    "fog_arrival_delay": ["DEST_AIRPORT_ID", "DATE", "AIRCRAFT_ID"],
    "snow_delays": ["DEST_AIRPORT_ID", "DATE"],
}


def flight_sums(flight: DataFrame, report: str, also: Sequence[str] = ()) -> DataFrame:
    """The flights that a report is about, summed by its keys: how many (``n``) and their minutes of delay (``s``).

    ``also`` names further keys.
    """
    late_either = F.coalesce(late_departure(), F.lit(False)) | F.coalesce(late_arrival(), F.lit(False))
    departure, arrival = clock_diff("DEP_TIME", "CRS_DEP_TIME"), clock_diff("ARR_TIME", "CRS_ARR_TIME")
    condition, delay = {
        "knock_on_delays": (late_departure() & late_arrival(), arrival),
        "avg_departure_delay": (late_departure(), departure),
        "fog_cancellations": (F.col("CANCELLED") == 1, F.lit(0)),
        "arrival_delays_by_city": (late_arrival(), arrival),
        "fog_arrival_delay": (late_departure() & late_arrival(), arrival),
        "snow_delays": (late_either, F.lit(0)),
    }[report]
    return flight.where(condition).groupBy(*also, *SUM_KEYS[report]).agg(F.sum(delay).alias("s"), F.count(F.lit(1)).alias("n"))


def _sums(model: Model, report: str) -> DataFrame:
    """A report's summed flights: those that the model keeps, or else sums over its flight table."""
    return model.sums[report] if model.sums is not None else flight_sums(model.flight, report)


def _carrier_names(model: Model) -> DataFrame:
    """AIRCRAFT_ID to the airline name, through aircraft and airline (inner joins)."""
    return model.carrier_names()


def _airport_names(model: Model, key: str) -> DataFrame:
    return model.airport.select(F.col("AIRPORT_ID").alias(key), "AIRPORT_NAME")


def knock_on_delays(model: Model) -> DataFrame:
    """Flights late at both ends, counted per destination airport name and airline name."""
    per_key = _sums(model, "knock_on_delays")
    joined = per_key.join(_carrier_names(model), "AIRCRAFT_ID").join(
        _airport_names(model, "DEST_AIRPORT_ID"), "DEST_AIRPORT_ID"
    )
    return (
        joined.groupBy("AIRPORT_NAME", "UNIQUE_CARRIER_NAME")
        .agg(F.sum("n").cast("long").alias("DELAY_COUNT"))
        .select(
            F.col("AIRPORT_NAME").alias("DEST_AIRPORT"),
            F.col("UNIQUE_CARRIER_NAME").alias("AIRLINE"),
            "DELAY_COUNT",
        )
        .orderBy(F.col("DEST_AIRPORT").asc(), F.col("DELAY_COUNT").desc(), F.col("AIRLINE").asc())
    )


def avg_departure_delay(model: Model) -> DataFrame:
    """Rounded mean delay of late departures per origin airport name.

    Aircraft and airline are joined only to drop flights without a match.
    """
    per_key = _sums(model, "avg_departure_delay")
    joined = per_key.join(_carrier_names(model).select("AIRCRAFT_ID"), "AIRCRAFT_ID").join(
        _airport_names(model, "ORIGIN_AIRPORT_ID"), "ORIGIN_AIRPORT_ID"
    )
    return (
        joined.groupBy("AIRPORT_NAME")
        .agg(rounded_mean(F.sum("s"), F.sum("n")).alias("DELAY_AT_ORIGIN"))
        .select(F.col("AIRPORT_NAME").alias("ORIGIN_AIRPORT"), "DELAY_AT_ORIGIN")
        .orderBy(F.col("DELAY_AT_ORIGIN").desc(), F.col("ORIGIN_AIRPORT").asc())
    )


def _weather_per_day(model: Model, key: str, condition: Column | None = None) -> DataFrame:
    """Weather rows per (airport, date), optionally only those meeting ``condition``."""
    w = model.weather if condition is None else model.weather.where(condition)
    return w.groupBy(F.col("AIRPORT_ID").alias(key), "DATE").agg(
        F.count(F.lit(1)).alias("w_rows"),
        F.count(F.when(F.col("WT01") == 1, 1)).alias("w_fog"),
    )


def fog_cancellations(model: Model, year: int = REPORT_YEAR) -> DataFrame:
    """Cancellations per origin airport and month, those on foggy days, and their percentage.

    A cancellation counts once per origin weather row of its day and drops out
    without one.
    """
    per_day = _sums(model, "fog_cancellations").where(year_range("DATE", year))
    joined = per_day.join(_weather_per_day(model, "ORIGIN_AIRPORT_ID"), ["ORIGIN_AIRPORT_ID", "DATE"]).join(
        _airport_names(model, "ORIGIN_AIRPORT_ID"), "ORIGIN_AIRPORT_ID"
    )
    grouped = joined.groupBy("AIRPORT_NAME", F.month("DATE").alias("MONTH")).agg(
        F.sum(F.col("n") * F.col("w_fog")).cast("long").alias("CANCELLATION_DUE_TO_FOG"),
        F.sum(F.col("n") * F.col("w_rows")).cast("long").alias("CANCELLED_COUNT"),
    )
    return grouped.select(
        F.col("AIRPORT_NAME").alias("ORIGIN_AIRPORT"),
        F.col("MONTH").cast("int"),
        "CANCELLATION_DUE_TO_FOG",
        "CANCELLED_COUNT",
        percent_half_up("CANCELLATION_DUE_TO_FOG", "CANCELLED_COUNT").alias("PERCENT_CANCELLATIONS"),
    ).orderBy(F.col("CANCELLED_COUNT").desc(), F.col("ORIGIN_AIRPORT").asc(), F.col("MONTH").asc())


def arrival_delays_by_city(model: Model, more_than: int = ARRIVAL_CITY_THRESHOLD) -> DataFrame:
    """Late arrivals per destination city and state, keeping counts above ``more_than``."""
    per_airport = _sums(model, "arrival_delays_by_city")
    places = model.airport_places().select(F.col("AIRPORT_ID").alias("DEST_AIRPORT_ID"), "CITY", "STATE")
    return (
        per_airport.join(places, "DEST_AIRPORT_ID")
        .groupBy("CITY", "STATE")
        .agg(F.sum("n").cast("long").alias("DELAY_COUNT"))
        .where(F.col("DELAY_COUNT") > more_than)
        .orderBy(F.col("DELAY_COUNT").desc(), F.col("CITY").asc(), F.col("STATE").asc())
    )


def fog_arrival_delay(model: Model, more_than: int = FOG_DELAY_THRESHOLD) -> DataFrame:
    """Rounded mean arrival delay of flights late at both ends on foggy days at the destination.

    Per destination airport name and airline name; a flight counts once per fog
    row of its destination and date. Only rounded means above ``more_than`` stay.
    """
    per_key = _sums(model, "fog_arrival_delay")
    fog = model.weather.where(F.col("WT01") == 1).groupBy(
        F.col("AIRPORT_ID").alias("DEST_AIRPORT_ID"), "DATE"
    ).agg(F.count(F.lit(1)).alias("w"))
    joined = (
        per_key.join(fog, ["DEST_AIRPORT_ID", "DATE"])
        .join(_carrier_names(model), "AIRCRAFT_ID")
        .join(_airport_names(model, "DEST_AIRPORT_ID"), "DEST_AIRPORT_ID")
    )
    return (
        joined.groupBy("AIRPORT_NAME", "UNIQUE_CARRIER_NAME")
        .agg(rounded_mean(F.sum(F.col("s") * F.col("w")), F.sum(F.col("n") * F.col("w"))).alias("DELAY_IN_MINS"))
        .where(F.col("DELAY_IN_MINS") > more_than)
        .orderBy(F.col("DELAY_IN_MINS").desc(), F.col("AIRPORT_NAME").asc(), F.col("UNIQUE_CARRIER_NAME").asc())
    )


def snow_delays(model: Model, snow_above: int = SNOW_THRESHOLD) -> DataFrame:
    """Flights late at either end counted per destination airport on days of heavy snow.

    Heavy snow is the stored (rounded) SNOW above ``snow_above``, null read as 0;
    a flight counts once per such weather row.
    """
    per_day = _sums(model, "snow_delays")
    snow = model.weather.where(F.coalesce(F.col("SNOW"), F.lit(0)) > snow_above).groupBy(
        F.col("AIRPORT_ID").alias("DEST_AIRPORT_ID"), "DATE"
    ).agg(F.count(F.lit(1)).alias("w"))
    joined = per_day.join(snow, ["DEST_AIRPORT_ID", "DATE"]).join(
        _airport_names(model, "DEST_AIRPORT_ID"), "DEST_AIRPORT_ID"
    )
    return (
        joined.groupBy("AIRPORT_NAME")
        .agg(F.sum(F.col("n") * F.col("w")).cast("long").alias("DELAY_COUNT_DUE_TO_SNOW"))
        .select(F.col("AIRPORT_NAME").alias("DEST_AIRPORT"), "DELAY_COUNT_DUE_TO_SNOW")
        .orderBy(F.col("DELAY_COUNT_DUE_TO_SNOW").desc(), F.col("DEST_AIRPORT").asc())
    )


def _places(model: Model, prefix: str) -> DataFrame:
    """Airport with its location, columns prefixed for one role."""
    return model.airport_places().select(
        F.col("AIRPORT_ID").alias(f"{prefix}_AIRPORT_ID"),
        F.col("AIRPORT_NAME").alias(f"{prefix}_AIRPORT_NAME"),
        F.col("CITY").alias(f"{prefix}_CITY"),
        F.col("STATE").alias(f"{prefix}_STATE"),
    )


DELAYED_FLIGHT_COLUMNS = [
    "RANK",
    "CARRIER",
    "ORIGIN_AIRPORT_NAME",
    "DEST_AIRPORT_NAME",
    "ORIGIN_CITY",
    "ORIGIN_STATE",
    "DEST_CITY",
    "DEST_STATE",
    "DATE",
    "CRS_DEP_TIME",
    "DEP_TIME",
    "CRS_ARR_TIME",
    "ARR_TIME",
    "DELAY_DURATION",
]


def _top_delayed(model: Model, flights: DataFrame, k: int) -> DataFrame:
    """The ``k`` flights with the largest ``delay`` after the inner joins, ties to the smaller ID."""
    joined = (
        flights.join(_places(model, "DEST"), "DEST_AIRPORT_ID")
        .join(_places(model, "ORIGIN"), "ORIGIN_AIRPORT_ID")
        .join(_carrier_names(model), "AIRCRAFT_ID")
    )
    top = joined.orderBy(F.col("delay").desc(), F.col("ID").asc()).limit(k)
    ranked = top.withColumn("RANK", F.row_number().over(Window.orderBy(F.col("delay").desc(), F.col("ID").asc())))
    return ranked.select(
        F.col("RANK").cast("int"),
        F.col("UNIQUE_CARRIER_NAME").alias("CARRIER"),
        "ORIGIN_AIRPORT_NAME",
        "DEST_AIRPORT_NAME",
        "ORIGIN_CITY",
        "ORIGIN_STATE",
        "DEST_CITY",
        "DEST_STATE",
        "DATE",
        *[format_clock(c).alias(c) for c in ["CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME"]],
        format_clock("delay").alias("DELAY_DURATION"),
    ).orderBy("RANK")


def most_delayed_flights(model: Model, k: int = TOP_K) -> DataFrame:
    """The ``k`` late arrivals with the largest clock difference, with places and carrier.

    Clocks carry no date, so a flight due at 00:00 that lands at 23:50 scores 23:50.
    The limit is a top-k: each task keeps its best ``k`` and one task merges them.
    """
    late = model.flight.where(late_arrival()).withColumn("delay", clock_diff("ARR_TIME", "CRS_ARR_TIME"))
    return _top_delayed(model, late, k)


def delay_minutes_rollover(model: Model) -> DataFrame:
    """Per flight, departure and arrival delay in minutes measured across midnight."""
    return model.flight.select(
        "ID",
        rollover_diff("DEP_TIME", "CRS_DEP_TIME").alias("DEP_DELAY"),
        rollover_diff("ARR_TIME", "CRS_ARR_TIME").alias("ARR_DELAY"),
    )


def most_delayed_flights_rollover(model: Model, k: int = TOP_K) -> DataFrame:
    """As :func:`most_delayed_flights`, with delays measured across midnight."""
    delayed = model.flight.withColumn("delay", rollover_diff("ARR_TIME", "CRS_ARR_TIME")).where(F.col("delay") > 0)
    return _top_delayed(model, delayed, k)


def flight_daily_weather(model: Model) -> DataFrame:
    """Each flight paired with every weather row of its origin or destination on its date.

    The flight is unfolded into its two (role, airport) rows first, so one join
    covers both roles.
    """
    roles = model.flight.select(
        "ID",
        "DATE",
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("ROLE"), F.col("ORIGIN_AIRPORT_ID").alias("AIRPORT_ID")),
                F.struct(F.lit("destination").alias("ROLE"), F.col("DEST_AIRPORT_ID").alias("AIRPORT_ID")),
            )
        ).alias("r"),
    ).select("ID", "DATE", "r.ROLE", "r.AIRPORT_ID")
    return roles.join(model.weather.select("WEATHER_ID", "AIRPORT_ID", "DATE"), ["AIRPORT_ID", "DATE"]).select(
        "ID", "ROLE", "WEATHER_ID"
    )


def weather_airport_day_duplicates(model: Model) -> DataFrame:
    """Airport-days held by two or more weather rows, with their row and station counts."""
    return (
        model.weather.groupBy("AIRPORT_ID", "DATE")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("STATION").alias("stations"))
        .where(F.col("rows") > 1)
        .orderBy("AIRPORT_ID", "DATE")
    )


# The reports the reporting entry point runs, with their default parameters.
REPORTS = {
    "knock_on_delays": knock_on_delays,
    "avg_departure_delay": avg_departure_delay,
    "fog_cancellations": fog_cancellations,
    "arrival_delays_by_city": arrival_delays_by_city,
    "fog_arrival_delay": fog_arrival_delay,
    "snow_delays": snow_delays,
    "most_delayed_flights": most_delayed_flights,
}


# Display order of each report as (column, descending), used to number its rows when stored.
DISPLAY_ORDER = {
    "knock_on_delays": [("DEST_AIRPORT", False), ("DELAY_COUNT", True), ("AIRLINE", False)],
    "avg_departure_delay": [("DELAY_AT_ORIGIN", True), ("ORIGIN_AIRPORT", False)],
    "fog_cancellations": [("CANCELLED_COUNT", True), ("ORIGIN_AIRPORT", False), ("MONTH", False)],
    "arrival_delays_by_city": [("DELAY_COUNT", True), ("CITY", False), ("STATE", False)],
    "fog_arrival_delay": [("DELAY_IN_MINS", True), ("AIRPORT_NAME", False), ("UNIQUE_CARRIER_NAME", False)],
    "snow_delays": [("DELAY_COUNT_DUE_TO_SNOW", True), ("DEST_AIRPORT", False)],
    "most_delayed_flights": [("RANK", False)],
}


def with_rank(report: DataFrame, name: str) -> DataFrame:
    """The report with a 1-based RANK column giving its display order."""
    if "RANK" in report.columns:
        return report
    order = [F.col(c).desc() if descending else F.col(c).asc() for c, descending in DISPLAY_ORDER[name]]
    ranked = sequence_id(report, order, "RANK", start=1)
    return ranked.select("RANK", *report.columns)
