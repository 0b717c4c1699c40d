"""The flight fact: dated, keyed to aircraft, numbered in date order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.clocks import hhmm_to_minutes
from aerolake.functions.dates import date_from_parts, year_range
from aerolake.functions.numeric import round_half_up_int
from aerolake.operators.numbering import range_count, sequence_id
from aerolake.schema import conform
from aerolake.session import materialize

CLOCKS = ["CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME"]
ROUNDED_MEASURES = ["CANCELLED", "DISTANCE", "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY"]


def _checked_clock(name: str) -> Column:
    """The raw clock; an impossible one fails the job here, before any flight is scoped out."""
    return F.when(hhmm_to_minutes(name).isNull() & F.col(name).isNull(), None).otherwise(F.col(name)).alias(name)


def flight_order() -> list[Column]:
    """Flights are numbered by date, aircraft, raw departure clock (nulls last) and source position."""
    return [
        F.col("DATE").asc(),
        F.col("AIRCRAFT_ID").asc(),
        F.col("DEP_TIME").asc_nulls_last(),
        F.col("file_name").asc(),
        F.col("line_no").asc(),
    ]


def keyed_lines(ontime: DataFrame, aircraft: DataFrame) -> DataFrame:
    """On-time lines of known carriers, with DATE and AIRCRAFT_ID. Lines whose carrier code has no airline are dropped.

    Measures are stored rounded, so filters on them reach the scan; clocks stay raw HHMM numbers, and
    :func:`flight_table` converts them by either rule. Flight numbers have few digits, so there are never too many
    aircraft to send them to every task; the lines stay where they are.
    """
    known = aircraft.where(F.col("UNIQUE_CARRIER").isNotNull()).select("AIRCRAFT_ID", "CODE", "FL_NUM")
    return ontime.join(
        F.broadcast(known),
        (ontime["OP_UNIQUE_CARRIER"] == known["CODE"]) & ontime["OP_CARRIER_FL_NUM"].eqNullSafe(known["FL_NUM"]),
        "inner",
    ).select(
        "file_name",
        "line_no",
        date_from_parts("YEAR", "MONTH", "DAY_OF_MONTH").alias("DATE"),
        "AIRCRAFT_ID",
        "ORIGIN_AIRPORT_ID",
        "DEST_AIRPORT_ID",
        *[_checked_clock(c) for c in CLOCKS],
        *[round_half_up_int(F.col(c)).alias(c) for c in ROUNDED_MEASURES],
    )


def numbered_flights(ontime: DataFrame, aircraft: DataFrame) -> DataFrame:
    """The lines of :func:`keyed_lines` with a gap-free 0-based ID in :func:`flight_order`."""
    return sequence_id(keyed_lines(ontime, aircraft), flight_order(), "ID", start=0)


def flight_counts(lines: DataFrame) -> DataFrame:
    """How many of the lines of :func:`keyed_lines` each aircraft has on each day, as ``flights``.

    Most aircraft fly once a day, so lines are dealt to tasks first: summing them up before would save little, in memory
    that grows with a task's share of the input.
    """
    # Always true. All clocks are looked at, so an impossible one fails the job even if its flight is not covered.
    possible = (F.greatest(F.lit(0.0), *CLOCKS) >= 0).alias("possible")
    dealt = lines.select("DATE", "AIRCRAFT_ID", possible).repartition(range_count(lines), "DATE", "AIRCRAFT_ID")
    return materialize(dealt.groupBy("DATE", "AIRCRAFT_ID").agg(F.count_if("possible").alias("flights")), "flight-counts")


def covered_flights(
    lines: DataFrame, counts: DataFrame, aircraft: DataFrame, airline_ids: Sequence[int], year: int, within_day: bool = False
) -> DataFrame:
    """The flights of some airlines in one year, with the ids that :func:`numbered_flights` gives them among all lines.

    ``lines`` are those of :func:`keyed_lines`, ``counts`` their :func:`flight_counts`. In :func:`flight_order` the flights
    of an aircraft on a day follow each other, and either all or none are covered. So the other flights are counted, but
    neither moved nor sorted. With ``within_day`` ids start at 0 on each day.
    """
    key = ["DATE", "AIRCRAFT_ID"]
    kept = F.broadcast(aircraft.where(F.col("AIRLINE_ID").isin(list(airline_ids))).select("AIRCRAFT_ID"))
    first = F.sum("flights").over(Window.partitionBy("DATE").orderBy("AIRCRAFT_ID")) - F.col("flights")
    firsts = counts.where(year_range("DATE", year)).withColumn("first_id", first).join(kept, "AIRCRAFT_ID", "left_semi")
    if not within_day:
        days = counts.groupBy("DATE").agg(F.sum("flights").alias("of_day"))
        # One row for each calendar day.
        earlier = F.sum("of_day").over(Window.orderBy("DATE")) - F.col("of_day")
        firsts = firsts.join(F.broadcast(days.select("DATE", earlier.alias("earlier"))), "DATE")
        firsts = firsts.withColumn("first_id", F.col("first_id") + F.col("earlier"))

    covered = lines.where(year_range("DATE", year)).join(kept, "AIRCRAFT_ID", "left_semi").select(lines.columns)
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*flight_order()[2:]))
    placed = covered.repartition(range_count(lines), *key).withColumn("place", place)
    numbered = placed.join(firsts.select(*key, "first_id"), key).withColumn("ID", F.col("first_id") + F.col("place") - 1)
    return materialize(numbered.select(*lines.columns, "ID"), "covered-flights")


def flight_table(numbered: DataFrame, keep_midnight_hour: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Typed flight rows: clocks converted to minutes since midnight. ``also`` names further columns to keep."""
    return conform(
        numbered.select(
            "ID",
            *[hhmm_to_minutes(F.col(c), keep_midnight_hour).alias(c) for c in CLOCKS],
            *ROUNDED_MEASURES,
            "DATE",
            "ORIGIN_AIRPORT_ID",
            "DEST_AIRPORT_ID",
            "AIRCRAFT_ID",
            *also,
        ),
        "flight",
        also,
    )


def build_flight(ontime: DataFrame, aircraft: DataFrame) -> DataFrame:
    """The unscoped flight fact."""
    return flight_table(numbered_flights(ontime, aircraft))


def flight_clocks_keep_midnight(numbered: DataFrame) -> DataFrame:
    """ID and the four clocks in minutes, keeping 00:01-00:59 that the default drops."""
    return flight_table(numbered, keep_midnight_hour=True).select("ID", *CLOCKS)
