"""Put single on-time files into the stored model, without rebuilding it.

The store under ``base`` (see :mod:`aerolake.sinks.snapshots`) holds the six tables of the model and, for each on-time
file, its lines by day and small summaries: when each flight number was first seen, and the airports in use. A file that
arrives, or arrives again in a corrected form, replaces its own lines and summaries. Only days whose lines changed are
numbered and written again; the others move by their first id in the manifest. Every load is one commit.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.clocks import clock_diff
from aerolake.functions.dates import date_from_parts, year_range
from aerolake.plans import reports, summaries
from aerolake.plans.dimensions import SOURCE_ORDER, aircraft_keys
from aerolake.plans.flights import covered_flights, flight_counts, flight_table, keyed_lines
from aerolake.plans.model import Feeds, LookupDimensions, Model
from aerolake.plans.scope import DEFAULT_AIRLINE_IDS, DEFAULT_YEAR
from aerolake.plans.weather import build_weather
from aerolake.schema import conform, ddl
from aerolake.session import materialize, together
from aerolake.sinks import snapshots
from aerolake.sinks.snapshots import NO_DATE, Part
from aerolake.sources.feeds import read_feed
from aerolake.sources.ontime import ONTIME_COLUMNS, ontime_ingest
from aerolake.sources.weather import weather_ingest

PAIR = ["OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM"]
LINES = "file_name string, line_no bigint, YEAR int, " + ", ".join(f"{c} {t}" for c, t in ONTIME_COLUMNS)
FIRST_SEEN = "OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, file_name string, line_no bigint"
KEYS = "AIRCRAFT_ID bigint, TAIL_NUM string, OP_CARRIER_FL_NUM string, UNIQUE_CARRIER string, AIRLINE_ID int, CODE string, FL_NUM int"
PLACE = [*SOURCE_ORDER, "number", "raw_departure"]  # what flights are ordered by, beside their date
SUMS = "file_name string, report string, AIRCRAFT_ID bigint, ORIGIN_AIRPORT_ID int, DEST_AIRPORT_ID int, DATE date, s bigint, n bigint"
DELAYED = ddl("flight") + ", file_name string, line_no bigint, number bigint, raw_departure double"
REPORT_ROWS = "report string, subject string, detail string, value double"


@dataclass(frozen=True)
class Scope:
    """What the stored model covers, and the feeds beside the on-time files, which stay as they are."""

    lookups: LookupDimensions
    carrier_codes: DataFrame
    weather_lines: DataFrame
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS
    year: int = DEFAULT_YEAR

    @classmethod
    def read(cls, spark: SparkSession, feeds_dir: str, airline_ids: Sequence[int], year: int) -> Scope:
        weather = weather_ingest(read_feed(spark, feeds_dir, "station_weather"))
        places, coords, codes = (read_feed(spark, feeds_dir, n) for n in ("airport_list", "airport_coords", "carrier_codes"))
        lookups = LookupDimensions.build(Feeds(None, weather, places, coords, codes), write_once=True)
        return cls(lookups, codes, weather, airline_ids, year)

    def covers(self, flight: DataFrame, aircraft: DataFrame) -> DataFrame:
        """Flights of the airlines in the year."""
        kept = aircraft.where(F.col("AIRLINE_ID").isin(list(self.airline_ids))).select("AIRCRAFT_ID")
        return flight.where(year_range("DATE", self.year)).join(F.broadcast(kept), "AIRCRAFT_ID", "left_semi").select(flight.columns)


def _check_names(names: Sequence[str]) -> None:
    """File names become folder names of the store."""
    odd = [name for name in names if not re.fullmatch(r"[\w.-]+", name, re.ASCII)]
    if odd:
        raise ValueError(f"file names may hold letters, digits, '_', '.' and '-' only: {odd}")


def _of(parts: Sequence[Part], table: str) -> list[Part]:
    return [part for part in parts if part.table_name == table]


def _file(part: Part) -> str:
    return part.part.split("~")[0]


def _replace(before: Sequence[Part], table: str, names: Sequence[str], rows: DataFrame, base: str, part: Column) -> list[Part]:
    """The parts of a table by file, with those of the named files made anew. Parts that hold the same rows stay."""
    others = [p for p in _of(before, table) if _file(p) not in names]
    return others + snapshots.settle(before, snapshots.write_parts(rows, base, table, part))


def _whole(before: Sequence[Part], table: str, rows: DataFrame, base: str) -> list[Part]:
    """A small table made anew, or the stored one if it holds the same rows."""
    return snapshots.settle(before, snapshots.write_parts(rows, base, table))


def _aircraft(
    spark: SparkSession, before: Sequence[Part], names: Sequence[str], lines: DataFrame, base: str, carrier_codes: DataFrame
) -> tuple[list[Part], DataFrame]:
    """First sightings by file, and the numbered aircraft that follow from those of all files."""
    firsts = lines.groupBy(*PAIR, "file_name").agg(F.min("line_no").alias("line_no"))
    parts = _replace(before, "first_seen", names, firsts, base, F.col("file_name"))
    return parts, materialize(aircraft_keys(snapshots.read_parts(spark, parts, FIRST_SEEN), carrier_codes), "aircraft")


def _moved_ids(spark: SparkSession, before: Sequence[Part], keys: DataFrame) -> bool:
    """Whether an aircraft known before has another id now. Files that arrive in name order only add ids at the end."""
    old = snapshots.read_parts(spark, _of(before, "aircraft_keys"), KEYS).select("CODE", "FL_NUM", "AIRCRAFT_ID").alias("old")
    same = F.col("old.CODE").eqNullSafe(F.col("new.CODE")) & F.col("old.FL_NUM").eqNullSafe(F.col("new.FL_NUM"))
    return not old.join(keys.alias("new"), same).where("old.AIRCRAFT_ID <> new.AIRCRAFT_ID").isEmpty()


def _in_day_order(part: Part) -> tuple:
    return (part.part != NO_DATE, part.part)


def load_files(lines: DataFrame, names: Sequence[str], base: str, scope: Scope) -> None:
    """Put whole on-time files, all lines of ``names``, in place of what the store holds of them, and commit.

    The six tables then equal a full build over all files in the store, ids included. Loading the same files again
    changes nothing. A stop before the commit leaves the store as it was.
    """
    _check_names(names)
    spark = lines.sparkSession
    before = snapshots.parts_of(spark, base)
    typed = ontime_ingest(lines)
    date = date_from_parts("YEAR", "MONTH", "DAY_OF_MONTH")
    part = F.concat_ws("~", "file_name", F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit(NO_DATE)))
    stored = _replace(before, "lines", names, typed, base, part)
    changed = {p.part.split("~")[1] for p in set(stored) ^ set(_of(before, "lines"))}
    if before and not changed:
        return
    arrived = snapshots.read_parts(spark, [p for p in stored if _file(p) in names], LINES)
    first_seen, keys = _aircraft(spark, before, names, arrived, base, scope.carrier_codes)
    if _moved_ids(spark, before, keys):
        changed = {p.part.split("~")[1] for p in stored} | changed

    numbered, tables, state = together(
        lambda: _number_days(spark, stored, changed, keys, base, scope),
        lambda: _dimensions(spark, before, names, arrived, keys, base, scope),
        lambda: _whole(before, "aircraft_keys", keys, base),
    )
    next_id, flights = 0, []
    for day in sorted([p for p in _of(before, "flight") if p.part not in changed] + numbered, key=_in_day_order):
        flights.append(day._replace(first_id=next_id))
        next_id += day.ids
    flights = flights or [Part("flight", NO_DATE, None, "parquet", 0, "", 0, 0)]
    snapshots.commit(spark, base, [*stored, *first_seen, *state, *flights, *tables])


def _number_days(spark: SparkSession, stored: Sequence[Part], days: set[str], keys: DataFrame, base: str, scope: Scope) -> list[Part]:
    """Number the flights of some days that the model covers, and write them; every day with lines gets a part."""
    lines = keyed_lines(snapshots.read_parts(spark, [p for p in stored if p.part.split("~")[1] in days], LINES), keys)
    counts = flight_counts(lines)
    numbered = covered_flights(lines, counts, keys, scope.airline_ids, scope.year, within_day=True)
    written = snapshots.write_parts(flight_table(numbered), base, "flight", snapshots.day())
    covered = {p.part: p for p in written}
    none = Part("flight", "", None, "parquet", 0, "")
    taken = counts.groupBy(snapshots.day().alias("day")).agg(F.sum("flights")).collect()
    return [covered.get(day, none._replace(part=day))._replace(ids=ids) for day, ids in taken]


def _dimensions(
    spark: SparkSession, before: Sequence[Part], names: Sequence[str], arrived: DataFrame, keys: DataFrame, base: str, scope: Scope
) -> list[Part]:
    """The airports in use by file, and the model's other five tables. Weather is numbered again only if airports changed."""
    covered = scope.covers(keyed_lines(arrived, keys), keys)
    airports = covered.select("file_name", F.explode(F.array("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID")).alias("AIRPORT_ID")).distinct()
    used = _replace(before, "airports_in_use", names, airports, base, F.col("file_name"))
    in_use = snapshots.read_parts(spark, used, "file_name string, AIRPORT_ID int").select("AIRPORT_ID").distinct()
    airport = materialize(scope.lookups.airport.join(in_use, "AIRPORT_ID", "left_semi"), "airport")
    listed = list(scope.airline_ids)
    tables = {
        "location": scope.lookups.location.join(airport, "LOCATION_ID", "left_semi"),
        "airport": airport,
        "airline": scope.lookups.airline.where(F.col("AIRLINE_ID").isin(listed)),
        "aircraft": conform(keys, "aircraft").where(F.col("AIRLINE_ID").isin(listed)),
    }
    written = together(*[partial(_whole, before, name, conform(rows, name), base) for name, rows in tables.items()])
    parts = [part for found in written for part in found]
    weather = _of(before, "weather")
    if not weather or _of(parts, "airport") != _of(before, "airport"):
        weather = _whole(before, "weather", build_weather(scope.weather_lines, airport), base)
    return used + parts + weather


def report_model(scope: Scope) -> Model:
    """The tables that reports join flights with. An aircraft's id is its airline's here, so sums need no aircraft table."""
    lookups = scope.lookups
    names = lookups.airline.select(F.col("AIRLINE_ID").cast("bigint").alias("AIRCRAFT_ID"), "UNIQUE_CARRIER_NAME")
    plain = Model(lookups.location, lookups.airport, lookups.airline, None, None, None)
    return Model(
        location=lookups.location,
        airport=lookups.airport,
        airline=lookups.airline,
        aircraft=None,
        flight=None,
        weather=materialize(build_weather(scope.weather_lines, lookups.airport), "weather"),
        places=materialize(plain.airport_places(), "places"),
        carriers=materialize(names, "carriers"),
    )


def _sums_by_file(flights: DataFrame) -> DataFrame:
    """The sums that the reports start from, for each file."""
    found = [
        reports.flight_sums(flights, name, ["file_name"]).withColumn("report", F.lit(name)) for name in reports.SUM_KEYS
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return every.select(*[field.split(" ")[0] for field in SUMS.split(", ")])


def _most_delayed(flights: DataFrame, names: Sequence[str], model: Model, k: int) -> DataFrame:
    """Each file's ``k`` most delayed arrivals, earlier flights first among equals."""
    late = flights.where(reports.late_arrival())
    for column in ("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"):
        late = late.join(model.airport_places().select(F.col("AIRPORT_ID").alias(column)), column, "left_semi")
    order = [clock_diff("ARR_TIME", "CRS_ARR_TIME").desc(), "DATE", "number", F.col("raw_departure").asc_nulls_last(), *SOURCE_ORDER]
    tops = [late.where(F.col("file_name") == name).orderBy(*order).limit(k) for name in names]
    return reduce(DataFrame.unionByName, tops).select(flights.columns)


def load_files_into_reports(lines: DataFrame, names: Sequence[str], base: str, scope: Scope, model: Model, **parameters: int) -> None:
    """Put whole on-time files into the stored reports: sum their flights, and make the reports from the sums of all files.

    Flights of other files are not read. ``parameters`` are those of :func:`aerolake.plans.summaries.all_reports`; the
    ``k`` most delayed flights of each file are kept, as the ``k`` most delayed of all are among them.
    """
    _check_names(names)
    spark = lines.sparkSession
    before = snapshots.parts_of(spark, base)
    typed = ontime_ingest(lines)
    first_seen, keys = _aircraft(spark, before, names, typed, base, scope.carrier_codes)
    named = F.col("file_name")

    covered = scope.covers(keyed_lines(typed, keys), keys).join(keys.select("AIRCRAFT_ID", "AIRLINE_ID"), "AIRCRAFT_ID")
    place = {"ID": F.lit(0), "number": F.col("AIRCRAFT_ID"), "raw_departure": F.col("DEP_TIME"), "AIRCRAFT_ID": F.col("AIRLINE_ID")}
    flights = materialize(flight_table(covered.withColumns(place), also=PLACE), "covered")
    k = parameters.get("k", reports.TOP_K)
    summed, delayed = together(
        lambda: _replace(before, "sums", names, _sums_by_file(flights), base, named),
        lambda: _replace(before, "delayed", names, _most_delayed(flights, names, model, k), base, named),
    )

    every = snapshots.read_parts(spark, summed, SUMS)
    # A few rows of each file, numbered as they are in the flight table.
    order = Window.orderBy("DATE", "number", F.col("raw_departure").asc_nulls_last(), *SOURCE_ORDER)
    ranked = snapshots.read_parts(spark, delayed, DELAYED).withColumn("ID", F.row_number().over(order))
    by_report = {name: every.where(F.col("report") == name) for name in reports.SUM_KEYS}
    current = Model(**{**vars(model), "flight": ranked, "sums": by_report})
    rows = _whole(before, "reports", summaries.all_reports(current, scope.year, **parameters), base)
    snapshots.commit(spark, base, [*first_seen, *summed, *delayed, *rows])


def stored_reports(spark: SparkSession, base: str) -> DataFrame:
    """The reports as of the last file."""
    return snapshots.read_parts(spark, _of(snapshots.parts_of(spark, base), "reports"), REPORT_ROWS)
