"""The transform entry point: raw feeds in, six scoped, typed and numbered tables out."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans.dimensions import aircraft_keys, build_airline, build_airport, build_location
from aerolake.plans.flights import covered_flights, flight_counts, flight_table, keyed_lines, numbered_flights
from aerolake.plans.scope import DEFAULT_AIRLINE_IDS, DEFAULT_YEAR, scope_tables
from aerolake.plans.weather import build_weather
from aerolake.schema import LOAD_ORDER, conform
from aerolake.session import materialize
from aerolake.sources.feeds import read_feed
from aerolake.sources.ontime import ontime_ingest
from aerolake.sources.weather import weather_ingest


@dataclass(frozen=True)
class Feeds:
    """The five raw feeds, typed where the model needs it."""

    ontime: DataFrame
    weather_lines: DataFrame
    airport_list: DataFrame
    airport_coords: DataFrame
    carrier_codes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> Feeds:
        return cls(
            ontime=ontime_ingest(read_feed(spark, source_dir, "ontime_reports")),
            weather_lines=weather_ingest(read_feed(spark, source_dir, "station_weather")),
            airport_list=read_feed(spark, source_dir, "airport_list"),
            airport_coords=read_feed(spark, source_dir, "airport_coords"),
            carrier_codes=read_feed(spark, source_dir, "carrier_codes"),
        )


@dataclass(frozen=True)
class UnscopedModel:
    """Dimension and fact tables before scoping, with ids over all input."""

    location: DataFrame
    airport: DataFrame
    airline: DataFrame
    aircraft_keys: DataFrame
    numbered_flights: DataFrame

    @property
    def aircraft(self) -> DataFrame:
        return conform(self.aircraft_keys, "aircraft")

    @property
    def flight(self) -> DataFrame:
        return flight_table(self.numbered_flights)


@dataclass(frozen=True)
class Model:
    """The six published tables, and two joined lookups the reports share.

    ``places`` (airport with its city and state) and ``carriers`` (aircraft with
    its airline name) are derived from the tables; when a build materializes
    them, the planner sees their real size and broadcasts them if small.
    ``sums`` holds flights already summed for the reports, by report name, where a load keeps them.
    """

    location: DataFrame
    airport: DataFrame
    airline: DataFrame
    aircraft: DataFrame
    flight: DataFrame
    weather: DataFrame
    places: DataFrame | None = None
    carriers: DataFrame | None = None
    sums: dict[str, DataFrame] | None = None

    def airport_places(self) -> DataFrame:
        """AIRPORT_ID, AIRPORT_NAME, CITY, STATE of airports with a location (inner join)."""
        if self.places is not None:
            return self.places
        return self.airport.join(self.location, "LOCATION_ID").select("AIRPORT_ID", "AIRPORT_NAME", "CITY", "STATE")

    def carrier_names(self) -> DataFrame:
        """AIRCRAFT_ID and its airline's UNIQUE_CARRIER_NAME (inner joins)."""
        if self.carriers is not None:
            return self.carriers
        return self.aircraft.select("AIRCRAFT_ID", "AIRLINE_ID").join(
            self.airline.select("AIRLINE_ID", "UNIQUE_CARRIER_NAME"), "AIRLINE_ID"
        ).select("AIRCRAFT_ID", "UNIQUE_CARRIER_NAME")

    def tables(self) -> dict[str, DataFrame]:
        """Tables by name, parents before children."""
        return {name: getattr(self, name) for name in LOAD_ORDER}


@dataclass(frozen=True)
class LookupDimensions:
    """The dimensions built from the lookup feeds (airport list, coordinates, carrier codes) alone."""

    location: DataFrame
    airport: DataFrame
    airline: DataFrame

    @classmethod
    def build(cls, feeds: Feeds, write_once: bool = False) -> LookupDimensions:
        location = build_location(feeds.airport_list)
        airport = build_airport(feeds.airport_coords, feeds.airport_list, location)
        airline = build_airline(feeds.carrier_codes)
        if write_once:
            location, airport, airline = (
                materialize(d, name) for d, name in ((location, "location"), (airport, "airport"), (airline, "airline"))
            )
        return cls(location, airport, airline)


def build_unscoped(feeds: Feeds, lookups: LookupDimensions | None = None) -> UnscopedModel:
    """Build location, airport, airline, aircraft and flight over every input line."""
    lookups = lookups or LookupDimensions.build(feeds)
    location, airport, airline = lookups.location, lookups.airport, lookups.airline
    keys = aircraft_keys(feeds.ontime, feeds.carrier_codes)
    flights = numbered_flights(feeds.ontime, keys)
    return UnscopedModel(location, airport, airline, keys, flights)


def scope_model(
    unscoped: UnscopedModel, airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS, year: int = DEFAULT_YEAR
) -> dict[str, DataFrame]:
    """Scoped airline, aircraft, flight, airport and location tables."""
    return scope_tables(
        unscoped.airline, unscoped.aircraft, unscoped.flight, unscoped.airport, unscoped.location, airline_ids, year
    )


def build_model_from_feeds(
    feeds: Feeds,
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS,
    year: int = DEFAULT_YEAR,
    lookups: LookupDimensions | None = None,
) -> Model:
    """Run every build step and scope the result; weather links to the scoped airports.

    ``lookups`` reuses dimensions already built from the same lookup feeds.
    """
    scoped = scope_model(build_unscoped(feeds, lookups), airline_ids, year)
    weather = build_weather(feeds.weather_lines, scoped["airport"])
    return Model(
        location=scoped["location"],
        airport=scoped["airport"],
        airline=scoped["airline"],
        aircraft=scoped["aircraft"],
        flight=scoped["flight"],
        weather=weather,
    )


def build_model(
    spark: SparkSession,
    source_dir: str,
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS,
    year: int = DEFAULT_YEAR,
) -> Model:
    """Read the feeds under ``source_dir`` and build the scoped model.

    The numbered tables are checkpointed while ids are assigned, so each table
    is computed once per build and survives lost executors.
    """
    return build_model_from_feeds(Feeds.read(spark, source_dir), airline_ids, year)


class UnscopedBuild:
    """The unscoped tables of one set of feeds, each built when first asked for and written once to the checkpoint folder.

    A table reads only the feeds it is made of, so a fault in one feed does not stop jobs on the others.
    """

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark, self.source_dir = spark, source_dir

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, name)

    @cached_property
    def ontime(self) -> DataFrame:
        return ontime_ingest(self.feed("ontime_reports"))

    @cached_property
    def location(self) -> DataFrame:
        return materialize(build_location(self.feed("airport_list")), "location")

    @cached_property
    def airport(self) -> DataFrame:
        return materialize(build_airport(self.feed("airport_coords"), self.feed("airport_list"), self.location), "airport")

    @cached_property
    def airline(self) -> DataFrame:
        return materialize(build_airline(self.feed("carrier_codes")), "airline")

    @cached_property
    def aircraft_keys(self) -> DataFrame:
        return materialize(aircraft_keys(self.ontime, self.feed("carrier_codes")), "aircraft")

    @cached_property
    def numbered_flights(self) -> DataFrame:
        return numbered_flights(self.ontime, self.aircraft_keys)

    @cached_property
    def keyed_lines(self) -> DataFrame:
        return keyed_lines(self.ontime, self.aircraft_keys)

    @cached_property
    def flight_counts(self) -> DataFrame:
        return flight_counts(self.keyed_lines)

    @cached_property
    def feeds(self) -> Feeds:
        return Feeds.read(self.spark, self.source_dir)

    @cached_property
    def tables(self) -> UnscopedModel:
        return UnscopedModel(self.location, self.airport, self.airline, self.aircraft_keys, self.numbered_flights)


class ModelBuild:
    """The scoped tables of one set of feeds. Builds of other airlines or years share the unscoped tables."""

    def __init__(self, unscoped: UnscopedBuild, airline_ids: Sequence[int], year: int) -> None:
        self.unscoped, self.airline_ids, self.year = unscoped, airline_ids, year

    @cached_property
    def covered_flights(self) -> DataFrame:
        u = self.unscoped
        return covered_flights(u.keyed_lines, u.flight_counts, u.aircraft_keys, self.airline_ids, self.year)

    @cached_property
    def dimensions(self) -> dict[str, DataFrame]:
        """The scoped airline, aircraft, airport and location tables."""
        u = self.unscoped
        aircraft = conform(u.aircraft_keys, "aircraft")
        # Ids don't matter for finding the airports in use, so flights are not numbered for that.
        flights = self.covered_flights if "covered_flights" in vars(self) else u.keyed_lines
        scoped = scope_tables(u.airline, aircraft, flights, u.airport, u.location, self.airline_ids, self.year)
        airport = materialize(scoped["airport"], "scoped-airport")
        location = u.location.join(airport.select("LOCATION_ID"), "LOCATION_ID", "left_semi")
        rest = {"airline": scoped["airline"], "aircraft": scoped["aircraft"], "location": location}
        return {"airport": airport} | {name: materialize(rows, f"scoped-{name}") for name, rows in rest.items()}

    @cached_property
    def scoped(self) -> dict[str, DataFrame]:
        return {"flight": flight_table(self.covered_flights)} | self.dimensions

    @cached_property
    def weather(self) -> DataFrame:
        return build_weather(weather_ingest(self.unscoped.feed("station_weather")), self.dimensions["airport"])

    @cached_property
    def model(self) -> Model:
        scoped = self.scoped
        tables = {name: self.weather if name == "weather" else scoped[name] for name in LOAD_ORDER}
        plain = Model(**tables)
        return Model(
            **tables,
            places=materialize(plain.airport_places(), "places"),
            carriers=materialize(plain.carrier_names(), "carriers"),
        )


_UNSCOPED: dict[tuple, tuple[tuple, UnscopedBuild]] = {}
_BUILDS: dict[tuple, ModelBuild] = {}


def feed_files(spark: SparkSession, source_dir: str) -> tuple:
    """Path, size and time of change of every file under a folder, from the file system's listing."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(source_dir)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while listed.hasNext():
        file = listed.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def build_for(
    spark: SparkSession,
    source_dir: str,
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS,
    year: int = DEFAULT_YEAR,
    reuse: bool = True,
) -> ModelBuild:
    """The build of the feeds as they are now; jobs of one session share it until a file changes."""
    source = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    key = (*source, tuple(airline_ids), year)
    files = feed_files(spark, source_dir)
    if not reuse or source not in _UNSCOPED or _UNSCOPED[source][0] != files:
        _UNSCOPED[source] = (files, UnscopedBuild(spark, source_dir))
    unscoped = _UNSCOPED[source][1]
    if key not in _BUILDS or _BUILDS[key].unscoped is not unscoped:
        _BUILDS[key] = ModelBuild(unscoped, airline_ids, year)
    return _BUILDS[key]


def model_build(
    spark: SparkSession,
    source_dir: str,
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS,
    year: int = DEFAULT_YEAR,
    reuse: bool = True,
) -> tuple[Feeds, UnscopedModel, Model]:
    """Feeds, unscoped tables and scoped model for ``source_dir``."""
    build = build_for(spark, source_dir, airline_ids, year, reuse)
    return build.unscoped.feeds, build.unscoped.tables, build.model


def stored_model(read: Callable[[str], DataFrame]) -> Model:
    """The model of an earlier load; ``read`` returns a stored table by its name."""
    return Model(**{name: conform(read(name), name) for name in LOAD_ORDER})
