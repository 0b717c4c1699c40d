"""Job entry points: each takes a session and the folder holding the raw feeds.

These are what a scheduler or the command line runs. Each reads the five feed
tables under ``source_dir``, builds what it needs (the model is built once per
session and reused), and returns its result as a DataFrame. Jobs that write
take an output folder, defaulting to :func:`aerolake.sinks.versioned.output_base`.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans import audits, integrity, reports, summaries, validation
from aerolake.plans.dimensions import collapse_coordinates
from aerolake.plans.flights import flight_clocks_keep_midnight, flight_table
from aerolake.plans.model import Model, build_for, stored_model
from aerolake.plans.scope import DEFAULT_AIRLINE_IDS, DEFAULT_YEAR
from aerolake.schema import LOAD_ORDER, conform
from aerolake.sinks import catalog, snapshots, staged_csv, versioned
from aerolake.sources import archive
from aerolake.sources.csv_files import profile_csv_contents, read_csv_contents
from aerolake.sources.feeds import read_feed
from aerolake.sources.ontime import ONTIME_COLUMNS, ontime_ingest
from aerolake.sources.weather import weather_ingest


# Ingest and unscoped builds


def run_ontime_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed on-time lines with the year their file states."""
    return ontime_ingest(read_feed(spark, source_dir, "ontime_reports"))


def run_csv_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines of on-time CSV files as delivered, whatever the order of their columns."""
    return read_csv_contents(read_feed(spark, source_dir, "feed_files"), ONTIME_COLUMNS)


def run_zip_feed_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the five feed tables that delivered zip archives hold; returns the on-time lines."""
    base = output_dir or f"{versioned.output_base(spark, 'unpacked')}/{versioned.new_version()}"
    feeds = archive.read_unpacked(archive.unpack_archives(read_feed(spark, source_dir, "feed_archives")))
    archive.write_feeds({feed: lines.withColumnRenamed("file_id", "archive_id") for feed, lines in feeds.items()}, base)
    return read_feed(spark, base, "ontime_reports")


def run_weather_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both weather files stacked, dates parsed, station names cleaned."""
    return weather_ingest(read_feed(spark, source_dir, "station_weather"))


def run_airport_coords_collapse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each airport's coordinate history collapsed to one row."""
    return collapse_coordinates(read_feed(spark, source_dir, "airport_coords"))


def run_build_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and state dimension with first-position ids."""
    return build_for(spark, source_dir).unscoped.location


def run_build_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport dimension: collapsed coordinates matched to the airport list."""
    return build_for(spark, source_dir).unscoped.airport


def run_build_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier dimension: one row per airline id, first line's values."""
    return build_for(spark, source_dir).unscoped.airline


def run_build_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier code and flight number pairs numbered by first appearance."""
    return conform(build_for(spark, source_dir).unscoped.aircraft_keys, "aircraft")


def run_build_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unscoped flight fact with gap-free ids in date order."""
    return flight_table(build_for(spark, source_dir).unscoped.numbered_flights)


def run_flight_clocks_keep_midnight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight clocks in minutes, keeping 00:01-00:59."""
    return flight_clocks_keep_midnight(build_for(spark, source_dir).unscoped.numbered_flights)


# Scoped model


def run_scope_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights of the two covered airlines in the covered year."""
    return build_for(spark, source_dir).scoped["flight"]


def run_scoped_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published airline table."""
    return build_for(spark, source_dir).dimensions["airline"]


def run_scoped_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published aircraft table."""
    return build_for(spark, source_dir).dimensions["aircraft"]


def run_scoped_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published airport table."""
    return build_for(spark, source_dir).dimensions["airport"]


def run_scoped_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published location table."""
    return build_for(spark, source_dir).dimensions["location"]


def run_build_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published weather table, linked to scoped airports."""
    return build_for(spark, source_dir).weather


def publish_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    fmt: str = "parquet",
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Build the scoped model and publish its six tables, parents first.

    Returns table_name, write_order and rows. All tables switch to the new version at once; days of flights and
    tables that did not change since the last version keep their files.
    """
    model = build_for(spark, source_dir, airline_ids, year).model
    base = output_dir or versioned.output_base(spark, "model")
    written = snapshots.publish(model.tables(), base, fmt)
    counts = [(table, order, rows) for order, (table, rows) in enumerate(written, start=1)]
    return spark.createDataFrame(counts, "table_name string, write_order int, rows bigint")


def run_etl_normalize_model(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The transform entry point: publish the six scoped tables, return the published flight table."""
    base = output_dir or versioned.output_base(spark, "model")
    publish_model(spark, source_dir, base)
    return snapshots.read_table(spark, base, "flight")


def _build_delivered(spark: SparkSession, feeds: dict[str, DataFrame], output_dir: str | None) -> DataFrame:
    base = output_dir or f"{versioned.output_base(spark, 'delivered')}/{versioned.new_version()}"
    archive.write_feeds({feed: archive.as_one_delivery(lines) for feed, lines in feeds.items()}, f"{base}/feeds")
    return run_etl_normalize_model(spark, f"{base}/feeds", f"{base}/model")


def run_csv_model_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and publish the model from all delivered zip archives together; returns the published flight table."""
    files = archive.unpack_archives(read_feed(spark, source_dir, "feed_archives"))
    return _build_delivered(spark, archive.read_unpacked(files), output_dir)


def run_csv_folder_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The same from plain CSV files of the five feeds; ``source_dir`` may be a pattern that names several folders."""
    return _build_delivered(spark, archive.read_folders(spark, source_dir), output_dir)


def run_publish_versioned(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = (2019, 2020),
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS,
) -> DataFrame:
    """Publish the model of each year as a new version of all six tables; list every version with its rows.

    All six tables switch together when the version's commit record is written; earlier versions stay readable.
    """
    base = output_dir or f"{versioned.output_base(spark, 'versions')}/{versioned.new_version()}"
    for year in years:
        publish_model(spark, source_dir, base, airline_ids=airline_ids, year=year)
    versions = snapshots.history(spark, base)
    found = [
        (number, table, snapshots.read_table(spark, base, table, version).count(), version == versions[-1])
        for number, version in enumerate(versions, start=1)
        for table in LOAD_ORDER
    ]
    return spark.createDataFrame(found, "version int, table_name string, rows bigint, is_current boolean")


# Reports


def _model(spark: SparkSession, source_dir: str) -> Model:
    return build_for(spark, source_dir).model


def run_knock_on_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights late at both ends per destination airport and airline."""
    return reports.knock_on_delays(_model(spark, source_dir))


def run_avg_departure_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded mean delay of late departures per origin airport."""
    return reports.avg_departure_delay(_model(spark, source_dir))


def run_fog_cancellations(spark: SparkSession, source_dir: str, year: int = reports.REPORT_YEAR) -> DataFrame:
    """Monthly cancellations per origin airport and the share on foggy days."""
    return reports.fog_cancellations(build_for(spark, source_dir, year=year).model, year)


def run_arrival_delays_by_city(spark: SparkSession, source_dir: str, more_than: int = reports.ARRIVAL_CITY_THRESHOLD) -> DataFrame:
    """Late arrivals per destination city above a threshold."""
    return reports.arrival_delays_by_city(_model(spark, source_dir), more_than)


def run_fog_arrival_delay(spark: SparkSession, source_dir: str, more_than: int = reports.FOG_DELAY_THRESHOLD) -> DataFrame:
    """Mean arrival delay on foggy days per destination airport and airline."""
    return reports.fog_arrival_delay(_model(spark, source_dir), more_than)


def run_snow_delays(spark: SparkSession, source_dir: str, snow_above: int = reports.SNOW_THRESHOLD) -> DataFrame:
    """Delayed flights into airports on heavy-snow days."""
    return reports.snow_delays(_model(spark, source_dir), snow_above)


def run_most_delayed_flights(spark: SparkSession, source_dir: str, k: int = reports.TOP_K) -> DataFrame:
    """The ``k`` most delayed arrivals with places and carrier."""
    return reports.most_delayed_flights(_model(spark, source_dir), k)


def run_delay_minutes_rollover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure and arrival delay per flight measured across midnight."""
    return reports.delay_minutes_rollover(_model(spark, source_dir))


def run_most_delayed_flights_rollover(spark: SparkSession, source_dir: str, k: int = reports.TOP_K) -> DataFrame:
    """The ``k`` most delayed arrivals measured across midnight."""
    return reports.most_delayed_flights_rollover(_model(spark, source_dir), k)


def run_flight_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight paired with its origin and destination weather rows."""
    return reports.flight_daily_weather(_model(spark, source_dir))


def run_weather_airport_day_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport-days with more than one weather row."""
    return reports.weather_airport_day_duplicates(_model(spark, source_dir))


def run_report_suite(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the seven reports on the model and store each as a table with a rank column, committed together."""
    model = _model(spark, source_dir)
    base = output_dir or versioned.output_base(spark, "reports")
    ranked = {name: reports.with_rank(report(model), name) for name, report in reports.REPORTS.items()}
    # All seven are committed together, so readers never mix reports of two runs.
    counts = versioned.publish_many(ranked, base)
    return spark.createDataFrame(counts, "report string, rows bigint")


# Integrity audits


def run_check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one row."""
    return integrity.check_primary_key(_model(spark, source_dir))


def run_check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """References that find no parent."""
    return integrity.check_foreign_key(_model(spark, source_dir))


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in required columns."""
    return integrity.check_not_null(_model(spark, source_dir))


def run_check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside their declared domain."""
    return integrity.check_domain(_model(spark, source_dir))


def run_integrity_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Audit the model and write the violation report; returns the report as written."""
    audit = integrity.integrity_audit(_model(spark, source_dir))
    base = output_dir or versioned.output_base(spark, "audit")
    versioned.publish(audit, base, "integrity_audit")
    return versioned.read_published(spark, base, "integrity_audit")


# Feed validation and audits


def run_ontime_validate_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate on-time lines and write the failing ones with reasons to a quarantine table."""
    ontime, carriers, airports = (read_feed(spark, source_dir, n) for n in ("ontime_reports", "carrier_codes", "airport_list"))
    failing = validation.validate_ontime(ontime_ingest(ontime), carriers, airports)
    base = output_dir or versioned.output_base(spark, "quarantine")
    versioned.publish(failing, base, "ontime_quarantine")
    return versioned.read_published(spark, base, "ontime_quarantine")


def run_weather_validate(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate weather lines and write the failing ones with reasons to a quarantine table."""
    failing = validation.validate_weather(read_feed(spark, source_dir, "station_weather"), build_for(spark, source_dir).unscoped.airport)
    base = output_dir or versioned.output_base(spark, "quarantine")
    versioned.publish(failing, base, "weather_quarantine")
    return versioned.read_published(spark, base, "weather_quarantine")


def run_weather_station_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which airport each weather station links to."""
    return audits.weather_station_link_audit(read_feed(spark, source_dir, "station_weather"), build_for(spark, source_dir).unscoped.airport)


def run_carrier_decode_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier codes and airline ids listed inconsistently."""
    return audits.carrier_decode_conflicts(read_feed(spark, source_dir, "carrier_codes"))


def run_airport_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport ids whose lines disagree on names."""
    return audits.airport_name_conflicts(
        read_feed(spark, source_dir, "airport_list"), read_feed(spark, source_dir, "airport_coords")
    )


# Staged files and catalog


def run_export_staged_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the six scoped tables as headerless CSV folders into a new run folder."""
    model = _model(spark, source_dir)
    base = output_dir or f"{versioned.output_base(spark, 'staged')}/{versioned.new_version()}"
    return staged_csv.export_staged_csv(model.tables(), base)


def run_load_staged_tables(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the staged CSV files, read them back with the declared schemas, return the flight table."""
    base = output_dir or f"{versioned.output_base(spark, 'staged')}/{versioned.new_version()}"
    run_export_staged_csv(spark, source_dir, base)
    return staged_csv.load_staged_tables(spark, base)["flight"]


def run_publish_catalog(
    spark: SparkSession, source_dir: str, database: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """The load entry point: upsert the scoped tables into catalog tables, parents first, and audit them.

    Without a name, each source folder has a database of its own, so loads of different sources never mix.
    """
    database = database or f"flights_{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
    base = output_dir or versioned.output_base(spark, f"catalog_{database}")
    loaded = catalog.publish_catalog(_model(spark, source_dir).tables(), database, base)
    stored = stored_model(lambda table: catalog.table_scan(spark, database, table))
    versioned.publish(integrity.integrity_audit(stored), base, "integrity_audit")
    return loaded


def _fresh_database() -> str:
    return f"flights_{versioned.new_version().replace('-', '_')}"


def run_catalog_list(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """The model's tables that the catalog holds after a load, parents first. Loads a new database unless one is named."""
    database = database or _fresh_database()
    run_publish_catalog(spark, source_dir, database)
    held = {row["tableName"].lower() for row in catalog.list_tables(spark, database).collect()}
    found = enumerate([table for table in LOAD_ORDER if table in held], start=1)
    return spark.createDataFrame(list(found), "position int, table_name string")


def run_catalog_table_scan(
    spark: SparkSession, source_dir: str, table_name: str = "flight", database: str | None = None
) -> DataFrame:
    """A whole stored table of the loaded model, read from the catalog by its name. Loads a new database unless one is named."""
    if table_name.lower() not in LOAD_ORDER:
        raise ValueError(f"{table_name} is no table of the model; choose one of {', '.join(LOAD_ORDER)}")
    database = database or _fresh_database()
    run_publish_catalog(spark, source_dir, database)
    return catalog.table_scan(spark, database, table_name.lower())


def run_stored_model_reports(
    spark: SparkSession, source_dir: str | None, output_dir: str | None = None, **parameters: int
) -> DataFrame:
    """The seven reports over a stored model, as rows of report, subject, detail and value.

    With ``source_dir`` the model is published first; without it the reports read what an earlier load
    left under ``output_dir``. ``parameters`` are those of :func:`aerolake.plans.summaries.all_reports`.
    """
    base = output_dir or versioned.output_base(spark, "stored-model")
    if source_dir:
        publish_model(spark, source_dir, base)
    return summaries.all_reports(stored_model(lambda table: snapshots.read_table(spark, base, table)), **parameters)


def run_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw on-time line accounted for, per file: published, or left out and why."""
    build = build_for(spark, source_dir)
    counted = summaries.load_reconciliation(build.unscoped.ontime, build.unscoped.aircraft_keys)
    summaries.check_published(counted, build.scoped["flight"].count())
    return counted


def run_airframe_rotations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legs of each airframe in order, with late departures that follow its late arrival."""
    return summaries.airframe_rotations(ontime_ingest(read_feed(spark, source_dir, "ontime_reports")))


def run_punctuality_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, cancellations, late flights and delay minutes at every level of airline, origin and month."""
    return summaries.punctuality_cube(_model(spark, source_dir))


def run_weather_type_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of late arrivals with and without each weather type at the destination."""
    return summaries.weather_type_effect(_model(spark, source_dir))


def run_year_over_year_reports(
    spark: SparkSession,
    source_dir: str,
    earlier: int = 2019,
    later: int = 2020,
    last_month: int = 3,
    city_more_than: int = 0,
    fog_more_than: int = 0,
    snow_above: int = reports.SNOW_THRESHOLD,
) -> DataFrame:
    """Six delay and weather reports of two years side by side, from January to ``last_month``."""
    models = {year: build_for(spark, source_dir, year=year).model for year in (earlier, later)}
    thresholds = {"city_more_than": city_more_than, "fog_more_than": fog_more_than, "snow_above": snow_above}
    return summaries.year_over_year(models, range(1, last_month + 1), **thresholds)


def run_missed_connections(spark: SparkSession, source_dir: str, transfer: int = 30, longest: int = 180) -> DataFrame:
    """Connections that each airline offers at each airport, and those that delays broke."""
    return summaries.missed_connections(_model(spark, source_dir), transfer, longest)


def run_feed_schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and inferred types of every delivered on-time CSV file."""
    return profile_csv_contents(read_feed(spark, source_dir, "feed_files"))
