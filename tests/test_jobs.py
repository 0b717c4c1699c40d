"""Jobs run as a user runs them, on hand-built feeds with known faults."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.operators.numbering import RANGE_BYTES, range_count
from aerolake.plans import integrity, jobs, summaries
from aerolake.plans.flights import covered_flights, flight_counts, keyed_lines, numbered_flights
from aerolake.plans.model import Model, build_for
from aerolake.schema import TABLE_COLUMNS
from aerolake.sinks import staged_csv, versioned
from aerolake.sources.feeds import FEED_TABLES
from aerolake.streaming.incremental import accepted_lines, weather_incremental_load
from tests.feed_fixture import write_fixture


def with_changed(spark, source, target, feed, change):
    """A copy of the feeds in which ``change`` altered one of them."""
    for name in FEED_TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (change(table) if name == feed else table).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("feeds")))


def test_bad_day_is_quarantined_not_fatal(spark, feeds, scratch):
    bad = with_changed(
        spark, feeds, f"{scratch}/bad", "ontime_reports",
        lambda t: t.withColumn("DAY_OF_MONTH", F.when(F.col("line_no") == 1, 32).otherwise(F.col("DAY_OF_MONTH"))),
    )
    found = jobs.run_ontime_validate_quarantine(spark, bad, f"{scratch}/out").collect()
    assert any("bad_date" in str(row) for row in found)


def test_bad_weather_date_is_quarantined_and_leaves_other_jobs_alone(spark, feeds, scratch):
    bad = with_changed(
        spark, feeds, f"{scratch}/bad", "station_weather",
        lambda t: t.withColumn("DATE", F.when(F.col("line_no") == 1, "2019-02-30").otherwise(F.col("DATE"))),
    )
    assert any("bad_date" in str(row) for row in jobs.run_weather_validate(spark, bad, f"{scratch}/out").collect())
    assert jobs.run_ontime_ingest(spark, bad).count() == jobs.run_ontime_ingest(spark, feeds).count()
    assert jobs.run_build_flight(spark, bad).count() == 11


def test_impossible_clock_of_an_airline_out_of_scope_fails_the_transform(spark, feeds, scratch):
    bad = with_changed(
        spark, feeds, f"{scratch}/bad", "ontime_reports",
        lambda t: t.withColumn("DEP_TIME", F.when(F.col("OP_UNIQUE_CARRIER") == "ZZ", 1275.0).otherwise(F.col("DEP_TIME"))),
    )
    with pytest.raises(Exception, match="invalid HHMM clock"):
        jobs.run_etl_normalize_model(spark, bad, f"{scratch}/out").count()


def test_weather_load_numbers_no_flights(spark, feeds, scratch):
    source = with_changed(spark, feeds, f"{scratch}/feeds", "", None)
    landed = f"{source}/station_weather.parquet"
    loaded = weather_incremental_load(spark, landed, source, f"{scratch}/out", f"{scratch}/stream", files_per_batch=100)
    assert "numbered_flights" not in vars(build_for(spark, source).unscoped)
    assert sorted(map(str, loaded.collect())) == sorted(map(str, jobs.run_build_weather(spark, source).collect()))


def test_a_file_that_arrives_later_is_read_by_the_next_run(spark, feeds, scratch):
    grown = with_changed(spark, feeds, f"{scratch}/grown", "", None)
    before = jobs.run_build_flight(spark, grown).count()
    spark.read.parquet(f"{feeds}/ontime_reports.parquet").write.mode("append").parquet(f"{grown}/ontime_reports.parquet")
    assert jobs.run_build_flight(spark, grown).count() == 2 * before


def test_weather_is_built_without_numbering_flights(spark, feeds, scratch):
    copied = with_changed(spark, feeds, f"{scratch}/weather-only", "", None)
    found = jobs.run_build_weather(spark, copied)
    assert "numbered_flights" not in vars(build_for(spark, copied).unscoped)
    assert found.count() > 0
    assert found.exceptAll(build_for(spark, feeds).model.weather).isEmpty()


def test_flights_are_numbered_once_for_all_years(spark, feeds):
    earlier, later = (build_for(spark, feeds, year=year) for year in (2019, 2020))
    assert earlier.unscoped.numbered_flights is later.unscoped.numbered_flights
    assert earlier.scoped["flight"].where("year(DATE) <> 2019").isEmpty()
    assert later.scoped["flight"].where("year(DATE) <> 2020").isEmpty()


def test_legs_of_an_airframe_move_once(spark, feeds):
    plan = jobs.run_airframe_rotations(spark, feeds)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_ranges_are_cut_by_the_size_of_rows_in_memory(spark, feeds, monkeypatch):
    table = spark.read.parquet(f"{feeds}/ontime_reports.parquet")
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    monkeypatch.setattr("aerolake.operators.numbering.RANGE_BYTES", size // 50)
    assert range_count(table) >= 400


def test_ranges_follow_the_size_of_the_input_without_a_job(spark, feeds, monkeypatch):
    table = spark.read.parquet(f"{feeds}/ontime_reports.parquet")
    assert range_count(table) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr("aerolake.operators.numbering.RANGE_BYTES", 10)
    spark.sparkContext.setJobGroup("ranges", "")
    assert range_count(table) > 200
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("ranges")
    assert RANGE_BYTES > 10


def test_unreadable_logs_fail_instead_of_reading_as_empty(spark, scratch):
    assert versioned.current_version(spark, scratch, "flight") is None
    assert accepted_lines(spark, scratch, "a int").count() == 0
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        versioned.current_version(spark, "nosuchstore://bucket", "flight")


def test_stored_model_gives_the_reports_without_the_feeds(spark, feeds, scratch):
    direct = summaries.all_reports(build_for(spark, feeds).model, city_more_than=0)
    jobs.publish_model(spark, feeds, f"{scratch}/model")
    stored = jobs.run_stored_model_reports(spark, None, f"{scratch}/model", city_more_than=0)
    assert sorted(map(str, stored.collect())) == sorted(map(str, direct.collect()))
    values = {(r["report"], r["subject"], r["detail"]): r["value"] for r in stored.collect()}
    assert values["fog_cancellations", "Birch O'Neil-West", "1"] == 50.0
    assert values["most_delayed_flights", "1", "Carrier A"] == 23 * 60 + 50


def test_versions_switch_together_and_stay_readable(spark, feeds, scratch):
    found = jobs.run_publish_versioned(spark, feeds, f"{scratch}/versions").collect()
    assert len(found) == 12
    rows = {(r["version"], r["table_name"]): (r["rows"], r["is_current"]) for r in found}
    assert rows[1, "flight"] == (9, False) and rows[2, "flight"][1]


def test_catalog_load_writes_the_audit_and_lists_tables(spark, feeds, scratch):
    loaded = jobs.run_publish_catalog(spark, feeds, "hand_built", f"{scratch}/catalog")
    assert {r["table_name"]: r["rows"] for r in loaded.collect()}["flight"] == 9
    audit = versioned.read_published(spark, f"{scratch}/catalog", "integrity_audit")
    assert any("DEST_AIRPORT_ID" in str(row) for row in audit.collect())


def test_catalog_scans_return_the_rows_of_their_own_feeds(spark, feeds, scratch):
    fewer = with_changed(spark, feeds, f"{scratch}/fewer", "ontime_reports", lambda t: t.where("line_no < 5"))
    for source, expected in ((feeds, 9), (fewer, 3), (feeds, 9)):
        assert jobs.run_catalog_table_scan(spark, source).count() == expected
    assert [tuple(r) for r in jobs.run_catalog_list(spark, fewer).collect()] == [
        (1, "location"), (2, "airport"), (3, "airline"), (4, "aircraft"), (5, "flight"), (6, "weather")
    ]
    with pytest.raises(ValueError, match="no table of the model"):
        jobs.run_catalog_table_scan(spark, feeds, "passengers")


def test_every_line_is_accounted_for(spark, feeds):
    counted = jobs.run_load_reconciliation(spark, feeds).collect()
    assert sum(r["lines"] for r in counted) == spark.read.parquet(f"{feeds}/ontime_reports.parquet").count()
    assert sum(r["lines"] for r in counted if r["outcome"] == "published") == 9


def test_cube_subtotals_add_up(spark, feeds):
    rows = jobs.run_punctuality_cube(spark, feeds).collect()
    total = [r for r in rows if r["AIRLINE_ID"] is None and r["ORIGIN_AIRPORT_ID"] is None and r["MONTH"] is None]
    leaves = [r for r in rows if None not in (r["AIRLINE_ID"], r["ORIGIN_AIRPORT_ID"], r["MONTH"])]
    assert len(total) == 1 and total[0]["FLIGHTS"] == sum(r["FLIGHTS"] for r in leaves) == 9


def test_weather_types_split_the_same_flights(spark, feeds):
    rows = jobs.run_weather_type_effect(spark, feeds).collect()
    assert len(rows) == 10 and len({r["FLIGHTS_WITH"] + r["FLIGHTS_WITHOUT"] for r in rows}) == 1


def test_rotations_on_hand_made_legs(spark):
    def leg(line, origin, dest, times, day=1):
        return ("ONTIME_REPORTING_01.csv", line, 2019, 1, day, "N1", origin, dest, *map(float, times))

    clocks = "CRS_DEP_TIME double, DEP_TIME double, CRS_ARR_TIME double, ARR_TIME double"
    schema = f"file_name string, line_no long, YEAR int, MONTH int, DAY_OF_MONTH int, TAIL_NUM string, ORIGIN_AIRPORT_ID int, DEST_AIRPORT_ID int, {clocks}"
    legs = [leg(1, 1, 2, (800, 810, 900, 920)), leg(2, 2, 3, (930, 945, 1000, 1000)), leg(3, 2, 3, (930, 945, 1000, 1000)), leg(4, 3, 1, (2350, 5, 100, 100), 2)]
    rows = summaries.airframe_rotations(spark.createDataFrame(legs, schema)).orderBy("LEG").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, "N1", 1, 10, None, False, False),
        (2, "N1", 2, 15, 20, True, True),
        (4, "N1", 3, 15, 0, False, False),
    ]


def test_staged_text_with_line_breaks_keeps_one_line_per_row(spark, scratch):
    # Made-up names with the characters that a line-based file could lose.
    names = ["plain", "two\nlines", "back\\slash", "back\\\nboth", "end\\n", "cr\r\n", "", None, ' "quoted", ']
    columns = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS["location"])
    table = spark.createDataFrame([(i, name, name) for i, name in enumerate(names)], columns)
    assert staged_csv.write_staged_table(table, f"{scratch}/location", "location") == len(names)
    back = staged_csv.read_staged_table(spark, f"{scratch}/location", "location")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))


def test_audit_finds_planted_violations(spark, feeds):
    model = build_for(spark, feeds).model
    tables = {name: getattr(model, name) for name in ("location", "airport", "airline", "aircraft", "flight", "weather")}
    tables["airline"] = tables["airline"].union(tables["airline"].where("AIRLINE_ID = 19790"))
    tables["flight"] = tables["flight"].withColumn("DATE", F.when(F.col("ID") == 0, None).otherwise(F.col("DATE")))
    broken = Model(**tables)
    assert [r[:2] for r in map(tuple, integrity.check_primary_key(broken).collect())] != []
    assert any("DATE" in str(r) for r in integrity.check_not_null(broken).collect())
    assert model.flight.where(F.col("DATE") == dt.date(2019, 1, 1)).count() > 0


def test_lines_stay_where_they_are_to_find_their_aircraft(spark, feeds):
    build = build_for(spark, feeds).unscoped
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = keyed_lines(build.ontime, build.aircraft_keys)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_covered_flights_have_the_ids_of_a_full_numbering(spark, feeds):
    build = build_for(spark, feeds)
    raw = build.unscoped.ontime
    # Made-up lines beside the fixture's: more flights of an aircraft on its day, and lines without a day.
    more = raw.withColumns({"line_no": F.col("line_no") + 100, "DEP_TIME": F.when(F.col("line_no") != 2, F.lit(1000.0))})
    undated = raw.withColumns({"line_no": F.col("line_no") + 200, "DAY_OF_MONTH": F.lit(None).cast("int")})
    ontime, keys = raw.unionByName(more).unionByName(undated), build.unscoped.aircraft_keys
    lines = keyed_lines(ontime, keys)
    for year in (2019, 2020):
        found = covered_flights(lines, flight_counts(lines), keys, [19790, 19805], year)
        every = numbered_flights(ontime, keys).where(F.year("DATE") == year)
        expected = every.join(keys.where("AIRLINE_ID in (19790, 19805)"), "AIRCRAFT_ID", "left_semi").select(found.columns)
        assert found.count() > 0
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_a_model_sorts_no_flights_that_it_does_not_cover(spark, feeds, scratch):
    copied = with_changed(spark, feeds, f"{scratch}/model-only", "", None)
    model = build_for(spark, copied).model
    assert "numbered_flights" not in vars(build_for(spark, copied).unscoped)
    assert model.flight.count() > 0


def test_years_of_a_model_share_the_counts_of_flights(spark, feeds):
    earlier, later = (build_for(spark, feeds, year=year) for year in (2019, 2020))
    assert earlier.unscoped.flight_counts is later.unscoped.flight_counts
