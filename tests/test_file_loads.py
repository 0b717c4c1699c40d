"""On-time files loaded one by one, compared with full builds over the same files. All flights are made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolake.operators import numbering
from aerolake.plans import file_loads, summaries
from aerolake.plans.file_loads import Scope, load_files, load_files_into_reports, report_model
from aerolake.plans.model import Feeds, build_model_from_feeds
from aerolake.schema import LOAD_ORDER
from aerolake.sinks import snapshots
from aerolake.sources.feeds import read_feed
from aerolake.streaming.arrivals import announce, deliver
from aerolake.streaming.incremental import incremental_reports, ontime_incremental_load
from tests.feed_fixture import write_fixture

JANUARY, LATER = "ONTIME_REPORTING_01.csv", "ONTIME_REPORTING_2020_01.csv"


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """The hand-built feeds, and a February file that holds a late January flight."""
    first = write_fixture(spark, str(tmp_path_factory.mktemp("feeds")))
    raw = read_feed(spark, first, "ontime_reports")
    late = raw.where((F.col("file_name") == JANUARY) & F.col("line_no").isin(1, 3, 6, 10)).withColumns(
        {"file_name": F.lit("ONTIME_REPORTING_02.csv"), "MONTH": F.when(F.col("line_no") == 6, 1).otherwise(2)}
    )
    folder = str(tmp_path_factory.mktemp("grown"))
    raw.unionByName(late).write.parquet(f"{folder}/ontime_reports.parquet")
    for name in ("station_weather", "airport_list", "airport_coords", "carrier_codes"):
        read_feed(spark, first, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def full_model(spark, feeds, ontime):
    from aerolake.sources.ontime import ontime_ingest

    others = Feeds.read(spark, feeds)
    return build_model_from_feeds(Feeds(ontime_ingest(ontime), *[getattr(others, n) for n in list(vars(others))[1:]]))


def rows(df):
    return Counter(map(tuple, df.collect()))


def assert_equals_full_build(spark, base, feeds, ontime):
    expected = full_model(spark, feeds, ontime).tables()
    for name in LOAD_ORDER:
        assert rows(snapshots.read_table(spark, base, name)) == rows(expected[name]), name


def flight_paths(spark, base):
    return {p.part: p.path for p in snapshots.parts_of(spark, base) if p.table_name == "flight"}


def test_files_in_any_order_equal_a_full_build_and_rewrite_only_their_days(spark, feeds, scratch):
    raw, scope = read_feed(spark, feeds, "ontime_reports"), Scope.read(spark, feeds, (19790, 19805), 2019)
    load_files(raw.where(F.col("file_name") == JANUARY), [JANUARY], scratch, scope)
    before = flight_paths(spark, scratch)
    load_files(raw.where("file_name like '%_02.csv'"), ["ONTIME_REPORTING_02.csv"], scratch, scope)
    after = flight_paths(spark, scratch)
    assert {day for day in before if before[day] != after[day]} == {"2019-01-02"}
    seen = raw.where(F.col("file_name") != LATER)
    assert_equals_full_build(spark, scratch, feeds, seen)

    # A file that sorts before all others renumbers the aircraft, and so every day.
    early = raw.where(F.col("file_name") == JANUARY).withColumn("file_name", F.lit("ONTIME_REPORTING_00.csv")).where("line_no in (4, 7)")
    load_files(early, ["ONTIME_REPORTING_00.csv"], scratch, scope)
    assert_equals_full_build(spark, scratch, feeds, seen.unionByName(early))

    # Taken back: the file arrives again without lines.
    load_files(early.where("false"), ["ONTIME_REPORTING_00.csv"], scratch, scope)
    assert_equals_full_build(spark, scratch, feeds, seen)


def test_a_correction_replaces_its_file_once_and_keeps_the_earlier_model(spark, feeds, scratch):
    raw = read_feed(spark, feeds, "ontime_reports")
    scope, base = Scope.read(spark, feeds, (19790, 19805), 2019), f"{scratch}/store"
    load_files(raw, [r[0] for r in raw.select("file_name").distinct().collect()], base, scope)
    first, before = rows(snapshots.read_table(spark, base, "flight")), flight_paths(spark, base)
    corrected = raw.where((F.col("file_name") == JANUARY) & (F.col("line_no") != 1))
    for _ in range(2):
        load_files(corrected, [JANUARY], base, scope)
    assert len(snapshots.history(spark, base)) == 2
    assert_equals_full_build(spark, base, feeds, raw.where(F.col("file_name") != JANUARY).unionByName(corrected))
    assert rows(snapshots.read_table(spark, base, "flight", snapshots.history(spark, base)[0])) == first
    assert before.keys() == flight_paths(spark, base).keys()
    with pytest.raises(ValueError, match="file names"):
        load_files(raw, ["../odd name"], base, scope)


def test_a_file_in_many_parts_is_applied_once_and_whole(spark, feeds, scratch):
    raw = read_feed(spark, feeds, "ontime_reports")
    places = (f"{scratch}/landing", feeds, f"{scratch}/out", f"{scratch}/checkpoint")
    january = raw.where(F.col("file_name") == JANUARY)
    deliver(january.repartition(6), places[0], JANUARY)
    # Rows that are not announced yet are not read.
    raw.where("file_name like '%_02.csv'").repartition(3).write.parquet(f"{places[0]}/files/february")
    ontime_incremental_load(spark, *places)
    assert_equals_full_build(spark, places[2], feeds, january)
    versions = snapshots.history(spark, places[2])
    assert len(versions) == 1
    # The load stopped here. Later the second file is complete, and the first comes once more.
    announce(spark, places[0], "ONTIME_REPORTING_02.csv", f"{places[0]}/files/february")
    deliver(january, places[0], JANUARY)
    ontime_incremental_load(spark, *places)
    assert_equals_full_build(spark, places[2], feeds, raw.where(F.col("file_name") != LATER))
    assert len(snapshots.history(spark, places[2])) == 2


def test_reports_stay_current_from_sums(spark, feeds, scratch):
    raw = read_feed(spark, feeds, "ontime_reports")
    places = (f"{scratch}/landing", feeds, f"{scratch}/out", f"{scratch}/checkpoint")
    seen = raw.where("false")
    for name in (JANUARY, "ONTIME_REPORTING_02.csv", LATER):
        deliver(raw.where(F.col("file_name") == name), places[0], name)
        seen = seen.unionByName(raw.where(F.col("file_name") == name))
        found = incremental_reports(spark, *places, city_more_than=1, fog_more_than=0, k=3)
        expected = summaries.all_reports(full_model(spark, feeds, seen), city_more_than=1, fog_more_than=0, k=3)
        assert rows(found) == rows(expected) and found.count() > 5


def test_reports_take_a_file_without_copying_its_lines(spark, feeds, scratch, monkeypatch):
    lines = read_feed(spark, feeds, "ontime_reports").where(F.col("file_name") == JANUARY)
    scope = Scope.read(spark, feeds, (19790, 19805), 2019)
    model, written, write = report_model(scope), {}, file_loads.materialize

    def counted(df, name):
        stored = write(df, name)
        written[name] = stored.count()
        return stored

    monkeypatch.setattr(file_loads, "materialize", counted)
    load_files_into_reports(lines, [JANUARY], scratch, scope, model)
    assert written["covered"] and max(written.values()) < lines.count()


def test_a_file_is_loaded_without_sorting_all_its_flights(spark, feeds, scratch, monkeypatch):
    raw, scope = read_feed(spark, feeds, "ontime_reports"), Scope.read(spark, feeds, (19790, 19805), 2019)
    written, write = [], numbering.materialize
    monkeypatch.setattr(numbering, "materialize", lambda df, name: written.append(name) or write(df, name))
    load_files(raw.where(F.col("file_name") == JANUARY), [JANUARY], scratch, scope)
    assert "numbered-aircraft_id" in written and "numbered-id" not in written
