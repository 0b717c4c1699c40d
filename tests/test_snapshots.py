"""Versions of the model that share unchanged files. All flights are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolake.schema import TABLE_COLUMNS, ddl
from aerolake.sinks import snapshots


def flights(spark, rows):
    """Rows of (id, day of January, origin)."""
    names = [name for name, _ in TABLE_COLUMNS["flight"]]
    full = [{**dict.fromkeys(names), "ID": i, "DATE": d and dt.date(2019, 1, d), "ORIGIN_AIRPORT_ID": o} for i, d, o in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], ddl("flight"))


def read(spark, base, version=None):
    rows = snapshots.read_table(spark, base, "flight", version).collect()
    return sorted((r["ID"], r["DATE"] and r["DATE"].day, r["ORIGIN_AIRPORT_ID"]) for r in rows)


def paths(spark, base):
    return {(p.table_name, p.part): p.path for p in snapshots.parts_of(spark, base)}


def test_a_late_flight_writes_its_own_day_only(spark, scratch):
    place = spark.createDataFrame([(1, "Alder", " GA")], ddl("location"))
    # Ids have gaps where flights of other airlines were numbered.
    first = [(0, 1, 5), (2, 1, 6), (5, 2, 5), (6, 3, 7), (9, 3, 7)]
    assert snapshots.publish({"location": place, "flight": flights(spark, first)}, scratch) == [("location", 1), ("flight", 5)]
    before = paths(spark, scratch)
    later = [(0, 1, 5), (2, 1, 6), (5, 2, 5), (6, 2, 8), (7, 3, 7), (10, 3, 7)]
    snapshots.publish({"location": place, "flight": flights(spark, later)}, scratch)
    after = paths(spark, scratch)
    assert {key for key in after if after[key] != before[key]} == {("flight", "2019-01-02")}
    old, new = snapshots.history(spark, scratch)
    assert read(spark, scratch) == read(spark, scratch, new) == later and read(spark, scratch, old) == first
    # The same rows again make no further version.
    snapshots.publish({"location": place, "flight": flights(spark, later)}, scratch)
    assert snapshots.history(spark, scratch) == [old, new]


def test_rows_without_a_commit_stay_unseen(spark, scratch):
    snapshots.publish({"flight": flights(spark, [(0, 1, 5)])}, scratch)
    snapshots.write_parts(flights(spark, [(0, 1, 9)]), scratch, "flight", snapshots.day())
    assert read(spark, scratch) == [(0, 1, 5)]


def test_missing_dates_empty_tables_and_unknown_versions(spark, scratch):
    snapshots.publish({"flight": flights(spark, [])}, scratch)
    assert read(spark, scratch) == []
    snapshots.publish({"flight": flights(spark, [(0, None, 5), (1, 1, 5)])}, scratch)
    assert read(spark, scratch) == [(0, None, 5), (1, 1, 5)]
    with pytest.raises(FileNotFoundError):
        snapshots.read_table(spark, scratch, "weather")
    with pytest.raises(ValueError):
        snapshots.read_table(spark, scratch, "flight", "no such version")


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_other_file_formats(spark, scratch, fmt):
    snapshots.publish({"flight": flights(spark, [(4, 1, 5), (5, 2, 5)])}, f"{scratch}/with space", fmt)
    assert read(spark, f"{scratch}/with space") == [(4, 1, 5), (5, 2, 5)]


def test_a_large_day_is_written_by_several_tasks(spark):
    rows = flights(spark, [(i, 1 + i % 4, i) for i in range(4000)])

    def dealt(tasks):
        placed = snapshots.dealt_by_part(rows, snapshots.day(), tasks).select("part", F.spark_partition_id().alias("task")).collect()
        return Counter(placed), Counter(row["task"] for row in placed)

    parts, _ = dealt(8)
    assert sorted(parts.values()) == [1000] * 4
    parts, tasks = dealt(8 * snapshots.TASKS_A_SLICE)
    assert len(parts) == 4 * 8 and sum(tasks.values()) == 4000 and max(tasks.values()) < 500
