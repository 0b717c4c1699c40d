"""Staged CSV round trips, versioned publishing and catalog loads."""

import datetime as dt

import pytest

from aerolake.schema import TABLE_COLUMNS, ddl
from aerolake.sinks import catalog, staged_csv, versioned


def _location(spark, rows):
    return spark.createDataFrame(rows, "LOCATION_ID bigint, CITY string, STATE string")


def test_staged_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up places with spaces, quotes, commas, accents, empty text and nulls.
    rows = [(1, "Alder", " GA"), (2, ' Quote "Q", Town ', None), (3, "", " TX "), (4, "Zürich, Nord", " ZH")]
    counts = staged_csv.export_staged_csv({"location": _location(spark, rows)}, f"{scratch}/staged")
    assert [tuple(r) for r in counts.collect()] == [("location", 4)]
    back = staged_csv.read_staged_table(spark, f"{scratch}/staged/location", "location")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_staged_flight_clocks_as_text(spark, scratch):
    cols = TABLE_COLUMNS["flight"]
    row = (7, 95, None, 0, 1439, 0, 500, None, None, None, None, dt.date(2019, 3, 1), 101, 103, 4)
    df = spark.createDataFrame([row], ", ".join(f"{c} {t}" for c, t in cols))
    staged_csv.export_staged_csv({"flight": df}, f"{scratch}/staged")
    line = spark.read.text(f"{scratch}/staged/flight").first()[0]
    assert line == "7,01:35:00,,00:00:00,23:59:00,0,500,,,,,2019-03-01,101,103,4"
    back = staged_csv.read_staged_table(spark, f"{scratch}/staged/flight", "flight")
    assert tuple(back.first()) == row


def test_versioned_publish_replaces_whole(spark, scratch):
    base = f"{scratch}/published"
    first = _location(spark, [(1, "A", " X")])
    versioned.publish(first, base, "location")
    # A write that stopped before its commit leaves a folder no reader sees.
    _location(spark, [(9, "Half", " W")]).write.parquet(f"{base}/location/{versioned.new_version()}")
    assert [tuple(r) for r in versioned.read_published(spark, base, "location").collect()] == [(1, "A", " X")]
    second = _location(spark, [(2, "B", " Y"), (3, "C", " Z")])
    _, rows = versioned.publish(second, base, "location")
    assert rows == 2
    assert sorted(tuple(r) for r in versioned.read_published(spark, base, "location").collect()) == [
        (2, "B", " Y"),
        (3, "C", " Z"),
    ]


def test_catalog_upsert_is_repeatable(spark, scratch):
    base = f"{scratch}/catalog"
    database = "aerolake_test_catalog"
    catalog.catalog_create(spark, database, base)
    assert "location" in [r.tableName for r in catalog.list_tables(spark, database).collect()]

    def load(rows):
        return [tuple(r) for r in catalog.publish_catalog({"location": _location(spark, rows)}, database, base).collect()]

    rows = [(1, "A", " X"), (2, "B", " Y")]
    assert load(rows) == [("location", 2)]
    assert load(rows) == [("location", 2)]
    assert load([(2, "B2", " Y"), (3, "C", " Z")]) == [("location", 3)]
    stored = sorted(tuple(r) for r in spark.table(f"{database}.location").collect())
    assert stored == [(1, "A", " X"), (2, "B2", " Y"), (3, "C", " Z")]


def test_catalog_load_that_stops_halfway_shows_no_table(spark, scratch, monkeypatch):
    base, database = f"{scratch}/catalog", "aerolake_test_halfway"
    airline = ddl("airline")
    first = {"location": _location(spark, [(1, "A", " X")]), "airline": spark.createDataFrame([(7, "QA", "Old")], airline)}
    second = {"location": _location(spark, [(1, "B", " Y")]), "airline": spark.createDataFrame([(7, "QA", "New")], airline)}
    catalog.publish_catalog(first, database, base)
    write = catalog.write_load

    def stop_at_airline(spark, database, table, incoming, load):
        if table == "airline":
            raise RuntimeError("stopped")
        write(spark, database, table, incoming, load)

    def names():
        return spark.table(f"{database}.location").first()["CITY"], spark.table(f"{database}.airline").first()["UNIQUE_CARRIER_NAME"]

    monkeypatch.setattr(catalog, "write_load", stop_at_airline)
    with pytest.raises(RuntimeError):
        catalog.publish_catalog(second, database, base)
    assert names() == ("A", "Old")
    monkeypatch.undo()
    catalog.publish_catalog(second, database, base)
    assert names() == ("B", "New")
    # A view reads the files of its own load only.
    plan = spark.table(f"{database}.location")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load" in plan and "Subquery" not in plan


def test_catalog_load_writes_rows_without_sorting_them(spark, scratch, monkeypatch):
    run, plans = type(spark).sql, []

    def explained(self, query, *args, **rows):
        if query.startswith("INSERT"):
            plans.append(run(self, f"EXPLAIN {query}", *args, **rows).first()[0])
        return run(self, query, *args, **rows)

    monkeypatch.setattr(type(spark), "sql", explained)
    catalog.publish_catalog({"location": _location(spark, [(1, "A", " X"), (2, "B", " Y")])}, "aerolake_test_unsorted", f"{scratch}/catalog")
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort [load" not in plans[0]


def test_publish_many_commits_tables_together(spark, scratch):
    base = f"{scratch}/together"
    a = _location(spark, [(1, "A", " X")])
    b = _location(spark, [(2, "B", " Y"), (3, "C", " Z")])
    assert versioned.publish_many({"location": a, "other": b}, base) == [("location", 1), ("other", 2)]
    first = versioned.current_version(spark, base, "location")["version"]
    assert versioned.current_version(spark, base, "other")["version"] == first
    # A second run whose commit never happened leaves the first run current for both tables.
    _location(spark, [(9, "Half", " W")]).write.parquet(f"{base}/location/{versioned.new_version()}")
    assert versioned.read_published(spark, base, "location").count() == 1
    versioned.publish_many({"location": b, "other": a}, base)
    assert versioned.read_published(spark, base, "location").count() == 2
    assert versioned.read_published(spark, base, "other").count() == 1
