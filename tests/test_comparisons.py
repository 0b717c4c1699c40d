"""Connections, year comparisons, CSV profiles and job parameters, worked out by hand. All flights and files are made up."""

import datetime as dt

import pytest

from aerolake.__main__ import main
from aerolake.operators.numbering import ranges_for
from aerolake.plans import jobs, summaries
from aerolake.plans.model import Model
from aerolake.schema import TABLE_COLUMNS, ddl
from aerolake.sources.csv_files import profile_csv_contents
from tests.feed_fixture import write_fixture


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("feeds")))


def flights(spark, rows):
    """Rows of (day, aircraft, origin, destination, due to leave, left, due to arrive, arrived) in minutes."""
    names = [name for name, _ in TABLE_COLUMNS["flight"]]
    keys = ["DATE", "AIRCRAFT_ID", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME"]
    full = [dict.fromkeys(names) | dict(zip(keys, (dt.date(2019, 1, r[0]), *r[1:]))) for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], ddl("flight"))


def test_missed_connections(spark):
    table = flights(
        spark,
        [
            (1, 1, 10, 20, 600, 600, 700, 720),  # lands 20 minutes late
            (1, 2, 20, 30, 730, 730, 800, 800),  # 30 minutes after: 10 are left, missed
            (1, 2, 20, 30, 730, 730, 800, 800),  # the same once more
            (1, 2, 20, 40, 880, 880, 900, 900),  # 180 minutes after: made
            (1, 2, 20, 40, 881, 881, 900, 900),  # too long
            (1, 2, 20, 10, 760, 760, 800, 800),  # back to the origin
            (1, 3, 20, 30, 760, 760, 800, 800),  # another airline
            (1, 1, 10, 50, 1380, 1380, 20, 20),  # lands after midnight
            (2, 2, 50, 60, 60, 75, 90, 90),  # leaves 15 minutes late: made
            (2, 2, 50, 60, 60, None, 90, None),  # never left
        ],
    )
    aircraft = spark.createDataFrame([(1, None, "1", "A", 7), (2, None, "2", "A", 7), (3, None, "3", "B", 8)], ddl("aircraft"))
    model = Model(None, None, None, aircraft, table, None)
    found = {tuple(r) for r in summaries.missed_connections(model).collect()}
    assert found == {(20, 7, 3, 2), (50, 7, 1, 0)}


def test_two_years_side_by_side(spark, feeds):
    found = {r[:3]: r[3:] for r in map(tuple, jobs.run_year_over_year_reports(spark, feeds).collect())}
    # The only flight of 2020 leaves an hour late and arrives an hour late.
    assert found["avg_departure_delay", "Alder International", None][1] == 60.0
    assert found["arrival_delays_by_city", "Birch", " IL"] == (3.0, 1.0)
    assert found["fog_cancellations", "Birch O'Neil-West", "1"] == (50.0, None)


def test_csv_profile(spark):
    # Made-up files: quoted numbers, a header alone, a number too long for 64 bits.
    files = [
        (1, 'id,Amount,"note, long",gone\r\n0905,1.00,"a, ""b""",\r\n-7,"2",,\r\n'),
        (2, "amount,ID\n5,99999999999999999999\n"),
        (3, "note\n"),
    ]
    rows = profile_csv_contents(spark.createDataFrame(files, "file_id long, content string")).collect()
    assert {tuple(r) for r in rows} == {
        (1, "ID", 1, 2, "bigint", "double"),
        (1, "AMOUNT", 2, 2, "double", "double"),
        (1, "NOTE, LONG", 3, 1, "string", "string"),
        (1, "GONE", 4, 0, None, None),
        (2, "AMOUNT", 1, 1, "bigint", "double"),
        (2, "ID", 2, 1, "double", "double"),
        (3, "NOTE", 1, 0, None, None),
    }


def test_reports_take_parameters_also_from_the_command_line(spark, feeds, scratch):
    assert jobs.run_most_delayed_flights(spark, feeds, k=2).count() == 2
    assert jobs.run_arrival_delays_by_city(spark, feeds, more_than=0).count() > 0
    assert jobs.run_fog_cancellations(spark, feeds, year=2020).count() == 0
    main(["most_delayed_flights", "--source", feeds, "--set", "k=1", "--save", f"{scratch}/top"])
    assert spark.read.parquet(f"{scratch}/top").count() == 1
    with pytest.raises(SystemExit):
        main(["most_delayed_flights", "--source", feeds, "--set", "rows=1"])


def test_ranges_grow_before_they_become_too_many():
    assert [ranges_for(size) for size in (0, 1, 64 << 20, (64 << 20) + 1, 64 << 30)] == [0, 1, 1, 2, 1024]
    assert ranges_for(2 << 40) == 10_000 + 1 and ranges_for(100 << 40) == 102_400
