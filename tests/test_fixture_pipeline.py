"""End to end on the hand-built feeds: tables, reports and audits derived by hand."""

import datetime as dt

import pytest

from aerolake.plans import integrity, reports
from aerolake.plans.model import model_build
from tests.feed_fixture import write_fixture


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    folder = write_fixture(spark, str(tmp_path_factory.mktemp("feeds")))
    return model_build(spark, folder, reuse=False)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_location(build):
    _, unscoped, model = build
    assert sorted(rows(unscoped.location)) == [(1, "Alder", " GA"), (3, "Birch", " IL"), (4, "Cedar", " TX"), (5, "Dune", " NV")]
    assert sorted(rows(model.location)) == [(1, "Alder", " GA"), (3, "Birch", " IL")]


def test_airport(build):
    _, unscoped, model = build
    assert sorted(r[0] for r in rows(unscoped.airport)) == [101, 102, 103, 105]
    airports = {r[0]: r for r in rows(model.airport)}
    assert sorted(airports) == [101, 102, 103]
    assert airports[101] == (101, "Alder International", 33.5, -84.5, 1)
    assert airports[103][4] == 3


def test_airline_and_aircraft(build):
    _, unscoped, model = build
    assert sorted(rows(model.airline)) == [(19790, "DL", "Carrier D"), (19805, "AA", "Carrier A")]
    assert sorted(rows(unscoped.aircraft)) == [
        (1, None, "10", "DL", 19790),
        (2, None, "5", "ZZ", 20000),
        (3, None, "20", "AA", 19805),
        (4, None, "11", "DL", 19790),
        (5, None, "21", "AA", 19805),
        (6, None, "1", None, None),
    ]
    assert sorted(r[0] for r in rows(model.aircraft)) == [1, 3, 4, 5]


def test_flight(build):
    _, unscoped, model = build
    assert sorted(r[0] for r in rows(unscoped.flight)) == list(range(11))
    flights = {r["ID"]: r for r in model.flight.collect()}
    assert sorted(flights) == [0, 2, 3, 4, 5, 6, 7, 8, 9]
    assert flights[9]["ARR_TIME"] is None and flights[9]["DEP_TIME"] == 22 * 60 + 50
    assert flights[6]["CRS_ARR_TIME"] == 0 and flights[6]["DATE"] == dt.date(2019, 1, 2)
    assert flights[0]["AIRCRAFT_ID"] == 1 and flights[2]["AIRCRAFT_ID"] == 3


def test_weather(build):
    _, _, model = build
    got = sorted((r["AIRPORT_ID"], r["STATION"], r["DATE"], r["SNOW"], r["WT01"]) for r in model.weather.collect())
    assert got == [
        (101, "S1", dt.date(2019, 1, 1), None, None),
        (101, "S1", dt.date(2020, 1, 15), None, None),
        (103, "S3", dt.date(2019, 1, 1), 3, 1),
        (103, "S3", dt.date(2019, 1, 2), 4, None),
        (103, "S3", dt.date(2019, 1, 3), 5, None),
    ]
    assert sorted(r["WEATHER_ID"] for r in model.weather.collect()) == [0, 1, 2, 3, 4]


def test_unknown_destination_is_reported(build):
    _, _, model = build
    assert rows(integrity.check_foreign_key(model)) == [("flight", "DEST_AIRPORT_ID", 104, 1)]
    assert rows(integrity.check_primary_key(model)) == []


def test_reports(build):
    _, _, model = build
    assert rows(reports.knock_on_delays(model)) == [
        ("Birch O'Neil-West", "Carrier A", 1),
        ("Birch O'Neil-West", "Carrier D", 1),
    ]
    assert rows(reports.avg_departure_delay(model)) == [("Birch O'Neil-West", 50), ("Alder International", 23)]
    assert rows(reports.fog_cancellations(model)) == [("Birch O'Neil-West", 1, 1, 2, 50.0)]
    assert rows(reports.arrival_delays_by_city(model)) == []
    assert rows(reports.arrival_delays_by_city(model, more_than=0)) == [("Birch", " IL", 3), ("Alder", " GA", 1)]
    assert rows(reports.fog_arrival_delay(model)) == [("Birch O'Neil-West", "Carrier D", 40)]
    assert rows(reports.snow_delays(model)) == [("Birch O'Neil-West", 2)]


def test_most_delayed(build):
    _, _, model = build
    top = reports.most_delayed_flights(model).collect()
    assert [r["DELAY_DURATION"] for r in top] == ["23:50:00", "00:40:00", "00:30:00", "00:05:00"]
    assert [r["RANK"] for r in top] == [1, 2, 3, 4]
    assert top[0]["CARRIER"] == "Carrier A" and top[0]["DEST_AIRPORT_NAME"] == "Alder Field"
    assert top[0]["ORIGIN_STATE"] == " IL" and top[0]["CRS_ARR_TIME"] == "00:00:00"
    rollover = reports.most_delayed_flights_rollover(model).collect()
    # Flight 6 lands ten minutes early across midnight; flight 9's 00:30 arrival is a null clock.
    assert [r["DELAY_DURATION"] for r in rollover] == ["00:40:00", "00:30:00", "00:05:00"]


def test_scoping_twice_equals_once(build):
    from aerolake.plans.scope import scope_tables

    _, _, model = build
    again = scope_tables(model.airline, model.aircraft, model.flight, model.airport, model.location)
    for name in ["airline", "aircraft", "flight", "airport", "location"]:
        assert sorted(rows(again[name])) == sorted(rows(getattr(model, name)))
