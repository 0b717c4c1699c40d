"""Column expressions at their boundary values."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerolake.functions import (
    city_state,
    clean_station_name,
    date_from_parts,
    format_clock,
    hhmm_to_minutes,
    parse_feed_date,
    percent_half_up,
    rollover_diff,
    rounded_mean,
    title_case,
)
from aerolake.functions.clocks import clock_diff, parse_clock_text


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_clock_default_drops_first_hour(spark):
    rows = [(None,), (0.0,), (5.0,), (59.0,), (75.0,), (100.0,), (905.0,), (2359.0,), (2400.0,)]
    assert values(spark, rows, "v double", hhmm_to_minutes("v")) == [None, None, None, None, None, 60, 545, 1439, 0]


def test_clock_keep_midnight_hour(spark):
    rows = [(None,), (0.0,), (5.0,), (59.0,), (905.0,), (2400.0,)]
    assert values(spark, rows, "v double", hhmm_to_minutes("v", keep_midnight_hour=True)) == [None, 0, 5, 59, 545, 0]


@pytest.mark.parametrize("bad", [1275.0, 2401.0])
def test_clock_invalid_fails(spark, bad):
    with pytest.raises(PySparkException):
        values(spark, [(bad,)], "v double", hhmm_to_minutes("v"))


def test_clock_keep_midnight_invalid_minutes_fail(spark):
    with pytest.raises(PySparkException):
        values(spark, [(75.0,)], "v double", hhmm_to_minutes("v", keep_midnight_hour=True))


def test_clock_differences(spark):
    rows = [(70, 1430), (1430, 0), (30, 1420), (1430, 1440 - 1440), (None, 5)]
    assert values(spark, rows, "a int, s int", clock_diff("a", "s")) == [-1360, 1430, -1390, 1430, None]
    assert values(spark, rows, "a int, s int", rollover_diff("a", "s")) == [80, -10, 50, -10, None]


def test_format_and_parse_clock(spark):
    rows = [(95,), (0,), (1439,), (None,), (-50,)]
    assert values(spark, rows, "m int", format_clock("m")) == ["01:35:00", "00:00:00", "23:59:00", None, "-00:50:00"]
    text = [("01:35:00",), ("",), (None,), ("23:59:00",)]
    assert values(spark, text, "t string", parse_clock_text("t")) == [95, None, None, 1439]


def test_city_state_split_keeps_spaces(spark):
    df = spark.createDataFrame([("Alder, GA",), ("Alder",), ("Ashmore, North, OI",), (",X",)], "c string")
    city, state = city_state("c")
    assert [tuple(r) for r in df.select(city, state).collect()] == [
        ("Alder", " GA"),
        ("Alder", None),
        ("Ashmore", " North"),
        ("", "X"),
    ]


def test_station_name_cleaning(spark):
    rows = [
        ("X AIRPORT Y AIRPORT",),
        ("ST.CLOUD/NORTH 2ND FIELD, MN US",),
        ("BIRCH O'NEIL-WEST AIRPORT, IL US",),
        ("ÉCOLE ÀVRON AIRPORT, QC CA",),
        (None,),
        ("",),
    ]
    assert values(spark, rows, "n string", clean_station_name("n")) == [
        "X",
        "St.Cloud/North 2Nd Field, Mn Us",
        "Birch O'Neil-West",
        "École Àvron",
        None,
        "",
    ]
    assert values(spark, [("o'NEIL",)], "n string", title_case("n")) == ["O'Neil"]


def test_feed_dates(spark):
    rows = [("2019-01-05",), ("1/5/2020",), ("12/08/2019",), (None,)]
    assert values(spark, rows, "d string", parse_feed_date("d")) == [
        dt.date(2019, 1, 5),
        dt.date(2020, 1, 5),
        dt.date(2019, 12, 8),
        None,
    ]
    with pytest.raises(PySparkException):
        values(spark, [("2019-02-30",)], "d string", parse_feed_date("d"))


def test_date_from_parts(spark):
    assert values(spark, [(2020, 2, 29)], "y int, m int, d int", date_from_parts("y", "m", "d")) == [dt.date(2020, 2, 29)]
    with pytest.raises(PySparkException):
        values(spark, [(2019, 2, 29)], "y int, m int, d int", date_from_parts("y", "m", "d"))


def test_exact_rounding(spark):
    rows = [(45, 2), (90, 4), (-45, 2), (10, 3), (0, 5), (1, 0)]
    assert values(spark, rows, "s long, n long", rounded_mean("s", "n")) == [23, 23, -23, 3, 0, None]
    pct = [(23, 160), (1, 3), (0, 4), (1, 8)]
    assert values(spark, pct, "k long, n long", percent_half_up("k", "n")) == [14.38, 33.33, 0.0, 12.5]


def test_round_half_away_from_zero(spark):
    from aerolake.functions import round_half_up_int

    rows = [(3.4,), (3.5,), (3.6,), (-2.5,), (None,)]
    assert values(spark, rows, "v double", round_half_up_int("v")) == [3, 4, 4, -3, None]
    assert values(spark, [(1,)], "v int", F.lit(1)) == [1]


def test_integers_round_by_their_exact_rest(spark):
    from aerolake.functions import round_half_up_int

    rows = [(0.49999999999999994,), (0.5,), (-0.5,), (-0.4,), (2147483647.4,), (7.0,)]
    assert values(spark, rows, "v double", round_half_up_int("v")) == [0, 1, -1, 0, 2147483647, 7]
