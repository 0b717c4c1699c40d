"""Line validation on small made-up feeds covering every reason."""

from aerolake.plans.validation import validate_ontime, validate_weather
from aerolake.sources.ontime import ONTIME_COLUMNS, ontime_ingest
from aerolake.sources.weather import WEATHER_MEASURES

NAMES = [c for c, _ in ONTIME_COLUMNS]
ONTIME_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{c} {t}" for c, t in ONTIME_COLUMNS)


def _ontime(file_name, line_no, **values):
    # 2019-01-07 was a Monday.
    row = dict.fromkeys(NAMES)
    row.update(MONTH=1, DAY_OF_MONTH=7, DAY_OF_WEEK=1, ORIGIN_AIRPORT_ID=101, DEST_AIRPORT_ID=102,
               OP_UNIQUE_CARRIER="DL", OP_CARRIER_FL_NUM=10, CRS_DEP_TIME=900.0, CRS_ARR_TIME=1100.0,
               CANCELLED=0.0, DISTANCE=500.0)
    row.update(values)
    return (file_name, line_no, *[row[n] for n in NAMES])


def test_ontime_reasons(spark):
    jan, dec2020 = "ONTIME_REPORTING_01.csv", "ONTIME_REPORTING_2020_01.csv"
    rows = [
        _ontime(jan, 1),
        _ontime(jan, 2, OP_UNIQUE_CARRIER="XX"),
        _ontime(jan, 3, DEST_AIRPORT_ID=999),
        _ontime(jan, 4, MONTH=12, DAY_OF_MONTH=31, DAY_OF_WEEK=2),
        _ontime(jan, 5, DEP_TIME=1275.0, ARR_TIME=2400.0),
        _ontime(jan, 6, CRS_DEP_TIME=0.0),
        _ontime(jan, 7, DAY_OF_MONTH=32),
        _ontime(jan, 8, DAY_OF_WEEK=3),
        _ontime(jan, 9),
        # Monday in 2019 but Tuesday in 2020, the year this file states.
        _ontime(dec2020, 1, OP_CARRIER_FL_NUM=11),
        # 2020-01-06 was a Monday.
        _ontime(dec2020, 2, DAY_OF_MONTH=6, ARR_TIME=2401.0),
    ]
    ontime = ontime_ingest(spark.createDataFrame(rows, ONTIME_SCHEMA))
    carriers = spark.createDataFrame([(1, 19790, "DL", "Carrier D")], "line_no bigint, AIRLINE_ID int, UNIQUE_CARRIER string, UNIQUE_CARRIER_NAME string")
    airports = spark.createDataFrame(
        [(1, 101, "A", "A, X", None), (2, 102, "B", "B, Y", None)],
        "line_no bigint, ORIGIN_AIRPORT_ID int, DISPLAY_AIRPORT_NAME string, ORIGIN_CITY_NAME string, NAME string",
    )
    got = sorted(tuple(r) for r in validate_ontime(ontime, carriers, airports).collect())
    assert got == [
        (jan, 2, "unknown_carrier"),
        (jan, 3, "unknown_airport"),
        (jan, 4, "month_mismatch"),
        (jan, 5, "bad_clock"),
        (jan, 6, "bad_clock"),
        (jan, 7, "bad_date"),
        (jan, 8, "bad_date"),
        (jan, 9, "repeated_line"),
        (dec2020, 1, "bad_date"),
        (dec2020, 2, "bad_clock"),
    ]


def test_weather_reasons(spark):
    measures = ", ".join(f"{m} double" for m in WEATHER_MEASURES)
    schema = f"file_name string, line_no bigint, STATION string, NAME string, DATE string, {measures}"

    def line(file_name, line_no, station, name, date, snow=None):
        values = dict.fromkeys(WEATHER_MEASURES)
        values["SNOW"] = snow
        return (file_name, line_no, station, name, date, *[values[m] for m in WEATHER_MEASURES])

    w19, w20 = "airport_weather_2019.csv", "airport_weather_2020.csv"
    rows = [
        line(w19, 1, "S1", "ALDER AIRPORT, GA US", "2019-01-01", 1.0),
        line(w19, 2, "S1", "ALDER AIRPORT, GA US", "2019-01-01", 1.0),
        line(w19, 3, "S1", "ALDER AIRPORT, GA US", "2019-01-01", 2.0),
        line(w19, 4, "S1", "ALDER AIRPORT, GA US", "2019-02-30"),
        line(w19, 5, "S2", None, "2019-01-02"),
        line(w19, 6, "S3", "NOWHERE FIELD, ZZ US", "2019-01-03"),
        line(w20, 1, "S1", "ALDER AIRPORT, GA US", "12/31/2019"),
        line(w20, 2, "S1", "ALDER AIRPORT, GA US", "2020-01-05"),
        line(w20, 3, "S1", "ALDER AIRPORT, GA US", "1/5/2020"),
    ]
    weather = spark.createDataFrame(rows, schema)
    airports = spark.createDataFrame([(101, "Alder")], "AIRPORT_ID int, AIRPORT_NAME string")
    got = sorted(tuple(r) for r in validate_weather(weather, airports).collect())
    assert got == [
        (w19, 2, "repeated_line"),
        (w19, 3, "duplicate_station_day"),
        (w19, 4, "bad_date"),
        (w19, 5, "null_name"),
        (w19, 6, "unlinked_station"),
        (w20, 1, "year_mismatch"),
        (w20, 2, "bad_date"),
    ]


def test_lines_that_may_be_repeated_are_looked_up_once(spark):
    from aerolake.plans.validation import repeated_lines

    rows = [("f1", 1, "x"), ("f1", 2, "y"), ("f2", 1, "x"), ("f2", 2, None), ("f3", 1, None), ("f3", 2, "x")]
    found = repeated_lines(spark.createDataFrame(rows, "file_name string, line_no long, v string"), ["v"])
    assert sorted(tuple(r) for r in found.collect()) == [("f2", 1), ("f3", 1), ("f3", 2)]
    assert found.inputFiles() and all("/repeated-" in file for file in found.inputFiles())
