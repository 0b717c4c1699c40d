"""A small hand-built set of raw feeds whose normalized tables and reports were derived by hand.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

from aerolake.sources.ontime import ONTIME_COLUMNS
from aerolake.sources.weather import WEATHER_MEASURES

AIRPORT_LIST = [
    (101, "Alder International", "Alder, GA", "ALDER INTERNATIONAL AIRPORT, GA US"),
    (102, "Alder Field", "Alder, GA", "ALDER FIELD, GA US"),
    (103, "Birch O'Neil-West", "Birch, IL", "BIRCH O'NEIL-WEST AIRPORT, IL US"),
    (104, "Cedar Regional", "Cedar, TX", "CEDAR REGIONAL AIRPORT, TX US"),
    (105, "Dune Municipal", "Dune, NV", "DUNE MUNICIPAL AIRPORT, NV US"),
]

AIRPORT_COORDS = [
    (101, "Alder International", None, -84.5),
    (101, "Alder International", 33.5, -84.25),
    (102, "Alder Field", 33.75, -84.75),
    (103, "Birch O'Neil-West", 42.0, -88.0),
    (104, "Cedar Airfield", 32.5, -97.0),
    (104, "Cedar Regional", 32.5, -97.0),
    (105, "Dune Municipal", 36.0, -115.0),
    (106, "Alder Field", 33.75, -84.75),
]

CARRIER_CODES = [
    (19790, "DL", "Carrier D"),
    (19790, "DL", "Carrier D"),
    (19805, "AA", "Carrier A"),
    (20000, "ZZ", "Carrier Z"),
]

# (MONTH, DAY_OF_MONTH, carrier, flight number, origin, destination, CRS_DEP, DEP, CRS_ARR, ARR, CANCELLED)
ONTIME_2019_01 = [
    (1, 1, "DL", 10, 101, 103, 900, 945, 1100, 1140, 0.0),
    (1, 1, "ZZ", 5, 105, 101, 800, 800, 1000, 1000, 0.0),
    (1, 1, "AA", 20, 101, 103, 1000, 1010, 1200, 1230, 0.0),
    (1, 1, "DL", 11, 103, 101, 700, None, 900, None, 1.0),
    (1, 2, "DL", 11, 103, 101, 700, None, 900, None, 1.0),
    (1, 2, "DL", 10, 101, 103, 900, 855, 1100, 1105, 0.0),
    (1, 2, "AA", 21, 103, 102, 2200, 2150, 2400, 2350, 0.0),
    (1, 3, "AA", 21, 103, 102, 2200, 2250, 2340, 30, 0.0),
    (1, 3, "DL", 10, 101, 104, 900, 920, 1100, 1125, 0.0),
    (1, 3, "AA", 20, 101, 103, 1000, 1015, 1200, 1200, 0.0),
    (1, 3, "XX", 1, 101, 103, 600, 600, 800, 800, 0.0),
]
ONTIME_2020_01 = [(1, 15, "DL", 10, 101, 103, 900, 1000, 1100, 1200, 0.0)]

# (STATION, NAME, DATE, SNOW, WT01)
WEATHER_2019 = [
    ("S3", "BIRCH O'NEIL-WEST AIRPORT, IL US", "2019-01-01", 3.4, 1.0),
    ("S3", "BIRCH O'NEIL-WEST AIRPORT, IL US", "2019-01-02", 3.6, None),
    ("S3", "BIRCH O'NEIL-WEST AIRPORT, IL US", "2019-01-03", 5.0, None),
    ("S1", "ALDER INTERNATIONAL AIRPORT, GA US", "2019-01-01", None, None),
    ("S2", "ALDER FIELD, GA US", "2019-01-02", 9.0, 1.0),
]
WEATHER_2020 = [("S1", "ALDER INTERNATIONAL AIRPORT, GA US", "1/15/2020", None, None)]


def _ontime_rows():
    names = [c for c, _ in ONTIME_COLUMNS]
    for file_name, rows in (("ONTIME_REPORTING_01.csv", ONTIME_2019_01), ("ONTIME_REPORTING_2020_01.csv", ONTIME_2020_01)):
        for line_no, (month, day, carrier, number, origin, dest, crs_dep, dep, crs_arr, arr, cancelled) in enumerate(rows, 1):
            values = dict.fromkeys(names)
            values.update(
                MONTH=month,
                DAY_OF_MONTH=day,
                OP_UNIQUE_CARRIER=carrier,
                OP_CARRIER_FL_NUM=number,
                ORIGIN_AIRPORT_ID=origin,
                DEST_AIRPORT_ID=dest,
                CRS_DEP_TIME=float(crs_dep),
                DEP_TIME=None if dep is None else float(dep),
                CRS_ARR_TIME=float(crs_arr),
                ARR_TIME=None if arr is None else float(arr),
                CANCELLED=cancelled,
            )
            yield (file_name, line_no, *[values[n] for n in names])


def _weather_rows():
    for file_name, rows in (("airport_weather_2019.csv", WEATHER_2019), ("airport_weather_2020.csv", WEATHER_2020)):
        for line_no, (station, name, date, snow, fog) in enumerate(rows, 1):
            values = dict.fromkeys(WEATHER_MEASURES)
            values.update(SNOW=snow, WT01=fog)
            yield (file_name, line_no, station, name, date, *[values[m] for m in WEATHER_MEASURES])


def write_fixture(spark, folder: str) -> str:
    """Write the five feeds as Parquet tables under ``folder``."""
    ontime_schema = "file_name string, line_no bigint, " + ", ".join(f"{c} {t}" for c, t in ONTIME_COLUMNS)
    weather_schema = "file_name string, line_no bigint, STATION string, NAME string, DATE string, " + ", ".join(
        f"{m} double" for m in WEATHER_MEASURES
    )
    tables = {
        "ontime_reports": spark.createDataFrame(list(_ontime_rows()), ontime_schema),
        "station_weather": spark.createDataFrame(list(_weather_rows()), weather_schema),
        "airport_list": spark.createDataFrame(
            [(i, *r) for i, r in enumerate(AIRPORT_LIST, 1)],
            "line_no bigint, ORIGIN_AIRPORT_ID int, DISPLAY_AIRPORT_NAME string, ORIGIN_CITY_NAME string, NAME string",
        ),
        "airport_coords": spark.createDataFrame(
            [(i, *r) for i, r in enumerate(AIRPORT_COORDS, 1)],
            "line_no bigint, ORIGIN_AIRPORT_ID int, DISPLAY_AIRPORT_NAME string, LATITUDE double, LONGITUDE double",
        ),
        "carrier_codes": spark.createDataFrame(
            [(i, *r) for i, r in enumerate(CARRIER_CODES, 1)],
            "line_no bigint, AIRLINE_ID int, UNIQUE_CARRIER string, UNIQUE_CARRIER_NAME string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
