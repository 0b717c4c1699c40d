"""The normalized model: table layouts, keys, references and column domains."""

from __future__ import annotations

# Column layout of each published table, in declared order, as Spark DDL types.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "airline": [("AIRLINE_ID", "int"), ("UNIQUE_CARRIER", "string"), ("UNIQUE_CARRIER_NAME", "string")],
    "aircraft": [
        ("AIRCRAFT_ID", "bigint"),
        ("TAIL_NUM", "string"),
        ("OP_CARRIER_FL_NUM", "string"),
        ("UNIQUE_CARRIER", "string"),
        ("AIRLINE_ID", "int"),
    ],
    "location": [("LOCATION_ID", "bigint"), ("CITY", "string"), ("STATE", "string")],
    "airport": [
        ("AIRPORT_ID", "int"),
        ("AIRPORT_NAME", "string"),
        ("LATITUDE", "double"),
        ("LONGITUDE", "double"),
        ("LOCATION_ID", "bigint"),
    ],
    "flight": [
        ("ID", "bigint"),
        ("CRS_DEP_TIME", "int"),
        ("DEP_TIME", "int"),
        ("CRS_ARR_TIME", "int"),
        ("ARR_TIME", "int"),
        ("CANCELLED", "int"),
        ("DISTANCE", "int"),
        ("CARRIER_DELAY", "int"),
        ("WEATHER_DELAY", "int"),
        ("NAS_DELAY", "int"),
        ("SECURITY_DELAY", "int"),
        ("DATE", "date"),
        ("ORIGIN_AIRPORT_ID", "int"),
        ("DEST_AIRPORT_ID", "int"),
        ("AIRCRAFT_ID", "bigint"),
    ],
    "weather": [
        ("WEATHER_ID", "bigint"),
        ("STATION", "string"),
        ("DATE", "date"),
        ("AWND", "double"),
        ("PGTM", "double"),
        ("PRCP", "double"),
        ("TSUN", "string"),
        ("SNOW", "int"),
        ("SNWD", "int"),
        ("TAVG", "int"),
        ("TMAX", "int"),
        ("TMIN", "int"),
        *[(f"WT{i:02d}", "int") for i in range(1, 11)],
        ("AIRPORT_ID", "int"),
    ],
}

# Parents before children: the order tables are loaded and published in.
LOAD_ORDER = ["location", "airport", "airline", "aircraft", "flight", "weather"]

PRIMARY_KEYS: dict[str, list[str]] = {
    "airline": ["AIRLINE_ID"],
    "aircraft": ["AIRCRAFT_ID"],
    "location": ["LOCATION_ID"],
    "airport": ["AIRPORT_ID", "LOCATION_ID"],
    "flight": ["ID"],
    "weather": ["WEATHER_ID", "AIRPORT_ID"],
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("aircraft", "AIRLINE_ID", "airline", "AIRLINE_ID"),
    ("airport", "LOCATION_ID", "location", "LOCATION_ID"),
    ("flight", "ORIGIN_AIRPORT_ID", "airport", "AIRPORT_ID"),
    ("flight", "DEST_AIRPORT_ID", "airport", "AIRPORT_ID"),
    ("flight", "AIRCRAFT_ID", "aircraft", "AIRCRAFT_ID"),
    ("weather", "AIRPORT_ID", "airport", "AIRPORT_ID"),
]

REQUIRED_COLUMNS: dict[str, list[str]] = {
    "airline": ["AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME"],
    "aircraft": ["AIRCRAFT_ID", "OP_CARRIER_FL_NUM", "UNIQUE_CARRIER", "AIRLINE_ID"],
    "location": ["LOCATION_ID", "CITY", "STATE"],
    "airport": ["AIRPORT_ID", "AIRPORT_NAME", "LATITUDE", "LONGITUDE", "LOCATION_ID"],
    "flight": ["ID", "DATE", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "AIRCRAFT_ID"],
    "weather": ["WEATHER_ID", "STATION", "DATE", "AIRPORT_ID"],
}

# Declared column domains: maximum string length in characters, or an inclusive integer range.
SMALLINT = (-32768, 32767)
TINYINT = (-128, 127)
CLOCK = (0, 1439)
DOMAINS: dict[str, dict[str, int | tuple[int, int]]] = {
    "airline": {"AIRLINE_ID": SMALLINT, "UNIQUE_CARRIER": 50, "UNIQUE_CARRIER_NAME": 50},
    "aircraft": {"TAIL_NUM": 50, "OP_CARRIER_FL_NUM": 50, "UNIQUE_CARRIER": 50, "AIRLINE_ID": SMALLINT},
    "location": {"CITY": 30, "STATE": 30},
    "airport": {"AIRPORT_ID": SMALLINT, "AIRPORT_NAME": 255},
    "flight": {
        "CRS_DEP_TIME": CLOCK,
        "DEP_TIME": CLOCK,
        "CRS_ARR_TIME": CLOCK,
        "ARR_TIME": CLOCK,
        "CANCELLED": SMALLINT,
        "DISTANCE": SMALLINT,
        "CARRIER_DELAY": SMALLINT,
        "WEATHER_DELAY": SMALLINT,
        "NAS_DELAY": SMALLINT,
        "SECURITY_DELAY": SMALLINT,
        "ORIGIN_AIRPORT_ID": SMALLINT,
        "DEST_AIRPORT_ID": SMALLINT,
    },
    "weather": {
        "STATION": 30,
        "TSUN": 30,
        "SNOW": SMALLINT,
        "SNWD": SMALLINT,
        "TAVG": SMALLINT,
        "TMAX": SMALLINT,
        "TMIN": SMALLINT,
        **{f"WT{i:02d}": TINYINT for i in range(1, 11)},
        "AIRPORT_ID": SMALLINT,
    },
}


def column_names(table: str) -> list[str]:
    return [c for c, _ in TABLE_COLUMNS[table]]


def ddl(table: str) -> str:
    """Spark DDL column list of a table."""
    return ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[table])


def conform(df, table: str, also=()):
    """Select a table's columns by name in declared order, cast to the declared types, and then the columns ``also``."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(c).cast(t).alias(c) for c, t in TABLE_COLUMNS[table]], *also)
