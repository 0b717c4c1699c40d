"""File sources: headed CSV groups, windows-1252 text and zip members."""

import os
import zipfile

from aerolake.sources.archive import NAMED_FILES, read_archives, unpack_archives
import pytest

from aerolake.sources.csv_files import read_csv_contents, read_csv_feed
from aerolake.sources.inventory import read_fleet_inventory
from aerolake.sources.ontime import ontime_ingest

COLUMNS = [("MONTH", "int"), ("DAY_OF_MONTH", "int"), ("OP_UNIQUE_CARRIER", "string"), ("DEP_TIME", "double")]


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_reordered_headers_bind_by_name(spark, scratch):
    # Made-up monthly files; the second one swaps its first two columns.
    _write(f"{scratch}/ONTIME_REPORTING_01.csv", "MONTH,DAY_OF_MONTH,OP_UNIQUE_CARRIER,DEP_TIME\n1,2,DL,0945\n1,3,AA,\n")
    _write(f"{scratch}/ONTIME_REPORTING_2020_01.csv", "day_of_month,MONTH,OP_UNIQUE_CARRIER,DEP_TIME,EXTRA\n15,1,DL,1000,x\n")
    _write(f"{scratch}/notes.csv", "a\n1\n")
    rows = read_csv_feed(spark, f"{scratch}/*.csv", COLUMNS, name_pattern=r"ONTIME_REPORTING_.*")
    got = sorted((r.file_name, r.line_no, r.MONTH, r.DAY_OF_MONTH, r.OP_UNIQUE_CARRIER, r.DEP_TIME) for r in rows.collect())
    assert got == [
        ("ONTIME_REPORTING_01.csv", 1, 1, 2, "DL", 945.0),
        ("ONTIME_REPORTING_01.csv", 2, 1, 3, "AA", None),
        ("ONTIME_REPORTING_2020_01.csv", 1, 1, 15, "DL", 1000.0),
    ]


def test_files_of_one_name_are_numbered_apart(spark, scratch):
    for folder in ("a", "b"):
        os.makedirs(f"{scratch}/{folder}")
        _write(f"{scratch}/{folder}/ONTIME_REPORTING_01.csv", "MONTH,DAY_OF_MONTH,OP_UNIQUE_CARRIER,DEP_TIME\n1,2,DL,1\n1,3,AA,2\n")
    rows = read_csv_feed(spark, f"{scratch}/*/*.csv", COLUMNS)
    assert sorted(r.line_no for r in rows.collect()) == [1, 1, 2, 2]


def test_files_held_in_a_table(spark):
    # Made-up files: another column order with quoted remarks and CR LF, a header only, repeated lines.
    remarks = 'dep_time,"NOTE",op_unique_carrier,month,day_of_month\r\n0905,"late, ""very""",DL,1.00,2\r\n,"","a ""b"", c",1,3\r\n'
    plain = "MONTH,DAY_OF_MONTH,OP_UNIQUE_CARRIER,DEP_TIME\n"
    files = [(1, "x.csv", remarks), (2, "x.csv", plain), (3, "x.csv", plain + '1,2,"",7\n1,2,"",7')]
    table = spark.createDataFrame(files, "file_id long, file_name string, content string")
    assert sorted(tuple(r) for r in read_csv_contents(table, COLUMNS).collect()) == [
        (1, "x.csv", 1, 1, 2, "DL", 905.0),
        (1, "x.csv", 2, 1, 3, 'a "b", c', None),
        (3, "x.csv", 1, 1, 2, None, 7.0),
        (3, "x.csv", 2, 1, 2, None, 7.0),
    ]


@pytest.mark.parametrize("content", ["MONTH,DAY_OF_MONTH,DEP_TIME\n", ""])
def test_a_file_without_a_column_fails_even_without_lines(spark, content):
    table = spark.createDataFrame([(1, "x.csv", content)], "file_id long, file_name string, content string")
    with pytest.raises(Exception, match="lacks required columns: .*op_unique_carrier"):
        read_csv_contents(table, COLUMNS).collect()


def test_year_comes_from_the_file_name(spark):
    rows = [("ONTIME_REPORTING_12.csv", 1), ("ONTIME_REPORTING_2020_01.csv", 1)]
    from aerolake.sources.ontime import ONTIME_COLUMNS

    schema = "file_name string, line_no bigint, " + ", ".join(f"{c} {t}" for c, t in ONTIME_COLUMNS)
    df = spark.createDataFrame([(f, n, 12, *([None] * (len(ONTIME_COLUMNS) - 1))) for f, n in rows], schema)
    assert [r.YEAR for r in ontime_ingest(df).orderBy("file_name").collect()] == [2019, 2020]


def test_windows_1252_inventory(spark, scratch):
    # Made-up inventory lines with characters that differ between windows-1252 and latin-1.
    text = "YEAR,CARRIER,CARRIER_NAME,TAIL_NUMBER,MANUFACTURER\n2019,DL,Café Air,N1€,Boeing’s\n"
    _write(f"{scratch}/B43_AIRCRAFT_INVENTORY.csv", text, encoding="cp1252")
    cols = [("YEAR", "int"), ("CARRIER", "string"), ("CARRIER_NAME", "string"), ("TAIL_NUMBER", "string"), ("MANUFACTURER", "string")]
    row = read_fleet_inventory(spark, f"{scratch}/B43_AIRCRAFT_INVENTORY.csv", cols).first()
    assert (row.YEAR, row.CARRIER_NAME, row.TAIL_NUMBER, row.MANUFACTURER) == (2019, "Café Air", "N1€", "Boeing’s")


def test_zip_members(spark, scratch):
    archive = f"{scratch}/raw_data.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("ONTIME_REPORTING_01.csv", "MONTH,DAY_OF_MONTH,OP_UNIQUE_CARRIER,DEP_TIME\n1,1,DL,900\n1,2,AA,\n")
        zf.writestr("ONTIME_REPORTING_02.csv", "OP_UNIQUE_CARRIER,MONTH,DAY_OF_MONTH,DEP_TIME\nZZ,2,5,1.00\n")
        zf.writestr("__MACOSX/._ONTIME_REPORTING_01.csv", "no table")
        for name in NAMED_FILES:
            zf.writestr(name, "AIRLINE_ID\n1\n")
    files = unpack_archives(read_archives(spark, archive))
    assert files.count() == 2 + len(NAMED_FILES)
    rows = read_csv_contents(files.where("file_name like 'ONTIME%'"), COLUMNS).drop("file_id")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("ONTIME_REPORTING_01.csv", 1, 1, 1, "DL", 900.0),
        ("ONTIME_REPORTING_01.csv", 2, 1, 2, "AA", None),
        ("ONTIME_REPORTING_02.csv", 1, 2, 5, "ZZ", 1.0),
    ]


def test_inferred_scan_and_catalog_scan(spark, scratch):
    from aerolake.sinks import catalog
    from aerolake.sources.csv_files import read_csv_inferred

    _write(f"{scratch}/CARRIER_DECODE.csv", "AIRLINE_ID,UNIQUE_CARRIER,UNIQUE_CARRIER_NAME\n19790,DL,Carrier D\n19805,AA,\n")
    df = read_csv_inferred(spark, f"{scratch}/CARRIER_DECODE.csv")
    assert dict(df.dtypes)["AIRLINE_ID"] == "int"
    assert [tuple(r) for r in df.collect()] == [(19790, "DL", "Carrier D"), (19805, "AA", None)]
    catalog.catalog_create(spark, "aerolake_scan_test", f"{scratch}/catalog")
    assert catalog.table_scan(spark, "aerolake_scan_test", "airline").count() == 0


def test_ingest_fails_without_a_required_column(spark):
    from aerolake.sources.weather import weather_ingest

    lines = spark.createDataFrame([("airport_weather_2019.csv", 1, "S1", "X AIRPORT", "2019-01-01")],
                                  "file_name string, line_no bigint, STATION string, NAME string, DATE string")
    with pytest.raises(ValueError, match="missing required columns"):
        weather_ingest(lines)
    ontime = spark.createDataFrame([("ONTIME_REPORTING_01.csv", 1, 1)], "file_name string, line_no bigint, month int")
    with pytest.raises(ValueError, match="DAY_OF_MONTH"):
        ontime_ingest(ontime)
