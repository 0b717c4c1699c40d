"""Raw CSV feeds go in, zipped or plain; the same model comes out as from the feed tables."""

import csv
import io
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolake.plans import jobs
from aerolake.plans.model import model_build
from aerolake.sinks import snapshots
from aerolake.sources.archive import NAMED_FILES, read_archives
from aerolake.sources.feeds import read_feed
from tests import feed_fixture as fx


def _csv(header, rows):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(header)
    writer.writerows(["" if v is None else v for v in row] for row in rows)
    return out.getvalue()


def _archive(path):
    ontime_header = ["MONTH", "DAY_OF_MONTH", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID",
                     "CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME", "CANCELLED"]
    others = ["DAY_OF_WEEK", "TAIL_NUM", "DISTANCE", "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY"]
    weather_header = ["STATION", "NAME", "DATE", "SNOW", "WT01"]
    blanks = ["AWND", "PGTM", "PRCP", "TSUN", "SNWD", "TAVG", "TMAX", "TMIN"] + [f"WT{i:02d}" for i in range(2, 11)]
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("ONTIME_REPORTING_01.csv", _csv(ontime_header + others, [r + (None,) * len(others) for r in fx.ONTIME_2019_01]))
        swapped = [(r[1], r[0], *r[2:]) + (None,) * len(others) for r in fx.ONTIME_2020_01]
        zf.writestr("ONTIME_REPORTING_2020_01.csv", _csv(["DAY_OF_MONTH", "MONTH"] + ontime_header[2:] + others, swapped))
        zf.writestr("airport_weather_2019.csv", _csv(weather_header + blanks, [r + (None,) * len(blanks) for r in fx.WEATHER_2019]))
        zf.writestr("airport_weather_2020.csv", _csv(weather_header + blanks, [r + (None,) * len(blanks) for r in fx.WEATHER_2020]))
        zf.writestr("airports_list.csv", _csv(["ORIGIN_AIRPORT_ID", "DISPLAY_AIRPORT_NAME", "ORIGIN_CITY_NAME", "NAME"], fx.AIRPORT_LIST))
        zf.writestr("AIRPORT_COORDINATES.csv", _csv(["ORIGIN_AIRPORT_ID", "DISPLAY_AIRPORT_NAME", "LATITUDE", "LONGITUDE"], fx.AIRPORT_COORDS))
        zf.writestr("CARRIER_DECODE.csv", _csv(["AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME"], fx.CARRIER_CODES))
        zf.writestr("P10_EMPLOYEES.csv", "X\n1\n")
    return path


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """A folder with the zipped feeds as a table of archives, twice, and as plain files."""
    folder = tmp_path_factory.mktemp("delivered")
    zipped = _archive(str(folder / "raw_data.zip"))
    read_archives(spark, zipped).write.parquet(str(folder / "one" / "feed_archives.parquet"))
    twice = read_archives(spark, zipped).withColumn("archive_id", F.explode(F.array(F.lit(9), F.lit(10))))
    twice.write.parquet(str(folder / "two" / "feed_archives.parquet"))
    for number in ("1", "2"):
        with zipfile.ZipFile(zipped) as archive:
            archive.extractall(folder / "plain" / number)
    return folder


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_zipped_feeds_become_feed_tables_and_the_model(spark, delivered, tmp_path):
    ontime = jobs.run_zip_feed_ingest(spark, str(delivered / "one"), str(tmp_path / "feeds"))
    assert ontime.columns[:3] == ["archive_id", "file_name", "line_no"]
    counts = {feed: read_feed(spark, str(tmp_path / "feeds"), feed).count() for feed in ("ontime_reports", "station_weather", "airport_list", "airport_coords", "carrier_codes")}
    assert counts == {"ontime_reports": 12, "station_weather": 6, "airport_list": 5, "airport_coords": 8, "carrier_codes": 4}
    jobs.run_csv_model_build(spark, str(delivered / "one"), str(tmp_path / "built"))
    from_tables = model_build(spark, fx.write_fixture(spark, str(tmp_path / "tables")), reuse=False)[2]
    for name, table in from_tables.tables().items():
        assert _rows(snapshots.read_table(spark, str(tmp_path / "built" / "model"), name)) == _rows(table), name


def test_several_deliveries_make_one_model_zipped_or_plain(spark, delivered, tmp_path):
    zipped = jobs.run_csv_model_build(spark, str(delivered / "two"), str(tmp_path / "zipped"))
    plain = jobs.run_csv_folder_build(spark, str(delivered / "plain" / "*"), str(tmp_path / "plain"))
    assert zipped.count() == 18 and _rows(zipped) == _rows(plain)
    lines = read_feed(spark, str(tmp_path / "zipped" / "feeds"), "airport_coords")
    assert sorted(r["line_no"] for r in lines.collect()) == list(range(1, 17))


def test_incomplete_deliveries_fail(spark, delivered, tmp_path):
    with zipfile.ZipFile(tmp_path / "short.zip", "w") as archive:
        for name in list(NAMED_FILES)[1:]:
            archive.writestr(name, "X\n1\n")
    read_archives(spark, str(tmp_path / "short.zip")).write.parquet(str(tmp_path / "feed_archives.parquet"))
    with pytest.raises(Exception, match="lacks the files airport_weather_2019.csv"):
        jobs.run_csv_model_build(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="lacks the files"):
        jobs.run_csv_folder_build(spark, str(delivered / "*.zip"), str(tmp_path / "out"))
