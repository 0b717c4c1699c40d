"""Every job with a reference statement returns exactly what the statement returns."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from aerolake.plans import jobs
from aerolake.plans.reference_sql import available, reference_sql
from aerolake.sources.feeds import FEED_TABLES

FOLDERS = ["sf0.001", "odd"]


def _normal(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


@pytest.fixture(scope="module")
def duck():
    return {}


def _connection(cache, folder):
    if folder not in cache:
        con = duckdb.connect()
        for table in FEED_TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        cache[folder] = con
    return cache[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference(spark, data_root, duck, folder, name):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        source = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    job = getattr(jobs, f"run_{name}")
    # Catalog loads upsert into what is stored, so each input gets its own database.
    extra = {"database": f"flights_{folder.replace('.', '_')}"} if name == "publish_catalog" else {}
    result = job(spark, source, **extra)
    got = [tuple(_normal(x) for x in r) for r in result.collect()]
    cursor = _connection(duck, source).execute(reference_sql(name))
    expected = [tuple(_normal(x) for x in r) for r in cursor.fetchall()]
    assert [c.lower() for c in result.columns] == [d[0].lower() for d in cursor.description]
    assert _sorted(got) == _sorted(expected)
