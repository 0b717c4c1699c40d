"""Physical plans: filters and column pruning reach the scan, no Python runs in the jobs, no global windows."""

import contextlib
import io
import os

import pytest

from aerolake.plans import integrity, reports
from aerolake.plans.model import model_build

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def built(spark, data_root):
    return model_build(spark, os.path.join(data_root, "sf0.001"))


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def report_plans(model):
    return {
        "knock_on_delays": reports.knock_on_delays(model),
        "avg_departure_delay": reports.avg_departure_delay(model),
        "fog_cancellations": reports.fog_cancellations(model),
        "arrival_delays_by_city": reports.arrival_delays_by_city(model),
        "fog_arrival_delay": reports.fog_arrival_delay(model),
        "snow_delays": reports.snow_delays(model),
        "most_delayed_flights": reports.most_delayed_flights(model),
        "flight_daily_weather": reports.flight_daily_weather(model),
        "integrity_audit": integrity.integrity_audit(model),
    }


def test_no_python_in_job_plans(built):
    feeds, unscoped, model = built
    frames = {**report_plans(model), "flight": unscoped.flight, "weather": model.weather, "ingest": feeds.weather_lines}
    for name, df in frames.items():
        text = plan(df)
        assert not any(op in text for op in PYTHON_OPERATORS), name


def test_scans_read_only_needed_columns(built):
    _, _, model = built
    text = plan(reports.arrival_delays_by_city(model))
    flight_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "ARR_TIME" in line]
    assert flight_schemas
    assert all("DISTANCE" not in line and "CARRIER_DELAY" not in line for line in flight_schemas)


def test_dimensions_are_broadcast(built):
    _, _, model = built
    text = plan(reports.most_delayed_flights(model))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_numbering_uses_no_window(built):
    _, unscoped, model = built
    for df in (unscoped.flight, model.weather, unscoped.aircraft):
        assert "Window" not in plan(df)
