"""Stored forecasts, the dashboard and the run log, with hand-worked values on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from riverline.operators import forecasts as fc
from riverline.operators import runs
from riverline.plans.forecasts import write_forecasts
from riverline.session import new_work_dir
from riverline.sources.tables import SCHEMAS

OLD, NEW = dt.datetime(2024, 5, 1, 6), dt.datetime(2024, 5, 1, 12)


@pytest.fixture(scope="module")
def stored(spark):
    """Gauge a has a short new run after a full old one, with a repeated row and a null value."""
    row = lambda code, run, hour, value: (code, run, hour, value, run + dt.timedelta(hours=hour), "m", "c", run, 1.0, run.isoformat())
    rows = [row("a", OLD, h, 9.0) for h in range(1, 7)] + [row("a", NEW, 2, 3.0), row("a", NEW, 1, None), row("a", NEW, 3, 1.5), row("a", NEW, 3, 1.5)]
    return spark.createDataFrame(rows + [row("b", OLD, h, float(h)) for h in range(8, 0, -1)], SCHEMAS["forecast_rows"])


def test_runs_are_complete_with_six_rows(stored):
    got = {(r.station_code, r.generated_at): (r.rows_in_run, r.complete) for r in fc.read_forecast(stored).collect()}
    assert got == {("a", OLD): (6, True), ("a", NEW): (3, False), ("b", OLD): (8, True)}


def test_newest_run_in_hour_order(stored):
    assert {r.station_code: r["values"] for r in fc.forecast_horizon(stored).collect()} == {
        "a": [None, 3.0, 1.5], "b": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]}
    got = {r.station_code: tuple(r)[2:] for r in fc.forecast_summary(stored).collect()}
    assert got == {"a": (None, 1.5, 3.0, 3), "b": (1.0, 1.0, 8.0, 8)}


def test_values_are_clamped_and_dated(spark):
    raw = [("g", h, v, NEW) for h, v in enumerate((-1.0, 4.99, 5.0, 6.0, 9.0, 50.0, None), 1)]
    got = fc.finalize_forecast(spark.createDataFrame(raw, "station_code string, hour_ahead int, raw double, latest_ts timestamp_ntz"))
    want = [(0.1, "normal"), (4.99, "normal"), (5.0, "watch"), (6.0, "warning"), (9.0, "critical"), (12.0, "critical"), (None, None)]
    assert [(r.forecast_value, r.alert_level, r.forecast_datetime) for r in got.orderBy("hour_ahead").collect()] == [
        (*w, NEW + dt.timedelta(hours=h)) for h, w in enumerate(want, 1)]


def test_written_forecast_replaces_the_previous_one_of_its_gauge(spark):
    path = new_work_dir(spark, "forecast-test")
    readings = lambda *rows: spark.createDataFrame(rows, "station_code string, ts timestamp_ntz, level double, rain double, seq long")
    for given in (readings(("a", OLD, 2.0, 0.0, 1), ("b", OLD, 4.0, 0.0, 2)), readings(("a", NEW, 5.5, 0.0, 3))):
        records = fc.forecast_records(fc.finalize_forecast(fc.stand_in_raw(given)), fc.latest_clean(given), NEW)
        table = write_forecasts(spark, records, path)
    got = {(r.station_code, r.hour_ahead): (r.forecast_value, r.based_on_latest, r.current_alert) for r in table.collect()}
    assert len(got) == table.count() == 12
    assert got["a", 3] == (5.5, NEW, "watch") and got["b", 1] == (0.1, OLD, "normal")


def test_dashboard_fills_missing_rain(spark, stored):
    fields = "station_code string, level double, level_time timestamp_ntz, rain double, rain_time timestamp_ntz"
    latest = spark.createDataFrame([("b", 3.0, NEW, None, None), ("c", 2.9, NEW, 7.0, OLD)], fields)
    got = {r.station_code: tuple(r)[1:7] for r in fc.river_snapshot(latest, fc.forecast_horizon(stored), "2024-05-02 00:00:00").collect()}
    assert got == {"b": (3.0, 0.0, NEW, NEW, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "watch"), "c": (2.9, 7.0, NEW, OLD, None, "normal")}


def test_runs_are_due_after_six_hours(spark):
    log = lambda *rows: spark.createDataFrame([(i, g, k, at, n, 72, 29, None) for i, g, k, at, n in rows], SCHEMAS["run_log"])
    almost = OLD + dt.timedelta(seconds=1)
    later = NEW + dt.timedelta(hours=1)
    made = log((1, "due", "training", OLD, 100), (1, "due", "training", OLD, 100), (2, "soon", "training", almost, 100), (3, "few", "training", OLD, 200),
               (4, "due", "forecast", OLD, None), (5, "soon", "forecast", almost, None), (6, "soon", "training", later, 1), (7, "due", "training", OLD, 150))
    state = {(r.station_code, r.kind): (r.run_id, r.data_count, r.runs) for r in runs.run_state(made).collect()}
    assert state["due", "training"] == (7, 150, 2) and state["soon", "training"] == (6, 1, 2)
    counts = spark.createDataFrame([("due", 500), ("soon", 500), ("few", 201), ("new", 500), ("short", 5)], "station_code string, level_count long")
    assert {r.station_code: r.reason for r in runs.retrain_due(counts, made, NEW).collect()} == {
        "due": "due", "soon": "too soon", "few": "not enough new data", "new": "due", "short": "not enough data"}
    assert {r.station_code: r.due for r in runs.forecast_due(counts, made, NEW).collect()} == {
        "due": True, "soon": False, "few": True, "new": True, "short": True}
    assert all(r.due for r in runs.forecast_due(counts, made, NEW, force=True).collect())
