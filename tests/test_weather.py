"""Weather telemetry views, with hand-worked values on made-up items with padded ids and unreadable dates."""

from __future__ import annotations

import datetime as dt

import pytest

from riverline.operators import weather as wx
from riverline.sources.tables import SCHEMAS
from riverline.sources.weather import read_weather

NOW = dt.datetime(2024, 5, 10, tzinfo=dt.timezone.utc)
LATER = NOW + dt.timedelta(hours=1)


def item(device, date, time="09:05:00", temperature=1.0, received=NOW, extra=None, rain=None, wind=None):
    return (device, received, ((date, time, temperature, None, None, rain, None, wind, None, None),), extra)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([
        item(" wx-1", "2024-05-10"), item(" wx-1", "2024-05-10"), item("\twx-1 ", "2024-05-09", "9:05:00", 2.0), item("wx-1", "2024-05-07"),
        item("wx-1", "2024-02-30"), item("wx-1", None), item("wx-1", "2024-05-10", None, 3.0), ("wx-1", LATER, (None,), None),
        item("WX-1", "2024-05-10", wind=11.25), item("wx-12", "2024-05-10", wind=-11.3, received=LATER, rain=4.0),
        item("wx-12", "2024-05-10", wind=360.0, extra='{"rssi": -7, "snr": "5", "uvIndex": 1.5, "solarCharging": true}'),
    ], SCHEMAS["weather_items"])


def test_items_are_flattened_once(items):
    rows = read_weather(items).collect()
    assert len(rows) == 10 and {r.device_id for r in rows} == {"wx-1", "WX-1", "wx-12"}
    assert {r.ts for r in rows if r.temperature == 2.0} == {dt.datetime(2024, 5, 9, 9, 5)}
    assert {r.ts for r in rows if r.date in (None, "2024-02-30")} == {None}


def test_date_ranges_are_inclusive(items):
    days = lambda df: sorted(str(r.date) for r in df.collect())
    assert days(wx.station_date_range(items, "wx-1", "2024-05-07", "2024-05-09")) == ["2024-05-07", "2024-05-09"]
    assert days(wx.trailing_days(items, "2024-05-10", 2)) == ["2024-05-09"] + ["2024-05-10"] * 5


def test_history_is_in_order_of_time(items):
    got = [(r.row_order, r.timestamp) for r in wx.weather_history(items, "wx-1", "2024-05-10", 4).orderBy("row_order").collect()]
    assert got == [(1, "2024-05-07T09:05:00"), (2, "2024-05-09T9:05:00"), (3, "2024-05-10T09:05:00")]


def test_long_forms_hold_only_numbers(items):
    assert {(r.device_id, r.measure, r.value) for r in wx.parameter_series(read_weather(items)).collect() if r.device_id == "wx-12"} == {
        ("wx-12", "temperature", 1.0), ("wx-12", "rainfall1h", 4.0)}
    assert {(r.key, r.value) for r in wx.numeric_payload(items).collect() if r.device_id == "wx-12"} == {
        ("temperature", 1.0), ("rainfall1h", 4.0), ("windDirection", -11.3), ("windDirection", 360.0), ("rssi", -7.0), ("uvIndex", 1.5)}


def test_current_conditions_and_counts(items):
    current = {r.device_id: (r.received_at.timestamp(), r.rainfall1h, r.windDirection) for r in wx.latest_weather(items).collect()}
    assert current["wx-12"] == (LATER.timestamp(), 4.0, -11.3) and current["WX-1"] == (NOW.timestamp(), 0.0, 11.25)
    counts = {(r.device_id, r.days): r.points for r in wx.history_counts(items, "2024-05-10").collect()}
    assert [counts["wx-1", d] for d in (1, 3, 7, 30)] == [1, 2, 3, 3] and counts["wx-12", 1] == 2


def test_compass_points(items):
    assert {r.direction: r.point for r in wx.wind_compass(items).collect()} == {11.25: "NNE", -11.3: "NNW", 360.0: "N"}


def test_catalogue_details(spark, items):
    made = [(i, "weather", "n", "l", c, s, None, dt.datetime(2024, 1, 1)) for i, c, s in (("wx-1", [1.0, 2.0], "active"), ("wx-12", None, "development"))]
    got = {r.device_id: tuple(r)[1:] for r in wx.station_lookup(items, spark.createDataFrame(made, SCHEMAS["stations"])).collect()}
    assert got == {"wx-1": (True, "n", "active", 1.0, 2.0, True, True), "wx-12": (True, "n", "development", None, None, False, False),
                   "WX-1": (False, None, None, None, None, True, False)}
