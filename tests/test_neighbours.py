"""Stations compared with their nearest neighbours, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import mean, median

import pytest

from riverline.operators import neighbours

HOUR = dt.timedelta(hours=1)
STATIONS = "station_id string, coordinates array<double>"


def angle(a: list[float], b: list[float]) -> float:
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return round(2 * math.asin(math.sqrt(min(1.0, h))), 12)


def five_nearest(places: dict[str, list[float]]) -> dict[str, list[str]]:
    return {s: sorted((o for o in places if o != s), key=lambda o: (angle(places[s], places[o]), o))[:5] for s in places}


@pytest.fixture(scope="module")
def places() -> dict[str, list[float]]:
    """Made-up stations: a dense group, two in one place, and some far away that must search further."""
    rng = random.Random(4)
    dense = {f"s{i}": [10 + rng.randrange(9) / 20, 76 + rng.randrange(9) / 20] for i in range(9)}
    return dense | {"t1": [10.0, 76.0], "t2": [10.0, 76.0], "far": [-40.0, -100.0], "mid": [14.0, 80.0]}


@pytest.fixture(scope="module")
def stations(spark, places):
    return spark.createDataFrame([*places.items(), ("half", [1.0, None]), ("none", None)], STATIONS)


def test_floods_that_follow_each_other(spark, stations, places):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    peaks, rows = defaultdict(list), []
    for code in [*places, "half", "stray"]:
        if code == "s0":
            rows.append((code, start, 4.5))
            continue
        at = start
        for _ in range(12):
            at += rng.choice([10, 24, 48, 96, 400]) * HOUR
            peaks[code].append(at)
            rows += [(code, at - HOUR, 1.0), (code, at, 6.0), (code, at + HOUR, 1.0)]
    table = spark.createDataFrame([(*r, 0.0, i) for i, r in enumerate(rows)],
                                  "station_code string, ts timestamp_ntz, level double, rain double, seq long")
    want = {}
    for code, near in five_nearest({p: c for p, c in places.items() if p in peaks}).items():
        for other in near:
            delays = [min((q - p for q in peaks[other] if dt.timedelta(0) < q - p <= 48 * HOUR), default=None) for p in peaks[code]]
            followed = [d / HOUR for d in delays if d is not None]
            want[code, other] = (pytest.approx(6371 * angle(places[code], places[other])), 12, len(followed),
                                 pytest.approx(median(followed)) if followed else None)
    got = neighbours.flood_warning_times(table, stations).collect()
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def test_monthly_offset_from_the_neighbours(spark, stations, places):
    rng = random.Random(7)
    items = []
    for device in [*places, "half", "stray"]:
        if device != "s1":
            items += [(device, dt.datetime(2024, rng.choice([1, 2]), rng.randrange(1, 9), rng.randrange(24)),
                       rng.choice([None, float("nan"), rng.random() * 30, 20.0]), 50.0 if device == "t1" else None, None) for _ in range(40)]
    items += [("s1", None, 1.0, 1.0, 1.0), ("s2", dt.datetime(2024, 3, 1), 9.0, None, None)]
    daily = defaultdict(list)
    for device, ts, *values in items:
        for name, value in zip(neighbours.COMPARED_MEASURES, values):
            if ts and value is not None and value == value:
                daily[device, name, ts.date()].append(value)
    near = five_nearest({p: c for p, c in places.items() if p != "s1"})
    offsets = defaultdict(list)
    for (device, name, day), values in daily.items():
        theirs = [mean(daily[o, name, day]) for o in near.get(device, []) if (o, name, day) in daily]
        if theirs:
            offsets[device, name, day.replace(day=1)].append(mean(values) - median(theirs))
    want = {k: (len(v), pytest.approx(median(v))) for k, v in offsets.items()}
    table = spark.createDataFrame(items, "device_id string, ts timestamp_ntz, temperature double, humidity double, airPressure double")
    got = neighbours.sensor_drift(table, stations).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
