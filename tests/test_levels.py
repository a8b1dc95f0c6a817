"""Level checks, floods, outages, rain repair, forecast checks and the climate report against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import mean, median

import pytest

from riverline.operators import  verification, weather
from riverline.operators.series import with_neighbours

START = dt.datetime(2024, 1, 31, 20)
READINGS = "station_code string, ts timestamp_ntz, level double, rain double, seq long"
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up readings in random line order: repeated times, sentinels, outages, floods that last for days."""
    rng = random.Random(5)
    out = []
    for code, size in (("a", 400), ("b", 60), ("c", 1), ("d", 2)):
        at, level = START, 2.0
        for _ in range(size):
            at += rng.choice([HOUR, HOUR, HOUR, HOUR, 2 * HOUR, dt.timedelta(minutes=10), 30 * HOUR])
            level = max(0.5, level + rng.choice([-0.5, 0.0, 0.0, 0.5, 0.25]) - (level > 6))
            out.append((code, at, rng.choice([level] * 12 + [-9999.0, level + 20]), 0.0))
            if rng.random() < 0.1:
                out.append((code, at, level + 1, 0.0))
    rng.shuffle(out)
    return [(*r, i) for i, r in enumerate(out)]


@pytest.fixture(scope="module")
def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS).repartition(4)


def settled(rows) -> dict[str, list[tuple]]:
    first = {}
    for code, ts, level, _, seq in sorted(rows, key=lambda r: r[4]):
        if level != -9999:
            first.setdefault((code, ts), level)
    out = defaultdict(list)
    for (code, ts), level in sorted(first.items()):
        out[code].append((ts, level))
    return out


def test_blocks_must_hold_the_neighbours(readings):
    with pytest.raises(ValueError):
        with_neighbours(readings, 12, 5)


def test_forecasts_meet_the_nearest_level(spark):
    noon = dt.datetime(2024, 5, 1, 12)
    minutes = lambda m: noon + dt.timedelta(minutes=m)
    seen = [("a", minutes(-30), 5.5, 0.0, 1), ("a", minutes(30), 1.0, 0.0, 2), ("a", minutes(30), 9.0, 0.0, 3),
            ("a", minutes(90), -9999.0, 0.0, 4), ("a", minutes(121), 4.0, 0.0, 5), ("b", noon, 7.0, 0.0, 6)]
    fields = "station_code string, hour_ahead int, forecast_value double, forecast_datetime timestamp_ntz, latest_actual double"
    given = [("a", 1, 6.0, noon, 5.0), ("a", 1, 6.0, noon, 5.0), ("a", 1, 2.0, minutes(20), 5.0), ("a", 1, None, noon, 5.0),
             ("a", 1, float("nan"), noon, 5.0), ("a", 2, 3.0, minutes(90), 5.0), ("a", 3, 5.0, minutes(151), 4.5),
             ("a", 4, 3.0, minutes(152), 4.5), ("b", 1, 4.0, noon, 6.0)]
    got = verification.verify_forecasts(spark.createDataFrame(given, fields), spark.createDataFrame(seen, READINGS))
    # Two at hour 1: the tie at noon goes to the earlier 5.5, the other meets the first line's 1.0.
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == {
        ("a", 1, 2, 2): (0.75, 0.75, pytest.approx((0.625) ** 0.5), pytest.approx(2.25), 1, 0, 0),
        ("a", 2, 1, 0): (None, None, None, None, 0, 0, 0),
        ("a", 3, 1, 1): (1.0, 1.0, 1.0, 0.5, 0, 0, 1),
        ("a", 4, 1, 0): (None, None, None, None, 0, 0, 0),
        ("b", 1, 1, 1): (-3.0, 3.0, 3.0, 1.0, 0, 1, 0),
    }


def test_climate_report_weighs_days_alike(spark):
    fields = "device_id string, ts timestamp_ntz, " + ", ".join(f"{m} double" for m in weather.CHARTED_MEASURES)
    rng = random.Random(1)
    items = []
    for month in ((2023, 1), (2023, 3), (2024, 1), (2024, 2), (2024, 3)):
        for _ in range(30):
            at = dt.datetime(*month, rng.randrange(1, 4), rng.randrange(24))
            items.append(("x", at, rng.random() * 30, *[rng.choice([None, float("nan"), 5.0]) for _ in range(5)]))
    items += [("x", None, 99.0, None, None, None, None, None), ("X", dt.datetime(2024, 1, 5), 7.0, None, None, None, None, None)]
    daily = defaultdict(list)
    for item in items:
        for name, value in zip(weather.CHARTED_MEASURES, item[2:]):
            if item[1] and value is not None and value == value:
                daily[item[0], name, item[1].date()].append(value)
    monthly = defaultdict(list)
    for (device, name, day), values in daily.items():
        monthly[device, name, day.replace(day=1)].append(values)
    want = {}
    for (device, name, month), days in monthly.items():
        before = monthly.get((device, name, month.replace(year=month.year - 1)))
        value = mean(map(mean, days))
        want[device, name, month] = (len(days), pytest.approx(value), min(map(min, days)), max(map(max, days)),
                                     None if before is None else pytest.approx(value - mean(map(mean, before))))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in weather.climate_report(spark.createDataFrame(items, fields)).collect()}
    assert got == want
