"""The hourly grid, fitted alert thresholds and flood prediction against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from riverline.operators import grid, thresholds
from riverline.plans import gauge

READINGS = "station_code string, ts timestamp_ntz, level double, rain double, seq long"
HOUR = dt.timedelta(hours=1)
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up readings: repeated times, sentinels, gaps of exactly a day and more, rivers that rise over hours."""
    rng = random.Random(11)
    out = []
    for code, size in (("a", 700), ("b", 150), ("c", 1), ("d", 3)):
        at, level, drift = dt.datetime(2024, 2, 28, 22), 3.0, 0.1
        for _ in range(size):
            at += rng.choice([15 * MINUTE, HOUR, HOUR, 3 * HOUR, 6 * HOUR, 24 * HOUR, 24 * HOUR + MINUTE, 50 * HOUR])
            drift = rng.choice([drift] * 6 + [-0.25, 0.25])
            level = round(min(7.0, max(0.5, level + drift)), 3)
            rain = float(rng.randrange(4))
            out.append((code, at, rng.choice([level] * 12 + [-9999.0]), rain))
            if rng.random() < 0.1:
                out.append((code, at, level + 1, rain + 1))
    rng.shuffle(out)
    return [(*r, i) for i, r in enumerate(out)]


@pytest.fixture(scope="module")
def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS).repartition(4)


@pytest.fixture(scope="module")
def settled(rows) -> dict[str, list[tuple]]:
    first = {}
    for code, ts, level, rain, seq in sorted(rows, key=lambda r: r[4]):
        if level != -9999:
            first.setdefault((code, ts), (ts, level, rain, seq))
    out = defaultdict(list)
    for (code, _), reading in sorted(first.items()):
        out[code].append(reading)
    return out


def test_every_hour_between_readings_has_a_level(readings, settled):
    want = {}
    for code, series in settled.items():
        hour = series[0][0].replace(minute=0)
        while hour <= series[-1][0]:
            before = [r for r in series if r[0] <= hour][-1:]
            after = [r for r in series if r[0] >= hour][:1]
            if before and after and after[0][0] - before[0][0] <= 24 * HOUR:
                (t0, a, *_), (t1, b, *_) = before[0], after[0]
                level = a if t0 == t1 else a + (b - a) * ((hour - t0) / (t1 - t0))
                rain = sum(r[2] for r in series if hour - HOUR < r[0] <= hour)
                want[code, hour] = (pytest.approx(level), rain, (t1 - t0).total_seconds())
            hour += HOUR
    got = grid.resample_gauges(readings).collect()
    assert len(got) == len(want)
    assert {(r.station_code, r.ts): (r.level, r.rain, r.gap_seconds) for r in got} == want


def test_level_between_two_readings(spark):
    day = dt.datetime(2024, 5, 1)
    pair = [("a", day + 9.75 * HOUR, 2.0, 1.0, 1), ("a", day + 10.75 * HOUR, 3.0, 5.0, 2)]
    got = grid.resample_gauges(spark.createDataFrame(pair, READINGS)).collect()
    assert [tuple(r) for r in got] == [("a", day + 10 * HOUR, 2.25, 1.0, 3600)]


@pytest.mark.parametrize("model", ["a", "b", "d", "absent"])
def test_thresholds_are_passed_as_often_as_at_the_model_gauge(readings, settled, model):
    levels = {code: sorted(r[1] for r in series) for code, series in settled.items()}
    base = levels.get(model, [])
    want = {}
    for code, own in levels.items():
        below = [sum(x < t for x in base) for t in (3.0, 4.0, 5.0)]
        want[code] = (len(own), *[None if b == len(base) else own[b * len(own) // len(base)] for b in below])
    got = thresholds.calibrate_alert_thresholds(thresholds.level_counts(readings), model).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_no_model_without_both_outcomes(spark, tmp_path):
    day = dt.datetime(2024, 5, 1)
    calm = spark.createDataFrame([("a", day + i * HOUR, 1.0, 0.0, i) for i in range(9)], READINGS)
    got = gauge.run_flood_prediction(spark, calm, str(tmp_path), "2024-05-01 05:00:00", "2024-05-01 06:00:00").collect()
    assert [(r.seq, r.flooded, r.probability) for r in sorted(got)] == [(6, False, None), (7, False, None)]


def test_flood_chances_beat_a_constant(spark, sf_mid):
    got = gauge.predict_flood_alerts(spark, sf_mid).toPandas()
    seen = got.flooded.astype(float)
    assert got.seq.is_unique and got.probability.between(0, 1).all() and (got.level < 5).all()
    assert ((got.probability - seen) ** 2).mean() < 0.9 * ((seen.mean() - seen) ** 2).mean()
