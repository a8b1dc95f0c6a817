"""Scaled features, sequences, splits and hold-out metrics of made-up gauges against NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from riverline.operators.readings import clean_readings
from riverline.sources.tables import SCHEMAS

FIELDS = "station_code string, ts timestamp_ntz, level double, rain double, seq long"


@pytest.fixture(scope="module")
def readings(spark):
    rng = np.random.default_rng(7)
    rows = [(g, dt.datetime(2024, 5, 20) + dt.timedelta(hours=5 * i), float(rng.uniform(1, 9)), float(rng.choice([0, 12, 30])), 1000 * k + i)
            for k, (g, n) in enumerate((("a", 172), ("b", 74), ("short", 72))) for i in range(n)]
    return spark.createDataFrame(rows, FIELDS)


def test_texts_are_parsed_once(spark, capsys):
    """Dropping unusable lines must not parse every text a second time."""
    lines = spark.createDataFrame([(1, "g", "2024-01-01T00:00:00", "1.5", None, None)], SCHEMAS["gauge_history"])
    clean_readings(lines).explain()
    assert capsys.readouterr().out.count("[T ]") == 1
