"""Gauge queries against reference SQL, plus the worked examples of each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from riverline.operators import readings as rd
from riverline.plans import gauge, gauge_sql
from riverline.sources.gauge import MissingColumnError, select_gauge_lines
from tests.oracle import assert_matches, duck

ORACLE_CASES = [
    ("clean_readings", gauge_sql.CLEAN_READINGS_SQL),
    ("alert_levels", gauge_sql.ALERT_LEVELS_SQL),
    ("latest_readings", gauge_sql.LATEST_READINGS_SQL),
    ("dataset_summary", gauge_sql.DATASET_SUMMARY_SQL),
    ("series_profile", gauge_sql.SERIES_PROFILE_SQL),
    ("last_n_readings", gauge_sql.LAST_N_READINGS_SQL),
    ("history_sufficiency", gauge_sql.HISTORY_SUFFICIENCY_SQL),
    ("level_lags", gauge_sql.LEVEL_LAGS_SQL),
    ("level_changes", gauge_sql.LEVEL_CHANGES_SQL),
    ("level_means", gauge_sql.LEVEL_MEANS_SQL),
    ("rain_lags", gauge_sql.RAIN_LAGS_SQL),
    ("rain_sums", gauge_sql.RAIN_SUMS_SQL),
    ("calendar_features", gauge_sql.CALENDAR_FEATURES_SQL),
    ("rain_flags", gauge_sql.RAIN_FLAGS_SQL),
    ("interaction_features", gauge_sql.INTERACTION_FEATURES_SQL),
    ("level_flags", gauge_sql.LEVEL_FLAGS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_matches(getattr(gauge, name)(spark, sf_mid), duck(sf_mid), sql)


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "line_no bigint, station_code string, date_level string, level string, rain string, date_rain string"
    )


def test_cleaning_rules(spark):
    lines = _lines(spark, [
        (1, "g", "2024-01-01T00:00:00", "1.5", "2", None),
        (2, "g", " 2024-01-01 01:00:00.000+05:30 ", " 2.5 ", "NaN", None),
        (3, "g", "2024-02-30T00:00:00", "1", None, None),
        (4, "g", "01/01/2024 02:00", "1", None, None),
        (5, "g", "2024-01-01T03:00:00", "2,31", None, None),
        (6, "g", "2024-01-01T04:00:00", "-9999", "", None),
        (7, "g", "N/A", "0", None, None),
        (8, "g", "2024-01-01T05:00:00", "0", "3.5", None),
    ])
    got = {r.seq: (r.ts, r.level, r.rain) for r in rd.clean_readings(lines).collect()}
    assert set(got) == {1, 2, 6, 8}
    assert got[2] == (dt.datetime(2024, 1, 1, 1), 2.5, 0.0)
    assert got[6][1] == -9999.0 and got[8][1:] == (0.0, 3.5)


def test_missing_level_column_fails(spark):
    raw = spark.createDataFrame([(1, "g", "2024-01-01T00:00:00")], "line_no bigint, station_code string, date_level string")
    with pytest.raises(MissingColumnError, match="level"):
        select_gauge_lines(raw)
    ok = select_gauge_lines(
        spark.createDataFrame([(1, "g", "2024-01-01T00:00:00", "1")], "line_no bigint, station_code string, date_level string, level string")
    )
    assert ok.columns == ["line_no", "station_code", "date_level", "level", "rain", "date_rain"]
    assert ok.collect()[0].rain is None


def _readings(spark, levels, rains=None):
    rains = rains or [0.0] * len(levels)
    base = dt.datetime(2024, 1, 1)
    rows = [("g", base + dt.timedelta(hours=i), float(lv), float(rn), i) for i, (lv, rn) in enumerate(zip(levels, rains))]
    return spark.createDataFrame(rows, "station_code string, ts timestamp_ntz, level double, rain double, seq bigint")


def test_latest_is_kept_without_sorting_lines(spark, capsys):
    """Made-up lines: equal times go to the larger line number, whose text may hold 19 digits."""
    fields = "line_no long, station_code string, date_level string, level string, rain string, date_rain string"
    lines = spark.createDataFrame([
        (2**62, "g", "2024-03-31 02:30:00", "2.0", "3", None), (5, "g", "2024-03-31 02:30:00", "1.0", None, None),
        (2**62 + 1, "g", "2024-03-31 02:29:59", "4.0", "5", None), (-2, "old", "0001-01-01 00:00:00", "1", "", None),
        (3, "old", "0001-01-01 00:00:00", "4", "", None), (9, "old", "", "5", "1", None)], fields)
    latest = rd.latest_readings(lines)
    assert {r.station_code: (r.level, r.rain) for r in latest.collect()} == {"g": (2.0, 3.0), "old": (4.0, None)}
    latest.explain()
    assert "Sort" not in capsys.readouterr().out


def test_each_unusable_line_is_quarantined_once(spark, tmp_path):
    """Made-up lines, two of which share a line number."""
    lines = spark.createDataFrame(
        [(1, "a", "2024-05-01 00:00:00", "n/a", None, None), (1, "a", "never", "2.0", None, None),
         (2, "a", "2024-05-01 01:00:00", "2.0", None, None)],
        "line_no long, station_code string, date_level string, level string, rain string, date_rain string")
    loaded = gauge.run_gauge_load(spark, lines, str(tmp_path / "readings"), str(tmp_path / "quarantine"))
    assert [r.seq for r in loaded.collect()] == [2]
    bad = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r.date_level, r.reason) for r in bad) == [("2024-05-01 00:00:00", "bad level"), ("never", "bad time")]
