"""Stored forecasts against the levels observed later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.functions.bands import DASHBOARD_PROFILE
from riverline.operators.levels import settled_levels

# An observation belongs to a forecast if it lies at most this far from its time.
TOLERANCE_SECONDS = 30 * 60
ALERT_LEVEL = DASHBOARD_PROFILE[-1]


def _slot(time: str) -> Column:
    """Number of the half hour that a time lies in."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, F.col(time)) / TOLERANCE_SECONDS)


def verify_forecasts(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Errors and missed alerts of the stored forecasts per gauge and hour ahead.

    Each distinct forecast with a value meets the observation nearest to its time, the
    earlier one on a tie. It looks for it in its own half hour and the two beside it.
    """
    given = forecasts.filter(F.col("forecast_value").isNotNull() & ~F.isnan("forecast_value")).distinct()
    asked = given.select("station_code", F.struct(*given.columns).alias("_f"),
                         F.explode(F.array(*[_slot("forecast_datetime") + k for k in (-1, 0, 1)])).alias("_slot"))
    seen = settled_levels(readings).select("station_code", _slot("ts").alias("_slot"), "ts", "level")
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("_f.forecast_datetime"), F.col("ts")))
    near = F.when(apart <= TOLERANCE_SECONDS * 1_000_000, F.struct(apart, "ts"))
    met = asked.join(seen, ["station_code", "_slot"], "left").groupBy("_f").agg(F.min_by("level", near).alias("_level"))
    value, level = F.col("_f.forecast_value"), F.col("_level")
    error = value - level
    said, was = value >= ALERT_LEVEL, level >= ALERT_LEVEL
    return met.groupBy("_f.station_code", "_f.hour_ahead").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count(level).alias("matched"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("_f.latest_actual") - level)).alias("persistence_mae"),
        F.count(F.when(said & was, 1)).alias("hits"),
        F.count(F.when(~said & was, 1)).alias("misses"),
        F.count(F.when(said & ~was, 1)).alias("false_alarms"),
    )
