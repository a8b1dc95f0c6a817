"""Gauge readings on an even hourly grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.operators.levels import settled_levels, with_last_before

HOUR = 3_600_000_000
# Two readings further apart than this leave the hours between them without a level.
WIDEST_GAP = 24 * HOUR


def _micros(time: str) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(time))


def resample_gauges(readings: DataFrame) -> DataFrame:
    """A level for every full hour between two readings at most 24 hours apart, and the rain of the hour before it.

    The level lies on the straight line between the readings around the hour; ``gap_seconds``
    is the time between them, 0 where a reading falls on the hour itself.

    Each reading yields the hours since the reading before it and the hour that its rain
    belongs to, so levels and rain meet in one aggregate per gauge and hour.
    """
    rows = with_last_before(settled_levels(readings, "rain"), F.struct("ts", "level"))
    rows = rows.withColumn("_at", _micros("ts")).withColumn("_from", _micros("_before.ts"))
    gap = F.col("_at") - F.col("_from")
    rain_hour = F.ceil(F.col("_at") / HOUR)
    first = F.when(gap <= WIDEST_GAP, F.floor(F.col("_from") / HOUR) + 1).otherwise(rain_hour)
    last = F.floor(F.col("_at") / HOUR)
    hours = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    def on_line(hour: Column) -> Column:
        exact = hour * HOUR == F.col("_at")
        share = (hour * HOUR - F.col("_from")) / gap
        between = F.col("_before.level") + (F.col("level") - F.col("_before.level")) * share
        return F.struct(
            hour.alias("hour"), F.when(exact, F.col("level")).otherwise(between).alias("level"),
            F.when(exact, 0).otherwise(F.floor(gap / 1_000_000)).cast("long").alias("gap_seconds"), F.lit(0.0).alias("rain"))

    rain = F.struct(rain_hour.alias("hour"), F.lit(None).cast("double").alias("level"),
                    F.lit(None).cast("long").alias("gap_seconds"), "rain")
    points = rows.select("station_code", F.inline(F.concat(F.transform(hours, on_line), F.array(rain))))
    grid = points.groupBy("station_code", "hour").agg(
        F.max("level").alias("level"), F.sum("rain").alias("rain"), F.max("gap_seconds").alias("gap_seconds"))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return grid.filter(F.col("gap_seconds").isNotNull()).select(
        "station_code", F.timestamp_add("HOUR", F.col("hour"), start).alias("ts"), "level", "rain", "gap_seconds")
