"""Studies that compare each station with its nearest neighbours: flood warning times and sensor drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverline.operators.levels import flood_episodes
from riverline.operators.places import EARTH_RADIUS_KM, nearest, station_points
from riverline.operators.series import join_by_gauge

NEIGHBOURS = 5
# A flood counts as followed by one that peaks at most this much later.
LONGEST_DELAY = 48 * 3600
COMPARED_MEASURES = ("temperature", "humidity", "airPressure")


def flood_warning_times(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """How often, and how soon, a critical flood at a gauge is followed by one at each of its nearest gauges.

    Peaks meet by windows of 48 hours: a flood looks into its own and the next one.
    """
    since = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("peak_time"))
    critical = flood_episodes(readings).filter(F.col("worst_alert") == "critical").select("station_code", since.alias("seq"))
    flooded = critical.select(F.col("station_code").alias("station_id")).distinct()
    gauges = station_points(stations).join(flooded, "station_id", "left_semi")
    pairs = nearest(gauges, gauges, NEIGHBOURS)
    lists = pairs.groupBy(F.col("station_id").alias("station_code")).agg(F.collect_list(F.struct("neighbour", "angle")).alias("_near"))
    window = F.floor(F.col("seq") / LONGEST_DELAY)
    asked = join_by_gauge(critical, lists).select("station_code", "seq", F.inline("_near")).withColumn(
        "_window", F.explode(F.array(window, window + 1)))
    later = critical.select(F.col("station_code").alias("neighbour"), F.col("seq").alias("_peak"), window.alias("_window"))
    delay = F.col("_peak") - F.col("seq")
    first = asked.join(later, ["neighbour", "_window"], "left").groupBy("station_code", "neighbour", "angle", "seq").agg(
        F.min(F.when((delay > 0) & (delay <= LONGEST_DELAY), delay)).alias("_delay"))
    return first.groupBy("station_code", "neighbour", "angle").agg(
        F.count(F.lit(1)).alias("floods"), F.count("_delay").alias("followed"),
        (F.median("_delay") / 3600).alias("median_delay_hours"),
    ).select("station_code", "neighbour", (F.col("angle") * EARTH_RADIUS_KM).alias("distance_km"),
             "floods", "followed", "median_delay_hours")


def sensor_drift(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Median monthly offset of each weather station's daily means from the median of its nearest neighbours'.

    Readings are reduced to daily means first. Each mean then goes to the
    stations that it is a neighbour of, and meets their own in one aggregate per day.
    """
    timed = weather.filter(F.col("ts").isNotNull())
    present = timed.select(F.col("device_id").alias("station_id")).distinct()
    places = station_points(stations).join(present, "station_id", "left_semi")
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in COMPARED_MEASURES]))
    known = timed.select("device_id", F.to_date("ts").alias("date"), values).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    daily = known.groupBy("device_id", "measure", "date").agg(F.avg("value").alias("value"))
    served = nearest(places, places, NEIGHBOURS).select(F.col("neighbour").alias("device_id"), F.col("station_id").alias("_for"))
    theirs = daily.join(served, "device_id").select(F.col("_for").alias("device_id"), "measure", "date", F.col("value").alias("_theirs"))
    days = daily.withColumnRenamed("value", "_own").unionByName(theirs, allowMissingColumns=True).groupBy(
        "device_id", "measure", "date").agg((F.max("_own") - F.median("_theirs")).alias("_offset"))
    return days.filter(F.col("_offset").isNotNull()).groupBy(
        "device_id", "measure", F.trunc("date", "month").alias("month"),
    ).agg(F.count("_offset").alias("days"), F.median("_offset").alias("median_offset"))
