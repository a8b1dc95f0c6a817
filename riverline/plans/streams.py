"""Streaming queries run to completion over the landed tables (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverline.plans.feed import write_known_times
from riverline.plans.gauge import gauge_lines
from riverline.session import new_work_dir
from riverline.sources import store
from riverline.sources.tables import table_path
from riverline.streaming import jobs


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Readings appended by the streaming ingest after consuming all landed polls."""
    work = new_work_dir(spark, "stream-ingest")
    target = store.child(work, "appended")
    known = write_known_times(spark, gauge_lines(spark, folder), store.child(work, "known"))
    jobs.start_feed_ingest(spark, table_path(folder, "feed_responses"), known, target, store.child(work, "checkpoint"))
    return jobs.appended_readings(spark, target)


def stream_latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Current conditions per station kept by the streaming aggregate."""
    work = new_work_dir(spark, "stream-weather")
    target = store.child(work, "current")
    jobs.start_latest_weather(spark, table_path(folder, "weather_items"), target, store.child(work, "checkpoint"))
    return spark.read.parquet(target)


def stream_river_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Gauges whose current level is outside the normal dashboard band."""
    work = new_work_dir(spark, "stream-alerts")
    target = store.child(work, "alerts")
    jobs.start_river_alerts(spark, table_path(folder, "gauge_history"), target, store.child(work, "checkpoint"))
    return spark.read.parquet(target)
