"""Gauge feed queries and the ingest job that appends new readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.operators import ingest
from riverline.operators.readings import clean_readings as _clean
from riverline.plans.gauge import gauge_lines
from riverline.session import new_work_dir
from riverline.sources import feed as feed_src
from riverline.sources import store
from riverline.sources.tables import read_table


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_src.parse_gauge_feed(read_table(spark, folder, "feed_responses"))


def parse_gauge_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One typed record per element of each parsable poll body."""
    return parsed_feed(spark, folder)


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw feed time text and its local wall-clock time."""
    return feed_src.normalize_timestamps(read_table(spark, folder, "feed_responses"))


def filter_gauge_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Level records of the polled gauge that carry a value."""
    return ingest.filter_gauge_feed(parsed_feed(spark, folder))


def new_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate feed reading, whether it is new to the history, and why."""
    return ingest.new_readings(parsed_feed(spark, folder), gauge_lines(spark, folder))


def merge_readings(spark: SparkSession, folder: str) -> DataFrame:
    """History and feed readings with the last value per (gauge, time) winning."""
    return ingest.merge_readings(
        _clean(gauge_lines(spark, folder)), ingest.filter_gauge_feed(parsed_feed(spark, folder))
    )


def history_rows(lines: DataFrame) -> DataFrame:
    """Clean history lines in the reading store's layout."""
    return _clean(lines).select(
        "station_code", "ts", "level", "rain", F.lit("history").alias("source"),
        F.to_date("ts").alias("date"),
    )


def feed_rows(readings: DataFrame) -> DataFrame:
    """Accepted feed readings in the reading store's layout (the feed has no rain)."""
    return readings.select(
        "station_code", "ts", "level", F.lit(None).cast("double").alias("rain"),
        F.lit("feed").alias("source"), F.to_date("ts").alias("date"),
    )


def append_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The reading table after loading the history and appending the accepted feed rows."""
    lines = gauge_lines(spark, folder)
    path = store.child(new_work_dir(spark, "readings"), "table")
    store.append_new(spark, path, history_rows(lines))
    accepted = ingest.new_readings(parsed_feed(spark, folder), lines).filter("accepted")
    store.append_new(spark, path, feed_rows(accepted))
    return store.read_store(spark, path)


def write_known_times(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """The valid times of all history lines per gauge, as a table sorted by date.

    Runs that follow one another look new readings up here and skip the parts of
    other dates, instead of reading the whole history again.
    """
    times = ingest.known_times(lines)
    times.sort("date").write.mode("overwrite").parquet(path)
    return spark.read.schema(times.schema).parquet(path)


def run_feed_ingest(
    spark: SparkSession, responses: DataFrame, known: DataFrame, store_path: str, work_dir: str
) -> DataFrame:
    """One ingest run: parse polls, keep level readings of new times, append them, return them.

    Failed polls and malformed bodies give no records. A time is new when
    neither ``known`` (the times of the history with their ``date``) nor the reading store holds
    it; of both only the dates of the polled readings are looked at. The new
    rows are staged once (so the result does not change after the append)
    and appended to the store, which is created when absent. A repeated run
    appends nothing.
    """
    polled = store.stage(spark, ingest.feed_candidates(feed_src.parse_gauge_feed(responses)), store.child(work_dir, "polled"))
    stored = [store.read_store(spark, store_path)] if store._exists(spark, store_path) else []
    staged = store.stage(spark, ingest.unseen_readings(polled, known, *stored), store.child(work_dir, "staged"))
    store.append_new(spark, store_path, feed_rows(staged))
    return staged.select("station_code", "ts", "level", "response_id")


def ingest_gauge_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job over all landed polls, appending to a new reading store."""
    work = new_work_dir(spark, "ingest")
    known = ingest.known_times(gauge_lines(spark, folder))
    return run_feed_ingest(
        spark, read_table(spark, folder, "feed_responses"), known, store.child(work, "readings"), store.child(work, "run"))
