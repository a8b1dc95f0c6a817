"""Streams reach the batch result, and a restart over the same checkpoint changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverline.plans import feed, streams, weather
from riverline.plans.gauge import gauge_lines
from riverline.session import new_work_dir
from riverline.sources import store
from riverline.sources.tables import read_table
from riverline.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_equals_batch_and_survives_restart(spark, sf_small):
    """Polls land newest first, one file a batch, and the stream stops halfway."""
    work = new_work_dir(spark, "stream-test")
    target, landed = store.child(work, "t"), store.child(work, "landed")
    known = feed.write_known_times(spark, gauge_lines(spark, sf_small), store.child(work, "known"))
    polls = read_table(spark, sf_small, "feed_responses")
    bounds = [None, *polls.approxQuantile("response_id", [0.3, 0.6], 0.0), None]
    for low, high in reversed(list(zip(bounds[:-1], bounds[1:]))):
        part = polls.filter(F.lit(low is None) | (F.col("response_id") > F.lit(low))).filter(
            F.lit(high is None) | (F.col("response_id") <= F.lit(high)))
        part.coalesce(1).write.mode("append").parquet(landed)
        jobs.start_feed_ingest(spark, landed, known, target, store.child(work, "c"))
    jobs.start_feed_ingest(spark, landed, known, target, store.child(work, "another checkpoint"))
    assert _same(jobs.appended_readings(spark, target), feed.ingest_gauge_feed(spark, sf_small))


def test_stream_latest_weather_equals_batch(spark, sf_small):
    assert _same(streams.stream_latest_weather(spark, sf_small), weather.latest_weather(spark, sf_small))


def test_a_backlog_of_small_files_shares_one_batch(spark, sf_small):
    work = new_work_dir(spark, "backlog-test")
    landed, target = store.child(work, "landed"), store.child(work, "alerts")
    gauge_lines(spark, sf_small).repartition(12).write.parquet(landed)
    query = jobs.start_river_alerts(spark, landed, target, store.child(work, "checkpoint"))
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    assert _same(spark.read.parquet(target), streams.stream_river_alerts(spark, sf_small))
