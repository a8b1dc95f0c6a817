"""Feed parsing, ingest decisions and the reading store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverline.functions.parsing import parse_feed_time
from riverline.operators import ingest
from riverline.plans import feed, feed_sql
from riverline.session import new_work_dir
from riverline.sources import store
from riverline.sources.feed import parse_gauge_feed
from riverline.sources.tables import SCHEMAS, read_table
from riverline.plans.gauge import gauge_lines
from tests.oracle import assert_matches, duck

ORACLE_CASES = [
    ("parse_gauge_feed", feed_sql.PARSE_GAUGE_FEED_SQL),
    ("normalize_timestamps", feed_sql.NORMALIZE_TIMESTAMPS_SQL),
    ("filter_gauge_feed", feed_sql.FILTER_GAUGE_FEED_SQL),
    ("new_readings", feed_sql.NEW_READINGS_SQL),
    ("ingest_gauge_feed", feed_sql.INGEST_GAUGE_FEED_SQL),
    ("merge_readings", feed_sql.MERGE_READINGS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_matches(getattr(feed, name)(spark, sf_mid), duck(sf_mid), sql)


def test_feed_time_branches(spark):
    rows = [
        ("2025-10-16T16:00:00.000+05:30", dt.datetime(2025, 10, 16, 16)),
        ("1700000000000", dt.datetime(2023, 11, 15, 3, 43, 20)),
        ("1700000000", None),
        ("2025-10-16 16:00:00", None),
        ("", None),
        ("2024-02-30T00:00:00", None),
    ]
    df = spark.createDataFrame([(r,) for r, _ in rows], "raw string")
    got = dict((r.raw, r.ts) for r in df.select("raw", parse_feed_time("raw").alias("ts")).collect())
    assert got == dict(rows)


def test_ingest_is_repeat_safe(spark, sf_small):
    work = new_work_dir(spark, "ingest-test")
    path = store.child(work, "readings")
    responses = read_table(spark, sf_small, "feed_responses")
    lines = feed.write_known_times(spark, gauge_lines(spark, sf_small), store.child(work, "known"))
    first = feed.run_feed_ingest(spark, responses, lines, path, store.child(work, "a")).count()
    assert first > 0
    again = feed.run_feed_ingest(spark, responses, lines, path, store.child(work, "b")).count()
    assert again == 0
    assert store.read_store(spark, path).count() == first


def test_store_rejects_wrong_schema(spark):
    work = new_work_dir(spark, "schema-test")
    path = store.child(work, "t")
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(path)
    rows = spark.createDataFrame(
        [("g", dt.datetime(2024, 1, 1), 1.0, None, "feed", dt.date(2024, 1, 1))],
        store.READING_STORE_SCHEMA,
    )
    with pytest.raises(store.SchemaMismatchError):
        store.append_new(spark, path, rows)


def test_append_keeps_first_write(spark, sf_small):
    out = feed.append_readings(spark, sf_small)
    hist = out.filter(F.col("source") == "history").count()
    fed = out.filter(F.col("source") == "feed")
    assert hist > 0 and fed.count() > 0
    assert fed.filter(F.col("rain").isNotNull()).count() == 0


def test_repeated_append_reads_only_the_dates_concerned(spark):
    """A second append adds only new keys, and the lookup names the dates of its rows."""
    path = store.child(new_work_dir(spark, "dates-test"), "t")
    row = lambda day, level: ("g", dt.datetime(2024, 1, day), level, None, "feed", dt.date(2024, 1, day))
    rows = lambda *given: spark.createDataFrame([row(*g) for g in given], store.READING_STORE_SCHEMA)
    store.append_new(spark, path, rows((1, 1.0), (2, 2.0), (3, 3.0)))
    for _ in range(2):
        store.append_new(spark, path, rows((2, 9.0), (4, 4.0)))
    assert sorted((r.date.day, r.level) for r in store.read_store(spark, path).collect()) == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)]
    part = store.on_dates_of(store.read_store(spark, path), rows((2, 9.0), (4, 4.0)))
    assert sorted(name.rsplit("date=")[1][:10] for name in {r[0] for r in part.select(F.input_file_name()).distinct().collect()}) == [
        "2024-01-02", "2024-01-04"]


def test_feed_elements_are_read_one_by_one(spark):
    """Bodies made up for the test: an odd element beside a good record, and text that is no array."""
    good = '{"id":{"stationCode":"g","datatypeCode":"HHS","dataTime":"2024-05-01T10:00:00"},"dataValue":%s}'
    quoted_zero = '"0"'
    bodies = {
        1: f"[{good % 1.5}, 7, null, {good % quoted_zero}]", 2: f" [{good % 2}] junk", 3: f"[{good % 2}], [{good % 2}]",
        4: good % 2, 5: "[]", 6: f"[{good % 2}", 7: None, 8: f"\n[{good % 'null'}]\n", 9: '[{"id": 5, "dataValue": {"a": 1}}]',
    }
    rows = [(i, "g", dt.datetime(2024, 5, 1), 200, body) for i, body in bodies.items()]
    polls = spark.createDataFrame(rows, SCHEMAS["feed_responses"])
    got = {(r.response_id, r.position): (r.station_code, r.value) for r in parse_gauge_feed(polls).collect()}
    assert got == {(1, 1): ("g", 1.5), (1, 2): (None, None), (1, 3): (None, None), (1, 4): ("g", 0.0),
                   (8, 1): ("g", None), (9, 1): (None, None)}


def test_an_append_leaves_one_file_for_each_date(spark, tmp_path):
    path = str(tmp_path / "table")
    hour = F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit("2024-05-01").cast("timestamp_ntz"))
    rows = spark.range(0, 240, 1, 6).repartition(6).select(
        F.lit("a").alias("station_code"), hour.alias("ts"), F.lit(1.0).alias("level"), F.lit(0.0).alias("rain"),
        F.lit("feed").alias("source"), F.to_date(hour).alias("date"))
    store.append_new(spark, path, rows)
    assert len(list((tmp_path / "table").glob("date=*/*.parquet"))) == 10
    assert store.read_store(spark, path).count() == 240


def test_merging_combines_readings_only_after_the_shuffle(spark):
    readings = spark.createDataFrame([], "station_code string, ts timestamp_ntz, level double, rain double, seq long")
    polled = spark.createDataFrame(
        [], "response_id long, position int, fetched_at timestamp_ntz, station_code string, ts timestamp_ntz, value double")
    plan = ingest.merge_readings(readings, polled)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Aggregate") and plan.rindex("Aggregate") < plan.index("Exchange")
