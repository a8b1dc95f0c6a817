"""Small made-up inputs for repeated writes, constant series and odd feed bodies."""

from __future__ import annotations

from datetime import datetime, timedelta
from riverline.sources.feed import parse_gauge_feed


def test_small_numbers_and_leading_line_feeds(spark):
    record = '{"id":{"stationCode":"g","datatypeCode":"HHS","dataTime":"2024-01-01T00:00:00"},"dataValue":0.0005}'
    polls = spark.createDataFrame([(1, "g", datetime(2024, 1, 1), 200, f"\n[{record}]")], "response_id long, station_code string, fetched_at timestamp_ntz, http_status int, body string")
    assert [r["value"] for r in parse_gauge_feed(polls).collect()] == [0.0005]
