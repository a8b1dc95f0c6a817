"""Feed readings against the gauge history: filter, decide, append, merge.

The feed is small next to the history, so each step joins the feed's keys
to the history's times (semi and anti joins) rather than shuffling the
history against itself; adaptive execution broadcasts the feed side when
its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.functions.parsing import strip_ws
from riverline.operators.readings import typed_lines
from riverline.sources.feed import LEVEL_DATATYPE
from riverline.sources.store import on_dates_of

ARRIVAL = ("fetched_at", "response_id", "position")


def _polled_level_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(
        (F.col("datatype") == LEVEL_DATATYPE)
        & (strip_ws("station_code") == strip_ws("requested_code"))
    )


def filter_gauge_feed(parsed: DataFrame) -> DataFrame:
    """Level records (datatype HHS) of the polled gauge with a value; 0.0 is a value."""
    return _polled_level_records(parsed).filter(F.col("value").isNotNull()).select(
        "response_id", "position", "fetched_at", "station_code", "ts", "value"
    )


def known_times(lines: DataFrame) -> DataFrame:
    """Distinct valid (gauge, time) keys of the history lines, whatever their level, with their date."""
    times = typed_lines(lines).filter(F.col("ts").isNotNull()).select("station_code", "ts").distinct()
    return times.withColumn("date", F.to_date("ts"))


def _earliest() -> Column:
    return F.min_by(F.struct("value", "response_id"), F.when(F.col("value").isNotNull(), F.struct(*ARRIVAL)))


def new_readings(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Each candidate (gauge, time) of the feed with the reason it is or is not new.

    Reasons: 'no valid data' (no record carries a value), 'duplicate
    timestamp' (the history knows the time), 'new dataset' (the gauge has no
    valid history time) or 'new timestamp'. Only the two 'new' are accepted.
    """
    cand = _polled_level_records(parsed).filter(F.col("ts").isNotNull())
    keyed = cand.groupBy("station_code", "ts").agg(_earliest().alias("_first"))
    keys = keyed.select("station_code", "ts")
    known = (
        known_times(lines).join(keys, ["station_code", "ts"], "left_semi")
        .withColumn("_known", F.lit(True))
    )
    has_history = (
        typed_lines(lines).filter(F.col("ts").isNotNull())
        .join(keys.select("station_code").distinct(), "station_code", "left_semi")
        .groupBy("station_code").agg(F.lit(True).alias("_has_history"))
    )
    out = keyed.join(known, ["station_code", "ts"], "left").join(has_history, "station_code", "left")
    level = F.col("_first.value")
    reason = (
        F.when(level.isNull(), "no valid data")
        .when(F.col("_known").isNotNull(), "duplicate timestamp")
        .when(F.col("_has_history").isNull(), "new dataset")
        .otherwise("new timestamp")
    )
    return out.select(
        "station_code", "ts", level.alias("level"), reason.alias("reason"),
        reason.isin("new dataset", "new timestamp").alias("accepted"),
    )


def feed_candidates(parsed: DataFrame) -> DataFrame:
    """Per (gauge, time), the earliest level record by fetch time, response and position, with its date."""
    cand = filter_gauge_feed(parsed).filter(F.col("ts").isNotNull())
    return earliest_records(cand.select(
        "station_code", "ts", F.col("value").alias("level"), *ARRIVAL, F.to_date("ts").alias("date")))


def earliest_records(records: DataFrame) -> DataFrame:
    """Per (gauge, time), the record that arrived first, whatever the order of the rows."""
    first = records.groupBy("station_code", "ts", "date").agg(F.min_by(F.struct("level", *ARRIVAL), F.struct(*ARRIVAL)).alias("_f"))
    return first.select("station_code", "ts", "_f.*", "date")


def unseen_readings(candidates: DataFrame, *known: DataFrame) -> DataFrame:
    """Candidates whose (gauge, time) none of the ``known`` tables holds.

    Of tables laid out by ``date`` only the dates of the candidates are read, so the candidates should be staged.
    """
    for table in known:
        candidates = candidates.join(on_dates_of(table, candidates).select("station_code", "ts"), ["station_code", "ts"], "left_anti")
    return candidates


def merge_readings(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """History and feed rows, the last in arrival order winning per (gauge, time).

    History lines come first in line order, then feed records in fetch order,
    so a corrected repeat of a line replaces the earlier value. Rain is kept
    only when the winning row came from the history.
    """
    hist = readings.select(
        "station_code", "ts", "level", "rain",
        F.struct(F.lit(0).alias("src"), F.col("seq").alias("line_no"),
                 F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                 F.lit(None).cast("bigint").alias("response_id"),
                 F.lit(None).cast("int").alias("position")).alias("_order"),
    )
    fed = feed.filter(F.col("ts").isNotNull()).select(
        "station_code", "ts", F.col("value").alias("level"), F.lit(None).cast("double").alias("rain"),
        F.struct(F.lit(1).alias("src"), F.lit(None).cast("bigint").alias("line_no"),
                 "fetched_at", "response_id", "position").alias("_order"),
    )
    # Few rows share a time, so combining them before the shuffle would only sort each input file in memory.
    both = hist.unionByName(fed).repartition("station_code", "ts")
    last = both.groupBy("station_code", "ts").agg(
        F.max_by(F.struct("level", "rain"), "_order").alias("_last")
    )
    return last.select("station_code", "ts", F.col("_last.level").alias("level"),
                       F.col("_last.rain").alias("rain"))
