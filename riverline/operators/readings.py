"""Typed gauge readings and their per-gauge aggregates.

Every aggregate here is a ``groupBy('station_code')`` with partial
(map-side) aggregation, so a gauge holding a large share of all lines is
reduced on every executor before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverline.functions.bands import alert_band
from riverline.functions.parsing import parse_decimal, parse_reading_time

# Rows a forecaster needs: one input window, one window plus the smallest
# training set, and one window plus what the full training run expects.
SEQUENCE_LENGTH = 72
MIN_TRAIN_ROWS = SEQUENCE_LENGTH + 50
MIN_PIPELINE_ROWS = SEQUENCE_LENGTH + 100


def typed_lines(lines: DataFrame) -> DataFrame:
    """Gauge lines with parsed time, level, rain and rain time beside the raw text."""
    return lines.select(
        "line_no",
        "station_code",
        parse_reading_time("date_level").alias("ts"),
        parse_decimal("level").alias("level"),
        parse_decimal("rain").alias("rain"),
        parse_reading_time("date_rain").alias("rain_ts"),
    )


def clean_readings(lines: DataFrame) -> DataFrame:
    """Lines with a valid time and numeric level; bad or absent rain becomes 0.0.

    Repeated times stay as separate rows; ``seq`` is the line number.
    """
    # Time and level leave a generator, since a filter on plain columns would parse the texts once more.
    parsed = F.struct(parse_reading_time("date_level").alias("ts"), parse_decimal("level").alias("level"))
    t = lines.select("line_no", "station_code", parse_decimal("rain").alias("rain"), F.inline(F.array(parsed)))
    return t.filter(F.col("ts").isNotNull() & F.col("level").isNotNull()).select(
        "station_code",
        "ts",
        "level",
        F.coalesce("rain", F.lit(0.0)).alias("rain"),
        F.col("line_no").alias("seq"),
    )


def _line_order() -> Column:
    """One number that orders lines by time, then line number.

    Of plain numbers Spark keeps the greatest per gauge in a hash table; for structs it would sort all lines first.
    """
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")).cast("long")
    second = day * 86400 + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    line = F.coalesce("line_no", F.lit(-(2**63)))
    return second.cast("decimal(12,0)") * F.lit(Decimal(10**20)) + line.cast("decimal(19,0)")


def _latest_level_aggs() -> list:
    order = F.when(F.col("ts").isNotNull() & F.col("level").isNotNull(), _line_order())
    return [F.max_by("level", order).alias("_level"), F.max_by("ts", order).alias("_time")]


def latest_readings(lines: DataFrame) -> DataFrame:
    """Per gauge, the last reported level and, separately, the last reported rain.

    Level: the line with a valid time and level greatest by (time, line).
    Rain: the line with a valid time and rain greatest by (time, line), with
    that line's own rain time. Missing rain stays NULL here.
    """
    t = typed_lines(lines)
    rain_order = F.when(F.col("ts").isNotNull() & F.col("rain").isNotNull(), _line_order())
    agg = t.groupBy("station_code").agg(
        *_latest_level_aggs(),
        F.max_by("rain", rain_order).alias("rain"),
        F.max_by("rain_ts", rain_order).alias("rain_time"),
    )
    return agg.select(
        "station_code",
        F.col("_level").alias("level"),
        F.col("_time").alias("level_time"),
        "rain",
        "rain_time",
    )


def dataset_summary(lines: DataFrame) -> DataFrame:
    """Per gauge: all lines, lines with a numeric level, and the latest level with its time."""
    t = typed_lines(lines)
    agg = t.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count("level").alias("level_count"),
        *_latest_level_aggs(),
    )
    return agg.select(
        "station_code",
        "total_lines",
        "level_count",
        F.col("_level").alias("latest_level"),
        F.col("_time").alias("latest_time"),
    )


def series_profile(readings: DataFrame) -> DataFrame:
    """Per gauge after cleaning: size, time span, level range and the latest level's band."""
    agg = readings.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
        F.max_by("level", F.struct("ts", "seq")).alias("latest_level"),
    )
    return agg.withColumn("latest_alert", alert_band("latest_level", "forecast"))


def last_n_readings(readings: DataFrame, k: int = SEQUENCE_LENGTH) -> DataFrame:
    """Per gauge the newest ``k`` rows, ranked 1 (newest) to k by (ts, seq) descending.

    The rank filter becomes a per-partition group limit before the shuffle,
    so only k rows per gauge and partition cross the network.
    """
    w = Window.partitionBy("station_code").orderBy(F.desc("ts"), F.desc("seq"))
    return (
        readings.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("station_code", "rank", "ts", "level", "rain", "seq")
    )


def history_sufficiency(readings: DataFrame) -> DataFrame:
    """Per gauge, whether its clean history can feed prediction, training and a full run."""
    return readings.groupBy("station_code").agg(F.count(F.lit(1)).alias("rows")).select(
        "station_code",
        "rows",
        (F.col("rows") >= SEQUENCE_LENGTH).alias("can_predict"),
        (F.col("rows") >= MIN_TRAIN_ROWS).alias("can_train"),
        (F.col("rows") >= MIN_PIPELINE_ROWS).alias("can_run_training"),
    )


def alert_levels(readings: DataFrame) -> DataFrame:
    """Every clean reading classified on both threshold profiles."""
    return readings.select(
        "seq",
        "station_code",
        "level",
        alert_band("level", "forecast").alias("alert_forecast"),
        alert_band("level", "dashboard").alias("alert_dashboard"),
    )
