"""Landed gauge-feed poll responses: JSON bodies exploded into typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.functions.parsing import WHITE_SPACE, parse_feed_time, parse_json_number

# One feed record; dataValue and dataTime may be JSON text or bare numbers,
# which a string field keeps as their text.
FEED_RECORD = T.StructType([
    T.StructField("id", T.StructType([
        T.StructField("stationCode", T.StringType()),
        T.StructField("datatypeCode", T.StringType()),
        T.StructField("dataTime", T.StringType()),
    ])),
    T.StructField("dataValue", T.StringType()),
])
# A body inside one more pair of brackets, its elements kept as their own JSON text.
WRAPPED_BODY = T.ArrayType(T.ArrayType(T.StringType()))
LEVEL_DATATYPE = "HHS"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Polls landed twice are identical rows sharing a response id; keep one."""
    return responses.dropDuplicates(["response_id"])


def feed_records(responses: DataFrame) -> DataFrame:
    """One row per element of each body that is a JSON array, with its raw fields.

    Failed polls (NULL body), malformed JSON, text after the array and bodies
    of another kind give no rows. Elements are read one by one: one that is no
    record has NULL fields and leaves those beside it alone. ``position`` is 1
    for the first (newest) element.
    """
    # Inside brackets the body must be the only element, so text after the array is noticed.
    wrapped = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), WRAPPED_BODY)
    arrays = responses.filter(F.ltrim("body", F.lit(WHITE_SPACE)).startswith("[")).select(
        "response_id", "fetched_at", F.col("station_code").alias("requested_code"), wrapped.alias("_body"),
    )
    parsed = arrays.filter(F.size("_body") == 1).withColumn("_records", F.get("_body", 0))
    return parsed.select(
        "response_id", "fetched_at", "requested_code",
        F.posexplode("_records").alias("_pos", "_text"),
    ).withColumn("_rec", F.from_json("_text", FEED_RECORD)).select(
        "response_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "fetched_at",
        "requested_code",
        F.col("_rec.id.stationCode").alias("station_code"),
        F.col("_rec.id.datatypeCode").alias("datatype"),
        F.col("_rec.id.dataTime").alias("raw_time"),
        F.col("_rec.dataValue").alias("raw_value"),
    )


def parse_gauge_feed(responses: DataFrame) -> DataFrame:
    """Typed feed records: normalised local time and numeric value (0 stays 0.0)."""
    rec = feed_records(distinct_responses(responses))
    return rec.select(
        "response_id", "position", "fetched_at", "requested_code", "station_code", "datatype",
        parse_feed_time("raw_time").alias("ts"),
        parse_json_number("raw_value").alias("value"),
    )


def normalize_timestamps(responses: DataFrame) -> DataFrame:
    """Each distinct raw feed time text with its normalised wall-clock time."""
    raw = feed_records(distinct_responses(responses)).select(F.col("raw_time").alias("raw"))
    return raw.filter(F.col("raw").isNotNull()).distinct().select(
        "raw", parse_feed_time("raw").alias("ts")
    )
