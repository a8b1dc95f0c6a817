"""Explicit schemas of the landed tables and a reader for a folder of them.

Reading with a declared schema (never inference) keeps every job's input
types fixed and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYLOAD_MEASURES = (
    "temperature", "humidity", "airPressure", "rainfall1h",
    "rainfall24h", "windDirection", "WindSpeedAvg", "windSpeedMax",
)

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("time", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in PAYLOAD_MEASURES]
)

SCHEMAS: dict[str, T.StructType] = {
    "gauge_history": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("date_level", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("rain", T.StringType()),
        T.StructField("date_rain", T.StringType()),
    ]),
    "feed_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "weather_items": T.StructType([
        T.StructField("device_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("data", T.StructType([
            T.StructField("decoded_payload", PAYLOAD_SCHEMA),
        ])),
        T.StructField("extra_json", T.StringType()),
    ]),
    "stations": T.StructType([
        T.StructField("station_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        T.StructField("status", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("installed_at", T.TimestampNTZType()),
    ]),
    "data_requests": T.StructType([
        T.StructField("request_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("organization", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("data_parameters", T.ArrayType(T.StringType())),
        T.StructField("data_format", T.StringType()),
        T.StructField("request_timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]),
    "approval_clicks": T.StructType([
        T.StructField("click_id", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("clicked_at", T.TimestampType()),
    ]),
    "run_log": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("data_count", T.LongType()),
        T.StructField("sequence_length", T.IntegerType()),
        T.StructField("feature_count", T.IntegerType()),
        T.StructField("forecast_interval_hours", T.IntegerType()),
    ]),
    "forecast_rows": T.StructType([
        T.StructField("station_code", T.StringType()),
        T.StructField("generated_at", T.TimestampNTZType()),
        T.StructField("hour_ahead", T.IntegerType()),
        T.StructField("forecast_value", T.DoubleType()),
        T.StructField("forecast_datetime", T.TimestampNTZType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("based_on_latest", T.TimestampNTZType()),
        T.StructField("latest_actual", T.DoubleType()),
        T.StructField("forecast_base_time", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed Parquet table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
