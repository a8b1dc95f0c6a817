"""Forecast-store and run-log queries, and the forecast writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riverline.operators import forecasts as fc
from riverline.operators import readings as rd
from riverline.operators import runs
from riverline.operators import verification as vf
from riverline.plans.gauge import gauge_lines, gauge_readings
from riverline.session import new_work_dir
from riverline.sources import store
from riverline.sources.tables import SCHEMAS, read_table

# The clock that scheduling and dashboard queries use by default.
DEFAULT_AS_OF = "2025-01-01T00:00:00"

FORECAST_FILE_SCHEMA = T.StructType([
    T.StructField("hour_ahead", T.IntegerType()),
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("forecast_datetime", T.TimestampNTZType()),
    T.StructField("alert_level", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("confidence", T.StringType()),
    T.StructField("generated_at", T.TimestampNTZType()),
    T.StructField("based_on_latest", T.TimestampNTZType()),
    T.StructField("latest_actual", T.DoubleType()),
    T.StructField("current_alert", T.StringType()),
    T.StructField("forecast_base_time", T.StringType()),
    T.StructField("station_code", T.StringType()),
])


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_rows")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def read_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecast rows flagged by whether their run is complete."""
    return fc.read_forecast(_rows(spark, folder))


def forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Per gauge, the first six values of its newest stored forecast."""
    return fc.forecast_horizon(_rows(spark, folder))


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per gauge's newest forecast: next hour, lowest, highest, hours."""
    return fc.forecast_summary(_rows(spark, folder))


def verify_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Errors and missed alerts of the stored forecasts per gauge and hour ahead."""
    return vf.verify_forecasts(_rows(spark, folder), gauge_readings(spark, folder))


def river_snapshot(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The river dashboard record of every gauge."""
    latest = rd.latest_readings(gauge_lines(spark, folder))
    return fc.river_snapshot(latest, fc.forecast_horizon(_rows(spark, folder)), as_of)


def finalize_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Clamped, dated and banded values of the stand-in predictor."""
    return fc.finalize_forecast(fc.stand_in_raw(gauge_readings(spark, folder)))


def write_forecasts(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write forecast records as headed CSV, one folder per gauge.

    Partitions are overwritten dynamically: gauges in ``records`` replace
    their previous forecast, other gauges' files stay as they were.
    """
    (records.select(*[f.name for f in FORECAST_FILE_SCHEMA.fields])
        .repartition("station_code")
        .sortWithinPartitions("station_code", "hour_ahead")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("station_code")
        .option("header", True).csv(path))
    return read_forecast_files(spark, path)


def read_forecast_files(spark: SparkSession, path: str) -> DataFrame:
    """Read written forecast CSVs back with their declared schema."""
    df = spark.read.option("header", True).schema(FORECAST_FILE_SCHEMA).csv(path)
    return df.select(
        "station_code", "hour_ahead", "forecast_value", "forecast_datetime", "alert_level",
        "model_type", "confidence", "generated_at", "based_on_latest", "latest_actual",
        "current_alert", "forecast_base_time",
    )


def write_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in forecasts written as stored forecast files, read back."""
    readings = gauge_readings(spark, folder)
    finalized = fc.finalize_forecast(fc.stand_in_raw(readings))
    records = fc.forecast_records(finalized, fc.latest_clean(readings))
    return write_forecasts(spark, records, store.child(new_work_dir(spark, "forecasts"), "files"))


def run_state(spark: SparkSession, folder: str) -> DataFrame:
    """Newest training and forecast record per gauge from the run log."""
    return runs.run_state(_log(spark, folder))


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rd.dataset_summary(gauge_lines(spark, folder)).select("station_code", "level_count")


def retrain_due(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each gauge's model is due for retraining."""
    return runs.retrain_due(level_counts(spark, folder), _log(spark, folder), as_of)


def forecast_due(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, force: bool = False) -> DataFrame:
    """Whether each gauge's forecast run is due."""
    gauges = gauge_lines(spark, folder).select("station_code").distinct()
    return runs.forecast_due(gauges, _log(spark, folder), as_of, force)


def append_run_records(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Append run records after a successful run; earlier records are never rewritten."""
    cols = [f.name for f in SCHEMAS["run_log"].fields]
    records.select(*cols).write.mode("append").parquet(path)
