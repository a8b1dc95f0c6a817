"""Stored forecasts: latest runs, horizons, summaries, and new forecast rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverline.functions.bands import alert_band, clamp_forecast

HORIZON_HOURS = 6
MODEL_TYPE = "Dynamic LSTM"
CONFIDENCE = "High"
RUN = ["station_code", "generated_at"]


def distinct_forecast_rows(rows: DataFrame) -> DataFrame:
    """Identical repeated forecast rows count once."""
    return rows.dropDuplicates()


def read_forecast(rows: DataFrame, min_rows: int = HORIZON_HOURS) -> DataFrame:
    """Forecast rows with their run size and whether the run is complete (at least six rows)."""
    d = distinct_forecast_rows(rows)
    sizes = d.groupBy(*RUN).agg(F.count(F.lit(1)).alias("rows_in_run"))
    return d.join(sizes, RUN).select(
        "station_code", "generated_at", "hour_ahead", "forecast_value", "forecast_datetime",
        "rows_in_run", (F.col("rows_in_run") >= min_rows).alias("complete"),
    )


def latest_runs(rows: DataFrame) -> DataFrame:
    """Distinct rows of each gauge's newest forecast run."""
    d = distinct_forecast_rows(rows)
    newest = d.groupBy("station_code").agg(F.max("generated_at").alias("generated_at"))
    return d.join(newest, RUN, "left_semi")


def forecast_horizon(rows: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    """Per gauge, the first ``hours`` values of its newest run in hour order (nulls kept)."""
    latest = latest_runs(rows)
    agg = latest.groupBy(*RUN).agg(
        F.sort_array(F.collect_list(F.struct("hour_ahead", "forecast_value"))).alias("_v")
    )
    return agg.select(
        *RUN, F.transform(F.slice("_v", 1, hours), lambda x: x["forecast_value"]).alias("values")
    )


def forecast_summary(rows: DataFrame) -> DataFrame:
    """Per gauge's newest run: next-hour value, extremes of the values, distinct hours."""
    latest = latest_runs(rows)
    return latest.groupBy(*RUN).agg(
        F.min_by("forecast_value", "hour_ahead").alias("next_hour"),
        F.min("forecast_value").alias("min_value"),
        F.max("forecast_value").alias("max_value"),
        F.countDistinct("hour_ahead").alias("hours"),
    )


def latest_clean(readings: DataFrame) -> DataFrame:
    """Per gauge, the level L and time T of its clean reading greatest by (ts, seq)."""
    agg = readings.groupBy("station_code").agg(
        F.max_by(F.struct("level", "ts"), F.struct("ts", "seq")).alias("_l")
    )
    return agg.select("station_code", F.col("_l.level").alias("latest_level"),
                      F.col("_l.ts").alias("latest_ts"))


def finalize_forecast(raw: DataFrame) -> DataFrame:
    """Clamp raw values, date each at the last reading plus h hours, add its alert band.

    ``raw`` holds station_code, hour_ahead, raw and latest_ts.
    """
    value = clamp_forecast("raw")
    return raw.select(
        "station_code", F.col("hour_ahead").cast("int").alias("hour_ahead"), "raw",
        value.alias("forecast_value"),
        F.timestamp_add("HOUR", F.col("hour_ahead"), F.col("latest_ts")).alias("forecast_datetime"),
        alert_band(value, "forecast").alias("alert_level"),
    )


def stand_in_raw(readings: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    """A fixed stand-in predictor, ``L + 2 * (h - 3)``, for checking forecast plumbing."""
    last = latest_clean(readings)
    h = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("hour_ahead")
    return last.select("station_code", "latest_ts", "latest_level", h).withColumn(
        "raw", F.col("latest_level") + 2.0 * (F.col("hour_ahead") - 3)
    )


def forecast_records(finalized: DataFrame, latest: DataFrame, generated_at=None) -> DataFrame:
    """The eleven stored columns per gauge and horizon, run metadata repeated on each row."""
    gen = F.localtimestamp() if generated_at is None else F.lit(generated_at).cast("timestamp_ntz")
    j = finalized.join(latest, "station_code")
    return j.select(
        "station_code", "hour_ahead", "forecast_value", "forecast_datetime", "alert_level",
        F.lit(MODEL_TYPE).alias("model_type"), F.lit(CONFIDENCE).alias("confidence"),
        gen.alias("generated_at"),
        F.col("latest_ts").alias("based_on_latest"),
        F.col("latest_level").alias("latest_actual"),
        alert_band("latest_level", "forecast").alias("current_alert"),
        F.date_format("latest_ts", "yyyy-MM-dd'T'HH:mm:ss").alias("forecast_base_time"),
    )


def river_snapshot(latest: DataFrame, horizon: DataFrame, server_time) -> DataFrame:
    """The dashboard record per gauge: latest level and rain, six forecast values, alert."""
    j = latest.join(horizon.select("station_code", F.col("values").alias("forecast")), "station_code", "left")
    no_rain = F.col("rain").isNull()
    return j.select(
        "station_code",
        F.col("level").alias("current_level"),
        F.coalesce("rain", F.lit(0.0)).alias("current_rain"),
        "level_time",
        F.when(no_rain, F.col("level_time")).otherwise(F.col("rain_time")).alias("rain_time"),
        "forecast",
        alert_band("level", "dashboard").alias("current_alert"),
        F.lit(server_time).cast("timestamp_ntz").alias("server_time"),
    )
