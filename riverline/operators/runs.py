"""The append-only run log: latest records and the retrain and forecast schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.operators.readings import MIN_TRAIN_ROWS

RUN_INTERVAL_HOURS = 6
MIN_NEW_POINTS = 10


def hours_between(earlier: Column, later: Column) -> Column:
    """Exact elapsed hours as a double."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3.6e9)


def run_state(log: DataFrame) -> DataFrame:
    """Per (gauge, kind), the newest record (greater run id on ties) and the run count."""
    fields = ["run_id", "run_at", "data_count", "sequence_length", "feature_count", "forecast_interval_hours"]
    agg = log.groupBy("station_code", "kind").agg(
        F.max_by(F.struct(*fields), F.struct("run_at", "run_id")).alias("_r"),
        F.countDistinct("run_id").alias("runs"),
    )
    return agg.select("station_code", "kind", *[F.col(f"_r.{f}").alias(f) for f in fields], "runs")


def _last_run(log: DataFrame, kind: str, as_of) -> DataFrame:
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    sel = log.filter((F.col("kind") == kind) & (F.col("run_at") <= cutoff))
    return sel.groupBy("station_code").agg(
        F.max_by(F.struct("run_at", "data_count"), F.struct("run_at", "run_id")).alias("_last")
    )


def retrain_due(level_counts: DataFrame, log: DataFrame, as_of,
                interval_hours: float = RUN_INTERVAL_HOURS, min_rows: int = MIN_TRAIN_ROWS,
                min_new: int = MIN_NEW_POINTS) -> DataFrame:
    """Whether each gauge's model is due for retraining, and the first rule that says no.

    ``level_counts`` holds station_code and level_count (lines with a numeric level).
    """
    last = _last_run(log, "training", as_of)
    j = level_counts.join(last, "station_code", "left")
    at = F.col("_last.run_at")
    since = hours_between(at, F.lit(as_of).cast("timestamp_ntz"))
    new_points = F.col("level_count") - F.col("_last.data_count")
    reason = (
        F.when(at.isNotNull() & (since < interval_hours), "too soon")
        .when(F.col("level_count") < min_rows, "not enough data")
        .when(at.isNotNull() & (new_points < min_new), "not enough new data")
        .otherwise("due")
    )
    return j.select(
        "station_code", "level_count", at.alias("last_training_at"), since.alias("hours_since"),
        new_points.alias("new_points"), (reason == "due").alias("due"), reason.alias("reason"),
    )


def forecast_due(gauges: DataFrame, log: DataFrame, as_of, force: bool = False,
                 interval_hours: float = RUN_INTERVAL_HOURS) -> DataFrame:
    """Whether each gauge's forecast is due: forced, never run, or the interval has passed."""
    last = _last_run(log, "forecast", as_of)
    j = gauges.select("station_code").join(last, "station_code", "left")
    at = F.col("_last.run_at")
    since = hours_between(at, F.lit(as_of).cast("timestamp_ntz"))
    due = F.lit(force) | at.isNull() | (since >= interval_hours)
    return j.select(
        "station_code", at.alias("last_forecast_at"), since.alias("hours_since"), due.alias("due"),
        F.when(due, F.lit(0.0)).otherwise(F.lit(float(interval_hours)) - since).alias("hours_remaining"),
    )
