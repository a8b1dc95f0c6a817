"""Gauge history queries: typed readings, latest values, summaries and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.functions.parsing import parse_decimal, parse_reading_time
from riverline.operators import early_warning as ew
from riverline.operators import features as feat
from riverline.operators import grid
from riverline.operators import levels as lv
from riverline.operators import neighbours, rain
from riverline.operators import readings as rd
from riverline.operators import thresholds
from riverline.operators import training as tr
from riverline.session import new_work_dir
from riverline.sources.gauge import read_gauge_lines
from riverline.sources.store import child, stage, write_dates
from riverline.sources.tables import read_table, table_path
from riverline.sources.weather import read_weather


def gauge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed gauge history lines, columns checked and selected by name."""
    return read_gauge_lines(spark, table_path(folder, "gauge_history"))


def gauge_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.clean_readings(gauge_lines(spark, folder))


def read_gauge_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge history lines as stored text; fails when the level or time column is absent."""
    return gauge_lines(spark, folder)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings: valid time and numeric level, rain defaulting to 0.0."""
    return gauge_readings(spark, folder)


def alert_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean reading on the forecast and dashboard threshold profiles."""
    return rd.alert_levels(gauge_readings(spark, folder))


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per gauge, last level and last rain, each with its own time."""
    return rd.latest_readings(gauge_lines(spark, folder))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per gauge: lines, numeric levels, latest level and time."""
    return rd.dataset_summary(gauge_lines(spark, folder))


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per gauge: clean row count, span, level range, latest level and its band."""
    return rd.series_profile(gauge_readings(spark, folder))


def last_n_readings(spark: SparkSession, folder: str, k: int = rd.SEQUENCE_LENGTH) -> DataFrame:
    """Per gauge, the newest ``k`` clean readings (the model input window)."""
    return rd.last_n_readings(gauge_readings(spark, folder), k)


def history_sufficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per gauge, whether the clean history is long enough to predict and to train."""
    return rd.history_sufficiency(gauge_readings(spark, folder))


def screen_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean reading marked as sentinel, spike or ok."""
    return lv.screen_levels(gauge_readings(spark, folder))


def flood_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell of each gauge outside the normal band."""
    return lv.flood_episodes(gauge_readings(spark, folder))


def gauge_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every outage of each gauge that exceeds its reporting interval."""
    return lv.gauge_gap_report(gauge_readings(spark, folder))


def fill_gauge_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings with missing rain taken from the nearest weather station."""
    weather = read_weather(read_table(spark, folder, "weather_items"))
    return rain.fill_gauge_rain(gauge_lines(spark, folder), weather, read_table(spark, folder, "stations"))


def resample_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Every gauge's level and rain for each full hour."""
    return grid.resample_gauges(gauge_readings(spark, folder))


def calibrate_alert_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Alert thresholds for each gauge from its own history."""
    counts = stage(spark, thresholds.level_counts(gauge_readings(spark, folder)), new_work_dir(spark, "level-counts"))
    return thresholds.calibrate_alert_thresholds(counts)


def flood_warning_times(spark: SparkSession, folder: str) -> DataFrame:
    """How soon floods at one gauge are followed by floods at the gauges nearest to it."""
    return neighbours.flood_warning_times(gauge_readings(spark, folder), read_table(spark, folder, "stations"))


def run_flood_prediction(spark: SparkSession, readings: DataFrame, target: str, trained_before: str, scored_from: str) -> DataFrame:
    """Learn from the readings before one time and score those from another on.

    The cases and the trained model are written under ``target``; scoring loads the saved model.
    """
    cases = stage(spark, ew.flood_cases(readings), child(target, "cases"))
    model = child(target, "model")
    trained = ew.train_flood_model(cases.filter(F.col("ts") < F.lit(trained_before).cast("timestamp_ntz")), model)
    return ew.score_flood_cases(
        cases.filter(F.col("ts") >= F.lit(scored_from).cast("timestamp_ntz")), model if trained else None)


def predict_flood_alerts(
    spark: SparkSession, folder: str, trained_before: str = "2023-12-31 18:00:00", scored_from: str = "2024-01-01 00:00:00",
) -> DataFrame:
    """Chance of a critical level within six hours, for each later reading; training ends six hours before."""
    work = new_work_dir(spark, "flood-model")
    return run_flood_prediction(spark, gauge_readings(spark, folder), work, trained_before, scored_from)


def _feature_query(spark: SparkSession, folder: str, names: list[str], keyed: bool) -> DataFrame:
    f = feat.with_features(gauge_readings(spark, folder), names)
    lead = ["station_code", "seq"] if keyed else ["seq"]
    return f.select(*lead, *names)


def level_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Levels 1, 2, 3, 6, 12 and 24 rows earlier, filled with the gauge mean."""
    return _feature_query(spark, folder, [f"level_lag_{k}h" for k in feat.LEVEL_LAGS], True)


def level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Level minus the level 1, 6 and 24 rows earlier; 0 without an earlier row."""
    return _feature_query(spark, folder, [f"level_change_{k}h" for k in feat.LEVEL_CHANGES], True)


def level_means(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing mean level over 12 and 24 rows, partial windows allowed."""
    return _feature_query(spark, folder, [f"level_mean_{n}h" for n in feat.LEVEL_MEANS], True)


def rain_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Rain 1, 3, 6, 12 and 24 rows earlier; 0 without an earlier row."""
    return _feature_query(spark, folder, [f"rain_lag_{k}h" for k in feat.RAIN_LAGS], True)


def rain_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing rain totals over 6, 12, 24 and 48 rows."""
    return _feature_query(spark, folder, [f"rain_sum_{n}h" for n in feat.RAIN_SUMS], True)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, month and monsoon flag of each clean reading."""
    return _feature_query(spark, folder, ["hour", "month", "is_monsoon"], False)


def rain_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy (over 10 mm) and extreme (over 25 mm) rain flags."""
    return _feature_query(spark, folder, ["is_heavy_rain", "is_extreme_rain"], False)


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rain while the river is high, and heavy rain in the monsoon."""
    return _feature_query(spark, folder, ["rain_when_high", "heavy_rain_monsoon"], False)


def level_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Above-normal (over 5 m) and above-watch (over 6 m) flags."""
    return _feature_query(spark, folder, ["is_above_normal", "is_above_watch"], False)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All 29 model features per clean reading as one vector in model order."""
    return feat.feature_matrix(gauge_readings(spark, folder))


def _scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled features of all readings; the features are computed once and written for both passes."""
    path = new_work_dir(spark, "feature-rows")
    return tr.standardize(stage(spark, feat.feature_table(gauge_readings(spark, folder)), path))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Per gauge z-scored feature vectors and levels."""
    return _scaled(spark, folder).select("station_code", "seq", "scaled_features", "scaled_level")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each 72-row window of scaled vectors with the next row's scaled level."""
    return tr.training_sequences(_scaled(spark, folder))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train, validation or test for each training sample, in time order."""
    return tr.chronological_split(gauge_readings(spark, folder)).select("station_code", "sample_no", "seq", "split")


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out RMSE, MAE and R-squared of the previous-level stand-in predictor."""
    return tr.regression_metrics(tr.persistence_scores(gauge_readings(spark, folder)))


def model_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Grade of each gauge's stand-in predictor by its test R-squared."""
    return tr.model_grade(tr.regression_metrics(tr.persistence_scores(gauge_readings(spark, folder))))


def run_gauge_load(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Load gauge lines into a de-duplicated, date-partitioned reading table.

    Lines without a valid time ('bad time') or numeric level ('bad level')
    go to ``quarantine``. Per (gauge, time) the line with the smallest line
    number wins. Both outputs are overwritten whole, so a repeated or
    interrupted load ends in the same table.
    """
    reason = F.when(parse_reading_time("date_level").isNull(), "bad time").when(parse_decimal("level").isNull(), "bad level")
    bad = lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(quarantine)
    clean = rd.clean_readings(lines)
    first = clean.groupBy("station_code", "ts").agg(
        F.min_by(F.struct("level", "rain", "seq"), "seq").alias("_f")
    ).select("station_code", "ts", "_f.level", "_f.rain", "_f.seq", F.to_date("ts").alias("date"))
    write_dates(first, target, "overwrite")
    return spark.read.parquet(target).select("station_code", "ts", "level", "rain", "seq", "date")


def load_gauge_history(spark: SparkSession, folder: str) -> DataFrame:
    """The gauge history load job, written to a new table."""
    work = new_work_dir(spark, "gauge-load")
    return run_gauge_load(spark, gauge_lines(spark, folder), child(work, "readings"), child(work, "quarantine"))


def write_feature_table(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Write the 29 named features per reading, one folder per gauge.

    Dynamic partition overwrite replaces only the gauges present in
    ``readings``; other gauges' features stay as written.
    """
    table = feat.feature_table(readings)
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("station_code").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature job: every gauge's named features written as a table."""
    return write_feature_table(spark, gauge_readings(spark, folder), child(new_work_dir(spark, "features"), "table"))
