"""Weather telemetry queries and the telemetry load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.functions.parsing import parse_iso_date
from riverline.operators import neighbours
from riverline.operators import weather as wx
from riverline.session import new_work_dir
from riverline.sources import store
from riverline.sources.tables import read_table
from riverline.sources.weather import PAYLOAD, distinct_items, flatten_items
from riverline.sources.weather import read_weather as _read_weather

# The station, period and as-of date the history views default to.
DEFAULT_STATION = "wx-hilltop-v2"
DEFAULT_AS_OF = "2024-12-31"


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_items")


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct telemetry items flattened into typed columns."""
    return _read_weather(_items(spark, folder))


def numeric_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric payload key of each item as long rows."""
    return wx.numeric_payload(_items(spark, folder))


def station_date_range(
    spark: SparkSession, folder: str, station: str = DEFAULT_STATION,
    start: str = "2024-06-01", end: str = "2024-06-30",
) -> DataFrame:
    """One station's telemetry between two dates, both inclusive."""
    return wx.station_date_range(_items(spark, folder), station, start, end)


def trailing_days(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Every station's telemetry for the last ``days`` calendar days up to ``as_of``."""
    return wx.trailing_days(_items(spark, folder), as_of, days)


def weather_history(
    spark: SparkSession, folder: str, station: str = DEFAULT_STATION,
    as_of: str = DEFAULT_AS_OF, days: int = 30,
) -> DataFrame:
    """The station history view in ascending date-time order."""
    return wx.weather_history(_items(spark, folder), station, as_of, days)


def parameter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Long series of the six charted measures."""
    return wx.parameter_series(read_weather(spark, folder))


def climate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate of each station, with the change on the year before."""
    return wx.climate_report(read_weather(spark, folder))


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly offset of each weather station from its nearest neighbours."""
    return neighbours.sensor_drift(read_weather(spark, folder), read_table(spark, folder, "stations"))


def latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Current conditions per weather station."""
    return wx.latest_weather(_items(spark, folder))


def wind_compass(spark: SparkSession, folder: str) -> DataFrame:
    """Compass point of each wind bearing seen."""
    return wx.wind_compass(_items(spark, folder))


def station_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue details and data/request flags per device seen."""
    return wx.station_lookup(_items(spark, folder), read_table(spark, folder, "stations"))


def history_counts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Telemetry points per station for each offered history window."""
    return wx.history_counts(_items(spark, folder), as_of)


def run_weather_load(spark: SparkSession, items: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Load landed telemetry into a date-partitioned table, quarantining undecodable items.

    Redelivered items are dropped; items without a payload, date or time go
    to ``quarantine`` with a reason. Both outputs are overwritten as a whole,
    so a repeated or interrupted load ends in the same table.
    """
    unique = distinct_items(items)
    p = F.col(PAYLOAD)
    reason = (
        F.when(p.isNull(), "no payload")
        .when(F.col(f"{PAYLOAD}.date").isNull(), "no date")
        .when(F.col(f"{PAYLOAD}.time").isNull(), "no time")
    )
    tagged = unique.withColumn("_reason", reason)
    bad = tagged.filter(F.col("_reason").isNotNull())
    good = flatten_items(tagged.filter(F.col("_reason").isNull()), ["extra_json"])
    good = good.withColumn("payload_date", parse_iso_date("date"))
    bad.select("device_id", "received_at", "extra_json", F.col(PAYLOAD).alias("payload"),
               F.col("_reason").alias("reason")).write.mode("overwrite").parquet(quarantine)
    good.hint("rebalance", "payload_date").write.mode("overwrite").partitionBy("payload_date").parquet(target)
    return spark.read.parquet(target).drop("payload_date")


def load_weather_items(spark: SparkSession, folder: str) -> DataFrame:
    """The telemetry load job, written to a new table."""
    work = new_work_dir(spark, "weather-load")
    return run_weather_load(
        spark, _items(spark, folder), store.child(work, "items"), store.child(work, "quarantine")
    )
