"""Weather telemetry views: history windows, long series, current conditions, counts.

Date filters are written twice: once on the raw ``yyyy-MM-dd`` text, which
Parquet can use to skip row groups (a valid date in range always passes
it), and once on the parsed date, which decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverline.functions.bands import compass_point
from riverline.functions.parsing import parse_iso_date, strip_ws
from riverline.sources.tables import PAYLOAD_MEASURES
from riverline.sources.weather import PAYLOAD, distinct_items, flatten_items

# Measures the station history charts offer.
CHARTED_MEASURES = ("temperature", "humidity", "airPressure", "WindSpeedAvg", "rainfall1h", "rainfall24h")
# History windows the station view offers, in days; 1 means the as-of day only.
HISTORY_WINDOWS = (1, 3, 7, 15, 30)
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_window(date_text: Column, start: dt.date, end: dt.date) -> Column:
    """Payload date text read as a date within [start, end]; unreadable dates never match."""
    prefilter = (date_text >= F.lit(start.isoformat())) & (date_text <= F.lit(end.isoformat()))
    return prefilter & parse_iso_date(date_text).between(F.lit(start), F.lit(end))


def _raw_date() -> Column:
    return F.col(f"{PAYLOAD}.date")


def station_items(items: DataFrame, station: str) -> DataFrame:
    """Items of one device, matched on the id without its stored padding (case-sensitive)."""
    return items.filter(F.col("device_id").contains(station) & (strip_ws("device_id") == station))


def station_date_range(items: DataFrame, station: str, start, end) -> DataFrame:
    """One station's distinct items whose payload date lies in [start, end]."""
    start, end = _as_date(start), _as_date(end)
    sel = station_items(items, station).filter(date_window(_raw_date(), start, end))
    return flatten_items(distinct_items(sel)).drop("ts")


def trailing_days(items: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Every station's distinct items of the last ``days`` calendar days up to ``as_of``."""
    end = _as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    sel = items.filter(date_window(_raw_date(), start, end))
    flat = flatten_items(distinct_items(sel)).drop("ts")
    return flat.withColumn("date", parse_iso_date("date"))


def weather_history(items: DataFrame, station: str, as_of, days: int = 30) -> DataFrame:
    """One station's items over trailing days in ascending date-time order, numbered."""
    end = _as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    sel = station_items(items, station).filter(
        date_window(_raw_date(), start, end) & F.col(f"{PAYLOAD}.time").isNotNull()
    )
    flat = flatten_items(distinct_items(sel))
    order = [F.concat_ws(" ", "date", "time"), F.col("received_at")] + [F.col(m) for m in PAYLOAD_MEASURES]
    w = Window.partitionBy("device_id").orderBy(*order)
    return flat.select(
        F.row_number().over(w).cast("bigint").alias("row_order"),
        F.concat(F.col("date"), F.lit("T"), F.col("time")).alias("timestamp"),
        "received_at", *PAYLOAD_MEASURES,
    )


def parameter_series(weather: DataFrame) -> DataFrame:
    """Long (device, time, measure, value) rows of the charted measures with a value."""
    timed = weather.filter(F.col("ts").isNotNull())
    long = timed.unpivot(["device_id", "ts"], list(CHARTED_MEASURES), "measure", "value")
    return long.filter(F.col("value").isNotNull())


def climate_report(weather: DataFrame) -> DataFrame:
    """Monthly mean and extremes of each charted measure per device, and the change on the same month a year before.

    The mean is that of the daily means, so a day with many items weighs no more than others.
    """
    values = parameter_series(weather).filter(~F.isnan("value"))
    daily = values.groupBy("device_id", "measure", F.to_date("ts").alias("_day")).agg(
        F.avg("value").alias("_mean"), F.min("value").alias("_min"), F.max("value").alias("_max"))
    monthly = daily.groupBy("device_id", "measure", F.trunc("_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("_mean").alias("mean_value"),
        F.min("_min").alias("min_value"), F.max("_max").alias("max_value"))
    year_before = Window.partitionBy("device_id", "measure").orderBy(
        F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return monthly.withColumn("change_on_year", F.col("mean_value") - F.max("mean_value").over(year_before))


def numeric_payload(items: DataFrame) -> DataFrame:
    """Every numeric payload key of each item, known measures and extra keys alike."""
    sel = distinct_items(items).filter(
        F.col(PAYLOAD).isNotNull() & F.col(f"{PAYLOAD}.date").isNotNull()
        & F.col(f"{PAYLOAD}.time").isNotNull()
    )
    base = sel.select(
        strip_ws("device_id").alias("device_id"), "received_at",
        F.concat(F.col(f"{PAYLOAD}.date"), F.lit("T"), F.col(f"{PAYLOAD}.time")).alias("timestamp"),
        F.col(PAYLOAD).alias("_p"), "extra_json",
    )
    known = base.select(
        "device_id", "received_at", "timestamp",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("key"), F.col(f"_p.{m}").alias("value")) for m in PAYLOAD_MEASURES
        ])).alias("_kv"),
    ).select("device_id", "received_at", "timestamp", "_kv.key", "_kv.value").filter(
        F.col("value").isNotNull()
    )
    extra = base.select(
        "device_id", "received_at", "timestamp",
        F.explode(F.try_parse_json("extra_json").try_cast("map<string,variant>")).alias("key", "_v"),
    ).filter(F.schema_of_variant("_v").rlike(NUMERIC_VARIANT)).select(
        "device_id", "received_at", "timestamp", "key",
        F.try_variant_get("_v", "$", "double").alias("value"),
    )
    return known.unionByName(extra)


def latest_weather(items: DataFrame) -> DataFrame:
    """Per device, its newest item by store time (then date, time text); hourly rain NULL shows 0."""
    with_payload = items.filter(F.col(PAYLOAD).isNotNull())
    flat = flatten_items(with_payload).drop("ts")
    fields = ["received_at", "date", "time", *PAYLOAD_MEASURES]
    order = F.struct("received_at", "date", "time", *PAYLOAD_MEASURES)
    agg = flat.groupBy("device_id").agg(F.max_by(F.struct(*fields), order).alias("_n"))
    out = agg.select("device_id", *[F.col(f"_n.{c}").alias(c) for c in fields])
    return out.withColumn("rainfall1h", F.coalesce("rainfall1h", F.lit(0.0)))


def wind_compass(items: DataFrame) -> DataFrame:
    """Each distinct wind bearing seen, with its 16-point compass name."""
    d = items.select(F.col(f"{PAYLOAD}.windDirection").alias("direction")).filter(
        F.col("direction").isNotNull()
    ).distinct()
    return d.select("direction", compass_point("direction").alias("point"))


def station_lookup(items: DataFrame, stations: DataFrame) -> DataFrame:
    """Catalogue details per device seen; whether it shows data and can be requested."""
    devices = items.select(strip_ws("device_id").alias("device_id")).distinct()
    cat = stations.select(
        F.col("station_id").alias("device_id"), "name", "status",
        F.get("coordinates", 0).alias("latitude"), F.get("coordinates", 1).alias("longitude"),
        F.lit(True).alias("_matched"),
    )
    j = devices.join(cat, "device_id", "left")
    matched = F.col("_matched").isNotNull()
    return j.select(
        "device_id", matched.alias("in_catalogue"), "name", "status", "latitude", "longitude",
        (~matched | (F.col("status") != "development")).alias("shows_data"),
        (matched & (F.col("status") == "active")).alias("requestable"),
    )


def history_counts(items: DataFrame, as_of, windows=HISTORY_WINDOWS) -> DataFrame:
    """Points per device for each offered history window ending at ``as_of``."""
    end = _as_date(as_of)
    start = end - dt.timedelta(days=max(windows) - 1)
    sel = items.filter(
        F.col(PAYLOAD).isNotNull() & F.col(f"{PAYLOAD}.time").isNotNull()
        & date_window(_raw_date(), start, end)
    )
    age = F.datediff(F.lit(end), parse_iso_date(_raw_date()))
    per = distinct_items(sel).select(strip_ws("device_id").alias("device_id"), age.alias("_age"))
    counts = per.groupBy("device_id").agg(*[
        F.count(F.when(F.col("_age") < d, 1)).alias(str(d)) for d in windows
    ])
    long = counts.unpivot(["device_id"], [str(d) for d in windows], "days", "points")
    return long.select("device_id", F.col("days").cast("int"), "points").filter(F.col("points") > 0)
