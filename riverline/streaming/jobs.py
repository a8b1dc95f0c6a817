"""Streaming jobs: feed ingest, current weather, river alerts.

Every query is checkpointed, so a stopped stream restarts where it left off.
Sinks are written from ``foreachBatch`` in a way that is safe to repeat: the
ingest appends only records its table lacks, and the dashboard states are
complete aggregates that overwrite their table. There is no watermark: a
late reading of any age is kept if its time is new, and an older item never
replaces a newer one because the state keeps the greatest by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.functions.bands import alert_band
from riverline.operators import ingest
from riverline.operators.readings import typed_lines
from riverline.session import new_work_dir
from riverline.sources import store
from riverline.sources.feed import parse_gauge_feed
from riverline.sources.tables import PAYLOAD_MEASURES, SCHEMAS
from riverline.sources.weather import PAYLOAD, flatten_items

APPENDED_SCHEMA = T.StructType([
    T.StructField("station_code", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("date", T.DateType()),
])


# Landed bytes that one batch takes in: each batch has a fixed cost, so a backlog of many small files shares few.
BATCH_BYTES = 1 << 30


def _source(spark: SparkSession, path: str, table: str, files_per_batch: int | None) -> DataFrame:
    """A file stream over a folder of landed Parquet files, or over one landed file."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not store._exists(spark, path + "/_SUCCESS") and _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def _run(query, once: bool):
    if once:
        query.awaitTermination()
    return query


def start_feed_ingest(
    spark: SparkSession, feed_path: str, known: DataFrame, target: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
):
    """Stream landed polls into ``target``, whose readings :func:`appended_readings` gives.

    A record of a time that ``known`` (a table sorted by date) lacks is appended with the key of its
    arrival, unless one that arrived no later is there. So polls may land in any order, and a
    replayed batch or a repeated poll adds nothing. Each batch reads only the dates of its own readings.
    """
    polls = _source(spark, feed_path, "feed_responses", files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        records = ingest.feed_candidates(parse_gauge_feed(batch))
        records = store.stage(spark, records, new_work_dir(spark, f"polls-{batch_id}"))
        fresh = ingest.unseen_readings(records, known)
        if store._exists(spark, target):
            held = store.on_dates_of(store.read_store(spark, target, APPENDED_SCHEMA), records)
            arrival = [F.struct(*[F.col(f"{side}.{c}") for c in ingest.ARRIVAL]) for side in ("h", "r")]
            same = (F.col("h.station_code") == F.col("r.station_code")) & (F.col("h.ts") == F.col("r.ts"))
            fresh = fresh.alias("r").join(held.alias("h"), same & (arrival[0] <= arrival[1]), "left_anti")
        store.write_dates(fresh.select(APPENDED_SCHEMA.fieldNames()), target, "append")

    writer = polls.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="15 minutes")
    return _run(writer.start(), once)


def appended_readings(spark: SparkSession, target: str) -> DataFrame:
    """The readings a feed stream has appended: per (gauge, time) the record that arrived first."""
    held = spark.createDataFrame([], APPENDED_SCHEMA)
    if store._exists(spark, target):
        held = store.read_store(spark, target, APPENDED_SCHEMA)
    return ingest.earliest_records(held).select("station_code", "ts", "level", "response_id")


def _overwrite_state(path: str, finish):
    def apply(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(path)

    return apply


def start_latest_weather(
    spark: SparkSession, items_path: str, target: str, checkpoint: str, once: bool = True,
    files_per_batch: int | None = None,
):
    """Keep one current-conditions row per station in ``target``."""
    items = _source(spark, items_path, "weather_items", files_per_batch).filter(F.col(PAYLOAD).isNotNull())
    flat = flatten_items(items).drop("ts")
    fields = ["received_at", "date", "time", *PAYLOAD_MEASURES]
    state = flat.groupBy("device_id").agg(
        F.max_by(F.struct(*fields), F.struct("received_at", "date", "time", *PAYLOAD_MEASURES)).alias("_n")
    )

    def finish(batch: DataFrame) -> DataFrame:
        out = batch.select("device_id", *[F.col(f"_n.{c}").alias(c) for c in fields])
        return out.withColumn("rainfall1h", F.coalesce("rainfall1h", F.lit(0.0)))

    writer = (state.writeStream.outputMode("complete").foreachBatch(_overwrite_state(target, finish))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), once)


def start_river_alerts(
    spark: SparkSession, lines_path: str, target: str, checkpoint: str, once: bool = True,
    files_per_batch: int | None = None,
):
    """Keep each gauge's current level in state; ``target`` holds gauges not in the normal band."""
    lines = _source(spark, lines_path, "gauge_history", files_per_batch)
    t = typed_lines(lines).filter(F.col("ts").isNotNull() & F.col("level").isNotNull())
    state = t.groupBy("station_code").agg(
        F.max_by(F.struct("level", "ts"), F.struct("ts", "line_no")).alias("_l")
    )

    def finish(batch: DataFrame) -> DataFrame:
        out = batch.select("station_code", F.col("_l.level").alias("level"), F.col("_l.ts").alias("level_time"))
        out = out.withColumn("alert", alert_band("level", "dashboard"))
        return out.filter(F.col("alert") != "normal")

    writer = (state.writeStream.outputMode("complete").foreachBatch(_overwrite_state(target, finish))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), once)
