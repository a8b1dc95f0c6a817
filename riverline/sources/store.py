"""The appended reading table: date-partitioned Parquet, first write wins.

Parquet has no transactional merge, so the table is append-only and every
append first removes the (station, time) keys it already holds. Repeating an
append therefore adds nothing, and a stored reading is never overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.session import new_work_dir

READING_STORE_SCHEMA = T.StructType([
    T.StructField("station_code", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("rain", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("date", T.DateType()),
])
KEY = ["station_code", "ts"]
# Dates that a filter names one by one.
MOST_DATES = 2000


class SchemaMismatchError(ValueError):
    """Raised instead of overwriting a table whose schema is not the expected one."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(jpath) and len(fs.listStatus(jpath)) > 0
    )


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_store(spark: SparkSession, path: str, schema: T.StructType = READING_STORE_SCHEMA) -> DataFrame:
    """Read a stored table, failing when its schema differs from ``schema``."""
    df = spark.read.parquet(path)
    if sorted(_shape(df.schema)) != sorted(_shape(schema)):
        raise SchemaMismatchError(f"table at {path} has schema {df.schema.simpleString()}")
    return df.select(*schema.fieldNames())


def on_dates_of(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of a table that lies on the dates of ``rows``.

    The dates are named in the filter, so of a table partitioned or sorted by ``date`` only
    their parts are read. Beyond ``MOST_DATES`` dates, all between the first and the last are.
    """
    dates = [r[0] for r in rows.select("date").dropna().distinct().limit(MOST_DATES + 1).collect()]
    if len(dates) <= MOST_DATES:
        return table.filter(F.col("date").isin(dates))
    first, last = rows.agg(F.min("date"), F.max("date")).first()
    return table.filter(F.col("date").between(first, last))


def append_new(
    spark: SparkSession, path: str, rows: DataFrame, key: list[str] = KEY,
    schema: T.StructType = READING_STORE_SCHEMA,
) -> None:
    """Append ``rows`` whose key the table lacks; create the table, partitioned by ``date``, when absent.

    ``rows`` must hold the table's columns; keys repeated inside ``rows``
    must already be resolved by the caller.
    """
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if _exists(spark, path):
        rows = stage(spark, rows, new_work_dir(spark, "append"))
        stored = on_dates_of(read_store(spark, path, schema), rows).select(*key)
        rows = rows.join(stored, key, "left_anti")
    write_dates(rows, path, "append")


def write_dates(rows: DataFrame, path: str, mode: str) -> None:
    """Write ``rows`` in a folder per ``date``.

    Rows of a date meet in a task first. Otherwise each task would leave a file in each folder, and
    their number would grow with the tasks times the dates.
    """
    rows.hint("rebalance", "date").write.mode(mode).partitionBy("date").parquet(path)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def child(path: str, name: str) -> str:
    return path.rstrip("/") + "/" + name if "://" in path else os.path.join(path, name)
