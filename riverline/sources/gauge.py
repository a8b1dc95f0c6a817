"""Gauge history lines: read by column name, with required and optional columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


REQUIRED_COLUMNS = ("date_level", "level")
OPTIONAL_COLUMNS = ("rain", "date_rain")
LINE_COLUMNS = ("line_no", "station_code", "date_level", "level", "rain", "date_rain")


class MissingColumnError(ValueError):
    """Raised when a gauge history input lacks a required column."""


def select_gauge_lines(raw: DataFrame) -> DataFrame:
    """Select gauge history columns by name, as stored text.

    The level and its time are required; the rain columns are optional and
    read as NULL when absent. Column position never matters.
    """
    present = set(raw.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise MissingColumnError(
            "gauge history lacks required column(s): " + ", ".join(missing)
        )
    cols = []
    for name in LINE_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast("bigint" if name == "line_no" else "string").alias(name))
        elif name == "line_no":
            # Arrival order for inputs without a line number: stable within a scan.
            cols.append(F.monotonically_increasing_id().alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return raw.select(*cols)


def read_gauge_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read gauge history lines from Parquet or headed CSV files, all values as text."""
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return select_gauge_lines(raw)
