"""Landed weather telemetry items: flattened, typed, with clean device ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverline.functions.parsing import parse_payload_time, strip_ws
from riverline.sources.tables import PAYLOAD_MEASURES

PAYLOAD = "data.decoded_payload"


def distinct_items(items: DataFrame) -> DataFrame:
    """Items delivered twice are identical rows; keep one of each."""
    return items.dropDuplicates()


def flatten_items(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Device id without surrounding white space (case kept), payload texts, time, measures and the columns to ``keep``."""
    cols = [
        strip_ws("device_id").alias("device_id"),
        "received_at",
        F.col(f"{PAYLOAD}.date").alias("date"),
        F.col(f"{PAYLOAD}.time").alias("time"),
        parse_payload_time(F.col(f"{PAYLOAD}.date"), F.col(f"{PAYLOAD}.time")).alias("ts"),
    ] + [F.col(f"{PAYLOAD}.{m}").alias(m) for m in PAYLOAD_MEASURES]
    return items.select(*cols, *keep)


def read_weather(items: DataFrame) -> DataFrame:
    """One typed row per distinct landed item."""
    return flatten_items(distinct_items(items))
