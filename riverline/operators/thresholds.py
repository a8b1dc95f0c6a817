"""Alert thresholds that fit each gauge's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverline.functions.bands import DASHBOARD_PROFILE
from riverline.operators.levels import settled_levels

# The gauge that the fixed dashboard thresholds were set for.
MODEL_GAUGE = "017-HYDKOVARANMUZHI"
NAMES = ("watch", "warning", "critical")
# Levels are ranked in bands of this height, in metres.
BAND = 0.1


def level_counts(readings: DataFrame) -> DataFrame:
    """How often each gauge has shown each level."""
    return settled_levels(readings).groupBy("station_code", "level").agg(F.count(F.lit(1)).alias("n"))


def calibrate_alert_thresholds(counts: DataFrame, model_gauge: str = MODEL_GAUGE) -> DataFrame:
    """Thresholds that each gauge stays below as often as the model gauge stays below the dashboard's.

    ``counts`` comes from :func:`level_counts` and is read several times. A threshold is null where the
    model gauge has no readings or never reaches its own.

    A gauge's levels are ranked band by band: the table of bands tells
    which one holds the wanted rank, and only the levels in that one are sorted.
    """
    below = [F.coalesce(F.sum(F.when(F.col("level") < t, F.col("n"))), F.lit(0)).alias(n)
             for n, t in zip(NAMES, DASHBOARD_PROFILE, strict=True)]
    model = counts.filter(F.col("station_code") == model_gauge).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), *below).first()
    totals = counts.groupBy("station_code").agg(F.sum("n").alias("readings"))

    def rank(name: str):
        if model[name] == model["all"]:
            return F.lit(None).cast("long")
        # Decimals hold the product of two counts, which may pass 64 bits.
        return F.expr(f"{model[name]}BD * cast(readings as decimal(18, 0)) div {model['all']}BD") + 1

    wanted = totals.select("station_code", "readings", F.inline(F.array(*[
        F.struct(F.lit(n).alias("name"), rank(n).alias("rank")) for n in NAMES])))
    banded = counts.withColumn("band", F.floor(F.col("level") / BAND))
    upward = Window.partitionBy("station_code").orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    bands = banded.groupBy("station_code", "band").agg(F.sum("n").alias("held")).withColumn("upto", F.sum("held").over(upward))
    placed = wanted.join(bands, "station_code").filter(F.col("rank").between(F.col("upto") - F.col("held") + 1, F.col("upto")))
    placed = placed.withColumn("rank", F.col("rank") - F.col("upto") + F.col("held")).select("station_code", "band", "name", "rank")
    within = Window.partitionBy("station_code", "band").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    ranked = banded.withColumn("upto", F.sum("n").over(within))
    levels = ranked.join(placed, ["station_code", "band"]).filter(F.col("rank") <= F.col("upto"))
    found = levels.groupBy("station_code").agg(*[F.min(F.when(F.col("name") == n, F.col("level"))).alias(n) for n in NAMES])
    return totals.join(found, "station_code", "left").select("station_code", "readings", *NAMES)
