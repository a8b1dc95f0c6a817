"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverline.llm.storage import stored


def _star(pairs: DataFrame) -> DataFrame:
    """Hang every ``v`` and its ``u`` on the smallest member of ``u``'s neighbourhood."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    hung = pairs.join(least, "u")
    return hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node that ``links`` (``u``, ``v``) name.

    A large-star step hangs each node's larger neighbours on its smallest
    one, a small-star step its smaller neighbours; both keep components as
    they are, and when neither changes a link, every node hangs on the
    smallest of its component. Links in either direction, repeated links and
    links of a node with itself are fine. Every step is a join and an
    aggregate, so no component is gathered in one place.
    """

    def settle(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        kept = stored(pairs.where("u > v").distinct(), "component-links")
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    nodes = links.select(F.col("u").alias("node")).union(links.select(F.col("v").alias("node"))).distinct()
    edges, state = settle(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, new = settle(_star(large))
        if new == state:
            break
        state = new
    return nodes.join(edges.withColumnRenamed("u", "node"), "node", "left").select("node", F.coalesce("v", "node").alias("component"))
