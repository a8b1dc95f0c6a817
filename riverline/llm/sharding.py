"""Deal documents into shards that are balanced in bytes, words and rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm.mixing import word_count
from riverline.llm.running import running_total
from riverline.llm.storage import read, stored
from riverline.session import ship_package

SHARDS = 16
#: Groups within a factor of two in size are dealt in blocks of about so many; where there are fewer, they are placed before the others.
GROUPS_PER_BLOCK = 2000
DEALT = ["doc_id", "size", "text_crc32", "row_key", "shard"]
LOADS = ["size", "words", "rows"]
WEIGHTS = np.array([1.0, 0.3, 0.1])


def place_groups(demand: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Bin of each group: largest groups first, each where its weighted dot product with the residual capacity is highest.

    ``demand`` is (groups, dimensions) and ``room`` (bins, dimensions), both
    in shares of the totals. ``room`` is used up in place.
    """
    chosen = np.empty(len(demand), np.int64)
    for i in np.argsort(-demand.max(axis=1), kind="stable"):
        at = int(np.argmax(room @ (WEIGHTS * demand[i])))
        room[at] -= demand[i]
        chosen[i] = at
    return chosen


def deal_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give each row of ``docs`` a ``shard``, keeping rows of one group together.

    ``docs`` has ``doc_id``, ``row_key``, ``group_key``, ``text_crc32``,
    ``size`` and ``words``. Groups are classed by size. Classes of few groups,
    which hold all large ones, are placed first, and split by row only where a
    group exceeds a whole shard. The other classes are dealt into blocks, and
    each block fills the shards in proportion to the room that is left.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.withColumn("rows", F.lit(1).cast("long"))
    sums = [F.sum(x).alias(x) for x in LOADS]
    groups = stored(docs.groupBy("group_key").agg(*sums), "text-groups")
    first = groups.agg(*sums).first()
    totals = np.array([max(first[x] or 0, 1) for x in LOADS], float)
    share = F.greatest(*[F.col(x) / float(t) for x, t in zip(LOADS, totals, strict=True)])
    groups = groups.withColumn("share", share).withColumn("class", F.floor(F.log2("share")).cast("int"))
    counts = groups.groupBy("class").count().collect()
    blocks = {r["class"]: r["count"] // GROUPS_PER_BLOCK for r in counts if r["count"] >= GROUPS_PER_BLOCK}
    # At most 3 * shards groups can exceed a shard.
    over = groups.where(F.col("share") > 1 / shards).select("group_key", F.ceil(F.col("share") * shards).cast("int")).collect()
    parts = spark.createDataFrame([tuple(x) for x in over], "large_key long, parts int")
    split = docs.join(F.broadcast(parts), docs["group_key"] == parts["large_key"], "left")
    split = split.withColumn("part", F.coalesce(F.pmod("row_key", "parts"), F.lit(0)).cast("int"))
    pieces = split.where("parts is not null").groupBy("group_key", "part").agg(*sums)
    whole = groups.where(F.col("share") <= 1 / shards)
    in_blocks = F.col("class").isin(list(blocks))
    units = whole.where(~in_blocks).select("group_key", F.lit(0).alias("part"), *LOADS).unionByName(pieces).orderBy("group_key", "part").toPandas()
    room = np.full((shards, len(LOADS)), 1 / shards)
    placed = units[["group_key", "part"]].assign(put=place_groups(units[LOADS].to_numpy(float) / totals, room))
    places = spark.createDataFrame(list(placed.itertuples(index=False, name=None)), "put_key long, put_part int, put int")
    left = np.maximum(room, 1e-12)
    left = left / left.sum(axis=0)

    def fill(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("group_key")
        loads = block[LOADS].to_numpy(float)
        # Each block takes the shards in an order of its own, so that what is uneven in the blocks does not add up.
        turn = np.random.default_rng(int(block["block"].iloc[0])).permutation(shards)
        own = turn[place_groups(loads / np.maximum(loads.sum(axis=0), 1), left[turn])]
        return pd.DataFrame({"filled_key": block["group_key"], "shard": own.astype(np.int32)})

    count = F.coalesce(*[F.when(F.col("class") == c, n) for c, n in blocks.items()], F.lit(1))
    light = whole.where(in_blocks).withColumn("block", F.pmod(F.xxhash64("group_key"), count))
    filled = light.groupBy("class", "block").applyInPandas(fill, "filled_key long, shard int")
    met = split.join(F.broadcast(places), (F.col("group_key") == F.col("put_key")) & (F.col("part") == F.col("put_part")), "left")
    put = met.where("put is not null").withColumnRenamed("put", "shard")
    return put.select(*DEALT).unionByName(met.where("put is null").join(filled, F.col("group_key") == F.col("filled_key")).select(*DEALT))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every row of ``docs`` (``doc_id``, ``text``); sizes of the shards are near equal.

    A row's size is its UTF-8 bytes plus 1. Equal texts share a shard, save
    for groups too large for one. A null text counts as an empty one. Rows
    that repeat each get a slot; an empty table gives an empty table.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(
        docs.select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("row_key"),
            F.xxhash64(text).alias("group_key"),
            F.crc32(text).alias("text_crc32"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            word_count(text).alias("words"),
        ),
        "document-loads",
    )
    dealt = stored(deal_shards(sized, shards), "dealt-documents").withColumn("one", F.lit(1).cast("long")).withColumn("all", F.lit(0))
    return running_total(dealt, ["shard"], "one", "all", "row_key", "slot").drop("one", "all", "row_key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = shard_documents(read(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
