"""Exact top-k inner-product search over vectors bucketed by length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverline.llm.storage import read, stored
from riverline.llm.vectors import matrix, usable
from riverline.session import ship_package

QUERIES_PER_BLOCK = 2048
PROBES = 1024
BUCKET_ROWS = 2048
#: Local cosine threshold from which a bucket is pruned by a coordinate instead of by length.
BY_COORDINATE = 0.5
FOUND = "query_id long, vec_id long, score long"


def bucket_hits(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of one bucket for each query, where they reach the query's floor.

    A query's floor, its length and the bucket's greatest length give a local
    cosine threshold. Above 1 the bucket holds nothing for the query. High
    thresholds bound the query's largest coordinate in every hit, low ones
    bound the length of a hit; what remains is verified by its product.
    """
    lengths, own = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where(own > 0, floors / (own * max(lengths.max(), 1e-300)), np.where(floors > 0, np.inf, -np.inf))
        shortest = np.where(own > 0, floors / own, -np.inf) * (1 - 1e-9)
    directions = rows / np.maximum(lengths, 1e-300)[:, None]
    scores = np.full((len(queries), len(rows)), -np.inf)
    sharp = np.flatnonzero((local >= BY_COORDINATE) & (local <= 1 + 1e-9))
    for q in sharp:
        at = int(np.argmax(np.abs(queries[q])))
        part, cosine = queries[q, at] / own[q], min(local[q], 1.0)
        spread = np.sqrt(max(0.0, 1 - part**2) * (1 - cosine**2)) + 1e-7
        # A direction within the threshold of the query keeps near its coordinate, on the side of the query's sign.
        near = directions[:, at] * np.sign(part) >= abs(part) * cosine - spread
        hits = np.flatnonzero(near)
        scores[q, hits] = rows[hits] @ queries[q]
    flat = np.flatnonzero(local < BY_COORDINATE)
    if len(flat):
        long = np.flatnonzero(lengths >= shortest[flat].min())
        scores[np.ix_(flat, long)] = queries[flat] @ rows[long].T
    scores[scores < floors[:, None]] = -np.inf
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(rows) > k:
        scores[scores < np.partition(scores, -k, axis=1)[:, -k][:, None]] = -np.inf
    q, r = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[r], -scores[q, r], q))
    q, r = q[order], r[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    q, r = q[place < k], r[place < k]
    return query_ids[q], ids[r], scores[q, r]


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector`` (whole numbers as doubles, all of one
    dimension, products below 2**53). A query never finds its own ``vec_id``.
    Ties go to the smaller ``vec_id``; with fewer rows, all are returned.
    Queries are taken in blocks, each sent to all tasks; the longest vectors
    are searched first and give every query a floor for its other hits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    ranged = stored(vectors.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id"), "vectors-by-length")
    probes = ranged.orderBy(F.desc("length"), "vec_id").limit(PROBES).toArrow()
    blocks = -(-queries.count() // QUERIES_PER_BLOCK)
    found = [spark.createDataFrame([], FOUND)]
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow()
        if not len(asked):
            continue
        ids, wanted = asked["vec_id"].to_numpy(), matrix(asked["vector"])
        products = wanted @ matrix(probes["vector"]).T
        products[ids[:, None] == probes["vec_id"].to_numpy()[None, :]] = -np.inf
        floors = np.partition(products, -k, axis=1)[:, -k] if products.shape[1] >= k else np.full(len(ids), -np.inf)
        shared = spark.sparkContext.broadcast((ids, wanted, floors))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), BUCKET_ROWS):
                    part = batch.slice(at, BUCKET_ROWS)
                    hits = bucket_hits(part.column(0).to_numpy(), matrix(part.column(1)), *shared.value, k)
                    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in hits], ["query_id", "vec_id", "score"])

        found.append(stored(ranged.select("vec_id", "vector").mapInArrow(search, FOUND), "bucket-hits"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest integer inner product for every vector whose id is divisible by 50."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = stored(read(spark, folder, "embeddings").where(usable("embedding")).select("vec_id", scaled.alias("vector")), "scaled-vectors")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
