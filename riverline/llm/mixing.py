"""Mix document sources to target shares by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.llm.running import running_total
from riverline.llm.storage import read, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (1, 2, 3)
MOST_COPIES = 3
#: Expected copies are whole multiples of one part in 2**24, so that their sums are exact in any order.
UNIT_BITS = 24


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycle_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Weigh the sources in code-point order, nulls last, by repeating ``cycle``."""
    ranked = sources.select("source").orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    rows = ranked.map(lambda x: (x[0][0], float(cycle[x[1] % len(cycle)])))
    schema = T.StructType([T.StructField("source_name", T.StringType()), T.StructField("weight", T.DoubleType())])
    weights = sources.sparkSession.createDataFrame(rows, schema)
    return sources.join(weights, sources["source"].eqNullSafe(weights["source_name"])).drop("source_name")


def target_sizes(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target``: each source's share by weight of the total of ``source_size``.

    No target exceeds ``most`` times its source's size; what lies above is
    shared again by weight among the others until no target is above.
    """
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.lit(level) * F.col("weight") >= limit
        held, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        raised = (total - held) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))


def mix_sources(docs: DataFrame, seed: int = 7, cycle: tuple[int, ...] = WEIGHT_CYCLE, most: int = MOST_COPIES) -> DataFrame:
    """Say for each row how many copies the mix takes, so that sources reach their target shares.

    ``docs`` has ``row_key`` (long), ``source`` and ``size`` (long); other
    columns stay, but those named like an added one are replaced. Each row expects target / source size copies. The expected
    copies are summed along each source in the order of size, one random
    offset per source is added, and a row is taken once for each whole number
    that its stretch of the sum crosses. Along the order of size, the taken
    size stays within about one large document of the target. Adds
    ``source_size``, ``target`` and ``copies`` (0 to ``most``).

    A null source is a source; rows of size 0 are sampled like others; a
    source of size 0 has target 0 and is not taken; equal rows are each
    sampled; an empty table gives an empty table.
    """
    docs = docs.drop("source_size", "target", "copies")
    sizes = stored(docs.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = stored(target_sizes(stored(cycle_weights(sizes, cycle), "source-weights"), most), "source-targets")
    targets = targets.withColumn(
        "_expected",
        F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * 2**UNIT_BITS)).otherwise(0).cast("long"),
    ).withColumn("_offset", F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(2**UNIT_BITS)))
    named = targets.withColumnRenamed("source", "_source").drop("weight")
    rows = docs.join(named, docs["source"].eqNullSafe(named["_source"])).drop("_source")
    rows = rows.withColumn("_size_class", F.floor(F.log2(F.col("size") + 1) * 4).cast("int"))
    summed = running_total(rows, ["source"], "_expected", "_size_class", "row_key", "_before")
    start = F.col("_before") + F.col("_offset")
    crossed = F.shiftright(start + F.col("_expected"), UNIT_BITS) - F.shiftright(start, UNIT_BITS)
    return summed.withColumn("copies", crossed.cast("int")).drop("_expected", "_offset", "_size_class", "_before")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents, its sources weighing 1, 2 and 3 in turn, takes from each document."""
    docs = read(spark, folder, "documents")
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("row_key")),
        "document-sizes",
    )
    mixed = mix_sources(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them (up to ``MOST_COPIES`` times), with all their columns.

    Rows with equal ``doc_id``, ``text`` and ``source`` are drawn together and weigh as much as all of
    them. A null text has size 0 and is sampled like others; an empty table gives an empty table.
    """
    # Hashes pass over nulls, so the key also says whether the text is one.
    key = F.xxhash64("doc_id", F.col("text").isNull(), "text", "source").alias("row_key")
    row = docs.select(F.struct(*docs.columns).alias("row"), key)
    sizes = docs.select(key, "source", word_count(F.col("text")).alias("size"))
    joint = stored(sizes.groupBy("row_key", "source").agg(F.sum("size").alias("size")), "document-sizes")
    taken = stored(mix_sources(joint).where("copies > 0").select("row_key", "copies"), "taken-copies")
    repeated = row.join(taken, "row_key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
