"""How far the word use of each source lies from that of the other sources and of its language.

The comparison is a cube of two axes of sources and one of terms. Each task
owns a cell, a block of sources against another over a block of terms, and
gets copies of the counts that fall into it. Its partial divergences are then
summed along the axis of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverline.llm.storage import read, stored
from riverline.llm.terms import bytes_but, text_words

TERM = bytes_but([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
HELD_WORDS = 1_000_000
# Mean size of a block on each axis of the cube.
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 48, 4096
SCALE = 1_000_000_000


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For runs of texts: each source's terms with their occurrences and documents, and a null term for the source itself."""
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"])
        labels = [tuple(g.values()) for g in groups.to_pylist()]
        numbers = {label: i for i, label in enumerate(dict.fromkeys(labels))}
        group = np.array([numbers[label] for label in labels], np.int64)
        names = [pa.array(list(c), pa.string()) for c in zip(*numbers, strict=True)]
        nothing = pa.array([0] * len(numbers), pa.int64())
        yield _batch(names, np.arange(len(numbers)), pa.nulls(len(numbers), pa.string()), nothing, nothing)
        waiting: list[tuple[pa.Array, np.ndarray]] = []
        for first, _, offsets, words, starts in text_words(batch["text"], TERM):
            waiting.append((words, first + np.searchsorted(offsets, starts, side="right") - 1))
            if sum(len(w) for w, _ in waiting) >= HELD_WORDS:
                yield _batch(names, *_summed(waiting, group))
                waiting = []
        if waiting:
            yield _batch(names, *_summed(waiting, group))


def _batch(names: list[pa.Array], group: np.ndarray, term: pa.Array, n: pa.Array, docs: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*[c.take(pa.array(group)) for c in names], term, n, docs],
                                      ["lang", "source", "term", "n", "docs"])


def _summed(parts: list[tuple[pa.Array, np.ndarray]], group: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array, pa.Array]:
    coded = pa.concat_arrays([w for w, _ in parts]).dictionary_encode()
    size = max(1, len(coded.dictionary))
    document = np.concatenate([d for _, d in parts])
    in_document, times = np.unique(document * size + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
    keys, at, docs = np.unique(group[in_document // size] * size + in_document % size, return_inverse=True, return_counts=True)
    n = np.bincount(at, weights=times, minlength=len(keys)).astype(np.int64)
    return keys // size, coded.dictionary.take(pa.array(keys % size)).cast(pa.string()), pa.array(n), pa.array(docs)


def _share(count: str | Column, total: str, terms: str) -> Column:
    """1 + the smoothed share of a count in billionths, rounded down; exact for counts below 10**16."""
    value, n, v = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    over = (value.cast("decimal(17,0)") + 2) * F.lit(SCALE).cast("decimal(10,0)")
    under = n.cast("decimal(17,0)") + 2 * v.cast("decimal(17,0)")
    return F.when(under > 0, 1 + F.call_function("div", over, under)).otherwise(F.lit(1)).cast("long")


def _cell(rows: pa.Table) -> pa.Table:
    """Partial divergences of the pairs of sources that meet in one cell of the cube."""
    rows = rows.combine_chunks()
    one, other, part = (rows[c][0].as_py() for c in ("one", "other", "part"))
    sources = rows.filter(pc.is_null(rows["term"]))
    used = rows.filter(pc.is_valid(rows["term"]))
    names, unmet, block = (sources[c].to_numpy() for c in ("source", "p", "block"))
    terms = pc.dictionary_encode(used["term"].combine_chunks())
    shares = np.repeat(unmet[:, None], len(terms.dictionary), axis=1)
    at = pc.index_in(used["source"], value_set=sources["source"]).to_numpy()
    shares[at, terms.indices.to_numpy(zero_copy_only=False)] = used["p"].to_numpy()
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
    values = np.zeros((len(left), len(right)), np.int64)
    # Terms that neither source has differ by the same amount; they are counted once, in the first part.
    unseen = (sources["terms"][0].as_py() if part == 0 else 0) - shares.shape[1]
    for row, i in enumerate(left):
        alike = (unmet[i] - unmet[right]) ** 2 // (unmet[i] + unmet[right])
        values[row] = ((shares[i] - shares[right]) ** 2 // (shares[i] + shares[right])).sum(axis=1) + alike * unseen
    a, b = np.repeat(left, len(right)), np.tile(right, len(left))
    apart = a != b
    a, b, value = a[apart], b[apart], values.ravel()[apart]
    if one != other:
        a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(value, 2)
    lang = pa.array([rows["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": pa.array(names[a], pa.string()), "item": pa.array(names[b], pa.string()), "value": value})


def source_divergence(docs: DataFrame, least: int = 10, most: int = 10) -> DataFrame:
    """Rank, for each source within a language, the other sources by distance and the terms it overuses.

    ``docs`` has ``text``, ``lang`` and ``source``. Terms are runs of letters
    with ASCII capitals lowered; a language keeps those in at least ``least``
    of its documents. The smoothed share p of a term, in billionths, is
    compared by (p - q)² / (p + q), rounded down; all arithmetic is exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair`` each other source of the language is an item, and its
    value the sum over all kept terms. In part ``term`` the items are up to ``most`` kept
    terms that the source uses more than its language does.

    Null texts, languages and sources are empty ones. Repeated rows count each time. A source
    without terms is compared too. An empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    met = texts.mapInArrow(_counts, "lang string, source string, term string, n long, docs long")
    met = stored(met.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "source-terms")
    kept = stored(
        met.filter(F.col("term").isNotNull()).groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("_docs")).filter(F.col("_docs") >= least).drop("_docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    used = stored(met.drop("docs").join(kept, ["lang", "term"]), "used-terms")

    none = F.lit(0).cast("long")
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = met.filter(F.col("term").isNull()).select("lang", "source")
    blocks = sources.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCES_PER_BLOCK).alias("blocks"))
    sources = stored(
        sources.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").join(blocks, "lang")
        .fillna(0, ["total", "lang_total", "terms"])
        .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS_PER_BLOCK)))
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks")), "sources")
    used = used.join(sources, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))

    slices = used.select("lang", "source", "term", "p", "terms", "block", "blocks", F.pmod(F.xxhash64("term"), "parts").alias("part"))
    whole = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), _share(none, "total", "terms").alias("p"),
                           "terms", "block", "blocks", F.explode(F.sequence(none, F.col("parts") - 1)).alias("part"))
    cells = slices.unionByName(whole).withColumn("_with", F.explode(F.sequence(none, F.col("blocks") - 1))).select(
        "lang", "source", "term", "p", "terms", "block", "part",
        F.least("block", "_with").alias("one"), F.greatest("block", "_with").alias("other"))
    pairs = cells.groupBy("lang", "one", "other", "part").applyInArrow(_cell, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    more = used.withColumn("q", _share("lang_n", "lang_total", "terms")).filter(F.col("p") > F.col("q"))
    gap = F.col("p") - F.col("q")
    over = more.select("lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("p") + F.col("q")).alias("value"))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [pairs.withColumn("rank", order).withColumn("part", F.lit("pair")),
              over.withColumn("rank", order).filter(F.col("rank") <= most).withColumn("part", F.lit("term"))]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of every source of the documents."""
    return source_divergence(read(spark, folder, "documents"))
