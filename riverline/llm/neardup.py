"""Find near-duplicate documents by MinHash banding, with every link confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm.components import connected_components
from riverline.llm.storage import read, stored
from riverline.llm.words import distinct_shingles, mixed, shingle_hashes, text_slices, word_hashes
from riverline.session import ship_package

PERCENT = 80
#: A pair at a similarity of 0.8 shares no band with a probability of (1 - 0.8 ** 5) ** 44, below 1 in 30 million.
BANDS, ROWS = 44, 5
#: Signature similarity from which two documents may belong together, and from which one speaks for the other.
MAY_LINK, STANDS_FOR = 0.45, 0.8
DOCS_PER_PART, ROWS_PER_TASK = 256, 512
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"
LINKS = "u long, v long"


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, fingerprint, signature and band keys of each text's set of ``words``-word shingles."""
    ship_package(docs.sparkSession)
    rng = np.random.default_rng(5)
    times = rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    plus = rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
    places = rng.integers(1, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                hashes, begins = shingle_hashes(*word_hashes(data, offsets), words)
                full = np.flatnonzero(np.diff(begins))
                count = len(begins) - 1
                sizes, prints = np.zeros(count, np.int64), np.zeros((2, count), np.uint64)
                for i in full:
                    own = np.unique(hashes[begins[i] : begins[i + 1]])
                    sizes[i], prints[0, i], prints[1, i] = len(own), own.sum(), mixed(own).sum()
                minima = np.zeros((count, BANDS * ROWS), np.uint64)
                if len(full):
                    for k in range(BANDS * ROWS):
                        minima[full, k] = np.minimum.reduceat(hashes * times[k] + plus[k], begins[full])
                keys = mixed((minima.reshape(count, BANDS, ROWS) * places).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                marks = (mixed(minima) & np.uint64(255)).astype(np.uint8)
                listed = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, count),
                        pa.array(sizes),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        pa.array([x.tobytes() for x in marks], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(listed), pa.array(keys[full].ravel())),
                    ],
                    [x.split()[0] for x in SKETCH.split(", ")],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCH)


def _agreement(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``agreement``, the share of equal signature places, to pairs of ``doc`` and ``head``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(len(batch), -1) for i in (2, 3))
            same = (a == b).mean(axis=1) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(same)], ["doc", "head", "agreement"])

    own = marks.select(F.col("doc_id").alias("doc"), F.col("signature").alias("own"))
    other = marks.select(F.col("doc_id").alias("head"), F.col("signature").alias("other"))
    return pairs.join(own, "doc").join(other, "head").select("doc", "head", "own", "other").mapInArrow(compare, "doc long, head long, agreement double")


def similar_signatures(buckets: DataFrame, marks: DataFrame) -> DataFrame:
    """Links between documents of one bucket whose signatures agree, over all pairs of a bucket.

    Large buckets are cut into blocks and every two blocks meet in a task.
    As in :func:`confirmed_links`, a task gives fewer links than documents.
    """
    sizes = buckets.groupBy("band").agg(F.ceil(F.count("*") / DOCS_PER_PART).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc"), "blocks").cast("int")
    other = buckets.join(sizes, "band").withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = other.select("doc", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    rows = units.join(marks.select(F.col("doc_id").alias("doc"), "signature"), "doc")

    def compare(table: pa.Table) -> pa.Table:
        def labels(signatures: pa.ChunkedArray) -> np.ndarray:
            codes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(signatures), -1)
            alike = np.stack([(codes == own).mean(axis=1) >= MAY_LINK for own in codes])
            return smallest_reached(alike)

        return unit_links(table, "signature", labels)

    return _in_bins(rows, compare)


def candidate_clusters(texts: DataFrame) -> DataFrame:
    """``node`` and ``component``: clusters that hold both ends of every link, from band keys and signatures.

    The smallest document of a band's bucket is its head. A member whose
    signature agrees with the head's well enough joins the head's cluster.
    Where all members do, the bucket is settled. Elsewhere those leave that are
    so close to the head that their own links reach its cluster too, and the
    others meet a new head. When that no longer halves what is left, all
    pairs of each bucket are compared.
    """
    buckets = stored(texts.select(F.col("doc_id").alias("doc"), F.explode("bands").alias("band")), "band-keys")
    links, left = texts.sparkSession.createDataFrame([], LINKS), None
    while True:
        heads = stored(buckets.groupBy("band").agg(F.min("doc").alias("head"), F.count("*").alias("n")).where("n > 1"), "bucket-heads")
        before, left = left, heads.agg(F.sum("n")).first()[0] or 0
        if before is not None and 2 * left > before or not left:
            break
        members = stored(buckets.join(heads.drop("n"), "band").where("doc != head"), "bucket-members")
        agreement = stored(_agreement(members.select("doc", "head").distinct(), texts), "signature-agreement")
        links = links.union(agreement.where(F.col("agreement") >= MAY_LINK).select(F.col("doc").alias("u"), F.col("head").alias("v")))
        compared = members.join(agreement.where(F.col("agreement") < STANDS_FOR), ["doc", "head"])
        unsettled = compared.where(F.col("agreement") < MAY_LINK).select("band").distinct()
        buckets = stored(compared.join(unsettled, "band").select("doc", "band"), "band-keys")
    if left:
        rest = buckets.join(heads.select("band"), "band")
        links = links.union(stored(similar_signatures(rest, texts), "similar-signatures"))
    return connected_components(links)


def smallest_reached(link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest index reachable."""
    labels = np.arange(len(link))
    while True:
        new = np.minimum(labels, np.where(link, labels, len(link)).min(axis=1))
        if (new == labels).all():
            return labels
        labels = new


def unit_links(table: pa.Table, value: str, labels: Callable[[pa.ChunkedArray], np.ndarray]) -> pa.Table:
    """Tie each document of ``table`` to the smallest one that it reaches within its ``unit``."""
    table = table.sort_by([("unit", "ascending"), ("doc", "ascending")])
    units, ids = table["unit"].to_numpy(), table["doc"].to_numpy()
    starts = np.concatenate([[0], np.flatnonzero(units[1:] != units[:-1]) + 1, [len(units)]])
    u, v = [], []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        reached = labels(table[value].slice(a, b - a)) if b - a > 1 else np.zeros(1, int)
        tied = np.flatnonzero(reached != np.arange(b - a))
        u.append(ids[a + tied])
        v.append(ids[a + reached[tied]])
    return pa.table({"u": np.concatenate(u), "v": np.concatenate(v)})


def _in_bins(rows: DataFrame, function: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Apply ``function`` to tables of whole units, many small units to a table."""
    rows = stored(rows, "compared-units")
    bins = -(-rows.count() // ROWS_PER_TASK) or 1
    return rows.withColumn("_bin", F.pmod("unit", F.lit(bins))).groupBy("_bin").applyInArrow(function, LINKS)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index reachable by links; a link needs 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.array([[sizes[0], 0], [0, sizes[1]]])
        shared[0, 1] = shared[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(codes, kind="stable")
        codes, owners = codes[order], owners[order]
        shared = np.zeros((len(sets), len(sets)))
        step = max(1, 4_000_000 // len(sets))
        for at in range(0, len(values), step):
            a, b = np.searchsorted(codes, [at, at + step])
            has = np.zeros((len(sets), min(step, len(values) - at)), np.float32)
            has[owners[a:b], codes[a:b] - at] = 1
            shared += has @ has.T
    return smallest_reached(100 * shared >= percent * (sizes[:, None] + sizes - shared))


def confirmed_links(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each ``unit`` of ``rows`` (``unit``, ``doc``, ``text``), confirmed on whole sets.

    One link ties each document to the smallest one that it reaches inside
    its unit, so a unit gives fewer links than it has documents.
    """

    def labels(texts: pa.ChunkedArray) -> np.ndarray:
        sets: list[np.ndarray] = []
        for chunk in texts.chunks:
            for _, data, offsets in text_slices(chunk):
                sets += distinct_shingles(data, offsets, words)
        return linked_sets(sets, percent)

    return _in_bins(rows, lambda table: unit_links(table, "text", labels))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Size of the shingle set, component and kept mark of each row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space and compared with ASCII capitals
    lowered. Two documents are linked when their sets of ``words``-word
    shingles have a Jaccard similarity of at least ``percent`` in a hundred.
    ``component_id`` is the smallest ``doc_id`` reachable by links, and that
    document is kept. Equal sets count as one document until the end. A
    shorter text is one shingle; texts without words link with nothing.

    Banding and signatures give clusters that hold both ends of every link.
    Each cluster is then confirmed exactly in parts, its first document
    standing in every part; documents of a large cluster that reached no link
    to it are afterwards compared with all of its parts.
    """
    sketched = stored(sketches(docs, words), "text-sketches")
    firsts = sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    texts = stored(sketched.join(firsts, ["set_a", "set_b", "doc_id"]).dropDuplicates(["doc_id"]).drop("n_shingles"), "distinct-sketches")
    clusters = stored(candidate_clusters(texts).select(F.col("node").alias("doc"), F.col("component").alias("cluster")), "candidate-clusters")
    parts = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / DOCS_PER_PART).cast("int").alias("parts"))
    placed = clusters.join(parts, "cluster").withColumn(
        "part",
        F.explode(F.when(F.col("doc") == F.col("cluster"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc"), "parts").cast("int")))),
    )
    placed = stored(placed, "cluster-parts")
    named = docs.select(F.col("doc_id").alias("doc"), "text")
    units = placed.select("doc", F.xxhash64("cluster", "part").alias("unit")).join(named, "doc")
    links = stored(confirmed_links(units, words, percent), "confirmed-links")
    components = stored(connected_components(links), "components")

    large = placed.where("parts > 1").join(components.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    main = large.where("doc = cluster").select("cluster", F.col("component").alias("main")).distinct()
    apart = stored(large.join(main, "cluster").where("component != main").select("cluster", "doc", "parts"), "unlinked-documents")
    if not apart.isEmpty():
        blocks = apart.groupBy("cluster").agg(F.ceil(F.count("*") / DOCS_PER_PART).cast("int").alias("blocks"))
        rest = apart.join(blocks, "cluster").select(
            "doc", "cluster", F.pmod(F.xxhash64("doc"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        )
        whole = placed.join(blocks, "cluster").select("doc", "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "part")
        pairs = rest.unionByName(whole).distinct().select("doc", F.xxhash64("cluster", "part", "block").alias("unit"))
        more = stored(confirmed_links(pairs.join(named, "doc"), words, percent), "confirmed-links")
        components = stored(connected_components(links.union(more)), "components")

    reached = texts.select("set_a", "set_b", F.col("doc_id").alias("node")).join(components, "node", "left")
    reached = reached.select("set_a", "set_b", F.coalesce("component", "node").alias("reached"))
    whole = sketched.drop("signature", "bands").join(reached, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("reached")).otherwise(F.col("doc_id"))
    return whole.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents on two-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), words=2)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates of documents with a smaller ``doc_id``; all columns stay.

    Rows without words have no duplicates and stay, and so do rows that
    repeat a kept ``doc_id``.
    """
    # Far fewer documents go than stay, and few names can meet the texts without moving them.
    found = near_duplicates(docs, words, percent).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    gone = stored(found.where("not kept").select("doc_id"), "dropped-documents")
    return docs.where("doc_id IS NOT NULL").join(gone, "doc_id", "left_anti").select(*docs.columns)
