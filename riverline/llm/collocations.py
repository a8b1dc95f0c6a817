"""Word pairs and triples that occur together far more often than their parts do apart.

Words get numbers in order of their frequency. Numbers of neighbours address
the cells of square tiles: in the tiles of frequent words a cell is a counter,
in the others only met cells are listed. Frequent pairs get numbers by the
same rule, so that a pair and the word after it are counted as a pair again.
No task needs the whole vocabulary: each chunk of text brings a list of its own
words, and a join gives that list the numbers they have in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverline.llm.running import running_total
from riverline.llm.storage import read, stored
from riverline.llm.terms import bytes_but, text_words

BREAKS = [*b".,;:!?", *range(0x0A, 0x0E)]
WORD = bytes_but([*BREAKS, 0x20, 0x09])
BREAK = ~bytes_but(BREAKS)
CHUNK_WORDS = 1_000_000
ROWS_PER_BATCH = 50_000
# A tile covers 1024 x 1024 numbers; the first 8 x 8 tiles may be dense, where one cell in 16 is met.
TILE_BITS, DENSE_TILES, DENSE_SHARE = 10, 8, 16
CHUNK = "chunk long, lang string, length long, codes binary, words array<string>, counts array<long>"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 with equal bytes side by side, compressed."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(value: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(value, 4 * length, "zstd"), np.uint8).reshape(4, length)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of pieces of one language as numbers into a list of the run's own words; 0 ends a piece."""
    number = TaskContext.get().partitionId() << 32
    waiting: dict[str, list[tuple[pa.Array, np.ndarray]]] = {}
    held: dict[str, int] = {}

    def chunk(lang: str) -> pa.RecordBatch:
        nonlocal number
        number += 1
        parts = waiting.pop(lang)
        held.pop(lang)
        coded = pa.concat_arrays([w for w, _ in parts]).dictionary_encode()
        opens = np.concatenate([o for _, o in parts])
        codes = coded.indices.to_numpy(zero_copy_only=False)
        row = np.zeros(len(codes) + int(opens.sum()), np.int64)
        row[np.arange(len(codes)) + np.cumsum(opens)] = codes + 1
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([lang]), pa.array([len(row)]), pa.array([_packed(row)], pa.binary()),
            pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary.cast(pa.string())),
            pa.ListArray.from_arrays([0, len(coded.dictionary)], np.bincount(codes, minlength=len(coded.dictionary))),
        ], ["chunk", "lang", "length", "codes", "words", "counts"])

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, data, offsets, words, starts in text_words(texts, WORD):
                if not len(words):
                    continue
                piece = np.cumsum(BREAK[data])[starts] + np.searchsorted(offsets, starts, side="right")
                opens = np.diff(piece, prepend=-1) != 0
                waiting.setdefault(lang, []).append((words, opens))
                held[lang] = held.get(lang, 0) + len(words)
                if sum(held.values()) >= CHUNK_WORDS:
                    yield chunk(max(held, key=held.__getitem__))
    for lang in list(waiting):
        yield chunk(lang)


def _renumbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with the corpus-wide numbers of their words; rare words end a piece as 0."""
    for batch in batches:
        for row in range(len(batch)):
            length = batch["length"][row].as_py()
            codes = _unpacked(batch["codes"][row].as_py(), length)
            known = batch["known"][row].values
            table = np.zeros(int(codes.max()) + 1, np.int64)
            table[known.field("code").to_numpy() + 1] = known.field("id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["chunk"].slice(row, 1), pa.array([length]), pa.array([_packed(table[codes])], pa.binary())],
                ["chunk", "length", "ids"],
            )


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of numbers as ``left * 2**32 + right``, and how often each occurs."""
    side = 1 << TILE_BITS
    near = (left < side * DENSE_TILES) & (right < side * DENSE_TILES)
    tile = np.where(near, (left >> TILE_BITS) * DENSE_TILES + (right >> TILE_BITS), DENSE_TILES**2)
    dense = np.flatnonzero(np.bincount(tile, minlength=DENSE_TILES**2 + 1)[:-1] >= side * side // DENSE_SHARE)
    keys, counts = [], []
    for t in dense:
        here = tile == t
        cells = np.bincount((left[here] % side << TILE_BITS) + right[here] % side, minlength=side * side)
        met = np.flatnonzero(cells)
        keys.append(((met >> TILE_BITS) + t // DENSE_TILES * side << 32) + met % side + t % DENSE_TILES * side)
        counts.append(cells[met])
    listed = ~np.isin(tile, dense)
    found, times = np.unique((left[listed] << 32) + right[listed], return_counts=True)
    return np.concatenate([*keys, found]), np.concatenate([*counts, times])


def _rows(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield from pa.table(columns).to_batches(ROWS_PER_BATCH)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring words of each chunk with their counts."""
    for batch in batches:
        for row in range(len(batch)):
            ids = _unpacked(batch["ids"][row].as_py(), batch["length"][row].as_py())
            both = (ids[:-1] > 0) & (ids[1:] > 0)
            keys, counts = tile_counts(ids[:-1][both], ids[1:][both])
            chunk = np.full(len(keys), batch["chunk"][row].as_py())
            yield from _rows(chunk=chunk, key=keys, n=counts)


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frequent pairs followed by a word with which they end in a frequent pair, with their counts."""
    for batch in batches:
        for row in range(len(batch)):
            ids = _unpacked(batch["ids"][row].as_py(), batch["length"][row].as_py())
            keys = batch["known"][row].values.field("key").to_numpy()
            order = np.argsort(keys)
            keys, numbers = keys[order], batch["known"][row].values.field("id").to_numpy()[order]
            here = (ids[:-1] << 32) + ids[1:]
            at = np.minimum(np.searchsorted(keys, here), len(keys) - 1)
            pair = np.where(keys[at] == here, numbers[at], 0)
            both = (pair[:-1] > 0) & (pair[1:] > 0)
            found, counts = tile_counts(pair[:-1][both], ids[2:][both])
            yield from _rows(key=found, n=counts)


def _numbered(rows: DataFrame, names: list[str], name: str) -> DataFrame:
    """Rows with ``id``: their place, from 1, by falling ``total``."""
    rows = stored(rows.withColumns({"_one": F.lit(1), "_order": -F.col("total"), "_hash": F.xxhash64(*names)}), name)
    placed = running_total(rows, [], "_one", "_order", "_hash", "_before")
    return stored(placed.select(*names, "total", (F.col("_before") + 1).alias("id")), name)


def _score(together: str, first: str, rest: str) -> Column:
    """Millionths of together² / (first · rest), rounded down; exact for counts below 10**14."""
    a, b, c = (F.col(x).cast("decimal(14,0)") for x in (together, first, rest))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), b * c)


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, covered: int = 50) -> DataFrame:
    """The strongest phrases of two and three words in each language of ``docs`` (``text``, ``lang``).

    A phrase stays within a piece of text that no line end and none of
    ``.,;:!?`` interrupts, and occurs at least ``least`` times. Its score
    compares it with its two parts, cut where they explain it best. A pair
    is left out if a frequent triple holds it in at least ``covered`` percent of its places.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (counts of its parts), ``n`` (words of the language) and ``score`` for the
    first ``most`` phrases by score, count and spelling.

    A null text is empty and a null language is ``und``. Repeated rows count each
    time. Texts of any length are read whole. An empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = stored(texts.mapInArrow(_chunks, CHUNK), "word-chunks")
    listed = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "_w")).select(
        "chunk", "lang", "code", F.col("_w.words").alias("word"), F.col("_w.counts").alias("n"))
    totals = listed.groupBy("lang", "word").agg(F.sum("n").alias("total")).filter(F.col("total") >= least)
    words = _numbered(totals, ["lang", "word"], "frequent-words")
    known = listed.join(words, ["lang", "word"]).groupBy("chunk").agg(F.collect_list(F.struct("code", "id")).alias("known"))
    ids = stored(chunks.select("chunk", "length", "codes").join(known, "chunk").mapInArrow(
        _renumbered, "chunk long, length long, ids binary"), "numbered-words")

    met = ids.mapInArrow(_pairs, "chunk long, key long, n long")
    pairs = _numbered(met.groupBy("key").agg(F.sum("n").alias("total")).filter(F.col("total") >= least), ["key"], "frequent-pairs")
    known = met.select("chunk", "key").join(pairs, "key").groupBy("chunk").agg(F.collect_list(F.struct("key", "id")).alias("known"))
    triples = stored(
        ids.join(known, "chunk").mapInArrow(_triples, "key long, n long")
        .groupBy("key").agg(F.sum("n").alias("a")).filter(F.col("a") >= least), "frequent-triples")

    left = words.select("lang", F.col("id").alias("left"), F.col("word").alias("first"), F.col("total").alias("l"))
    right = words.select(F.col("id").alias("right"), F.col("word").alias("last"), F.col("total").alias("r"))
    pairs = stored(
        pairs.select("id", "key", F.col("total").alias("a"), F.shiftright("key", 32).alias("left"), _low("key").alias("right"))
        .join(left, "left").join(right, "right"), "spelled-pairs")
    begin = pairs.select(F.col("id").alias("begin"), "lang", F.concat_ws(" ", "first", "last").alias("_two"),
                         F.col("right").alias("_middle"), F.col("l").alias("_l1"), F.col("a").alias("_l2"))
    end = pairs.select(F.col("id").alias("end"), F.col("key").alias("_key"), F.col("last").alias("_last"),
                       F.col("a").alias("_r1"), F.col("r").alias("_r2"))
    triples = stored(
        triples.select("a", F.shiftright("key", 32).alias("begin"), _low("key").alias("_third")).join(begin, "begin")
        .withColumn("_key", F.shiftleft("_middle", 32) + F.col("_third")).join(end, "_key"), "spelled-triples")
    longer = triples.select(F.explode(F.array("begin", "end")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("_longer"))

    two = pairs.join(longer, "id", "left").filter(F.coalesce(100 * F.col("_longer") < covered * F.col("a"), F.lit(True)))
    two = two.select("lang", F.concat_ws(" ", "first", "last").alias("phrase"), "a", "l", "r", _score("a", "l", "r").alias("score"))
    cuts = [F.struct(_score("a", f"_l{k}", f"_r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"_l{k}").alias("l"),
                     F.col(f"_r{k}").alias("r")) for k in (1, 2)]
    three = triples.withColumn("_cut", F.least(*cuts)).select(
        "lang", F.concat_ws(" ", "_two", "_last").alias("phrase"), "a", "_cut.l", "_cut.r", "_cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = two.unionByName(three).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    sizes = chunks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _low(key: str) -> Column:
    return F.col(key).bitwiseAND(F.lit(2**32 - 1))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(read(spark, folder, "documents"))
