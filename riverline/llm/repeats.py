"""Find maximal repeats across documents in the suffix arrays of stretches that share a name, and remove all but the earliest."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm.storage import read, stored
from riverline.llm.suffixes import RepeatTree, repeat_tree
from riverline.llm.words import mixed, text_slices
from riverline.session import ship_package

PASSAGE = 100
#: Bytes of the short strings whose smallest hash names each passage.
GRAM = 24
#: Size of the filter of repeated names. A fuller filter lets more through, and the suffix arrays drop it.
FILTER_BITS = 2**27
#: Stretches of one name with more bytes than this are compared passage by passage, without gathering them in a task.
BYTES_PER_TASK = 1_500_000
#: Passages above this part of all that are compared so are looked up in a broadcast table, which has at most as many rows.
COMMON = 50_000
STRETCHES = "name long, doc_id long, mark long, start long, stretch binary, common boolean"
RANGES = "doc_id long, mark long, first long, last long"
#: Rows with a ``length`` are groups of the places ranked from ``low`` to ``high``; the others are places, ranked ``low``.
NODES = "low long, high long, length long, doc_id long, mark long, start long, _bin long"
_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=2)
def _powers(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def passage_names(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring passages with one name: name, text, first and last start, and whether it may repeat itself.

    A passage is any ``PASSAGE`` bytes within one text. Its name is the
    smallest hash of the ``GRAM``-byte strings in it, so equal passages have
    equal names, and dozens of neighbours share theirs. A stretch may repeat
    itself only where its name stands at several places in it.
    """
    starts = len(data) - PASSAGE + 1
    if starts < 1:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, bool),)
    room = 1 << int(len(data)).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, room)[: len(data)], out=sums[1:])
    least = mixed((sums[GRAM:] - sums[:-GRAM]) * _powers(pow(_BASE, -1, 2**64), room)[: len(data) - GRAM + 1])
    place = np.arange(len(least), dtype=np.int32)
    width, grams = 1, PASSAGE - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        left = least[:-step] <= least[step:]
        least, place = np.where(left, least[:-step], least[step:]), np.where(left, place[:-step], place[step:])
        width += step
    text = np.searchsorted(offsets, np.arange(starts), side="right") - 1
    whole = np.arange(starts) + PASSAGE <= offsets[text + 1]
    new = np.ones(starts, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    moves = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])])
    return mixed(least[first]).view(np.int64), text[first], first, last, moves[last] > moves[first]


def common_prefix_ranks(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Rank of each position by the ``PASSAGE`` bytes from it on; equal bytes give equal ranks.

    ``left`` says how many bytes each position has to the end of its stretch;
    positions with fewer than ``PASSAGE`` get no meaningful rank. Prefix
    doubling: ranks by 8 bytes give ranks by 16, 32 and 64, and those the rank
    by 100.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    ranks = np.zeros(len(data), np.uint64)
    for at in range(8):
        ranks = ranks << np.uint64(8) | padded[at : at + len(data)]
    ranks = ranks.view(np.int64)
    at = np.flatnonzero(left >= 8)
    ranks[at] = np.unique(ranks[at], return_inverse=True)[1]
    for length, shift in ((16, 8), (32, 16), (64, 32), (PASSAGE, PASSAGE - 64)):
        at = np.flatnonzero(left >= length)
        ranks[at] = np.unique(ranks[at] << 32 | ranks[at + shift], return_inverse=True)[1]
    return ranks


@dataclass(frozen=True)
class Stretches:
    """The stretches of one task in the order of their documents; ``codes`` says which of the different ``texts`` each is."""

    table: pa.Table
    texts: list[bytes]
    codes: np.ndarray
    tree: RepeatTree
    #: Index in ``texts`` of each string of the tree.
    known: np.ndarray


def scanned(table: pa.Table) -> Stretches:
    """Order the stretches, and build the repeat tree of the different ones that share a passage.

    ``mark`` stands for the text, so a document is known by its ``doc_id`` and
    ``mark``, and rows that repeat one whole are that one document.
    """
    table = table.sort_by([("doc_id", "ascending"), ("mark", "ascending"), ("start", "ascending")])
    place = np.stack([table[c].to_numpy() for c in ("doc_id", "mark", "start")])
    table = table.take(np.flatnonzero(np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))))
    coded = pa.concat_arrays(table["stretch"].chunks).dictionary_encode()
    texts = coded.dictionary.to_pylist()
    sizes = np.array([len(s) for s in texts])
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
    whole = np.flatnonzero(left >= PASSAGE)
    ranks = common_prefix_ranks(np.frombuffer(b"".join(texts), np.uint8), left)[whole]
    shared = np.bincount(ranks)[ranks] > 1
    known = np.unique(np.repeat(np.arange(len(sizes)), sizes)[whole[shared]])
    return Stretches(table, texts, coded.indices.to_numpy(), repeat_tree([texts[i] for i in known], PASSAGE), known)


def repeated_ranges(table: pa.Table) -> pa.Table:
    """Byte ranges of each document that are covered by repeats which also start earlier.

    Equal stretches are searched once: all but the earliest are repeats from
    end to end. In the others, the repeat tree says which places repeat an
    earlier one, and how far. Neighbouring places are reported as one range.
    """
    found = scanned(table)
    docs, marks, origin = (found.table[c].to_numpy() for c in ("doc_id", "mark", "start"))
    firsts = np.unique(found.codes, return_index=True)[1]
    copies = np.flatnonzero(firsts[found.codes] != np.arange(len(docs)))
    sizes = np.array([len(s) for s in found.texts])
    tree = found.tree
    string, offset = found.known[tree.string[tree.later]], tree.offset[tree.later]
    order = np.lexsort((offset, string))
    string, offset, end = string[order], offset[order], (offset + tree.reach)[order]
    opens = np.flatnonzero(np.append(True, (string[1:] != string[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(string)])
    ends = np.maximum.reduceat(end, opens) if len(opens) else end
    rows = np.concatenate([copies, firsts[string[opens]]])
    first = origin[rows] + np.concatenate([np.zeros(len(copies), np.int64), offset[opens]])
    last = origin[rows] + np.concatenate([sizes[found.codes[copies]], ends])
    return pa.table({"doc_id": docs[rows], "mark": marks[rows], "first": first, "last": last})


def repeat_nodes(table: pa.Table) -> pa.Table:
    """Groups of maximal repeats and the places they point to, as ``NODES`` describes them."""
    found = scanned(table)
    tree, sizes = found.tree, np.array([len(s) for s in found.texts])
    string, offset = found.known[tree.string], tree.offset
    # A stretch that occurs several times is a repeat too, unless a group of the tree has it at full length.
    grouped = np.zeros(len(sizes), bool)
    grouped[string[(offset == 0) & (tree.near == sizes[string])]] = True
    counts = np.bincount(found.codes, minlength=len(sizes))
    alone = np.flatnonzero((counts > 1) & ~grouped)
    own = len(string) + np.arange(len(alone))
    low, high = np.concatenate([tree.low, own]), np.concatenate([tree.high, own])
    length = np.concatenate([tree.length, sizes[alone]])
    string, offset = np.concatenate([string, alone]), np.concatenate([offset, np.zeros(len(alone), np.int64)])
    by_code = np.argsort(found.codes, kind="stable")
    begins = np.cumsum(counts) - counts
    ranks = np.repeat(np.arange(len(string)), counts[string])
    within = np.arange(len(ranks)) - np.repeat(np.cumsum(counts[string]) - counts[string], counts[string])
    rows = by_code[begins[string[ranks]] + within]
    docs, marks, origin = (found.table[c].to_numpy()[rows] for c in ("doc_id", "mark", "start"))
    none = lambda n: pa.nulls(n, pa.int64())
    groups = [pa.array(low), pa.array(high), pa.array(length), none(len(low)), none(len(low)), none(len(low))]
    places = [pa.array(ranks), none(len(ranks)), none(len(ranks)), pa.array(docs), pa.array(marks), pa.array(origin + offset[ranks])]
    columns = [pa.concat_arrays([g, p]) for g, p in zip(groups, places, strict=True)]
    bins = pa.array(np.full(len(columns[0]), table["_bin"][0].as_py()))
    return pa.table([*columns, bins], ["low", "high", "length", "doc_id", "mark", "start", "_bin"])


def _names(docs: DataFrame) -> DataFrame:
    """Every stretch's name with a mark of its text, whether the text has the name twice, and the bytes of its stretches there."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(1).to_numpy()
            for first, data, offsets in text_slices(batch.column(0)):
                names, text, begin, end, itself = passage_names(data, offsets)
                order = np.lexsort((itself, names, text))
                names, text = names[order], text[order]
                new = np.ones(len(names), bool)
                new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
                twice = np.append(~new[1:], False)[new] | itself[order][np.append(np.flatnonzero(new)[1:] - 1, len(new) - 1)[: new.sum()]]
                size = np.add.reduceat((end - begin + PASSAGE)[order], np.flatnonzero(new))
                columns = [pa.array(names[new]), pa.array(marks[first + text[new]]), pa.array(twice), pa.array(size)]
                yield pa.RecordBatch.from_arrays(columns, ["name", "mark", "twice", "size"])

    return docs.select("text", F.xxhash64("text").alias("mark")).mapInArrow(name, "name long, mark long, twice boolean, size long")


def repeated_names(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the names that occur in different texts or more than once in a text, and of those too common for one task."""
    sums = [F.min("mark").alias("low"), F.max("mark").alias("high"), F.max("twice").alias("twice"), F.sum("size").alias("size")]
    seen = _names(docs).groupBy("name").agg(*sums).where("low != high or twice")
    place = F.pmod("name", F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("name", F.lit(64)).cast("int"))
    common = F.when(F.col("size") > BYTES_PER_TASK, bit).otherwise(F.lit(0).cast("long"))
    words = seen.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits"), F.bit_or(common).alias("common")).toArrow()
    filters = np.zeros((2, FILTER_BITS // 64), np.int64)
    filters[:, words["word"].to_numpy()] = words["bits"].to_numpy(), words["common"].to_numpy()
    return filters[0], filters[1]


def has_bit(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether the bit of each name is set."""
    bit = names.view(np.uint64) % np.uint64(FILTER_BITS)
    return (bits[(bit >> np.uint64(6)).astype(np.int64)].view(np.uint64) >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The stretches of ``docs`` whose names repeat, and whether the name is too common for one task."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(repeated_names(docs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, common = shared.value
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                names, text, first, last, _ = passage_names(data, offsets)
                known = np.flatnonzero(has_bit(repeated, names))
                whole, names, text, first, last = bytes(data), names[known], text[known], first[known], last[known]
                stretches = [whole[a : b + PASSAGE] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                columns = [pa.array(names), pa.array(ids[row + text]), pa.array(marks[row + text]), pa.array(first - offsets[text])]
                columns += [pa.array(stretches, pa.binary()), pa.array(has_bit(common, names))]
                yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "mark", "start", "stretch", "common"])

    return stored(docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(cut, STRETCHES), "repeated-stretches")


def common_passages(stretches: DataFrame) -> DataFrame:
    """Every place of the repeated passages in any number of stretches with one name, with the earliest: ``low``, ``high``, ``place``, ``earliest``.

    Each passage is a row with a 128-bit hash. Its earliest place is a partial
    aggregate, and no join brings the rows of a common passage together.
    """
    passage = F.expr(f"substring(stretch, at + 1, {PASSAGE})")
    rows = stretches.select("doc_id", "mark", "start", "stretch", F.explode(F.sequence(F.lit(0), F.octet_length("stretch") - PASSAGE)).alias("at")).select(
        F.xxhash64(passage).alias("low"), F.xxhash64(F.lit(1), passage).alias("high"), F.struct("doc_id", "mark", (F.col("start") + F.col("at")).alias("start")).alias("place")
    )
    firsts = stored(rows.groupBy("low", "high").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1"), "first-passages")
    many = (firsts.agg(F.sum("n")).first()[0] or 0) / COMMON
    frequent = F.broadcast(firsts.where(F.col("n") > many))
    others = rows.join(frequent, ["low", "high"], "left_anti").join(firsts.where(F.col("n") <= many), ["low", "high"])
    return rows.join(frequent, ["low", "high"]).unionByName(others)


def common_ranges(stretches: DataFrame) -> DataFrame:
    """The ranges of :func:`repeated_ranges` for any number of stretches with one name."""
    again = common_passages(stretches).where("place > earliest").select("place.*")
    # Passages that start within one passage's length of each other leave no gap between them.
    near = F.floor(F.col("start") / PASSAGE)
    ranges = again.groupBy("doc_id", "mark", near.alias("near")).agg(F.min("start").alias("first"), (F.max("start") + PASSAGE).alias("last"))
    return ranges.drop("near")


def _binned(found: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Stretches dealt to tasks by name, and those whose names are too common for that, if any."""
    sizes = {r["common"]: r["size"] for r in found.groupBy("common").agg(F.sum(F.octet_length("stretch")).alias("size")).collect()}
    bins = -(-sizes.get(False, 0) // BYTES_PER_TASK) or 1
    rare = found.where("not common").drop("common").withColumn("_bin", F.pmod("name", F.lit(bins)))
    return rare, found.where("common") if True in sizes else None


def earlier_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark``, ``first`` and ``last`` of byte ranges of ``docs`` that repeat earlier passages; ranges may overlap."""
    rare, common = _binned(repeated_stretches(docs))
    ranges = rare.groupBy("_bin").applyInArrow(repeated_ranges, RANGES)
    return ranges if common is None else ranges.unionByName(common_ranges(common))


def repeat_groups(docs: DataFrame) -> DataFrame:
    """All places of every repeat of ``PASSAGE`` bytes or more in ``docs`` (``doc_id``, ``text``): ``repeat``, ``length``, ``doc_id``, ``mark``, ``start``.

    Rows with one ``repeat`` are the places of one byte string of ``length``
    bytes; ``mark`` is a hash of the text. Repeats are maximal within a
    stretch of neighbouring passages with one name, so a repeat that is longer
    than its stretches appears as several that overlap. Equal texts are one
    repeat of their whole length. Names too common for one task give repeats
    of exactly ``PASSAGE`` bytes. Null and shorter texts have no repeats.
    """
    rare, common = _binned(repeated_stretches(docs))
    nodes = stored(rare.groupBy("_bin").applyInArrow(repeat_nodes, NODES), "repeat-nodes")
    ranked = nodes.where("length is not null").select("_bin", "length", F.concat_ws(":", "_bin", "low", "high", "length").alias("repeat"), F.explode(F.sequence("low", "high")).alias("low"))
    columns = ["repeat", "length", "doc_id", "mark", "start"]
    groups = ranked.join(nodes.where("length is null").drop("length"), ["_bin", "low"]).select(columns)
    digest, size = F.sha2("text", 256), F.octet_length("text").cast("long")
    texts = docs.where(F.octet_length("text") >= PASSAGE).select(digest.alias("repeat"), size.alias("length"), "doc_id", F.xxhash64("text").alias("mark"), F.lit(0).cast("long").alias("start")).distinct()
    several = texts.groupBy("repeat").count().where("count > 1").select("repeat")
    groups = groups.unionByName(texts.join(several, "repeat").select(columns))
    if common is None:
        return groups
    passages = common_passages(common).select(F.concat_ws(":", F.hex("low"), F.hex("high")).alias("repeat"), F.lit(PASSAGE).cast("long").alias("length"), "place.*")
    return groups.unionByName(passages.distinct())


def remaining(text: bytes, ranges: list[dict]) -> tuple[bytes, int]:
    """The bytes of a text outside ``ranges`` (sorted), and the number of separate stretches removed."""
    kept, at, spans = [], 0, 0
    covered = -1
    for part in ranges:
        if part["first"] > covered:
            kept.append(text[at : part["first"]])
            spans += 1
        covered = max(covered, part["last"])
        at = covered
    return b"".join([*kept, text[at:]]), spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes when a string of ``PASSAGE`` bytes covers it that also starts
    earlier: in a document with a smaller ``doc_id``, or further left in the
    same one. Different texts under one ``doc_id`` stand in the order of a hash
    of the text; rows that repeat a document whole are judged as one, so they
    lose nothing to each other. Strings are judged on the input. All columns stay. A null text
    is an empty one; texts below ``PASSAGE`` bytes stay whole; a copy of an
    earlier document of at least that length goes whole.
    """
    names = docs.columns
    mark = F.xxhash64("text").alias("mark")
    slim = docs.select("doc_id", mark, F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("size")).where(F.col("size") >= PASSAGE)
    slim = stored(slim, "text-digests")
    firsts = slim.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = slim.join(firsts, "digest").where("doc_id > first_id").select("doc_id", "mark", F.lit(0).cast("long").alias("first"), F.col("size").cast("long").alias("last"))
    ranges = earlier_passages(docs).union(copies).groupBy("doc_id", "mark").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("ranges"))
    ranges = stored(ranges, "repeated-ranges").withColumnRenamed("doc_id", "_doc")
    row = docs.select(F.struct(*names).alias("row"), mark)
    joined = row.join(ranges, (F.col("row.doc_id") == F.col("_doc")) & (row["mark"] == ranges["mark"]), "left").select("row", F.col("row.text").alias("_text"), "ranges")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [(x.as_py() or "").encode() for x in batch.column(1)]
            parts = [remaining(t, r.as_py() or []) for t, r in zip(whole, batch.column(2), strict=True)]
            sizes = [len(t) for t in whole]
            columns = [pa.array([k for k, _ in parts], pa.binary()), pa.array(sizes, pa.int64())]
            columns += [pa.array([n - len(k) for n, (k, _) in zip(sizes, parts, strict=True)], pa.int64()), pa.array([s for _, s in parts], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(rewrite, f"row {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 100 bytes that occur earlier."""
    cut = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with texts cut by :func:`remove_repeats`, and ``n_chars``, if there, counted anew.

    Characters of which a cut leaves only some bytes go too. Every row stays,
    with an empty text where nothing is left.
    """
    cut = remove_repeats(docs)
    whole = F.replace(F.call_function("make_valid_utf8", F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("row.text"))
    fresh = {"text": text, "n_chars": F.char_length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cut.select(*[fresh.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
