"""Pack tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm.storage import read, stored
from riverline.session import ship_package

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
PIECES_PER_BLOCK = 4000
CACHED_WORDS, CACHED_PARTS = 300_000, 1_000_000
#: Words of Latin letters, with or without signs after them.
LETTERS_THEN_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)").fullmatch
PIECES = "row_key long, doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, remembering the ids of frequent words.

    The vocabulary's patterns never join characters across a space or a line
    feed, so a text's ids are those of its parts between them, in order. They
    also part letters from the signs after them and ignore case, so a new word
    often needs only ids that are known from another one.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _encode(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part with its ids; small ASCII letters need none of the steps before the model."""
        merge, other = self.tokenizer.model.tokenize, []
        for part in parts:
            if part.isascii() and part.isalpha():
                ids = [token.id for token in merge(part)]
                yield part, struct.pack(f"<{len(ids)}I", *ids)
            else:
                other.append(part)
        for part, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            ids = found.ids
            yield part, struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: set[str]) -> None:
        """Add the ids of ``words`` to the known ones."""
        split = []
        for word in words:
            match = LETTERS_THEN_SIGNS(word)
            split.append((word, match[1].lower(), match[2]) if match else (word, word, ""))
        self.parts.update(self._encode(list({part for _, *both in split for part in both if part not in self.parts})))
        parts = self.parts
        self.known.update((word, parts[stem] + parts[signs]) for word, stem, signs in split)

    def ids(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        if len(self.parts) > CACHED_PARTS:
            self.parts = {"": b""}
        self._learn(set(words).difference(self.known))
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The tokenizer of this Python process; later tasks in it start from the words that earlier ones met."""
    return WordTokenizer(vocabulary)


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token pieces of each row of ``docs`` (``row_key``, ``doc_id``, ``text``), at most ``capacity`` long.

    ``end_id`` follows each document's ids. Only documents above ``capacity``
    are cut. A null text is an empty one and gives the end id alone.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        for batch in batches:
            columns: list[list[int]] = [[], [], [], [], [], []]
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            texts = (x.as_py() or "" for x in batch.column(2))
            for key, doc_id, text in zip(keys, ids, texts, strict=True):
                whole = tokenizer.ids(text) + end
                for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                    part = whole[at : at + 4 * capacity]
                    for column, value in zip(columns, (key, doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                        column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["row_key", "doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select("row_key", "doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacities: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; pieces are placed from the longest to the shortest.

    A piece takes tokens, one place for a document, and its squared length as
    attention cost. Of the open bins with room in every dimension it goes to
    the one whose residual it leaves smallest by weighted norm (``norm``) or
    to the one with the largest weighted dot product of demand and residual
    (``dot``); where none has room, a new bin opens.
    """
    order = np.argsort(-lengths, kind="stable")
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / capacities
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room = np.empty((len(lengths), 3))
    numbers = np.empty(len(lengths), np.int64)
    count, slack, used = 0, 1e-12, []
    least = demand.min(axis=0) if len(lengths) else None
    for i in order:
        need = demand[i]
        left = room[:count] - need
        fits = np.flatnonzero((left >= -slack).all(axis=1))
        if len(fits):
            score = (left[fits] ** 2) @ weights if rule == "norm" else -(room[fits] @ (weights * need))
            at = fits[np.argmin(score)]
        else:
            at, count = count, count + 1
            room[at], numbers[at] = 1.0, len(used)
            used.append(0)
        number = numbers[at]
        bins[i], offsets[i] = number, used[number]
        used[number] += int(lengths[i])
        room[at] -= need
        if (room[at] < least - slack).any():  # nothing that is left fits: close it
            count -= 1
            room[at], numbers[at] = room[count], numbers[count]
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    tokens: int = SEQUENCE_TOKENS,
    documents: int = SEQUENCE_TOKENS,
    attention: int = SEQUENCE_TOKENS**2,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.01),
    rule: str = "norm",
) -> DataFrame:
    """Place ``pieces`` into sequences under limits of tokens, documents and attention cost (sum of squared lengths).

    Pieces are dealt at random into blocks of about ``PIECES_PER_BLOCK``, and
    each block is packed by :func:`best_fit` in one task; a block leaves less
    than about one sequence unfilled. The default limits for documents and
    attention never bind before the limit for tokens.
    """
    ship_package(pieces.sparkSession)
    blocks = -(-pieces.count() // PIECES_PER_BLOCK) or 1
    capacities, weighing = np.array([tokens, documents, attention], float), np.array(weights)

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "row_key", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = best_fit(block["length"].to_numpy(), capacities, weighing, rule)
        first = int(block["_block"].iloc[0]) << 32
        return block.assign(sequence_id=first + bins, offset=offsets)[[x.split()[0] for x in PACKED.split(", ")]]

    block = F.pmod(F.xxhash64("row_key", "piece"), F.lit(blocks))
    return pieces.withColumn("_block", block).groupBy("_block").applyInPandas(pack, PACKED)


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Tokenise and pack every row of ``docs`` (``doc_id``, ``text``); rows that repeat are packed as often.

    Empty and null texts hold the end id alone; an empty table gives an empty
    table; other columns are not read.
    """
    with open(os.path.join(tokenizer_dir, VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    return pack_pieces(stored(tokenized_pieces(keyed, vocabulary), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
