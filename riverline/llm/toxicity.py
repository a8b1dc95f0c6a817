"""Score documents for toxicity by how well two zstandard dictionaries compress their words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm.samples import sampled_texts
from riverline.llm.storage import read
from riverline.session import ship_package

#: Most labelled documents of each class that dictionaries and thresholds are fitted on.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 2000, 4000
TOXIC_WORDS, ORDINARY_BYTES = 800, 64_000
#: Least log ratio of a word's rates in toxic and ordinary documents for the toxic dictionary.
LEAST_RATIO = 3.0
DECIDED = 0.7
CACHED_WORDS = 300_000
WORD_BYTES = 48
#: Both dictionaries and every window end in these bytes, so that zstandard always emits a compressed block.
FRAME = bytes(range(128, 168))
GAINS = np.arange(1, 8)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def train_dictionaries(texts: list[str], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Dictionary contents for ordinary and for toxic text: each holds the words that mark its class."""
    seen = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        seen[int(label)].update(set(_words(text)))
    n = (int((toxic == 0).sum()) + 1, int((toxic == 1).sum()) + 1)
    ratio = {w: np.log((c + 0.5) / n[1]) - np.log((seen[0][w] + 0.5) / n[0]) for w, c in seen[1].items() if c >= 3}
    marks = sorted((w for w, r in ratio.items() if r > LEAST_RATIO), key=lambda w: (-ratio[w] * seen[1][w], w))[:TOXIC_WORDS]
    common = sorted(seen[0], key=lambda w: (-seen[0][w], w))[: ORDINARY_BYTES // 2]
    ordinary = b" " + b" ".join(reversed(common)) + b" "
    return ordinary[-ORDINARY_BYTES:] + FRAME, b" " + b" ".join(reversed(marks)) + b" " + FRAME


class CompressionGain:
    """Bytes that the toxic dictionary saves over the ordinary one in each window of one word."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=15, chain_log=15, search_log=5, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_LAZY2, write_checksum=0, write_content_size=0, write_dict_id=0,
        )
        self.compressors = []
        for content in (ordinary, toxic):
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=shared, compression_params=settings))
        self.known: dict[bytes, int] = {}

    def _gain(self, word: bytes) -> int:
        """The highest gain of the word's windows; words above ``WORD_BYTES`` have several."""
        best = -99
        for at in range(0, len(word), WORD_BYTES):
            window = b" " + word[at : at + WORD_BYTES] + b" " + FRAME
            ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
            best = max(best, ordinary - toxic)
        return best

    def features(self, text: str | None) -> np.ndarray:
        """Numbers and shares of the text's windows that reach each gain, and its length."""
        words = _words(text)
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known = self.known
        for word in words:
            if word not in known:
                known[word] = self._gain(word)
        gains = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        reached = (gains[:, None] >= GAINS).sum(axis=0)
        count = max(len(words), 1)
        return np.concatenate([np.log1p(reached), 20 * reached / count, [np.log(count) / 5, 1.0]])


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-2, steps: int = 60) -> np.ndarray:
    """Weighted ridge logistic regression by Newton steps."""
    found = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (weights * (chance - labels)) + ridge * found
        curve = (features * (weights * chance * (1 - chance))[:, None]).T @ features + ridge * np.eye(len(found))
        step = np.linalg.solve(curve, slope)
        found -= step / max(1.0, np.abs(step).max() / 5)
    return found


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) of every row of ``docs`` (``doc_id``, ``text``).

    Dictionaries and the thresholds of the gains are learned from
    the documents that ``labelled`` (``doc_id``, ``toxic``) names, at most ``TOXIC_SAMPLE``
    toxic and ``ORDINARY_SAMPLE`` ordinary ones. Every document is scored
    whole. A null text is an empty one. Without labels of both classes every
    score is the share of toxic labels (0 without any).
    """
    ship_package(docs.sparkSession)
    known = labelled.where(F.col("toxic").isin(0, 1))
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    texts, labels, weights = [], [], []
    for label, most in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE)):
        rows = sampled_texts(docs, known.where(F.col("toxic") == label), most).to_pylist()
        texts += rows
        labels += [label] * len(rows)
        weights += [counts.get(label, 0) / max(len(rows), 1)] * len(rows)
    toxic = np.array(labels)
    if len(set(labels)) == 2:
        dictionaries = train_dictionaries(texts, toxic)
        gain = CompressionGain(*dictionaries)
        share = np.array(weights) * len(toxic) / np.sum(weights)
        found = fit_logistic(np.array([gain.features(x) for x in texts]), toxic, share)
    else:
        dictionaries, found = (FRAME, FRAME), None
    prior = counts.get(1, 0) / max(sum(counts.values()), 1)
    shared = docs.sparkSession.sparkContext.broadcast((dictionaries, found))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ordinary, toxic), weights = shared.value
        gain = CompressionGain(ordinary, toxic)
        for batch in batches:
            if weights is None:
                scores = np.full(len(batch), float(prior))
            else:
                features = np.array([gain.features(x.as_py()) for x in batch.column(1)]).reshape(len(batch), len(weights))
                scores = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a third of them, chosen by id, is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("labelled_id"), "toxic")
    labelled = docs.where(~held_out).join(labels, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "toxic")
    scored = score_toxicity(docs, labelled)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECIDED).cast("int").alias("predicted"))
