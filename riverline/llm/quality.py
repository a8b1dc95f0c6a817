"""Tell junk from running text without labels: heuristic labellers, a weak-label model and a hashed linear scorer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm.samples import sampled_texts
from riverline.llm.storage import read
from riverline.llm.toxicity import fit_logistic
from riverline.llm.words import mixed, text_slices, word_hashes, word_spans
from riverline.session import ship_package

#: Most documents that the linear scorer is fitted on; the label model counts the votes of all documents.
TRAINING_SAMPLE = 6000
DIMENSIONS = 1024
REJECTED = 0.5
FEW_WORDS = 20
GOOD, JUNK, SILENT = 0, 1, 2
#: Name, share up to which a labeller votes good, share from which it votes junk, whether it is silent on few words.
LABELLERS = (
    ("symbols", 0.03, 0.08, False),
    ("capitals", 0.10, 0.30, False),
    ("repeated words", 0.40, 0.60, True),
    ("words that follow themselves", 0.05, 0.15, True),
    ("most frequent word", 0.12, 0.25, True),
    ("repeated lines", 0.10, 0.40, True),
    ("words longer than three letters", 0.80, 0.95, True),
)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:?'\"()-"]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

# Every byte but those that continue a character.
_LEADS = np.ones(256, bool)
_LEADS[128:192] = False


def _shares(marks: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` within each stretch between neighbouring ``firsts``."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return (total[firsts[1:]] - total[firsts[:-1]]).astype(float)


def text_traits(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Traits of each text in the order of ``LABELLERS``, and its number of words."""
    starts, ends = word_spans(data, offsets)
    hashes, firsts = word_hashes(data, offsets)
    count = np.diff(firsts)
    some, texts = np.maximum(count, 1), len(count)
    letters = np.maximum(_shares(_LETTER[data], offsets), 1)
    follows = np.zeros(len(hashes), bool)
    follows[1:] = hashes[1:] == hashes[:-1]
    follows[firsts[:-1][count > 0]] = False
    traits = np.zeros((texts, len(LABELLERS)))
    traits[:, 0] = _shares(_SYMBOL[data], offsets) / np.maximum(np.diff(offsets), 1)
    traits[:, 1] = _shares(_CAPITAL[data], offsets) / letters
    traits[:, 3] = _shares(follows, firsts) / some
    letters_before = np.concatenate([[0], np.cumsum(_LEADS[data])])
    traits[:, 6] = _shares(letters_before[ends] - letters_before[starts] > 3, firsts) / some
    breaks = np.flatnonzero(data == 10)
    for i in np.flatnonzero(count):
        own, times = np.unique(hashes[firsts[i] : firsts[i + 1]], return_counts=True)
        # Long texts repeat words of themselves; the expected share grows with the logarithm of their length.
        traits[i, 2] = 1 - len(own) / count[i] - 0.02 * np.log2(max(count[i] / 256, 1))
        traits[i, 4] = times.max() / count[i]
        cuts = breaks[np.searchsorted(breaks, offsets[i]) : np.searchsorted(breaks, offsets[i + 1])]
        if len(cuts) > 2:
            lines = bytes(data[offsets[i] : offsets[i + 1]]).split(b"\n")
            traits[i, 5] = 1 - len(set(lines)) / len(lines)
    return traits, count


def hashed_features(data: np.ndarray, offsets: np.ndarray, traits: np.ndarray) -> np.ndarray:
    """Shares of each text's hashed words and word shapes, and its hashed levels of each trait."""
    starts, ends = word_spans(data, offsets)
    hashes, firsts = word_hashes(data, offsets)
    count, texts = np.diff(firsts), len(firsts) - 1
    rows = np.repeat(np.arange(texts), count)
    lengths = np.minimum(ends - starts, 15).astype(np.uint64)
    shapes = lengths * np.uint64(4) + _CAPITAL[data[ends - 1]] * np.uint64(2) + _SYMBOL[data[ends - 1]]
    features = np.zeros(texts * DIMENSIONS)
    for kind in (hashes, mixed(shapes + np.uint64(1))):
        at = rows * DIMENSIONS + (kind % np.uint64(DIMENSIONS)).astype(np.int64)
        features += np.bincount(at, 1 / np.maximum(count, 1)[rows], len(features))
    features = features.reshape(texts, DIMENSIONS)
    level = np.minimum(np.floor(np.clip(traits, 0, 1) * 20), 19).astype(np.uint64) + np.arange(len(LABELLERS), dtype=np.uint64) * np.uint64(32)
    places = (mixed(level + np.uint64(1000)) % np.uint64(DIMENSIONS)).astype(np.int64)
    np.add.at(features, (np.arange(texts)[:, None], places), 1)
    return features


def label_votes(traits: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Each labeller's vote on each text: good, junk or silent."""
    votes = np.full(traits.shape, SILENT)
    for k, (_, good, junk, needs_words) in enumerate(LABELLERS):
        sure = (count >= FEW_WORDS) if needs_words else (count > 0)
        votes[sure & (traits[:, k] <= good), k] = GOOD
        votes[sure & (traits[:, k] >= junk), k] = JUNK
    return votes


def estimate_labels(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Chance of junk for each pattern of votes, and each labeller's vote rates by class, by expectation-maximisation.

    ``votes`` has one row for each pattern and ``counts`` says how many
    documents show it. The first guess is the share of junk votes.
    """
    cast = np.maximum((votes != SILENT).sum(axis=1), 1)
    junk = np.clip((votes == JUNK).sum(axis=1) / cast, 0.01, 0.99)
    rates = np.zeros((2, votes.shape[1], 3))
    for _ in range(steps):
        chances = np.stack([1 - junk, junk]) * counts
        for vote in (GOOD, JUNK, SILENT):
            rates[:, :, vote] = chances @ (votes == vote) + (0.5 if vote == SILENT else 1.0)
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (chances.sum(axis=1) + 1) / (counts.sum() + 2)
        told = np.where(votes == SILENT, 0.0, np.log(rates[:, np.arange(votes.shape[1]), votes]))
        evidence = told.sum(axis=2) + np.log(prior)[:, None]
        new = 1 / (1 + np.exp(np.clip(evidence[0] - evidence[1], -50, 50)))
        if np.abs(new - junk).max(initial=0) < 1e-6:
            break
        junk = new
    return junk, rates


def fit_scorer(docs: DataFrame) -> np.ndarray:
    """Weights of the hashed linear scorer for ``docs`` (``doc_id``, ``text``), learned from their own posterior labels."""
    ship_package(docs.sparkSession)
    powers = 3 ** np.arange(len(LABELLERS))

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                traits, count = text_traits(data, offsets)
                seen += np.bincount(label_votes(traits, count) @ powers, minlength=len(seen))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["pattern", "n"])

    texts = docs.select("text")
    table = texts.mapInArrow(patterns, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").toArrow()
    known = table["pattern"].to_numpy()
    votes = known[:, None] // powers % 3
    junk, _ = estimate_labels(votes, table["n"].to_numpy().astype(float))
    features, labels = [np.empty((0, DIMENSIONS))], [np.empty(0)]
    for _, data, offsets in text_slices(sampled_texts(docs, docs, TRAINING_SAMPLE)):
        traits, count = text_traits(data, offsets)
        features.append(hashed_features(data, offsets, traits))
        labels.append(junk[np.searchsorted(known, label_votes(traits, count) @ powers)])
    features, labels = np.concatenate(features), np.concatenate(labels)
    return fit_logistic(features, labels, np.ones(len(labels)), ridge=0.1, steps=25)


def junk_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Chance that each text is junk; a text without words is junk."""
    scores = [np.empty(0)]
    for _, data, offsets in text_slices(texts):
        traits, count = text_traits(data, offsets)
        own = 1 / (1 + np.exp(-np.clip(hashed_features(data, offsets, traits) @ weights, -30, 30)))
        scores.append(np.where(count > 0, own, 1.0))
    return np.concatenate(scores)


def _junk_score(docs: DataFrame) -> Callable[[str], Column]:
    """A column function for the chance of junk, fitted on ``docs``; only the text goes through Python."""
    weights = docs.sparkSession.sparkContext.broadcast(fit_scorer(docs))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(junk_scores(texts, weights.value))

    return score


def keep_running_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the scorer takes for running text, with all their columns.

    Rows with a null or empty text go. Rows that repeat are judged alike.
    """
    return docs.where(_junk_score(docs)("text") < REJECTED)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of junk for every document, and whether it is kept."""
    docs = read(spark, folder, "documents")
    scored = docs.select("doc_id", _junk_score(docs)("text").alias("junk_score"))
    return scored.withColumn("kept", F.col("junk_score") < REJECTED)
