"""Hash the words of whole Arrow text columns without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES, SLICE_TEXTS = 500_000, 1000
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_RNG = np.random.default_rng(11)
_BYTES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``most`` bytes: first row, bytes, and offsets of the texts in them.

    A null text is an empty one. A longer text stands whole in a run of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        last = min(last, first + SLICE_TEXTS, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word crosses from one text into the next."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(np.append(begins[1:] | ~inside[1:], True) & inside) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words with ASCII capitals lowered, and the first word of each text (one more at the end)."""
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[LOWER[data]] * powers, out=sums[1:])
    powers[:] = np.uint64(_INVERSE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mixed((sums[ends] - sums[starts]) * powers[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(hashes: np.ndarray, firsts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words within each text, and each text's first (one more at the end).

    A text with fewer words gives one hash of its whole sequence, one without words none.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], runs)
    end = np.repeat(firsts[1:], runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(words):
        here = at + k
        known = here < end
        total += np.where(known, hashes[np.minimum(here, len(hashes) - 1)] if len(hashes) else 0, np.uint64(0)) * _PLACES[k]
    return mixed(total), begins


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    hashes, begins = shingle_hashes(*word_hashes(data, offsets), words)
    return [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
