"""Words of whole Arrow text columns as Arrow arrays, for any set of word bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riverline.llm.words import LOWER, text_slices

SLICE_BYTES = 1_000_000


def bytes_but(left_out: list[int]) -> np.ndarray:
    """A table of the 256 byte values that is false for those in ``left_out``."""
    table = np.ones(256, bool)
    table[left_out] = False
    return table


def lowered_words(data: np.ndarray, offsets: np.ndarray, word: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The longest runs of ``word`` bytes with ASCII capitals lowered, and where each begins.

    ``offsets`` are the ends of the texts in ``data``; no word crosses from one text into the next.
    """
    if not len(data):
        return pa.array([], pa.large_string()), np.empty(0, np.int64)
    inside = word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(np.append(begins[1:] | ~inside[1:], True) & inside) + 1
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    spelled = pa.py_buffer(LOWER[data[inside]])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), spelled), starts


def text_words(texts: pa.Array, word: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """For runs of texts of about a megabyte: first row, bytes, offsets, words and where they begin."""
    for first, data, offsets in text_slices(texts, SLICE_BYTES):
        yield first, data, offsets, *lowered_words(data, offsets, word)
