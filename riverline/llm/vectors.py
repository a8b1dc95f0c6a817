"""Checks and Arrow conversion of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: str) -> Column:
    """Whether a vector is present, not empty, and holds finite numbers only."""
    value = F.col(embedding)
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return value.isNotNull() & (F.size(value) > 0) & ~odd


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix of doubles; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=1))
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    filled = np.zeros((len(column), width))
    filled[np.arange(width) < lengths[:, None]] = flat
    return filled
