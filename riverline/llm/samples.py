"""Bounded samples of documents to fit models on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts are not sampled, so that a sample of some thousand texts fits the driver.
LONGEST_BYTES = 50_000


def sampled_texts(docs: DataFrame, ids: DataFrame, most: int) -> pa.Array:
    """Texts of at most ``most`` rows of ``docs`` (``doc_id``, ``text``), drawn by a hash of the ids in ``ids``.

    Only ids are compared to draw them; then only the drawn texts leave their
    tasks. Null texts and texts above ``LONGEST_BYTES`` bytes are drawn, but not returned.
    """
    drawn = ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()
    short = docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST_BYTES)
    rows = short.join(F.broadcast(drawn), "doc_id", "left_semi").limit(most).toArrow()
    texts = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"].combine_chunks()
    return pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
