"""Find licence statements by phrases and by an exact set-similarity join with known wordings."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm.license_texts import STATEMENTS, TEXTS
from riverline.llm.storage import read, stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Least share of a wording's different words that a block must hold.
CONTAINED = 0.85


def spaced_words(text: Column) -> Column:
    """The words of a text with ASCII capitals lowered, each between two single spaces; one space without words."""
    # The Kelvin sign is the only other character whose lower case is an ASCII letter alone.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), BETWEEN_WORDS, " ")


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, phrase: str) -> Column:
    """Number, first and last word position of a phrase in :func:`spaced_words`; null where it is absent."""
    whole = f" {phrase} "
    before = _spaces(F.substring_index(words, whole, 1))
    after = _spaces(F.substring_index(words, whole, -1))
    count = F.regexp_count(words, F.lit(f" (?={phrase} )")).cast("long")
    last = _spaces(words) - after - len(phrase.split()) - 1
    return F.when(F.contains(words, F.lit(whole)), F.struct(count.alias("n"), before.alias("first"), last.alias("last")))


@dataclass(frozen=True)
class Wording:
    """A licence wording: its label, its different words, and half the length of the blocks it is sought in."""

    label: str
    words: frozenset[str]
    span: int

    @property
    def needed(self) -> int:
        """Fewest of its words that a block must hold."""
        return math.ceil(CONTAINED * len(self.words))


def wordings(templates: Iterable[tuple[str, str]]) -> list[Wording]:
    """Wordings from labels and plain texts of any length; the span is the next power of two of the number of words."""
    listed = [(label, [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]) for label, text in templates]
    return [Wording(label, frozenset(words), 1 << (len(words) - 1).bit_length()) for label, words in listed if words]


def _tokens(words: Iterable[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def contained_wordings(texts: DataFrame, known: list[Wording]) -> DataFrame:
    """Labels and containment of every wording that a block of a text holds: ``row_key``, ``label``, ``containment``.

    ``texts`` has ``row_key``, ``present`` (the wordings' words in the text)
    and ``words`` (as :func:`spaced_words` gives them). Blocks are twice as
    long as the span of the wordings sought in them and start every span, so
    a passage as long as the wording stands whole in one.

    All words of the wordings are ordered from the rarest by the number of
    texts that hold them, and blocks keep only such words. Where a block holds
    enough of a wording, their first shared word is among the first of both
    in that order: blocks and wordings meet on those alone (prefix filter).
    Blocks with too few words are left out (length filter), and so are pairs
    with too few words behind the shared one on either side (positional
    filter). The rest is counted on whole sets.
    """
    counts = {r["token"]: r["n"] for r in texts.select(F.explode("present").alias("token")).groupBy("token").agg(F.count("*").alias("n")).collect()}
    ordered = {w: sorted(w.words, key=lambda t: (counts.get(t, 0), t)) for w in known}
    prefixes = texts.sparkSession.createDataFrame(
        [(t, w.span, w.label, ordered[w], place, w.needed) for w in known for place, t in enumerate(ordered[w][: len(w.words) - w.needed + 1])],
        "token string, span int, label string, tokens array<string>, place int, needed int",
    )
    spans = []
    for span in sorted({w.span for w in known}):
        own = [w for w in known if w.span == span]
        words = sorted({t for w in own for t in w.words}, key=lambda t: (counts.get(t, 0), t))
        sought = reduce(or_, [F.size(F.array_intersect("present", _tokens(ordered[w]))) >= w.needed for w in own])
        spans.append(F.when(sought, F.struct(F.lit(span).alias("span"), F.lit(min(w.needed for w in own)).alias("least"), _tokens(words).alias("order"))))
    listed = texts.select("row_key", F.split(F.trim("words"), " ").alias("listed"), F.explode(F.array_compact(F.array(*spans))).alias("s")).select("row_key", "listed", "s.*")
    starts = F.sequence(F.lit(1), F.greatest(F.size("listed") - F.col("span"), F.lit(1)), F.col("span"))
    # The intersection keeps the order of its first array.
    held = F.transform(starts, lambda i: F.array_intersect("order", F.slice("listed", i, 2 * F.col("span"))))
    blocks = listed.select("row_key", "span", "least", F.explode(held).alias("held")).where(F.size("held") >= F.col("least"))
    first = F.slice("held", F.lit(1), F.size("held") - F.col("least") + 1)
    # The wordings are a parameter of some hundred rows, whatever the size of the texts.
    met = blocks.select("row_key", "span", "held", F.posexplode(first).alias("at", "token")).join(F.broadcast(prefixes), ["span", "token"])
    behind = F.least(F.size("tokens") - F.col("place"), F.size("held") - F.col("at"))
    shared = F.size(F.array_intersect("held", "tokens"))
    found = met.where(behind >= F.col("needed")).where(shared >= F.col("needed"))
    return found.groupBy("row_key", "label").agg(F.max(shared / F.size("tokens")).alias("containment"))


def license_statements(docs: DataFrame, templates: Iterable[tuple[str, str]] = STATEMENTS + TEXTS) -> DataFrame:
    """Licence labels of each row of ``docs`` (``doc_id``, ``text``).

    ``n_base`` counts the places of all phrases, ``first_word`` and
    ``last_word`` are the first and last of their starts, null without any.
    ``labels`` adds those of the wordings in ``templates`` (label, text) that
    :func:`contained_wordings` finds. ``score`` is 1 where a phrase stands,
    else the highest containment of a wording found, else 0. A null text is an
    empty one without words. Texts of any length are read whole, rows that
    repeat are all returned, other columns are ignored, and an empty table
    gives an empty one.
    """
    known = wordings(templates)
    vocabulary = sorted(frozenset().union(*[w.words for w in known]))
    spaced = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), spaced_words(F.col("text")).alias("words"))
    places = [phrase_places(F.col("words"), p).alias(f"p{i}") for i, p in enumerate(PHRASES)]
    listed = spaced.select("*", *places, F.array_intersect(F.split("words", " "), _tokens(vocabulary)).alias("present"))
    enough = reduce(or_, [F.size(F.array_intersect("present", _tokens(sorted(w.words)))) >= w.needed for w in known], F.lit(False))
    found = F.array(*[f"p{i}" for i in range(len(PHRASES))])
    named = F.array_compact(F.array(*[F.when(F.col(f"p{i}").isNotNull(), F.lit(label)) for i, label in enumerate(PHRASES.values())]))
    rows = stored(
        listed.select(
            "doc_id", "row_key", "present", (_spaces(F.col("words")) - 1).alias("n_words"), F.when(enough, F.col("words")).alias("words"),
            F.aggregate(found, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["n"], F.lit(0))).alias("n_base"),
            F.array_min(F.transform(found, lambda p: p["first"])).alias("first_word"),
            F.array_max(F.transform(found, lambda p: p["last"])).alias("last_word"),
            named.alias("base"),
        ),
        "license-words",
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    more = contained_wordings(rows, known).groupBy("row_key").agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    return rows.join(more, "row_key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of all documents."""
    return license_statements(read(spark, folder, "documents"))
