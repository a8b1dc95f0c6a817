"""Phrases, page archives, source divergence and the whole pipeline against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverline.llm import archives, collocations, divergence
from riverline.session import new_work_dir

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with common phrases, repeated rows, nulls, one long text and columns whose names clash with added ones."""
    rng = random.Random(4)
    phrases = ["in spite of", "New York city", "very very", "très bien", "a", "b", "c", "d", "e.", "f\n", "\t", "G-7 ,"]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(1, 40))) for _ in range(150)]
    texts += [texts[0], texts[0], None, "", " ", "...", "é" * 500, " ".join(rng.choices(phrases, k=5000))]
    langs = ["en", "en", "fr", None, ""]
    return [(t, langs[i % 5], None if i % 11 == 0 else f"s{i % 7}", "clash", i) for i, t in enumerate(texts)] + [("...", "xx", "only", "clash", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string, source string, rank string, n long").repartition(5)


def plain_phrases(rows, least, most, covered):
    counts = defaultdict(Counter)
    for text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            found = tuple(re.findall("[^ \t]+", piece))
            for k in (1, 2, 3):
                counts["und" if lang is None else lang].update(found[i : i + k] for i in range(len(found) - k + 1))
    for lang, count in counts.items():
        n = sum(v for k, v in count.items() if len(k) == 1)
        often = {k: v for k, v in count.items() if len(k) > 1 and v >= least}
        inside = {part for k, v in often.items() if len(k) == 3 for part in (k[:2], k[1:]) if 100 * v >= covered * count[part]}
        best = []
        for k, a in often.items():
            if k not in inside:
                score, _, left, right = min((1_000_000 * a * a // (count[k[:i]] * count[k[i:]]), i, count[k[:i]], count[k[i:]]) for i in range(1, len(k)))
                best.append((-score, -a, " ".join(k).encode(), left, right))
        yield from ((lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:most], 1))


@pytest.mark.parametrize(("least", "most", "covered"), [(10, 2000, 50), (2, 7, 90)])
def test_phrases_equal_plain_counts(docs, rows, least, most, covered):
    got = [tuple(r) for r in collocations.collocations(docs, least, most, covered).collect()]
    assert sorted(got) == sorted(plain_phrases(rows, least, most, covered))
    assert len({r[0] for r in got}) == 4


def test_tiles_count_like_a_dictionary():
    """Frequent numbers fill a dense tile; rare and large ones are listed."""
    rng = np.random.default_rng(1)
    left = np.concatenate([rng.integers(1, 40, 100_000), rng.integers(1, 2**31, 500), [1030] * 3])
    right = np.concatenate([rng.integers(1, 40, 100_000), rng.integers(1, 2**31, 500), [5] * 3])
    keys, counts = collocations.tile_counts(left, right)
    assert dict(zip(zip((keys >> 32).tolist(), (keys % 2**32).tolist()), counts.tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_scores_are_exact_beyond_64_bits(spark):
    a, b, c = 90_000_000_000_001, 90_000_000_000_007, 99_999_999_999_999
    row = spark.createDataFrame([(a, b, c)], "a long, b long, c long").select(collocations._score("a", "b", "c"))
    assert row.first()[0] == 1_000_000 * a * a // (b * c)


def plain_divergence(rows, least, most):
    seen, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        seen[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, count in seen.items():
        kept = [t for t, n in count.items() if n >= least]
        groups = {s: c for (g, s), c in used.items() if g == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return [1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept]

        whole = shares(sum(groups.values(), Counter()))
        for source, own in groups.items():
            pairs = [(-sum(map(apart, shares(own), shares(c))), s.encode()) for s, c in groups.items() if s != source]
            terms = [(-apart(p, q), t.encode()) for t, p, q in zip(kept, shares(own), whole) if own[t] and p > q]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                yield from ((lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1))


@pytest.mark.parametrize("blocks", [(48, 4096), (2, 3)])
def test_divergence_equals_plain_sums_for_any_blocks(docs, rows, blocks, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", blocks[0])
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", blocks[1])
    assert sorted(tuple(r) for r in divergence.source_divergence(docs, 5, 4).collect()) == sorted(plain_divergence(rows, 5, 4))


@pytest.mark.parametrize("least", [0, 10])
def test_archives_give_back_every_page(spark, least):
    """Made-up pages: copies, one popular page, empty, null and binary-looking payloads, odd addresses, a row without an id."""
    rng = random.Random(6)
    html = [f"<html><head><title>{i}</title></head><body>{'<p>text</p>' * rng.randrange(50)}</body></html>" for i in range(300)]
    html += [html[3]] * 50 + ["", None, "", "tiny", "tiny", "\r\n\r\nWARC/1.1\r\n\r\n", "é" * 200_000]
    made = [(1000 - i, f"http://a.example/{i} \r\nx: y" if i % 50 == 0 else None if i % 7 == 0 else f"http://a.example/é{i}", h) for i, h in enumerate(html)]
    made.append((None, "http://a.example/", html[3]))
    pages = spark.createDataFrame(made, "page_id long, url string, html string").withColumn("digest", F.lit("clash")).repartition(3)
    files = archives.write_archives(pages, new_work_dir(spark, "archive-test"), least)
    assert files.agg(F.sum("records")).first()[0] == len(made)
    got = {r.id: r for r in archives.read_archives(files).collect()}
    first = {}
    for number, _, text in sorted((m for m in made if m[0] is not None), key=lambda m: m[0]):
        first.setdefault(text or "", number)
    for number, url, text in made:
        payload, record = (text or "").encode(), got[None if number is None else str(number)]
        again = number is not None and len(payload) >= least and first[text or ""] != number
        assert (record.record_type, record.refers_to) == (("revisit", str(first[text or ""])) if again else ("response", None))
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.payload_bytes == len(payload) and record.payload == (None if again else payload)
        assert record.url == (url and url.replace(" ", "%20").replace("\r", "%0D").replace("\n", "%0A"))


def test_damaged_archive_is_an_error(tmp_path):
    with pytest.raises(ValueError, match="digest"):
        archives._page({"warc-type": "response", "warc-record-id": "<urn:x-page:1>", "warc-payload-digest": "sha1:A"},
                       b"HTTP/1.1 200 OK\r\nContent-Length: 1\r\n\r\nx")


def test_empty_tables(spark, docs):
    none = docs.where("n < 0")
    assert collocations.collocations(none).count() == 0
    assert divergence.source_divergence(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(pages, new_work_dir(spark, "archive-test"))).count() == 0


def test_pipeline_keeps_clean_texts_once(spark):
    """Made-up documents: junk goes, one of each group of copies stays, and the rest ends in sequences."""
    import corpus_pipeline
    from riverline.llm.storage import stored

    rng = random.Random(12)
    text = lambda: " ".join(rng.choice(["the", "of", "a"]) if rng.random() < 0.35 else f"word{rng.randrange(2000)}" for _ in range(90))
    clean = [text() for _ in range(200)]
    texts = [*clean, *clean[:30], *["### $$$ %%% " * 40] * 20, None, ""]
    made = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, ""), "stage")
        assert kept.columns == docs.columns
        if name == "near-duplicate removal":
            assert {r.doc_id for r in kept.collect()} <= set(range(200)) and kept.count() >= 195
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count() > 0
    assert "TOKENIZER_DIR" in os.environ
