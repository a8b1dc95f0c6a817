"""Document operators against plain versions on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverline.llm import license_texts, licenses, mixing, neardup, packing, quality, repeats, sharding, suffixes, toxicity

DOCS = "doc_id long, text string, source string, size string, row string"
WORD = r"[^\x20\x09-\x0D]+"


def words(rng: random.Random, n: int, of: int = 400) -> str:
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: plain ones, copies, near copies, a shared passage, short, empty, periodic and null ones."""
    rng = random.Random(3)
    base = [words(rng, rng.randrange(5, 200)) for _ in range(60)]
    passage = words(rng, 40)
    near = [b.replace("w1", "x1", 1) for b in base[:10]]
    mixed = [f"{words(rng, 20)} {passage} {words(rng, 9)}" for _ in range(6)]
    return [*base, *base[:5], *near, *mixed, None, "", " ", "one", "ONE", "é" * 120, "ab " * 100, None, words(rng, 6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those that operators add."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def shingles(text: str | None, n: int) -> set:
    found = re.findall(WORD, (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return set(zip(*[found[i:] for i in range(n)], strict=False)) or ({tuple(found)} if found else set())


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = [shingles(t, 2) for t in texts]
    reached = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    reached[i] = reached[j] = min(reached[i], reached[j])
    found = {r["doc_id"]: r for r in neardup.near_duplicates(docs, words=2).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == dict(enumerate(reached))
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    kept = neardup.keep_one_of_each(docs)
    assert kept.columns == docs.columns


def test_texts_meet_only_the_names_of_dropped_documents(docs, monkeypatch):
    """Few documents are dropped, so their names can reach the texts without a shuffle of all texts."""
    written, stored = [], neardup.stored
    monkeypatch.setattr(neardup, "stored", lambda df, name: written.append(stored(df, name)) or written[-1])
    kept = {r.doc_id for r in neardup.keep_one_of_each(docs).collect()}
    assert kept and {r.doc_id for r in written[-1].collect()} == {r.doc_id for r in docs.collect()} - kept


@pytest.mark.parametrize(("task_bytes", "common"), [(repeats.BYTES_PER_TASK, repeats.COMMON), (1000, 20), (1, 1000)])
def test_repeats_equal_every_window(docs, texts, monkeypatch, task_bytes, common):
    monkeypatch.setattr(repeats, "BYTES_PER_TASK", task_bytes)
    monkeypatch.setattr(repeats, "COMMON", common)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        expected[i] = (int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), hashlib.sha256(kept).hexdigest())
    rows = repeats.remove_repeats(docs).select("row.doc_id", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert repeats.without_repeats(docs).count() == len(texts)


def test_maximal_repeats_equal_brute_force():
    rng = random.Random(14)
    for _ in range(300):
        letters = b"abc"[: rng.randrange(1, 4)]
        strings = list({bytes(rng.choices(letters, k=rng.randrange(1, 40))): 0 for _ in range(rng.randrange(1, 7))})
        least, expected = rng.choice([1, 2, 5]), {}
        places = defaultdict(list)
        for i, s in enumerate(strings):
            for a in range(len(s)):
                for b in range(a + least, len(s) + 1):
                    places[s[a:b]].append((i, a))
        for repeat, at in places.items():
            left = {strings[i][a - 1] if a else (i,) for i, a in at}
            right = {strings[i][a + len(repeat)] if a + len(repeat) < len(strings[i]) else (i,) for i, a in at}
            if min(len(at), len(left), len(right)) > 1:
                expected[repeat] = sorted(at)
        tree = suffixes.repeat_tree(strings, least)
        place = list(zip(tree.string.tolist(), tree.offset.tolist(), strict=True))
        groups = [(sorted(place[a : b + 1]), n) for a, b, n in zip(tree.low, tree.high, tree.length, strict=True)]
        assert {strings[at[0][0]][at[0][1] : at[0][1] + n]: at for at, n in groups} == expected and len(groups) == len(expected)


@pytest.mark.parametrize("task_bytes", [repeats.BYTES_PER_TASK, 1000])
def test_repeat_groups_hold_every_place(docs, texts, monkeypatch, task_bytes):
    monkeypatch.setattr(repeats, "BYTES_PER_TASK", task_bytes)
    found, places = defaultdict(set), defaultdict(set)
    for r in repeats.repeat_groups(docs).collect():
        found[r["repeat"], r["length"]].add((r["doc_id"], r["start"]))
    data = [(t or "").encode() for t in texts]
    for i, text in enumerate(data):
        for at in range(len(text) - 99):
            places[text[at : at + 100]].add((i, at))
    together = defaultdict(set)
    for (_, length), group in found.items():
        assert length >= 100 and len(group) > 1 and len({data[i][a : a + length] for i, a in group}) == 1
        for shift in range(length - 99):
            moved = {(i, a + shift) for i, a in group}
            together[data[min(moved)[0]][min(moved)[1] :][:100]] |= moved
    assert together == {p: at for p, at in places.items() if len(at) > 1}


def test_no_task_gathers_a_common_passage(spark, monkeypatch):
    """Made-up footer that every text ends with."""
    monkeypatch.setattr(repeats, "BYTES_PER_TASK", 5000)
    rng = random.Random(6)
    footer = words(rng, 50)
    docs = spark.createDataFrame([(i, f"{words(rng, 30)} {footer}") for i in range(200)], "doc_id long, text string")
    found = repeats.repeated_stretches(docs).withColumn("size", F.octet_length("stretch"))
    rare = found.where("not common").groupBy("name").agg(F.sum("size").alias("size")).where("size > 5000")
    assert rare.count() == 0 and found.where("common").count() >= 200
    kept = repeats.without_repeats(docs).where("doc_id > 0")
    assert kept.where(F.col("text").contains(footer[:100])).count() == 0


def test_repeated_rows_keep_their_text(spark):
    """Made-up rows: one document twice, a copy of it, and another text under the same id that shares a passage."""
    rng = random.Random(4)
    passage, tail, other = words(rng, 60), words(rng, 60), words(rng, 60)
    rows = [(1, passage), (1, passage), (2, passage), (3, f"{passage} {tail}"), (3, f"{passage} {tail}"), (4, tail), (4, other)]
    kept = sorted(tuple(r) for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [r for r in kept if r[0] in (1, 2)] == [(1, passage), (1, passage), (2, "")]
    assert kept[3] == kept[4] and kept[3][1].endswith(tail)
    assert kept[5:] == sorted([(4, ""), (4, other)])


def test_packing_is_an_exact_round_trip(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.VOCABULARY))
    rows = packing.pack_documents(docs, folder).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 4096
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(pieces["start"], pieces["length"], strict=True)] == pieces["ids_crc32"].tolist()
        assert pieces["length"].sum() == len(ids)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    lengths = np.random.default_rng(1).integers(1, 60, 300)
    bins, offsets = packing.best_fit(lengths, np.array([100.0, 4.0, 5000.0]), np.array([1.0, 0.5, 0.5]), rule)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 5000
        assert sorted(offsets[bins == b]) == sorted(np.sort(offsets[bins == b]))


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, f"s{i % 5}" if i % 5 else None, rng.randrange(0, 50)) for i in range(4000)] + [(i, "tiny", 1) for i in range(4000, 4003)]
    docs = spark.createDataFrame(rows, "row_key long, source string, size long")
    mixed = mixing.mix_sources(docs)
    first, again = (x.orderBy("row_key").toPandas() for x in (mixed, mixing.mix_sources(docs)))
    assert first["copies"].equals(again["copies"]) and first["copies"].between(0, 3).all()
    totals = first.assign(taken=first["copies"] * first["size"]).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((totals["taken"] - totals["target"]).abs() <= 50).all()
    assert totals["target"].sum() == pytest.approx(first["size"].sum())
    assert totals.loc["tiny", "target"] == 9


def test_mixed_rows_that_repeat_count_each_time(spark):
    """Made-up texts of 10 words; each row of source a stands there four times, and one text has two sources."""
    rng = random.Random(12)
    rows = [(i, words(rng, 10), "a", "x") for i in range(150)] * 4 + [(i, words(rng, 10), "b", "x") for i in range(200, 800)]
    rows += [(900, rows[0][1], "a", "x"), (900, rows[0][1], "b", "x"), (901, None, "b", "x"), (902, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = dict(map(tuple, mixed.where("text != ''").groupBy("source").count().collect()))
    assert abs(taken["a"] - 1202 / 3) <= 8 and abs(taken["b"] - 2 * 1202 / 3) <= 8


def test_mix_replaces_columns_of_its_own_names(spark):
    rows = spark.createDataFrame([(i, "a", 5, "clash", "clash") for i in range(9)], "row_key long, source string, size long, target string, copies string")
    assert {(r["target"], r["copies"]) for r in mixing.mix_sources(rows).collect()} == {(45.0, 1)}


def test_shards_are_balanced_and_gapless(docs, texts):
    rows = sharding.shard_documents(docs, shards=3).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert rows["size"].sum() == sum(len((t or "").encode()) + 1 for t in texts)


def test_equal_texts_share_a_shard(spark):
    """Made-up texts; copies of three of them take 2 to 6 % of the rows, those of a fourth more than a shard holds."""
    rng = random.Random(7)
    copies = {words(rng, 20): n for n in (40, 80, 120, 300)}
    texts = [t for t, n in copies.items() for _ in range(n)] + [words(rng, 20) for _ in range(1460)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    shards = rows.groupby("text_crc32")["shard"].nunique()
    assert [int(shards[zlib.crc32(t.encode())]) for t in copies] == [1, 1, 1, 3]
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.05 * sizes.mean()


def test_many_middling_groups_leave_shards_even(spark):
    """Made-up sizes: 600 groups of 200 rows among rows that stand alone."""
    row = F.col("doc_id")
    docs = spark.range(260_000).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.xxhash64("doc_id").alias("row_key"), F.xxhash64(F.when(row < 120_000, row % 600).otherwise(row)).alias("group_key"),
        F.lit(0).cast("long").alias("text_crc32"), F.lit(100).cast("long").alias("size"), F.lit(15).cast("long").alias("words"),
    )
    dealt = sharding.deal_shards(docs)
    rows = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert sum(rows) == 260_000 and len(rows) == 16 and max(rows) < 1.01 * min(rows)
    shards = dealt.where("doc_id < 120000").groupBy(F.col("doc_id") % 600).agg(F.count_distinct("shard").alias("n"))
    assert shards.where("n > 1").count() == 0


def test_licences_count_every_phrase(spark):
    texts = ["Some. CC-BY, and CC BY again", "The GNU General Public License", None, "", "all rights; RESERVED cc by", "Released under the MIT License. Thanks", "license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:7] for r in licenses.license_statements(docs).collect()}
    assert found[0] == (7, 2, 1, 4, "cc-by", "cc-by")
    assert found[1] == (5, 1, 2, 2, "gpl", "gpl")
    assert found[2] == found[3] == (0, 0, None, None, "", "")
    assert found[4] == (5, 2, 0, 3, "cc-by,reserved", "cc-by,reserved")
    assert found[5] == (6, 0, None, None, "", "mit")
    assert found[6] == (1, 0, None, None, "", "")


def test_wordings_equal_all_pairs(spark):
    """Made-up licences of 4 to 150 words stand whole, changed, cut or scattered in made-up texts."""
    rng = random.Random(12)
    templates = [(f"t{i}", words(rng, n, 300)) for i, n in enumerate((4, 9, 16, 17, 40, 150))]
    texts = [None, "", "w1"]
    for _ in range(150):
        passage = rng.choice(templates)[1].split()
        passage = ["changed" if rng.random() < rng.choice([0, 0.1, 0.3]) else w for w in passage]
        gap = rng.choice([0, 0, 5])
        texts.append(f"{words(rng, rng.randrange(200))} {(' z' * gap + ' ').join(passage)}, {words(rng, rng.randrange(200))}")
    expected = {}
    for i, text in enumerate(texts):
        listed, best = re.findall(r"\w+", text or ""), {}
        for label, wording in templates:
            own, span = set(wording.split()), 1
            while span < len(wording.split()):
                span *= 2
            for at in range(0, max(len(listed) - span, 1), span):
                share = len(own & set(listed[at : at + 2 * span])) / len(own)
                if share >= licenses.CONTAINED:
                    best[label] = max(best.get(label, 0), share)
        expected[i] = (",".join(sorted(best)), pytest.approx(max(best.values(), default=0)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.license_statements(docs, templates).collect()}
    assert found == expected and len({e[0] for e in expected.values()}) > 6


def test_whole_licences_are_named(spark):
    rng = random.Random(13)
    rows = [(i, f"{words(rng, 90 + i)} {text.upper()} {words(rng, 300)}", "clash", "clash") for i, (_, text) in enumerate(license_texts.TEXTS)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, label string, words string")
    found = licenses.license_statements(docs).collect()
    assert len(found) == 2 * len(rows)
    assert all(license_texts.TEXTS[r["doc_id"]][0] in r["labels"].split(",") for r in found)


def test_toxicity_on_held_out_texts(spark):
    """Made-up mild words stand for toxic ones."""
    rng = random.Random(8)
    rows = [(i, words(rng, 60, 3000) + (" grumblesome zorkish blatherer" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, table.where("doc_id < 400")).collect()}
    right = [(scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:]]
    assert np.mean(right) > 0.95 and len(scores) == 602


def test_quality_keeps_running_text(spark):
    rng = random.Random(9)
    clean = [" ".join(rng.choice(["the", "of", "a"]) if rng.random() < 0.35 else f"word{rng.randrange(900)}" for _ in range(80)) for _ in range(300)]
    junk = ["### $$$ %%% " * 40, "same same same same " * 20] * 20
    docs = spark.createDataFrame(list(enumerate([*clean, *junk, None, ""])), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.keep_running_text(docs).collect()}
    assert len(kept & set(range(300))) >= 297 and not kept & set(range(300, 342))


def test_quality_learns_from_more_than_copies(spark, monkeypatch):
    """Made-up texts, of which the clean one with the lowest hash has as many copies as the scorer learns from."""
    monkeypatch.setattr(quality, "TRAINING_SAMPLE", 300)
    rng = random.Random(10)
    clean = [" ".join(rng.choice(["the", "of", "a"]) if rng.random() < 0.35 else f"word{rng.randrange(900)}" for _ in range(80)) for _ in range(300)]
    junk = [f"### $$$ %%% {i} " * 40 for i in range(100)]
    table = spark.createDataFrame([(t,) for t in clean], "text string")
    copied = table.orderBy(F.xxhash64("text")).first()["text"]
    docs = spark.createDataFrame(list(enumerate([*clean, *junk, *[copied] * 300])), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.keep_running_text(docs).collect()}
    assert len(kept & set(range(300))) >= 297 and not kept & set(range(300, 400))


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert neardup.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert packing.pack_documents(none, os.environ["TOKENIZER_DIR"]).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert licenses.license_statements(none).count() == 0
    assert quality.keep_running_text(none).count() == 0
    assert toxicity.score_toxicity(none, none.withColumn("toxic", F.lit(1))).count() == 0
