"""Vector operators against brute force, with odd vectors."""

from __future__ import annotations

import numpy as np

from riverline.llm import covertree, search

VECTORS = "vec_id long, embedding array<float>, label int"


def made_up(n: int = 400) -> np.ndarray:
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(n, 8)) * rng.uniform(0.1, 5, size=(n, 1))
    rows[50:90] = rows[:40] + rng.normal(size=(40, 8)) * 0.05
    rows[90:120] = rows[0]
    return rows.astype(np.float32)


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(covertree, "VECTORS_PER_NODE", 40)
    rows = made_up()
    labels = np.arange(len(rows)) % 2
    odd = [(1000, None, 0), (1001, [], 0), (1002, [0.0] * 8, 0), (1003, [float("nan")] * 8, 0), (1004, [None] * 8, 1), (1005, rows[0].tolist(), None)]
    table = spark.createDataFrame([(i, r.tolist(), int(k)) for i, (r, k) in enumerate(zip(rows, labels, strict=True))] + odd, VECTORS)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    link = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    reached = np.arange(len(rows))
    for _ in rows:
        reached = np.where(link, reached, len(rows)).min(axis=1)
    found = {r["vec_id"]: r for r in covertree.linked_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(len(rows))] == (link.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == reached.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1000, 1006))
    assert covertree.linked_vectors(table.where("vec_id < 0")).count() == 0


def test_vectors_of_different_length_stay_apart(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.0, 0.0], 0), (3, [2.0, 0.01], 0), (4, [3.0, 0.0, 0.01], 0), (5, [1.0], 0), (5, [1.0], 0)]
    found = covertree.linked_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 1, 2), (5, 1, 5), (5, 1, 5)]


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(search, "PROBES", 30)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 20)
    rows = np.floor(made_up() * 16).astype(float)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in search.top_products(table, table.where("vec_id % 10 = 0"), 5).collect()}
    for q in range(0, len(rows), 10):
        scores = rows @ rows[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -scores))[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, int(scores[i])) for i in best]
    assert search.top_products(table.where("vec_id < 3"), table.where("vec_id = 0"), 5).count() == 2
    assert search.top_products(table.where("vec_id < 0"), table.where("vec_id < 0"), 5).count() == 0
