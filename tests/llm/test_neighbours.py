"""Nearest neighbours against a comparison of all vectors."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from starwright.llm import neighbours as module
from starwright.llm.neighbours import nearest_neighbours
from starwright.llm.queries import nearest_vectors

LARGE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def plain(rows, asks, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    out = []
    for i, v in rows:
        if asks(i):
            score = np.sqrt(np.square(vectors - np.array(v, float)).sum(axis=1))
            order = [j for j in np.lexsort((ids, score)) if ids[j] != i][:k]
            out += [(i, r + 1, int(ids[j]), float(score[j])) for r, j in enumerate(order)]
    return sorted(out)


def test_exact_when_all_leaves_are_seen(spark, monkeypatch):
    monkeypatch.setattr(module, "SLICE_ROWS", 50)
    rng = np.random.default_rng(1)
    rows = [(k, rng.normal(size=5).round(1).tolist()) for k in range(300)]
    rows += [(400 + k, [1.0, 2.0, 0.0, 0.0, -1.0]) for k in range(150)]
    odd = [(900, None), (910, []), (920, [0.0] * 5), (930, [1.0, None, 1.0, 1.0, 1.0]),
           (940, [float("nan")] * 5), (950, [float("inf"), 1.0, 1.0, 1.0, 1.0]), (960, [1.0]), (None, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, leaf int, slice int")
    got = nearest_neighbours(table, F.col("vec_id") % 10 == 0, leaves=10_000).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 10 == 0, 10)
    few = nearest_neighbours(table.filter("vec_id < 4"), F.lit(True)).collect()
    assert sorted(map(tuple, few)) == plain(rows[:4], lambda i: True, 10)
    assert nearest_neighbours(table.filter("vec_id > 899"), F.lit(True)).count() == 0


def test_repeated_rows_crowd_out_nobody(spark):
    rng = np.random.default_rng(2)
    rows = [(k, rng.normal(size=4).tolist()) for k in range(20)]
    table = spark.createDataFrame(rows + rows + rows[3:4] * 10, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") < 5).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i < 5, 10)


def test_recall(spark):
    table = spark.read.parquet(f"{LARGE}/embeddings.parquet").filter("embedding IS NOT NULL")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    want = {r[:3:2] for r in plain(rows, lambda i: i % 100 == 0, 10)}
    got = {(r.query_id, r.vec_id) for r in nearest_vectors(spark, LARGE).collect()}
    assert len(got) == len(want) and len(got & want) / len(want) >= 0.95
