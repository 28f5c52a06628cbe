"""Neighbours against brute force: recall on random vectors, exact order on small and odd tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import nearest_vectors, rotate


def brute(vectors, query, k):
    q = np.array(vectors[query])
    def score(v):
        return float((q * v).sum() / (np.sqrt((q * q).sum()) * np.sqrt((v * v).sum())))
    return sorted(((-score(np.array(v)), i) for i, v in vectors.items() if i != query))[:k]


def test_rotation_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(5, 20))
    assert np.allclose((rotate(x, 3) ** 2).sum(1), (x ** 2).sum(1))


def test_recall(spark):
    rows = np.random.default_rng(4).normal(size=(3000, 32)).tolist()
    vectors = dict(enumerate(rows))
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").withColumn("id", F.lit(1))
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert len(got) == 60 and all(len(v) == 5 for v in got.values())
    assert sum(len(got[q] & {i for _, i in brute(vectors, q, 5)}) for q in got) / 300 >= 0.9


def test_odd_rows_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    good = {0: [1.0, 0.0, 0.1], 1: [1.0, 0.0, 0.1], 2: [-1.0, 0.0, 0.0], 3: [0.3, 0.3, 0.3], 50: [0.0, 1.0, 0.0]}
    good |= {k: [0.5, 0.2, 0.7] for k in range(60, 75)}
    bad = [(100, None), (150, [0.0, 0.0, 0.0]), (4, [nan, 1.0, 1.0]), (5, [inf, 1.0, 1.0]), (6, [None, 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (7, [])]
    df = spark.createDataFrame([*good.items(), *good.items(), *bad], "vec_id long, embedding array<float>")
    small = {i: np.float32(v).astype(float) for i, v in good.items()}
    got = [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()]
    assert sorted(got) == [(q, k, i, -s) for q in (0, 50) for k, (s, i) in enumerate(brute(small, q, 5), 1)]
    three = nearest_vectors(df.where("vec_id in (0, 1, 50)"), F.col("vec_id") == 0).collect()
    assert [r["vec_id"] for r in sorted(three, key=lambda r: r["rank"])] == [1, 50]
    assert nearest_vectors(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_an_odd_length_costs_only_itself(spark):
    rows = dict(enumerate(np.random.default_rng(5).normal(size=(40, 8)).tolist()))
    odd = [(100, [1.0] * 9), (101, [1.0, 0.0]), (102, [1.0, 0.5])]
    df = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_vectors(df, F.col("vec_id").isin(0, 100, 101)).collect()}
    assert len(got) == 6 and got[101, 1] == 102 and {i for (q, _), i in got.items() if q == 0} <= set(rows)


def test_recall_on_stored_vectors(spark, sf001):
    """Every vector is a query; they have no near neighbours, which is the hard case."""
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = {r.vec_id: r.embedding for r in df.collect()}
    unit = np.array(list(rows.values()), float)
    unit /= np.sqrt((unit * unit).sum(1, keepdims=True))
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    ids = np.array(list(rows))
    true = {i: set(ids[np.argsort(-n)[:5]].tolist()) for i, n in zip(ids.tolist(), near)}
    hits = sum(r.vec_id in true[r.query_id] for r in nearest_vectors(df, F.lit(True)).collect())
    assert hits >= 0.95 * 5 * len(rows)
