"""Fingerprints of odd and edited texts, and the length-partitioned join against all pairs."""

from __future__ import annotations

import random

from ledgerflow.llm.spots import _members, add_fingerprints, jaccard, likeness, similar_fingerprints


def test_odd_texts(spark):
    say = "the cat sat on a mat and the dog was with it for days in this house of wood "
    rows = [(1, say * 3, say.upper()), (2, None, ""), (3, "word", "word"), (4, "a b", "b a"), (5, say, say + "the new end here"),
            (6, "x" * 200_000, None)]
    df = spark.createDataFrame(rows, "n int, t string, u string")
    got = {r["n"]: r for r in add_fingerprints(df, {"t": "f", "u": "g"}).withColumn("near", likeness("f", "g")).collect()}
    assert got[2]["f"] == got[2]["g"] == "" and got[2]["near"] == 1
    assert got[3]["near"] == 1 and got[3]["f"] and got[4]["near"] == 0
    assert 0.5 < got[5]["near"] < 1 and got[6]["near"] == 0
    assert add_fingerprints(df.limit(0), {"t": "f"}).collect() == []


def test_join_finds_every_similar_pair(spark):
    pick = random.Random(1)
    sets = []
    for _ in range(40):
        base = pick.sample(range(10**6), pick.randint(1, 60))
        for _ in range(3):
            own = set(base) - set(pick.sample(base, len(base) // 10)) | set(pick.sample(range(300), pick.randint(0, 4)))
            sets.append("".join(f"{x:08x}" for x in sorted(own)))
    df = spark.createDataFrame([(s,) for s in [*sets, *sets[:20], "", None]], "fingerprint string")
    got = {frozenset((r["a"], r["b"])) for r in similar_fingerprints(df).collect()}
    known = sorted(set(sets) - {""})
    assert got == {frozenset((a, b)) for i, a in enumerate(known) for b in known[:i] if jaccard(_members(a), _members(b)) >= 0.8}
