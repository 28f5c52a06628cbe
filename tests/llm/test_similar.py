"""Near-duplicate classes and link counts against all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ledgerflow.llm import similar
from ledgerflow.llm.similar import near_duplicates


def shingles(text):
    words = re.findall(r"[^\s!-/:-@\[-`{-~]+", (text or "").lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else None


@pytest.mark.parametrize("bucket", [500, 6])
def test_matches_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(similar, "BUCKET", bucket)
    pick = random.Random(8)
    rows = [(1, None), (2, ""), (3, "..."), (4, "one two"), (5, "One, two!"), (6, "word " * 30_000)]
    for k in range(25):
        base = [f"w{pick.randint(0, 5000)}" for _ in range(pick.randint(20, 200))]
        for _ in range(pick.choice([1, 2, 5, 14])):
            own = list(base)
            for _ in range(pick.randint(0, 3)):
                own[pick.randrange(len(own))] = "changed"
            rows.append((len(rows) + 10, " ".join(own)))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as n")
    got = {r["doc_id"]: r for r in near_duplicates(df.repartition(5), recall=0.99999).collect()}
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    near = {i: set() for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i != j and a and b and len(a & b) / len(a | b) >= 0.8:
                near[i].add(b)
    for _ in rows:
        for i in sets:
            label[i] = min([label[i], *(label[j] for j in sets if sets[j] in near[i])])
    assert {i: r["class_id"] for i, r in got.items()} == label
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(near[i] - {sets[i]}) for i in sets}
    assert sorted(i for i, r in got.items() if r["first_of_class"]) == sorted(set(label.values()))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rows_delivered_twice_count_once(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (3, "something else entirely")]
    got = {r.doc_id: r.n_links for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 0}
