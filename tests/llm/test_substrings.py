"""Repeated windows against a brute-force version."""

from __future__ import annotations

import random
import re

from ledgerflow.llm.substrings import drop_repeated_windows

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows, length):
    words = [WORD.findall(t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - length + 1):
            if i is not None:
                key = tuple(w[k:k + length])
                first[key] = min(i, first.get(key, i))
    out = []
    for (i, _), w in zip(rows, words):
        gone = set()
        for k in range(len(w) - length + 1):
            if i is not None and first[tuple(w[k:k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def test_matches_brute_force_on_odd_rows(spark):
    pick = random.Random(5)
    passages = [[f"p{k}w{i}é" for i in range(pick.randint(3, 30))] for k in range(12)]
    rows = [(None, " ".join(passages[0])), (7, None), (8, ""), (9, " \t\n "), (10, "a b  c\x0bd"),
            (11, "x " * 60), (12, "x " * 40), (12, "x " * 40), (13, " ".join(passages[1])), (13, "other words here"),
            (5, "y" * 300_000 + " " + " ".join(passages[2]))]
    for i in range(20, 140):
        parts = []
        for _ in range(pick.randint(0, 6)):
            parts += pick.choice(passages) if pick.random() < 0.5 else [f"u{pick.randint(0, 10**6)}"]
        rows.append((i, pick.choice([" ", "\n", "  "]).join(parts)))
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as at", "'x' as version")
    for parts in (1, 7):
        got = [tuple(r) for r in drop_repeated_windows(df.repartition(parts), 5).collect()]
        assert sorted(got, key=repr) == brute_force(rows, 5)


def test_empty_table(spark):
    assert drop_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
