import numpy as np
import pytest

from ledgerflow.llm import linked
from ledgerflow.llm.linked import linked_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, threshold):
    """Links and smallest linked id of every vector, by comparing all pairs of a label."""
    n, root = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for label in {x[2] for x in rows}:
        own = [(i, np.asarray(v)) for i, v, x in rows if x == label]
        unit = np.stack([v / np.linalg.norm(v) for _, v in own])
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= threshold, 1))):
            i, j = own[a][0], own[b][0]
            n[i] += 1
            n[j] += 1
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {i: (n[i], find(i), find(i) == i) for i in n}


def clustered(seed: int, spreads: list[float], size: int, singles: int, dim: int = 16) -> list:
    rng = np.random.default_rng(seed)
    rows = [rng.standard_normal(dim) for _ in range(singles)]
    for spread in spreads:
        centre = rng.standard_normal(dim)
        rows += [centre + spread * rng.standard_normal(dim) for _ in range(size)]
    return [(int(i), v.tolist(), int(rng.integers(0, 2))) for i, v in zip(rng.permutation(len(rows)), rows)]


def result(spark, rows, **kwargs):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(spark.createDataFrame(rows, SCHEMA), **kwargs).collect()}


@pytest.mark.parametrize("small_groups", [False, True])
def test_links_equal_all_pairs(spark, monkeypatch, small_groups):
    """Tight and loose groups of copies, so that some pairs of balls are only partly within range."""
    if small_groups:
        for name, value in {"BLOCK": 16, "SHARD": 60, "CELL": 200}.items():
            monkeypatch.setattr(linked, name, value)
    rows = clustered(1, [0.0, 0.001, 0.05, 0.15, 0.2, 0.25], 60, 200)
    expected, got = brute_force(rows, 0.93), result(spark, rows)
    links, found = sum(n for n, _, _ in expected.values()), sum(n for n, _, _ in got.values())
    assert all(got[i][0] <= expected[i][0] for i in expected)
    assert found >= (0.97 if small_groups else 0.995) * links


def test_tight_copies_are_counted_exactly(spark):
    rows = clustered(2, [0.0, 0.001, 0.05, 0.1], 300, 500, dim=64)
    assert result(spark, rows) == brute_force(rows, 0.93)


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1),
            (6, [0.0, 0.0], 1), (7, [1.0, None], 1), (8, [float("nan"), 1.0], 1), (9, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1), (10, [], 1)]
    got = result(spark, rows)
    assert got.pop(1) == (1, 1, True) and got.pop(2) == (1, 1, False)
    assert got == {i: (0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10)}
    assert result(spark, []) == {}
