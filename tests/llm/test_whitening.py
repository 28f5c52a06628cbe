import numpy as np
import pytest

from ledgerflow.llm.whitening import largest_eigenpairs, whiten


@pytest.mark.parametrize("size, count", [(64, 32), (300, 12), (5, 9)])
def test_eigenpairs_reach_double_precision(size, count):
    rng = np.random.default_rng(size)
    rows = rng.standard_normal((500, size)) * np.linspace(1, 3, size)
    matrix = rows.T @ rows / 500
    values, vectors = largest_eigenpairs(lambda x: matrix @ x, size, count)
    expected = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.abs(values - expected).max() < 1e-11
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11


def test_repeated_eigenvalues():
    matrix = np.diag([3.0] * 4 + [1.0] * 36)
    values, vectors = largest_eigenpairs(lambda x: matrix @ x, 40, 6)
    assert np.abs(values - [3, 3, 3, 3, 1, 1]).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-12


def test_whitened_rows_match_a_local_computation(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((400, 10)) * np.arange(2, 22, 2)).astype(int) + 10**6
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(1000, None, "b"), (1001, [1, None] * 5, "c"), (1002, [1], "d")]
    got = whiten(spark.createDataFrame(rows, "vec_id long, x array<long>, n string"), 4).toPandas()
    assert len(got) == 400 * 4 and set(got.n) == {400}
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (x - x.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    assert np.abs(np.abs(wide) - np.abs(expected)).max() < 1e-9
    assert np.allclose(got.explained[:4], values[:4] / values.sum()) and got.identity_error.max() < 1e-10
    deviation = {i: sum((400 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for i, v in enumerate(x)}
    assert all(deviation[i] == d for i, d in zip(got.vec_id, got.deviation))


def test_no_variance(spark):
    schema = "vec_id long, x array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (2, [5, 5])], schema)).count() == 0
    # one direction has variance, two components are asked for
    assert whiten(spark.createDataFrame([(1, [5, 0]), (2, [5, 9])], schema), 2).count() == 2
