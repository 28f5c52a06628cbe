"""Whitening of embeddings by a Jacobi-Davidson eigensolver whose matrix products run on Spark.

The covariance matrix is never built.  A product with it reads the vectors once:
each task centres its rows, multiplies them with the few given vectors and adds
up, and Spark adds up what the tasks return.  The rest works on matrices of one
column for each component, whatever the number of vectors.

Entries are whole numbers (fixed-point), so that sums and centred values are exact
and a large offset common to all rows costs no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

#: A residual of this share of the largest eigenvalue is what products in double precision can reach.
TOLERANCE = 1e-13
#: Products spent on each round of corrections.
INNER_STEPS = 6
#: Eigenvalues below this share of the largest one are rounding errors of zero.
LEAST_SHARE = 1e-11


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_over_rows(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``part`` gives for each batch of them, as one flat array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    summed = vectors.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return summed.toPandas().sort_values("place")["value"].to_numpy()


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(t) = right``, all columns at once, by ``steps`` steps of MINRES each."""
    def norm(x: np.ndarray) -> np.ndarray:
        return np.sqrt((x * x).sum(0))

    tiny = np.finfo(float).tiny
    beta = norm(right)
    rest = beta.copy()
    vector, before = right / np.maximum(beta, tiny), np.zeros_like(right)
    direction, direction_before, solution = (np.zeros_like(right) for _ in range(3))
    cosine, cosine_before = np.ones_like(beta), np.ones_like(beta)
    sine, sine_before = np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        image = apply(vector)
        alpha = (vector * image).sum(0)
        image -= alpha * vector + beta * before
        following = norm(image)
        # the new column of the tridiagonal matrix, turned by the last two rotations
        diagonal = cosine * alpha - cosine_before * sine * beta
        above, far_above = sine * alpha + cosine_before * cosine * beta, sine_before * beta
        length = np.maximum(np.hypot(diagonal, following), tiny)
        direction, direction_before = (vector - far_above * direction_before - above * direction) / length, direction
        cosine, cosine_before, sine, sine_before = diagonal / length, cosine, following / length, sine
        solution += cosine * rest * direction
        rest = -sine * rest
        before, vector, beta = vector, image / np.maximum(following, tiny), following
    return solution


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    for _ in range(2):
        new = new / np.maximum(np.sqrt((new * new).sum(0)), np.finfo(float).tiny)
        new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors, of a symmetric matrix given by its products.

    Each round finds the best approximations within a subspace, locks those whose
    residual has reached double precision, and adds for each other one the solution
    of its projected correction equation.
    """
    count = min(count, size)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((size, count)), np.zeros((size, 0)))
    images = product(basis)
    for _ in range(500):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        wanted, found = basis @ turn[:, :count], values[:count]
        residual = images @ turn[:, :count] - wanted * found
        open_ = np.sqrt((residual * residual).sum(0)) > TOLERANCE * max(abs(values[0]), np.finfo(float).tiny)
        if not open_.any():
            return found, wanted
        if basis.shape[1] + open_.sum() > max(4 * count, 32):
            basis, images = basis @ turn[:, :2 * count], images @ turn[:, :2 * count]

        def project(x: np.ndarray) -> np.ndarray:
            return x - wanted @ (wanted.T @ x)

        shifts = found[open_]
        corrections = _minres(lambda t: project(product(t) - t * shifts), -project(residual[:, open_]), INNER_STEPS)
        new = _orthonormal(corrections, basis)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((size, 1)), basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError("the eigenvectors did not reach double precision")


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's whitened coordinates along the ``components`` directions of largest variance.

    Takes ``vec_id`` and ``x``, an array of whole numbers; other columns are dropped.
    Rows whose array is null, empty, holds a null or is shorter than the longest take
    no part; repeated rows count each.  Returns a row for each vector and ``component``
    (from 1, falling variance): ``n`` vectors in all, ``deviation``, the exact squared
    length of n times the centred vector (null beyond 64 bits), ``whitened``,
    ``explained``, the component's share of all variance, and ``identity_error``, how
    far the covariance of the result is from the identity at most.  Directions
    without variance are left out, so equal vectors give no rows.
    """
    usable = vectors.where(F.col("x").isNotNull() & F.forall("x", lambda x: x.isNotNull())).select(
        "vec_id", F.col("x").cast("array<bigint>").alias("x"))
    usable = materialize(usable, "fixed_point_vectors")
    size = usable.agg(F.max(F.size("x"))).first()[0] or 0
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = usable.where(F.size("x") == size)
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    counted = _sum_over_rows(rows, lambda m: np.append(m.sum(0), len(m)), "long")
    sums, n = counted[:-1], int(counted[-1])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def covariance_times(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return rows.T @ (rows @ columns)
        return _sum_over_rows(rows, part, "double").reshape(columns.shape) / n

    trace = _sum_over_rows(rows, lambda x: np.square(centred(x)).sum(keepdims=True), "double")[0] / n
    if not trace:
        return vectors.sparkSession.createDataFrame([], schema)
    values, directions = largest_eigenpairs(covariance_times, size, components)
    real = values > LEAST_SHARE * values[0]
    values, scaled = values[real], directions[:, real] / np.sqrt(values[real])

    def coordinates(x: np.ndarray) -> np.ndarray:
        return centred(x) @ scaled

    width = len(values)
    covariance = _sum_over_rows(rows, lambda x: coordinates(x).T @ coordinates(x), "double").reshape(width, width) / n
    error = float(np.abs(covariance - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            scaled_up = n * x - sums
            fits = np.square(scaled_up.astype(float)).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.square(scaled_up).sum(1), mask=~fits)
            row = pa.array(np.repeat(np.arange(len(x)), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)), deviation.take(row), pa.array(coordinates(x).ravel()),
                 pa.array(np.tile(values / trace, len(x))), pa.array(np.full(len(row), error))], schema_names)

    schema_names = [field.split()[0] for field in schema.split(", ")]
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, schema)
