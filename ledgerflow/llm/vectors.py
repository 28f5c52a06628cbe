"""Nearest neighbours by cosine, with cross-polytope hashing.

Each hash table turns all vectors by a pseudo-random rotation (sign flips and
Hadamard transforms) and puts a vector into the bucket of the signed axis it is
closest to.  A query looks into the buckets of its ``probes`` closest axes in
every table; what it finds there is ranked exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

#: Buckets are compared in cells of at most about so many vectors and queries.
CELL_VECTORS, CELL_QUERIES = 8192, 1024
_ROUNDS = 3


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; short vectors are filled up with zeros."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (_ROUNDS, width))
    for flip in signs:
        out *= flip
        half = 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), width)
            half *= 2
        out /= np.sqrt(width)
    return out


def nearest_axes(vectors: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """The ``probes`` closest signed axes of each vector: the axis times two, plus one for its negative side."""
    turned = rotate(vectors, table)
    both = np.stack([turned, -turned], 2).reshape(len(turned), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _bucketed(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """Each vector in its buckets, apart for each length; without ``probes``, in those of all axes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(1).value_lengths().to_numpy()
            for dim in np.unique(length):
                own = batch.take(pa.array(np.flatnonzero(length == dim)))
                unit = _unit(_matrix(own.column(1), dim))
                for table in range(tables):
                    axes = nearest_axes(unit, table, probes)
                    rows = np.repeat(np.arange(len(unit)), axes.shape[1])
                    part = own.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), x, np.int32)) for x in (dim, table)]
                        + [pa.array(axes.ravel().astype(np.int32)), *part.columns], ["dim", "table", "axis", "id", "vector"])

    return vectors.mapInArrow(run, "dim int, table int, axis int, id long, vector array<double>")


def _nearest_in_cell(k: int):
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and vectors.num_rows:
            dim = queries.column("dim")[0].as_py()
            asked, ids = (t.column("id").to_numpy() for t in (queries, vectors))
            q, v = (_matrix(t.column("vector").combine_chunks(), dim) for t in (queries, vectors))
            near = _unit(q) @ _unit(v).T
            near[asked[:, None] == ids[None, :]] = -np.inf
            keep = min(k, len(ids))
            least = np.partition(near, len(ids) - keep, axis=1)[:, len(ids) - keep]
            for i, row in enumerate(near):
                # products of equal vectors may differ in the last digits, so near ties are scored again one by one
                at = np.flatnonzero((row >= least[i] - 1e-9) & (row > -np.inf))
                score = (q[i] * v[at]).sum(1) / (np.sqrt((q[i] * q[i]).sum()) * np.sqrt((v[at] * v[at]).sum(1)))
                first = np.lexsort((ids[at], -score))[:k]
                out.append((np.full(len(first), asked[i]), ids[at][first], score[first]))
        parts = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table({"query_id": pa.array(parts[0], pa.int64()), "vec_id": pa.array(parts[1], pa.int64()),
                         "score": pa.array(parts[2], pa.float64())})
    return compare


def _search(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int | None) -> DataFrame:
    stored = _bucketed(vectors, tables, 1)
    asked = _bucketed(queries, tables, probes)
    bucket = ["dim", "table", "axis"]
    # one row for each axis of each table and length, however many vectors there are
    sizes = (stored.groupBy(bucket).agg(F.count("*").alias("n"))
             .join(asked.groupBy(bucket).agg(F.count("*").alias("m")), bucket)
             .select(*bucket, F.ceil(F.col("n") / CELL_VECTORS).cast("int").alias("v_cells"),
                     F.ceil(F.col("m") / CELL_QUERIES).cast("int").alias("q_cells")))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        cells = rows.join(F.broadcast(sizes), bucket).withColumn(own[0], F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        return cells.withColumn(other[0], F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select(*bucket, "v", "q", "id", "vector")

    cell = [*bucket, "v", "q"]
    return (dealt(asked, "q_cells", "v_cells").groupBy(cell)
            .cogroup(dealt(stored, "v_cells", "q_cells").groupBy(cell))
            .applyInArrow(_nearest_in_cell(k), "query_id long, vec_id long, score double"))


def _best_of_sample(sample: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    """The ``k`` vectors nearest to each sampled query, among those of a task; ``sample`` has ids and unit vectors by length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {dim: (np.full((len(ids), k), -1), np.full((len(ids), k), -np.inf)) for dim, (ids, _) in sample.items()}
        for batch in batches:
            length = batch.column(1).value_lengths().to_numpy()
            for dim in sample.keys() & set(length.tolist()):
                own = batch.take(pa.array(np.flatnonzero(length == dim)))
                asked, unit = sample[dim]
                ids = own.column(0).to_numpy()
                near = unit @ _unit(_matrix(own.column(1), dim)).T
                near[asked[:, None] == ids[None, :]] = -np.inf
                held, score = best[dim]
                held, score = np.hstack([held, np.tile(ids, (len(asked), 1))]), np.hstack([score, near])
                first = np.argsort(-score, axis=1, kind="stable")[:, :k]
                best[dim] = np.take_along_axis(held, first, 1), np.take_along_axis(score, first, 1)
        for dim, (held, score) in best.items():
            real = score > -np.inf
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(sample[dim][0], k)[real.ravel()]), pa.array(held[real]), pa.array(score[real])],
                                             ["query_id", "id", "score"])
    return run


def probes_for(queries: DataFrame, vectors: DataFrame, k: int, tables: int, recall: float, sampled: int = 200) -> int:
    """How many buckets a query must look into for each table to find ``recall`` of its true neighbours.

    The neighbours of at most ``sampled`` queries, picked by a hash, are found by
    comparing these with all vectors.  A neighbour is found once its bucket is probed in any table.
    """
    by_length: dict[int, list] = {}
    for row in queries.orderBy(F.xxhash64("id"), "id").limit(sampled).collect():
        by_length.setdefault(len(row.vector), []).append(row)
    sample = {dim: (np.array([r.id for r in rows]), _unit(np.array([r.vector for r in rows]))) for dim, rows in by_length.items()}
    if not sample:
        return 1
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")  # over k rows of each task
    true = (vectors.mapInArrow(_best_of_sample(sample, k), "query_id long, id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(vectors, "id").select("query_id", "vector").collect())
    needed = []
    for dim, (ids, unit) in sample.items():
        own = [r for r in true if len(r.vector) == dim]
        if own:
            query = np.searchsorted(np.sort(ids), [r.query_id for r in own])
            asked, found = unit[np.argsort(ids)][query], _unit(np.array([r.vector for r in own]))
            place = [(nearest_axes(asked, t, None) == nearest_axes(found, t, 1)).argmax(1) for t in range(tables)]
            needed += np.min(place, axis=0).tolist()
    return 1 + sorted(needed)[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 12, probes: int | None = None,
                    recall: float = 0.98) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Takes ``vec_id`` and ``embedding``; ``is_query`` picks the queries among the
    rows.  ``score`` is the cosine in double precision; ties go to the smaller
    ``vec_id``.  Rows without an id, and vectors that are null, zero, hold a
    null or non-finite component, take no part.  Vectors are compared with those
    of their own length.  Of rows that share an id, the one with the smallest vector counts.

    Without ``probes``, as many buckets are looked into as a sample of queries needs to
    find ``recall`` of its true neighbours (see :func:`probes_for`): many where vectors
    have no near neighbours, and few where they have.  Queries that find fewer than
    ``k`` look into every bucket of one table, that is, at all vectors of their length.
    """
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("asks"))
              .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(good)
              .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    usable = materialize(usable, "vectors")
    stored, asked = usable.select("id", "vector"), usable.where("asks").select("id", "vector")
    probes = probes or probes_for(asked, stored, k, tables, recall)
    found = materialize(_search(asked, stored, k, tables, probes).groupBy("query_id", "vec_id")
                        .agg(F.max("score").alias("score")), "neighbours")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = asked.join(enough, F.col("id") == F.col("query_id"), "left_anti")
    rest = _search(short, stored, k, 1, None)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.unionByName(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_query(spark, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
