"""Near-duplicate documents: a Jaccard join on word n-grams by chosen paths.

Documents are sets of n-grams.  A run sorts them into buckets: each set samples
its lowest n-grams under the run's hash, and sets that sampled the same one
share a bucket.  Buckets that stay large are split again in the same way, with
a new hash; small ones are compared pair by pair.  Similar sets are likely to
sample a shared n-gram at each step; the run is repeated with other hashes until
the chance to miss a pair at the threshold is under ``1 - recall``.

Equal sets are one node throughout, so copies never meet each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import WHITE_SPACE_AND_PUNCTUATION, hash_runs, hash_words, mix, text_blocks
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import materialize

#: N-grams that a set samples at each step of a run.
PICKS = 2
#: Steps of a run: how often a large bucket can be split.
DEPTH = 3
#: Buckets over this size are split, and after the last step compared in square cells of it.
BUCKET = 500


def runs_needed(threshold: float, recall: float) -> int:
    """Runs until a pair at the threshold has met with the wanted chance, even in buckets split at every step.

    With two picks, sets of likeness ``s`` share one with a chance of at least ``s + s * (1 - s)``.
    """
    meets = (threshold + threshold * (1 - threshold)) ** DEPTH
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - meets)))


def ngram_sets(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as 64-bit hashes, and where each text's begin and end.

    Words are compared without case and ASCII punctuation.  A text of fewer
    than ``n`` words is one n-gram of all its words.
    """
    words = hash_words([(t or "").lower() for t in texts], WHITE_SPACE_AND_PUNCTUATION)
    at, value = hash_runs(words, n)
    owner = words.text[at]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = np.array([int(mix(words.hash[words.first[k]:words.first[k + 1]] * np.uint64(5) + np.arange(count[k], dtype=np.uint64)).sum())
                      for k in short], np.uint64)
    owner, value = np.concatenate([owner, short]), np.concatenate([value, whole])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sample(value: np.ndarray, first: np.ndarray, salt: int) -> np.ndarray:
    """For each set, its ``PICKS`` lowest members under the salted hash; a smaller set repeats its last."""
    mixed = mix(value ^ np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64))
    out = []
    for _ in range(PICKS):
        low = np.minimum.reduceat(mixed, first[:-1])
        if out:
            low = np.where(low == np.uint64(2**64 - 1), out[-1], low)
        out.append(low)
        mixed[mixed == np.repeat(low, np.diff(first))] = np.uint64(2**64 - 1)
    return np.stack(out, 1)


def _describe(n: int, runs: int):
    """Per document, a 64-bit id of its set and the n-grams sampled in each run and step."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                value, first = ngram_sets(texts, n)
                filled = np.flatnonzero(np.diff(first))
                node = np.zeros(len(texts), np.uint64)
                picks = np.zeros((0, runs * DEPTH * PICKS), np.uint64)
                if len(filled):
                    bounds = np.concatenate([first[filled], [len(value)]])
                    node[filled] = mix(np.add.reduceat(mix(value + np.uint64(77)), bounds[:-1]) + np.diff(bounds).astype(np.uint64))
                    picks = np.concatenate([sample(value, bounds, k) for k in range(runs * DEPTH)], 1)
                each = np.zeros(len(texts), np.int64)
                each[filled] = picks.shape[1]
                listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(each)]), pa.int32()),
                                                  pa.array(picks.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(node.view(np.int64), mask=each == 0), listed],
                    ["doc_id", "node", "picks"])
    return run


def _buckets(nodes: DataFrame, runs: int) -> DataFrame:
    """The buckets of each node once large ones are split: ``node``, ``path`` and the bucket's size ``n``."""
    picked = lambda step: F.transform(F.sequence(F.lit(1), F.lit(PICKS)), lambda k: F.element_at(
        "picks", (F.col("run") * DEPTH + step) * PICKS + k))
    rows = (nodes.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
            .withColumn("path", F.explode(F.array_distinct(picked(0)))).withColumn("path", F.xxhash64("run", "path")))
    settled = []
    for step in range(1, DEPTH + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        rows = materialize(rows.join(sizes, "path"), "buckets")
        last = step == DEPTH
        settled.append(rows.where(F.lit(last) | (F.col("n") <= BUCKET)).select("node", "path", "n"))
        if not last:
            rows = (rows.where(F.col("n") > BUCKET).drop("n")
                    .withColumn("next", F.explode(F.array_distinct(picked(step))))
                    .withColumn("path", F.xxhash64("path", "next")).drop("next"))
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found


def _members(n: int):
    """The set of each node, once for each cell in which it is compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(2)):
                value, first = ngram_sets(texts, n)
                part = batch.slice(start, len(texts))
                sets = [(value[a:b] >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
                        for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sets, pa.binary())],
                                                 ["node", "buckets", "members"])
    return run


def _open_set(members: bytes) -> np.ndarray:
    wide = np.zeros((len(members) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(members, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share, from products of their membership tables."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    again = held > 1
    place = np.cumsum(again) - 1
    owner, column = owner[again[column]], place[column[again[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for a in range(0, int(again.sum()), width):
        i, j = np.searchsorted(column, (a, a + width))
        table = np.zeros((len(sets), width), np.float32)
        table[owner[i:j], column[i:j] - a] = 1
        total += table @ table.T
    return total


def compare_cell(path: int, halves: tuple[int, int], rows: list[tuple], threshold: float) -> list[tuple[int, int, int]]:
    """Similar nodes of one cell: ``(node, links, root)``.

    ``root`` is one node for all that are linked within the cell.  A link is
    counted in the first bucket by ``path`` that its two nodes share, and so
    once in all.
    """
    sets = [_open_set(r[2]) for r in rows]
    size = np.array([len(s) for s in sets], np.float32)
    shared = _shared(sets)
    alike = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-3
    np.fill_diagonal(alike, False)
    if not alike.any():
        return []
    earlier = [np.array([p for p in r[1] if p < path], np.int64) for r in rows]
    fresh = alike & (_shared(earlier) == 0) if any(map(len, earlier)) else alike.copy()
    if halves[0] != halves[1]:  # links within one half are counted in that half's own cell
        half = np.array([r[3] for r in rows])
        fresh &= half[:, None] != half[None, :]
    label = np.arange(len(rows))
    while True:
        low = np.minimum(label, np.where(alike, label[None, :], len(rows)).min(1))
        low = low[low]
        if (low == label).all():
            break
        label = low
    linked = np.flatnonzero(alike.any(1))
    return [(rows[k][0], int(fresh[k].sum()), rows[label[k]][0]) for k in linked]


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, names = None, [], set()

        def result():
            found = compare_cell(key[0], key[1:], held, threshold) if len(held) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["node", "links", "root"])

        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                for path, low, high, half, node, buckets, members in zip(*(c.to_pylist() for c in batch.slice(k, 256).columns)):
                    if key != (path, low, high):
                        yield from result()
                        key, held, names = (path, low, high), [], set()
                    if node not in names:  # once, also where its row was delivered several times
                        names.add(node)
                        held.append((node, buckets, members, half))
        if held:
            yield from result()
    return run


def near_duplicates(documents: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.99) -> DataFrame:
    """The near-duplicate class of every document.

    Takes ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``;
    ``class_id``, the smallest ``doc_id`` among all documents that are linked
    directly or through others; ``n_copies``, the documents with the same set
    of n-grams, itself included; ``n_links``, the other sets that reach the
    threshold with its own; ``first_of_class``, true for one row of each class.

    A text without words (null and empty ones too) is in a class of its own.
    A class whose rows all lack a ``doc_id`` has a null ``class_id``.
    """
    runs = runs_needed(threshold, recall)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = materialize(docs.mapInArrow(_describe(n, runs), "doc_id long, node long, picks array<long>"), "ngram_sets")
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n_copies"), F.first("picks").alias("picks"))
    buckets = materialize(_buckets(nodes.where("least is not null").select("node", "picks"), runs), "buckets")
    of_node = buckets.groupBy("node").agg(F.sort_array(F.collect_set(F.struct("path", "n"))).alias("buckets"))
    asked = of_node.join(nodes.select("node", "least"), "node")
    texts = docs.join(asked, docs.doc_id == asked.least).select("node", "buckets", "text")
    members = texts.mapInArrow(_members(n), "node long, buckets array<struct<path:long,n:long>>, members binary")
    # a bucket over the limit is dealt into parts, and each two parts meet in a cell
    cells = (members.withColumn("b", F.explode("buckets")).withColumn("parts", F.ceil(F.col("b.n") / BUCKET).cast("int"))
             .withColumn("half", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.col("b.path").alias("path"), F.least("half", "other").alias("low"), F.greatest("half", "other").alias("high"),
                     "half", "node", F.col("buckets.path").alias("buckets"), "members"))
    links = materialize(cells.repartition("path", "low", "high").sortWithinPartitions("path", "low", "high")
                        .mapInArrow(_compare(threshold), "node long, links long, root long"), "links")
    counted = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    joined = connected_components(links, "node", "root").select("node", "component")
    classes = (nodes.select("node", "least", "n_copies").join(joined, "node", "left").join(counted, "node", "left")
               .select("node", "least", "n_copies", F.coalesce("component", "node").alias("component"),
                       F.coalesce("n_links", F.lit(0)).alias("n_links")))
    classes = materialize(classes, "classes")
    smallest = classes.groupBy("component").agg(F.min("least").alias("class_id"), F.min_by("node", F.struct("least", "node")).alias("leader"))
    classes = classes.join(smallest, "component")
    return (described.select("doc_id", "node").join(classes, "node", "left")
            .select("doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.col("node").isNull() | (F.col("node") == F.col("leader")) & F.col("doc_id").eqNullSafe(F.col("class_id")))
                    .alias("first_of_class")))


def near_duplicates_query(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with five-word n-grams and a likeness of 0.8."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
