"""Near-duplicate vectors within a label, found through a robust-pruned neighbour graph.

1. Vectors lying close together are gathered into balls no wider than the linking
   angle, so all members of a ball link with each other and need no comparison.
   However many near copies there are, few balls stay.
2. The balls of a label are dealt to overlapping shards around sampled centres.
   Each shard builds a flat graph: a ball's list holds its nearest ones, without
   those that are easier to reach through another.  The lists of all shards are united.
3. Each ball is looked up in the graph, from the medoids of the shards: a greedy
   walk, which then spreads over everything within range.  Vectors turned away from
   sampled balls audit the walk; where too few are found again, it is widened.
4. What was found is verified on the vectors themselves: pairs of balls that are
   partly within range are compared member by member, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.vectors import nearest_axes
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import materialize

#: Rows compared with each other at once, balls in a shard and balls in a graph, at most.
BLOCK, SHARD, CELL = 1024, 2048, 8192
#: Neighbours in a list, and candidates looked at for it.
DEGREE, CANDIDATES = 16, 48
#: A neighbour is left out if another is nearer to it by this factor (of squared distances).
SPREAD = 1.44
#: Share of audit vectors that the walk must find.
AUDITED, AUDIT_RECALL = 64, 0.95
_SLACK = 1e-7


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = _matrix(column)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _gather(angle: float) -> Callable:
    """Gather rows of a batch into balls no wider than ``angle``; each row names its ball's leader, which holds the centre."""
    def one(vectors: np.ndarray, n: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, ...]:
        unit = vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
        leader, centre, n, radius = np.arange(len(unit)), vectors.copy(), n.copy(), radius.copy()
        # copies scattered about a centre are further from each other than from the centre, by the root of two
        near = unit @ unit.T >= np.cos(angle / np.sqrt(2))
        free = np.ones(len(unit), bool)
        for i in np.flatnonzero(near.sum(1) > 1):
            own = np.flatnonzero(near[i] & free)
            if not free[i] or len(own) < 2:
                continue
            middle = n[own] @ unit[own]
            far = _angle(unit[own] @ middle / np.sqrt(middle @ middle)) + radius[own] + _SLACK
            own, far = own[far < angle / 2 - _SLACK], far[far < angle / 2 - _SLACK]
            if i in own and len(own) > 1:
                free[own] = False
                leader[own], centre[i], n[i], radius[i] = i, middle, n[own].sum(), far.max()
        return leader, centre, n, radius

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = batch.column(0).to_numpy()
            order = np.argsort(home, kind="stable")
            for same in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
                for k in range(0, len(same), BLOCK):
                    part = batch.take(pa.array(same[k:k + BLOCK]))
                    if not part.num_rows:
                        continue
                    leader, centre, n, radius = one(_matrix(part.column(2)), part.column(3).to_numpy(), part.column(4).to_numpy())
                    every = np.arange(len(leader))
                    vector = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * centre.shape[1]), pa.array(centre.ravel()))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), part.column(1).take(pa.array(leader)),
                         vector.take(pa.array(every, mask=leader != every)), pa.array(n), pa.array(radius),
                         pa.array(nearest_axes(centre, 0, 1)[:, 0].astype(np.int32))],
                        ["home", "id", "leader", "vector", "n", "radius", "axis"])
    return run


def _balls(rows: DataFrame, angle: float) -> DataFrame:
    return materialize(rows.select("home", "id", "vector", "n", "radius").mapInArrow(
        _gather(angle), "home long, id long, leader long, vector array<double>, n long, radius double, axis int"), "vector_balls")


def _to_centres(key: tuple, rows: pa.Table, centres: pa.Table) -> pa.Table:
    """The two centres nearest to each row name the groups it goes to."""
    out = rows.select(["cell", "id"]).slice(0, 0)
    if rows.num_rows and centres.num_rows:
        near = np.argsort(-(_unit(rows.column("vector")) @ _unit(centres.column("vector")).T), axis=1, kind="stable")[:, :2]
        own = pa.array(np.repeat(np.arange(rows.num_rows), near.shape[1]))
        names = centres.column("group").take(pa.array(near.ravel()))
        out = pa.table({"cell": names, "id": rows.column("id").take(own)})
    return out


def _split(nodes: DataFrame, most: int) -> DataFrame:
    """``cell`` and ``id`` of ``nodes``, with cells of over ``most`` nodes split into overlapping ones around sampled nodes."""
    done, level = [], 0
    rows = nodes.select("cell", "id", "vector")
    while True:
        # one row for each cell, or for each of those that are too large
        sizes = materialize(rows.groupBy("cell").count().where(F.col("count") > most), "cell_sizes")
        if sizes.isEmpty():
            break
        done.append(rows.join(sizes, "cell", "left_anti").select("cell", "id"))
        large = rows.join(sizes, "cell")
        wanted = F.least(F.lit(64), F.ceil(F.col("count") * 4 / most))
        drawn = F.xxhash64("id", F.lit(level))
        first = Window.partitionBy("cell").orderBy(drawn, "id")
        centres = (large.where(F.pmod(drawn, F.col("count")) < wanted * 4).withColumn("place", F.row_number().over(first))
                   .where(F.col("place") <= wanted).select("cell", F.xxhash64("cell", "id").alias("group"), "vector", "count"))
        parts = F.ceil(F.col("count") / CELL).cast("int")
        dealt = large.select("cell", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), "id", "vector")
        # columns of their own, as both sides of the cogroup come from the same table
        spread = centres.select(F.col("cell").alias("cell"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "group",
                                F.col("vector").alias("vector"))
        split = materialize(dealt.groupBy("cell", "part").cogroup(spread.groupBy("cell", "part"))
                            .applyInArrow(_to_centres, "cell long, id long"), "split_cells")
        rows, level = split.join(nodes.select("id", "vector"), "id").select("cell", "id", "vector"), level + 1
    out = rows.select("cell", "id")
    for part in done:
        out = out.unionByName(part)
    return out


def _within(angle: float, radius: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Least cosine of two balls that may hold a linked pair."""
    return np.cos(np.minimum(angle + radius + other + _SLACK, np.pi))


def _pruned_lists(shard: pa.Table) -> pa.Table:
    """The neighbour lists of one shard; its medoid is marked as an ``entry``."""
    unit, ids = _unit(shard.column("vector")), shard.column("id").to_numpy()
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    size = min(len(ids) - 1, CANDIDATES)
    near = np.argsort(-cosine, axis=1, kind="stable")[:, :size]
    distance = 1 - np.take_along_axis(cosine, near, 1)
    open_ = np.ones(near.shape, bool)
    every, sources, targets = np.arange(len(ids)), [], []
    while len(sources) < DEGREE and open_.any():
        has = open_.any(1)
        first = near[every, open_.argmax(1)]
        sources.append(every[has])
        targets.append(first[has])
        open_ &= (SPREAD * (1 - cosine[first[:, None], near]) > distance) & (near != first[:, None])
    medoid = int((unit @ unit.sum(0)).argmax())
    source, target = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (sources, targets))
    order = np.argsort(source, kind="stable")
    offsets = np.searchsorted(source[order], np.arange(len(ids) + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[target[order]]))
    return pa.table({"cell": shard.column("cell"), "id": shard.column("id"), "near": lists, "entry": pa.array(every == medoid)})


def walk(asked: np.ndarray, nodes: np.ndarray, lists: np.ndarray, entries: np.ndarray, width: int,
         reach: Callable[[np.ndarray, np.ndarray], np.ndarray], own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Queries and nodes within ``reach`` of each other: a greedy walk from ``entries``, then a spread over all within range.

    The walk keeps the ``width`` nearest nodes of each query.  ``own`` names the node that a query is itself.
    """
    every = np.arange(len(asked))
    seen = np.zeros((len(asked), len(nodes)), bool)
    seen[:, entries] = True
    held = np.tile(entries, (len(asked), 1))
    near = asked @ nodes[entries].T
    used = np.zeros(held.shape, bool)
    while True:
        best = np.where(used, -3, near).argmax(1)
        going = np.flatnonzero(~used[every, best] & (near[every, best] > -2))
        if not len(going):
            break
        used[going, best[going]] = True
        found = np.full((len(asked), lists.shape[1]), -1)
        found[going] = lists[held[going, best[going]]]
        new = (found >= 0) & ~seen[every[:, None], found]
        row, column = np.nonzero(new)
        seen[row, found[row, column]] = True
        cosine = np.full(found.shape, -3.0)
        cosine[row, column] = (asked[row] * nodes[found[row, column]]).sum(1)
        held, near, used = np.hstack([held, found]), np.hstack([near, cosine]), np.hstack([used, ~new])
        keep = np.argsort(-near, axis=1, kind="stable")[:, :width]
        held, near, used = (np.take_along_axis(x, keep, 1) for x in (held, near, used))
    row, column = np.nonzero(near > -2)
    query, node = row, held[row, column]
    if own is not None:
        query, node = np.append(query, every), np.append(node, own)
    result = np.zeros(seen.shape, bool)
    while len(query):
        close = (asked[query] * nodes[node]).sum(1) >= reach(query, node)
        query, node = query[close], node[close]
        result[query, node] = True
        found = lists[node]
        row, column = np.nonzero(found >= 0)
        pairs = np.unique(query[row] * len(nodes) + found[row, column])
        query, node = pairs // len(nodes), pairs % len(nodes)
        new = ~result[query, node]
        query, node = query[new], node[new]
    return np.nonzero(result)


def _search(angle: float) -> Callable:
    """Pairs of balls of one graph that may link, each once, with their cosine."""
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids, radius = cell.column("id").to_numpy(), cell.column("radius").to_numpy()
        unit, near = _unit(cell.column("vector")), cell.column("near").combine_chunks()
        length = near.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        lists = np.full((len(ids), max(1, int(length.max(initial=0)))), -1)
        lists[np.repeat(np.arange(len(ids)), length), np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)] = (
            np.searchsorted(ids, near.flatten().to_numpy()))
        entries = np.flatnonzero(cell.column("entry").to_numpy())

        # Vectors turned away from sampled balls by nearly the widest angle must lead back to them.
        rng = np.random.default_rng(len(ids))
        sample = rng.choice(len(ids), min(AUDITED, len(ids)), replace=False)
        aside = rng.standard_normal((len(sample), unit.shape[1]))
        aside -= (aside * unit[sample]).sum(1, keepdims=True) * unit[sample]
        aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-300)
        turned = np.cos(0.95 * angle) * unit[sample] + np.sin(0.95 * angle) * aside
        width = 4
        while width < len(ids):
            query, node = walk(turned, unit, lists, entries, width, lambda q, x: np.full(len(q), np.cos(angle)))
            if (sample[query] == node).sum() >= AUDIT_RECALL * len(sample):
                break
            width *= 2

        a, b = [], []
        for k in range(0, len(ids), BLOCK // 4):
            own = np.arange(k, min(len(ids), k + BLOCK // 4))
            query, node = walk(unit[own], unit, lists, entries, width, lambda q, x: _within(angle, radius[own[q]], radius[x]), own)
            a.append(np.minimum(own[query], node))
            b.append(np.maximum(own[query], node))
        pairs = np.unique(np.concatenate(a) * len(ids) + np.concatenate(b))
        a, b = pairs // len(ids), pairs % len(ids)
        a, b = a[a != b], b[a != b]
        return pa.table({"a": ids[a], "b": ids[b], "cosine": (unit[a] * unit[b]).sum(1)})
    return run


def _compare_members(threshold: float) -> Callable:
    """How many members of the other part each member links with."""
    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = left.column("id").to_numpy(), right.column("id").to_numpy()
        links = np.zeros((len(a), len(b)), bool)
        if len(a) and len(b):
            links = _unit(left.column("vector")) @ _unit(right.column("vector")).T >= threshold
        count = np.concatenate([links.sum(1), links.sum(0)])
        has, n = count > 0, len(count)
        return pa.table({"id": np.concatenate([a, b])[has], "links": count[has].astype(np.int64),
                         "a": np.full(n, key[0].as_py())[has], "b": np.full(n, key[1].as_py())[has]})
    return run


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """The links of every vector with others of its label, and the group it belongs to.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are dropped.  Two
    vectors link if their labels are equal and their cosine is at least
    ``threshold``.  Returns one row for each ``vec_id``: ``n_links``; ``component_id``,
    the smallest id that links reach, its own included; and ``kept``, true for that
    id itself.  Vectors without a label, and those that are null, zero or hold a null
    or non-finite component, link with nothing, nor do vectors of different lengths.
    Rows without an id are left out; of rows that share one, the smallest by label and vector counts.
    """
    angle = float(np.arccos(threshold))
    whole = vectors.select(F.col("vec_id").cast("long").alias("id"), F.struct("label", F.col("embedding").alias("vector")).alias("v"))
    whole = materialize(whole.where("id is not null").groupBy("id").agg(F.min("v").alias("v")).select("id", "v.*"), "labelled_vectors")
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = whole.where(F.col("label").isNotNull() & F.col("vector").isNotNull()).where(good).select(
        F.xxhash64("label", F.size("vector")).alias("home"), "id", "vector", F.lit(1).cast("long").alias("n"), F.lit(0.0).alias("radius"))

    # Near copies are gathered where they are read first, then once more side by side.
    first = _balls(usable, angle)
    near_each_other = (first.where("vector is not null").repartition("home", "axis").sortWithinPartitions("home", "axis"))
    second = _balls(near_each_other, angle)
    balls = second.where("vector is not null").select("home", "id", "vector", "n", "radius")
    members = first.select("id", F.col("leader").alias("via")).join(
        second.select(F.col("id").alias("via"), F.col("leader").alias("ball")), "via").select("id", "ball")

    cells = _split(balls.withColumnRenamed("home", "cell"), CELL)
    nodes = materialize(cells.join(balls.drop("home"), "id"), "graph_nodes")
    # a ball may be in several graphs, and there in several shards
    placed = nodes.select(F.xxhash64("cell", "id").alias("id"), F.col("cell"), F.col("id").alias("ball"), "vector")
    shards = _split(placed, SHARD).withColumnRenamed("cell", "shard").join(placed, "id").select(
        "shard", "cell", F.col("ball").alias("id"), "vector")
    lists = shards.groupBy("shard").applyInArrow(_pruned_lists, "cell long, id long, near array<long>, entry boolean")
    united = lists.groupBy("cell", "id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"), F.max("entry").alias("entry"))
    found = (nodes.join(united, ["cell", "id"]).groupBy("cell")
             .applyInArrow(_search(angle), "a long, b long, cosine double").groupBy("a", "b").agg(F.max("cosine").alias("cosine")))

    def side(name: str) -> DataFrame:
        return balls.select(F.col("id").alias(name), F.col("n").alias(f"{name}_n"), F.col("radius").alias(f"{name}_radius"))

    radii = F.col("a_radius") + F.col("b_radius")
    single = (F.col("a_n") == 1) & (F.col("b_n") == 1)
    judged = F.when(single, F.col("cosine") >= threshold).when(F.acos(F.least("cosine", F.lit(1.0))) + radii < angle - _SLACK, True)
    pairs = materialize(found.join(side("a"), "a").join(side("b"), "b").withColumn("linked", judged), "ball_pairs")
    sure = pairs.where("linked")
    counted = (sure.select(F.col("a").alias("ball"), F.col("b_n").alias("links")).unionByName(sure.select(F.col("b").alias("ball"), F.col("a_n").alias("links")))
               .groupBy("ball").agg(F.sum("links").alias("links")))
    edges = sure.select("a", "b")

    unsure = pairs.where("linked is null")
    single_links = None
    if not unsure.isEmpty():
        parts = {x: F.ceil(F.col(f"{x}_n") / BLOCK).cast("int") for x in "ab"}
        blocks = (unsure.withColumn("i", F.explode(F.sequence(F.lit(0), parts["a"] - 1)))
                  .withColumn("j", F.explode(F.sequence(F.lit(0), parts["b"] - 1))))
        inside = members.join(usable.select("id", "vector"), "id")

        def dealt(name: str, place: str) -> DataFrame:
            own = F.pmod(F.xxhash64("id"), parts[name]) == F.col(place)
            return (blocks.join(inside.withColumnRenamed("ball", name), name).where(own)
                    .select(*[F.col(c).alias(c) for c in ("a", "b", "i", "j", "id", "vector")]).groupBy("a", "b", "i", "j"))

        single_links = materialize(dealt("a", "i").cogroup(dealt("b", "j")).applyInArrow(
            _compare_members(threshold), "id long, links long, a long, b long"), "member_links")
        edges = edges.unionByName(single_links.select("a", "b")).distinct()
        single_links = single_links.groupBy("id").agg(F.sum("links").alias("more"))

    components = connected_components(edges, "a", "b").select(F.col("node").alias("ball"), "component")
    described = (balls.select(F.col("id").alias("ball"), "n").join(counted, "ball", "left").join(components, "ball", "left")
                 .select("ball", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "ball").alias("component")))
    placed = materialize(members.join(described, "ball").select("id", "links", "component"), "linked_members")
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    result = whole.select("id").join(placed.join(smallest, "component"), "id", "left")
    links = F.coalesce("links", F.lit(0))
    if single_links is not None:
        result = result.join(single_links, "id", "left")
        links += F.coalesce("more", F.lit(0))
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias("vec_id"), links.alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def linked_embeddings_query(spark, sf_dir: str) -> DataFrame:
    """The embeddings of equal label linked at a cosine of 0.93."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
