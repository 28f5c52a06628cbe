"""Graph algorithms over the card-to-card transfer network, as iterated DataFrame joins.

Both algorithms run a loop of join-and-aggregate rounds.  Each round's state
is one row per card, written to the shared folder and read back, so the
lineage (and a lost executor's recomputation) never spans more than one round.
The loop count is bounded by the graph, not by the rows: label propagation
with pointer jumping needs a few rounds per doubling of the diameter, and the
reach search stops at ``max_hops``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _persist_round(df: DataFrame) -> DataFrame:
    return materialize(df, "graph_round")


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges, both directions, without self-loops and nulls."""
    pairs = (edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
             .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Smallest node id of each node's component, and the component's size.

    Min-label propagation: every round a node takes the smallest label among
    itself and its neighbours, then jumps to its label's label.  Labels only
    shrink and always name a member of the component, so the fixed point is
    the component minimum.  Edges are deduplicated first, so a hot card with
    many repeated transfers contributes one edge per distinct partner.
    """
    both = undirected_edges(edges, src, dst)
    both = _persist_round(both)
    labels = _persist_round(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_m"))
                            .select("node", F.least("node", "_m").alias("label")))
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label")
        best = offers.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("_grand"))
        jumped = best.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("_grand", "label")).alias("label"))
        jumped = _persist_round(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node"), F.col("label").alias("component"), "size")


def reach(seeds: DataFrame, edges: DataFrame, max_hops: int, src: str = "src", dst: str = "dst") -> DataFrame:
    """Nodes reachable from any seed by 1 to ``max_hops`` directed edges.

    Breadth-first by level: level ``k`` holds nodes whose shortest distance
    from the seed set is ``k``, each with the smallest seed reaching it in
    ``k`` steps (every node on such a path is at its own shortest distance,
    so carrying the minimum seed level by level is exact).  A seed is listed
    only when a path of at least one edge reaches it; seeds are never
    expanded again, since they were expanded at level 0.
    """
    links = edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(src).alias("node"), F.col(dst).alias("_next")).distinct()
    links = _persist_round(links)
    frontier = _persist_round(seeds.select(F.col("node"), F.col("node").alias("nearest_seed")).distinct())
    # Found and visited nodes are unions of frames already written, so their
    # lineage stays as short as the hop count; only each hop's step and
    # frontier are written.
    visited = frontier.select("node")
    listed = None
    found = []
    for hop in range(1, max_hops + 1):
        step = _persist_round(frontier.join(links, "node").groupBy(F.col("_next").alias("node"))
                              .agg(F.min("nearest_seed").alias("nearest_seed")))
        new_rows = step if listed is None else step.join(listed, "node", "left_anti")
        found.append(new_rows.select("node", F.lit(hop).alias("hops"), "nearest_seed"))
        listed = step.select("node") if listed is None else listed.unionByName(step.select("node"))
        frontier = _persist_round(step.join(visited, "node", "left_anti"))
        visited = visited.unionByName(frontier.select("node"))
        if hop < max_hops and frontier.isEmpty():
            break
    return reduce(lambda a, b: a.unionByName(b), found)
