"""The money-transfer network between cards, built from clean transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components, reach
from ..sources.extracts import Bank
from . import clean
from .clean import CleanTables

DEFAULT_MAX_HOPS = 3


def transfer_network_components(tx: DataFrame) -> DataFrame:
    """Each card on a transfer edge with its component (smallest reachable card id) and size."""
    edges = tx.select(F.col("from_card_id").alias("src"), F.col("to_card_id").alias("dst"))
    return connected_components(edges).select(F.col("node").alias("card_id"), "component", "size")


def flagged_funds_reach(tx: DataFrame, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Cards that money reached, within ``max_hops`` completed transfers, from cards that sent flagged transactions."""
    seeds = (tx.filter(F.col("exceeds_transaction_threshold") | F.col("exceeds_card_limit"))
             .select(F.col("from_card_id").alias("node")).filter(F.col("node").isNotNull()).distinct())
    edges = tx.filter(F.col("status") == "completed").select(
        F.col("from_card_id").alias("src"), F.col("to_card_id").alias("dst"))
    found = reach(seeds, edges, max_hops)
    return found.select(F.col("node").alias("card_id"), F.col("hops").cast("int").alias("hops"), "nearest_seed")


def transfer_network_components_query(spark: SparkSession, root: str) -> DataFrame:
    return transfer_network_components(CleanTables(Bank(spark, root)).transactions)


def flagged_funds_reach_query(spark: SparkSession, root: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    return flagged_funds_reach(CleanTables(Bank(spark, root)).transactions, max_hops)


# Cross-check SQL (DuckDB): brute-force walks over the clean transactions.
FLAGGED_FUNDS_REACH_SQL = f"""
WITH RECURSIVE tx AS ({clean.CLEAN_TRANSACTIONS_SQL}),
seeds AS (SELECT DISTINCT from_card_id AS node FROM tx
          WHERE (exceeds_transaction_threshold OR exceeds_card_limit) AND from_card_id IS NOT NULL),
edges AS (SELECT DISTINCT from_card_id AS src, to_card_id AS dst FROM tx
          WHERE status = 'completed' AND from_card_id IS NOT NULL AND to_card_id IS NOT NULL),
walk(node, seed, hops) AS (
  SELECT node, node, 0 FROM seeds
  UNION
  SELECT e.dst, w.seed, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.hops < 3),
reached AS (SELECT node, seed, hops, min(hops) OVER (PARTITION BY node) AS best FROM walk WHERE hops >= 1)
SELECT node AS card_id, CAST(hops AS INTEGER) AS hops, min(seed) AS nearest_seed
FROM reached WHERE hops = best GROUP BY node, hops
"""

TRANSFER_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE tx AS ({clean.CLEAN_TRANSACTIONS_SQL}),
pairs AS (SELECT DISTINCT from_card_id AS a, to_card_id AS b FROM tx
          WHERE from_card_id IS NOT NULL AND to_card_id IS NOT NULL AND from_card_id <> to_card_id),
edges AS (SELECT a AS src, b AS dst FROM pairs UNION SELECT b, a FROM pairs),
reach(node, other) AS (
  SELECT src, src FROM edges
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS card_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
