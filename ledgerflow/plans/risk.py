"""Learned transaction risk: card-specific amount profiles instead of one fixed threshold.

The fixed rule flags every transaction above 15,000, which is routine for a
corporate card and far too high for a card that usually moves 50.  Here each
card's normal spending is learned from its past transactions: the mean and
variance of the log amount over a training window.  Cards with little
history borrow strength from the population.  The mean is shrunk toward
the global mean with the empirical-Bayes weight (a pseudo-count equal to the
within-card variance over the variance between card means, so shrinkage is
slight when cards differ a lot); the spread is shrunk toward the typical
spread of a card around its own mean, worth ``prior_weight``
pseudo-transactions.  Cards with no history at all are compared with the
global distribution.

Every clean transaction is then scored by how many standard deviations its
log amount lies above its card's profile; scores above ``flag_at`` are
flagged.  Training is two aggregations (global, then per card) that combine
map-side, and scoring is one equi-join of transactions to one row per card.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.extracts import Bank
from .clean import CleanTables
from .views import as_of_literal

DEFAULT_TRAIN_BEFORE = dt.datetime(2025, 1, 1)
# Strength, in transactions, of the typical card spread when a card's own spread is estimated.
PRIOR_WEIGHT = 3.0
# Standard deviations above the card's profile from which a transaction is flagged.
FLAG_AT = 3.0


def _log_amount() -> F.Column:
    return F.log1p(F.abs(F.col("amount")))


def training_rows(tx: DataFrame, train_before=DEFAULT_TRAIN_BEFORE) -> DataFrame:
    return tx.filter(F.col("created_at") < as_of_literal(train_before)).select("from_card_id", _log_amount().alias("x"))


def global_profile(train: DataFrame) -> tuple[float, float]:
    """Mean and variance of the log amount over all training transactions (one small aggregate)."""
    row = train.agg(F.avg("x").alias("m"), F.var_pop("x").alias("v")).first()
    mean = row["m"] if row["m"] is not None else 0.0
    var = row["v"] if row["v"] is not None else 1.0
    return mean, max(var, 1e-6)


def card_moments(train: DataFrame) -> DataFrame:
    """Per sending card: number of training transactions, mean and variance of the log amount."""
    return train.groupBy("from_card_id").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                                             F.var_pop("x").alias("var"))


def variance_split(moments: DataFrame, g_mean: float) -> tuple[float, float]:
    """Pooled within-card variance, and the variance of card means around the global mean."""
    row = moments.agg(
        (F.sum(F.col("n") * F.col("var")) / F.sum("n")).alias("within"),
        F.avg((F.col("mean") - F.lit(g_mean)) ** 2).alias("between"),
    ).first()
    within = max(row["within"] if row["within"] is not None else 1.0, 1e-6)
    between = max(row["between"] if row["between"] is not None else 1.0, 1e-6)
    return within, between


def amount_profiles(moments: DataFrame, g_mean: float, within_var: float, between_var: float,
                    prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Per card: mean shrunk toward the global mean, variance toward the pooled within-card variance."""
    n = F.col("n").cast("double")
    k = F.lit(within_var / between_var)
    w = F.lit(prior_weight)
    mean = (n * F.col("mean") + k * F.lit(g_mean)) / (n + k)
    var = F.greatest((n * F.col("var") + w * F.lit(within_var)) / (n + w), F.lit(1e-6))
    return moments.select("from_card_id", "n", mean.alias("profile_mean"), var.alias("profile_var"))


def learned_transaction_risk(tx: DataFrame, train_before=DEFAULT_TRAIN_BEFORE, prior_weight: float = PRIOR_WEIGHT,
                             flag_at: float = FLAG_AT) -> DataFrame:
    """Every clean transaction with its card's expected amount, a risk score and a flag.

    Training needs a few scalars (global mean and variance, pooled
    within-card and between-card variance) and one row per card; scoring joins transactions
    to that per-card table on the sending card.
    """
    train = training_rows(tx, train_before)
    g_mean, g_var = global_profile(train)
    moments = card_moments(train)
    within_var, between_var = variance_split(moments, g_mean)
    profiles = amount_profiles(moments, g_mean, within_var, between_var, prior_weight)
    scored = tx.join(profiles, "from_card_id", "left")
    mean = F.coalesce(F.col("profile_mean"), F.lit(g_mean))
    var = F.coalesce(F.col("profile_var"), F.lit(g_var))
    score = (_log_amount() - mean) / F.sqrt(var)
    return scored.select(
        "id", "from_card_id", "amount", "created_at",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("history"),
        F.round(F.expm1(mean), 2).alias("expected_amount"),
        score.alias("risk_score"),
        (score > flag_at).alias("risk_flag"),
        (F.col("created_at") < as_of_literal(train_before)).alias("in_training"),
        (F.col("exceeds_transaction_threshold") | F.col("exceeds_card_limit")).alias("rule_flag"),
    )


def learned_transaction_risk_query(spark: SparkSession, root: str) -> DataFrame:
    return learned_transaction_risk(CleanTables(Bank(spark, root)).transactions)
