"""Approximate statistics within their stated bounds of exact brute-force answers."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.plans import analytics, clean
from ledgerflow.sources.extracts import Bank

from .conftest import data_root


def test_daily_active_cards_exact_on_quiet_days(spark):
    tx = clean.CleanTables(Bank(spark, data_root("sf0.1"))).transactions
    got = {r.day: r.active_cards for r in analytics.approx_daily_active_cards(tx).collect()}
    exact = {r.day: r.n for r in tx.groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count_distinct("from_card_id").alias("n")).collect()}
    assert got == exact


def test_daily_active_cards_busy_days_within_bound(spark):
    # Made-up busy days: many distinct cards per day, so the sketch path is used.
    rng = random.Random(7)
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in range(6)]
    rows = [(rng.randrange(1, 10_000_000), day + dt.timedelta(seconds=rng.randrange(86400)))
            for day in days for _ in range(rng.choice([1500, 4000, 12000]))]
    tx = spark.createDataFrame(rows, "from_card_id bigint, created_at timestamp_ntz")
    got = {r.day: r.active_cards for r in analytics.approx_daily_active_cards(tx).collect()}
    exact = {}
    for card, ts in rows:
        exact.setdefault(ts.date(), set()).add(card)
    within_2 = 0
    for day, cards in exact.items():
        error = abs(got[day] - len(cards)) / len(cards)
        assert error <= 0.05
        within_2 += error <= 0.02
    assert within_2 >= 0.95 * len(exact)


def test_amount_percentiles_within_one_percent_rank(spark):
    tx = clean.CleanTables(Bank(spark, data_root("sf0.1"))).transactions
    got = analytics.approx_amount_percentiles(tx).collect()
    groups: dict = {}
    for r in tx.select(F.lower("transaction_type").alias("t"), "amount").collect():
        groups.setdefault(r.t, []).append(r.amount)
    assert {r.transaction_type for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.transaction_type])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values)
            at_or_below = bisect.bisect_right(values, v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1
