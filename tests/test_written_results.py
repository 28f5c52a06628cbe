"""Row ids, pruned scans, and what queries leave behind."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.plans import analytics, jobs, views
from ledgerflow.sources.files import read_if_present

from .conftest import data_root


def test_row_ids_follow_load_order(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [(start, k // 50, k % 50, f"v{k}", None) for k in range(500)]
    df = spark.createDataFrame(rows, "_arrived_at timestamp_ntz, file_id long, line_no long, v string, extra string")
    got = {r["id"]: r["v"] for r in jobs.with_row_ids(df.repartition(7)).collect()}
    assert got == {k + 1: f"v{k}" for k in range(500)}


def test_log_rollup_does_not_read_messages(spark):
    plan = analytics.transaction_log_rollup_query(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "txn_logs" in plan and "log_message" not in plan


def test_view_is_registered(spark):
    rows = views.vip_segments_query(spark, data_root("sf0.001")).count()
    assert spark.table("vip_segments").count() == rows


def test_only_a_missing_folder_counts_as_no_history(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_present(spark, str(tmp_path))


def test_balance_drift(spark):
    users = spark.createDataFrame([(1, 10.0), (2, 5.5), (3, 0.0), (None, 9.0)], "id long, total_balance double")
    cards = spark.createDataFrame([(1, 1, 4.0), (2, 1, 6.00390625), (3, 2, -1.0), (4, 9, 7.0), (5, None, 1.0)], "id long, user_id long, balance double")
    got = sorted(tuple(r) for r in analytics.user_balance_drift(users, cards).collect())
    assert got == [(1, 10.0, 2, 10.00390625, 0.0, True), (2, 5.5, 1, -1.0, 6.5, False), (3, 0.0, 0, 0.0, 0.0, True)]
