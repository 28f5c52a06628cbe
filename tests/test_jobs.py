"""Jobs end to end on the stored tables: restarts, round trips, audits and the publish gate."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import clean, jobs
from ledgerflow.sources.extracts import Bank
from .conftest import data_root


def _scratch(purpose: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{purpose}-", dir="/tmp")


def test_csv_export_round_trip(spark):
    root = data_root("sf0.01")
    out = _scratch("export")
    text = jobs.export_clean_transactions_csv(spark, root, out)
    tx = clean.CleanTables(Bank(spark, root)).transactions
    assert text.count() == tx.count()
    sample = {r.id: r for r in text.collect()}
    for row in tx.limit(200).collect():
        written = sample[str(row.id)]
        assert float(written.amount) == row.amount
        assert written.exceeds_transaction_threshold == str(row.exceeds_transaction_threshold)
        assert written.created_at == row.created_at.strftime("%Y-%m-%d %H:%M:%S.%f")
        assert written.status == row.status


def test_double_text_is_shortest_positional(spark):
    from ledgerflow.sources.files import double_text
    values = [1.5, 12345678.9, 15000.0, 1e-05, 1e16, 0.001, -2.5e-07, 123456789012.0, 0.0001]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    assert [r[0] for r in df.select(double_text(F.col("d"))).collect()] == [repr(v) for v in values]


def test_audit_ids_continue_across_runs(spark):
    root = data_root("sf0.001")
    out = _scratch("audit")
    audit = os.path.join(out, "audit")
    first = jobs.auto_map_load_run(spark, root, os.path.join(out, "a"), audit_path=audit)
    second = jobs.auto_map_load_run(spark, root, os.path.join(out, "b"), audit_path=audit)
    n = first.count()
    assert sorted(r.retrieve_id for r in first.collect()) == list(range(1, n + 1))
    assert sorted(r.retrieve_id for r in second.collect()) == list(range(n + 1, 2 * n + 1))


def test_raw_archive_keeps_every_row(spark):
    root = data_root("odd")
    out = _scratch("archive")
    report = jobs.raw_archive(spark, root, out)
    per_table = {r.table_name: r.n for r in report.groupBy("table_name").agg(F.sum("archived_rows").alias("n")).collect()}
    for table in ("bank_users", "bank_cards", "card_txns", "txn_logs", "scheduled_payments", "daily_reports"):
        assert per_table[table] == spark.read.parquet(os.path.join(root, f"{table}.parquet")).count()
    archived = spark.read.parquet(os.path.join(out, "card_txns"))
    original = spark.read.parquet(os.path.join(root, "card_txns.parquet"))
    assert archived.select(*original.columns).exceptAll(original).count() == 0
    assert original.exceptAll(archived.select(*original.columns)).count() == 0


def _expected_audit(spark, root, table_ids):
    landing = spark.read.parquet(os.path.join(root, "landing_files.parquet")).filter(F.col("table_id").isin(*table_ids))
    extracts = ["bank_users", "bank_cards", "card_txns", "txn_logs", "scheduled_payments"]
    lines = None
    for t in extracts:
        part = spark.read.parquet(os.path.join(root, f"{t}.parquet")).select("file_id", "extra")
        lines = part if lines is None else lines.unionByName(part)
    reports = spark.read.parquet(os.path.join(root, "daily_reports.parquet")).select(
        "file_id", F.lit(None).cast("string").alias("extra"))
    per_file = lines.unionByName(reports).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"),
                                                                 F.count("extra").alias("bad"))
    return {r.file_name: r for r in landing.join(per_file, "file_id", "left").collect()}


def test_clean_load_audit(spark):
    root = data_root("sf0.01")
    out = _scratch("clean-load")
    audit = {r.source_file: r for r in jobs.clean_load_run(spark, root, out).collect()}
    expected = _expected_audit(spark, root, list(jobs.TABLE_IDS.values()))
    assert set(audit) == set(expected)
    for name, e in expected.items():
        a = audit[name]
        if e.size_bytes is None:
            assert (a.errors, a.total_rows, a.notes[:14]) == (1, None, "Download Error")
        elif e.size_bytes == 0:
            assert (a.errors, a.total_rows, a.processed_rows) == (0, 0, 0) and a.notes.startswith("File is empty")
        elif (e.bad or 0) > 0:
            assert (a.errors, a.total_rows) == (1, None) and a.notes.startswith("CSV Parsing Error")
        else:
            assert (a.errors, a.total_rows, a.processed_rows, a.notes) == (0, e.rows or 0, e.rows or 0, "Success")
    positions = sorted(a.retrieve_id for a in audit.values())
    assert positions == list(range(1, len(audit) + 1))
    run, = os.listdir(os.path.join(out, "versions"))
    assert os.path.isdir(os.path.join(out, "versions", run, "raw", "card_txns"))


def test_auto_load_audit(spark):
    root = data_root("sf0.01")
    audit = {r.source_file: r for r in jobs.auto_map_load_run(spark, root, _scratch("auto-load")).collect()}
    expected = _expected_audit(spark, root, list(jobs.TABLE_IDS.values()))
    assert set(audit) == set(expected)
    for name, e in expected.items():
        a = audit[name]
        failed = e.size_bytes is None or e.size_bytes == 0 or (e.bad or 0) > 0
        if failed:
            assert (a.errors, a.total_rows, a.processed_rows) == (1, 0, 0)
        else:
            assert (a.errors, a.total_rows, a.processed_rows, a.notes) == (0, e.rows or 0, e.rows or 0, "loaded")


def test_a_table_with_repeated_keys_is_not_loaded(spark, tmp_path):
    path = str(tmp_path / "cards")
    table = spark.createDataFrame([(1, "a"), (2, "a"), (None, "b")], "id long, card_number string")
    assert jobs.load_table(table, ("id", "card_number"), path) == (False, "repeated card_number", 1)
    assert not os.path.exists(path)
    assert jobs.load_table(table, ("id",), path) == (True, None, 1)
    assert spark.read.parquet(path).count() == 2
