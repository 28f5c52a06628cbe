"""Small deliveries with hand-written results: changed values, restated figures, quarantine and later sessions."""

from __future__ import annotations

import datetime as dt

from ledgerflow.plans import changes, clean, quarantine
from ledgerflow.sources.extracts import Bank

from .conftest import data_root

ROWS = "id string, amount string, status string, created_at string, from_card_id string, _arrived_at timestamp_ntz, file_id long, line_no long"


def _rows(spark):
    first, second = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    return spark.createDataFrame([
        ("7", "10", "pending", "2025-01-01", "1", first, 1, 2),
        ("7", "10", "pending", "2025-01-01", "1", first, 1, 2),
        ("7.0", " 10.0", "Completed ", "2025-01-02", "1", second, 2, 2),
        ("8", "5", "completed", "2025-01-01", None, first, 1, 3),
        ("#8", "6", "completed", "2025-01-01", "1", second, 2, 3)], ROWS)


def test_only_changed_values_are_listed(spark):
    got = {(r.id, r.column_name, r.old_value, r.new_value, r.file_id)
           for r in changes.changed_values(_rows(spark), clean.TRANSACTION_RULES).collect()}
    assert got == {(7, "status", "pending", "Completed", 2), (7, "created_at", "2025-01-01", "2025-01-02", 2)}


def test_a_moved_transaction_restates_both_days(spark):
    got = sorted(tuple(r) for r in changes.restated_daily_figures(_rows(spark)).collect())
    day = lambda d: dt.date(2025, 1, d)
    assert got == [(day(1), day(2), 2, 5.0), (day(1), day(3), 1, 5.0), (day(2), day(3), 1, 10.0)]


def test_quarantine_loads_consistent_tables_for_later_sessions(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path)
    aside = quarantine.load_with_quarantine(Bank(spark, root), out)
    later = spark.newSession()
    version = quarantine.open_latest(later, out)
    assert version and aside.count() == sum(
        later.read.parquet(f"{out}/versions/{version}/quarantine/{name}").count() for name in quarantine.TABLES)
    for child, column, parent in [("cards", "user_id", "users"), ("transactions", "from_card_id", "cards"),
                                  ("transactions", "to_card_id", "cards"), ("logs", "transaction_id", "transactions"),
                                  ("scheduled_payments", "from_card_id", "cards")]:
        orphans = f"SELECT 1 FROM {child} c LEFT ANTI JOIN {parent} p ON c.{column} = p.id WHERE c.{column} IS NOT NULL"
        assert later.table(child).count() > 0 and later.sql(orphans).isEmpty()
    assert later.table("vw_DailyTransactionSummary").count() > 0
