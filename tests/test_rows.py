"""Table rules on small made-up extracts: dedupe orders, flags, summaries, lookback, VIP limits."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators.dedupe import dedupe_in_turn, dedupe_jointly, keep_first, keep_last
from ledgerflow.plans import clean, views
from ledgerflow.sources.extracts import usable_rows

ARRIVAL = dt.datetime(2024, 1, 2)


def _ordered(spark, rows, columns):
    """Rows in the given order as (columns..., _arrived_at, file_id, line_no)."""
    data = [(*r, ARRIVAL, 1, i + 2) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, f"{columns}, _arrived_at timestamp_ntz, file_id bigint, line_no bigint")


def test_in_turn_and_joint_dedupe(spark):
    cards = _ordered(spark, [(1, "A"), (1, "B"), (2, "B")], "id bigint, card_number string")
    assert sorted(tuple(r) for r in dedupe_in_turn(cards, "id", "card_number").select("id", "card_number").collect()) == [(1, "A"), (2, "B")]
    assert [tuple(r) for r in dedupe_jointly(cards, "id", "card_number").select("id", "card_number").collect()] == [(1, "A")]
    later_lower = _ordered(spark, [(5, "A"), (3, "A")], "id bigint, card_number string")
    assert [r.id for r in dedupe_in_turn(later_lower, "id", "card_number").collect()] == [5]
    assert [r.id for r in dedupe_jointly(later_lower, "id", "card_number").collect()] == [3]


def test_exact_copies_keep_one_row(spark):
    data = [(1, "A", ARRIVAL, 1, 2), (1, "A", ARRIVAL, 1, 2)]
    df = spark.createDataFrame(data, "id bigint, card_number string, _arrived_at timestamp_ntz, file_id bigint, line_no bigint")
    assert dedupe_jointly(df, "id", "card_number").count() == 1
    assert keep_first(df, "id").count() == 1


def test_first_and_last_follow_load_order_not_file_id(spark):
    data = [(7, "late file", dt.datetime(2024, 3, 1), 1, 2), (7, "early file", dt.datetime(2024, 1, 1), 9, 5),
            (None, "n1", ARRIVAL, 1, 3), (None, "n2", ARRIVAL, 1, 4)]
    df = spark.createDataFrame(data, "id bigint, v string, _arrived_at timestamp_ntz, file_id bigint, line_no bigint")
    first = {r.id: r.v for r in keep_first(df, "id").collect()}
    last = {r.id: r.v for r in keep_last(df, "id").collect()}
    assert first == {7: "early file", None: "n1"}
    assert last == {7: "late file", None: "n2"}


def test_failed_files_are_dropped_whole(spark):
    rows = spark.createDataFrame([(1, 2, None), (1, 3, "x"), (2, 2, None)], "file_id bigint, line_no bigint, extra string")
    landing = spark.createDataFrame([(1, ARRIVAL), (2, ARRIVAL)], "file_id bigint, arrived_at timestamp_ntz")
    assert [r.file_id for r in usable_rows(rows, landing).collect()] == [2]


def test_threshold_and_limit_flags(spark):
    tx = spark.createDataFrame([(1, 10, 15000.0), (2, 10, 15000.01), (3, 20, 10.0), (4, 21, 10.0), (5, 22, 10.0),
                                (6, 99, 10.0)], "id bigint, from_card_id bigint, amount double")
    cards = spark.createDataFrame([(10, 0.0), (20, 0.0), (21, 5.0), (22, 10.0)], "id bigint, limit_amount double")
    got = {r.id: (r.exceeds_transaction_threshold, r.exceeds_card_limit, r.card_limit)
           for r in clean.with_card_limit(tx, cards).collect()}
    assert got == {1: (False, False, 0.0), 2: (True, False, 0.0), 3: (False, False, 0.0), 4: (False, True, 5.0),
                   5: (False, False, 10.0), 6: (False, False, 0.0)}


def test_daily_summary_status_split(spark):
    ts = dt.datetime(2024, 5, 1, 12)
    tx = spark.createDataFrame([("completed", 1.0, ts), ("failed", 2.0, ts), ("pending", 3.0, ts), (None, 4.0, ts)],
                               "TransactionStatus string, TransactionAmount double, TransactionTimestamp timestamp_ntz")
    row = views.daily_transaction_summary(tx).collect()[0]
    assert (row.TotalTransactions, row.SuccessfulTransactions, row.FailedTransactions,
            row.OtherStatusTransactions) == (4, 1, 1, 1)
    assert (row.TotalAmount, row.SuccessfulAmount, row.FailedAmount) == (10.0, 1.0, 2.0)


def _final_tables(spark, balance, tx_rows, is_vip=False):
    users = spark.createDataFrame([(1, "U", "u@x.co", "123456", None, None, is_vip, balance)],
                                  "UserID bigint, FullName string, EmailAddress string, PhoneNumber string, "
                                  "RegistrationDate timestamp_ntz, LastActivityDate timestamp_ntz, IsVIP boolean, "
                                  "TotalBalance double")
    cards = spark.createDataFrame([(100, 1)], "CardID bigint, UserID bigint")
    tx = spark.createDataFrame(tx_rows, "FromCardID bigint, TransactionStatus string, TransactionAmount double, "
                                        "TransactionTimestamp timestamp_ntz")
    return users, cards, tx


def test_lookback_is_inclusive_and_unbounded_above(spark):
    as_of = dt.datetime(2025, 7, 1)
    cutoff = as_of - dt.timedelta(days=90)
    rows = [(100, "completed", 1.0, cutoff), (100, "completed", 2.0, cutoff - dt.timedelta(microseconds=1)),
            (100, "completed", 4.0, as_of + dt.timedelta(days=3)), (100, "failed", 8.0, as_of)]
    _, cards, tx = _final_tables(spark, 0.0, rows)
    got = views.user_activity(tx, cards, as_of).collect()[0]
    assert (got.TotalAmountLast90Days, got.TransactionCountLast90Days) == (5.0, 2)


def test_vip_limits_are_strict(spark):
    as_of = dt.datetime(2025, 7, 1)
    ts = as_of - dt.timedelta(days=1)
    rows = [(100, "completed", 2000.0, ts)] * 50
    users, cards, tx = _final_tables(spark, 50000.0, rows)
    assert views.vip_segments(users, cards, tx, as_of).count() == 0
    users, cards, tx = _final_tables(spark, 50000.01, rows)
    assert [r.VipCategory for r in views.vip_segments(users, cards, tx, as_of).collect()] == ["High Balance VIP"]
    users, cards, tx = _final_tables(spark, 0.0, rows + [(100, "completed", 0.0, ts)])
    assert [r.VipCategory for r in views.vip_segments(users, cards, tx, as_of).collect()] == ["High Frequency VIP"]
    users, cards, tx = _final_tables(spark, 0.0, [(100, "completed", 100000.01, ts)], is_vip=True)
    assert [r.VipCategory for r in views.vip_segments(users, cards, tx, as_of).collect()] == ["Flagged VIP"]
    users, cards, tx = _final_tables(spark, 0.0, [(100, "completed", 100000.01, ts)])
    assert [r.VipCategory for r in views.vip_segments(users, cards, tx, as_of).collect()] == ["High Volume VIP"]


def test_no_python_udf_or_cartesian_in_core_plans(spark):
    tx = spark.createDataFrame([("1", "10", "5", "20000", "completed", "2024-01-01", "t", 1, 2, None)],
                               "id string, from_card_id string, to_card_id string, amount string, status string, "
                               "created_at string, transaction_type string, file_id bigint, line_no bigint, extra string")
    landing = spark.createDataFrame([(1, ARRIVAL)], "file_id bigint, arrived_at timestamp_ntz")
    cards = spark.createDataFrame([(10, 1000.0)], "id bigint, limit_amount double")
    plan = clean.clean_transactions(usable_rows(tx, landing), cards)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def _history_brute_force(rows):
    """Walk each card's rows in load order and keep status changes (nulls equal)."""
    by_card = {}
    for card, status, arrived, file_id, line in sorted(set(rows), key=lambda r: (r[0], r[2], r[3], r[4])):
        by_card.setdefault(card, []).append((status, arrived))
    out = []
    for card, seq in by_card.items():
        kept = [seq[0]] + [cur for prev, cur in zip(seq, seq[1:]) if cur[0] != prev[0]]
        for i, (status, arrived) in enumerate(kept):
            nxt = kept[i + 1][1] if i + 1 < len(kept) else None
            out.append((card, status, arrived, nxt, nxt is None))
    return sorted(out, key=str)


def test_status_history_across_chunk_edges(spark):
    from ledgerflow.plans import history
    import random
    rng = random.Random(3)
    # Made-up card deliveries: three files, repeated lines, null and re-sent statuses.
    files = {1: dt.datetime(2024, 1, 2), 2: dt.datetime(2024, 2, 2), 3: dt.datetime(2024, 1, 20)}
    raw = []
    for file_id, arrived in files.items():
        for line in range(2, 40):
            card = rng.choice(["7", "8", "9"])
            status = rng.choice(["active", "blocked", None, "expired"])
            raw.append((card, status, file_id, line))
            if rng.random() < 0.2:
                raw.append((card, status, file_id, line))
    landing = spark.createDataFrame([(f, a) for f, a in files.items()], "file_id bigint, arrived_at timestamp_ntz")
    rows = spark.createDataFrame(
        [(c, "1", "4000", "0", "2024-01-01", "debit", "0", s, "", f, ln, None) for c, s, f, ln in raw],
        "id string, user_id string, card_number string, balance string, created_at string, card_type string, "
        "limit_amount string, status string, is_blocked string, file_id bigint, line_no bigint, extra string")
    got = history.card_status_history(usable_rows(rows, landing), lines_per_chunk=3)
    actual = sorted(((r.id, r.status, r.valid_from, r.valid_to, r.is_current) for r in got.collect()), key=str)
    expected = _history_brute_force([(int(c), s, files[f], f, ln) for c, s, f, ln in raw])
    assert actual == expected
