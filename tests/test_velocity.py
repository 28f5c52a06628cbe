"""Sliding-hour alerts at the edges of the hour and of clock hours."""

from __future__ import annotations

import datetime as dt

from ledgerflow.streaming.velocity import sliding_hours


def test_an_hour_excludes_its_start_and_includes_its_end(spark):
    at = lambda *t: dt.datetime(2025, 1, 1, *t)
    rows = [(1, at(9, 59, 59, 999999), 10.0), (1, at(10, 0), 20.0), (1, at(10, 0), -5.0), (1, at(10, 59, 59, 999999), 1.0),
            (1, at(11, 0), 2.0), (2, at(10, 0), 7.0), (None, at(10, 0), 9.0)]
    tx = spark.createDataFrame(rows, "from_card_id long, created_at timestamp_ntz, amount double")
    got = {(r.from_card_id, r.window_end): (r.transactions, r.amount, r.too_many, r.too_much)
           for r in sliding_hours(tx, tx, max_transactions=2, max_amount=20.0).collect()}
    assert got == {(1, at(9, 59, 59, 999999)): (1, 10.0, False, False), (1, at(10, 0)): (3, 25.0, True, True),
                   (1, at(10, 59, 59, 999999)): (3, 16.0, True, False), (1, at(11, 0)): (2, 3.0, False, False),
                   (2, at(10, 0)): (1, 7.0, False, False)}
