"""Inferred types follow every value, whatever the order and spread of the rows."""

from __future__ import annotations

from ledgerflow.plans.column_types import column_types

# One column each: whole numbers, decimals, flags, times, mixed values, nothing at all.
ROWS = [("007", "1", "true", "2025-01-02", "1", None), (" 12\t", ".5e3", "FALSE", "03/04/2025 10:11", "true", ""), ("NaN", None, "", " ", "null", "N/A"),
        ("-9223372036854775808", "99999999999999999999", "True", "2025-01-02 03:04:05.6", "2025-01-01", None)]


def _types(spark, rows, parts):
    frame = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string").repartition(parts)
    return {r.column_name: (r.column_type, r.filled) for r in column_types(frame, list("abcdef")).collect()}


def test_types(spark):
    expected = {"a": ("BIGINT", 3), "b": ("FLOAT", 3), "c": ("BIT", 3), "d": ("DATETIME2", 3), "e": ("NVARCHAR(MAX)", 3), "f": ("NVARCHAR(MAX)", 0)}
    assert _types(spark, ROWS, 1) == _types(spark, ROWS[::-1], 3) == expected


def test_one_odd_value_widens_a_type(spark):
    rows = ROWS * 500 + [("7.5", "1,5", "yes", "2025-02-30", "", "x")]
    got = {k: t for k, (t, _) in _types(spark, rows, 7).items()}
    assert got == {"a": "FLOAT", **dict.fromkeys("bcdef", "NVARCHAR(MAX)")}
