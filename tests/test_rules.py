"""Edge rows for each parsing and validation rule (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.functions import rules as R


def _apply(spark, values, *rules):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(*[rule("v").alias(f"r{i}") for i, rule in enumerate(rules)]).collect()
    return [tuple(r) for r in rows]


def test_ids_lenient_and_strict(spark):
    got = _apply(spark, ["7", "007", "7.0", "7.5", "x", "1e3", " #7", "\t12 ", "", None, "9223372036854775808",
                         " 42 ", "+5", "1e-30"], R.lenient_id, R.strict_id)
    assert got == [(7, 7), (7, 7), (7, None), (None, None), (None, None), (1000, None), (None, None),
                   (12, None), (None, None), (None, None), (None, None), (42, 42), (5, 5), (None, None)]


def test_strict_id_implies_equal_lenient(spark):
    got = _apply(spark, ["1", "-3", "0007", " 9 ", "1.0", "abc"], R.lenient_id, R.strict_id)
    assert all(strict is None or strict == lenient for lenient, strict in got)


def test_numbers(spark):
    got = _apply(spark, ["1e3", "1,000", "NaN", "1d", "abc", " 12.00 ", "1.235e+03", "-5", ".5", "inf", "", None],
                 R.to_number, R.number_or_zero)
    assert got == [(1000.0, 1000.0), (None, 0.0), (None, 0.0), (None, 0.0), (None, 0.0), (12.0, 12.0),
                   (1235.0, 1235.0), (-5.0, -5.0), (0.5, 0.5), (None, 0.0), (None, 0.0), (None, 0.0)]


def test_times(spark):
    got = [r[0] for r in _apply(spark, [
        "2025-02-04", "2025-02-30 10:00:00", "2024-01-01 10:11:12", "2024-01-01T10:11:12.123456",
        "2024-01-01 10:11:12.5", "31/12/2024 23:59", "31/31/2024 25:61", "2024/06/01 12:00:00", "yesterday",
        "N/A", "2024-13-01", " 2024-03-05 ", "", None], R.to_time)]
    assert got == [dt.datetime(2025, 2, 4), None, dt.datetime(2024, 1, 1, 10, 11, 12),
                   dt.datetime(2024, 1, 1, 10, 11, 12, 123456), dt.datetime(2024, 1, 1, 10, 11, 12, 500000),
                   dt.datetime(2024, 12, 31, 23, 59), None, None, None, None, None, dt.datetime(2024, 3, 5),
                   None, None]


def test_flags(spark):
    got = _apply(spark, ["YES", "1", "0", "no", None, "True", " false ", "", "0.0", "n"],
                 R.strict_flag, R.truthy_flag)
    assert got == [(True, True), (True, True), (False, False), (False, True), (False, True), (True, True),
                   (False, False), (False, True), (False, False), (False, True)]


def test_emails(spark):
    got = _apply(spark, ["a@bc.co", "q@b.co", "a@@bc.co", None, " a@bc.co", "a at bc.co", "A.B+x@Mail.Example"],
                 R.is_email_valid, R.looks_like_email)
    assert got == [(True, True), (True, False), (False, True), (False, False), (True, False), (False, False),
                   (True, True)]


def test_phones(spark):
    got = _apply(spark, ["+999901234567", "+999 90 123 45 67", "tel 1234567", "1234", None, "(90) 123-45-67",
                         " 123456 "], R.is_phone_valid, R.looks_like_phone)
    assert got == [(True, True), (False, False), (False, True), (False, False), (False, False), (False, False),
                   (True, True)]


@pytest.mark.parametrize("raw,expected", [
    ("  name\t\n", "name"), ("  inner  space ", "inner  space"), ("　x ", "x"), ("", ""),
])
def test_strip_all_unicode_space(spark, raw, expected):
    assert _apply(spark, [raw], R.strip_ws)[0][0] == expected
    assert _apply(spark, [raw], R.clean_text)[0][0] == (expected or None)


def test_space_only_trim_keeps_tabs(spark):
    assert _apply(spark, ["  a\t "], R.trim_spaces)[0][0] == "a\t"


def test_ids_are_decided_by_every_digit(spark):
    got = _apply(spark, ["7\n", "7", "1.0000000000000000001e0", "1.50e1", "120e-1", "125e-1", "0.000e5", "-9.223372036854775808e18",
                         "1e19", "1e-400", "0e-400", "7.0\n"], R.lenient_id, R.strict_id)
    assert got == [(7, None), (7, 7), (None, None), (15, None), (12, None), (None, None), (0, None), (-2**63, None), (None, None),
                   (None, None), (0, None), (7, None)]
