"""Rule tables: every distinct raw spelling next to what each rule makes of it.

These make the parsing rules auditable on real data: one row per distinct
raw text, so an analyst sees at once which spellings are accepted,
rejected or read differently by the lenient and strict rules.  Distinct values
are found by aggregation, which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import duckdb_sql
from ..functions.rules import (
    is_email_valid, is_phone_valid, lenient_id, looks_like_email, looks_like_phone, number_or_zero, strict_flag,
    strict_id, strip_ws, to_number, to_time, truthy_flag,
)
from ..sources.column_map import column_map_entries, decode_by_key, decode_by_suffix, table_codes
from ..sources.extracts import Bank

REPORTS_TABLE_ID = "05"


def distinct_texts(df: DataFrame, *columns: str, keep_null: bool = False) -> DataFrame:
    """Distinct values of one or more text columns, as a single ``raw_text`` column."""
    values = None
    for c in columns:
        part = df.select(F.col(c).alias("raw_text"))
        values = part if values is None else values.unionByName(part)
    if not keep_null:
        values = values.filter(F.col("raw_text").isNotNull())
    return values.distinct()


def id_parse_rules(tx: DataFrame) -> DataFrame:
    texts = distinct_texts(tx, "id", "from_card_id", "to_card_id")
    return texts.select("raw_text", lenient_id("raw_text").alias("lenient_id"), strict_id("raw_text").alias("strict_id"))


def amount_parse_rules(tx: DataFrame) -> DataFrame:
    texts = distinct_texts(tx, "amount", keep_null=True)
    return texts.select("raw_text", to_number("raw_text").alias("number"),
                        number_or_zero("raw_text").alias("number_or_zero"))


def timestamp_parse_rules(tx: DataFrame) -> DataFrame:
    return distinct_texts(tx, "created_at").select("raw_text", to_time("raw_text").alias("ts"))


def flag_parse_rules(users: DataFrame) -> DataFrame:
    texts = distinct_texts(users, "is_vip", keep_null=True)
    return texts.select("raw_text", strict_flag("raw_text").alias("strict_flag"),
                        truthy_flag("raw_text").alias("truthy_flag"))


def email_check_rules(users: DataFrame) -> DataFrame:
    return distinct_texts(users, "email").select(
        "raw_text", is_email_valid("raw_text").alias("is_email_valid"),
        looks_like_email("raw_text").alias("looks_like_email"))


def phone_check_rules(users: DataFrame) -> DataFrame:
    return distinct_texts(users, "phone_number").select(
        "raw_text", is_phone_valid("raw_text").alias("is_phone_valid"),
        looks_like_phone("raw_text").alias("looks_like_phone"))


def trim_all_text(df: DataFrame) -> DataFrame:
    """Every text column stripped of surrounding Unicode white space; rows and other columns unchanged."""
    return df.select(*[strip_ws(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def _reports_codes(bank: Bank) -> dict[str, tuple[str, str]]:
    return table_codes(column_map_entries(bank.column_map), REPORTS_TABLE_ID)


def id_parse_rules_query(spark: SparkSession, root: str) -> DataFrame:
    return id_parse_rules(Bank(spark, root).raw("transactions"))


def amount_parse_rules_query(spark: SparkSession, root: str) -> DataFrame:
    return amount_parse_rules(Bank(spark, root).raw("transactions"))


def timestamp_parse_rules_query(spark: SparkSession, root: str) -> DataFrame:
    return timestamp_parse_rules(Bank(spark, root).raw("transactions"))


def flag_parse_rules_query(spark: SparkSession, root: str) -> DataFrame:
    return flag_parse_rules(Bank(spark, root).raw("users"))


def email_check_rules_query(spark: SparkSession, root: str) -> DataFrame:
    return email_check_rules(Bank(spark, root).raw("users"))


def phone_check_rules_query(spark: SparkSession, root: str) -> DataFrame:
    return phone_check_rules(Bank(spark, root).raw("users"))


def trim_all_text_query(spark: SparkSession, root: str) -> DataFrame:
    return trim_all_text(Bank(spark, root).raw("users"))


def column_map_entries_query(spark: SparkSession, root: str) -> DataFrame:
    return column_map_entries(Bank(spark, root).column_map)


def decode_reports_by_suffix_query(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return decode_by_suffix(bank.raw("reports"), _reports_codes(bank))


def decode_reports_by_key_query(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return decode_by_key(bank.raw("reports"), _reports_codes(bank))


# Cross-check SQL (DuckDB) for the rule tables, over the stored tables as views.
_q = duckdb_sql

ID_PARSE_RULES_SQL = f"""
WITH v AS (SELECT id AS raw_text FROM card_txns UNION SELECT from_card_id FROM card_txns
           UNION SELECT to_card_id FROM card_txns)
SELECT raw_text, {_q.lenient_id('raw_text')} AS lenient_id, {_q.strict_id('raw_text')} AS strict_id
FROM v WHERE raw_text IS NOT NULL
"""

AMOUNT_PARSE_RULES_SQL = f"""
SELECT raw_text, {_q.number('raw_text')} AS number, {_q.number_or_zero('raw_text')} AS number_or_zero
FROM (SELECT DISTINCT amount AS raw_text FROM card_txns)
"""

TIMESTAMP_PARSE_RULES_SQL = f"""
SELECT raw_text, {_q.time('raw_text')} AS ts
FROM (SELECT DISTINCT created_at AS raw_text FROM card_txns WHERE created_at IS NOT NULL)
"""

FLAG_PARSE_RULES_SQL = f"""
SELECT raw_text, {_q.strict_flag('raw_text')} AS strict_flag, {_q.truthy_flag('raw_text')} AS truthy_flag
FROM (SELECT DISTINCT is_vip AS raw_text FROM bank_users)
"""

EMAIL_CHECK_RULES_SQL = f"""
SELECT raw_text, {_q.email_valid('raw_text')} AS is_email_valid, {_q.email_loose('raw_text')} AS looks_like_email
FROM (SELECT DISTINCT email AS raw_text FROM bank_users WHERE email IS NOT NULL)
"""

PHONE_CHECK_RULES_SQL = f"""
SELECT raw_text, {_q.phone_valid('raw_text')} AS is_phone_valid, {_q.phone_loose('raw_text')} AS looks_like_phone
FROM (SELECT DISTINCT phone_number AS raw_text FROM bank_users WHERE phone_number IS NOT NULL)
"""

TRIM_ALL_TEXT_SQL = f"""
SELECT {', '.join(f"{_q.strip(c)} AS {c}" for c in ('id', 'name', 'phone_number', 'email', 'created_at',
                                                      'last_active_at', 'is_vip', 'total_balance'))},
       file_id, line_no, {_q.strip('extra')} AS extra
FROM bank_users
"""

COLUMN_MAP_ENTRIES_SQL = """
SELECT table_id, table_name, file_name, code, column_name, 'c' || table_id || '_' || code AS header
FROM column_map
WHERE regexp_full_match(table_id, '[0-9]+') AND code IS NOT NULL AND column_name IS NOT NULL
"""

DECODE_REPORTS_SQL = """
SELECT c05_00 AS id, c05_01 AS report_type, c05_02 AS created_at, c05_03 AS total_transactions,
       c05_04 AS flagged_transactions, c05_05 AS total_amount, file_id, line_no
FROM daily_reports
"""
