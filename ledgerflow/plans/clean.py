"""The cleaning pipeline: lenient typing and first-in-load-order deduplication.

Every table starts from its usable rows (files that parse), strips all Unicode
white space from every text value and reads empty text as null.  Ids follow
the lenient id rule, times the time rule, money the number rule.  Rows are
then deduplicated to the first delivered row per id.  Lineage columns never
reach the output.

A rule applies only where its column exists.  An extract that lacks a column is
cleaned without it, and a column that has no rule passes through as stripped text.

The ``typed_*`` functions keep the load-order columns so that later steps
(upserts, lag checks, streaming) can reuse the typing without the dedupe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import duckdb_sql
from ..functions.rules import (
    clean_text, is_email_valid, is_phone_valid, lenient_id, number_or_zero, strict_flag, to_time,
)
from ..operators.dedupe import keep_first
from ..sources.column_map import column_map_entries, decode_by_suffix, table_codes
from ..session import materialize
from ..sources.extracts import LOAD_ORDER, Bank, business_columns

# Amounts strictly above this are flagged as large transactions.
DEFAULT_THRESHOLD = 15000.0

USERS_COLUMNS = ("id", "name", "phone_number", "email", "created_at", "last_active_at", "is_vip",
                 "total_balance", "is_email_valid", "is_phone_valid")
CARDS_COLUMNS = ("id", "user_id", "card_number", "balance", "created_at", "card_type", "limit_amount",
                 "status", "is_blocked")
TRANSACTIONS_COLUMNS = ("id", "from_card_id", "to_card_id", "amount", "status", "created_at",
                        "transaction_type", "exceeds_transaction_threshold", "exceeds_card_limit", "card_limit")
LOGS_COLUMNS = ("id", "transaction_id", "log_message", "created_at", "log_level")
REPORTS_COLUMNS = ("id", "report_type", "created_at", "total_transactions", "flagged_transactions",
                   "total_amount")
PAYMENTS_COLUMNS = ("id", "from_card_id", "amount", "scheduled_date", "status")
# Rows missing any of these are dropped before deduplication.
CARD_REQUIRED = ("id", "user_id", "card_number")
TRANSACTION_REQUIRED = ("id", "from_card_id", "created_at")
PAYMENT_REQUIRED = ("id", "from_card_id", "scheduled_date")


def lower_text(c: str) -> Column:
    return F.lower(clean_text(c))


# The rule of each column, in output order.
USER_RULES = {"id": lenient_id, "name": clean_text, "phone_number": clean_text, "email": clean_text,
              "created_at": to_time, "last_active_at": to_time, "is_vip": strict_flag, "total_balance": number_or_zero}
CARD_RULES = {"id": lenient_id, "user_id": lenient_id, "card_number": clean_text, "balance": number_or_zero,
              "created_at": to_time, "card_type": clean_text, "limit_amount": number_or_zero, "status": lower_text,
              "is_blocked": clean_text}
TRANSACTION_RULES = {"id": lenient_id, "from_card_id": lenient_id, "to_card_id": lenient_id, "amount": number_or_zero,
                     "status": lower_text, "created_at": to_time, "transaction_type": clean_text}
LOG_RULES = {"id": lenient_id, "transaction_id": lenient_id, "log_message": clean_text, "created_at": to_time,
             "log_level": clean_text}
# Only the id of a report is typed, as the cleaning rules look for report columns this extract does not have.
REPORT_RULES = {"id": lenient_id}
PAYMENT_RULES = {"id": lenient_id, "from_card_id": lenient_id, "amount": number_or_zero, "scheduled_date": to_time,
                 "status": lower_text}


def apply_rules(rows: DataFrame, rules: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Each rule where its column exists, then the columns without a rule as stripped text, then the load order."""
    return rows.select(*[rule(c).alias(c) for c, rule in rules.items() if c in rows.columns],
                       *[clean_text(c).alias(c) for c in business_columns(rows) if c not in rules],
                       *[c for c in LOAD_ORDER if c in rows.columns])


def first_rows(typed: DataFrame, *keys: str, require: Sequence[str] = (), order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """The first complete row per key, one key after the other; keys and required columns that are absent do not count."""
    require = [c for c in require if c in typed.columns]
    for key in keys:
        if key in typed.columns:
            typed, require = keep_first(typed, key, order, require=require), []
    return typed.dropna(subset=require) if require else typed


def typed_users(rows: DataFrame) -> DataFrame:
    typed = apply_rules(rows, USER_RULES)
    checks = {"email": ("is_email_valid", is_email_valid), "phone_number": ("is_phone_valid", is_phone_valid)}
    return typed.select("*", *[check(c).alias(name) for c, (name, check) in checks.items() if c in typed.columns])


def clean_users(rows: DataFrame) -> DataFrame:
    """One row per id (null ids form one group): the first usable row in load order."""
    return KEPT_ROWS["users"](rows).drop(*LOAD_ORDER)


def typed_cards(rows: DataFrame) -> DataFrame:
    return apply_rules(rows, CARD_RULES)


def clean_cards(rows: DataFrame) -> DataFrame:
    """Cards with id, user and number; first per id, then first survivor per card number."""
    return KEPT_ROWS["cards"](rows).drop(*LOAD_ORDER)


def typed_transactions(rows: DataFrame) -> DataFrame:
    return apply_rules(rows, TRANSACTION_RULES)


def with_card_limit(tx: DataFrame, cards: DataFrame | None, card_column: str = "from_card_id",
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Attach the sending card's limit (0 when unknown) and both fraud flags.

    Card ids are unique among clean cards, so the left join never repeats a
    transaction.  The sending-card key is skewed (one corporate card sends a
    large share of all transactions); adaptive execution splits that partition
    when the join is a shuffle join.  Transactions that name no sending card
    have a limit of 0, and ``cards`` is not used.
    """
    if card_column in tx.columns:
        limits = cards.select(F.col("id").alias("_card_id"), F.col("limit_amount").alias("_limit"))
        joined = tx.join(limits, tx[card_column] == limits["_card_id"], "left")
    else:
        joined = tx.withColumns({"_card_id": F.lit(None).cast("bigint"), "_limit": F.lit(0.0)})
    card_limit = F.coalesce(F.col("_limit"), F.lit(0.0))
    amount = F.col("amount") if "amount" in tx.columns else F.lit(0.0)
    return joined.select(
        *[F.col(c) for c in tx.columns],
        (amount > F.lit(threshold)).alias("exceeds_transaction_threshold"),
        ((amount > card_limit) & (card_limit > 0)).alias("exceeds_card_limit"),
        card_limit.alias("card_limit"),
        F.col("_card_id").isNotNull().alias("_matched"),
    )


def first_transactions(rows: DataFrame) -> DataFrame:
    """Typed transactions with id, sender and time, first per id in load order (lineage kept)."""
    return first_rows(typed_transactions(rows), "id", require=TRANSACTION_REQUIRED)


def clean_transactions(rows: DataFrame, cards: DataFrame | None, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """First usable row per id, flagged against the threshold and the clean card's limit."""
    return with_card_limit(first_transactions(rows), cards, threshold=threshold).drop("_matched", *LOAD_ORDER)


def typed_logs(rows: DataFrame) -> DataFrame:
    return apply_rules(rows, LOG_RULES)


def clean_logs(rows: DataFrame) -> DataFrame:
    """One row per log id (null ids form one group), the first in load order."""
    return KEPT_ROWS["logs"](rows).drop(*LOAD_ORDER)


def typed_reports(decoded: DataFrame) -> DataFrame:
    return apply_rules(decoded, REPORT_RULES)


def clean_reports(decoded: DataFrame) -> DataFrame:
    """Decoded daily reports: only the id is typed; first row per id by line number."""
    return KEPT_ROWS["reports"](decoded).drop(*LOAD_ORDER)


def with_paying_card(rows: DataFrame) -> DataFrame:
    """Payment rows with their card's text in ``from_card_id``, whichever of its two names the file uses."""
    names = [c for c in ("from_card_id", "card_id") if c in rows.columns]
    if not names:
        return rows
    return rows.withColumn("from_card_id", F.coalesce(*[clean_text(c) for c in names])).drop("card_id")


def typed_payments(rows: DataFrame) -> DataFrame:
    return apply_rules(with_paying_card(rows), PAYMENT_RULES)


def clean_scheduled_payments(rows: DataFrame) -> DataFrame:
    """Payments with id, card and date; the first delivered row per id wins."""
    return KEPT_ROWS["scheduled_payments"](rows).drop(*LOAD_ORDER)


# The rows that each clean table keeps, with their delivery: usable rows in, typed first rows out.
KEPT_ROWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "users": lambda rows: first_rows(typed_users(rows), "id"),
    "cards": lambda rows: first_rows(typed_cards(rows), "id", "card_number", require=CARD_REQUIRED),
    "transactions": first_transactions,
    "logs": lambda rows: first_rows(typed_logs(rows), "id"),
    "reports": lambda rows: first_rows(typed_reports(rows), "id", order=("line_no", "file_id")),
    "scheduled_payments": lambda rows: first_rows(typed_payments(rows), "id", require=PAYMENT_REQUIRED),
}


def decoded_reports(bank: Bank) -> DataFrame:
    """The daily report extract renamed through table 05 of the column map."""
    codes = table_codes(column_map_entries(bank.column_map), "05")
    return decode_by_suffix(bank.raw("reports"), codes)


class CleanTables:
    """The six clean tables of one storage root.

    By default each table is a lazy plan.  With ``materialized=True`` (or a
    set of table names) each such table is written once under the shared
    folder on first use and read back afterwards, for jobs that read the same
    clean table several times.
    """

    def __init__(self, bank: Bank, threshold: float = DEFAULT_THRESHOLD,
                 materialized: bool | frozenset[str] = False):
        self.bank = bank
        self.threshold = threshold
        self.materialized = materialized
        self._written: dict[str, DataFrame] = {}

    def _table(self, name: str, build) -> DataFrame:
        wanted = self.materialized if isinstance(self.materialized, bool) else name in self.materialized
        if not wanted:
            return build()
        if name not in self._written:
            self._written[name] = materialize(build(), f"clean_{name}")
        return self._written[name]

    @property
    def users(self) -> DataFrame:
        return self._table("users", lambda: clean_users(self.bank.usable("users")))

    @property
    def cards(self) -> DataFrame:
        return self._table("cards", lambda: clean_cards(self.bank.usable("cards")))

    @property
    def transactions(self) -> DataFrame:
        return self._table("transactions", lambda: clean_transactions(
            self.bank.usable("transactions"), self.cards, self.threshold))

    @property
    def logs(self) -> DataFrame:
        return self._table("logs", lambda: clean_logs(self.bank.usable("logs")))

    @property
    def reports(self) -> DataFrame:
        return self._table("reports", lambda: clean_reports(decoded_reports(self.bank)))

    @property
    def scheduled_payments(self) -> DataFrame:
        return self._table("scheduled_payments", lambda: clean_scheduled_payments(
            self.bank.usable("scheduled_payments")))


def clean_users_query(spark: SparkSession, root: str) -> DataFrame:
    return CleanTables(Bank(spark, root)).users


def clean_cards_query(spark: SparkSession, root: str) -> DataFrame:
    return CleanTables(Bank(spark, root)).cards


def clean_transactions_query(spark: SparkSession, root: str) -> DataFrame:
    return CleanTables(Bank(spark, root)).transactions


def clean_logs_query(spark: SparkSession, root: str) -> DataFrame:
    return CleanTables(Bank(spark, root)).logs


def clean_reports_query(spark: SparkSession, root: str) -> DataFrame:
    return CleanTables(Bank(spark, root)).reports


def clean_scheduled_payments_query(spark: SparkSession, root: str) -> DataFrame:
    return CleanTables(Bank(spark, root)).scheduled_payments


# Cross-check SQL (DuckDB) for the clean tables, over the stored tables as views.
# Deduplication here uses row_number windows, independently of the aggregate
# picks above.
_q = duckdb_sql

CLEAN_USERS_SQL = f"""
WITH t AS (
  SELECT {_q.lenient_id('id')} AS id, {_q.text('name')} AS name, {_q.text('phone_number')} AS phone_number,
         {_q.text('email')} AS email, {_q.time('created_at')} AS created_at,
         {_q.time('last_active_at')} AS last_active_at, {_q.strict_flag('is_vip')} AS is_vip,
         {_q.number_or_zero('total_balance')} AS total_balance,
         {_q.email_valid(_q.text('email'))} AS is_email_valid,
         {_q.phone_valid(_q.text('phone_number'))} AS is_phone_valid, {_q.LOAD_ORDER}
  FROM {_q.usable('bank_users')} u)
SELECT id, name, phone_number, email, created_at, last_active_at, is_vip, total_balance, is_email_valid,
       is_phone_valid
FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_q.LOAD_ORDER}) = 1
"""

CLEAN_CARDS_SQL = f"""
WITH t AS (
  SELECT {_q.lenient_id('id')} AS id, {_q.lenient_id('user_id')} AS user_id, {_q.text('card_number')} AS card_number,
         {_q.number_or_zero('balance')} AS balance, {_q.time('created_at')} AS created_at,
         {_q.text('card_type')} AS card_type, {_q.number_or_zero('limit_amount')} AS limit_amount,
         lower({_q.text('status')}) AS status, {_q.text('is_blocked')} AS is_blocked, {_q.LOAD_ORDER}
  FROM {_q.usable('bank_cards')} u),
by_id AS (
  SELECT * FROM t WHERE id IS NOT NULL AND user_id IS NOT NULL AND card_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_q.LOAD_ORDER}) = 1)
SELECT id, user_id, card_number, balance, created_at, card_type, limit_amount, status, is_blocked
FROM by_id QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY {_q.LOAD_ORDER}) = 1
"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT {_q.lenient_id('id')} AS id, {_q.lenient_id('from_card_id')} AS from_card_id,
         {_q.lenient_id('to_card_id')} AS to_card_id, {_q.number_or_zero('amount')} AS amount,
         lower({_q.text('status')}) AS status, {_q.time('created_at')} AS created_at,
         {_q.text('transaction_type')} AS transaction_type, {_q.LOAD_ORDER}
  FROM {_q.usable('card_txns')} u),
f AS (
  SELECT * FROM t WHERE id IS NOT NULL AND from_card_id IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_q.LOAD_ORDER}) = 1),
c AS ({CLEAN_CARDS_SQL})
SELECT f.id, f.from_card_id, f.to_card_id, f.amount, f.status, f.created_at, f.transaction_type,
       f.amount > 15000 AS exceeds_transaction_threshold,
       f.amount > coalesce(c.limit_amount, 0) AND coalesce(c.limit_amount, 0) > 0 AS exceeds_card_limit,
       coalesce(c.limit_amount, 0.0) AS card_limit
FROM f LEFT JOIN c ON c.id = f.from_card_id
"""

CLEAN_LOGS_SQL = f"""
WITH t AS (
  SELECT {_q.lenient_id('id')} AS id, {_q.lenient_id('transaction_id')} AS transaction_id,
         {_q.text('log_message')} AS log_message, {_q.time('created_at')} AS created_at,
         {_q.text('log_level')} AS log_level, {_q.LOAD_ORDER}
  FROM {_q.usable('txn_logs')} u)
SELECT id, transaction_id, log_message, created_at, log_level
FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_q.LOAD_ORDER}) = 1
"""

CLEAN_REPORTS_SQL = f"""
WITH t AS (
  SELECT {_q.lenient_id('c05_00')} AS id, {_q.text('c05_01')} AS report_type, {_q.text('c05_02')} AS created_at,
         {_q.text('c05_03')} AS total_transactions, {_q.text('c05_04')} AS flagged_transactions,
         {_q.text('c05_05')} AS total_amount, line_no, file_id
  FROM daily_reports)
SELECT id, report_type, created_at, total_transactions, flagged_transactions, total_amount
FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no, file_id) = 1
"""

CLEAN_SCHEDULED_PAYMENTS_SQL = f"""
WITH t AS (
  SELECT {_q.lenient_id('id')} AS id,
         CASE WHEN {_q.text('from_card_id')} IS NULL THEN {_q.lenient_id('card_id')}
              ELSE {_q.lenient_id('from_card_id')} END AS from_card_id,
         {_q.number_or_zero('amount')} AS amount, {_q.time('scheduled_date')} AS scheduled_date,
         lower({_q.text('status')}) AS status, {_q.LOAD_ORDER}
  FROM {_q.usable('scheduled_payments')} u)
SELECT id, from_card_id, amount, scheduled_date, status
FROM t WHERE id IS NOT NULL AND from_card_id IS NOT NULL AND scheduled_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_q.LOAD_ORDER}) = 1
"""

# Typed rows with their load-order columns, before any dedupe.
TYPED_CARDS_SQL = f"""
SELECT {_q.lenient_id('id')} AS id, {_q.lenient_id('user_id')} AS user_id, {_q.text('card_number')} AS card_number,
       {_q.number_or_zero('balance')} AS balance, {_q.time('created_at')} AS created_at,
       {_q.text('card_type')} AS card_type, {_q.number_or_zero('limit_amount')} AS limit_amount,
       lower({_q.text('status')}) AS status, {_q.text('is_blocked')} AS is_blocked, {_q.LOAD_ORDER}
FROM {_q.usable('bank_cards')} u
"""

TYPED_TRANSACTIONS_SQL = f"""
SELECT {_q.lenient_id('id')} AS id, {_q.lenient_id('from_card_id')} AS from_card_id,
       {_q.lenient_id('to_card_id')} AS to_card_id, {_q.number_or_zero('amount')} AS amount,
       lower({_q.text('status')}) AS status, {_q.time('created_at')} AS created_at,
       {_q.text('transaction_type')} AS transaction_type, {_q.LOAD_ORDER}
FROM {_q.usable('card_txns')} u
"""

TYPED_PAYMENTS_SQL = f"""
SELECT {_q.lenient_id('id')} AS id,
       CASE WHEN {_q.text('from_card_id')} IS NULL THEN {_q.lenient_id('card_id')}
            ELSE {_q.lenient_id('from_card_id')} END AS from_card_id,
       {_q.number_or_zero('amount')} AS amount, {_q.time('scheduled_date')} AS scheduled_date,
       lower({_q.text('status')}) AS status, {_q.LOAD_ORDER}
FROM {_q.usable('scheduled_payments')} u
"""
