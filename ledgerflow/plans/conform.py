"""The conform step: staging rows to the fixed final tables under the SQL rules.

Staging is the usable extract rows with empty text read as null.  The SQL
rules differ from the cleaning rules on purpose: ids must be plain integers
(``7.0`` is rejected), only the space character is trimmed, text is cut to its
declared width, and the e-mail and phone checks are the loose ones.

Where the rules allow any row of a key to represent it, the first row in load
order is taken so that the result is reproducible run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import duckdb_sql
from ..functions.rules import (
    CODE_WIDTH, cut, looks_like_email, looks_like_phone, null_if_empty, number_or_zero, strict_flag, strict_id,
    to_number, to_time, trim_spaces,
)
from ..operators.dedupe import dedupe_jointly, keep_first
from ..session import materialize
from ..sources.extracts import LOAD_ORDER, Bank
from .clean import DEFAULT_THRESHOLD

USERS_COLUMNS = ("UserID", "FullName", "PhoneNumber", "EmailAddress", "RegistrationDate", "LastActivityDate",
                 "IsVIP", "TotalBalance", "IsEmailValid", "IsPhoneValid")
CARDS_COLUMNS = ("CardID", "UserID", "CardNumber", "CurrentBalance", "IssueDate", "CardType", "CreditLimit",
                 "CardStatus")
TRANSACTIONS_COLUMNS = ("TransactionID", "FromCardID", "ToCardID", "TransactionAmount", "TransactionStatus",
                        "TransactionTimestamp", "TransactionType", "ExceedsTransactionThreshold",
                        "ExceedsCardLimit", "CardLimitCompared")
LOGS_COLUMNS = ("LogEntryID", "RelatedTransactionID", "Message", "LogTimestamp", "LogLevel")

# Declared widths of the final text columns, in characters.
PHONE_WIDTH = 50
EMAIL_WIDTH = 255


def staging(rows: DataFrame) -> DataFrame:
    """Usable rows with empty text read as null; nothing is trimmed."""
    return rows.select(*[
        null_if_empty(c).alias(c) if t == "string" else F.col(c)
        for c, t in rows.dtypes
    ])


def _order(df: DataFrame) -> list[str]:
    return [c for c in LOAD_ORDER if c in df.columns]


def conform_users(rows: DataFrame) -> DataFrame:
    """Final Users: strict ids, space trimming, lower-case e-mail, loose validity checks."""
    stg = staging(rows)
    typed = stg.select(
        strict_id("id").alias("UserID"),
        trim_spaces("name").alias("FullName"),
        trim_spaces(cut("phone_number", PHONE_WIDTH)).alias("PhoneNumber"),
        trim_spaces(F.lower("email")).alias("EmailAddress"),
        to_time("created_at").alias("RegistrationDate"),
        to_time("last_active_at").alias("LastActivityDate"),
        strict_flag("is_vip").alias("IsVIP"),
        number_or_zero("total_balance").alias("TotalBalance"),
        looks_like_email("email").alias("IsEmailValid"),
        looks_like_phone("phone_number").alias("IsPhoneValid"),
        *_order(stg),
    )
    return keep_first(typed, "UserID", require=["UserID"]).select(*USERS_COLUMNS)


def conform_cards(rows: DataFrame) -> DataFrame:
    """Final Cards: a row survives when first for its card id and first for its number."""
    stg = staging(rows)
    typed = stg.select(
        strict_id("id").alias("CardID"),
        strict_id("user_id").alias("UserID"),
        trim_spaces(cut("card_number", CODE_WIDTH)).alias("CardNumber"),
        number_or_zero("balance").alias("CurrentBalance"),
        to_time("created_at").alias("IssueDate"),
        trim_spaces("card_type").alias("CardType"),
        number_or_zero("limit_amount").alias("CreditLimit"),
        cut(trim_spaces(F.lower("status")), CODE_WIDTH).alias("CardStatus"),
        *_order(stg),
    )
    required = ["CardID", "UserID", "CardNumber"]
    return dedupe_jointly(typed, "CardID", "CardNumber", require=required).select(*CARDS_COLUMNS)


def conform_transactions(rows: DataFrame, cards: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Final Transactions with both flags and the limit of the final sending card.

    Rows without a strict id, a parseable amount or a parseable time are
    dropped; a missing sender is kept and compares against a limit of 0.
    """
    stg = staging(rows)
    typed = stg.select(
        strict_id("id").alias("TransactionID"),
        strict_id("from_card_id").alias("FromCardID"),
        strict_id("to_card_id").alias("ToCardID"),
        to_number("amount").alias("TransactionAmount"),
        trim_spaces(F.lower(cut("status", CODE_WIDTH))).alias("TransactionStatus"),
        to_time("created_at").alias("TransactionTimestamp"),
        trim_spaces("transaction_type").alias("TransactionType"),
        *_order(stg),
    )
    first = keep_first(typed, "TransactionID", require=["TransactionID", "TransactionAmount", "TransactionTimestamp"])
    limits = cards.select(F.col("CardID").alias("_card_id"), F.col("CreditLimit").alias("_limit"))
    joined = first.join(limits, first["FromCardID"] == limits["_card_id"], "left")
    limit = F.coalesce(F.col("_limit"), F.lit(0.0))
    amount = F.col("TransactionAmount")
    return joined.select(
        "TransactionID", "FromCardID", "ToCardID", "TransactionAmount", "TransactionStatus",
        "TransactionTimestamp", "TransactionType",
        (amount > F.lit(threshold)).alias("ExceedsTransactionThreshold"),
        ((amount > limit) & (limit > 0)).alias("ExceedsCardLimit"),
        limit.alias("CardLimitCompared"),
    )


def conform_logs(rows: DataFrame) -> DataFrame:
    """Final Logs: strict ids, message and level untouched, one row per cast log id."""
    stg = staging(rows)
    typed = stg.select(
        strict_id("id").alias("LogEntryID"),
        strict_id("transaction_id").alias("RelatedTransactionID"),
        F.col("log_message").alias("Message"),
        to_time("created_at").alias("LogTimestamp"),
        F.col("log_level").alias("LogLevel"),
        *_order(stg),
    )
    return keep_first(typed, "LogEntryID", require=["LogEntryID"]).select(*LOGS_COLUMNS)


class FinalTables:
    """The four conformed final tables of one storage root.

    Lazy plans by default; with ``materialized=True`` (or a set of table
    names) each such table is written once under the shared folder on first
    use and read back afterwards.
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
            self._written[name] = materialize(build(), f"final_{name}")
        return self._written[name]

    @property
    def users(self) -> DataFrame:
        return self._table("users", lambda: conform_users(self.bank.usable("users")))

    @property
    def cards(self) -> DataFrame:
        return self._table("cards", lambda: conform_cards(self.bank.usable("cards")))

    @property
    def transactions(self) -> DataFrame:
        return self._table("transactions", lambda: conform_transactions(
            self.bank.usable("transactions"), self.cards, self.threshold))

    @property
    def logs(self) -> DataFrame:
        return self._table("logs", lambda: conform_logs(self.bank.usable("logs")))


def conform_users_query(spark: SparkSession, root: str) -> DataFrame:
    return FinalTables(Bank(spark, root)).users


def conform_cards_query(spark: SparkSession, root: str) -> DataFrame:
    return FinalTables(Bank(spark, root)).cards


def conform_transactions_query(spark: SparkSession, root: str) -> DataFrame:
    return FinalTables(Bank(spark, root)).transactions


def conform_logs_query(spark: SparkSession, root: str) -> DataFrame:
    return FinalTables(Bank(spark, root)).logs


# Cross-check SQL (DuckDB) for the final Cards table, which the joint rule fully determines.
# Exact copies (same file and line) are collapsed first, so the two rankings
# cannot each pick a different copy and drop the card.
CONFORM_CARDS_SQL = f"""
WITH s AS (
  SELECT nullif(id, '') AS id, nullif(user_id, '') AS user_id, nullif(card_number, '') AS card_number,
         nullif(balance, '') AS balance, nullif(created_at, '') AS created_at, nullif(card_type, '') AS card_type,
         nullif(limit_amount, '') AS limit_amount, nullif(status, '') AS status, arrived_at, file_id, line_no
  FROM {duckdb_sql.usable('bank_cards')} u),
t AS (
  SELECT {duckdb_sql.strict_id('id')} AS CardID, {duckdb_sql.strict_id('user_id')} AS UserID,
         trim(left(card_number, 50), ' ') AS CardNumber, {duckdb_sql.number_or_zero('balance')} AS CurrentBalance,
         {duckdb_sql.time('created_at')} AS IssueDate, trim(card_type, ' ') AS CardType,
         {duckdb_sql.number_or_zero('limit_amount')} AS CreditLimit,
         left(trim(lower(status), ' '), 50) AS CardStatus, arrived_at, file_id, line_no
  FROM s)
SELECT CardID, UserID, CardNumber, CurrentBalance, IssueDate, CardType, CreditLimit, CardStatus
FROM (SELECT DISTINCT * FROM t) t WHERE CardID IS NOT NULL AND UserID IS NOT NULL AND CardNumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CardID ORDER BY arrived_at, file_id, line_no) = 1
    AND row_number() OVER (PARTITION BY CardNumber ORDER BY CardID, arrived_at, file_id, line_no) = 1
"""

# Cross-check SQL (DuckDB) for the other final tables.  Where several rows of
# one id differ, these take the first in load order, as the Spark code does;
# any row of the id would be an equally valid pick.
_Q = duckdb_sql


def _staged(table: str, columns: tuple[str, ...]) -> str:
    return (f"SELECT {', '.join(f'nullif({c}, {chr(39)}{chr(39)}) AS {c}' for c in columns)}, arrived_at, file_id, "
            f"line_no FROM {_Q.usable(table)} u")


CONFORM_USERS_SQL = f"""
WITH s AS ({_staged('bank_users', ('id', 'name', 'phone_number', 'email', 'created_at', 'last_active_at', 'is_vip',
                                   'total_balance'))}),
t AS (
  SELECT {_Q.strict_id('id')} AS UserID, trim(name, ' ') AS FullName, trim(left(phone_number, 50), ' ') AS PhoneNumber,
         trim(lower(email), ' ') AS EmailAddress, {_Q.time('created_at')} AS RegistrationDate,
         {_Q.time('last_active_at')} AS LastActivityDate, {_Q.strict_flag('is_vip')} AS IsVIP,
         {_Q.number_or_zero('total_balance')} AS TotalBalance, {_Q.email_loose('email')} AS IsEmailValid,
         {_Q.phone_loose('phone_number')} AS IsPhoneValid, arrived_at, file_id, line_no
  FROM s)
SELECT UserID, FullName, PhoneNumber, EmailAddress, RegistrationDate, LastActivityDate, IsVIP, TotalBalance,
       IsEmailValid, IsPhoneValid
FROM t WHERE UserID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY UserID ORDER BY arrived_at, file_id, line_no) = 1
"""

CONFORM_TRANSACTIONS_SQL = f"""
WITH s AS ({_staged('card_txns', ('id', 'from_card_id', 'to_card_id', 'amount', 'status', 'created_at',
                                  'transaction_type'))}),
t AS (
  SELECT {_Q.strict_id('id')} AS TransactionID, {_Q.strict_id('from_card_id')} AS FromCardID,
         {_Q.strict_id('to_card_id')} AS ToCardID, {_Q.number('amount')} AS TransactionAmount,
         trim(lower(left(status, 50)), ' ') AS TransactionStatus, {_Q.time('created_at')} AS TransactionTimestamp,
         trim(transaction_type, ' ') AS TransactionType, arrived_at, file_id, line_no
  FROM s),
f AS (SELECT * FROM t WHERE TransactionID IS NOT NULL AND TransactionAmount IS NOT NULL
                            AND TransactionTimestamp IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY arrived_at, file_id, line_no) = 1),
c AS ({CONFORM_CARDS_SQL})
SELECT f.TransactionID, f.FromCardID, f.ToCardID, f.TransactionAmount, f.TransactionStatus, f.TransactionTimestamp,
       f.TransactionType, f.TransactionAmount > 15000 AS ExceedsTransactionThreshold,
       f.TransactionAmount > coalesce(c.CreditLimit, 0) AND coalesce(c.CreditLimit, 0) > 0 AS ExceedsCardLimit,
       coalesce(c.CreditLimit, 0.0) AS CardLimitCompared
FROM f LEFT JOIN c ON c.CardID = f.FromCardID
"""

CONFORM_LOGS_SQL = f"""
WITH s AS ({_staged('txn_logs', ('id', 'transaction_id', 'log_message', 'created_at', 'log_level'))})
SELECT LogEntryID, RelatedTransactionID, Message, LogTimestamp, LogLevel FROM (
  SELECT {_Q.strict_id('id')} AS LogEntryID, {_Q.strict_id('transaction_id')} AS RelatedTransactionID,
         log_message AS Message, {_Q.time('created_at')} AS LogTimestamp, log_level AS LogLevel,
         arrived_at, file_id, line_no
  FROM s)
WHERE LogEntryID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY LogEntryID ORDER BY arrived_at, file_id, line_no) = 1
"""
