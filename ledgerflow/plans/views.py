"""Reporting views over the final (conformed) tables.

Each view is a function from final tables to a DataFrame, so it can be
registered as a named view, written out, or composed further.  Joins are
single-key equi-joins; aggregates are computed before they are joined to the
user table, which keeps the join input one row per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.extracts import Bank
from . import conform
from .conform import FinalTables

# Statuses that make a card count as blocked.
BLOCKED_STATUSES = ("blocked", "inactive", "expired")
BLOCKED_REASON = "User has blocked/inactive/expired cards"
# The VIP categories, in the order they are tested, with their limits.
VIP_BALANCE = 50000.0
VIP_VOLUME = 100000.0
VIP_COUNT = 50
LOOKBACK_DAYS = 90
DEFAULT_AS_OF = dt.datetime(2025, 7, 1)


def as_of_literal(as_of: dt.datetime | str):
    """A zone-less timestamp literal; ``F.lit(datetime)`` would carry the session zone."""
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def transactions_with_sender(tx: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Every final transaction with its sending card number and owning user (null when missing)."""
    card = cards.select(F.col("CardID").alias("_card_id"), F.col("CardNumber").alias("FromCardNumber"),
                        F.col("UserID").alias("_card_user"))
    user = users.select(F.col("UserID").alias("FromUserID"), F.col("FullName").alias("FromUserName"))
    joined = (tx.join(card, tx["FromCardID"] == card["_card_id"], "left")
              .join(user, F.col("_card_user") == F.col("FromUserID"), "left"))
    return joined.drop("_card_id", "_card_user")


def sender_lookup(tx: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    return transactions_with_sender(tx, cards, users).select(
        "TransactionID", "FromCardID", "FromCardNumber", "FromUserID", "FromUserName")


def fraudulent_transactions(tx: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions with either fraud flag, in any status, with their sender."""
    flagged = tx.filter(F.col("ExceedsCardLimit") | F.col("ExceedsTransactionThreshold"))
    return transactions_with_sender(flagged, cards, users).select(
        "TransactionID", "FromCardID", "FromCardNumber", "FromUserID", "FromUserName", "ToCardID",
        "TransactionAmount", "TransactionStatus", "TransactionTimestamp", "TransactionType",
        "ExceedsTransactionThreshold", "ExceedsCardLimit",
    )


def user_activity(tx: DataFrame, cards: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per user, sum and count of completed outgoing transactions since ``as_of - days``.

    There is no upper bound: rows dated after ``as_of`` count.  The
    transactions are aggregated per sending card first, which collapses the
    hot corporate card before the join to cards.
    """
    since = as_of_literal(as_of) - F.make_dt_interval(F.lit(days))
    recent = tx.filter((F.col("TransactionStatus") == "completed") & (F.col("TransactionTimestamp") >= since))
    per_card = recent.groupBy("FromCardID").agg(F.sum("TransactionAmount").alias("_amount"),
                                                 F.count(F.lit(1)).alias("_count"))
    owned = per_card.join(cards.select("CardID", "UserID"), per_card["FromCardID"] == F.col("CardID"))
    return owned.groupBy("UserID").agg(F.sum("_amount").alias("TotalAmountLast90Days"),
                                       F.sum("_count").alias("TransactionCountLast90Days"))


def vip_segments(users: DataFrame, cards: DataFrame, tx: DataFrame, as_of=DEFAULT_AS_OF,
                 days: int = LOOKBACK_DAYS) -> DataFrame:
    """Users in the first VIP category they fit; users fitting none are left out."""
    stats = user_activity(tx, cards, as_of, days)
    joined = users.join(stats, "UserID", "left")
    amount = F.coalesce(F.col("TotalAmountLast90Days"), F.lit(0.0))
    count = F.coalesce(F.col("TransactionCountLast90Days"), F.lit(0)).cast("bigint")
    category = (
        F.when(F.col("IsVIP"), "Flagged VIP")
        .when(F.col("TotalBalance") > VIP_BALANCE, "High Balance VIP")
        .when(amount > VIP_VOLUME, "High Volume VIP")
        .when(count > VIP_COUNT, "High Frequency VIP")
    )
    return joined.select(
        "UserID", "FullName", "EmailAddress", "PhoneNumber", "RegistrationDate", "LastActivityDate", "IsVIP",
        "TotalBalance", amount.alias("TotalAmountLast90Days"), count.alias("TransactionCountLast90Days"),
        category.alias("VipCategory"),
    ).filter(F.col("VipCategory").isNotNull())


def cards_with_status(cards: DataFrame, statuses=BLOCKED_STATUSES) -> DataFrame:
    return cards.filter(F.col("CardStatus").isin(*statuses))


def blocked_entities(users: DataFrame, cards: DataFrame, statuses=BLOCKED_STATUSES) -> DataFrame:
    """Users owning any card in ``statuses``, once each, with a fixed reason."""
    owners = cards_with_status(cards, statuses).select("UserID")
    return (users.join(owners, "UserID", "left_semi")
            .select("UserID", "FullName", "EmailAddress", "PhoneNumber", F.lit(BLOCKED_REASON).alias("Reason")))


def users_with_card_status(users: DataFrame, cards: DataFrame, statuses=BLOCKED_STATUSES) -> DataFrame:
    """Final users with at least one card in ``statuses`` and how many such cards they have."""
    counts = cards_with_status(cards, statuses).groupBy("UserID").agg(F.count(F.lit(1)).alias("card_count"))
    return counts.join(users.select("UserID"), "UserID").select("UserID", "card_count")


def daily_transaction_summary(tx: DataFrame) -> DataFrame:
    """Per calendar day: totals, completed, failed and other (non-null) statuses."""
    status = F.col("TransactionStatus")
    amount = F.col("TransactionAmount")
    completed = status == "completed"
    failed = status == "failed"
    return tx.groupBy(F.to_date("TransactionTimestamp").alias("TransactionDate")).agg(
        F.count(F.lit(1)).alias("TotalTransactions"),
        F.sum(amount).alias("TotalAmount"),
        F.count(F.when(completed, 1)).alias("SuccessfulTransactions"),
        F.coalesce(F.sum(F.when(completed, amount)), F.lit(0.0)).alias("SuccessfulAmount"),
        F.count(F.when(failed, 1)).alias("FailedTransactions"),
        F.coalesce(F.sum(F.when(failed, amount)), F.lit(0.0)).alias("FailedAmount"),
        F.count(F.when(status.isNotNull() & ~completed & ~failed, 1)).alias("OtherStatusTransactions"),
    )


VIEW_NAMES = ("vw_FraudulentTransactions", "vw_VipUsers", "vw_BlockedEntities", "vw_DailyTransactionSummary")


def register_views(spark: SparkSession, users: DataFrame, cards: DataFrame, tx: DataFrame,
                   as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Replace the four named views over the given final tables."""
    views = {
        "vw_FraudulentTransactions": fraudulent_transactions(tx, cards, users),
        "vw_VipUsers": vip_segments(users, cards, tx, as_of),
        "vw_BlockedEntities": blocked_entities(users, cards),
        "vw_DailyTransactionSummary": daily_transaction_summary(tx),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def _final(spark: SparkSession, root: str) -> FinalTables:
    # Cards feed both the limit lookup of the transactions and the views' own
    # card lookups, so they are written once rather than built twice.
    return FinalTables(Bank(spark, root), materialized=frozenset({"cards"}))


def _named(view: DataFrame, name: str) -> DataFrame:
    """Register a view under its name for the session, and return it."""
    view.createOrReplaceTempView(name)
    return view


def fraudulent_transactions_query(spark: SparkSession, root: str) -> DataFrame:
    f = _final(spark, root)
    return _named(fraudulent_transactions(f.transactions, f.cards, f.users), "fraudulent_transactions")


def transactions_with_sender_query(spark: SparkSession, root: str) -> DataFrame:
    f = _final(spark, root)
    return sender_lookup(f.transactions, f.cards, f.users)


def vip_segments_query(spark: SparkSession, root: str) -> DataFrame:
    f = _final(spark, root)
    return _named(vip_segments(f.users, f.cards, f.transactions), "vip_segments")


def blocked_entities_query(spark: SparkSession, root: str) -> DataFrame:
    f = _final(spark, root)
    return _named(blocked_entities(f.users, f.cards), "blocked_entities")


def users_with_card_status_query(spark: SparkSession, root: str) -> DataFrame:
    f = _final(spark, root)
    return users_with_card_status(f.users, f.cards)


def daily_transaction_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return _named(daily_transaction_summary(_final(spark, root).transactions), "daily_transaction_summary")


# Cross-check SQL (DuckDB) over the final tables, with as_of 2025-07-01.  The
# final tables' picks among differing rows follow the Spark code's (first in
# load order).
_FINAL_CTES = (f"users AS ({conform.CONFORM_USERS_SQL}), cards AS ({conform.CONFORM_CARDS_SQL}), "
               f"tx AS ({conform.CONFORM_TRANSACTIONS_SQL})")

TRANSACTIONS_WITH_SENDER_SQL = f"""
WITH {_FINAL_CTES}
SELECT t.TransactionID, t.FromCardID, c.CardNumber AS FromCardNumber, u.UserID AS FromUserID,
       u.FullName AS FromUserName
FROM tx t LEFT JOIN cards c ON c.CardID = t.FromCardID LEFT JOIN users u ON u.UserID = c.UserID
"""

FRAUDULENT_TRANSACTIONS_SQL = f"""
WITH {_FINAL_CTES}
SELECT t.TransactionID, t.FromCardID, c.CardNumber AS FromCardNumber, u.UserID AS FromUserID,
       u.FullName AS FromUserName, t.ToCardID, t.TransactionAmount, t.TransactionStatus, t.TransactionTimestamp,
       t.TransactionType, t.ExceedsTransactionThreshold, t.ExceedsCardLimit
FROM tx t LEFT JOIN cards c ON c.CardID = t.FromCardID LEFT JOIN users u ON u.UserID = c.UserID
WHERE t.ExceedsCardLimit OR t.ExceedsTransactionThreshold
"""

VIP_SEGMENTS_SQL = f"""
WITH {_FINAL_CTES},
stats AS (SELECT c.UserID, sum(t.TransactionAmount) AS amount, count(*) AS n
          FROM tx t JOIN cards c ON c.CardID = t.FromCardID
          WHERE t.TransactionStatus = 'completed'
            AND t.TransactionTimestamp >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 90 DAY
          GROUP BY c.UserID),
j AS (SELECT u.*, coalesce(s.amount, 0.0) AS TotalAmountLast90Days,
             CAST(coalesce(s.n, 0) AS BIGINT) AS TransactionCountLast90Days
      FROM users u LEFT JOIN stats s ON s.UserID = u.UserID)
SELECT * FROM (
  SELECT UserID, FullName, EmailAddress, PhoneNumber, RegistrationDate, LastActivityDate, IsVIP, TotalBalance,
         TotalAmountLast90Days, TransactionCountLast90Days,
         CASE WHEN IsVIP THEN 'Flagged VIP' WHEN TotalBalance > 50000 THEN 'High Balance VIP'
              WHEN TotalAmountLast90Days > 100000 THEN 'High Volume VIP'
              WHEN TransactionCountLast90Days > 50 THEN 'High Frequency VIP' END AS VipCategory
  FROM j)
WHERE VipCategory IS NOT NULL
"""

BLOCKED_ENTITIES_SQL = f"""
WITH {_FINAL_CTES}
SELECT UserID, FullName, EmailAddress, PhoneNumber, 'User has blocked/inactive/expired cards' AS Reason
FROM users u WHERE EXISTS (SELECT 1 FROM cards c WHERE c.UserID = u.UserID
                           AND c.CardStatus IN ('blocked', 'inactive', 'expired'))
"""

USERS_WITH_CARD_STATUS_SQL = f"""
WITH {_FINAL_CTES}
SELECT u.UserID, count(*) AS card_count
FROM users u JOIN cards c ON c.UserID = u.UserID
WHERE c.CardStatus IN ('blocked', 'inactive', 'expired') GROUP BY u.UserID
"""

DAILY_TRANSACTION_SUMMARY_SQL = f"""
WITH {_FINAL_CTES}
SELECT CAST(TransactionTimestamp AS DATE) AS TransactionDate, count(*) AS TotalTransactions,
       sum(TransactionAmount) AS TotalAmount,
       count(*) FILTER (WHERE TransactionStatus = 'completed') AS SuccessfulTransactions,
       coalesce(sum(TransactionAmount) FILTER (WHERE TransactionStatus = 'completed'), 0.0) AS SuccessfulAmount,
       count(*) FILTER (WHERE TransactionStatus = 'failed') AS FailedTransactions,
       coalesce(sum(TransactionAmount) FILTER (WHERE TransactionStatus = 'failed'), 0.0) AS FailedAmount,
       count(*) FILTER (WHERE TransactionStatus IS NOT NULL AND TransactionStatus NOT IN ('completed', 'failed'))
         AS OtherStatusTransactions
FROM tx GROUP BY 1
"""
