"""Upserts and status history over re-sent rows.

Extracts re-send rows when their state changes: a card becomes blocked, a
pending transaction completes, a scheduled payment is executed.  These jobs
keep the newest delivery per key (an upsert, as a merge would), the first and
last state side by side, or the full history of changes as validity
intervals.  All of them follow load order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedupe import keep_last
from ..sources.extracts import ARRIVED, Bank, load_order
from . import clean
from .clean import CleanTables, typed_cards, typed_payments, typed_transactions
from .views import BLOCKED_STATUSES, DEFAULT_AS_OF, as_of_literal


def latest_card_state(card_rows: DataFrame) -> DataFrame:
    """Current state of every card: its last delivered row, and how many rows it had."""
    latest = keep_last(typed_cards(card_rows), "id", extra_aggs=[F.count(F.lit(1)).alias("versions")],
                       require=["id"])
    return latest.select("id", "user_id", "card_number", "balance", "limit_amount", "status", "card_type",
                         F.col("file_id").alias("updated_file_id"), "versions")


def latest_transaction_status(tx_rows: DataFrame) -> DataFrame:
    """Final status, amount and time per transaction, with its first status and whether it changed.

    ``changed`` compares statuses with nulls equal: the smallest and largest
    non-null status differ, or the id has both null and non-null statuses.
    """
    typed = typed_transactions(tx_rows)
    status = F.col("status")
    latest = keep_last(typed, "id", require=["id"], extra_aggs=[
        F.count(F.lit(1)).alias("versions"),
        F.min_by(status, load_order()).alias("first_status"),
        F.min(status).alias("_lo"), F.max(status).alias("_hi"),
        F.count(status).alias("_n"),
    ])
    changed = (F.col("_lo") != F.col("_hi")) | ((F.col("_n") > 0) & (F.col("_n") < F.col("versions")))
    return latest.select("id", "from_card_id", "amount", "created_at", "first_status", "status", "versions",
                         F.coalesce(changed, F.lit(False)).alias("changed"))


# Lines per chunk when a card's rows are split for the change walk.
LINES_PER_CHUNK = 1 << 20


def card_status_history(card_rows: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """One row per card per status change, as intervals ``[valid_from, valid_to)``.

    A row is kept when its status differs from the card's previous row (nulls
    equal).  No window spans all rows of a card, so a card re-sent a huge
    number of times is still split across tasks:

    1. exact copies are collapsed first (an aggregation, combined map-side);
    2. a card's rows are cut into chunks: one file, one block of
       ``lines_per_chunk`` lines, so a chunk has at most that many rows;
    3. changes inside a chunk come from a window over the chunk;
    4. each chunk's first row is compared with the previous chunk's last
       status, from a window over one summary row per chunk;
    5. ``valid_to`` is the next kept row's arrival: the same file's arrival
       inside a chunk, else the next chunk with a kept row.
    """
    typed = typed_cards(card_rows).filter(F.col("id").isNotNull())
    rows = (typed.select("id", "status", ARRIVED, "file_id", "line_no").distinct()
            .withColumn("_block", F.floor(F.col("line_no") / lines_per_chunk)))
    chunk = ["id", "file_id", "_block"]
    chunk_order = [ARRIVED, "file_id", "_block"]
    in_chunk = Window.partitionBy(*chunk).orderBy("line_no")
    walked = rows.select("*", F.lag("status").over(in_chunk).alias("_prev"),
                         F.row_number().over(in_chunk).alias("_n"))
    summaries = rows.groupBy(*chunk, ARRIVED).agg(F.max_by("status", "line_no").alias("_last"))
    by_card = Window.partitionBy("id").orderBy(*chunk_order)
    boundaries = summaries.select(*chunk, F.lag("_last").over(by_card).alias("_before"),
                                  F.row_number().over(by_card).alias("_chunk_n"))
    joined = walked.join(boundaries, chunk)
    first_in_chunk = F.col("_n") == 1
    changed_inside = ~first_in_chunk & ~F.col("status").eqNullSafe(F.col("_prev"))
    changed_at_edge = first_in_chunk & ((F.col("_chunk_n") == 1) | ~F.col("status").eqNullSafe(F.col("_before")))
    kept = joined.filter(changed_inside | changed_at_edge).select("id", "status", ARRIVED, "file_id", "_block",
                                                                   "line_no")
    kept_chunks = kept.groupBy(*chunk, ARRIVED).agg(F.max("line_no").alias("_last_kept"))
    following = kept_chunks.select(*chunk, "_last_kept", F.lead(ARRIVED).over(by_card).alias("_next_arrival"))
    dated = kept.join(following, chunk)
    last_of_chunk = F.col("line_no") == F.col("_last_kept")
    return dated.select(
        "id", "status", F.col(ARRIVED).alias("valid_from"),
        F.when(last_of_chunk, F.col("_next_arrival")).otherwise(F.col(ARRIVED)).alias("valid_to"),
        (last_of_chunk & F.col("_next_arrival").isNull()).alias("is_current"),
    )


def latest_payment_state(payment_rows: DataFrame) -> DataFrame:
    """Last delivered row per payment (card from ``from_card_id`` or else ``card_id``)."""
    return keep_last(typed_payments(payment_rows), "id", require=["id"]).select(
        "id", "from_card_id", "amount", "scheduled_date", "status")


def scheduled_payments_due(payment_rows: DataFrame, card_rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Payments still scheduled in their latest state and due at or before ``as_of``."""
    cutoff = as_of_literal(as_of)
    due = latest_payment_state(payment_rows).filter(
        (F.col("status") == "scheduled") & F.col("scheduled_date").isNotNull() & (F.col("scheduled_date") <= cutoff))
    cards = latest_card_state(card_rows).select(F.col("id").alias("_card_id"), F.col("status").alias("card_status"))
    joined = due.join(cards, due["from_card_id"] == cards["_card_id"], "left")
    return joined.select(
        "id", "from_card_id", "amount", "scheduled_date", "card_status",
        F.datediff(F.to_date(cutoff), F.to_date("scheduled_date")).cast("int").alias("overdue_days"),
    )


def payments_from_blocked_cards(payment_rows: DataFrame, card_rows: DataFrame,
                                statuses=BLOCKED_STATUSES) -> DataFrame:
    """Payments still scheduled whose card's latest status is blocked, inactive or expired."""
    pending = latest_payment_state(payment_rows).filter(F.col("status") == "scheduled")
    cards = (latest_card_state(card_rows).filter(F.col("status").isin(*statuses))
             .select(F.col("id").alias("_card_id"), F.col("status").alias("card_status"), "user_id"))
    joined = pending.join(cards, pending["from_card_id"] == cards["_card_id"])
    return joined.select("id", "from_card_id", "amount", "scheduled_date", "card_status", "user_id")


def blocked_card_activity(tx: DataFrame, history: DataFrame, statuses=BLOCKED_STATUSES) -> DataFrame:
    """Transactions sent while the card's delivered status was blocked, inactive or expired.

    An interval join: equal card id, then ``valid_from <= created_at <
    valid_to``.  Only intervals with a blocking status enter the join, and
    when several qualify the latest ``valid_from`` is kept.
    """
    intervals = history.filter(F.col("status").isin(*statuses)).select(
        F.col("id").alias("_card_id"), F.col("status").alias("card_status"),
        F.col("valid_from").alias("status_since"), F.col("valid_to").alias("_valid_to"))
    sent = tx.filter(F.col("created_at").isNotNull()).select("id", "from_card_id", "amount", "created_at")
    cond = ((sent["from_card_id"] == intervals["_card_id"])
            & (intervals["status_since"] <= sent["created_at"])
            & (intervals["_valid_to"].isNull() | (intervals["_valid_to"] > sent["created_at"])))
    hits = sent.join(intervals, cond)
    best = F.max_by(F.struct("card_status", "status_since"), F.col("status_since")).alias("_best")
    return (hits.groupBy("id", "from_card_id", "amount", "created_at").agg(best)
            .select("id", "from_card_id", "amount", "created_at", "_best.card_status", "_best.status_since"))


def keep_latest_card_state_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_card_state(Bank(spark, root).usable("cards"))


def keep_latest_transaction_status_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_transaction_status(Bank(spark, root).usable("transactions"))


def card_status_history_query(spark: SparkSession, root: str) -> DataFrame:
    return card_status_history(Bank(spark, root).usable("cards"))


def scheduled_payments_due_query(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    bank = Bank(spark, root)
    return scheduled_payments_due(bank.usable("scheduled_payments"), bank.usable("cards"), as_of)


def payments_from_blocked_cards_query(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return payments_from_blocked_cards(bank.usable("scheduled_payments"), bank.usable("cards"))


def blocked_card_activity_query(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return blocked_card_activity(CleanTables(bank).transactions, card_status_history(bank.usable("cards")))


# Cross-check SQL (DuckDB), with as_of 2025-07-01.
_LAST = "arrived_at DESC, file_id DESC, line_no DESC"
_FIRST = "arrived_at, file_id, line_no"

LATEST_CARDS_SQL = f"""
SELECT id, user_id, card_number, balance, limit_amount, status, card_type, file_id AS updated_file_id,
       count(*) OVER (PARTITION BY id) AS versions
FROM ({clean.TYPED_CARDS_SQL}) t WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LAST}) = 1
"""

KEEP_LATEST_TRANSACTION_STATUS_SQL = f"""
WITH f AS (SELECT * FROM ({clean.TYPED_TRANSACTIONS_SQL}) t WHERE id IS NOT NULL),
g AS (SELECT id, count(*) AS versions, count(DISTINCT coalesce(status, chr(1))) > 1 AS changed FROM f GROUP BY id),
fs AS (SELECT id, status AS first_status FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_FIRST}) = 1),
l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LAST}) = 1)
SELECT l.id, l.from_card_id, l.amount, l.created_at, fs.first_status, l.status, g.versions, g.changed
FROM l JOIN g ON g.id = l.id JOIN fs ON fs.id = l.id
"""

CARD_STATUS_HISTORY_SQL = f"""
WITH t AS (SELECT id, status, {_FIRST} FROM ({clean.TYPED_CARDS_SQL}) c WHERE id IS NOT NULL),
m AS (SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS n FROM t
      WINDOW w AS (PARTITION BY id ORDER BY {_FIRST})),
k AS (SELECT * FROM m WHERE n = 1 OR status IS DISTINCT FROM prev)
SELECT id, status, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM k WINDOW w AS (PARTITION BY id ORDER BY {_FIRST})
"""

_LATEST_PAYMENTS = f"""
SELECT * FROM ({clean.TYPED_PAYMENTS_SQL}) p WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LAST}) = 1
"""

SCHEDULED_PAYMENTS_DUE_SQL = f"""
SELECT p.id, p.from_card_id, p.amount, p.scheduled_date, c.status AS card_status,
       CAST(date_diff('day', CAST(p.scheduled_date AS DATE), DATE '2025-07-01') AS INTEGER) AS overdue_days
FROM ({_LATEST_PAYMENTS}) p LEFT JOIN ({LATEST_CARDS_SQL}) c ON c.id = p.from_card_id
WHERE p.status = 'scheduled' AND p.scheduled_date IS NOT NULL AND p.scheduled_date <= TIMESTAMP '2025-07-01 00:00:00'
"""

PAYMENTS_FROM_BLOCKED_CARDS_SQL = f"""
SELECT p.id, p.from_card_id, p.amount, p.scheduled_date, c.status AS card_status, c.user_id
FROM ({_LATEST_PAYMENTS}) p JOIN ({LATEST_CARDS_SQL}) c ON c.id = p.from_card_id
WHERE p.status = 'scheduled' AND c.status IN ('blocked', 'inactive', 'expired')
"""

BLOCKED_CARD_ACTIVITY_SQL = f"""
SELECT t.id, t.from_card_id, t.amount, t.created_at, h.status AS card_status, h.valid_from AS status_since
FROM ({clean.CLEAN_TRANSACTIONS_SQL}) t
JOIN ({CARD_STATUS_HISTORY_SQL}) h
  ON h.id = t.from_card_id AND h.status IN ('blocked', 'inactive', 'expired')
 AND h.valid_from <= t.created_at AND (h.valid_to IS NULL OR h.valid_to > t.created_at)
WHERE t.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY h.valid_from DESC) = 1
"""
