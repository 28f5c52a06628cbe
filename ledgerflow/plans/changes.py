"""What later deliveries changed: a field-level change feed, restated daily figures, and card statements.

Extracts re-send a row when its content changes.  The change feed lists every
changed value, so that downstream systems can follow without comparing whole
tables.  The restated figures say what a daily report showed on any past day, and
the statements are drawn up from each transaction's final state.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import duckdb_sql
from ..functions.rules import clean_text
from ..operators.dedupe import keep_last
from ..sources.extracts import ARRIVED, LOAD_ORDER, Bank
from . import clean, history

FEED_RULES = {"users": clean.USER_RULES, "cards": clean.CARD_RULES, "transactions": clean.TRANSACTION_RULES,
              "scheduled_payments": clean.PAYMENT_RULES}


def changed_values(rows: DataFrame, rules: dict[str, Callable[[str], Column]]) -> DataFrame:
    """One row per value that differs from the previous delivered row of the same id.

    Values are compared as typed by ``rules`` (nulls equal each other) and shown
    as delivered, stripped.  The first row of an id and exact copies give nothing.
    """
    columns = [c for c in rules if c != "id" and c in rows.columns]
    by_id = Window.partitionBy("id").orderBy(*LOAD_ORDER)
    typed = rows.select(
        rules["id"]("id").alias("id"), *LOAD_ORDER,
        F.struct(*[rules[c](c).alias(c) for c in columns]).alias("value"),
        F.struct(*[clean_text(c).alias(c) for c in columns]).alias("text")).filter(F.col("id").isNotNull())
    paired = typed.withColumns({"old": F.lag("value").over(by_id), "old_text": F.lag("text").over(by_id)})
    changes = F.array(*[
        F.when(~F.col(f"value.{c}").eqNullSafe(F.col(f"old.{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"old_text.{c}").alias("old_value"),
                        F.col(f"text.{c}").alias("new_value")))
        for c in columns])
    changed = paired.filter(F.col("old").isNotNull()).select(
        "id", "file_id", "line_no", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("change"))
    return changed.select("id", "change.*", "file_id", "line_no")


def delivered_change_feed(bank: Bank) -> DataFrame:
    """Every value that a later delivery changed in users, cards, transactions and scheduled payments."""
    feeds = []
    for table, rules in FEED_RULES.items():
        rows = bank.usable(table)
        rows = clean.with_paying_card(rows) if table == "scheduled_payments" else rows
        feeds.append(changed_values(rows, rules).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, feeds)


def restated_daily_figures(tx_rows: DataFrame) -> DataFrame:
    """Each business day's figures after every day on which newly arrived files changed them.

    A transaction counts on the day of its latest ``created_at`` so far.  When a
    file replaces it, its old day loses it and its new day gains it; the figures
    are the running sums of these changes, so each transaction is looked at
    once per day on which it was delivered.
    """
    typed = clean.typed_transactions(tx_rows).withColumn("known_on", F.to_date(ARRIVED))
    states = keep_last(typed, ["id", "known_on"], require=["id"]).select(
        "id", "known_on", F.to_date("created_at").alias("business_day"),
        F.when(F.col("status") == "completed", F.col("amount")).otherwise(0.0).alias("amount"))
    by_id = Window.partitionBy("id").orderBy("known_on")
    replaced = F.lag(F.struct("business_day", "amount")).over(by_id)
    moves = states.select("known_on", F.struct("business_day", "amount").alias("new"), replaced.alias("old")).select(
        "known_on", F.inline(F.array(
            F.struct("new.business_day", F.lit(1).alias("count"), F.col("new.amount").alias("amount")),
            F.struct("old.business_day", F.lit(-1).alias("count"), (-F.col("old.amount")).alias("amount")))))
    daily = (moves.filter(F.col("business_day").isNotNull()).groupBy("business_day", "known_on")
             .agg(F.sum("count").alias("count"), F.sum("amount").alias("amount")))
    by_day = Window.partitionBy("business_day").orderBy("known_on")
    figures = daily.select("business_day", "known_on", F.sum("count").over(by_day).alias("transactions"),
                           (F.round(F.sum("amount").over(by_day), 2) + F.lit(0.0)).alias("completed_amount"))
    same = [F.col(c) == F.coalesce(F.lag(c).over(by_day), F.lit(0)) for c in ("transactions", "completed_amount")]
    return figures.withColumn("_same", same[0] & same[1]).filter("not _same").drop("_same")


def monthly_card_statements(tx_rows: DataFrame, card_rows: DataFrame) -> DataFrame:
    """What each card sent and received per month, with its net up to that month.

    Each completed transaction, in its final state, is one entry for the sender
    and one for the receiver.  Entries are summed per card and month before the
    running net is taken, so a busy card is a few rows by then.
    """
    final = keep_last(clean.typed_transactions(tx_rows), "id", require=["id"])
    done = final.filter((F.col("status") == "completed") & F.col("created_at").isNotNull())
    entries = done.select(F.trunc("created_at", "month").alias("month"), F.inline(F.array(
        F.struct(F.col("from_card_id").alias("card_id"), F.col("amount").alias("sent"), F.lit(None).cast("double").alias("received")),
        F.struct(F.col("to_card_id").alias("card_id"), F.lit(None).cast("double").alias("sent"), F.col("amount").alias("received")))))
    zero = F.lit(0.0)
    months = entries.filter(F.col("card_id").isNotNull()).groupBy("card_id", "month").agg(
        F.count("sent").alias("sent_count"), F.coalesce(F.sum("sent"), zero).alias("sent"),
        F.count("received").alias("received_count"), F.coalesce(F.sum("received"), zero).alias("received"))
    so_far = Window.partitionBy("card_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cards = history.latest_card_state(card_rows).select(F.col("id").alias("card_id"), "user_id")
    return months.withColumn("net", F.sum(F.col("received") - F.col("sent")).over(so_far)).join(cards, "card_id", "left").select(
        "card_id", "month", "user_id", "sent_count", F.round("sent", 2).alias("sent_amount"),
        "received_count", F.round("received", 2).alias("received_amount"), (F.round("net", 2) + zero).alias("net_to_date"))


def delivered_change_feed_query(spark: SparkSession, root: str) -> DataFrame:
    return delivered_change_feed(Bank(spark, root))


def restated_daily_figures_query(spark: SparkSession, root: str) -> DataFrame:
    return restated_daily_figures(Bank(spark, root).usable("transactions"))


def monthly_card_statements_query(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return monthly_card_statements(bank.usable("transactions"), bank.usable("cards"))


# Cross-check SQL (DuckDB).
_q = duckdb_sql
_FEED_COLUMNS = {
    "users": ("bank_users", "id", {"name": _q.text, "phone_number": _q.text, "email": _q.text, "created_at": _q.time,
                                   "last_active_at": _q.time, "is_vip": _q.strict_flag, "total_balance": _q.number_or_zero}),
    "cards": ("bank_cards", "id", {"user_id": _q.lenient_id, "card_number": _q.text, "balance": _q.number_or_zero,
                                   "created_at": _q.time, "card_type": _q.text, "limit_amount": _q.number_or_zero,
                                   "status": lambda x: f"lower({_q.text(x)})", "is_blocked": _q.text}),
    "transactions": ("card_txns", "id", {"from_card_id": _q.lenient_id, "to_card_id": _q.lenient_id,
                                         "amount": _q.number_or_zero, "status": lambda x: f"lower({_q.text(x)})",
                                         "created_at": _q.time, "transaction_type": _q.text}),
    "scheduled_payments": ("scheduled_payments", "id", {"from_card_id": _q.lenient_id, "amount": _q.number_or_zero,
                                                        "scheduled_date": _q.time,
                                                        "status": lambda x: f"lower({_q.text(x)})"}),
}


def _feed_sql(table: str, source: str, key: str, column: str, rule: Callable[[str], str]) -> str:
    value = f"coalesce({_q.text('from_card_id')}, {_q.text('card_id')})" if (table, column) == ("scheduled_payments", "from_card_id") else column
    return f"""
SELECT '{table}' AS table_name, id, '{column}' AS column_name, old_text AS old_value, new_text AS new_value, file_id, line_no
FROM (SELECT *, lag(new_text) OVER w AS old_text, lag(v) OVER w AS old_v, row_number() OVER w AS n
      FROM (SELECT {_q.lenient_id(key)} AS id, {rule(value)} AS v, {_q.text(value)} AS new_text, {_q.LOAD_ORDER}
            FROM {_q.usable(source)} u) t WHERE id IS NOT NULL
      WINDOW w AS (PARTITION BY id ORDER BY {_q.LOAD_ORDER})) p
WHERE n > 1 AND v IS DISTINCT FROM old_v"""


DELIVERED_CHANGE_FEED_SQL = "\nUNION ALL\n".join(
    _feed_sql(table, source, key, column, rule)
    for table, (source, key, columns) in _FEED_COLUMNS.items() for column, rule in columns.items())

# The state of every transaction on every arrival day, recomputed from scratch for each day.
RESTATED_DAILY_FIGURES_SQL = f"""
WITH t AS ({clean.TYPED_TRANSACTIONS_SQL}),
days AS (SELECT DISTINCT CAST(arrived_at AS DATE) AS known_on FROM t),
s AS (SELECT d.known_on, t.* FROM days d JOIN t ON CAST(t.arrived_at AS DATE) <= d.known_on WHERE t.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY d.known_on, t.id ORDER BY t.arrived_at DESC, t.file_id DESC, t.line_no DESC) = 1),
f AS (SELECT CAST(created_at AS DATE) AS business_day, known_on, count(*) AS transactions,
             round(coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0), 2) AS completed_amount
      FROM s WHERE created_at IS NOT NULL GROUP BY ALL),
g AS (SELECT b.business_day, d.known_on, coalesce(f.transactions, 0) AS transactions,
             coalesce(f.completed_amount, 0) AS completed_amount
      FROM (SELECT DISTINCT business_day FROM f) b CROSS JOIN days d
      LEFT JOIN f ON f.business_day = b.business_day AND f.known_on = d.known_on)
SELECT business_day, known_on, transactions, completed_amount FROM g
WINDOW w AS (PARTITION BY business_day ORDER BY known_on)
QUALIFY transactions <> coalesce(lag(transactions) OVER w, 0) OR completed_amount <> coalesce(lag(completed_amount) OVER w, 0)
"""

MONTHLY_CARD_STATEMENTS_SQL = f"""
WITH l AS (SELECT * FROM ({clean.TYPED_TRANSACTIONS_SQL}) t WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1),
d AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM l
      WHERE status = 'completed' AND created_at IS NOT NULL),
s AS (SELECT from_card_id AS card_id, month, count(*) AS n, sum(amount) AS a FROM d GROUP BY ALL),
r AS (SELECT to_card_id AS card_id, month, count(*) AS n, sum(amount) AS a FROM d GROUP BY ALL),
m AS (SELECT card_id, month, coalesce(s.n, 0) AS sent_count, coalesce(s.a, 0) AS sent, coalesce(r.n, 0) AS received_count,
             coalesce(r.a, 0) AS received FROM s FULL JOIN r USING (card_id, month) WHERE card_id IS NOT NULL)
SELECT m.card_id, m.month, c.user_id, sent_count, round(sent, 2) AS sent_amount, received_count,
       round(received, 2) AS received_amount,
       round(sum(received - sent) OVER (PARTITION BY m.card_id ORDER BY m.month), 2) AS net_to_date
FROM m LEFT JOIN ({history.LATEST_CARDS_SQL}) c ON c.id = m.card_id
"""
