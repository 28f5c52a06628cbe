"""Analyses over the clean and final tables.

Lookups, per-user and per-transaction roll-ups, delivery lag, reconciliation
against the delivered daily reports, approximate distinct counts and
percentiles, and the places where the two pipelines disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import lenient_id, to_time
from ..operators.dedupe import dedupe_in_turn, dedupe_jointly
from ..session import materialize
from ..sources.extracts import Bank
from . import clean, conform, history, views
from ..functions import duckdb_sql
from .clean import CARD_REQUIRED, CleanTables, first_transactions, typed_cards, with_card_limit
from .conform import FinalTables
from .views import daily_transaction_summary

CARD_STATUSES = ("active", "blocked", "inactive", "expired")
DEFAULT_MAX_LAG_DAYS = 2
# Log2 of the number of HyperLogLog buckets; 16 gives a relative error near 0.4%.
SKETCH_LG_K = 16
# Days whose sketch estimate is at or below this are counted exactly.
EXACT_DISTINCT_UP_TO = 2000
PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10000


def card_limit_lookup(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Every clean transaction with its sending card's limit (0 if unknown) and whether it matched."""
    flagged = with_card_limit(tx.select("id", "from_card_id", "amount"), cards)
    return flagged.select("id", "from_card_id", "card_limit", F.col("_matched").alias("matched"))


def user_card_portfolio(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Per clean user: cards by status and the total of their balances and limits."""
    status = F.col("status")
    counts = [F.count(F.when(status == s, 1)).alias(s) for s in CARD_STATUSES]
    per_user = cards.groupBy(F.col("user_id")).agg(
        F.count(F.lit(1)).alias("cards"), *counts,
        F.count(F.when(~status.isin(*CARD_STATUSES) | status.isNull(), 1)).alias("other_status"),
        F.sum("balance").alias("total_balance"), F.sum("limit_amount").alias("total_limit"),
    )
    people = users.filter(F.col("id").isNotNull()).select(F.col("id").alias("user_id"))
    joined = people.join(per_user, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "user_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("cards", *CARD_STATUSES, "other_status")],
        F.coalesce(F.col("total_balance"), F.lit(0.0)).alias("total_balance"),
        F.coalesce(F.col("total_limit"), F.lit(0.0)).alias("total_limit"),
    )


def failure_log_words(logs: DataFrame, states: DataFrame) -> DataFrame:
    """How much more often each word of the log messages goes with failed or declined transactions.

    A word is a longest run of letters, in lower case, and counts once per
    transaction.  Messages are cut to their distinct words before anything is
    shuffled.  ``lift`` compares the share of failures among the transactions
    that have the word with the share among all transactions with a message.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("log_message", F.lit(r"(\p{L}+)")), F.lower))
    spoken = logs.filter(F.col("log_message").isNotNull()).select(F.col("transaction_id").alias("id"), words.alias("words"))
    outcome = states.select("id", F.coalesce(F.col("status").isin("failed", "declined"), F.lit(False)).alias("failed"))
    told = materialize(spoken.join(outcome, "id"), "log_words")
    share = lambda: F.count_if("failed") / F.count("*")
    overall = told.select("id", "failed").distinct().agg(share().alias("share")).scalar()
    counted = told.select("id", "failed", F.explode("words").alias("word")).distinct()
    return counted.groupBy("word").agg(
        F.count_if("failed").alias("failed_transactions"), F.count_if(~F.col("failed")).alias("other_transactions"),
        share().alias("share")).select(
        "word", "failed_transactions", "other_transactions", (F.col("share") / F.nullif(overall, F.lit(0.0))).alias("lift"))


def transaction_log_rollup(logs: DataFrame, tx: DataFrame) -> DataFrame:
    """Per clean transaction with logs: counts by level and the first and last log time.

    Logs are aggregated per transaction id before the semi-join to
    transactions, so the join sees one row per id.
    """
    level = F.upper(F.col("log_level"))
    per_tx = logs.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count(F.when(level == "ERROR", 1)).alias("errors"),
        F.count(F.when(level == "WARN", 1)).alias("warnings"),
        F.min("created_at").alias("first_log_at"),
        F.max("created_at").alias("last_log_at"),
    )
    known = tx.select(F.col("id").alias("transaction_id"))
    return per_tx.join(known, "transaction_id", "left_semi")


def late_transactions(tx_rows: DataFrame, landing: DataFrame, max_lag_days: int = DEFAULT_MAX_LAG_DAYS) -> DataFrame:
    """Clean transactions whose delivering file's extract date is more than ``max_lag_days`` after them."""
    first = first_transactions(tx_rows).select("id", "created_at", "file_id")
    files = landing.select("file_id", "extract_date")
    lagged = first.join(files, "file_id", "left").select(
        "id", "created_at", "file_id", "extract_date",
        F.datediff("extract_date", F.to_date("created_at")).cast("int").alias("lag_days"),
    )
    return lagged.filter(F.col("lag_days") > max_lag_days)


def user_balance_drift(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Each clean user's total balance against the sum of their clean cards' balances.

    ``drift`` is positive when the user extract shows more; ``agrees`` allows
    for less than half a cent.  Users without cards have a sum of 0.
    """
    held = cards.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("cards"), F.sum("balance").alias("cards_balance"))
    both = users.filter(F.col("id").isNotNull()).select("id", "total_balance").join(held, "id", "left")
    cards_balance = F.coalesce("cards_balance", F.lit(0.0))
    drift = F.col("total_balance") - cards_balance
    return both.select(F.col("id").alias("user_id"), "total_balance", F.coalesce("cards", F.lit(0)).alias("cards"),
                       cards_balance.alias("cards_balance"), F.round(drift, 2).alias("drift"), (F.abs(drift) < 0.005).alias("agrees"))


def reports_reconciliation(reports: DataFrame, summary: DataFrame) -> DataFrame:
    """Each delivered daily report next to the figures computed from final transactions."""
    dated = reports.select(
        "id", F.to_date(to_time("created_at")).alias("report_date"),
        lenient_id("total_transactions").alias("reported_transactions"),
        lenient_id("flagged_transactions").alias("reported_flagged"),
        lenient_id("total_amount").alias("reported_amount"),
    ).filter(F.col("report_date").isNotNull() & F.col("id").isNotNull())
    first = (dated.groupBy("report_date")
             .agg(F.min(F.struct("id", "reported_transactions", "reported_flagged", "reported_amount")).alias("_r"))
             .select("report_date", "_r.*"))
    figures = summary.select(F.col("TransactionDate").alias("report_date"),
                             F.col("TotalTransactions").alias("_tx"), F.col("TotalAmount").alias("_amount"))
    joined = first.join(figures, "report_date", "left")
    computed_tx = F.coalesce(F.col("_tx"), F.lit(0).cast("bigint"))
    computed_amount = F.coalesce(F.col("_amount"), F.lit(0.0))
    matches = ((F.col("reported_transactions") == computed_tx)
               & (F.col("reported_amount") == F.round(computed_amount).cast("bigint")))
    return joined.select(
        "report_date", "reported_transactions", "reported_flagged", "reported_amount",
        computed_tx.alias("computed_transactions"), computed_amount.alias("computed_amount"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


def approx_daily_active_cards(tx: DataFrame, lg_k: int = SKETCH_LG_K,
                              exact_up_to: int = EXACT_DISTINCT_UP_TO) -> DataFrame:
    """Distinct sending cards per day: a sketch for busy days, exact counts for quiet ones.

    The HyperLogLog sketch is a bounded aggregate per day (it stays a sparse
    coupon list while a day is small), combined map-side.  Days whose
    estimate is at most ``exact_up_to`` are recounted exactly over their
    (day, card) pairs, which are few by construction, so small days never
    carry sketch error.
    """
    active = tx.filter(F.col("from_card_id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.to_date("created_at").alias("day"), "from_card_id")
    sketch = active.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("from_card_id", lg_k)).alias("_estimate"))
    quiet = sketch.filter(F.col("_estimate") <= exact_up_to).select("day")
    exact = (active.join(quiet, "day", "left_semi").distinct()
             .groupBy("day").agg(F.count(F.lit(1)).alias("_exact")))
    joined = sketch.join(exact, "day", "left")
    return joined.select("day", F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("active_cards"))


def approx_amount_percentiles(tx: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amounts per lower-cased type."""
    grouped = tx.groupBy(F.lower("transaction_type").alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("amount", list(PERCENTILES), accuracy).alias("_p"),
    )
    return grouped.select("transaction_type", "rows", *[F.col("_p")[i].alias(name)
                                                        for i, name in enumerate(("p50", "p90", "p99"))])


def clean_conform_transaction_diff(clean_tx: DataFrame, final_tx: DataFrame) -> DataFrame:
    """Transaction ids where the two pipelines disagree on presence or on either flag."""
    left = clean_tx.select("id", F.col("exceeds_transaction_threshold").alias("clean_threshold"),
                           F.col("exceeds_card_limit").alias("clean_limit"))
    right = final_tx.select(F.col("TransactionID").alias("id"),
                            F.col("ExceedsTransactionThreshold").alias("conform_threshold"),
                            F.col("ExceedsCardLimit").alias("conform_limit"))
    both = left.withColumn("_l", F.lit(True)).join(right.withColumn("_r", F.lit(True)), "id", "full")
    in_clean = F.coalesce(F.col("_l"), F.lit(False))
    in_conform = F.coalesce(F.col("_r"), F.lit(False))
    differs = (~in_clean | ~in_conform
               | (F.col("clean_threshold") != F.col("conform_threshold"))
               | (F.col("clean_limit") != F.col("conform_limit")))
    return both.filter(differs).select("id", in_clean.alias("in_clean"), in_conform.alias("in_conform"),
                                       "clean_threshold", "clean_limit", "conform_threshold", "conform_limit")


def card_dedupe_disagreements(card_rows: DataFrame) -> DataFrame:
    """Cards the in-turn dedupe keeps and the joint dedupe drops."""
    typed = typed_cards(card_rows)
    in_turn = dedupe_in_turn(typed, "id", "card_number", require=CARD_REQUIRED)
    jointly = dedupe_jointly(typed, "id", "card_number", require=CARD_REQUIRED).select("id", "file_id", "line_no")
    dropped = in_turn.join(jointly, ["id", "file_id", "line_no"], "left_anti")
    return dropped.select("id", "card_number",
                          F.concat_ws(":", F.col("file_id").cast("string"), F.col("line_no").cast("string"))
                          .alias("load_position"))


def failure_log_words_query(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return failure_log_words(CleanTables(bank).logs, history.latest_transaction_status(bank.usable("transactions")))


def card_limit_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    clean = CleanTables(Bank(spark, root))
    return card_limit_lookup(clean.transactions, clean.cards)


def user_card_portfolio_query(spark: SparkSession, root: str) -> DataFrame:
    clean = CleanTables(Bank(spark, root))
    return user_card_portfolio(clean.users, clean.cards)


def transaction_log_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    clean = CleanTables(Bank(spark, root))
    return transaction_log_rollup(clean.logs, clean.transactions)


def user_balance_drift_query(spark: SparkSession, root: str) -> DataFrame:
    clean = CleanTables(Bank(spark, root))
    return user_balance_drift(clean.users, clean.cards)


def late_transactions_query(spark: SparkSession, root: str, max_lag_days: int = DEFAULT_MAX_LAG_DAYS) -> DataFrame:
    bank = Bank(spark, root)
    return late_transactions(bank.usable("transactions"), bank.landing, max_lag_days)


def reports_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return reports_reconciliation(CleanTables(bank).reports, daily_transaction_summary(FinalTables(bank).transactions))


def approx_daily_active_cards_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_cards(CleanTables(Bank(spark, root)).transactions)


def approx_amount_percentiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_percentiles(CleanTables(Bank(spark, root)).transactions)


def clean_conform_transaction_diff_query(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return clean_conform_transaction_diff(CleanTables(bank).transactions, FinalTables(bank).transactions)


def card_dedupe_disagreements_query(spark: SparkSession, root: str) -> DataFrame:
    return card_dedupe_disagreements(Bank(spark, root).usable("cards"))


# Cross-check SQL (DuckDB).
CARD_LIMIT_LOOKUP_SQL = f"""
SELECT t.id, t.from_card_id, coalesce(c.limit_amount, 0.0) AS card_limit, c.id IS NOT NULL AS matched
FROM ({clean.CLEAN_TRANSACTIONS_SQL}) t LEFT JOIN ({clean.CLEAN_CARDS_SQL}) c ON c.id = t.from_card_id
"""

USER_CARD_PORTFOLIO_SQL = f"""
SELECT u.id AS user_id, count(c.id) AS cards,
       count(c.id) FILTER (WHERE c.status = 'active') AS active,
       count(c.id) FILTER (WHERE c.status = 'blocked') AS blocked,
       count(c.id) FILTER (WHERE c.status = 'inactive') AS inactive,
       count(c.id) FILTER (WHERE c.status = 'expired') AS expired,
       count(c.id) FILTER (WHERE c.status IS NULL OR c.status NOT IN ('active', 'blocked', 'inactive', 'expired'))
         AS other_status,
       coalesce(sum(c.balance), 0.0) AS total_balance, coalesce(sum(c.limit_amount), 0.0) AS total_limit
FROM ({clean.CLEAN_USERS_SQL}) u LEFT JOIN ({clean.CLEAN_CARDS_SQL}) c ON c.user_id = u.id
WHERE u.id IS NOT NULL GROUP BY u.id
"""

TRANSACTION_LOG_ROLLUP_SQL = f"""
SELECT l.transaction_id, count(*) AS logs,
       count(*) FILTER (WHERE upper(l.log_level) = 'ERROR') AS errors,
       count(*) FILTER (WHERE upper(l.log_level) = 'WARN') AS warnings,
       min(l.created_at) AS first_log_at, max(l.created_at) AS last_log_at
FROM ({clean.CLEAN_LOGS_SQL}) l
WHERE l.transaction_id IN (SELECT id FROM ({clean.CLEAN_TRANSACTIONS_SQL}) t)
GROUP BY l.transaction_id
"""

LATE_TRANSACTIONS_SQL = f"""
WITH f AS (SELECT * FROM ({clean.TYPED_TRANSACTIONS_SQL}) t
           WHERE id IS NOT NULL AND from_card_id IS NOT NULL AND created_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, file_id, line_no) = 1)
SELECT * FROM (
  SELECT f.id, f.created_at, f.file_id, lf.extract_date,
         CAST(date_diff('day', CAST(f.created_at AS DATE), lf.extract_date) AS INTEGER) AS lag_days
  FROM f LEFT JOIN landing_files lf ON lf.file_id = f.file_id)
WHERE lag_days > 2
"""

CARD_DEDUPE_DISAGREEMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({clean.TYPED_CARDS_SQL}) c
           WHERE id IS NOT NULL AND user_id IS NOT NULL AND card_number IS NOT NULL),
turn AS (SELECT * FROM (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, file_id, line_no) = 1)
         QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY arrived_at, file_id, line_no) = 1),
joint AS (SELECT * FROM t
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, file_id, line_no) = 1
              AND row_number() OVER (PARTITION BY card_number ORDER BY id, arrived_at, file_id, line_no) = 1)
SELECT id, card_number, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS load_position
FROM turn WHERE NOT EXISTS (SELECT 1 FROM joint j WHERE j.id = turn.id AND j.file_id = turn.file_id
                                                   AND j.line_no = turn.line_no)
"""

CLEAN_CONFORM_TRANSACTION_DIFF_SQL = f"""
WITH c AS ({clean.CLEAN_TRANSACTIONS_SQL}), f AS ({conform.CONFORM_TRANSACTIONS_SQL})
SELECT coalesce(c.id, f.TransactionID) AS id, c.id IS NOT NULL AS in_clean, f.TransactionID IS NOT NULL AS in_conform,
       c.exceeds_transaction_threshold AS clean_threshold, c.exceeds_card_limit AS clean_limit,
       f.ExceedsTransactionThreshold AS conform_threshold, f.ExceedsCardLimit AS conform_limit
FROM c FULL OUTER JOIN f ON f.TransactionID = c.id
WHERE c.id IS NULL OR f.TransactionID IS NULL
   OR c.exceeds_transaction_threshold <> f.ExceedsTransactionThreshold OR c.exceeds_card_limit <> f.ExceedsCardLimit
"""

REPORTS_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT id, CAST({duckdb_sql.time('created_at')} AS DATE) AS report_date,
         {duckdb_sql.lenient_id('total_transactions')} AS reported_transactions,
         {duckdb_sql.lenient_id('flagged_transactions')} AS reported_flagged,
         {duckdb_sql.lenient_id('total_amount')} AS reported_amount
  FROM ({clean.CLEAN_REPORTS_SQL}) c),
firsts AS (SELECT * FROM r WHERE report_date IS NOT NULL AND id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY id) = 1),
s AS ({views.DAILY_TRANSACTION_SUMMARY_SQL})
SELECT f.report_date, f.reported_transactions, f.reported_flagged, f.reported_amount,
       coalesce(s.TotalTransactions, 0) AS computed_transactions, coalesce(s.TotalAmount, 0.0) AS computed_amount,
       coalesce(f.reported_transactions = coalesce(s.TotalTransactions, 0)
                AND f.reported_amount = CAST(round(coalesce(s.TotalAmount, 0.0)) AS BIGINT), false) AS matches
FROM firsts f LEFT JOIN s ON s.TransactionDate = f.report_date
"""

FAILURE_LOG_WORDS_SQL = f"""
WITH l AS (
  SELECT s.id, coalesce(s.status IN ('failed', 'declined'), false) AS failed, l.log_message
  FROM ({clean.CLEAN_LOGS_SQL}) l JOIN ({history.KEEP_LATEST_TRANSACTION_STATUS_SQL}) s ON s.id = l.transaction_id
  WHERE l.log_message IS NOT NULL),
a AS (SELECT count(DISTINCT id) FILTER (WHERE failed) / count(DISTINCT id) AS share FROM l),
w AS (SELECT DISTINCT id, failed, lower(unnest(regexp_extract_all(log_message, '\\p{{L}}+'))) AS word FROM l)
SELECT word, count(*) FILTER (WHERE failed) AS failed_transactions, count(*) FILTER (WHERE NOT failed) AS other_transactions,
       (count(*) FILTER (WHERE failed) / count(*)) / nullif((SELECT share FROM a), 0) AS lift
FROM w GROUP BY word
"""
