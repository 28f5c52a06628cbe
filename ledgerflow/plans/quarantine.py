"""Loading imperfect deliveries: set aside the faulty lines, load and publish the rest.

The cleaning job rejects a whole file for one bad line.  This job sets aside only
the lines that cannot be loaded, each with its reason, so that the loaded tables
satisfy every key and foreign key and nothing disappears unexplained.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, shared_dir
from ..sources import versions
from ..sources.extracts import ARRIVED, LOAD_ORDER, Bank
from . import clean, conform, views

# Tables in load order, parents before children: the typing rules, the required columns, the keys and the
# references (column, parent table).
TABLES = {
    "users": (clean.typed_users, ("id",), ("id",), ()),
    "cards": (clean.typed_cards, clean.CARD_REQUIRED, ("id", "card_number"), (("user_id", "users"),)),
    "transactions": (clean.typed_transactions, clean.TRANSACTION_REQUIRED, ("id",),
                     (("from_card_id", "cards"), ("to_card_id", "cards"))),
    "logs": (clean.typed_logs, ("id",), ("id",), (("transaction_id", "transactions"),)),
    "reports": (clean.typed_reports, ("id",), ("id",), ()),
    "scheduled_payments": (clean.typed_payments, clean.PAYMENT_REQUIRED, ("id",), (("from_card_id", "cards"),)),
}
LINE = ["file_id", "line_no"]


def missing_parent(rows: DataFrame, references, loaded: dict[str, DataFrame]) -> DataFrame:
    """Add ``reason``: the first column whose value names no loaded row, else null."""
    reasons = []
    for column, parent in references:
        key = f"_{column}_found"
        rows = rows.join(loaded[parent].select(F.col("id").alias(key)), F.col(column) == F.col(key), "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(key).isNull(), column))
    reason = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    return rows.withColumn("reason", reason).drop(*[f"_{column}_found" for column, _ in references])


def split_faulty(name: str, raw: DataFrame, loaded: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The rows of a table that can be loaded, and (file_id, line_no, reason) of the lines that cannot.

    A line is faulty when it has too many fields, when its id or another
    required column is null once typed, or when it is the row to keep of its key
    and refers to a row that is not loaded.  ``loaded`` holds the parent tables.
    """
    type_rows, required, keys, references = TABLES[name]
    too_long = F.col("extra").isNotNull() if "extra" in raw.columns else F.lit(False)
    lines = raw.withColumn("_long", too_long)
    typed = materialize(type_rows(lines.filter("not _long")).withColumn(
        "reason", F.coalesce(*[F.when(F.col(c).isNull(), c) for c in required])), f"typed_{name}")
    order = ("line_no", "file_id") if name == "reports" else LOAD_ORDER
    first = clean.first_rows(typed.filter("reason is null").drop("reason"), *keys, order=order)
    judged = materialize(missing_parent(first, references, loaded), f"judged_{name}")
    faulty = [lines.filter("_long").select(*LINE, F.lit("extra").alias("reason")),
              *[part.filter("reason is not null").select(*LINE, "reason") for part in (typed, judged)]]
    return judged.filter("reason is null").drop("reason", *LOAD_ORDER), reduce(DataFrame.unionByName, faulty).distinct()


def load_with_quarantine(bank: Bank, out_dir: str) -> DataFrame:
    """Load the six tables as a new version, publish it, and return the lines set aside.

    The version holds ``tables`` and, under ``quarantine``, the lines set aside
    with all their columns and the reason.  The previous version stays readable;
    :func:`open_latest` gives any session the newest one by name.
    """
    spark = bank.spark
    version = versions.new_version()
    folder = versions.version_dir(out_dir, version)
    arrivals = bank.landing.select("file_id", F.col("arrived_at").cast("timestamp_ntz").alias(ARRIVED))
    loaded: dict[str, DataFrame] = {}
    report = []
    for name in TABLES:
        raw = clean.decoded_reports(bank) if name == "reports" else bank.raw(name)
        rows, faulty = split_faulty(name, raw.join(arrivals, "file_id", "left"), loaded)
        if name == "transactions":
            rows = clean.with_card_limit(rows, loaded["cards"]).drop("_matched")
        rows.write.parquet(os.path.join(folder, "tables", name))
        loaded[name] = spark.read.parquet(os.path.join(folder, "tables", name))
        aside = os.path.join(folder, "quarantine", name)
        raw.join(faulty, LINE).dropDuplicates(LINE).write.parquet(aside)
        report.append(spark.read.parquet(aside).select(F.lit(name).alias("table_name"), *LINE, "reason"))
    versions.publish(spark, out_dir, version)
    open_latest(spark, out_dir)
    return reduce(DataFrame.unionByName, report)


def open_latest(spark: SparkSession, out_dir: str, as_of=views.DEFAULT_AS_OF) -> str | None:
    """Register the newest version's tables and the four report views by name; return the version."""
    version = versions.latest_version(spark, out_dir)
    if version is None:
        return None
    tables = {name: spark.read.parquet(os.path.join(versions.version_dir(out_dir, version), "tables", name)) for name in TABLES}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    final = {"users": (clean.USERS_COLUMNS, conform.USERS_COLUMNS), "cards": (clean.CARDS_COLUMNS, conform.CARDS_COLUMNS),
             "transactions": (clean.TRANSACTIONS_COLUMNS, conform.TRANSACTIONS_COLUMNS)}
    renamed = [tables[name].select(*[F.col(old).alias(new) for old, new in zip(*columns)]) for name, columns in final.items()]
    views.register_views(spark, *renamed, as_of)
    return version


def load_with_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    return load_with_quarantine(Bank(spark, root), shared_dir(spark, "load_with_quarantine"))


def _set_aside_sql() -> str:
    """Cross-check SQL (DuckDB): the same faults, from the cross-check rules."""
    q = clean.duckdb_sql
    payer = f"coalesce({q.text('from_card_id')}, {q.text('card_id')})"
    tables = {
        "users": ("bank_users", {"id": q.lenient_id("id")}, ("id",), ()),
        "cards": ("bank_cards", {"id": q.lenient_id("id"), "user_id": q.lenient_id("user_id"),
                                 "card_number": q.text("card_number")}, ("id", "card_number"), (("user_id", "users"),)),
        "transactions": ("card_txns", {"id": q.lenient_id("id"), "from_card_id": q.lenient_id("from_card_id"),
                                       "created_at": q.time("created_at"), "to_card_id": q.lenient_id("to_card_id")},
                         ("id",), (("from_card_id", "cards"), ("to_card_id", "cards"))),
        "logs": ("txn_logs", {"id": q.lenient_id("id"), "transaction_id": q.lenient_id("transaction_id")}, ("id",),
                 (("transaction_id", "transactions"),)),
        "reports": ("(SELECT *, NULL AS extra FROM daily_reports)", {"id": q.lenient_id("c05_00")}, ("id",), ()),
        "scheduled_payments": ("scheduled_payments", {"id": q.lenient_id("id"), "from_card_id": q.lenient_id(payer),
                                                      "scheduled_date": q.time("scheduled_date")}, ("id",),
                               (("from_card_id", "cards"),)),
    }
    optional = {"transactions": {"to_card_id"}, "logs": {"transaction_id"}}
    steps, report = [], []
    for name, (source, columns, keys, references) in tables.items():
        missing = " ".join(f"WHEN {c} IS NULL THEN '{c}'" for c in columns if c not in optional.get(name, ()))
        typed = ", ".join(f"{sql} AS {c}" for c, sql in columns.items())
        order = "line_no, file_id" if name == "reports" else q.LOAD_ORDER
        steps.append(f"{name}_t AS MATERIALIZED (SELECT *, CASE WHEN long THEN 'extra' {missing} END AS reason FROM (SELECT {typed}, "
                     f"r.extra IS NOT NULL AS long, r.file_id, r.line_no, lf.arrived_at "
                     f"FROM {source} r LEFT JOIN landing_files lf ON lf.file_id = r.file_id))")
        kept = f"SELECT * FROM {name}_t WHERE reason IS NULL"
        for key in keys:
            kept = f"SELECT * FROM ({kept}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"
        orphan = " ".join(f"WHEN {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {parent}_l) THEN '{c}'" for c, parent in references)
        steps.append(f"{name}_k AS MATERIALIZED (SELECT * REPLACE ({f'CASE {orphan} END' if orphan else 'NULL'} AS reason) FROM ({kept}))")
        steps.append(f"{name}_l AS MATERIALIZED (SELECT id FROM {name}_k WHERE reason IS NULL)")
        report += [f"SELECT DISTINCT '{name}' AS table_name, file_id, line_no, reason FROM {name}_{part} WHERE reason IS NOT NULL"
                   for part in ("t", "k")]
    return f"WITH {', '.join(steps)}\n" + "\nUNION ALL\n".join(report)


SET_ASIDE_SQL = _set_aside_sql()
