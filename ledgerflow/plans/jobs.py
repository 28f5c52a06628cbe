"""Whole jobs: ingest with audit, publish with validation, map-driven load, incremental load.

Each job writes its layers under an output folder on shared storage and
returns a small report DataFrame.  Layers that several steps read are written
once and read back, which also cuts the lineage: a lost executor recomputes
from the last written layer, not from the raw extracts.

Nothing here deletes data.  Every run writes new folders (a new version, a
new run directory) and switches readers over only after its checks pass.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import quality
from ..session import job_dir, materialize, shared_dir
from ..sources import commits, versions
from ..sources.column_map import column_map_entries, decode_by_key, decode_by_suffix, table_codes
from ..sources.extracts import EXTRACT_TABLES, LOAD_ORDER, Bank, business_columns, usable_rows
from ..sources.files import (
    SECONDS_FORMAT, append_audit, archive_rows, file_positions, read_csv_text, write_csv_layer,
)
from . import auto, clean, conform, views
from .checks import NOT_NULL, WIDTHS, foreign_key_gate, record_constraints

# Table ids of the six extracts, by logical name.
TABLE_IDS = {"users": "01", "cards": "02", "transactions": "03", "logs": "04", "reports": "05",
             "scheduled_payments": "07"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_clock() -> str:
    """Wall-clock time of the run, to the microsecond, as zone-less text."""
    return dt.datetime.now().isoformat(sep=" ")


def file_outcomes(bank: Bank, table_ids: dict[str, str], stored: Iterable[str] | None = None) -> DataFrame:
    """One row per announced file of the given tables (name to table id): size, rows delivered and lines too long.

    ``stored`` names the tables that have an extract, by default all; files of the others delivered nothing.
    Row and bad-line counts are per-file aggregates, combined map-side.
    """
    lines = []
    for name in table_ids if stored is None else stored:
        raw = bank.raw(name)
        extra = F.col("extra") if "extra" in raw.columns else F.lit(None).cast("string")
        lines.append(raw.select("file_id", extra.alias("extra")))
    none = bank.spark.createDataFrame([], "file_id bigint, extra string")
    per_file = _union([none, *lines]).groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"),
                                                    F.count("extra").alias("_bad"))
    files = bank.landing.filter(F.col("table_id").isin(*table_ids.values()))
    return files.join(per_file, "file_id", "left").select(
        "file_id", "table_id", "file_name", "arrived_at", "size_bytes",
        F.coalesce("_rows", F.lit(0)).alias("_rows"), F.coalesce("_bad", F.lit(0)).alias("_bad"))


def clean_audit_records(outcomes: DataFrame, retrieved_at: str) -> DataFrame:
    """Audit rows of the cleaning job: failed reads have null counts, empty files are not errors."""
    size = F.col("size_bytes")
    unreachable = size.isNull()
    empty = size == 0
    broken = F.col("_bad") > 0
    errors = F.when(unreachable | (~empty & broken), 1).otherwise(0)
    counts = F.when(unreachable, None).when(empty, 0).when(broken, None).otherwise(F.col("_rows"))
    notes = (F.when(unreachable, F.concat(F.lit("Download Error: "), "file_name", F.lit(" could not be reached")))
             .when(empty, F.concat(F.lit("File is empty: "), "file_name"))
             .when(broken, F.concat(F.lit("CSV Parsing Error: "), F.col("_bad").cast("string"),
                                    F.lit(" line(s) with too many fields")))
             .otherwise(F.lit("Success")))
    return file_positions(outcomes).select(
        "_position", F.col("file_name").alias("source_file"),
        F.lit(retrieved_at).cast("timestamp_ntz").alias("retrieved_at"),
        counts.alias("total_rows"), counts.alias("processed_rows"), errors.alias("errors"), notes.alias("notes"))


def auto_audit_records(outcomes: DataFrame, retrieved_at: str) -> DataFrame:
    """Audit rows of the map-driven job: unreachable, empty or unparseable files are errors with zero counts."""
    size = F.col("size_bytes")
    failed = size.isNull() | (size == 0) | (F.col("_bad") > 0)
    counts = F.when(failed, 0).otherwise(F.col("_rows"))
    notes = (F.when(size.isNull(), F.lit("Download Error: file could not be reached"))
             .when(size == 0, F.lit("Error: file has zero bytes"))
             .when(F.col("_bad") > 0, F.lit("CSV Parsing Error: line(s) with too many fields"))
             .otherwise(F.lit("loaded")))
    return file_positions(outcomes).select(
        "_position", F.col("file_name").alias("source_file"),
        F.lit(retrieved_at).cast("timestamp_ntz").alias("retrieved_at"),
        counts.alias("total_rows"), counts.alias("processed_rows"),
        F.when(failed, 1).otherwise(0).alias("errors"), notes.alias("notes"))


def archive_extracts(bank: Bank, archive_dir: str) -> dict[str, str]:
    """Write every extract row unchanged, per table and delivering file, before any parsing."""
    paths = {}
    for name, table in EXTRACT_TABLES.items():
        path = os.path.join(archive_dir, table)
        archive_rows(bank.raw(name), path)
        paths[table] = path
    return paths


def archive_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per archived table and file: rows kept and distinct lines."""
    frames = [spark.read.parquet(path).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("archived_rows"), F.count_distinct("line_no").alias("lines"))
        .select(F.lit(table).alias("table_name"), F.col("file_id").cast("bigint").alias("file_id"),
                "archived_rows", "lines")
        for table, path in paths.items()]
    return _union(frames)


def decode_extract(bank: Bank, name: str) -> DataFrame:
    """An extract with its coded headers renamed through the column map (plain names pass through)."""
    codes = table_codes(column_map_entries(bank.column_map), TABLE_IDS[name])
    return decode_by_suffix(bank.raw(name), codes)


def clean_load_run(spark: SparkSession, root: str, out_dir: str, audit_path: str | None = None,
                   retrieved_at: str | None = None) -> DataFrame:
    """The whole cleaning job, returning this run's audit (one row per announced file).

    Steps, in order: archive every file's raw rows; decode headers and write
    the decoded layer; clean the six tables (cards before transactions, since
    transactions look up the clean cards) and load each table if its keys hold;
    export the cleaned layer as CSV, skipping empty tables; check the five
    foreign keys together and record them only if all hold; append the audit
    rows; make the loaded tables the current ones.

    All layers lie in the run's own folder, ``<out_dir>/versions/<run>``, the audit
    of all runs in ``<out_dir>/audit``.  ``commits.current_tables`` names the loaded
    tables; a run that stops midway leaves those of the run before in place.

    The cleaning rules keep one user, log and report without an id.  A table with
    a primary key cannot hold it, so it is left out there and stays in the cleaned
    layer.  ``load_outcome`` tells for each table whether it was loaded, why
    not, and how many rows without an id were left out.
    """
    bank = Bank(spark, root)
    retrieved_at = retrieved_at or run_clock()
    audit_path = audit_path or os.path.join(out_dir, "audit")
    version = versions.new_version()
    run_dir = versions.version_dir(out_dir, version)
    archive_extracts(bank, os.path.join(run_dir, "raw"))

    decoded = {}
    for name in TABLE_IDS:
        path = os.path.join(run_dir, "decoded", name)
        usable_rows(decode_extract(bank, name), bank.landing).write.mode("overwrite").parquet(path)
        decoded[name] = spark.read.parquet(path)

    def usable(name: str) -> DataFrame:
        return decoded[name]

    outcomes = []
    builders = [
        ("users", lambda: clean.clean_users(usable("users"))),
        ("cards", lambda: clean.clean_cards(usable("cards"))),
        ("transactions", lambda: clean.clean_transactions(usable("transactions"), loaded["cards"])),
        ("logs", lambda: clean.clean_logs(usable("logs"))),
        ("reports", lambda: clean.clean_reports(decoded["reports"])),
        ("scheduled_payments", lambda: clean.clean_scheduled_payments(usable("scheduled_payments"))),
    ]
    loaded: dict[str, DataFrame] = {}
    for name, build in builders:
        staged = os.path.join(run_dir, "staged", name)
        build().write.mode("overwrite").parquet(staged)
        table = spark.read.parquet(staged)
        outcomes.append((name, *load_table(table, ("id", "card_number") if name == "cards" else ("id",),
                                           os.path.join(run_dir, "tables", name))))
        loaded[name] = table
        write_csv_layer(table, os.path.join(run_dir, "cleaned", name))

    spark.createDataFrame(outcomes, "table_name string, loaded boolean, reason string, rows_without_id bigint").write.mode(
        "overwrite").parquet(os.path.join(run_dir, "load_outcome"))
    record_constraints(foreign_key_gate(_LoadedTables(loaded)), os.path.join(run_dir, "constraints"))

    run = append_audit(spark, clean_audit_records(file_outcomes(bank, TABLE_IDS), retrieved_at), audit_path)
    commits.commit(spark, out_dir, version, 0, [name for name, done, *_ in outcomes if done])
    return run


def load_table(table: DataFrame, keys: tuple[str, ...], path: str) -> tuple[bool, str | None, int]:
    """Replace the table at ``path`` if no key repeats; rows without the first (primary) key are left out.

    Returns whether it was loaded, the reason if not, and the number of rows left out.
    """
    without_key = table.filter(F.col(keys[0]).isNull()).count()
    rows = table.filter(F.col(keys[0]).isNotNull())
    for key in keys:
        if not quality.duplicate_keys(rows, key, primary=False).isEmpty():
            return False, f"repeated {key}", without_key
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return True, None, without_key


class _LoadedTables:
    """Loaded tables exposed with the attribute names the relation list expects."""

    def __init__(self, tables: dict[str, DataFrame]):
        for name, df in tables.items():
            setattr(self, name, df)


class PublishRejected(Exception):
    """Validation failed; the previous version and views stay in place."""

    def __init__(self, report: DataFrame):
        super().__init__("final tables failed validation; nothing was published")
        self.report = report


FINAL_KEYS = {"Users": "UserID", "Cards": "CardID", "Transactions": "TransactionID", "Logs": "LogEntryID",
              "Reports": "id", "ScheduledPayments": "id"}
FINAL_RELATIONS = [
    ("Cards", "UserID", "Users", "UserID"),
    ("Transactions", "FromCardID", "Cards", "CardID"),
    ("Transactions", "ToCardID", "Cards", "CardID"),
    ("Logs", "RelatedTransactionID", "Transactions", "TransactionID"),
    ("ScheduledPayments", "from_card_id", "Cards", "CardID"),
]


def validate_final(tables: dict[str, DataFrame]) -> DataFrame:
    """Per final table: rows, and violations of keys, not-null, widths and its foreign keys."""
    frames = []
    for name, df in tables.items():
        key = FINAL_KEYS[name]
        keyed = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        checks = [keyed.agg(F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))
                                               .when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).alias("v"))]
        if name == "Cards":
            numbers = df.groupBy("CardNumber").agg(F.count(F.lit(1)).alias("_n"))
            checks.append(numbers.agg(F.coalesce(F.sum(F.when(F.col("CardNumber").isNotNull() & (F.col("_n") > 1),
                                                              F.col("_n") - 1)), F.lit(0)).alias("v")))
        if name in NOT_NULL:
            found = quality.column_violations(df, name, NOT_NULL[name], WIDTHS[name])
            checks.append(found.agg(F.coalesce(F.sum("violations"), F.lit(0)).alias("v")))
        for child, column, parent, parent_key in FINAL_RELATIONS:
            if child == name:
                found = quality.orphan_row_count(df, column, tables[parent], parent_key, f"{child}.{column}")
                checks.append(found.select(F.col("orphan_rows").alias("v")))
        parts = [df.agg(F.lit("rows").alias("kind"), F.count(F.lit(1)).cast("bigint").alias("n"))]
        parts += [c.select(F.lit("violations").alias("kind"), F.col("v").cast("bigint").alias("n")) for c in checks]
        totals = _union(parts).agg(
            F.sum(F.when(F.col("kind") == "rows", F.col("n"))).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("kind") == "violations", F.col("n"))), F.lit(0)).cast("bigint")
            .alias("violations"))
        frames.append(totals.select(F.lit(name).alias("table_name"), "row_count", "violations"))
    report = _union(frames)
    return quality.gate(report, "violations", ok_column="_ok", accepted_column="published").drop("_ok")


def conform_publish_run(spark: SparkSession, root: str, out_dir: str, as_of=views.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the final tables as a new version, validate, and publish the views only if all hold.

    On success the new version is published (see :mod:`ledgerflow.sources.versions`)
    and the four views are registered over it.  On failure :class:`PublishRejected` is
    raised with the report; the previous version and views are untouched.
    """
    bank = Bank(spark, root)
    version = versions.new_version()
    version_dir = versions.version_dir(out_dir, version)
    final = conform.FinalTables(bank)
    cleaned = clean.CleanTables(bank)
    builders = {"Users": final.users, "Cards": final.cards, "Logs": final.logs,
                "Reports": cleaned.reports, "ScheduledPayments": cleaned.scheduled_payments}
    written: dict[str, DataFrame] = {}
    for name, df in builders.items():
        df.write.mode("overwrite").parquet(os.path.join(version_dir, name))
        written[name] = spark.read.parquet(os.path.join(version_dir, name))
    tx = conform.conform_transactions(bank.usable("transactions"), written["Cards"])
    tx.write.mode("overwrite").parquet(os.path.join(version_dir, "Transactions"))
    written["Transactions"] = spark.read.parquet(os.path.join(version_dir, "Transactions"))

    report = validate_final(written)
    report.write.mode("overwrite").parquet(os.path.join(version_dir, "_validation"))
    report = spark.read.parquet(os.path.join(version_dir, "_validation"))
    if not report.filter(~F.col("published")).isEmpty():
        raise PublishRejected(report)
    versions.publish(spark, out_dir, version)
    views.register_views(spark, written["Users"], written["Cards"], written["Transactions"], as_of)
    return report


def auto_map_load_run(spark: SparkSession, root: str, out_dir: str, audit_path: str | None = None,
                      run_time=views.DEFAULT_AS_OF, retrieved_at: str | None = None) -> DataFrame:
    """The map-driven job: load every mapped table by name-based typing, derive rule tables, audit.

    Returns this run's audit.  The audit is also exported as CSV without ids,
    with times to the second.  ``commits.current_tables`` names the loaded tables,
    which stay those of the run before until this one is complete.
    """
    bank = Bank(spark, root)
    retrieved_at = retrieved_at or run_clock()
    audit_path = audit_path or os.path.join(out_dir, "audit")
    version = versions.new_version()
    run_dir = versions.version_dir(out_dir, version)
    entries = column_map_entries(bank.column_map)
    mapped = {r["table_name"]: r["table_id"] for r in entries.select("table_name", "table_id").distinct().collect()}
    delivered = {name: table_id for name, table_id in mapped.items() if bank.has(name)}
    loaded = {name: load_mapped_table(bank.raw(name), bank.landing, entries, table_id, name, run_dir)
              for name, table_id in delivered.items()}
    derived = {}
    if "transactions" in loaded and "cards" in loaded:
        derived["fraud_detection"] = auto.fraud_detection(bank.usable("transactions"), bank.usable("cards"))
    if "users" in loaded:
        derived["vip_users"] = auto.vip_users(bank.usable("users"), run_time)
    if "cards" in loaded:
        derived["blocked_users"] = auto.blocked_users(bank.usable("cards"), run_time)
    for name, df in derived.items():
        path = os.path.join(run_dir, "tables", name)
        df.write.mode("overwrite").parquet(path)
        write_csv_layer(spark.read.parquet(path), os.path.join(run_dir, "csv", name), skip_empty=False)
    run = append_audit(spark, auto_audit_records(file_outcomes(bank, mapped, delivered), retrieved_at), audit_path)
    export = run.drop("retrieve_id")
    write_csv_layer(export, os.path.join(run_dir, "audit_export"), time_format=SECONDS_FORMAT, skip_empty=False)
    commits.commit(spark, out_dir, version, 0, [*loaded, *derived])
    return run


def load_mapped_table(rows: DataFrame, landing: DataFrame, entries: DataFrame, table_id: str, name: str,
                      out_dir: str) -> DataFrame:
    """Load one table by its column map entries alone, replacing the loaded table and its CSV.

    Mapped headers are renamed and the others kept; a table without an ``id``
    column gets one, numbered in file order; columns are typed by name.
    """
    usable = usable_rows(decode_by_key(rows, table_codes(entries, table_id)), landing)
    numbered = usable if "id" in usable.columns else with_row_ids(usable)
    typed = auto.type_by_name(numbered.select(*business_columns(numbered)))
    path = os.path.join(out_dir, "tables", name)
    typed.write.mode("overwrite").parquet(path)
    loaded = rows.sparkSession.read.parquet(path)
    write_csv_layer(loaded, os.path.join(out_dir, "csv", name))
    return loaded


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Prepend ``id`` numbered 1..N in file order.

    The rows are sorted in parts and written once; a row's id is its place in
    its part after the sizes of all parts before, so no task sees all rows.
    """
    place = F.monotonically_increasing_id()
    parts = materialize(rows.orderBy(*LOAD_ORDER).withColumn("_place", place), "numbered_rows")
    parts = parts.withColumn("_part", F.shiftright("_place", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each part
    starts = parts.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first")).select(
        "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    return parts.join(starts, "_part").select((F.col("_place") + F.col("_start")).alias("id"), *rows.columns)


def export_clean_transactions_csv(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Replace the cleaned CSV layer of the transactions and read the written text back; without any, the last export stays."""
    tx = clean.CleanTables(Bank(spark, root)).transactions
    if not tx.isEmpty():
        commits.replace_table(spark, out_dir, "transactions", lambda path: write_csv_layer(tx, path, skip_empty=False))
    path = commits.current_tables(spark, out_dir).get("transactions", out_dir)
    return read_csv_text(spark, path, list(clean.TRANSACTIONS_COLUMNS))


def raw_archive(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Archive every extract row per table and file, and report what the archive holds."""
    return archive_report(spark, archive_extracts(Bank(spark, root), out_dir))


def clean_load_run_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_load_run(spark, root, job_dir(spark, "clean_load_run", root))


def conform_publish_run_query(spark: SparkSession, root: str) -> DataFrame:
    """The publish job's validation report, whether or not it published."""
    try:
        return conform_publish_run(spark, root, job_dir(spark, "conform_publish_run", root))
    except PublishRejected as rejected:
        return rejected.report


def auto_map_load_run_query(spark: SparkSession, root: str) -> DataFrame:
    return auto_map_load_run(spark, root, job_dir(spark, "auto_map_load_run", root))


def export_clean_transactions_csv_query(spark: SparkSession, root: str) -> DataFrame:
    return export_clean_transactions_csv(spark, root, job_dir(spark, "export_clean_transactions_csv", root))


def raw_archive_query(spark: SparkSession, root: str) -> DataFrame:
    return raw_archive(spark, root, shared_dir(spark, "raw_archive"))
