"""Reading the landed extracts and putting their rows in load order.

Each extract table holds the rows of many delivered files.  Every row carries
its lineage: ``file_id`` (the delivering file, described in ``landing_files``),
``line_no`` (its line in that file) and ``extra`` (text found after the last
expected field).  A file with any over-long line fails to parse as a whole, so
none of its rows may be used.

Load order is the order in which rows reached the bank: the arrival time of
their file, then ``file_id``, then ``line_no``.  "First" and "last" in the
table rules always mean first and last in this order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import read_if_present

# Extract tables by the logical name the pipelines use.
EXTRACT_TABLES = {
    "users": "bank_users",
    "cards": "bank_cards",
    "transactions": "card_txns",
    "logs": "txn_logs",
    "reports": "daily_reports",
    "scheduled_payments": "scheduled_payments",
}
LINEAGE = ("file_id", "line_no", "extra")
ARRIVED = "_arrived_at"
# Columns that order rows by delivery.
LOAD_ORDER = (ARRIVED, "file_id", "line_no")


def read_table(spark: SparkSession, root: str, name: str, spread_rows: bool = True) -> DataFrame:
    """A stored table ``<root>/<name>.parquet``, spread over the session's cores unless asked not to."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return spread(df) if spread_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than that.

    A Parquet file is split by row group, so a file written as one large row
    group is read by a single task and every narrow step after it (the text
    parsing, the map-side half of each aggregation) runs on one core.  When
    the scan has fewer partitions than the default parallelism, the rows are
    redistributed by a hash of their delivery position (deterministic on
    retry, unlike round-robin, and needing no sort); a scan of many files
    already has more splits than cores and is left alone, so at scale this
    adds no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    position = [c for c in ("file_id", "line_no") if c in df.columns]
    return df.repartition(target, *position) if position else df.repartition(target)


def business_columns(df: DataFrame) -> list[str]:
    """The extract's own columns, lineage and helper columns excluded."""
    return [c for c in df.columns if c not in LINEAGE and not c.startswith("_")]


def failed_files(rows: DataFrame) -> DataFrame:
    """``file_id`` of every file with a line that has too many fields.

    One row per file, so the result is bounded by the number of delivered
    files, not by the number of rows.
    """
    return rows.filter(F.col("extra").isNotNull()).select("file_id").distinct()


def usable_rows(rows: DataFrame, landing: DataFrame, lineage: DataFrame | None = None) -> DataFrame:
    """Rows of files that parse, with the arrival time of their file attached.

    ``lineage`` is where failed files are looked up (by default ``rows``
    itself); passing the unspread scan keeps that narrow check off the
    shuffle that spreads the rows.  The per-file tables have one row for each
    file; Spark broadcasts them while their measured size allows, and splits
    the rows of very large files otherwise.
    """
    if "extra" in rows.columns:
        failed = failed_files(rows if lineage is None else lineage)
        rows = rows.join(failed, "file_id", "left_anti")
    arrivals = landing.select("file_id", F.col("arrived_at").cast("timestamp_ntz").alias(ARRIVED))
    return rows.join(arrivals, "file_id", "left")


def load_order() -> Column:
    """Sort key of load order, as one comparable struct."""
    return F.struct(*[F.col(c) for c in LOAD_ORDER])


class Bank:
    """The landed extracts of one storage root.

    ``raw(name)`` is a table as delivered and ``usable(name)`` its rows of
    parseable files in load order; both are lazy, so every query plans its own
    scan with its own column pruning and filter push-down.  Each stored table
    is opened once per instance: opening lists its files and reads their
    footers, which a query touching the same table many times should not
    repeat.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[tuple, DataFrame] = {}

    def table(self, name: str, spread_rows: bool = True) -> DataFrame:
        key = (name, spread_rows)
        if key not in self._opened:
            if spread_rows:
                self._opened[key] = spread(self.table(name, spread_rows=False))
            else:
                self._opened[key] = read_table(self.spark, self.root, name, spread_rows=False)
        return self._opened[key]

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_files", spread_rows=False)

    @property
    def column_map(self) -> DataFrame:
        return self.table("column_map", spread_rows=False)

    def raw(self, logical: str) -> DataFrame:
        """An extract as delivered; a table without a stored name of its own is stored under its mapped name."""
        return self.table(EXTRACT_TABLES.get(logical, logical))

    def has(self, logical: str) -> bool:
        """Whether anything was delivered for a mapped table."""
        path = os.path.join(self.root, f"{EXTRACT_TABLES.get(logical, logical)}.parquet")
        return read_if_present(self.spark, path) is not None

    def usable(self, logical: str) -> DataFrame:
        key = ("usable", logical)
        if key not in self._opened:
            lineage = self.table(EXTRACT_TABLES[logical], spread_rows=False)
            self._opened[key] = usable_rows(self.raw(logical), self.landing, lineage)
        return self._opened[key]
