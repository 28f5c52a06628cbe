"""Streaming ingest of transaction files as they land.

Delivered transaction files land in a folder; a Structured Streaming file
source picks them up oldest first.  A file is never split across
micro-batches, so "drop files with over-long lines" is decided inside the
batch that carries the file.

Each micro-batch runs the batch cleaning rules on its rows (first row per id
in load order), drops ids emitted by earlier batches, and writes three
outputs partitioned by batch id:

* ``transactions``: every transaction once, never retracted;
* ``alerts``: one alert per new transaction over the threshold or its card's limit;
* ``daily``: per-day partial counts of the new transactions.

Writing with dynamic partition overwrite keyed by batch id makes a replayed
batch (after a failure between the write and the offset commit) replace its
own earlier output instead of adding to it, so restarts neither repeat nor
lose a transaction.  The set of emitted ids is the ``transactions`` output
itself: it is first cut down to the batch's ids by a semi-join (the batch
side is small), so a batch never shuffles the whole history.  The daily
summary is the sum of the per-batch partials, which never need correcting
because a transaction is emitted exactly once.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.clean import DEFAULT_THRESHOLD, first_transactions, with_card_limit
from ..sources.extracts import usable_rows
from ..sources.files import read_if_present

DEDUPE_COLUMNS = ("id", "from_card_id", "amount", "status", "created_at", "exceeds_transaction_threshold",
                  "exceeds_card_limit")
ALERT_COLUMNS = ("id", "from_card_id", "amount", "card_limit", "created_at", "reason")
DEFAULT_FILES_PER_TRIGGER = 8
# Schemas of the outputs, for reading them before any batch produced rows.
TRANSACTIONS_SCHEMA = ("id bigint, from_card_id bigint, amount double, status string, created_at timestamp_ntz, "
                       "exceeds_transaction_threshold boolean, exceeds_card_limit boolean, card_limit double, "
                       "batch_id bigint")
ALERTS_SCHEMA = ("id bigint, from_card_id bigint, amount double, card_limit double, created_at timestamp_ntz, "
                 "reason string, batch_id bigint")
DAILY_SCHEMA = "day date, total bigint, amount double, completed bigint, failed bigint, other bigint, batch_id bigint"


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """An output folder read with its declared schema; empty before its first write."""
    stored = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def write_batch(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


class TransactionStream:
    """Streaming dedupe, alerts and daily summary over landed transaction files.

    ``landing`` is the file source path (a folder or glob of Parquet files
    with the extract's columns and lineage), ``manifest`` the landing_files
    table, ``cards`` the clean cards the alerts compare against.  Outputs and
    the stream checkpoint live under ``out_dir`` on shared storage.
    """

    def __init__(self, spark: SparkSession, landing: str, schema: StructType, manifest: DataFrame,
                 cards: DataFrame, out_dir: str, threshold: float = DEFAULT_THRESHOLD,
                 files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER):
        self.spark = spark
        self.landing = landing
        self.schema = schema
        self.manifest = manifest
        self.out_dir = out_dir
        self.threshold = threshold
        self.files_per_trigger = files_per_trigger
        self.cards_path = os.path.join(out_dir, "cards", uuid.uuid4().hex)  # every start compares with the cards of its time
        cards.write.parquet(self.cards_path)

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Clean one micro-batch and write its new transactions, alerts and daily partials."""
        spark = batch.sparkSession
        rows = batch.persist()
        try:
            first = first_transactions(usable_rows(rows, self.manifest))
            emitted = read_output(spark, self.path("transactions"), TRANSACTIONS_SCHEMA)
            earlier = emitted.filter(F.col("batch_id") != batch_id).select("id")
            seen = earlier.join(first.select("id").distinct(), "id", "left_semi")
            first = first.join(seen, "id", "left_anti")
            cards = spark.read.parquet(self.cards_path)
            flagged = with_card_limit(first, cards, threshold=self.threshold)
            new = flagged.select(*DEDUPE_COLUMNS, "card_limit", F.lit(batch_id).alias("batch_id"))
            write_batch(new, self.path("transactions"))
            written = read_output(spark, self.path("transactions"), TRANSACTIONS_SCHEMA).filter(F.col("batch_id") == batch_id)
            alerts = written.filter(F.col("exceeds_transaction_threshold") | F.col("exceeds_card_limit")).select(
                "id", "from_card_id", "amount", "card_limit", "created_at",
                F.when(F.col("exceeds_card_limit"), "over_limit").otherwise("over_threshold").alias("reason"),
                "batch_id")
            write_batch(alerts, self.path("alerts"))
            write_batch(daily_partials(written).withColumn("batch_id", F.lit(batch_id)), self.path("daily"))
        finally:
            rows.unpersist()

    def run(self) -> None:
        """Process every file available now, in micro-batches, then stop.

        Calling it again later (or after a failure) resumes from the
        checkpoint and processes only files not yet committed.
        """
        source = (self.spark.readStream.schema(self.schema)
                  .option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.landing))
        query = (source.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.path("checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def _output(self, name: str, schema: str) -> DataFrame:
        return read_output(self.spark, self.path(name), schema)

    def transactions(self) -> DataFrame:
        return self._output("transactions", TRANSACTIONS_SCHEMA).select(*DEDUPE_COLUMNS)

    def alerts(self) -> DataFrame:
        return self._output("alerts", ALERTS_SCHEMA).select(*ALERT_COLUMNS)

    def daily_summary(self) -> DataFrame:
        partials = self._output("daily", DAILY_SCHEMA)
        return partials.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("total", "amount", "completed",
                                                                            "failed", "other")]).select(
            "day", F.col("total").cast("bigint"), "amount", F.col("completed").cast("bigint"),
            F.col("failed").cast("bigint"), F.col("other").cast("bigint"))


def daily_partials(tx: DataFrame) -> DataFrame:
    """Per calendar day of ``created_at``: count, amount and counts by status."""
    status = F.col("status")
    return tx.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("amount").alias("amount"),
        F.count(F.when(status == "completed", 1)).alias("completed"),
        F.count(F.when(status == "failed", 1)).alias("failed"),
        F.count(F.when(status.isNotNull() & ~status.isin("completed", "failed"), 1)).alias("other"),
    )
