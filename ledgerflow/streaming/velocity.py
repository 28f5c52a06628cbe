"""Streaming alerts for cards that send too many transactions or too much money within any hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dedupe import keep_last
from .transactions import TRANSACTIONS_SCHEMA, TransactionStream, read_output, write_batch

HOUR = 3_600_000_000  # microseconds
MAX_TRANSACTIONS = 5
MAX_AMOUNT = 15000.0
WINDOWS_SCHEMA = ("from_card_id bigint, window_end timestamp_ntz, transactions bigint, amount double, too_many boolean, "
                  "too_much boolean, batch_id bigint")


def clock_micros(c: str) -> Column:
    """A time without a zone as microseconds since 1970, whatever the session's zone."""
    minutes = F.unix_date(F.to_date(c)).cast("bigint") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def sliding_hours(tx: DataFrame, changed: DataFrame, max_transactions: int = MAX_TRANSACTIONS,
                  max_amount: float = MAX_AMOUNT) -> DataFrame:
    """Count and amount in the hour up to each transaction time of a card, near the ``changed`` transactions.

    A transaction counts in windows that end in its own clock hour or the next.
    Each pair of card and clock hour is computed by itself from the transactions
    of two hours, so a card that sends a large share of all transactions is
    spread over many tasks.
    """
    hour = F.floor(clock_micros("created_at") / HOUR)
    ends_in = lambda df: df.filter(F.col("from_card_id").isNotNull()).withColumn(
        "end_hour", F.explode(F.array(hour, hour + 1)))
    near = ends_in(tx).join(ends_in(changed).select("from_card_id", "end_hour").distinct(), ["from_card_id", "end_hour"], "left_semi")
    moments = near.groupBy("from_card_id", "end_hour", "created_at").agg(F.count("*").alias("n"), F.sum("amount").alias("a"))
    moments = moments.withColumn("micros", clock_micros("created_at"))
    past_hour = Window.partitionBy("from_card_id", "end_hour").orderBy("micros").rangeBetween(1 - HOUR, 0)
    sums = moments.select("from_card_id", "end_hour", F.col("created_at").alias("window_end"), "micros",
                          F.sum("n").over(past_hour).alias("transactions"),
                          (F.round(F.sum("a").over(past_hour), 2) + F.lit(0.0)).alias("amount"))
    return sums.filter(F.floor(F.col("micros") / HOUR) == F.col("end_hour")).select(
        "from_card_id", "window_end", "transactions", "amount", (F.col("transactions") > max_transactions).alias("too_many"),
        (F.col("amount") > max_amount).alias("too_much"))


class VelocityStream(TransactionStream):
    """The transaction stream with alerts by sliding hour.

    Each micro-batch recomputes the windows near its new transactions, however
    late these arrive, and writes them under its batch id.  The newest result of a
    window is the valid one, so a late refund can also withdraw an alert.
    """

    max_transactions = MAX_TRANSACTIONS
    max_amount = MAX_AMOUNT

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().process_batch(batch, batch_id)
        emitted = read_output(batch.sparkSession, self.path("transactions"), TRANSACTIONS_SCHEMA).filter(F.col("batch_id") <= batch_id)
        windows = sliding_hours(emitted.select("from_card_id", "created_at", "amount"), emitted.filter(F.col("batch_id") == batch_id),
                                self.max_transactions, self.max_amount)
        write_batch(windows.withColumn("batch_id", F.lit(batch_id)), self.path("windows"))

    def velocity_alerts(self) -> DataFrame:
        newest = keep_last(self._output("windows", WINDOWS_SCHEMA), ["from_card_id", "window_end"], order=["batch_id"])
        return newest.filter("too_many or too_much").drop("batch_id")
