"""File layers: CSV exports, the raw archive, and the append-only audit table.

CSV layers are written the way the downstream consumers read them: UTF-8, a
header row, RFC 4180 quoting (a quote inside a value is doubled), values
written exactly with no trimming, times with six fraction digits, booleans as
``True``/``False`` and doubles in shortest round-trip form.  Spark writes one
file per partition in parallel; nothing is funnelled through one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StringType, StructField, StructType, TimestampNTZType, TimestampType

MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
NOTES_WIDTH = 4000


def double_text(c: Column) -> Column:
    """A double as its shortest round-trip decimal text, in the familiar ``repr`` layout.

    Spark prints doubles outside ``[1e-3, 1e7)`` in scientific form
    (``1.23456789E7``); values from 1e-4 up to 1e16 are rewritten in plain
    positional form (``12345678.9``), and the rest use a lower-case exponent
    with a sign and at least two digits (``1e+16``, ``1.5e-05``).
    """
    s = c.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    lead = F.regexp_extract(s, sci, 2)
    frac = F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", "")
    exp = F.regexp_extract(s, sci, 4).cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    big_int = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp + 1 - n, F.lit(0))))
    positional = (
        F.when(exp < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
        .when(n <= exp + 1, F.concat(big_int, F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, 1, exp + 1), F.lit("."), F.substring(digits, exp + 2, 1 << 20)))
    )
    exponent = F.concat(F.when(exp < 0, "-").otherwise("+"), F.lpad(F.abs(exp).cast("string"), 2, "0"))
    scientific = F.concat(lead, F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(""),
                          F.lit("e"), exponent)
    rewritten = F.concat(sign, F.when((exp >= -4) & (exp < 16), positional).otherwise(scientific))
    return F.when(s.rlike(sci), rewritten).otherwise(s)


def csv_text(df: DataFrame, time_format: str = MICROS_FORMAT) -> DataFrame:
    """Every column as the text it is written as; nulls stay null (an empty field)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, BooleanType):
            text = F.when(c, "True").when(~c, "False")
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            text = double_text(c)
        elif isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            text = F.date_format(c, time_format)
        elif isinstance(field.dataType, StringType):
            text = c
        else:
            text = c.cast("string")
        cols.append(text.alias(field.name))
    return df.select(*cols)


def write_csv_layer(df: DataFrame, path: str, time_format: str = MICROS_FORMAT, skip_empty: bool = True,
                    compression: str = "none") -> bool:
    """Replace the CSV layer at ``path`` with ``df``; an empty input leaves the old layer.

    Returns whether anything was written.  With ``compression`` ``gzip`` the files end in ``.csv.gz``.
    """
    if skip_empty and df.isEmpty():
        return False
    csv_text(df, time_format).write.mode("overwrite").options(**CSV_OPTIONS).option("compression", compression).csv(path)
    return True


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV layer read back with every field as text; empty when none was ever written.

    ``multiLine`` lets quoted values span lines; a file is then read by one
    task, and the layer's many part files keep the read parallel.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    try:
        return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def archive_rows(df: DataFrame, path: str) -> None:
    """Keep rows unchanged, grouped by delivering file, before any parsing."""
    df.write.mode("overwrite").partitionBy("file_id").parquet(path)


AUDIT_SCHEMA = ("retrieve_id bigint, source_file string, retrieved_at timestamp_ntz, total_rows bigint, "
                "processed_rows bigint, errors bigint, notes string")


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet folder, or None if nothing was written there yet; any other read error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The persistent audit table, or an empty one when it does not exist yet."""
    stored = read_if_present(spark, path, AUDIT_SCHEMA)
    return spark.createDataFrame([], AUDIT_SCHEMA) if stored is None else stored


def append_audit(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Append this run's per-file records with ids continuing the stored maximum.

    ``records`` holds one row per processed file with a ``_position`` (its
    place in load order, from 1).  Ids are the stored maximum plus position,
    which assumes one writer at a time, as the audit table always has.
    Returns this run's rows, read back from the table.
    """
    base = read_audit(spark, path).agg(F.coalesce(F.max("retrieve_id"), F.lit(0))).first()[0]
    run = records.select(
        (F.lit(base) + F.col("_position")).cast("bigint").alias("retrieve_id"),
        "source_file", F.col("retrieved_at").cast("timestamp_ntz").alias("retrieved_at"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("processed_rows").cast("bigint").alias("processed_rows"),
        F.col("errors").cast("bigint").alias("errors"),
        F.substring("notes", 1, NOTES_WIDTH).alias("notes"),
    )
    run.write.mode("append").parquet(path)
    return read_audit(spark, path).filter(F.col("retrieve_id") > F.lit(base))


def file_positions(files: DataFrame) -> DataFrame:
    """Number files from 1 in load order (arrival time, then ``file_id``).

    The manifest holds one row per delivered file, so numbering it in one
    window partition is bounded by the file count, never by the row count.
    """
    order = Window.orderBy("arrived_at", "file_id")
    return files.withColumn("_position", F.row_number().over(order))
