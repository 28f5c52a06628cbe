"""Stored tables: the catalog for Spark-native storage, JDBC for an external database.

Loading replaces a table whole.  Before a replace, the primary key (and any
unique key) is checked with an aggregation; a table with repeated or null key
values is not loaded and the old one stays.  Writes to a database go through
Spark's JDBC source in parallel, one connection per partition, in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import duplicate_keys

DEFAULT_BATCH_SIZE = 10000


class KeyViolation(Exception):
    """A table was not loaded because a key value repeats or is null."""


def check_keys(df: DataFrame, primary: str, unique: tuple[str, ...] = ()) -> None:
    """Raise :class:`KeyViolation` when the primary or a unique key does not hold."""
    if not duplicate_keys(df, primary).isEmpty():
        raise KeyViolation(f"primary key {primary} repeats or is null")
    for column in unique:
        if not duplicate_keys(df, column, primary=False).isEmpty():
            raise KeyViolation(f"unique key {column} repeats")


def read_table(spark: SparkSession, name: str, jdbc: dict[str, str] | None = None) -> DataFrame:
    """A stored table from the catalog, or from a database over JDBC.

    ``jdbc`` holds the reader options: ``url`` and credentials, and for a
    parallel read ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``.
    """
    if jdbc is None:
        return spark.table(name)
    return spark.read.format("jdbc").options(dbtable=name, **jdbc).load()


def replace_table(df: DataFrame, name: str, primary: str | None = None, unique: tuple[str, ...] = (),
                  jdbc: dict[str, str] | None = None, column_types: str | None = None,
                  skip_empty: bool = True) -> bool:
    """Replace a stored table with ``df`` after its key checks; returns whether it was written.

    An empty input leaves the old table.  ``column_types`` overrides database
    column types on creation (for example ``"created_at DATETIME2"``).
    """
    if skip_empty and df.isEmpty():
        return False
    if primary is not None:
        check_keys(df, primary, unique)
    if jdbc is None:
        df.write.mode("overwrite").saveAsTable(name)
        return True
    writer = df.write.mode("overwrite").format("jdbc").options(dbtable=name, batchsize=str(DEFAULT_BATCH_SIZE), **jdbc)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
    return True


def write_final(df: DataFrame, schema: str, name: str) -> None:
    """Insert ``df`` into a declared final schema, as ``CREATE TABLE`` then ``INSERT ... SELECT``.

    Columns are matched by name and cast to the declared types; every field
    stays nullable, and not-null rules are checked as queries instead.
    """
    spark = df.sparkSession
    target = spark.createDataFrame([], schema)
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.schema.fields]) \
        .write.mode("overwrite").saveAsTable(name)
