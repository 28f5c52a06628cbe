"""The type of every delivered column, inferred from all of its values.

For each type, the values that fit it are counted.  Counts add up in any order, so
the result depends neither on how rows are spread nor on which come first, and a
single odd value anywhere widens the type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import STRICT_INTEGER, strip_ws, to_number, to_time
from ..sources.extracts import EXTRACT_TABLES, Bank, business_columns
from ..sources.ingest import PANDAS_NULL_MARKERS

COUNTS = ("filled", "whole_numbers", "numbers", "flags", "times")
# The first type that all values fit is taken, else TEXT_TYPE.
TYPES = {"whole_numbers": "BIGINT", "numbers": "FLOAT", "flags": "BIT", "times": "DATETIME2"}
TEXT_TYPE = "NVARCHAR(MAX)"


def _counts(name: str) -> Column:
    """How many values of a text column are filled, and how many of those each type takes."""
    text = strip_ws(f"`{name}`")
    text = F.when(~text.isin(*PANDAS_NULL_MARKERS), text)
    whole = F.when(text.rlike(STRICT_INTEGER), text.try_cast("bigint"))
    tested = {"filled": text, "whole_numbers": whole, "numbers": F.coalesce(whole.cast("double"), to_number(text)),
              "flags": F.when(F.lower(text).isin("true", "false"), True), "times": to_time(text)}
    return F.struct(F.lit(name).alias("column_name"), *[F.count(c).alias(k) for k, c in tested.items()])


def column_types(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``column_type`` and the counts behind it, one row for each of the text ``columns``.

    Surrounding white space does not count.  Nulls, empty text and the usual texts for
    missing values fit every type; a column without other values is text.
    """
    counted = rows.agg(F.array(*[_counts(c) for c in columns]).alias("c")).select(F.inline("c"))
    fits = [F.when((F.col("filled") > 0) & (F.col(k) == F.col("filled")), name) for k, name in TYPES.items()]
    return counted.select("column_name", F.coalesce(*fits, F.lit(TEXT_TYPE)).alias("column_type"), *COUNTS)


def inferred_column_types_query(spark: SparkSession, root: str) -> DataFrame:
    """The inferred type of every business column of the six extracts."""
    bank = Bank(spark, root)
    tables = [column_types(bank.raw(name), business_columns(bank.raw(name))).select(F.lit(table).alias("table_name"), "*")
              for name, table in EXTRACT_TABLES.items()]
    return reduce(DataFrame.unionByName, tables)
