"""The loader's column map and header decoding.

Extracts arrive with coded headers: ``<table id>-<column code>`` in the file,
stored as ``c<table id>_<code>``.  The column map gives each code its plain
column name.  The map is metadata: one row per coded column, a size fixed by
the schema and not by the data, so collecting one table's entries to rename
columns is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAP_COLUMNS = ("table_id", "table_name", "file_name", "code", "column_name", "header")


def column_map_entries(column_map: DataFrame) -> DataFrame:
    """Usable map rows with their stored coded header.

    A table entry is usable when its id is all ASCII digits and it has coded
    columns; entries such as a table without columns or a ``meta`` record drop
    out.  Values are kept as they are.
    """
    usable = column_map.filter(
        F.col("table_id").rlike(r"^[0-9]+\z") & F.col("code").isNotNull() & F.col("column_name").isNotNull()
    )
    return usable.select(
        "table_id", "table_name", "file_name", "code", "column_name",
        F.concat(F.lit("c"), "table_id", F.lit("_"), "code").alias("header"),
    )


def table_codes(entries: DataFrame, table_id: str) -> dict[str, tuple[str, str]]:
    """``code -> (header, column_name)`` for one table of the map."""
    rows = entries.filter(F.col("table_id") == table_id).select("code", "header", "column_name").collect()
    return {r["code"]: (r["header"], r["column_name"]) for r in rows}


def decode_by_suffix(df: DataFrame, codes: dict[str, tuple[str, str]]) -> DataFrame:
    """Rename each column by the text after its last underscore, ignoring the prefix.

    Names whose suffix is not a code of the table keep their names.
    """
    by_code = {code: name for code, (_, name) in codes.items()}
    names = [by_code.get(c.rsplit("_", 1)[-1], c) for c in df.columns]
    return df.toDF(*names)


def decode_by_key(df: DataFrame, codes: dict[str, tuple[str, str]]) -> DataFrame:
    """Rename only exact coded headers, then strip surrounding spaces from all names.

    Because renaming happens first, a padded coded header stays coded.
    """
    by_header = {header: name for header, name in codes.values()}
    names = [by_header.get(c, c).strip() for c in df.columns]
    return df.toDF(*names)


# Shape of one table entry of the JSON column map.
ENTRY_SCHEMA = "struct<table:string,file:string,columns:map<string,string>>"


def read_column_map(spark: SparkSession, path: str) -> DataFrame:
    """The loader's JSON column map as rows of (table_id, table_name, file_name, code, column_name).

    The map is one JSON object keyed by table id; each value names the table,
    its file and its coded columns.  The object is parsed in two steps, keys
    first and each entry second, so one malformed entry (a bare string, an
    entry without columns) drops only itself.  A document that is not a JSON
    object yields no rows.
    """
    whole = spark.read.text(path, wholetext=True)
    entries = whole.select(F.explode(F.from_json("value", "map<string,string>")).alias("table_id", "_entry"))
    parsed = entries.select("table_id", F.from_json("_entry", ENTRY_SCHEMA).alias("e"))
    columns = parsed.select("table_id", F.col("e.table").alias("table_name"), F.col("e.file").alias("file_name"),
                            F.explode_outer("e.columns").alias("code", "column_name"))
    return columns.filter(F.col("table_name").isNotNull())
