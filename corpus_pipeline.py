"""From raw documents to training tokens: each stage filters or rewrites what the one before it kept.

``STAGES`` lists the stages in order.  A stage takes the session, the documents
so far and the folder of the source tables.  All but the last return the same
columns as they were given; their rows are written out between stages, so a
lost executor never costs more than one stage's work.
"""

from __future__ import annotations

import os
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.language import learn_languages, predict_language
from ledgerflow.llm.lines import drop_recurring_lines
from ledgerflow.llm.mixing import in_mixed_order
from ledgerflow.llm.pieces import encode
from ledgerflow.llm.similar import near_duplicates
from ledgerflow.session import materialize


CORE = ("doc_id", "text", "source")


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, and all others in one, so that no name clashes with a stage's own."""
    others = [F.col(f"`{c}`").alias(f"_{k}") for k, c in enumerate(docs.columns) if c not in CORE]
    return docs.select(*CORE, F.struct(F.lit(True).alias("packed"), *others).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col(c) if c in CORE else F.col(f"others._{k}").alias(c) for k, c in enumerate(columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without letters, and long ones that fit no language better than another, go."""
    return _unpacked(predict_language(_packed(docs), learn_languages(docs)).where("not rejected"), docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that recur across different documents go; ``n_chars`` follows the new text."""
    kept = _unpacked(drop_recurring_lines(_packed(docs)), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*[f"`{c}`" for c in docs.columns])


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class stays; of rows repeated whole, one."""
    kept = near_duplicates(docs).where("first_of_class").select("doc_id")
    first = _packed(docs).join(kept.withColumnRenamed("doc_id", "kept"), F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi")
    return _unpacked(first.dropDuplicates(["doc_id", "text"]), docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in an order that gives every stretch the target share of each source."""
    return _unpacked(in_mixed_order(_packed(docs)), docs.columns)


def in_written_order(docs: DataFrame) -> DataFrame:
    """Rows of a stored Parquet table in the order they were written in, with their ``position``.

    Spark reads large files first, so the order comes from the names of the part files and the rows' places in them.
    """
    placed = docs.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    sizes = {r["file"]: r["count"] for r in placed.groupBy("file").count().collect()}
    files = sorted(sizes, key=lambda name: (len(name), name))
    starts = docs.sparkSession.createDataFrame(
        list(zip(files, accumulate((sizes[f] for f in files), initial=0))), "file string, start long")
    return (placed.join(starts, "file").withColumn("position", F.col("start") + F.col("row"))
            .select("position", *(F.col(f"`{c}`") for c in docs.columns)).sort("position"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, sorted by ``position``, its place from 0 in the order of the mix."""
    encoded = encode(in_written_order(docs.select("doc_id", "source", "lang", "text")), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("position", "doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("mix", mix_to_target_weights),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
