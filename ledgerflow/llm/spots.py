"""Document fingerprints from spot signatures.

A spot is a common word; its signature is the chain of the next content words.
Common words stand in running text and hardly in menus or lists, so signatures
describe what a document says.  A fingerprint is the set of a text's signatures,
and two fingerprints are compared by the Jaccard likeness of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import WHITE_SPACE_AND_PUNCTUATION, hash_words, mix, text_blocks

#: Common words of English, French, German and Spanish.
ANCHORS = ("the of and to in is was that for it with on are this from "
           "le la les de des et un une est que qui dans pour par "
           "der die das und den von zu mit sich ein eine nicht ist "
           "el los las y en del se por con para").split()
_SIGNATURE = np.dtype("<u4")


def signatures(texts: list[str | None], anchors: list[str], chain: int) -> list[np.ndarray]:
    """The sorted distinct signatures of each text.

    A text without a full chain gets one signature, made from all its words, so
    that equal texts always have equal fingerprints and short texts have one.
    """
    words = hash_words([(t or "").lower() for t in texts], WHITE_SPACE_AND_PUNCTUATION)
    common = np.sort(hash_words([" ".join(anchors)], WHITE_SPACE_AND_PUNCTUATION).hash)
    near = np.minimum(np.searchsorted(common, words.hash), len(common) - 1)
    anchored = common[near] == words.hash
    spots, content = np.flatnonzero(anchored), np.flatnonzero(~anchored)
    follows = np.searchsorted(content, spots)
    fits = follows + chain <= len(content)
    spots, follows = spots[fits], follows[fits]
    fits = words.text[content[follows + chain - 1]] == words.text[spots] if len(spots) else np.zeros(0, bool)
    spots, follows = spots[fits], follows[fits]
    value = words.hash[spots].copy()
    for k in range(chain):
        value = mix(value * np.uint64(3) + words.hash[content[follows + k]])
    cuts = np.searchsorted(words.text[spots], np.arange(len(texts) + 1))
    out = []
    for k in range(len(texts)):
        own = value[cuts[k]:cuts[k + 1]]
        if not len(own):
            own = words.hash[words.first[k]:words.first[k + 1]]
            own = mix(np.array([np.bitwise_xor.reduce(mix(own + np.arange(len(own), dtype=np.uint64)))])) if len(own) else own
        out.append(np.unique((own >> np.uint64(32)).astype(_SIGNATURE)))
    return out


def add_fingerprints(documents: DataFrame, columns: Mapping[str, str], anchors: list[str] = ANCHORS,
                     chain: int = 2) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint, under the given name.

    A fingerprint is the text's signatures in order, eight hexadecimal digits
    each.  Case and punctuation do not count.  A null text, or one without
    words, has an empty fingerprint.
    """
    others = [c for c in documents.columns if c not in columns and c not in columns.values()]
    documents = documents.select(*(F.col(f"`{c}`") for c in [*others, *columns]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(len(others))):
                part = batch.slice(first, len(texts))
                found = [signatures(c.to_pylist(), anchors, chain) for c in part.columns[len(others):]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(others)], *(pa.array([x.astype(">u4").tobytes().hex() for x in f], pa.string()) for f in found)],
                    [*others, *columns.values()])

    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in others]
    return documents.mapInArrow(run, ", ".join(fields + [f"`{c}` string" for c in columns.values()]))


def _members(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint or ""), ">u4")


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Likeness of two sorted sets; two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The Jaccard likeness of two fingerprint columns, from 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([jaccard(_members(p), _members(q)) for p, q in zip(x, y)], dtype="float64")

    return compare(a, b)


def similar_fingerprints(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints with a likeness of at least ``threshold``: ``a``, ``b``, ``likeness``.

    Takes ``fingerprint``; equal fingerprints count once, so copies never meet
    each other.  Sets are partitioned by length: similar sets differ in length
    by the factor ``threshold`` at most, so each meets only its own partition
    and the next.  Within one, sets meet over their rarest signatures, as two
    similar sets share one of the first ``(1 - threshold) * length + 1``.
    """
    sets = (documents.select("fingerprint").where("fingerprint <> ''").distinct()
            .withColumn("n", F.length("fingerprint") / 8)
            .withColumn("part", F.floor(F.log("n") / -F.log(F.lit(threshold))).cast("int")))
    members = sets.select("fingerprint", "n", "part", F.explode(F.expr(
        "transform(sequence(0, int(n) - 1), i -> substring(fingerprint, 8 * i + 1, 8))")).alias("signature"))
    held = members.groupBy("signature").agg(F.count("*").alias("held")).where("held > 1")
    rare = (members.join(held, "signature").groupBy("fingerprint", "n", "part")
            .agg(F.sort_array(F.collect_list(F.struct("held", "signature"))).alias("shared"))
            .withColumn("single", F.col("n") - F.size("shared"))
            .withColumn("first", F.floor((1 - threshold) * F.col("n") + 1e-9) + 1 - F.col("single"))
            .where("first > 0")
            .select("fingerprint", "n", "part", F.explode(F.expr("slice(shared, 1, int(first)).signature")).alias("signature")))
    left = rare.select(F.col("fingerprint").alias("a"), F.col("n").alias("n_a"), "part", "signature")
    right = rare.select(F.col("fingerprint").alias("b"), F.col("n").alias("n_b"), "signature",
                        F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    close = (F.col("n_a") >= threshold * F.col("n_b")) & (F.col("n_b") >= threshold * F.col("n_a"))
    ordered = (F.struct("n_a", "a") < F.struct("n_b", "b"))
    return (left.join(right, ["part", "signature"]).where(close & ordered).select("a", "b").distinct()
            .withColumn("likeness", likeness("a", "b")).where(F.col("likeness") >= threshold))
