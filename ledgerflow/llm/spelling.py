"""Spelling variants: rare words one letter away from a far more frequent one.

Two words are near if they differ by one inserted, deleted or replaced letter.
Seen as sets of letters with multiplicity, that is, as binary vectors over
(letter, how-manieth), near words have a Hamming distance of at most two.  The
letters are therefore parted into three groups: two differences leave at least
one group equal.  Each word gets one signature for each group, and near words are
found by an equality join on signatures, then compared letter by letter.

A signature also holds two thirds of the word as they are, as one changed letter lies
in one third only.  This drops no near pair, and keeps apart the many words that are
made of the same frequent letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import mix
from ledgerflow.session import materialize

#: One group more than near words have differences.
LETTER_GROUPS = 3
#: A changed letter lies in one of so many parts of a word.
PARTS = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(documents: DataFrame, least: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``least`` Latin letters in the whole texts, A-Z in lower case."""
    found = documents.select("doc_id", F.explode(
        F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))).alias("word"))
    # lower() is fast, but would change accented capitals too
    lowered = F.when(F.col("word").rlike("[À-Þ]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.lower("word"))
    return found.select("doc_id", lowered.alias("word"))


def _letters(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length: their rows, and their code points as one matrix."""
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for n in np.unique(length):
        rows = np.flatnonzero(length == n)
        text = "".join(words.take(pa.array(rows)).to_pylist())
        yield rows, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(rows), n)


def _signatures(letters: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """One signature of each word for each part and group of letters, to be compared with words of ``length`` letters.

    Letters are hashed one by one and added up within a group, so their order there does not count.
    """
    value = mix(letters.astype(np.uint64) + np.uint64(length << 32))
    place = mix(np.arange(1, letters.shape[1] + 1, dtype=np.uint64))
    for part in range(PARTS):
        start, after = length * part // PARTS, length - length * (part + 1) // PARTS
        kept = (mix(value[:, :start] ^ place[:start]).sum(1, dtype=np.uint64)
                + mix(value[:, letters.shape[1] - after:] + place[:after]).sum(1, dtype=np.uint64))
        for group in range(LETTER_GROUPS):
            members = np.where(letters % LETTER_GROUPS == group, value, np.uint64(0)).sum(1, dtype=np.uint64)
            yield mix(mix(kept + np.uint64(part)) ^ mix(members + np.uint64(group)))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with its signatures among words of its own length, and among those one letter shorter."""
    for batch in batches:
        for rows, letters in _letters(batch.column(0)):
            words = batch.take(pa.array(rows))
            for own in (True, False):
                for signature in _signatures(letters, letters.shape[1] - (not own)) if letters.shape[1] else ():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signature.view(np.int64)), pa.array(np.full(len(rows), own)), *words.columns],
                        ["signature", "own", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words once, as ``a`` and ``b`` with their counts ``a_n`` and ``b_n``.

    Takes distinct words as ``word`` and ``n``.
    """
    signed = words.select("word", "n").mapInArrow(_signed, "signature long, own boolean, word string, n long")
    short = signed.where("own").select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = signed.select("signature", F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.length("b") > F.length("a")) | (F.col("a") < F.col("b"))
    return (short.join(other, "signature").where(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "b", "a_n", "b_n").distinct())


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row for each distinct word, with the more frequent word it is a variant of, if any.

    Takes ``word``, one row per occurrence; nulls do not count.  Words shorter than
    ``least_letters`` or rarer than ``least_count`` are left out.  A word's ``form``
    is its most frequent near word (ties: the first in code-point order) if that
    occurs at least ``ratio`` times as often, else null; ``root`` follows the forms
    to the last one and is the word itself if it has none.  ``n``, ``n_near`` and
    ``form_n`` are its count, its number of near words and the count of its form.

    Copies of a word are counted before the shuffle, so frequent words cost no more than others.
    """
    # the length is judged on what was written, as Spark would otherwise work out each word once more for it
    counted = materialize(words.groupBy("word").agg(F.count("word").alias("n"))
                          .where(F.col("n") >= least_count), "words").where(F.length("word") >= least_letters)
    pairs = materialize(near_words(counted), "near_words")
    both = pairs.select("a", "b", "b_n").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("minus_n"), F.col("b").alias("form"))).alias("best"))
    judged = counted.join(best, "word", "left")
    is_form = -F.col("best.minus_n") >= F.col("n") * ratio
    judged = materialize(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "word_forms")
    forms = judged.where("form is not null").select(F.col("word").alias("from"), F.col("form").alias("to"))
    # counts grow by the ratio with each step, so no chain is longer than this
    steps = int(math.log(counted.agg(F.max("n")).first()[0] or 1, ratio)) if ratio > 1 else 0
    roots = forms.select("from", F.col("to").alias("root"))
    for _ in range(steps - 1):
        further = forms.select(F.col("from").alias("root"), F.col("to").alias("next"))
        roots = roots.join(further, "root", "left").select("from", F.coalesce("next", "root").alias("root"))
    return (judged.join(roots.withColumnRenamed("from", "word"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
