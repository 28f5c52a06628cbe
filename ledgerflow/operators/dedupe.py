"""Keeping one row per key.

"First row per key" is a ranking cut at one.  Spark applies the cut before the
shuffle as well, so a key that holds a third of the table (null ids, a corporate
card) is reduced to one row per input partition.  A ranking names only the
columns it sorts by, so columns that a query does not use are never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.extracts import LOAD_ORDER

_PLACE = "_place"
_VALID = "_valid"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool,
          extra_aggs: Sequence[Column] = (), require: Sequence[str] = ()) -> DataFrame:
    # Rows missing a required value sort after every complete row of their
    # key, and a key whose winner is incomplete is dropped: the same result as
    # filtering first, but the filter cannot be pushed below the parsing
    # projection, where it would parse every required column twice.
    complete = F.lit(True)
    for c in require:
        complete = complete & F.col(c).isNotNull()
    ranked = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    if require:
        ranked.insert(0, (~complete).asc())
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*ranked))
    picked = df.withColumn(_PLACE, place).filter(F.col(_PLACE) == 1).drop(_PLACE)
    if require:
        picked = picked.filter(complete)
    if not extra_aggs:
        return picked
    # The totals are an aggregation of their own, as a ranking that feeds them could not be cut early.
    totals = df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(*extra_aggs)
    same = [picked[k].eqNullSafe(totals[f"_key_{k}"]) for k in keys]
    return picked.join(totals, same).drop(*[f"_key_{k}" for k in keys])


def keep_first(df: DataFrame, keys: str | Sequence[str], order: Sequence[str] = LOAD_ORDER,
               extra_aggs: Sequence[Column] = (), require: Sequence[str] = ()) -> DataFrame:
    """One row per key: the first by ``order`` among rows with every ``require`` column set.

    Null keys form one group (list the key in ``require`` to drop it).  Rows
    tied on ``order`` are exact copies in load order (same file and line), so
    the choice among them does not matter.  ``extra_aggs`` see every row of
    the key, complete or not.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, order, last=False, extra_aggs=extra_aggs, require=require)


def keep_last(df: DataFrame, keys: str | Sequence[str], order: Sequence[str] = LOAD_ORDER,
              extra_aggs: Sequence[Column] = (), require: Sequence[str] = ()) -> DataFrame:
    """One row per key: the last by ``order`` (an upsert where the newest delivery wins)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, order, last=True, extra_aggs=extra_aggs, require=require)


def dedupe_in_turn(df: DataFrame, first_key: str, second_key: str,
                   order: Sequence[str] = LOAD_ORDER, require: Sequence[str] = ()) -> DataFrame:
    """First row per ``first_key``, then first survivor per ``second_key``."""
    return keep_first(keep_first(df, first_key, order, require=require), second_key, order)


def dedupe_jointly(df: DataFrame, first_key: str, second_key: str,
                   order: Sequence[str] = LOAD_ORDER, require: Sequence[str] = ()) -> DataFrame:
    """Rows first among their ``first_key`` and also first among their ``second_key``.

    The second ranking orders by ``first_key`` and then by ``order``.  Both
    rankings are computed as aggregates: the winners of the first key, and per
    second key the smallest ``(first_key, order)``; a row survives when it is
    both.  Only the per-key winners are joined, never the whole input twice.
    """
    by_first = keep_first(df, first_key, order, require=require)
    complete = F.lit(True)
    for c in require:
        complete = complete & F.col(c).isNotNull()
    best = F.min(F.struct((~complete).alias(_VALID), F.col(first_key), *[F.col(c) for c in order])).alias("_best")
    by_second = (df.groupBy(second_key).agg(best)
                 .filter(~F.col(f"_best.{_VALID}"))
                 .select(F.col(second_key).alias("_k2"), *[F.col(f"_best.{c}") for c in (first_key, *order)]))
    by_second = by_second.toDF("_k2", *[f"_b_{c}" for c in (first_key, *order)])
    cond = [by_first[second_key] == by_second["_k2"], by_first[first_key] == by_second[f"_b_{first_key}"]]
    cond += [by_first[c].eqNullSafe(by_second[f"_b_{c}"]) for c in order]
    return by_first.join(by_second, cond, "left_semi")
