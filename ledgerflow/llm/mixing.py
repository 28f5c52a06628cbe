"""Interleaving sources so that every stretch of the output has the target mix.

Each source is cut into blocks of about equal text.  As in proportionate-fair
scheduling, block ``i`` of a source with share ``w`` of the output may not come
before slot ``floor(i / w)`` and must come by slot ``ceil((i + 1) / w)``; in each
slot, the released block with the earliest deadline is next.  At any slot, each
source is then less than one block away from its exact share.

The order follows the exact weights up to the end of a source; then the others
go on in proportion.  All rows stay.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weights are rounded to multiples of one in so many, which adds up to far less than a block over any table.
_FINE = 1 << 44


def whole_shares(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """Weights as whole numbers of slots that add up to the period, at least one each."""
    period = max(period, len(weights))
    total = sum(weights.values())
    exact = {s: w / total * (period - len(weights)) for s, w in weights.items()}
    share = {s: 1 + int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
    for s in by_rest[:period - sum(share.values())]:
        share[s] += 1
    return share


def fair_order(share: Mapping[str, int]) -> Iterator[str]:
    """The source of each slot, without end: among released blocks, the earliest deadline first."""
    period, slot = sum(share.values()), 0
    done, ready = dict.fromkeys(share, 0), []
    waiting = [(0, s) for s in sorted(share)]
    while True:
        while waiting and waiting[0][0] <= slot:
            _, s = heappop(waiting)
            heappush(ready, (-(-(done[s] + 1) * period // share[s]), s))
        _, source = heappop(ready)
        done[source] += 1
        heappush(waiting, (done[source] * period // share[source], source))
        yield source
        slot += 1


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, array]:
    """The slot of every block of each source, no two the same."""
    left, slot, slots = {s: n for s, n in blocks.items() if n > 0}, 0, {s: array("i") for s in blocks}
    while left:
        for source in fair_order(whole_shares({s: weights[s] for s in left}, _FINE)):
            slots[source].append(slot)
            slot += 1
            left[source] -= 1
            if not left[source]:
                del left[source]
                break
    return slots


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, block_characters: int = 20_000,
                flatten: float = 0.7, spread: int = 64) -> DataFrame:
    """Add ``slot`` and ``place``: sorted by the two, the documents have the target mix throughout.

    Takes ``doc_id``, ``source`` and ``text``.  ``weights`` gives each source's
    share of the output's characters; without it, a source's share is its size
    to the power ``flatten``, which lifts small sources.  Sources without a
    positive weight, and rows without a source, share evenly in what the
    smallest given weight gets.  A source's documents come in an order drawn by
    hash; a document longer than a block also uses up the blocks after its own.
    Every row is kept; null and empty texts take no room.  Existing columns of
    the two names are replaced.

    A source is cut into ``spread`` parts by that hash, so that the running
    totals of a very large source are summed in many tasks.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c.lower() not in ("slot", "place")]
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    drawn = F.xxhash64(F.lit(7), "doc_id", "text")
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), name.alias("name"), drawn.alias("drawn"),
                            F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("part", F.pmod("drawn", F.lit(spread)).cast("int"))
    parts = rows.groupBy("name", "part").agg(F.sum("size").alias("total"))
    totals = {r["name"]: r["total"] for r in parts.groupBy("name").agg(F.sum("total").alias("total")).collect()}
    blocks = {s: n // block_characters + 1 for s, n in totals.items()}
    if weights is None:
        share = {s: max(n, 1) ** flatten for s, n in totals.items()}
    else:
        share = {f"={s}": w for s, w in weights.items() if w > 0}
        least = min(share.values(), default=1.0)
        share = {s: share.get(s, least) for s in totals}
    slots = schedule(blocks, share)
    ends = [0]
    for own in slots.values():
        ends.append(ends[-1] + len(own))
    every = pa.concat_arrays([pa.array([], pa.int32()), *(pa.Array.from_buffers(pa.int32(), len(x), [None, pa.py_buffer(x)]) for x in slots.values())])
    plan = spark.createDataFrame(pa.table({"name": pa.array(slots, pa.string()), "slots": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), every)}),
                                 "name string, slots array<int>")

    def block(at):
        return F.floor(at / block_characters)

    # each part keeps only the slots of its own blocks
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("start", F.coalesce(F.sum("total").over(before), F.lit(0))).join(plan, "name")
              .withColumn("first", block(F.col("start")))
              .withColumn("slots", F.slice("slots", (F.col("first") + 1).cast("int"),
                                           (block(F.col("start") + F.col("total")) - F.col("first") + 1).cast("int"))))
    own = Window.partitionBy("name", "part").orderBy("drawn", "row.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.coalesce(F.sum("size").over(own), F.lit(0)))
            .join(starts.select("name", "part", "start", "first", "slots"), ["name", "part"])
            .withColumn("at", F.col("start") + F.col("within"))
            .select("row.*", F.get("slots", (block(F.col("at")) - F.col("first")).cast("int")).cast("long").alias("slot"),
                    F.col("at").alias("place")))


def in_mixed_order(documents: DataFrame, **options) -> DataFrame:
    """The documents themselves, sorted into the mix: written out, part after part, they have the target shares."""
    mixed = mix_sources(documents, **options)
    return mixed.sort("slot", "place", "doc_id").select(*(F.col(f"`{c}`") for c in documents.columns))


def source_mix_query(spark, sf_dir: str) -> DataFrame:
    """The slot of every document when small sources are lifted to their size to the power 0.7."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "source", F.length("text").alias("n_chars"), "slot", "place")
