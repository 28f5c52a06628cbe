"""Removal of word sequences that an earlier document already holds.

A window is a run of ``length`` consecutive words of one document.  A word is
removed where it lies in a window whose words also form a window of a document
with a smaller ``doc_id``; windows are judged on the texts as given.

Most windows of a corpus occur once, so grouping all of them would shuffle far
more than the text itself.  Each task therefore first counts its windows in a
count-min sketch; the merged sketches never underestimate, and only windows
estimated to occur at least twice are grouped exactly.  The sketch has a fixed
size.  In a corpus with many more windows than cells, more single windows pass
the estimate and are grouped as well: that costs time, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import hash_runs, hash_words, text_blocks
from ledgerflow.session import materialize

#: Two rows of 2**29 cells, one bit each once merged: 128 MB in a worker's memory,
#: and less on disk and on the wire, where the slices travel compressed.
CELL_BITS = 29
#: Cells of a row are merged in slices of this many, each by one task.
SLICE_BITS = 23
#: A task hands on its counts after so many windows, which bounds its memory.
WINDOWS_PER_SKETCH = 1 << 21


def _cells(value: np.ndarray, row: int) -> np.ndarray:
    return (value >> np.uint64(32 * row)).astype(np.uint32) & np.uint32(2**CELL_BITS - 1)


def _pack(cells: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Sorted cells as compressed differences, by slice."""
    cells.sort()
    cuts = np.searchsorted(cells, np.arange(0, 2**CELL_BITS + 1, 2**SLICE_BITS))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            step = np.diff(cells[a:b], prepend=np.uint32(k << SLICE_BITS))
            narrow = step.max() < 2**16
            body = zstandard.compress(step.astype(np.uint16 if narrow else np.uint32).tobytes(), 1)
            yield k, (b"\x02" if narrow else b"\x04") + body


def _unpack(packed: bytes) -> np.ndarray:
    step = np.frombuffer(zstandard.decompress(packed[1:]), np.uint16 if packed[0] == 2 else np.uint32)
    return np.cumsum(step, dtype=np.int64)


def _sketch_tasks(length: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            value = np.concatenate(held)
            rows = [(row, k, body) for row in (0, 1) for k, body in _pack(_cells(value, row))]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary()))],
                ["row", "slice", "cells"])

        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                held.append(hash_runs(hash_words(texts), length)[1])
                size += len(held[-1])
                if size >= WINDOWS_PER_SKETCH:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()
    return sketch


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice, one bit for each cell that was counted twice or more; rows come sorted by slice."""
    key, seen, twice = None, None, None

    def bits():
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()),
             pa.array([zstandard.compress(np.packbits(twice, bitorder="little").tobytes(), 3)], pa.binary())],
            ["row", "slice", "cells"])

    for batch in batches:
        for row, part, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if key != (row, part):
                if key:
                    yield bits()
                key, seen, twice = (row, part), np.zeros(2**SLICE_BITS, bool), np.zeros(2**SLICE_BITS, bool)
            cells = _unpack(packed)
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            twice[cells[seen[cells]]] = True
            seen[cells] = True
    if key:
        yield bits()


def repeated_cells(documents: DataFrame, length: int) -> list[tuple[int, int, bytes]]:
    """The merged sketch, in compressed slices: one bit per cell that two or more windows fall into."""
    slices = (documents.select("text").mapInArrow(_sketch_tasks(length), "row int, slice int, cells binary")
              .repartition("row", "slice").sortWithinPartitions("row", "slice")
              .mapInArrow(_merge_slices, "row int, slice int, cells binary"))
    return [(r["row"], r["slice"], bytes(r["cells"])) for r in materialize(slices, "window_sketch").toLocalIterator()]


def _open_sketch(slices: list[tuple[int, int, bytes]]) -> np.ndarray:
    bits = np.zeros((2, 2**CELL_BITS // 8), np.uint8)
    width = 2**SLICE_BITS // 8
    for row, part, packed in slices:
        bits[row, part * width:(part + 1) * width] = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return bits


def _ranges(at: np.ndarray) -> bytes:
    """Sorted positions as (first, last) pairs of 4-byte integers, one for each run without a gap."""
    cut = np.flatnonzero(np.diff(at) > 1)
    return np.stack([at[np.concatenate([[0], cut + 1])], at[np.concatenate([cut, [len(at) - 1]])]], 1).astype("<i4").tobytes()


_FOUND = "h1 long, h2 long, doc_id long, version int, at int, ranges binary"
_FOUND_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())


def _candidate_tasks(length: int, sketch):
    """Windows estimated to be repeated.

    Of equal windows in one batch, only those of the smallest ``doc_id`` need
    to be compared with other tasks.  The rest are settled here and leave as
    ranges, so a passage that a third of all documents share sends a row for
    each batch instead of one for each document.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _open_sketch(sketch.value)
        for batch in batches:
            known = batch.filter(pc.is_valid(batch.column(0)))
            ids = known.column(0).to_numpy()
            versions, held = known.column(1).to_numpy(), []
            for first, texts in text_blocks(known.column(2)):
                words = hash_words(texts)
                at, value = hash_runs(words, length)
                keep = np.ones(len(at), bool)
                for row in (0, 1):
                    cell = _cells(value, row)
                    keep &= (bits[row][cell >> np.uint32(3)] >> (cell & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
                kept = np.flatnonzero(keep)
                second = hash_runs(words, length, seed=1)[1]
                held.append((value[kept], second[kept], words.text[at[kept]] + first,
                             at[kept] - words.first[words.text[at[kept]]]))
            if not held or not sum(len(h[0]) for h in held):
                continue
            h1, h2, doc, at = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((ids[doc], h2, h1))
            h1, h2, doc, at = h1[order], h2[order], doc[order], at[order]
            new = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
            smallest = ids[doc[np.flatnonzero(new)]][np.cumsum(new) - 1]
            ask = ids[doc] == smallest
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(
                    (h1[ask].view(np.int64), h2[ask].view(np.int64), ids[doc[ask]], versions[doc[ask]], at[ask],
                     [None] * int(ask.sum())), _FOUND_TYPES)], ["h1", "h2", "doc_id", "version", "at", "ranges"])
            doc, at = doc[~ask], at[~ask]
            order = np.lexsort((at, doc))
            doc, at = doc[order], at[order]
            cuts = np.flatnonzero(np.diff(doc)) + 1
            owners = doc[np.concatenate([[0], cuts])] if len(doc) else doc
            spread = np.arange(len(owners), dtype=np.int64) + int(h1[0].view(np.int64) >> 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(
                    (spread, ids[owners], ids[owners], versions[owners], np.zeros(len(owners), np.int32),
                     [_ranges(x) for x in np.split(at, cuts)] if len(doc) else []), _FOUND_TYPES)],
                ["h1", "h2", "doc_id", "version", "at", "ranges"])
    return find


def _kept_tasks(length: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                words = hash_words([text])
                n = len(words.start)
                change = np.zeros(n + 1, np.int32)
                if found:
                    at = np.array(found)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                for packed in ranges or ():
                    span = np.frombuffer(packed, "<i4").reshape(-1, 2)
                    np.add.at(change, span[:, 0], 1)
                    np.add.at(change, span[:, 1] + length, -1)
                stay = np.flatnonzero(np.cumsum(change[:n]) == 0)
                parts = [words.data[a:b] for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist())]
                rows.append((doc_id, n, n - len(stay), b" ".join(parts).decode("utf-8", "surrogatepass")))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    ["doc_id", "n_words", "n_removed", "kept"])
    return keep


def drop_repeated_windows(documents: DataFrame, length: int = 13) -> DataFrame:
    """Remove the words of every window that a document with a smaller ``doc_id`` also holds.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space.  Words are runs of anything but ASCII
    white space.  A null text counts as empty.  Rows with the same ``doc_id``
    remove nothing from each other, and a row without ``doc_id`` neither loses
    words nor makes others lose any, as it has no place in the order.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.hash("text").alias("version"), "text")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, length))
    found = docs.mapInArrow(_candidate_tasks(length, sketch), _FOUND)
    same = Window.partitionBy("h1", "h2")
    repeats = (found.withColumn("first_id", F.min("doc_id").over(same))
               .where("ranges is not null or doc_id > first_id")
               .groupBy("doc_id", "version")
               .agg(F.collect_list(F.when(F.col("ranges").isNull(), F.col("at"))).alias("found"),
                    F.collect_list("ranges").alias("ranges")))
    return (docs.join(repeats, ["doc_id", "version"], "left").select("doc_id", "text", "found", "ranges")
            .mapInArrow(_kept_tasks(length), "doc_id long, n_words long, n_removed long, kept string"))


def repeated_windows_query(spark, sf_dir: str) -> DataFrame:
    """Every document without the 13-word windows that an earlier document holds, as counts and a digest."""
    kept = drop_repeated_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
