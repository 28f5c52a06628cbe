"""SentencePiece ids and decoded text for whole documents.

A SentencePiece model marks each space with U+2581.  Where no piece holds a
mark after another character, no merge can cross the start of a marked word,
so a text's ids are the ids of its marked words in order.  Each worker keeps a
table of the distinct marked words it has met, segments each of them once, and
joins the ids back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_blocks

MARK = "▁"
_MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: The table starts afresh beyond this many ids, which bounds a worker's memory.
TABLE_IDS = 1 << 22


class WordTable(dict):
    """Marked word -> row number; the ids and decoded text of a row are worked out when it is first met."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.model = model
        self.splits = not any(re.search(f"[^{MARK}]{MARK}", model.id_to_piece(i)) for i in range(model.get_piece_size()))
        self.renew()

    def renew(self) -> None:
        self.clear()
        self.ids, self.decoded, self.first = [self.model.eos_id()], [""], [0, 1]

    def learn(self, words: list[str]) -> None:
        """Segment new marked words in one call, as a call for each would cost more than the work itself."""
        # the library puts a mark before each text, so a word goes in without its first one
        found = self.model.encode([w[1:] if w[0] == MARK else w for w in words], num_threads=1)
        alone = [self.model.piece_to_id(MARK)]  # the library takes the empty text after a lone mark for no word at all
        found = [alone if w == MARK else ids for w, ids in zip(words, found)]
        for word, ids, decoded in zip(words, found, self.model.decode(found, num_threads=1)):
            self.ids += ids
            self.first.append(len(self.ids))
            self.decoded.append(decoded)
            self[word] = len(self.decoded) - 1

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The ids of all texts in a row, the end of each text in them, and the decoded texts."""
        if not self.splits:
            each = [self.model.encode(t) for t in texts]
            ids = [i for x in each for i in (*x, self.model.eos_id())]
            return np.array(ids, np.int32), np.cumsum([len(x) + 1 for x in each]), [self.model.decode(x) for x in each]
        if len(self.ids) > TABLE_IDS:
            self.renew()
        words = [_MARKED_WORD.findall(text) for text in self.model.normalize(texts)]
        if new := {w for own in words for w in own if w not in self}:
            self.learn(list(new))
        rows, ends, decoded = [], [], []
        for own in words:
            own = [self[w] for w in own]
            decoded.append(" ".join([self.decoded[k] for k in own]))
            rows += own
            rows.append(0)
            ends.append(len(rows))
        rows, first = np.array(rows), np.array(self.first)
        count = first[rows + 1] - first[rows]
        total = np.cumsum(count)
        ids = np.array(self.ids, np.int32)[np.arange(total[-1]) + np.repeat(first[rows] - total + count, count)]
        return ids, total[np.array(ends) - 1], decoded


def encode(documents: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int, ending with the end id) and ``decoded``, the text those ids stand for.

    The ids equal the library's own encoding of the whole text without
    sampling.  A null text counts as empty and gives the end id alone.  All
    input columns stay; columns named ``ids`` or ``decoded`` are replaced.
    """
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in documents.columns if c.lower() not in ("ids", "decoded")]
    documents = documents.select(*(F.col(f"`{c}`") for c in kept))
    at = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(sentencepiece.SentencePieceProcessor(model_proto=model.value))
        for batch in batches:
            for first, texts in text_blocks(batch.column(at)):
                ids, ends, decoded = table.encode([t or "" for t in texts])
                listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(texts)).columns, listed, pa.array(decoded, pa.string())],
                                                 [*kept, "ids", "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{fields}, ids array<int>, decoded string")


def encoded_documents_query(spark, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(documents, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
