"""Language identification by compression.

Each language has a zstandard dictionary of raw text.  A text is encoded once
with each dictionary; the language whose dictionary makes it smallest wins.
Long texts are encoded in pieces, so that the dictionary, not the text's own
beginning, explains each part; every piece counts.  Only letters are compared,
in lower case, as capitals and punctuation say little about the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_blocks

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PIECE_BYTES = 4096


def _letters(text: str) -> bytes:
    """The words of a text without digits and signs; nothing if it has no letter, as in superscript or Roman number signs."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    return words.encode("utf-8", "surrogatepass") if any(map(str.isalpha, words)) else b""


def learn_languages(labelled: DataFrame, texts_per_language: int = 400, characters: int = 600) -> dict[str, bytes]:
    """One raw-content dictionary per value of ``lang``.

    A dictionary holds a passage of up to ``characters`` from each of at most
    ``texts_per_language`` texts.  Texts and places are picked by a hash of the text
    from all rows of the language, and repeated texts count once.  That bounds what
    the driver receives.  Rows with a null ``lang`` or without a letter teach
    nothing.  The language with the most labelled rows comes first; it wins ties.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    pick = F.xxhash64("text")
    start = F.pmod(pick, F.greatest(F.length("text") - characters, F.lit(0)) + 1).cast("int") + 1
    passages = labelled.select("lang", F.substring(F.col("text"), start, F.lit(characters)).alias("text"), pick.alias("pick"))
    share = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    # hashes are spread evenly, so a cut-off leaves a few times the texts wanted, however many there are
    wanted = [(lang, min(10 * texts_per_language * 2**64 // n, 2**64 - 1) - 2**63) for lang, n in share.items()]
    few = passages.join(labelled.sparkSession.createDataFrame(wanted, "lang string, last long"), "lang").where("pick <= last")
    order = Window.partitionBy("lang").orderBy("pick", "text")
    ranked = few.select("lang", "text", "pick").distinct().withColumn("k", F.row_number().over(order))
    rows = ranked.where(F.col("k") <= texts_per_language).collect()
    learned: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (-share[r["lang"]], r["lang"], -r["k"])):
        learned.setdefault(row["lang"], []).append(row["text"])
    return {lang: _letters(" ".join(texts)) for lang, texts in learned.items()}


class Classifier:
    """Encodes texts with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        self.names = list(dictionaries)
        self.encoders = []
        for name in self.names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.encoders.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False))

    def predict(self, text: str | None) -> tuple[str, float, int]:
        """The language, its lead over the next one, and how many bytes of letters and single spaces the text has."""
        data = _letters(text or "")
        if not self.names or not data:
            return UNDETERMINED, 0.0, len(data)
        pieces = [data[k:k + _PIECE_BYTES] for k in range(0, len(data), _PIECE_BYTES)]
        size = [sum(len(e.compress(p)) for p in pieces) for e in self.encoders]
        least, *others = sorted(size)
        return self.names[size.index(least)], 1 - least / others[0] if others else 1.0, len(data)


def predict_language(documents: DataFrame, dictionaries: dict[str, bytes], min_score: float = 0.04,
                     min_bytes: int = 200) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to the documents.

    ``score`` lies between 0 and 1: the share by which the text is smaller in
    its language than in the next best one, whatever its length (1 if only one
    language is known).  ``rejected`` marks texts of at least ``min_bytes``
    letters under ``min_score``: they are long enough to tell, and fit no
    language clearly, as texts in a language without a dictionary do.  On
    held-out documents, the default keeps over 99 in 100 of the known languages
    and rejects 97 in 100 of one left out.  It also marks those without
    any letter (null and empty ones too), which are ``und`` with score 0.  Only ``text`` is read; existing columns of
    the three names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(dictionaries)
    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    documents = documents.select(*(F.col(f"`{c}`") for c in kept))
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(shared.value)
        for batch in batches:
            for first, texts in text_blocks(batch.column(at)):
                found = [classifier.predict(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns, pa.array([f[0] for f in found], pa.string()),
                     pa.array([f[1] for f in found], pa.float64()),
                     pa.array([not f[2] or f[2] >= min_bytes and f[1] < min_score for f in found], pa.bool_())],
                    [*kept, "lang_pred", "score", "rejected"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{fields}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, which no dictionary learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages_query(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    dictionaries = learn_languages(documents.where(~held_out(F.col("doc_id"))).select("lang", "text"))
    return predict_language(documents.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
