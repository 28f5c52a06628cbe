"""Removal of lines that recur across documents, by log templates.

As in log parsing, each line falls through a tree of fixed depth: its number of
words, then its leading words.  Numbers are variable fields and left out.  In a
leaf, lines that differ in one field of up to a fifth of their words are one
template with that field left open, such as "Posted by Ann on our site today"
and "Posted by Bob on our site today".  A template that recurs also takes in
the lines that agree with it in most words, wherever they differ.

A template recurs when it stands in enough different documents.  Copies of a
document repeat its lines too: equal texts count once, and edited copies are
known by what else they hold, which is nothing of their own or much the same.
They are left to the duplicate search, which keeps one of them whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _masked_lines(text: Column) -> Column:
    return F.split(F.regexp_replace(text, " ?[0-9]+", ""), "\n")


def _sketch(line: Column) -> Column:
    """The least hash of three words in a row: the same for most edited copies of a line, and rarely for other lines."""
    return _with(F.split(line, " "), lambda own: F.array_min(F.transform(own, lambda word, at: F.xxhash64(
        word, F.get(own, at + 1), F.get(own, at + 2)))))


def _open_forms(line: Column, leading: int, agreement: float) -> Column:
    """Hashes of the line with one field left open, for each place of the field after the leading words.

    Combining the words' hashes by exclusive or takes a field out without hashing the rest again.
    """
    def combined(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))

    def forms(hashes: Column) -> Column:
        words = F.size(hashes)
        width = F.floor(words * (1 - agreement) + 1e-9).cast("int")
        last = F.floor((words - 1) / width).cast("int")
        places = F.sequence(F.least(F.floor(leading / width).cast("int"), last), last)
        return F.when(width > 0, _with(combined(hashes), lambda whole: F.transform(places, lambda k: F.xxhash64(
            words, k, whole.bitwiseXOR(combined(F.slice(hashes, k * width + 1, width)))))))

    return _with(F.transform(F.split(line, " "), lambda word, at: F.xxhash64(word, at)), forms)


def _lines(documents: DataFrame, leading: int, agreement: float) -> DataFrame:
    """One narrow row per line with a letter: its text, place, leaf, length, sketch, and the hashes of the masked line and its open forms."""
    def described(lines: Column) -> Column:
        return F.transform(lines, lambda line, at: F.struct(
            at.alias("at"), (F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words"),
            F.xxhash64(F.substring_index(line, " ", leading)).alias("start"), F.xxhash64(line).alias("line"),
            F.when(line.rlike(r"\p{L}"), _sketch(line)).alias("sketch"),
            _open_forms(line, leading, agreement).alias("forms")))

    return (documents.where("text is not null")
            .select(F.xxhash64("text").alias("text_key"), F.inline(_with(_masked_lines(F.col("text")), described)))
            .where("sketch is not null")
            .select("text_key", "at", F.xxhash64("words", "start").alias("leaf"), "line", "words", "sketch", "forms"))


def _merged(lines: DataFrame, min_documents: int) -> DataFrame:
    """The lines with their ``template``: of rare lines their most frequent open form, if it is frequent enough, else their own hash."""
    common = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("line")
    forms = lines.join(materialize(common, "common_lines"), "line", "left_anti").select("text_key", "at", "line", F.explode("forms").alias("form"))
    shared = materialize(forms.groupBy("form").agg(F.count("*").alias("n"), F.min("line").alias("least"), F.max("line").alias("most"))
                         .where((F.col("n") >= min_documents) & (F.col("least") != F.col("most"))).select("form", "n"), "line_forms")
    best = forms.join(shared, "form").groupBy("text_key", "at").agg(F.max(F.struct("n", "form"))["form"].alias("form"))
    return lines.join(best, ["text_key", "at"], "left").select(
        "text_key", "at", "leaf", F.coalesce("form", "line").alias("template"), "line", "words", "sketch")


def _recurring(lines: DataFrame, min_documents: int, min_variety: float, open_variety: float, own_part: float) -> DataFrame:
    """``leaf`` and ``template`` of the templates that stand in enough different documents."""
    held = lines.groupBy("text_key", "leaf", "template", "line").agg(F.max("words").alias("words"), F.min("sketch").alias("sketch"))

    def frequent(key: str) -> DataFrame:
        counts = held.groupBy("leaf", key).agg(F.count("*").alias("texts")).where(F.col("texts") >= min_documents)
        return materialize(counts.select("leaf", key, F.lit(True).alias(f"frequent_{key}")), f"frequent_{key}s")

    own = F.col("frequent_line").isNull()
    texts = (held.join(frequent("line"), ["leaf", "line"], "left").join(frequent("template"), ["leaf", "template"], "left").groupBy("text_key")
             .agg(F.sum(F.when(own, F.col("words"))).alias("own"), F.sum("words").alias("words"),
                  F.min(F.when(own, F.col("sketch"))).alias("sketch"),
                  F.collect_set(F.when(F.col("frequent_template"), F.struct("leaf", "template", (F.col("template") != F.col("line")).alias("open")))).alias("frequent"))
             .where((F.size("frequent") > 0) & (F.col("own") >= own_part * F.col("words"))))
    return (texts.select("sketch", F.inline("frequent")).groupBy("leaf", "template", "open", "sketch").agg(F.count("*").alias("n"))
            .groupBy("leaf", "template", "open").agg(F.count("*").alias("different"), F.sum("n").alias("n"))
            .where((F.col("n") >= min_documents) & (F.col("different") >= F.when(F.col("open"), open_variety).otherwise(min_variety) * F.col("n")))
            .select("leaf", "template"))


def _templates(documents: DataFrame, lines: DataFrame, recurring: DataFrame) -> DataFrame:
    """For each leaf with recurring templates, their hashes (``known``) and the words of one line of each."""
    seen = (lines.join(recurring, ["leaf", "template"]).groupBy("leaf", "template")
            .agg(F.min(F.struct("text_key", "at")).alias("seen")).select("leaf", "template", "seen.*"))
    texts = documents.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    words = F.split(F.get(_masked_lines(F.col("text")), F.col("at")), " ")
    return (texts.join(seen, "text_key").select("leaf", "template", words.alias("words")).distinct()
            .groupBy("leaf").agg(F.collect_list("template").alias("known"), F.collect_list("words").alias("templates")))


def drop_recurring_lines(documents: DataFrame, min_documents: int = 10, min_variety: float = 0.3, open_variety: float = 0.7,
                         own_part: float = 0.2, leading: int = 2, agreement: float = 0.8) -> DataFrame:
    """The documents without lines of recurring templates; adds ``dropped_lines``.

    All rows and columns stay (a column named ``dropped_lines`` is replaced);
    only ``text`` changes.  A line belongs to a template of its leaf if at least
    ``agreement`` of their words are the same, place by place.  No line of a template
    has to recur word for word, if all differ in the same field.  A template
    recurs if it stands in ``min_documents`` or more different documents,
    however short it is and however many exact copies they have.  A document
    counts if at least ``own_part`` of its words are in lines that few others
    hold.  Where fewer than ``min_variety`` of these documents differ in those
    lines, they are edited copies, and the line stays; for lines that differ in a
    field, as those of edited copies do, the limit is ``open_variety``.  Lines without a letter
    are kept.  A null text stays null, and a document that has only
    recurring lines keeps an empty text.
    """
    names = [c for c in documents.columns if c.lower() != "dropped_lines"]
    lines = materialize(_merged(materialize(_lines(documents, leading, agreement), "lines"), min_documents), "merged_lines")
    recurring = materialize(_recurring(lines, min_documents, min_variety, open_variety, own_part), "recurring_lines")
    leaves = materialize(_templates(documents, lines, recurring), "line_templates")
    known = F.array_contains("known", F.col("template"))
    hits = (lines.join(leaves, "leaf").groupBy("text_key")
            .agg(F.collect_set(F.when(known, F.col("at"))).alias("gone"),
                 F.collect_set(F.when(~known, F.struct("at", "templates"))).alias("open")))

    def agrees(masked: Column, line: Column) -> Column:
        return _with(F.split(F.get(masked, line["at"]), " "), lambda words: F.exists(line["templates"], lambda t: F.aggregate(
            F.zip_with(t, words, lambda a, b: (a == b).cast("int")), F.lit(0), lambda x, y: x + y) >= agreement * F.size(words)))

    rows = (documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.xxhash64("text").alias("text_key"))
            .join(hits, "text_key", "left"))
    more = F.when(F.size("open") > 0, _with(_masked_lines(F.col("row.text")), lambda masked: F.transform(
        F.filter("open", lambda line: agrees(masked, line)), lambda line: line["at"]))).otherwise(F.array().cast("array<int>"))
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, at: ~F.array_contains("gone", at)), "\n")
    return (rows.withColumn("gone", F.when(F.col("gone").isNotNull(), F.concat("gone", more)))
            .select(*(F.when(F.size("gone") > 0, left).otherwise(F.col("row.text")).alias(c) if c == "text"
                      else F.col(f"row.`{c}`") for c in names),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("dropped_lines")))


def recurring_lines_query(spark, sf_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(documents)
