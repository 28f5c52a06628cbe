"""Languages told apart by compression: made-up languages, odd rows, and accuracy on held-out documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.llm.language import document_languages_query, held_out, learn_languages, predict_language


def test_odd_rows_and_margins(spark):
    pick = random.Random(3)
    say = {"aa": "kora mita lone paru sevi".split(), "bb": "zwix qurk blyth fjord gnost".split()}
    rows = [(lang, " ".join(pick.choices(words, k=60))) for lang, words in say.items() for _ in range(30)]
    rows += [(None, "nothing"), ("cc", None), ("cc", "123 ...")]
    learned = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert set(learned) == {"aa", "bb"}
    texts = [" ".join(pick.choices(say["aa"], k=40)), " ".join(pick.choices(say["bb"], k=40000)), None, "", "12 !? ² ½ ⅷ\n"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "n int, text string, score int")
    got = {r["n"]: r for r in predict_language(df, learned).collect()}
    assert [got[i]["lang_pred"] for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert [got[i]["rejected"] for i in range(5)] == [False, False, True, True, True]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert predict_language(df.limit(0), learned).collect() == []


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages_query(spark, sf001).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 150
    assert sum(r["lang_pred"] == r["lang"] for r in rows) / len(rows) > 0.95


def test_a_language_left_out_is_rejected(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) >= 400")
    held = held_out(F.col("doc_id"))
    for out in ("es", "fr"):
        learned = learn_languages(documents.where(~held & (F.col("lang") != out)))
        rows = predict_language(documents.where(held), learned).select("lang", "rejected").collect()
        unknown, known = ([r["rejected"] for r in rows if (r["lang"] == out) == left] for left in (True, False))
        assert len(unknown) > 5 and sum(unknown) >= 0.9 * len(unknown) and sum(known) <= 0.05 * len(known)
