"""Ids and decoded text against the library's own."""

from __future__ import annotations

import os

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.pieces import WordTable, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
table = WordTable(model)
ODD = ["", " ", "  ", "a ", " a", "a  b", "\n", "a\n\nb\t c", "▁", "a▁b", "　x", "日本語 テスト", "\U0001f600 ok",
       "</s> <s> <unk>", "x" * 5000, " " * 40 + "y", "\x00 \x01", "é ﻿", "<0x0A> a"]


def check(text):
    ids, ends, decoded = table.encode([text])
    expected = model.encode(text) + [model.eos_id()]
    assert ids.tolist() == expected and ends.tolist() == [len(expected)]
    assert decoded == [model.decode(expected)]


def test_odd_texts():
    for text in ODD:
        check(text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n▁ab,.é")), max_size=40))
def test_any_text(text):
    check(text)


def test_rows(spark):
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, None])]
    df = spark.createDataFrame(rows, "n long, text string, ids string")
    got = encode(df, MODEL).collect()
    assert {r["n"]: list(r["ids"]) for r in got} == {i: model.encode(t or "") + [2] for i, t, _ in rows}
    assert encode(df.limit(0), MODEL).collect() == []
