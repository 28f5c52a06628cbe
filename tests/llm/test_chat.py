"""Chat formatting: exact round trips, spans under other templates, and rewritten history.

All turns are made up for the test.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.chat import format_conversations, marked_turns, read_marked_turns, turn_spans, unescape

ODD = st.text(st.sampled_from("<|\\im_startend>\n ab"), max_size=25)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(ODD, ODD), max_size=40))
def test_spans_hold_exactly_the_text(turns):
    text, spans = turn_spans(turns, marked_turns)
    assert text == marked_turns(turns)
    assert [unescape(text[a:b]) for a, b in spans] == [t for _, t in turns]


def test_rewritten_history_is_flagged(spark):
    def counts(turns):
        return f"{len(turns)} turns:" + "".join(t for _, t in turns)

    def header(turns):
        return "begin " + "".join(f"[{r}] {t};" for r, t in turns)

    turns = [("user", "aa"), ("assistant", "a;a")]
    assert turn_spans(turns, counts) is None
    text, spans = turn_spans(turns, header)
    assert [text[a:b] for a, b in spans] == ["aa", "a;a"]
    rows = spark.createDataFrame([(1, k, *t) for k, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    assert format_conversations(rows, counts).first()["rewrites_history"]


def test_round_trip_of_odd_rows(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|x"),
            (2, None, None, "a"), (None, 0, "assistant", ""), (3, 0, "us\ner\\n", "<|im_end|>\n")]
    rows += [(4, k, "assistant", f"t{k}") for k in range(100)] + [(5, 0, "user", "same")] * 2
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r["conv_id"]: r for r in read_marked_turns(format_conversations(df)).collect()}
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {k: [tuple(t) for t in r["turns"]] for k, r in got.items()} == expected
    assert {k: r["loss_text"] for k, r in got.items()} == {
        k: "".join(t for role, t in own if role == "assistant") for k, own in expected.items()}
    assert format_conversations(df.limit(0)).collect() == []


def test_templates_that_look_back_far():
    # the turns are made up for the test
    turns = [("user", f"question {k}") for k in range(40)]

    def numbered(turns):
        return "".join(f"{k}. {role}: {text}\n" for k, (role, text) in enumerate(turns, 1))

    text, spans = turn_spans(turns, numbered)
    assert text == numbered(turns) and [text[a:b] for a, b in spans] == [t for _, t in turns]
    assert turn_spans(turns, lambda turns: f"{len(turns) > 30}" + numbered(turns)) is None
