"""Recurring lines on small texts made up for the test."""

from __future__ import annotations

from ledgerflow.llm.lines import drop_recurring_lines

NAMES = "Ann Bob Cat Dan Eve Fay Gus Hal Ida Jim Kim Lee".split()


def test_templates_go_and_copies_stay(spark):
    rows = [(i, f"Story {name} begins here and now.\nPosted by the user number {i} on day {i} of our year\nThe end of {name} came.\n{name}", "x")
            for i, name in enumerate(NAMES)]
    rows += [(100 + i, "A text that is copied often.\nIts second line is copied too.\nAnd so is its third.", "x") for i in range(40)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "Posted by the member number 7 on day 9 of our year", "x"), (203, "\n\n", "x"),
             (204, "word " * 100_000, "x"), (205, "Posted by the staff number 7 on night 9 of their month", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = {r["doc_id"]: r for r in drop_recurring_lines(df).collect()}
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "text", "line", "dropped_lines"}
    for i, name in enumerate(NAMES):
        assert got[i]["text"].split("\n")[-1] == name and "Posted" not in got[i]["text"]
    unchanged = [r for r in rows if r[0] >= 100 and r[0] != 202]
    assert [got[r[0]]["text"] for r in unchanged] == [r[1] for r in unchanged]
    assert got[202]["text"] == "" and got[202]["dropped_lines"] == 1
    assert drop_recurring_lines(df.limit(0)).collect() == []


def test_blocks_of_lines_beside_many_copies(spark):
    footer = "Read more stories on our site\nAll rights are reserved here\nContact us"
    own = [" ".join(f"{name}{other}" for other in NAMES) for name in NAMES]
    rows = [(i, f"{text}\n{footer}") for i, text in enumerate(own)] + [(100 + i, f"{own[0]}\n{footer}") for i in range(200)]
    words = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "stuvwxyz").split()
    edited = [" ".join([*words[:k], "changed", *words[k + 1:]]) for k in range(len(words))]
    rows += [(1000 + k, f"This line opens every edited copy\n{text}") for k, text in enumerate(edited)]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(own))] == own and got[150] == own[0]
    assert all(got[i] == text for i, text in rows if i >= 1000)


def test_lines_that_never_recur_word_for_word(spark):
    own = [" ".join(f"{name}{other}" for other in NAMES) for name in NAMES]
    rows = [(i, f"Posted by {name} on our site today\n{own[i]}\nShort line {name}") for i, name in enumerate(NAMES)]
    rows += [(100 + i, f"Some words differ {name} in {name} many {name} places\n{own[i][::-1]}") for i, name in enumerate(NAMES)]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == f"{own[i]}\nShort line {name}" for i, name in enumerate(NAMES))
    assert all(got[i] == text for i, text in rows if i >= 100)
