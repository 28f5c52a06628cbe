from collections import Counter

from hypothesis import given, settings, strategies as st

from ledgerflow.llm.spelling import letter_runs, near_words, spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other, tried out."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words: list[str], ratio: int) -> dict:
    n = {w: c for w, c in Counter(words).items() if c >= 2}
    form = {}
    for w in n:
        best = min((x for x in n if near(w, x)), key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], sum(near(w, x) for x in n), n.get(form[w])) for w in n}


def found(spark, words, ratio=10):
    rows = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), 1, 2, ratio).collect()
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_same_as_comparing_all_pairs(spark):
    words = []
    for k, w in enumerate(["letters", "lettters", "leters", "lettets", "kettets", "ettets", "straße", "strasse", "stra\U0001f600e",
                           "aaaaaaa", "aaaaaaaa", "abcdefg", "bacdefg", "a", "b", "ab"]):
        words += [w] * [2, 3, 40, 500, 2][k % 5]
    assert found(spark, words, 2) == expected(words, 2)


def test_chains_end_at_the_most_frequent_word(spark):
    words = ["letters"] * 400 + ["lettters"] * 40 + ["letttters"] * 4 + ["single"] + [None] * 3
    got = found(spark, words)
    assert got["letttters"] == ("lettters", "letters", 4, 1, 40) and got["letters"][:2] == (None, "letters")
    assert "single" not in got and None not in got
    assert found(spark, []) == {}


@settings(max_examples=5, deadline=None)
@given(st.sets(st.text("abcé\U0001f600", min_size=1, max_size=8), min_size=2, max_size=60))
def test_no_near_pair_is_missed(spark, words):
    pairs = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert len(pairs) == len({frozenset((r.a, r.b)) for r in pairs})
    assert {frozenset((r.a, r.b)) for r in pairs} == {frozenset((a, b)) for a in words for b in words if near(a, b)}


def test_runs_of_letters(spark):
    rows = [(1, "Straßenbahn, ÀÉÎÕÜab123Letters short"), (2, None), (3, "")]
    got = letter_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.word) for r in got} == {(1, "straßenbahn"), (1, "ÀÉÎÕÜab"), (1, "letters")}
