"""Fair interleaving: less than one block away from the target at every slot, and every row kept."""

from __future__ import annotations

from itertools import islice

from hypothesis import given
from hypothesis import strategies as st

from ledgerflow.llm.mixing import in_mixed_order, fair_order, mix_sources, schedule, whole_shares


@given(st.lists(st.floats(0.01, 100), min_size=1, max_size=12))
def test_never_a_block_off(weights):
    share = whole_shares({f"s{k}": w for k, w in enumerate(weights)}, 200)
    assert sum(share.values()) == 200
    done = dict.fromkeys(share, 0)
    for slot, source in enumerate(islice(fair_order(share), 200), 1):
        done[source] += 1
        assert all(abs(done[s] - slot * n / 200) < 1 for s, n in share.items())


@given(st.lists(st.tuples(st.integers(0, 400), st.floats(0.1, 9)), max_size=6))
def test_every_block_has_its_own_slot(sources):
    blocks = {f"s{k}": n for k, (n, _) in enumerate(sources)}
    slots, seen = [], {s: [] for s in blocks}
    for source, own in schedule(blocks, {f"s{k}": w for k, (_, w) in enumerate(sources)}).items():
        slots += own
        seen[source] += range(len(own))
        assert list(own) == sorted(own)
    assert sorted(slots) == list(range(sum(blocks.values())))
    assert all(seen[s] == list(range(n)) for s, n in blocks.items())


def test_the_exact_weights_hold_however_long_the_output():
    weights = {"large": 10 ** 0.7, "rare": 0.002} | {f"s{k}": 1.0 for k in range(19)}
    total, slots = sum(weights.values()), schedule(dict.fromkeys(weights, 10_000), weights)
    end = min(own[-1] for own in slots.values())
    assert end > 25_000
    for s, own in slots.items():
        share = weights[s] / total
        assert all(abs(k - share * slot) < 1 and abs(k + 1 - share * (slot + 1)) < 1 for k, slot in enumerate(own) if slot <= end)


def test_rows(spark):
    rows = [(i, "big" if i % 10 else "small", "x" * 100, i) for i in range(2000)]
    rows += [(None, None, None, 1), (5000, "", "", 2), (5000, "", "", 2), (5001, "long", "y" * 50_000, 3)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, slot long")
    mixed = mix_sources(df, {"big": 3, "small": 1, "gone": 5}, block_characters=1000)
    got = mixed.sort("slot", "place").collect()
    assert mixed.columns == ["doc_id", "source", "text", "slot", "place"]
    assert sorted((str(r["doc_id"]), str(r["source"])) for r in got) == sorted((str(r[0]), str(r[1])) for r in rows)
    both = [r["source"] for r in got if r["source"] in ("big", "small")][:400]
    assert 0.2 < both.count("small") / len(both) < 0.3
    assert in_mixed_order(df).columns == df.columns and in_mixed_order(df).count() == len(rows)
    assert mix_sources(df.limit(0)).collect() == []
