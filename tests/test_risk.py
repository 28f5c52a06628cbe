"""The learned risk score against a brute-force computation on small made-up transactions."""

from __future__ import annotations

import datetime as dt
import math

from ledgerflow.plans import risk


def _brute_force(rows, train_before, w):
    train = [(c, math.log1p(abs(a))) for (_, c, a, t) in rows if t < train_before]
    xs = [x for _, x in train]
    g_mean = sum(xs) / len(xs)
    g_var = sum((x - g_mean) ** 2 for x in xs) / len(xs)
    cards = {c for c, _ in train}
    own = {c: [x for cc, x in train if cc == c] for c in cards}
    means = {c: sum(v) / len(v) for c, v in own.items()}
    within = sum(sum((x - means[c]) ** 2 for x in v) for c, v in own.items()) / len(xs)
    between = sum((m - g_mean) ** 2 for m in means.values()) / len(means)
    k = within / between
    scores = {}
    for i, c, a, _ in rows:
        if c in own:
            n, m = len(own[c]), means[c]
            v = sum((x - m) ** 2 for x in own[c]) / n
            mean = (n * m + k * g_mean) / (n + k)
            var = (n * v + w * within) / (n + w)
        else:
            mean, var = g_mean, g_var
        scores[i] = (math.log1p(abs(a)) - mean) / math.sqrt(var)
    return scores


def test_scores_match_brute_force_and_flag_planted_outlier(spark):
    # Made-up card activity: card 1 spends about 50, card 2 about 20,000, card 3 has no history.
    base = dt.datetime(2024, 6, 1)
    rows = [(i, 1, 40.0 + (i % 7) * 5, base + dt.timedelta(days=i)) for i in range(1, 40)]
    rows += [(100 + i, 2, 18000.0 + (i % 5) * 900, base + dt.timedelta(days=i)) for i in range(1, 40)]
    after = dt.datetime(2025, 2, 1)
    rows += [(500, 1, 25000.0, after), (501, 2, 21000.0, after), (502, 3, 60.0, after), (503, 1, 55.0, after)]
    tx = spark.createDataFrame(
        [(i, c, a, t, a > 15000, False) for i, c, a, t in rows],
        "id bigint, from_card_id bigint, amount double, created_at timestamp_ntz, "
        "exceeds_transaction_threshold boolean, exceeds_card_limit boolean")
    got = {r.id: r for r in risk.learned_transaction_risk(tx, dt.datetime(2025, 1, 1)).collect()}
    expected = _brute_force(rows, dt.datetime(2025, 1, 1), risk.PRIOR_WEIGHT)
    for i, score in expected.items():
        assert math.isclose(got[i].risk_score, score, rel_tol=1e-9, abs_tol=1e-9)
    assert got[500].risk_flag and got[500].rule_flag
    assert not got[501].risk_flag and got[501].rule_flag
    assert not got[503].risk_flag
    assert got[502].history == 0
