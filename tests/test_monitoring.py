"""Cost thresholds and drift against brute force over made-up rows."""

import random

import numpy as np

from txnrisk.plans.monitoring import cost_thresholds, drift


def test_cheapest_threshold(spark):
    draw = random.Random(1)
    rows = [(run, draw.randint(0, 8) / 8, draw.choice([0, 0, 0, 500, 2500])) for run in (1, 2) for _ in range(60)]
    rows += [(3, 0.5, 0), (4, 0.5, 1000), (4, 0.25, 0)]
    found = cost_thresholds(spark.createDataFrame(rows, "experiment_id long, score double, missed long"), 1000)
    for row in found.collect():
        own = [(s, m) for run, s, m in rows if run == row.experiment_id]
        costs = {t: sum(1000 if s >= t else m for s, m in own) for t in [np.inf, *{s for s, _ in own}]}
        best = max(t for t, cost in costs.items() if cost == min(costs.values()))
        assert row.val_cents == costs[best] and row.threshold == (None if best == np.inf else best)
    assert found.count() == 4


def test_drift_equals_distribution_distance(spark):
    draw = np.random.default_rng(2)
    rows = [(int(w), float(round(draw.normal(w, 2), 1)), "ab"[int(draw.random() < 0.2 * w)]) for w in draw.integers(1, 4, 900)]
    found = {(r.week, r.column_name): r for r in drift(
        spark.createDataFrame(rows, "week int, amount double, type string"), "week", ["amount"], ["type"]).collect()}
    values = {w: np.array([a for k, a, _ in rows if k == w]) for w in (1, 2, 3)}
    share = {w: np.mean([t == "a" for k, _, t in rows if k == w]) for w in (1, 2, 3)}
    assert set(found) == {(w, c) for w in (2, 3) for c in ("amount", "type")}
    for w in (2, 3):
        gaps = [abs((values[w] <= x).mean() - (values[1] <= x).mean()) for x in np.concatenate(list(values.values()))]
        assert abs(found[w, "amount"].distance - max(gaps)) < 1e-12 and found[w, "amount"].n == len(values[w])
        assert abs(found[w, "type"].distance - abs(share[w] - share[1])) < 1e-12
