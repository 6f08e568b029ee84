"""Money trails and paired tests against brute force over made-up rows, and against reference SQL."""

import random

import numpy as np
import pytest

from tests.oracle import compare
from txnrisk.operators.significance import paired_difference
from txnrisk.plans import investigations

PAYMENTS = "payer string, payee string, step int, amount double, fraud boolean"


def test_trail_follows_long_chains(spark):
    """Made-up accounts: a chain of 12, a payment of the same step, one too early, and a cycle."""
    rows = [(f"c{i}", f"c{i + 1}", i + 1, 10.0, i == 0) for i in range(12)]
    rows += [("c1", "same", 1, 5.0, False), ("c5", "early", 2, 5.0, False), ("c12", "c3", 20, 7.5, False), ("x", "y", 30, 1.0, False)]
    found = {r.account: r for r in investigations.money_trail(spark.createDataFrame(rows, PAYMENTS)).collect()}
    assert {a: r.reached_step for a, r in found.items()} == {f"c{i + 1}": i + 1 for i in range(12)}
    assert [a for a, r in found.items() if r.direct] == ["c1"]
    assert (found["c12"].passed_on, found["c12"].passed_on_amount, found["c12"].recipients) == (1, 7.5, 1)
    assert found["c5"].passed_on == 1 and investigations.money_trail(spark.createDataFrame([], PAYMENTS)).count() == 0


def test_trail_equals_brute_force(spark):
    draw = random.Random(3)
    names = [f"n{i}" for i in range(60)]
    rows = [(draw.choice(names), draw.choice([*names, None]), draw.randint(1, 40), draw.randint(1, 900) / 100, draw.random() < 0.02)
            for _ in range(150)]
    reached = {}
    for payer, payee, step, _, fraud in sorted(rows, key=lambda r: r[2]):
        if payee and (fraud or reached.get(payer, step) < step):
            reached.setdefault(payee, step)
    found = investigations.money_trail(spark.createDataFrame(rows, PAYMENTS)).collect()
    assert {r.account: r.reached_step for r in found} == reached
    for r in found:
        own = [p for p in rows if p[0] == r.account and p[2] > r.reached_step]
        assert r.passed_on == len(own) and abs(r.passed_on_amount - sum(p[3] for p in own)) < 1e-9
        assert r.recipients == len({p[1] for p in own} - {None})


def test_paired_difference_equals_brute_force(spark):
    draw = np.random.default_rng(6)
    rows = []
    for group, size in (("many", 120), ("few", 3), ("same", 40)):
        fraud = np.arange(size) % 3 == 0
        a = np.round(draw.normal(fraud, 1), 1)
        b = a if group == "same" else np.round(draw.normal(fraud * 0.3, 1), 1)
        rows += [(group, bool(f), float(x), float(y), bool((x > 0.5) == f), bool((y > 0.5) == f)) for f, x, y in zip(fraud, a, b)]
    frame = spark.createDataFrame(rows, "g string, fraud boolean, score_a double, score_b double, right_a boolean, right_b boolean")
    found = {r.g: r for r in paired_difference(frame, ["g"]).collect()}
    own = [r for r in rows if r[0] == "many"]
    fraud = np.array([r[1] for r in own])
    wins = [(s[fraud][:, None] > s[~fraud]) + (s[fraud][:, None] == s[~fraud]) / 2 for s in (np.array([r[k] for r in own]) for k in (2, 3))]
    moved = wins[0] - wins[1]
    error = np.sqrt(moved.mean(1).var(ddof=1) / fraud.sum() + moved.mean(0).var(ddof=1) / (~fraud).sum())
    many = found["many"]
    assert np.allclose([many.auc_a, many.auc_b, many.std_error, many.z], [wins[0].mean(), wins[1].mean(), error, moved.mean() / error])
    assert many.only_a_right == sum(r[4] and not r[5] for r in own) and (many.n, many.n_fraud) == (120, 40)
    assert found["few"].auc_a is None and found["few"].z is None and found["few"].n == 3
    assert found["same"].std_error == 0 and found["same"].z is None and found["same"].auc_a == found["same"].auc_b


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (investigations.fraud_money_trail, investigations.FRAUD_MONEY_TRAIL_SQL),
    (investigations.run_significance_test, investigations.RUN_SIGNIFICANCE_TEST_SQL),
])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    ok, message = compare(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")
    assert ok, message
