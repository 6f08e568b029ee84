"""Feature operators on small literal frames, including odd rows."""

import math

from pyspark.sql import functions as F

from txnrisk.functions import features as FX
from txnrisk.operators.deciles import add_amount_decile, apply_decile_cuts, fit_decile_cuts
from txnrisk.operators.history import add_account_history


def test_card_night_flag(spark):
    df = spark.createDataFrame([(0.0,), (12 * 3600.0,), (23 * 3600.0,), (86400.0 + 3600,)], "Time double")
    rows = FX.card_temporal(df).orderBy("Time").collect()
    assert [r.is_night for r in rows] == [1, 0, 1, 1]
    assert [r.hour_of_day for r in rows] == [0, 12, 23, 1]
    assert math.isclose(rows[0].time_cos, 1.0)


def test_wallet_days_and_weekend(spark):
    df = spark.createDataFrame([(s,) for s in [1, 23, 24, 47, 48, 5 * 24, 6 * 24, 7 * 24]], "step int")
    rows = FX.wallet_temporal(df).orderBy("step").collect()
    assert [r.day_of_month for r in rows] == [1, 1, 2, 2, 3, 6, 7, 8]
    assert [r.is_weekend for r in rows] == [0, 0, 0, 0, 0, 1, 1, 0]


def test_round_amounts(spark):
    df = spark.createDataFrame([(10.0,), (15.0,), (100.0,), (1234.0,), (0.0,)], "amount double")
    got = {r.amount: (r.amount_is_round, r.amount_is_zero) for r in FX.amount_flags(df, "amount").collect()}
    assert got == {10.0: (1, 0), 15.0: (0, 0), 100.0: (1, 0), 1234.0: (0, 0), 0.0: (0, 1)}


def test_balance_flags(spark):
    df = spark.createDataFrame(
        [(1000.0, 900.0, 100.0), (1000.0, 500.0, 100.0), (500.0, 0.0, 500.0)],
        "oldbalanceOrg double, newbalanceOrig double, amount double",
    )
    rows = FX.balance(df).orderBy("newbalanceOrig").collect()
    assert [(r.balance_change, r.is_zero_origin_after, r.balance_mismatch) for r in rows] == [
        (-500.0, 1, 0),
        (-500.0, 0, 1),
        (-100.0, 0, 0),
    ]


def test_deciles_of_one_to_hundred(spark):
    df = spark.createDataFrame([(float(a),) for a in range(1, 101)], "amount double")
    got = {r.amount: r.amount_decile for r in add_amount_decile(df, "amount").collect()}
    assert all(got[a] == 0 for a in range(1, 10))
    assert all(got[a] == a // 10 for a in range(10, 90))
    assert all(got[a] == 9 for a in range(90, 101))


def test_ties_share_a_decile(spark):
    df = spark.createDataFrame([(5.0,)] * 7 + [(1.0,), (9.0,), (9.0,)], "amount double")
    got = add_amount_decile(df, "amount").groupBy("amount").agg(F.countDistinct("amount_decile").alias("n"))
    assert {r.n for r in got.collect()} == {1}


def test_deciles_match_average_rank_brute_force(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(7)
    # heavy ties (a hot amount holding a third of rows), a spread of other values and nulls
    values = [0.0] * 300 + [float(v) for v in rng.integers(1, 60, 600)] + [None] * 25
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    got = add_amount_decile(df, "amount").groupBy("amount").agg(F.collect_set("amount_decile").alias("d"))
    s = pd.Series([v for v in values if v is not None])
    pct = s.rank(method="average", pct=True)
    want = dict(zip(s, np.minimum(9, np.floor(10 * pct)).astype(int)))
    for r in got.collect():
        if r.amount is None:
            assert r.d == []
        else:
            assert r.d == [want[r.amount]]


def test_cuts_fitted_on_a_table_reproduce_its_own_deciles(spark):
    rows = [(float(v % 37) if v % 11 else 3.0,) for v in range(500)]
    df = spark.createDataFrame(rows, "amount double")
    whole = {r.amount: r.amount_decile for r in add_amount_decile(df, "amount").collect()}
    fitted = apply_decile_cuts(df, fit_decile_cuts(df, "amount"), "amount")
    assert all(whole[r.amount] == r.amount_decile for r in fitted.collect())


def test_train_fitted_cuts(spark):
    train = spark.createDataFrame([(float(a),) for a in range(1, 101)], "amount double")
    cuts = fit_decile_cuts(train, "amount")
    other = spark.createDataFrame([(0.5,), (10.0,), (1000.0,)], "amount double")
    got = {r.amount: r.amount_decile for r in apply_decile_cuts(other, cuts, "amount").collect()}
    assert got == {0.5: 0, 10.0: 1, 1000.0: 9}


def test_history_never_crosses_accounts(spark):
    # made-up accounts: the second account's first row must start from zero
    df = spark.createDataFrame(
        [("A", 1, 100.0), ("A", 2, 300.0), ("B", 1, 50.0), ("B", 3, 70.0), ("A", 2, 500.0)],
        "nameOrig string, step int, amount double",
    )
    rows = {(r.nameOrig, r.step, r.amount): r for r in add_account_history(df).collect()}
    b1 = rows[("B", 1, 50.0)]
    assert (b1.user_txn_count_so_far, b1.user_amount_mean_so_far, b1.user_amount_std_so_far) == (0, 0.0, 0.0)
    a2 = rows[("A", 2, 300.0)]
    assert (a2.user_txn_count_so_far, a2.user_amount_mean_so_far, a2.user_amount_std_so_far) == (1, 100.0, 0.0)
    b3 = rows[("B", 3, 70.0)]
    assert b3.user_txn_count_so_far == 1 and b3.time_since_last_txn == 2 and b3.txn_frequency_1h == 0
    assert rows[("A", 2, 500.0)].txn_frequency_1h == 1


def test_history_independent_of_partitioning(spark):
    rows = [(f"C{i % 7}", i % 13, float(i * 37 % 101)) for i in range(400)]
    df = spark.createDataFrame(rows, "nameOrig string, step int, amount double")
    a = sorted(tuple(r) for r in add_account_history(df.repartition(1)).collect())
    b = sorted(tuple(r) for r in add_account_history(df.repartition(17)).collect())
    assert len(a) == len(b) == 400
    for x, y in zip(a, b):
        assert all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9) if isinstance(p, float) else p == q for p, q in zip(x, y))


def test_sample_std_of_history(spark):
    df = spark.createDataFrame([("A", s, a) for s, a in [(1, 10.0), (2, 20.0), (3, 60.0), (4, 0.0)]], "nameOrig string, step int, amount double")
    last = [r for r in add_account_history(df).collect() if r.step == 4][0]
    assert math.isclose(last.user_amount_mean_so_far, 30.0)
    assert math.isclose(last.user_amount_std_so_far, math.sqrt(((10 - 30) ** 2 + (20 - 30) ** 2 + (60 - 30) ** 2) / 2))
