"""Profiles, scalers and the encoder over small made-up rows with known answers."""

import random

import numpy as np
import pytest

from txnrisk.operators.scaling import apply_scalers, apply_type_encoder, fit_scalers, fit_type_encoder
from txnrisk.plans import features, profiling
from txnrisk.sources.schemas import CARD_SCHEMA, WALLET_SCHEMA

NAN = float("nan")


def wallet(step=1, kind="PAYMENT", amount=10.0, account="C1", before=50.0, after=40.0, fraud=0, flagged=0, to="M1"):
    return (step, kind, amount, account, before, after, to, 0.0, 0.0, fraud, flagged)


def card(time=0.0, amount=10.0, label=0, **components):
    return (time, *(float(components.get(f"V{i}", time)) for i in range(1, 29)), amount, label)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Made-up sources: four good mobile-money rows and one of each kind that cleaning drops; five good card rows."""
    folder = str(tmp_path_factory.mktemp("profiles"))
    wallets = [
        wallet(1, "PAYMENT", 10.0), wallet(2, "TRANSFER", 50.0, "C2", 50.0, 0.0, 1, 1), wallet(23, "TRANSFER", 20.0, "C2", fraud=1),
        wallet(145, "CASH_IN", 30.0, "C3"), wallet(3, None), wallet(4, amount=NAN), wallet(5, flagged=2), wallet(1, "PAYMENT", 10.0),
    ]
    cards = [card(0.0, 1.0), card(3600.0, 2.0), card(7200.0, 3.0), card(90000.0, 4.0), card(7300.0, 100.0, 1, V1=-9e5), card(9.0, 5.0, 2), card(8.0, NAN)]
    spark.createDataFrame(wallets, WALLET_SCHEMA).write.parquet(f"{folder}/wallet_txns.parquet")
    spark.createDataFrame(cards, CARD_SCHEMA).write.parquet(f"{folder}/card_txns.parquet")
    return folder


def test_scalers_on_known_columns(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, same double")
    params = fit_scalers(rows, ["x", "same"])
    x = {r.column_name: r for r in params.collect()}["x"]
    assert (x["mean"], x["min"], x["max"], x["median"], x["q1"], x["q3"]) == (4.0, 1.0, 10.0, 2.5, 1.75, 4.75)
    assert x["std"] == pytest.approx(np.std([1, 2, 3, 10])) and x["iqr"] == 3.0
    other = apply_scalers(spark.createDataFrame([(7.0, 6.0)], "x double, same double"), params, ["x", "same"]).first()
    assert other.x_standard == pytest.approx(3 / np.std([1, 2, 3, 10]))
    assert (other.x_minmax, other.x_robust) == (pytest.approx(6 / 9), 1.5)
    assert (other.same_standard, other.same_minmax, other.same_robust) == (0.0, 0.0, 0.0)
    with pytest.raises(ValueError):
        apply_scalers(rows, params, ["x"], ["unit"])
    with pytest.raises(KeyError):
        apply_scalers(rows, params, ["y"])


def test_encoder_gives_zeros_for_unseen_types(spark):
    known = fit_type_encoder(spark.createDataFrame([("b",), ("a",), (None,), ("a",)], "t string"), "t")
    assert known == ["a", "b"]
    rows = apply_type_encoder(spark.createDataFrame([("a",), ("c",), (None,)], "t string"), "t", known)
    assert rows.columns == ["t_a", "t_b"] and [tuple(r) for r in rows.collect()] == [(1.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_source_profiles(spark, data):
    missing = {(r.table_name, r.column_name): (r.missing, r.missing_pct) for r in profiling.missing_value_profile(spark, data).collect()}
    assert missing["wallet_txns", "type"] == (1, 12.5) and missing["wallet_txns", "amount"] == (1, 12.5)
    assert missing["card_txns", "Amount"][0] == 1 and missing["card_txns", "V1"][0] == 0
    balance = {(r.table_name, r.label): r.rows for r in profiling.class_balance(spark, data).collect()}
    assert balance == {("card_txns", 0): 5, ("card_txns", 1): 1, ("card_txns", 2): 1, ("wallet_txns", 0): 6, ("wallet_txns", 1): 2}


def test_fraud_profiles(spark, data):
    types = {r.type: (r.total, r.frauds, r.fraud_share, r.total_rank) for r in profiling.fraud_by_type(spark, data).collect()}
    assert types == {"TRANSFER": (2, 2, 1.0, 1), "CASH_IN": (1, 0, 0.0, 2), "PAYMENT": (1, 0, 0.0, 3)}
    cells = {r.isFraud: (r.flagged_0, r.flagged_1) for r in profiling.flagged_crosstab(spark, data).collect()}
    assert cells == {0: (2, 0), 1: (1, 1)}
    flag = profiling.native_flag_recall(spark, data).first()
    assert (flag.frauds, flag.flagged, flag.recall, flag.precision) == (2, 1, 0.5, 1.0)
    hours = {(r.dataset, r.hour): (r.n, r.n_fraud) for r in profiling.fraud_rate_by_hour(spark, data).collect()}
    assert hours["paysim", 23] == (1, 1) and hours["paysim", 1] == (2, 0) and hours["creditcard", 2] == (2, 1)
    calendar = {(r.dimension, r.value): (r.n, r.n_fraud) for r in profiling.fraud_rate_by_calendar(spark, data).collect()}
    assert calendar["day_of_month", 7] == (1, 0) and calendar["is_weekend", 1] == (1, 0) and calendar["is_night", 1] == (4, 2)
    means = {(r.isFraud, r.feature): r["mean"] for r in profiling.feature_mean_by_class(spark, data).collect()}
    assert means[1, "is_zero_origin_after"] == 0.5 and means[0, "amount_is_round"] == 1.0


def test_card_profiles(spark, data):
    ranks = profiling.label_correlation(spark, data).orderBy("rank").collect()
    label, amount = [0, 0, 0, 0, 1], [1.0, 2.0, 3.0, 4.0, 100.0]
    assert {r.column_name: r.corr for r in ranks}["Amount"] == pytest.approx(np.corrcoef(amount, label)[0, 1])
    assert [r.column_name for r in ranks[:2]] == ["Amount", "V1"]
    assert profiling.top_correlated_features(spark, data).count() == 4
    found = {r.Class: r for r in profiling.describe_by_class(spark, data).where("column_name = 'Amount'").collect()}
    assert (found[0]["count"], found[0]["mean"], found[0]["p50"], found[0]["p75"]) == (4, 2.5, 2.5, 3.25)
    assert found[1]["std"] is None and found[1]["max"] == 100.0
    bins = profiling.amount_histogram(spark, data).where("dataset = 'creditcard' and label = 0").collect()
    assert sum(r["count"] for r in bins) == 4 and sum(r.density * (r.upper - r.lower) for r in bins) == pytest.approx(1.0)


def test_history_rules_flag_bursts(spark, tmp_path):
    rows = [wallet(5, amount=float(i + 1)) for i in range(6)] + [wallet(6, amount=500.0), wallet(9, amount=3.0)]
    spark.createDataFrame(rows, WALLET_SCHEMA).write.parquet(f"{tmp_path}/wallet_txns.parquet")
    found = {r.step: r for r in features.history_rule_flags(spark, str(tmp_path)).collect()}
    assert (found[6].rule_high_zscore, found[6].rule_high_frequency_1h) == (True, True)
    assert (found[9].rule_high_zscore, found[9].rule_high_frequency_1h) == (False, False)
