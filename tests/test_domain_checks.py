"""Strict notation, domain quarantine, and features that must not depend on rounding or labels."""

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import wallet_quarantine
from txnrisk.operators.history import add_account_history
from txnrisk.plans.cleaning import ValidationFailed, card_ingest_clean
from txnrisk.plans.detectors import feature_split
from txnrisk.sources.schemas import CARD_SCHEMA, WALLET_SCHEMA
from txnrisk.sources.tables import output_dir, table_path


def test_quarantine_tests_every_row(spark):
    def row(kind="PAYMENT", amount=1.0, fraud=0, flagged=0):
        return (1, kind, amount, "C1", 0.0, 0.0, "M1", 0.0, 0.0, fraud, flagged)

    rows = [row(), row(fraud=2), row(flagged=3), row("payment", amount=-5.0), row(None), row("x", fraud=2), row(amount=None)]
    found = wallet_quarantine(spark.createDataFrame(rows, WALLET_SCHEMA)).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in found} == {"non_binary_flag": 2, "unknown_type": 3}


def test_bad_card_labels_stop_the_job_or_are_set_aside(spark, tmp_path):
    rows = [tuple([float(i)] * 30 + [label]) for i, label in enumerate((0, 1, 2, None), 1)]
    spark.createDataFrame(rows, CARD_SCHEMA).write.parquet(f"{tmp_path}/card_txns.parquet")
    with pytest.raises(ValidationFailed, match="class_binary: 2"):
        card_ingest_clean(spark, str(tmp_path), quarantine=False)
    assert sorted(r.Time for r in card_ingest_clean(spark, str(tmp_path)).collect()) == [1.0, 2.0]
    aside = spark.read.parquet(f"{output_dir(spark, 'card_clean', table_path(str(tmp_path), 'card_txns'))}/quarantine")
    assert sorted((r.Time, r.reason) for r in aside.collect()) == [(3.0, "non_binary_label"), (4.0, "non_binary_label")]


def test_equal_amounts_have_no_spread(spark):
    rows = [("C1", step, 0.1) for step in range(1, 5)] + [("C1", 5, 500.0), ("C1", 6, 1.0)]
    found = {r.step: r for r in add_account_history(
        spark.createDataFrame(rows, "nameOrig string, step int, amount double")).collect()}
    assert found[5].user_amount_std_so_far == 0 and found[5].amount_zscore == 0
    assert found[5].user_amount_mean_so_far == 0.1 and found[6].user_amount_std_so_far > 200


def test_feature_split_ignores_labels(spark):
    rows = spark.range(4000).select(F.col("id").alias("x"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    one, other = (feature_split(r, ["x"]).select("x", "split") for r in (rows, rows.withColumn("label", F.lit(1))))
    assert one.exceptAll(other).isEmpty()
    share = {r.split: r["count"] / 4000 for r in one.groupBy("split").count().collect()}
    assert abs(share["train"] - 0.7) < 0.03 and abs(share["val"] - 0.15) < 0.03
