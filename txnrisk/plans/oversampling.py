"""SMOTE oversampling of the clean card table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.smote import smote
from txnrisk.plans.cleaning import card_ingest_clean
from txnrisk.plans.detectors import SEED
from txnrisk.sources.schemas import CARD_COLUMNS, CARD_FEATURES


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean card rows plus synthetic fraud rows interpolated towards one of the 5 nearest
    fraud neighbours, until both classes are equally large."""
    clean = card_ingest_clean(spark, data_dir)
    return smote(clean, CARD_FEATURES, "Class", k=5, seed=SEED).select(*CARD_COLUMNS, "is_synthetic")
