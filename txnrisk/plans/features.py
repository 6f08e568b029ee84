"""Feature jobs: row-local features, whole-table deciles, per-account history, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import features as FX
from txnrisk.operators.deciles import add_amount_decile
from txnrisk.operators.history import HISTORY_COLUMNS, add_account_history
from txnrisk.operators.scaling import apply_scalers, apply_type_encoder, fit_scalers, fit_type_encoder
from txnrisk.plans.cleaning import card_ingest_clean, wallet_ingest_clean
from txnrisk.sources.schemas import CARD_COLUMNS, CARD_FEATURES, WALLET_COLUMNS
from txnrisk.sources.tables import materialize, output_dir, read_table, table_path


def card_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, night flag and cyclic encoding of every card row with a usable Time."""
    t = F.col("Time")
    rows = read_table(spark, data_dir, "card_txns").select("Time").where(t.isNotNull() & ~F.isnan(t))
    return FX.card_temporal(rows)


def wallet_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, night flag, cyclic hour, day number and weekend flag of every mobile-money row."""
    return FX.wallet_temporal(read_table(spark, data_dir, "wallet_txns").select("step"))


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log amount, zero flag and round flag of every mobile-money row with a valid amount."""
    a = F.col("amount")
    rows = read_table(spark, data_dir, "wallet_txns").select("amount").where(a.isNotNull() & ~F.isnan(a) & (a >= 0))
    return FX.amount_flags(rows, "amount")


def amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table average-rank decile of each clean mobile-money amount."""
    return add_amount_decile(wallet_ingest_clean(spark, data_dir).select("amount"), "amount")


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = wallet_ingest_clean(spark, data_dir).select("oldbalanceOrg", "newbalanceOrig", "amount")
    return FX.balance(rows)


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account history (earlier steps only) of every clean mobile-money row."""
    rows = wallet_ingest_clean(spark, data_dir).select("nameOrig", "step", "amount")
    return add_account_history(rows).select("nameOrig", "step", "amount", *HISTORY_COLUMNS)


def account_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-hour and previous-day counts, steps since the previous transaction, and the
    absolute history z-score, per clean mobile-money row."""
    rows = wallet_ingest_clean(spark, data_dir).select("nameOrig", "step", "amount")
    return add_account_history(rows).select(
        "nameOrig",
        "step",
        "amount",
        "txn_frequency_1h",
        "txn_frequency_24h",
        "time_since_last_txn",
        "user_anomaly_score",
    )


# thresholds of the two optional history rules
HIGH_ZSCORE = 3.0
MAX_FREQUENCY_1H = 5


def history_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional extra rules: amount z-score above 3 and more than 5 rows in the previous hour."""
    rows = wallet_ingest_clean(spark, data_dir).select("nameOrig", "step", "amount")
    h = add_account_history(rows)
    return h.select(
        "nameOrig",
        "step",
        "amount",
        (F.col("amount_zscore") > HIGH_ZSCORE).alias("rule_high_zscore"),
        (F.col("txn_frequency_1h") > MAX_FREQUENCY_1H).alias("rule_high_frequency_1h"),
    )


def card_features(clean: DataFrame) -> DataFrame:
    """Card feature columns over clean card rows (decile over those rows)."""
    return add_amount_decile(FX.amount_flags(FX.card_temporal(clean), "Amount"), "Amount")


def wallet_features(clean: DataFrame) -> DataFrame:
    """Mobile-money feature columns over clean rows: temporal, amount, decile, balance, history."""
    base = FX.balance(FX.amount_flags(FX.wallet_temporal(clean), "amount"))
    with_decile = add_amount_decile(base, "amount")
    return add_account_history(with_decile).drop(
        "txn_frequency_1h", "txn_frequency_24h", "time_since_last_txn", "user_anomaly_score"
    )


CARD_FEATURE_COLUMNS = [
    *CARD_COLUMNS,
    "hour_continuous",
    "hour_of_day",
    "is_night",
    "time_sin",
    "time_cos",
    "amount_log",
    "amount_is_zero",
    "amount_is_round",
    "amount_decile",
]

WALLET_FEATURE_COLUMNS = [
    *WALLET_COLUMNS,
    "hour_of_day",
    "is_night",
    "time_sin",
    "time_cos",
    "day_of_month",
    "is_weekend",
    "amount_log",
    "amount_is_zero",
    "amount_is_round",
    "amount_decile",
    "balance_change",
    "balance_ratio",
    "amount_to_balance_ratio",
    "is_zero_origin_after",
    "balance_mismatch",
    *HISTORY_COLUMNS,
]


def card_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card feature job: clean table from the ingest job plus features, written as a table."""
    out = output_dir(spark, "card_features", table_path(data_dir, "card_txns"))
    clean = card_ingest_clean(spark, data_dir)
    return materialize(spark, out, lambda: card_features(clean).select(*CARD_FEATURE_COLUMNS))


def wallet_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile-money feature job: clean table from the ingest job plus features, written."""
    out = output_dir(spark, "wallet_features", table_path(data_dir, "wallet_txns"))
    clean = wallet_ingest_clean(spark, data_dir)
    return materialize(spark, out, lambda: wallet_features(clean).select(*WALLET_FEATURE_COLUMNS))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard / min-max / robust parameters of the card features, fitted on clean rows and
    stored as a table."""
    clean = card_ingest_clean(spark, data_dir)
    path = output_dir(spark, "card_scalers", table_path(data_dir, "card_txns"))
    return materialize(spark, path, lambda: fit_scalers(clean, CARD_FEATURES))


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and Amount of every clean card row scaled by the three fitted scalers."""
    clean = card_ingest_clean(spark, data_dir)
    params = scaler_fit(spark, data_dir)
    return apply_scalers(clean.select("Time", "Amount"), params, ["Time", "Amount"])


def type_onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot type columns fitted on clean rows, applied to every mobile-money row."""
    categories = fit_type_encoder(wallet_ingest_clean(spark, data_dir), "type")
    rows = read_table(spark, data_dir, "wallet_txns").select("step", "amount", "nameOrig", "type")
    return apply_type_encoder(rows, "type", categories)


# Reference SQL (DuckDB) for the per-account history, used to test the window rewrite.
USER_HISTORY_SQL = """
WITH clean AS ({wallet_clean}),
h AS (
  SELECT nameOrig, step, amount,
    count(*) OVER w AS n,
    coalesce(avg(amount) OVER w, 0) AS mean,
    CASE WHEN count(*) OVER w >= 2 THEN stddev_samp(amount) OVER w ELSE 0 END AS std
  FROM clean
  WINDOW w AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT nameOrig, step, amount, n::INT AS user_txn_count_so_far, mean AS user_amount_mean_so_far,
  std AS user_amount_std_so_far,
  CASE WHEN std = 0 THEN 0 ELSE (amount - mean) / std END AS amount_zscore,
  CASE WHEN mean = 0 THEN 0 ELSE abs(amount - mean) / mean END AS amount_deviation_pct
FROM h
"""

AMOUNT_DECILE_SQL = """
WITH clean AS ({wallet_clean}),
r AS (SELECT amount, rank() OVER (ORDER BY amount) AS lo, count(*) OVER (PARTITION BY amount) AS c,
             count(*) OVER () AS n FROM clean)
SELECT amount, least(9, floor(10 * (2 * (lo - 1) + c + 1) / (2 * n)))::INT AS amount_decile FROM r
"""

ACCOUNT_VELOCITY_SQL = """
WITH clean AS ({wallet_clean}),
h AS (
  SELECT nameOrig, step, amount,
    count(*) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS f1,
    count(*) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) AS f24,
    max(step) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
    count(*) OVER w AS n, coalesce(avg(amount) OVER w, 0) AS mean,
    CASE WHEN count(*) OVER w >= 2 THEN stddev_samp(amount) OVER w ELSE 0 END AS std
  FROM clean
  WINDOW w AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT nameOrig, step, amount, f1::INT AS txn_frequency_1h, f24::INT AS txn_frequency_24h,
  (step - prev)::INT AS time_since_last_txn,
  CASE WHEN std = 0 THEN 0 ELSE abs(amount - mean) / std END AS user_anomaly_score
FROM h
"""
