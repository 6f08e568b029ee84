"""Jobs compared with independent DuckDB SQL over the same tables (odd rows and smallest scale)."""

import pytest

from tests.oracle import compare
from txnrisk.plans import cleaning, evaluation, features, landing, profiling

WALLET = cleaning.WALLET_CLEAN_SQL

CASES = {
    "card_clean": (cleaning.card_ingest_clean, cleaning.CARD_CLEAN_SQL),
    "wallet_clean": (cleaning.wallet_ingest_clean, cleaning.WALLET_CLEAN_SQL),
    "card_report": (cleaning.card_cleaning_report, cleaning.CARD_CLEANING_REPORT_SQL),
    "wallet_report": (cleaning.wallet_cleaning_report, cleaning.WALLET_CLEANING_REPORT_SQL),
    "user_history": (features.user_history_features, features.USER_HISTORY_SQL.format(wallet_clean=WALLET)),
    "amount_decile": (features.amount_decile, features.AMOUNT_DECILE_SQL.format(wallet_clean=WALLET)),
    "auc_roc": (evaluation.auc_roc, evaluation.AUC_ROC_SQL),
    "roc_points": (evaluation.roc_curve_points, evaluation.ROC_CURVE_POINTS_SQL),
    "pr_points": (evaluation.pr_curve_points, evaluation.PR_CURVE_POINTS_SQL),
    "average_precision": (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
    "pr_trapezoid": (evaluation.pr_auc_trapezoid, evaluation.PR_AUC_TRAPEZOID_SQL),
    "confusion": (evaluation.confusion_metrics, evaluation.CONFUSION_METRICS_SQL),
    "cv_folds": (evaluation.cv_fold_metrics, evaluation.CV_FOLD_METRICS_SQL),
    "rule_sweep": (evaluation.rule_threshold_sweep, evaluation.RULE_THRESHOLD_SWEEP_SQL),
    "split_assign": (landing.stratified_split_assign, landing.STRATIFIED_SPLIT_ASSIGN_SQL),
    "sample": (landing.stratified_sample, landing.STRATIFIED_SAMPLE_SQL),
    "kfold": (landing.stratified_kfold_assign, landing.STRATIFIED_KFOLD_ASSIGN_SQL),
    "quarantine": (landing.raw_transactions_quarantine, landing.RAW_TRANSACTIONS_QUARANTINE_SQL),
    "upsert": (landing.raw_transactions_upsert, landing.RAW_TRANSACTIONS_UPSERT_SQL),
    "describe": (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    "velocity": (features.account_velocity_features, features.ACCOUNT_VELOCITY_SQL.format(wallet_clean=WALLET)),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, case):
    job, sql = CASES[case]
    data_dir = f"{data_root}/{folder}"
    ok, msg = compare(job(spark, data_dir), sql, data_dir)
    assert ok, msg
