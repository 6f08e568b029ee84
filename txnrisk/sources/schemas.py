"""Fixed schemas and value domains of the transaction sources and the registry tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Anonymised card components, in their natural order V1..V28.
CARD_COMPONENTS = [f"V{i}" for i in range(1, 29)]
CARD_FEATURES = ["Time", *CARD_COMPONENTS, "Amount"]
CARD_COLUMNS = [*CARD_FEATURES, "Class"]

CARD_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in CARD_FEATURES] + [T.StructField("Class", T.IntegerType())]
)

# Mobile-money export columns, in file order.
WALLET_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
]

WALLET_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

# The five mobile-money transaction types; comparison is exact (case and spaces matter).
WALLET_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

# Mobile-money balance columns that the landing table stores inside features_json.
WALLET_JSON_FIELDS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFlaggedFraud"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("transaction_time", T.DoubleType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("origin_account", T.StringType()),
        T.StructField("destination_account", T.StringType()),
        T.StructField("features_json", T.StringType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Sources accepted by the landing table (exact text).
LANDING_SOURCES = ["creditcard", "paysim"]

EXPERIMENTS_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("feature_version", T.StringType()),
        T.StructField("hyperparameters", T.StringType()),
        T.StructField("random_seed", T.IntegerType()),
        T.StructField("git_commit", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

MODEL_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("metric_id", T.LongType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("precision_score", T.DecimalType(6, 4)),
        T.StructField("recall_score", T.DecimalType(6, 4)),
        T.StructField("f1_score", T.DecimalType(6, 4)),
        T.StructField("auc_roc", T.DecimalType(6, 4)),
        T.StructField("true_positives", T.IntegerType()),
        T.StructField("false_positives", T.IntegerType()),
        T.StructField("true_negatives", T.IntegerType()),
        T.StructField("false_negatives", T.IntegerType()),
        T.StructField("threshold", T.DecimalType(6, 4)),
        T.StructField("extra_metrics", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

SCORED_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

# Registry domains (the declared CHECK constraints of the registry tables).
MODEL_TYPES = ["rules", "random_forest", "xgboost", "isolation_forest", "hybrid"]
DATASETS = ["creditcard", "paysim"]
RUN_STATUSES = ["running", "success", "failed", "aborted"]
SPLITS = ["train", "val", "test"]

SCHEMAS = {
    "card_txns": CARD_SCHEMA,
    "wallet_txns": WALLET_SCHEMA,
    "raw_transactions": RAW_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
    "model_metrics": MODEL_METRICS_SCHEMA,
    "scored_rows": SCORED_ROWS_SCHEMA,
}
