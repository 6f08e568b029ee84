"""Detector jobs: heuristic rules, random forest, boosted trees, isolation forest, hybrid."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnrisk.functions import features as FX
from txnrisk.functions.columns import seeded_key
from txnrisk.operators import isolation as IF
from txnrisk.operators import metrics as M
from txnrisk.operators import models as ML
from txnrisk.operators.deciles import apply_decile_cuts, fit_decile_cuts
from txnrisk.operators.ensemble import check_weights, clip01
from txnrisk.operators.learners import BoostedLearner, Detector, load_detector
from txnrisk.operators.ordering import seeded_rank
from txnrisk.operators.rules import CARD_RULES, WALLET_RULES, activation_rates, card_rules, wallet_rules
from txnrisk.plans.cleaning import card_ingest_clean, wallet_ingest_clean
from txnrisk.plans.evaluation import registry_metric_rows
from txnrisk.plans.features import card_feature_build, wallet_feature_build
from txnrisk.sources.schemas import CARD_FEATURES
from txnrisk.sources.tables import materialize, output_dir, scratch_dir, table_path

SEED = 42


def card_rule_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = FX.amount_flags(FX.card_temporal(card_ingest_clean(spark, data_dir)), "Amount")
    return card_rules(rows).select(
        "Time", "Amount", "V17", "Class", *CARD_RULES, "rule_count", "prediction", "score"
    )


def wallet_rule_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = FX.balance(FX.amount_flags(wallet_ingest_clean(spark, data_dir), "amount"))
    return wallet_rules(rows).select(
        "step", "type", "amount", "nameOrig", "isFraud", *WALLET_RULES, "rule_count", "prediction", "score"
    )


def rule_activation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    card = activation_rates(card_rule_detector(spark, data_dir), CARD_RULES, "creditcard", "Class")
    wallet = activation_rates(wallet_rule_detector(spark, data_dir), WALLET_RULES, "paysim", "isFraud")
    return card.unionByName(wallet)


def split_rows(df: DataFrame, label: str, seed: int = SEED) -> DataFrame:
    """70/15/15 stratified split of rows without a key: each row is identified by the content
    of its columns (clean rows are distinct), ranked by a seeded MD5 of that content."""
    key = seeded_key(seed, F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    ranked = seeded_rank(df, [label], key, [], total_col="_n")
    n = F.col("_n")
    t = F.floor((2 * n * 15 + 100) / 200)
    v = F.floor((2 * (n - t) * 3 + 17) / 34)
    r = F.col("rank")
    return ranked.withColumn("split", F.when(r <= t, "test").when(r <= t + v, "val").otherwise("train")).drop(
        "rank", "_n"
    )


CARD_MODEL_FEATURES = [
    *CARD_FEATURES,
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


def wallet_model_features(columns: list[str]) -> list[str]:
    """Numeric and flag features of the mobile-money feature table (ids, type text and the
    label excluded)."""
    skip = {"type", "nameOrig", "nameDest", "isFraud"}
    return [c for c in columns if c not in skip]


def _split_table(spark: SparkSession, features: DataFrame, label: str, job: str, data_dir: str, source: str) -> DataFrame:
    out = output_dir(spark, job, table_path(data_dir, source), params=f"seed={SEED}")
    return materialize(spark, out, lambda: split_rows(features, label))


def card_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_table(spark, card_feature_build(spark, data_dir), "Class", "card_split", data_dir, "card_txns")


def wallet_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_table(spark, wallet_feature_build(spark, data_dir), "isFraud", "wallet_split", data_dir, "wallet_txns")


def train_fitted_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount deciles for model inputs: the cut points are fitted on the training rows of the
    mobile-money split, stored as a table and applied to every split, so validation and test rows carry no
    information about their own amount distribution (the whole-table decile of the feature
    table ranks each row against all rows, test rows included)."""
    cols = ["split", "nameOrig", "step", "type", "amount", "isFraud"]
    rows = wallet_split(spark, data_dir).select(*cols)
    path = output_dir(spark, "amount_decile_cuts", table_path(data_dir, "wallet_txns"), params=f"seed={SEED}")
    cuts = materialize(spark, path, lambda: fit_decile_cuts(rows.where(F.col("split") == "train"), "amount"))
    return apply_decile_cuts(rows, cuts, "amount")


def _model_path(spark: SparkSession, data_dir: str, source: str, name: str) -> str:
    return output_dir(spark, f"model_{name}", table_path(data_dir, source), params=f"seed={SEED}")


def train_card_forest(spark: SparkSession, data_dir: str, split: DataFrame | None = None):
    """Fit (or reload the saved fit for the same input and seed) the card random forest."""
    path = _model_path(spark, data_dir, "card_txns", "random_forest")
    try:
        return ML.load(path)[0]
    except AnalysisException:
        pass
    split = split if split is not None else card_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    model = ML.fit_random_forest(train, CARD_MODEL_FEATURES, "Class", seed=SEED)
    ML.save(model, path, CARD_MODEL_FEATURES, SEED, train.count())
    return ML.load(path)[0]


def saved_detector(spark: SparkSession, path: str, fit: Callable[[], Detector]) -> Detector:
    """The detector recorded under ``path``, fitted and saved first if there is none. Each attempt has a folder of
    its own, so one that was cut short is never loaded."""
    def save() -> DataFrame:
        folder = scratch_dir(spark, "detector")
        fit().save(folder)
        return spark.createDataFrame([(folder,)], "folder string")

    return load_detector(spark, materialize(spark, path, save).first()["folder"])


def train_wallet_boosted(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> Detector:
    """Fit (or reload the saved fit for the same input and seed) the mobile-money boosted trees."""
    def fit() -> Detector:
        rows = split if split is not None else wallet_split(spark, data_dir)
        features = wallet_model_features(rows.drop("split").columns)
        return BoostedLearner(features, "isFraud", SEED).fit(rows.where(F.col("split") == "train"))

    return saved_detector(spark, _model_path(spark, data_dir, "wallet_txns", "boosted_trees"), fit)


RUN_COLUMNS = (
    "experiment_id bigint, experiment_name string, model_type string, dataset string, "
    "feature_version string, hyperparameters string, random_seed int, status string"
)


def record_detector_run(
    spark: SparkSession, model_path: str, model_type: str, dataset: str, hyperparameters: dict, scored: DataFrame
) -> DataFrame:
    """Write the scores of every split (train rows are the original rows) beside the saved
    model, then one evaluation row per split and the run and metric rows of the registry.

    ``scored`` has split, label, score and prediction. Everything is keyed by the model's
    folder, so a rerun for the same input reads the written rows back instead of adding more.
    """
    run_id = int(hashlib.sha1(model_path.encode()).hexdigest()[:15], 16)
    stored = materialize(spark, f"{model_path}-scores", lambda: scored)
    report = materialize(
        spark, f"{model_path}-evaluation", lambda: M.evaluation_report(stored.withColumn("experiment_id", F.lit(run_id)))
    )
    run = spark.createDataFrame(
        [(run_id, f"{dataset}_{model_type}", model_type, dataset, "v1", json.dumps(hyperparameters), SEED, "success")],
        RUN_COLUMNS,
    ).withColumn("started_at", F.current_timestamp())
    materialize(spark, f"{model_path}-registry/experiments", lambda: run)
    materialize(spark, f"{model_path}-registry/model_metrics", lambda: registry_metric_rows(report))
    return stored


def random_forest_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest fitted on card training rows; scores of val and test rows.

    The saved model is reloaded for scoring; scores, evaluation rows and registry rows of all
    three splits are written beside it."""
    split = card_split(spark, data_dir)
    model = train_card_forest(spark, data_dir, split)
    scored = ML.score(model, split).select(
        "split", F.col("Class").alias("label"), "score", F.col("prediction").cast("int")
    )
    params = {"n_estimators": 200, "max_depth": 20, "min_samples_leaf": 2, "class_weight": "balanced"}
    path = _model_path(spark, data_dir, "card_txns", "random_forest")
    stored = record_detector_run(spark, path, "random_forest", "creditcard", params, scored)
    return stored.where(F.col("split").isin("val", "test")).select(
        "split", F.col("label").alias("Class"), "score", "prediction"
    )


def boosted_trees_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with automatic positive weight on mobile-money training rows; scores of
    val and test rows. Scores, evaluation rows and registry rows of all three splits are
    written beside the saved model."""
    split = wallet_split(spark, data_dir)
    scored = train_wallet_boosted(spark, data_dir, split).transform(split).select(
        "split", F.col("isFraud").alias("label"), "score", F.col("prediction").cast("int")
    )
    params = {"n_estimators": 300, "max_depth": 8, "learning_rate": 0.1, "scale_pos_weight": "auto"}
    path = _model_path(spark, data_dir, "wallet_txns", "boosted_trees")
    stored = record_detector_run(spark, path, "xgboost", "paysim", params, scored)
    return stored.where(F.col("split").isin("val", "test")).select(
        "split", F.col("label").alias("isFraud"), "score", "prediction"
    )


def feature_split(rows: DataFrame, features: list[str], seed: int = SEED) -> DataFrame:
    """Add a 70/15/15 ``split`` that depends on a row's features alone, never on its label."""
    share = F.pmod(F.xxhash64(F.lit(seed), *features), F.lit(10_000)) / 10_000
    return rows.withColumn("split", F.when(share < 0.7, "train").when(share < 0.85, "val").otherwise("test"))


def isolation_forest_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation forest fitted on card training rows, scoring all rows. Labels take no part, not
    even in choosing the training rows."""
    split = feature_split(card_ingest_clean(spark, data_dir), CARD_FEATURES)
    model = IF.fit_isolation_forest(split.where(F.col("split") == "train").select(*CARD_FEATURES), CARD_FEATURES, seed=SEED)
    scored = IF.score_isolation(split.select("split", "Class", *CARD_FEATURES), model)
    return scored.select("split", "Class", "anomaly_score", "normalized", "prediction")


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked importances of the card forest and the mobile-money boosted trees."""
    forest = ML.importances(train_card_forest(spark, data_dir), CARD_MODEL_FEATURES)
    boosted = train_wallet_boosted(spark, data_dir)
    return ML.ranked_importances(spark, "random_forest", forest).unionByName(
        ML.ranked_importances(spark, "boosted_trees", boosted.trees.importances(boosted.features))
    )


HYBRID_WEIGHTS = (0.7, 0.3)
HYBRID_THRESHOLD = 0.5


def hybrid_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest and isolation forest retrained on card training rows and combined by
    weighted voting: score = (0.7 forest + 0.3 normalised anomaly) / 1.0, flag at 0.5."""
    w_a, w_b = HYBRID_WEIGHTS
    check_weights(w_a, w_b, HYBRID_THRESHOLD)
    split = card_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    forest = ML.fit_random_forest(train, CARD_MODEL_FEATURES, "Class", seed=SEED)
    iso = IF.fit_isolation_forest(train.select(*CARD_FEATURES), CARD_FEATURES, seed=SEED)
    held = split.where(F.col("split").isin("val", "test"))
    sup = ML.score(forest, held).withColumnRenamed("score", "supervised_score").drop("prediction")
    both = IF.score_isolation(sup, iso)
    s = clip01((w_a * F.col("supervised_score") + w_b * F.col("normalized")) / (w_a + w_b))
    return both.select(
        "split",
        "Class",
        "supervised_score",
        F.col("normalized").alias("anomaly_score"),
        s.alias("score"),
        F.when(s >= HYBRID_THRESHOLD, 1).otherwise(0).alias("prediction"),
    )


