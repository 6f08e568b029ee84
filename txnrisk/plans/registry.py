"""Jobs over the experiment registry: audits, leaderboards, comparisons, recovery.

The registry is append-only: a later metric row for the same (experiment, split) replaces an
earlier one, so readers take the latest row by recorded_at (ties: larger metric_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from txnrisk.functions.columns import f1_from_counts
from txnrisk.plans.evaluation import evaluation_report, registry_metric_rows
from txnrisk.sources.schemas import DATASETS, MODEL_TYPES, RUN_STATUSES, SPLITS
from txnrisk.sources.tables import output_dir, read_table, table_path

METRIC_NAMES = ["precision_score", "recall_score", "f1_score", "auc_roc"]


def latest_metric_rows(metrics: DataFrame) -> DataFrame:
    """The latest metric row per (experiment, split): max by (recorded_at, metric_id)."""
    latest = metrics.groupBy("experiment_id", "split").agg(
        F.max_by(F.struct(*metrics.columns), F.struct("recorded_at", "metric_id")).alias("r")
    )
    return latest.select("r.*")


def stale_runs(experiments: DataFrame, max_open_hours: float = 24.0) -> DataFrame:
    """Runs still marked running with no finish time, started more than ``max_open_hours``
    before the latest start in the registry."""
    t = experiments.agg(F.max("started_at").alias("_t"))
    hours = (F.unix_micros("_t") - F.unix_micros("started_at")) / 3.6e9
    return (
        experiments.where((F.col("status") == "running") & F.col("finished_at").isNull())
        .join(F.broadcast(t), how="inner")  # one-row table: the registry's latest start
        .where(hours > max_open_hours)
        .select("experiment_id", "started_at", F.lit("aborted").alias("new_status"), hours.alias("hours_open"))
    )


def stale_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing status of runs left open by a stop; status changes are appended as events
    (status, finished_at) keyed by experiment, so a second run adds nothing."""
    exps = read_table(spark, data_dir, "experiments")
    closing = stale_runs(exps)
    events = output_dir(spark, "registry_status_events", table_path(data_dir, "experiments"))
    new = closing.select(
        "experiment_id", F.col("new_status").alias("status"), F.current_timestamp().alias("finished_at")
    )
    try:
        seen = spark.read.parquet(events).select("experiment_id", "status")
        new = new.join(seen, ["experiment_id", "status"], "left_anti")
    except AnalysisException:  # first run: no event table yet
        pass
    new.write.mode("append").parquet(events)
    return closing


def registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the registry up to date: close runs that can't be alive any more, and add metric rows for runs
    and splits that have logged scores but none stored. Returns the current metrics of every run and split.

    Both go into the run log; the given tables stay as they are, and a repeated run adds nothing. Stored
    metrics are never computed anew.
    """
    experiments = read_table(spark, data_dir, "experiments")
    runs = experiments.select("experiment_id", "dataset", "model_type", "status")
    key, known = ["experiment_id", "split"], F.col("split").isin(*SPLITS)
    stored = latest_metric_rows(read_table(spark, data_dir, "model_metrics").where(known))
    missing = (
        evaluation_report(spark, data_dir).where(known).join(stored.select(*key), key, "left_anti")
        .join(runs.select("experiment_id"), "experiment_id", "left_semi")
    )
    computed = registry_metric_rows(missing)
    dead = stale_runs(experiments).select("experiment_id")
    counts = ["true_positives", "false_positives", "true_negatives", "false_negatives"]
    columns = [*key, *METRIC_NAMES, *counts]
    metrics = stored.select(*columns, F.lit("stored").alias("origin")).unionByName(
        computed.select(*columns, F.lit("computed").alias("origin"))
    )
    return (
        metrics.join(runs, "experiment_id").join(dead.withColumn("_dead", F.lit(True)), "experiment_id", "left")
        .withColumn("status", F.when(F.col("_dead"), "aborted").otherwise(F.col("status")))
        .select(*key, "dataset", "model_type", "status", *METRIC_NAMES, *counts, "origin")
    )


def registry_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violated registry constraint as (table_name, row_id, rule)."""
    e = read_table(spark, data_dir, "experiments")
    m = read_table(spark, data_dir, "model_metrics")

    def rule(name: str, bad: Column):
        return F.when(bad, F.lit(name))

    not_null = F.lit(False)
    for c in ["experiment_name", "model_type", "dataset", "feature_version", "hyperparameters", "random_seed"]:
        not_null = not_null | F.col(c).isNull()
    e_rules = F.array(
        rule("model_type", F.col("model_type").isNotNull() & ~F.col("model_type").isin(*MODEL_TYPES)),
        rule("dataset", F.col("dataset").isNotNull() & ~F.col("dataset").isin(*DATASETS)),
        rule("status", F.col("status").isNull() | ~F.col("status").isin(*RUN_STATUSES)),
        rule("not_null", not_null),
        rule("name_length", F.length("experiment_name") > 100),
        rule("finish_before_start", F.col("finished_at") < F.col("started_at")),
    )
    ev = e.select(F.lit("experiments").alias("table_name"), F.col("experiment_id").alias("row_id"), F.explode(e_rules).alias("rule"))
    ids = e.select(F.col("experiment_id").alias("_eid")).where(F.col("_eid").isNotNull()).distinct()
    mj = m.join(ids, m["experiment_id"] == ids["_eid"], "left")
    m_rules = F.array(
        rule("split", F.col("split").isNull() | ~F.col("split").isin(*SPLITS)),
        rule("orphan", F.col("experiment_id").isNull() | F.col("_eid").isNull()),
    )
    mv = mj.select(F.lit("model_metrics").alias("table_name"), F.col("metric_id").alias("row_id"), F.explode(m_rules).alias("rule"))
    return ev.unionByName(mv).where(F.col("rule").isNotNull()).distinct()


def metric_row_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows whose stored precision, recall or F1 disagree with their confusion counts."""
    m = read_table(spark, data_dir, "model_metrics")
    tp, fp, fn = (F.col(c).cast("double") for c in ("true_positives", "false_positives", "false_negatives"))
    p, r, f1 = f1_from_counts(tp, fp, fn)
    exp = {
        "precision_score": F.round(p, 4),
        "recall_score": F.round(r, 4),
        "f1_score": F.round(f1, 4),
    }
    counts_null = F.col("true_positives").isNull()
    fields = []
    for name in ["precision_score", "recall_score", "f1_score"]:
        needed = counts_null | (F.col("false_negatives").isNull() if name != "precision_score" else F.lit(False))
        needed = needed | (F.col("false_positives").isNull() if name != "recall_score" else F.lit(False))
        stored = F.col(name).cast("double")
        bad = needed | stored.isNull() | (F.abs(stored - exp[name]) > 0.0001 + 1e-12)
        fields.append(F.when(bad, F.struct(F.lit(name).alias("field"), stored.alias("stored"), exp[name].alias("expected"))))
    first = F.coalesce(*fields)
    return m.select("metric_id", "experiment_id", first.alias("d")).where(F.col("d").isNotNull()).select(
        "metric_id", "experiment_id", "d.field", "d.stored", "d.expected"
    )


def _successful_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    e = read_table(spark, data_dir, "experiments").where(F.col("status") == "success")
    m = latest_metric_rows(read_table(spark, data_dir, "model_metrics"))
    return m.join(e.select("experiment_id", "experiment_name", "model_type", "dataset", "hyperparameters"), ["experiment_id"])


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best successful run per dataset by validation F1 (then AUC, then smaller id)."""
    rows = _successful_latest(spark, data_dir).where(F.col("split") == "val")
    order = Window.partitionBy("dataset").orderBy(
        F.desc_nulls_last("f1_score"), F.desc_nulls_last("auc_roc"), "experiment_id"
    )
    return rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).select(
        "dataset", "experiment_id", "experiment_name", "model_type", "f1_score", "auc_roc"
    )


def _relative(x: Column, base: Column) -> Column:
    return (
        F.when(x.isNull() | base.isNull(), F.lit(None).cast("double"))
        .when((base == 0) & (x == 0), float("nan"))
        .when(base == 0, float("inf"))
        .otherwise((x / base - 1) * 100)
    )


def improvement_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative F1 / AUC change of each successful non-rules run over the best rules run of the
    same dataset and split."""
    rows = _successful_latest(spark, data_dir)
    base_order = Window.partitionBy("dataset", "split").orderBy(F.desc_nulls_last("f1_score"), "experiment_id")
    base = (
        rows.where(F.col("model_type") == "rules")
        .withColumn("_r", F.row_number().over(base_order))
        .where(F.col("_r") == 1)
        .select(
            "dataset",
            "split",
            F.col("experiment_id").alias("baseline_experiment_id"),
            F.col("f1_score").cast("double").alias("_bf1"),
            F.col("auc_roc").cast("double").alias("_bauc"),
        )
    )
    others = rows.where(F.col("model_type") != "rules")
    j = others.join(base, ["dataset", "split"])
    f1 = F.col("f1_score").cast("double")
    return j.select(
        "experiment_id",
        "split",
        "dataset",
        "baseline_experiment_id",
        F.when(f1.isNull() | F.col("_bf1").isNull(), F.lit(None).cast("double"))
        .otherwise(_relative(f1, F.col("_bf1")))
        .alias("f1_improvement_pct"),
        _relative(F.col("auc_roc").cast("double"), F.col("_bauc")).alias("auc_improvement_pct"),
    )


def metrics_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest metric rows unpivoted to (experiment_id, split, metric, value)."""
    m = latest_metric_rows(read_table(spark, data_dir, "model_metrics"))
    return m.select(
        "experiment_id",
        "split",
        F.expr(
            "stack(4, "
            + ", ".join(f"'{c}', CAST({c} AS double)" for c in METRIC_NAMES)
            + ") AS (metric, value)"
        ),
    )


# typed settings read out of the hyperparameter JSON
HYPERPARAMETER_FIELDS = T.StructType(
    [
        T.StructField("resampling", T.StringType()),
        T.StructField("n_estimators", T.StringType()),
        T.StructField("max_depth", T.StringType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("contamination", T.StringType()),
        T.StructField("min_rules_to_flag", T.StringType()),
    ]
)
