"""Evaluation jobs over logged per-row scores: curves, areas, reports, folds, ensembles.

All experiments and splits are evaluated in one plan: grouping keys carry (experiment, split),
so a run with a third of the rows is spread by the score-order buckets, not sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnrisk.functions.columns import f1_from_counts
from txnrisk.operators import metrics as M
from txnrisk.operators.ensemble import combine_scores, disagreement, pick_component_runs, strategy_long
from txnrisk.operators.ordering import exact_quantiles, seeded_class_rank
from txnrisk.sources.schemas import SPLITS
from txnrisk.sources.tables import committed, materialize, output_dir, read_table, table_path

GROUP = ["experiment_id", "split"]


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores with repeats removed (rows sharing a score_id are copies)."""
    return M.unique_scores(read_table(spark, data_dir, "scored_rows"))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_points(scores(spark, data_dir), GROUP)


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_points(scores(spark, data_dir), GROUP)


def pr_auc_trapezoid(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_areas(scores(spark, data_dir), GROUP).select(*GROUP, "pr_auc_trapezoid")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_areas(scores(spark, data_dir), GROUP).select(*GROUP, "average_precision")


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_areas(scores(spark, data_dir), GROUP).select(*GROUP, "positives", "negatives", "auc_roc")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion(scores(spark, data_dir), GROUP).select(
        *GROUP, "tp", "fp", "tn", "fn", "precision", "recall", "f1", "n", "n_fraud", "fraud_rate"
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per experiment and split, computed once per input; also written as one JSON document
    per pair."""
    out = output_dir(spark, "evaluation_reports", table_path(data_dir, "scored_rows"))
    report = materialize(spark, f"{out}/table", lambda: M.evaluation_report(scores(spark, data_dir), GROUP))
    if not committed(spark, f"{out}/json"):
        report.write.mode("overwrite").partitionBy(*GROUP).json(f"{out}/json")
    return report


def registry_metric_rows(report: DataFrame) -> DataFrame:
    """Evaluation report rows in the registry's metric-row types."""

    def dec(c):
        return F.when(~F.isnan(c), c.cast("decimal(6,4)"))

    extra = F.to_json(
        F.struct(
            F.when(~F.isnan("pr_auc_trapezoid"), F.col("pr_auc_trapezoid")).alias("pr_auc"),
            F.col("n"),
            F.col("n_fraud"),
            F.col("fraud_rate"),
        ),
        {"ignoreNullFields": "false"},
    )
    return report.select(
        "experiment_id",
        "split",
        dec(F.col("precision")).alias("precision_score"),
        dec(F.col("recall")).alias("recall_score"),
        dec(F.col("f1")).alias("f1_score"),
        dec(F.col("auc_roc")).alias("auc_roc"),
        F.col("tp").cast("int").alias("true_positives"),
        F.col("fp").cast("int").alias("false_positives"),
        F.col("tn").cast("int").alias("true_negatives"),
        F.col("fn").cast("int").alias("false_negatives"),
        F.lit(0.5).cast("decimal(6,4)").alias("threshold"),
        extra.alias("extra_metrics"),
        F.current_timestamp().alias("recorded_at"),
    )


def append_metric_rows(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append metric rows to a metrics table, skipping rows already recorded with the same run,
    split and rounded metrics (a rerun of the same report adds nothing). Splits must be
    train/val/test."""
    bad = rows.where(F.col("split").isNull() | ~F.col("split").isin(*SPLITS)).limit(1).count()
    if bad:
        raise ValueError("metric rows with a split outside train/val/test")
    key = [c for c in rows.columns if c not in ("recorded_at", "extra_metrics")]
    try:
        existing = spark.read.parquet(table).select(*key)
        new = rows.join(existing, [rows[c].eqNullSafe(existing[c]) for c in key], "left_anti")
    except AnalysisException:
        new = rows
    new.write.mode("append").parquet(table)


def metrics_registry_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry metric rows of every (experiment, split) report, appended once to the metrics
    table."""
    rows = registry_metric_rows(evaluation_report(spark, data_dir))
    table = output_dir(spark, "registry_model_metrics", table_path(data_dir, "scored_rows"))
    append_metric_rows(spark, rows, table)
    return rows


CV_SEED = 42
CV_FOLDS = 5


def assign_score_folds(scored: DataFrame, k: int = CV_FOLDS, seed: int = CV_SEED) -> DataFrame:
    """Stratified folds of logged rows: per experiment and label, rank by the seeded MD5 of the
    row id (ties: smaller score_id); fold = (rank - 1) mod k."""
    if k < 2:
        raise ValueError("k must be at least 2")
    ranked = seeded_class_rank(
        scored, "label", "row_id", seed, total_col=None, extra_groups=["experiment_id"], tiebreak=["score_id"]
    )
    return ranked.withColumn("fold", F.pmod(F.col("rank") - 1, F.lit(k)).cast("int")).drop("rank")


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fold_metrics(assign_score_folds(scores(spark, data_dir)))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fold_summary(cv_fold_metrics(spark, data_dir))


RULE_COUNTS = (2, 3, 4)


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the minimum firing-rule count k on validation F1 (ties: smaller k) per rules run and
    report the same k on test; test never influences the choice."""
    runs = read_table(spark, data_dir, "experiments").where(F.col("model_type") == "rules").select("experiment_id")
    s = scores(spark, data_dir).join(runs, ["experiment_id"], "left_semi").where(M.valid_score())
    counts = s.groupBy("experiment_id", "split", F.round(F.col("score") * 4).cast("int").alias("rc"), "label").agg(
        F.count(F.lit(1)).alias("n")
    )
    ks = counts.withColumn("k", F.explode(F.array(*[F.lit(k) for k in RULE_COUNTS])))
    flag, y = F.col("rc") >= F.col("k"), F.col("label") == 1

    def f1(split):
        on = F.col("split") == split
        tp = F.sum(F.when(on & flag & y, F.col("n")).otherwise(0))
        fp = F.sum(F.when(on & flag & ~y, F.col("n")).otherwise(0))
        fn = F.sum(F.when(on & ~flag & y, F.col("n")).otherwise(0))
        return f1_from_counts(tp, fp, fn)[2]

    per_k = ks.groupBy("experiment_id", "k").agg(f1("val").alias("val_f1"), f1("test").alias("test_f1"))
    # every run gets all three k, even without rows of a split
    grid = runs.withColumn("k", F.explode(F.array(*[F.lit(k) for k in RULE_COUNTS])))
    full = grid.join(per_k, ["experiment_id", "k"], "left").fillna(0.0, ["val_f1", "test_f1"])
    best = Window.partitionBy("experiment_id").orderBy(F.desc("val_f1"), "k")
    return full.withColumn("chosen", F.row_number().over(best) == 1).select(
        "experiment_id", F.col("k").cast("int").alias("k"), "val_f1", "test_f1", "chosen"
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, the largest boosted-trees run and the largest isolation-forest run combined
    per transaction by or / and / weighted voting."""
    exps = read_table(spark, data_dir, "experiments")
    s = scores(spark, data_dir)
    a, b = pick_component_runs(exps, s, "xgboost", "isolation_forest")
    return combine_scores(s, a, b).drop("pred_a", "pred_b")


def ensemble_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    exps = read_table(spark, data_dir, "experiments")
    s = scores(spark, data_dir)
    a, b = pick_component_runs(exps, s, "xgboost", "isolation_forest")
    return disagreement(combine_scores(s, a, b))


def ensemble_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, AUC-ROC of the three strategies; the best strategy per dataset is
    chosen on validation rows only (ties in the order or, and, weighted_voting)."""
    exps = read_table(spark, data_dir, "experiments")
    s = scores(spark, data_dir)
    a, b = pick_component_runs(exps, s, "xgboost", "isolation_forest")
    long = strategy_long(combine_scores(s, a, b))
    group = ["dataset", "split", "strategy"]
    conf = M.confusion(long, group)
    areas = M.score_areas(long, group)
    res = conf.join(areas.select(*group, "auc_roc"), group, "left").select(
        *group, "tp", "fp", "fn", "precision", "recall", "f1", F.coalesce("auc_roc", F.lit(M.NAN)).alias("auc_roc")
    )
    order = F.when(F.col("strategy") == "or", 0).when(F.col("strategy") == "and", 1).otherwise(2)
    pick = Window.partitionBy("dataset").orderBy(F.desc("f1"), order)
    best = (
        res.where(F.col("split") == "val")
        .withColumn("_r", F.row_number().over(pick))
        .where(F.col("_r") == 1)
        .select("dataset", "strategy", F.lit(True).alias("best"))
    )
    return res.join(best, ["dataset", "strategy"], "left").withColumn("best", F.coalesce("best", F.lit(False)))


CONTAMINATION = 0.01


def anomaly_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest scores normalised with train extremes to [0, 1] (higher = more
    anomalous) and flagged below the contamination quantile of train scores."""
    runs = read_table(spark, data_dir, "experiments").where(F.col("model_type") == "isolation_forest")
    s = scores(spark, data_dir).join(runs.select("experiment_id"), ["experiment_id"], "left_semi").where(M.valid_score())
    train = s.where(F.col("split") == "train")
    extremes = train.groupBy("experiment_id").agg(F.min("score").alias("mn"), F.max("score").alias("mx"))
    cut = exact_quantiles(train, ["experiment_id"], "score", [CONTAMINATION]).select(
        "experiment_id", F.col("value").alias("cutoff")
    )
    j = s.join(extremes, ["experiment_id"], "left").join(cut, ["experiment_id"], "left")
    mn, mx = F.col("mn"), F.col("mx")
    norm = F.when(mx.isNull() | (mx == mn), 0.5).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), (mx - F.col("score")) / (mx - mn)))
    )
    return j.select(
        "score_id",
        "experiment_id",
        "split",
        "score",
        norm.alias("normalized"),
        "cutoff",
        F.when(F.col("score") < F.col("cutoff"), 1).otherwise(0).cast("int").alias("flag"),
    )



# Reference SQL (DuckDB) used to test the evaluation jobs; the AUC one counts pairs directly.
_VALID_SCORES = """
v AS (SELECT DISTINCT * FROM scored_rows WHERE score IS NOT NULL AND NOT isnan(score))"""

AUC_ROC_SQL = f"""
WITH {_VALID_SCORES},
pairs AS (
  SELECT p.experiment_id, p.split,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM v p JOIN v n ON p.experiment_id = n.experiment_id AND p.split = n.split
  WHERE p.label = 1 AND n.label <> 1 GROUP BY ALL),
cnt AS (SELECT experiment_id, split, count(*) FILTER (WHERE label = 1) AS positives,
               count(*) FILTER (WHERE label <> 1) AS negatives FROM v GROUP BY ALL)
SELECT cnt.experiment_id, cnt.split, positives, negatives,
  CASE WHEN positives = 0 OR negatives = 0 THEN 'NaN'::DOUBLE
       ELSE pairs.wins / (positives * negatives) END AS auc_roc
FROM cnt LEFT JOIN pairs USING (experiment_id, split)
"""

_CURVE = f"""
WITH {_VALID_SCORES},
c AS (SELECT experiment_id, split, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM v GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER g AS P, sum(neg) OVER g AS N
      FROM c WINDOW w AS (PARTITION BY experiment_id, split ORDER BY threshold DESC),
                    g AS (PARTITION BY experiment_id, split))"""

ROC_CURVE_POINTS_SQL = f"""{_CURVE}
SELECT experiment_id, split, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / P AS tpr, fp / N AS fpr
FROM r WHERE P > 0 AND N > 0
"""

PR_CURVE_POINTS_SQL = f"""{_CURVE}
SELECT experiment_id, split, threshold, tp / (tp + fp) AS precision, tp / P AS recall FROM r WHERE P > 0
UNION ALL
SELECT DISTINCT experiment_id, split, NULL, 1.0, 0.0 FROM r WHERE P > 0
"""

AVERAGE_PRECISION_SQL = f"""{_CURVE}
SELECT experiment_id, split,
  CASE WHEN max(P) = 0 THEN 'NaN'::DOUBLE ELSE sum(pos / P * tp / (tp + fp)) END AS average_precision
FROM r GROUP BY ALL
"""

PR_AUC_TRAPEZOID_SQL = f"""{_CURVE},
pts AS (
  SELECT experiment_id, split, tp / (tp + fp) AS prec, tp / P AS rec, P FROM r WHERE P > 0
  UNION ALL SELECT DISTINCT experiment_id, split, 1.0, 0.0, P FROM r WHERE P > 0),
o AS (SELECT *, lag(prec) OVER w AS pp, lag(rec) OVER w AS pr FROM pts
      WINDOW w AS (PARTITION BY experiment_id, split ORDER BY rec, prec DESC))
SELECT experiment_id, split, sum(coalesce(abs(rec - pr) * (prec + pp) / 2, 0)) AS pr_auc_trapezoid
FROM o GROUP BY ALL
UNION ALL
SELECT experiment_id, split, 'NaN'::DOUBLE FROM r GROUP BY ALL HAVING max(P) = 0
"""

CONFUSION_METRICS_SQL = """
WITH s AS (SELECT DISTINCT * FROM scored_rows),
c AS (SELECT experiment_id, split,
  count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
  count(*) FILTER (WHERE prediction <> 1 AND label <> 1) AS tn, count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn,
  count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_fraud FROM s GROUP BY ALL),
p AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       n_fraud / n AS fraud_rate FROM p
"""

CV_FOLD_METRICS_SQL = """
WITH s AS (SELECT DISTINCT * FROM scored_rows),
f AS (SELECT *, (row_number() OVER (PARTITION BY experiment_id, label
                  ORDER BY md5('42|' || row_id::VARCHAR), score_id) - 1) % 5 AS fold FROM s),
c AS (SELECT experiment_id, fold,
  count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
  count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn, count(*) AS n_val FROM f GROUP BY ALL),
t AS (SELECT experiment_id, count(*) AS n_all FROM s GROUP BY ALL),
v AS (SELECT * FROM f WHERE score IS NOT NULL AND NOT isnan(score)),
pairs AS (
  SELECT p.experiment_id, p.fold,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins,
         count(*) AS np
  FROM v p JOIN v n ON p.experiment_id = n.experiment_id AND p.fold = n.fold
  WHERE p.label = 1 AND n.label <> 1 GROUP BY ALL),
m AS (SELECT c.*, n_all - n_val AS n_train,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
        coalesce(wins / np, 'NaN'::DOUBLE) AS auc_roc
      FROM c JOIN t USING (experiment_id) LEFT JOIN pairs USING (experiment_id, fold))
SELECT experiment_id, fold::INT AS fold, n_train, n_val, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1, auc_roc
FROM m
"""

RULE_THRESHOLD_SWEEP_SQL = """
WITH s AS (SELECT DISTINCT r.* FROM scored_rows r JOIN experiments e USING (experiment_id)
           WHERE e.model_type = 'rules' AND score IS NOT NULL AND NOT isnan(score)),
k AS (SELECT experiment_id, unnest([2, 3, 4]) AS k FROM experiments WHERE model_type = 'rules'),
c AS (SELECT k.experiment_id, k.k, sp.split,
   count(s.score_id) FILTER (WHERE round(s.score * 4) >= k.k AND s.label = 1) AS tp,
   count(s.score_id) FILTER (WHERE round(s.score * 4) >= k.k AND s.label <> 1) AS fp,
   count(s.score_id) FILTER (WHERE round(s.score * 4) < k.k AND s.label = 1) AS fn
  FROM k CROSS JOIN (VALUES ('val'), ('test')) sp(split)
  LEFT JOIN s ON s.experiment_id = k.experiment_id AND s.split = sp.split GROUP BY ALL),
f AS (SELECT *, CASE WHEN tp = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c),
w AS (SELECT experiment_id, k, max(f1) FILTER (WHERE split = 'val') AS val_f1,
             max(f1) FILTER (WHERE split = 'test') AS test_f1 FROM f GROUP BY ALL)
SELECT experiment_id, k::INT AS k, val_f1, test_f1,
  row_number() OVER (PARTITION BY experiment_id ORDER BY val_f1 DESC, k) = 1 AS chosen FROM w
"""
