"""Binary-classification metrics over scored rows, for many (model, split) groups at once.

Everything is exact: scores are collapsed to distinct values per group with positive and
negative counts, and prefix counts over the score order (:func:`running_totals`) give every
curve point and area. No binning, no sampling, no single-task sort of a large group.

For a distinct threshold t of a group with P positives and N negatives:
  tp(t) = P - pos_below(t), fp(t) = N - neg_below(t)   (rows with score >= t)
  AUC-ROC = sum_t pos_t * (neg_below(t) + neg_t / 2) / (P * N)
  average precision = sum_t (pos_t / P) * tp(t) / (tp(t) + fp(t))
  PR trapezoid = sum_t (pos_t / P) * (prec(t) + prec(t_prev)) / 2, where t_prev is the next
  higher threshold, whose counts are (tp - pos_t, fp - neg_t); before the first one the
  end point (recall 0, precision 1) is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import count_if, f1_from_counts, ratio
from txnrisk.operators.ordering import running_totals

NAN = float("nan")


def unique_scores(scored: DataFrame, id_col: str = "score_id") -> DataFrame:
    """Drop logged repeats: rows sharing ``id_col`` are copies of one row."""
    return scored.dropDuplicates([id_col])


def valid_score(score: str = "score") -> Column:
    s = F.col(score)
    return s.isNotNull() & ~F.isnan(s)


def confusion(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """tp, fp, tn, fn, precision, recall, f1, n, n_fraud, fraud_rate per group."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    counts = df.groupBy(*group_cols).agg(
        count_if(p & y).alias("tp"),
        count_if(p & ~y).alias("fp"),
        count_if(~p & ~y).alias("tn"),
        count_if(~p & y).alias("fn"),
        F.count(F.lit(1)).alias("n"),
        count_if(y).alias("n_fraud"),
    )
    precision, recall, f1 = f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.withColumns(
        {
            "precision": precision,
            "recall": recall,
            "f1": f1,
            "fraud_rate": ratio(F.col("n_fraud").cast("double"), F.col("n").cast("double")),
        }
    )


def score_counts(df: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per (group, distinct valid score) with positives, negatives and prefix counts."""
    y = F.col(label) == 1
    distinct = (
        df.where(valid_score(score))
        .groupBy(*group_cols, F.col(score).alias("threshold"))
        .agg(count_if(y).alias("pos"), count_if(~y).alias("neg"))
    )
    return running_totals(distinct, group_cols, "threshold", ["pos", "neg"])


def _cumulative(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "tp": F.col("pos_total") - F.col("pos_below"),
            "fp": F.col("neg_total") - F.col("neg_below"),
        }
    )


def auc_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """auc_roc, pr_auc_trapezoid, average_precision, positives, negatives per group."""
    c = _cumulative(counts)
    P = F.col("pos_total").cast("double")
    N = F.col("neg_total").cast("double")
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prev_prec = F.when(prev_tp + prev_fp == 0, 1.0).otherwise(prev_tp / (prev_tp + prev_fp))
    parts = c.select(
        *group_cols,
        "pos_total",
        "neg_total",
        (F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_auc"),
        F.when(F.col("pos") > 0, F.col("pos") * prec).otherwise(0.0).alias("_ap"),
        F.when(F.col("pos") > 0, F.col("pos") * (prec + prev_prec) / 2.0).otherwise(0.0).alias("_tr"),
    )
    agg = parts.groupBy(*group_cols).agg(
        F.first("pos_total").alias("positives"),
        F.first("neg_total").alias("negatives"),
        F.sum("_auc").alias("_auc"),
        F.sum("_ap").alias("_ap"),
        F.sum("_tr").alias("_tr"),
    )
    P = F.col("positives").cast("double")
    N = F.col("negatives").cast("double")
    return agg.select(
        *group_cols,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when((P > 0) & (N > 0), F.col("_auc") / (P * N)).otherwise(NAN).alias("auc_roc"),
        F.when(P > 0, F.col("_tr") / P).otherwise(NAN).alias("pr_auc_trapezoid"),
        F.when(P > 0, F.col("_ap") / P).otherwise(NAN).alias("average_precision"),
    )


def score_areas(df: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    return auc_from_counts(score_counts(df, group_cols, score, label), group_cols)


def roc_points(df: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """(threshold, tp, fp, tpr, fpr) at every distinct score; one-class groups are absent."""
    c = _cumulative(score_counts(df, group_cols, score, label))
    return c.where((F.col("pos_total") > 0) & (F.col("neg_total") > 0)).select(
        *group_cols,
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.col("tp") / F.col("pos_total")).alias("tpr"),
        (F.col("fp") / F.col("neg_total")).alias("fpr"),
    )


def pr_points(df: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """(threshold, precision, recall) at every distinct score plus the end point (null, 1, 0);
    groups without positives are absent."""
    c = _cumulative(score_counts(df, group_cols, score, label)).where(F.col("pos_total") > 0)
    points = c.select(
        *group_cols,
        "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("pos_total")).alias("recall"),
    )
    ends = c.select(*group_cols).distinct().select(
        *group_cols,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def evaluation_report(scored: DataFrame, group_cols: Sequence[str] = ("experiment_id", "split")) -> DataFrame:
    """Counts, confusion cells, precision / recall / F1 and the three score areas per group."""
    group_cols = list(group_cols)
    conf = confusion(scored, group_cols)
    areas = score_areas(scored, group_cols)
    cond = [conf[c].eqNullSafe(areas[c]) for c in group_cols]
    joined = conf.join(areas, cond, "left").select(
        *[conf[c] for c in group_cols],
        conf["n"],
        conf["n_fraud"],
        conf["fraud_rate"],
        conf["tp"],
        conf["fp"],
        conf["tn"],
        conf["fn"],
        conf["precision"],
        conf["recall"],
        conf["f1"],
        F.coalesce(areas["auc_roc"], F.lit(NAN)).alias("auc_roc"),
        F.coalesce(areas["pr_auc_trapezoid"], F.lit(NAN)).alias("pr_auc_trapezoid"),
        F.coalesce(areas["average_precision"], F.lit(NAN)).alias("average_precision"),
    )
    return joined


def fold_metrics(folded: DataFrame, group_col: str = "experiment_id", fold_col: str = "fold") -> DataFrame:
    """Per (group, fold): n_val, n_train (the group's other rows), precision, recall, f1, auc_roc."""
    conf = confusion(folded, [group_col, fold_col])
    areas = score_areas(folded, [group_col, fold_col])
    sizes = folded.groupBy(group_col).agg(F.count(F.lit(1)).alias("_all"))
    out = (
        conf.join(areas.select(group_col, fold_col, "auc_roc"), [group_col, fold_col], "left")
        .join(sizes, [group_col], "inner")
    )
    return out.select(
        group_col,
        F.col(fold_col).cast("int").alias(fold_col),
        (F.col("_all") - F.col("n")).alias("n_train"),
        F.col("n").alias("n_val"),
        "precision",
        "recall",
        "f1",
        F.coalesce("auc_roc", F.lit(NAN)).alias("auc_roc"),
    )


def fold_summary(folds: DataFrame, group_col: str = "experiment_id", metrics: Sequence[str] = ()) -> DataFrame:
    """Mean and sample std of each metric over folds with a non-NaN value (std 0 for one fold,
    mean NaN and std 0 for none)."""
    metrics = list(metrics) or ["precision", "recall", "f1", "auc_roc"]
    long = folds.select(
        group_col,
        F.expr(
            f"stack({len(metrics)}, "
            + ", ".join(f"'{m}', CAST(`{m}` AS double)" for m in metrics)
            + ") AS (metric, value)"
        ),
    ).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    agg = long.groupBy(group_col, "metric").agg(
        F.count("value").cast("int").alias("folds"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    return agg.select(
        group_col,
        "metric",
        "folds",
        F.coalesce("mean", F.lit(NAN)).alias("mean"),
        F.when(F.col("folds") <= 1, 0.0).otherwise(F.coalesce("std", F.lit(0.0))).alias("std"),
    )
