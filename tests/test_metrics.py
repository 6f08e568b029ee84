"""Metrics on literal scores: perfect, inverted, ties, one class, and the area identities."""

import math

from txnrisk.operators import metrics as M


def scored(spark, labels, scores, preds=None):
    preds = preds or [1 if s >= 0.5 else 0 for s in scores]
    rows = [(1, "test", i, y, s, p) for i, (y, s, p) in enumerate(zip(labels, scores, preds))]
    return spark.createDataFrame(rows, "experiment_id bigint, split string, score_id bigint, label int, score double, prediction int")


def test_perfect_and_inverted(spark):
    y = [0, 0, 0, 1, 1, 1]
    good = M.evaluation_report(scored(spark, y, [0.1, 0.2, 0.3, 0.7, 0.8, 0.9])).first()
    assert (good.precision, good.recall, good.f1, good.auc_roc, good.average_precision) == (1.0, 1.0, 1.0, 1.0, 1.0)
    bad = M.evaluation_report(scored(spark, y, [0.9, 0.8, 0.7, 0.3, 0.2, 0.1])).first()
    assert bad.f1 == 0.0 and bad.auc_roc == 0.0


def test_ties_count_half(spark):
    r = M.score_areas(scored(spark, [0, 1, 0, 1], [0.5, 0.5, 0.2, 0.9]), ["experiment_id", "split"]).first()
    # pairs: (0.5 vs 0.5) half, (0.5 vs 0.2) win, (0.9 vs 0.5) win, (0.9 vs 0.2) win
    assert math.isclose(r.auc_roc, 3.5 / 4)


def test_single_class_is_nan(spark):
    r = M.evaluation_report(scored(spark, [0, 0, 0], [0.1, 0.4, 0.6])).first()
    assert math.isnan(r.auc_roc) and math.isnan(r.average_precision) and r.tp == 0 and r.fp == 1


def test_roc_trapezoid_equals_auc(spark):
    y = [0, 1, 0, 1, 1, 0, 0, 1, 0, 0]
    s = [0.1, 0.4, 0.35, 0.8, 0.4, 0.2, 0.4, 0.9, 0.05, 0.6]
    df = scored(spark, y, s)
    pts = sorted((r.fpr, r.tpr) for r in M.roc_points(df, ["experiment_id", "split"]).collect())
    area, prev = 0.0, (0.0, 0.0)
    for p in pts:
        area += (p[0] - prev[0]) * (p[1] + prev[1]) / 2
        prev = p
    auc = M.score_areas(df, ["experiment_id", "split"]).first().auc_roc
    assert math.isclose(area, auc)


def test_monotone_transform_keeps_auc(spark):
    y = [0, 1, 0, 1, 1, 0, 0, 1]
    s = [0.1, 0.4, 0.35, 0.8, 0.4, 0.2, 0.4, 0.9]
    a = M.score_areas(scored(spark, y, s), ["experiment_id", "split"]).first().auc_roc
    b = M.score_areas(scored(spark, y, [x**3 + 2 for x in s]), ["experiment_id", "split"]).first().auc_roc
    assert math.isclose(a, b)
