"""Ranking kernels against brute force, at the coarse and at refined bucket sizes."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.columns import seeded_key
from txnrisk.operators import ordering


@pytest.fixture(params=[ordering.BUCKET_ROWS, 5], ids=["coarse", "refined"])
def bucket_rows(request, monkeypatch):
    # a tiny bucket target forces the refinement path that large tables take
    monkeypatch.setattr(ordering, "BUCKET_ROWS", request.param)
    return request.param


def test_seeded_rank_matches_sorting(spark, bucket_rows):
    rows = [(i, i % 3 if i % 10 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, grp int")
    ranked = ordering.seeded_rank(df, ["grp"], seeded_key(7, "id"), ["id"], total_col="n", prefix_hex=1).toPandas()
    frame = pd.DataFrame(rows, columns=["id", "grp"])
    frame["key"] = [hashlib.md5(f"7|{i}".encode()).hexdigest() for i in frame["id"]]
    frame["grp"] = frame["grp"].fillna(-1)
    frame = frame.sort_values(["grp", "key", "id"])
    frame["want"] = frame.groupby("grp").cumcount() + 1
    got = ranked.assign(grp=ranked["grp"].fillna(-1)).merge(frame, on=["id", "grp"])
    assert len(got) == len(rows)
    assert (got["rank"] == got["want"]).all()
    assert (got["n"] == got.groupby("grp")["id"].transform("size")).all()


def test_running_totals_match_cumulative_sums(spark, bucket_rows):
    rng = np.random.default_rng(3)
    # one value holds a third of the weight; the rest spread over many distinct values
    values = [0.5] * 200 + [float(v) for v in rng.normal(0, 5, 400).round(1)]
    groups = [i % 2 for i in range(len(values))]
    frame = pd.DataFrame({"g": groups, "v": values}).groupby(["g", "v"]).size().rename("w").reset_index()
    df = spark.createDataFrame([(int(r.g), float(r.v), int(r.w)) for r in frame.itertuples()], "g int, v double, w long")
    got = ordering.running_totals(df, ["g"], "v", ["w"], buckets=4).toPandas().sort_values(["g", "v"])
    frame = frame.sort_values(["g", "v"])
    want_below = frame.groupby("g")["w"].cumsum() - frame["w"]
    assert got["w_below"].tolist() == want_below.tolist()
    assert got["w_total"].tolist() == frame.groupby("g")["w"].transform("sum").tolist()


@pytest.mark.parametrize("n_points", [1, 2, 7, 8, 63])
def test_bucket_index_counts_points_at_or_below(spark, n_points):
    points = sorted(float(p) for p in np.random.default_rng(n_points).integers(0, 20, n_points))
    values = [float(v) for v in range(-2, 23)] + [None]
    df = spark.createDataFrame([(v, points) for v in values], "v double, pts array<double>")
    got = ordering.bucket_index(df, "pts", "v", n_points, "b").select("v", "b").collect()
    for r in got:
        if r.v is None:
            assert r.b == 0
        else:
            assert r.b == sum(p <= r.v for p in points)


def test_exact_quantiles_match_numpy(spark, bucket_rows):
    rng = np.random.default_rng(11)
    values = [float(v) for v in rng.integers(0, 50, 300)] + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double").withColumn("g", F.lit(1))
    got = ordering.exact_quantiles(df, ["g"], "x", [0.0, 0.25, 0.5, 0.9, 1.0], buckets=4).toPandas()
    clean = np.array([v for v in values if v is not None and v == v])
    for r in got.itertuples():
        assert r.value == pytest.approx(np.quantile(clean, r.p))
