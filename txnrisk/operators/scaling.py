"""Fitted scalers and the one-hot type encoder (fit on one frame, apply to any).

Parameters are stored as small tables so a fitted transformer reloads unchanged.
The standard scaler uses the population std (divide by n), unlike ``pyspark.ml``'s
StandardScaler; min-max maps a constant column to 0 and does not clip; robust scaling centres
on the exact median and divides by the exact interquartile range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import stack
from txnrisk.operators.selection import column_quantiles

SCALERS = ("standard", "minmax", "robust")


def fit_scalers(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with the parameters of all three scalers."""
    moments = train.select(stack(list(columns), "column_name", "value")).groupBy("column_name").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    q = column_quantiles(train, columns, [0.25, 0.5, 0.75])
    qw = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    return moments.join(qw, ["column_name"], "left").select(
        "column_name", "mean", "std", "min", "max", "median", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")
    )


def apply_scalers(df: DataFrame, params: DataFrame, columns: Sequence[str], scalers: Sequence[str] = SCALERS) -> DataFrame:
    """Add ``<c>_<scaler>`` columns using fitted parameters (a few numbers per column,
    collected once and inlined as literals)."""
    unknown = [s for s in scalers if s not in SCALERS]
    if unknown:
        raise ValueError(f"unknown scaler: {unknown}")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"missing columns: {missing}")
    rows = {r["column_name"]: r for r in params.where(F.col("column_name").isin(*columns)).collect()}
    out = {}
    for c in columns:
        p, x = rows[c], F.col(c)

        def scaled(num, den):
            return F.lit(0.0) if den is None or den == 0 or den != den else num / F.lit(den)

        if "standard" in scalers:
            out[f"{c}_standard"] = scaled(x - F.lit(p["mean"]), p["std"])
        if "minmax" in scalers:
            out[f"{c}_minmax"] = scaled(x - F.lit(p["min"]), None if p["max"] is None else p["max"] - p["min"])
        if "robust" in scalers:
            out[f"{c}_robust"] = scaled(x - F.lit(p["median"]), p["iqr"])
    return df.withColumns(out)


def fit_type_encoder(train: DataFrame, column: str) -> list[str]:
    """Sorted distinct category values (a bounded list: one output column per value)."""
    return sorted(r[0] for r in train.select(column).where(F.col(column).isNotNull()).distinct().collect())


def apply_type_encoder(df: DataFrame, column: str, categories: Sequence[str]) -> DataFrame:
    """One ``<column>_<value>`` 0.0/1.0 column per fitted value; null or unseen values give all
    zeros; the source column is dropped."""
    c = F.col(column)
    return df.withColumns(
        {f"{column}_{v}": F.when(c == F.lit(v), 1.0).otherwise(0.0) for v in categories}
    ).drop(column)
