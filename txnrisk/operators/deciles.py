"""Amount deciles from the average-rank percentile.

Rank amounts ascending 1..n with ties sharing the mean of the ranks they span; p = rank / n;
decile = min(9, floor(10 p)). Computed with integers: 2 * average rank = 2 * below + count + 1,
so decile = floor(10 * (2 below + count + 1) / (2 n)) exactly.

The average rank grows strictly from one distinct amount to the next, so the decile is a
non-decreasing step function of the amount: the smallest amount of each decile from 1 to 9
that occurs (at most nine cut points) describes it completely; amounts below every cut point
are in decile 0. A heavy amount can span several deciles, so some deciles may not occur at
all, and each cut point keeps its decile number. Rows get their decile from those cut points in a projection, so
the table is never shuffled or joined by amount (a hot amount costs nothing extra); only the
distinct-amount counts are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordering import running_totals


def decile_table(df: DataFrame, amount_col: str) -> DataFrame:
    """One row per distinct amount with its decile (the small side of the join back)."""
    distinct = df.groupBy(amount_col).agg(F.count(F.lit(1)).alias("_d_n"))
    ranked = running_totals(distinct, [], amount_col, ["_d_n"])
    twice_rank = 2 * F.col("_d_n_below") + F.col("_d_n") + 1
    decile = F.least(F.lit(9), F.floor(10 * twice_rank / (2 * F.col("_d_n_total")))).cast("int")
    return ranked.select(amount_col, decile.alias("amount_decile"))


def add_amount_decile(df: DataFrame, amount_col: str) -> DataFrame:
    """Whole-table decile of every row's amount (equal amounts share a decile; a null amount
    has a null decile)."""
    return apply_decile_cuts(df, fit_decile_cuts(df.where(F.col(amount_col).isNotNull()), amount_col), amount_col)


def fit_decile_cuts(train: DataFrame, amount_col: str) -> DataFrame:
    """Cut points: the smallest amount of each decile 1..9 that occurs among ``train`` amounts.

    Stored as a table (decile int, cut double, at most nine rows) so the same cuts apply to
    every split.
    """
    return (
        decile_table(train, amount_col)
        .where(F.col("amount_decile") > 0)
        .groupBy("amount_decile")
        .agg(F.min(amount_col).alias("cut"))
        .withColumnRenamed("amount_decile", "decile")
    )


def apply_decile_cuts(df: DataFrame, cuts: DataFrame, amount_col: str) -> DataFrame:
    """Decile of each row = decile of the largest cut point at or below its amount, 0 below
    every cut point. A null amount has a null decile."""
    fitted = sorted((r["cut"], r["decile"]) for r in cuts.select("cut", "decile").collect())  # at most nine rows
    a = F.col(amount_col)
    if not fitted:
        return df.withColumn("amount_decile", F.when(a.isNotNull(), F.lit(0)))
    points = F.array(*[F.lit(float(c)) for c, _ in fitted])
    deciles = F.array(F.lit(0), *[F.lit(int(d)) for _, d in fitted])
    below = F.size(F.filter(points, lambda c: c <= a))
    decile = F.element_at(deciles, below + 1).cast("int")
    return df.withColumn("amount_decile", F.when(a.isNotNull(), decile))
