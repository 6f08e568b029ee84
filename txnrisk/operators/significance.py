"""Comparing two detectors on the rows that both scored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import count_if
from txnrisk.operators.ordering import running_totals, written

#: Standard errors below this are rounding noise of equal rankings.
SMALLEST_ERROR = 1e-9


def placements(rows: DataFrame, groups: Sequence[str], score: str, name: str) -> DataFrame:
    """Add ``name``: for a fraud row the share of legitimate rows of its group that score lower, for a
    legitimate row the share of fraud rows that score higher; ties count half.

    ``rows`` has a boolean ``fraud``. Ranks come from counts per distinct score, so ties of any size
    are one row."""
    counts = rows.groupBy(*groups, score).agg(count_if(F.col("fraud")).alias("f"), count_if(~F.col("fraud")).alias("l"))
    sums = running_totals(counts, groups, score, ["f", "l"])
    lower = F.try_divide(F.col("l_below") + F.col("l") / 2, F.col("l_total"))
    higher = F.try_divide(F.col("f_total") - F.col("f_below") - F.col("f") / 2, F.col("f_total"))
    shares = sums.select(*groups, score, lower.alias("_lower"), higher.alias("_higher"))
    return rows.join(shares, [*groups, score]).withColumn(
        name, F.when(F.col("fraud"), F.col("_lower")).otherwise(F.col("_higher"))
    ).drop("_lower", "_higher")


def paired_difference(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Whether two scores of the same rows rank fraud differently by more than chance, per group.

    ``rows`` has fraud, score_a, score_b, right_a and right_b. The areas under both ROC curves are means
    of placements. As both are taken on the same rows, the error of their difference follows from the
    variance of the placements' differences (DeLong's test). With fewer than two rows of either class
    there is no variance, and the last four columns are null."""
    groups = list(groups)
    placed = placements(placements(written(rows), groups, "score_a", "place_a"), groups, "score_b", "place_b")
    fraud, moved = F.col("fraud"), F.col("place_a") - F.col("place_b")
    sums = placed.groupBy(*groups).agg(
        F.count("*").alias("n"), count_if(fraud).alias("n_fraud"),
        count_if(F.col("right_a") & ~F.col("right_b")).alias("only_a_right"),
        count_if(F.col("right_b") & ~F.col("right_a")).alias("only_b_right"),
        F.avg(F.when(fraud, F.col("place_a"))).alias("mean_a"), F.avg(F.when(fraud, F.col("place_b"))).alias("mean_b"),
        F.var_samp(F.when(fraud, moved)).alias("fraud_variance"), F.var_samp(F.when(~fraud, moved)).alias("other_variance"),
    )
    enough = (F.col("n_fraud") >= 2) & (F.col("n") - F.col("n_fraud") >= 2)
    error = F.sqrt(
        F.try_divide("fraud_variance", "n_fraud") + F.try_divide(F.col("other_variance"), F.col("n") - F.col("n_fraud"))
    )
    tested = sums.select(
        *groups, "n", "n_fraud", "only_a_right", "only_b_right",
        F.when(enough, F.col("mean_a")).alias("auc_a"), F.when(enough, F.col("mean_b")).alias("auc_b"),
        F.when(enough, F.when(error < SMALLEST_ERROR, 0.0).otherwise(error)).alias("std_error"),
    )
    return tested.withColumn("z", F.try_divide(F.col("auc_a") - F.col("auc_b"), F.col("std_error")))
