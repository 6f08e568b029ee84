"""Per-account history features without a per-account task.

The history of a row is the account's rows at strictly smaller time steps, so all rows of an
account at one step share one history. The operators therefore

1. collapse rows to one row per (account, step) with count, mean and centred sum of squares
   (a map-side combined aggregate: a hot account costs no more than its number of steps);
2. run the account-ordered windows over that small table (one sort, all features);
3. join the per-step results back to the rows on (account, step), which spreads a hot account
   over as many join keys as it has steps (adaptive execution splits any remaining skew).

Variance is merged from per-step partials around a per-account reference value (the mean of
the account's first step), which keeps the sums of squares well conditioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import ratio

_PRE = Window.unboundedPreceding


def step_aggregates(df: DataFrame, account: str, step: str, amount: str) -> DataFrame:
    """One row per (account, step): rows ``_n``, mean ``_mean``, centred square sum ``_m2``,
    and the range of amounts ``_low`` to ``_high``."""
    return df.groupBy(account, step).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(amount).alias("_mean"),
        (F.var_pop(amount) * F.count(F.lit(1))).alias("_m2"),
        F.min(amount).alias("_low"),
        F.max(amount).alias("_high"),
    )


def step_history(per_step: DataFrame, account: str, step: str) -> DataFrame:
    """Window pass over (account, step) aggregates: history stats and velocity counts."""
    order = Window.partitionBy(account).orderBy(step)
    before = order.rowsBetween(_PRE, -1)
    ref = F.first("_mean").over(order.rowsBetween(_PRE, Window.currentRow))
    d = F.col("_mean") - F.col("_ref")
    staged = per_step.withColumn("_ref", ref).withColumns(
        {"_s": F.col("_n") * d, "_q": F.col("_m2") + F.col("_n") * d * d}
    )
    n_before = F.coalesce(F.sum("_n").over(before), F.lit(0))
    s_before = F.coalesce(F.sum("_s").over(before), F.lit(0.0))
    q_before = F.coalesce(F.sum("_q").over(before), F.lit(0.0))
    hours = Window.partitionBy(account).orderBy(step)
    out = staged.select(
        account,
        step,
        n_before.cast("int").alias("user_txn_count_so_far"),
        s_before.alias("_sb"),
        q_before.alias("_qb"),
        "_ref",
        F.min("_low").over(before).alias("_low"),
        F.max("_high").over(before).alias("_high"),
        F.coalesce(F.sum("_n").over(hours.rangeBetween(-1, -1)), F.lit(0)).cast("int").alias("txn_frequency_1h"),
        F.coalesce(F.sum("_n").over(hours.rangeBetween(-24, -1)), F.lit(0)).cast("int").alias("txn_frequency_24h"),
        (F.col(step) - F.lag(step).over(hours)).cast("int").alias("time_since_last_txn"),
    )
    n = F.col("user_txn_count_so_far")
    # Equal amounts have no spread; the sums alone would leave a trace of rounding.
    equal = F.col("_low") == F.col("_high")
    mean = F.when(equal, F.col("_low")).when(n > 0, F.col("_ref") + F.col("_sb") / n).otherwise(0.0)
    var = F.when(~equal & (n >= 2), F.greatest((F.col("_qb") - F.col("_sb") * F.col("_sb") / n) / (n - 1), F.lit(0.0)))
    return out.withColumns(
        {"user_amount_mean_so_far": mean, "user_amount_std_so_far": F.coalesce(F.sqrt(var), F.lit(0.0))}
    ).drop("_sb", "_qb", "_ref", "_low", "_high")


def add_account_history(
    df: DataFrame,
    account: str = "nameOrig",
    step: str = "step",
    amount: str = "amount",
) -> DataFrame:
    """Add history and velocity columns to every row.

    user_txn_count_so_far, user_amount_mean_so_far (0 if none), user_amount_std_so_far (sample,
    0 if fewer than 2), amount_zscore (0 when std is 0), amount_deviation_pct (0 when mean is 0),
    txn_frequency_1h (rows at step-1), txn_frequency_24h (rows in [step-24, step)),
    time_since_last_txn (steps since the previous step, null if none), user_anomaly_score
    (abs z-score). Rows at the same step never see each other.
    """
    hist = step_history(step_aggregates(df, account, step, amount), account, step)
    joined = df.join(hist, [account, step], "left")
    mean, std, a = F.col("user_amount_mean_so_far"), F.col("user_amount_std_so_far"), F.col(amount)
    z = F.when(std == 0, 0.0).otherwise(ratio(a - mean, std))
    return joined.withColumns(
        {
            "amount_zscore": z,
            "amount_deviation_pct": F.when(mean == 0, 0.0).otherwise(ratio(F.abs(a - mean), mean)),
        }
    ).withColumn("user_anomaly_score", F.abs(F.col("amount_zscore")))


HISTORY_COLUMNS = [
    "user_txn_count_so_far",
    "user_amount_mean_so_far",
    "user_amount_std_so_far",
    "amount_zscore",
    "amount_deviation_pct",
]
VELOCITY_COLUMNS = ["txn_frequency_1h", "txn_frequency_24h", "time_since_last_txn", "user_anomaly_score"]
