"""Exact ranks and prefix sums without a single-task sort.

A plain ``Window.partitionBy(group).orderBy(x)`` sends a whole group to one task; when one
label holds 99.8 % of the rows, or one run a third of the scores, that task is the job. The two
kernels here split each group into ordered buckets, prefix-sum the small bucket totals, and
finish inside each bucket:

* :func:`seeded_rank` ranks rows inside a group by a seeded MD5 key. MD5 is uniform, so its
  leading hex digits give balanced buckets for free.
* :func:`running_totals` gives, for each distinct value of a group, the sums of weight columns
  over all smaller values. Bucket boundaries come from per-group approximate quantiles, so
  buckets stay balanced whatever the value distribution; only the bucket totals table (groups x
  buckets rows) sees a group-wide window.

Both take one path at every size. When a bucket would hold more than ``BUCKET_ROWS`` rows, the
buckets are refined (more hex digits, more quantile splits), so that no task sorts more than
about that many rows, however large the table grows.

The bucket tables are written first, so their size in bytes is known when Spark plans the join
against them: under its broadcast threshold they are broadcast, else both sides are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import seeded_key
from txnrisk.sources.tables import scratch_dir

_PRE = Window.unboundedPreceding


# Target size (rows) of the largest bucket that one task sorts.
BUCKET_ROWS = 2_000_000

# Finest bucketing: eight hex digits of the key, and at most this many quantile splits.
MAX_PREFIX_HEX = 8
MAX_SPLITS = 1 << 16


def written(df: DataFrame) -> DataFrame:
    """``df`` from a table of its own, so that several uses don't compute it again."""
    path = scratch_dir(df.sparkSession, "buckets")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of a large table with a per-group table on ``keys`` (null-safe equality).

    The per-group table is written first, so Spark knows its bytes and broadcasts it only if they
    are within its threshold. Keys are renamed, so joining two tables derived from one source
    stays unambiguous.
    """
    keys = list(keys)
    renamed = written(small.select(*[F.col(k).alias(f"_j_{k}") for k in keys], *[c for c in small.columns if c not in keys]))
    cond = [F.col(k).eqNullSafe(F.col(f"_j_{k}")) for k in keys]
    return big.join(renamed, cond, "inner").drop(*[f"_j_{k}" for k in keys])


def seeded_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    key: Column,
    tiebreak: Sequence[str],
    rank_col: str = "rank",
    prefix_hex: int = 3,
    total_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1-based rank of each row within ``group_cols`` ordered by
    (``key``, *tiebreak*) ascending; ``key`` must be a lowercase hex string (e.g. an MD5).

    Rows are bucketed by the first ``prefix_hex`` hex digits of the key (more digits when a
    bucket would exceed ``BUCKET_ROWS``); bucket counts are prefix-summed per group and each
    bucket is ranked on its own. With ``total_col`` the group size is added as well.
    """
    group_cols = list(group_cols)

    def bucketed(digits: int) -> tuple[DataFrame, DataFrame]:
        rows = df.withColumn("_rk_key", key).withColumn("_rk_bucket", F.substring("_rk_key", 1, digits))
        return rows, rows.groupBy(*group_cols, "_rk_bucket").agg(F.count(F.lit(1)).alias("_rk_n"))

    digits = prefix_hex
    keyed, counts = bucketed(digits)
    biggest = counts.agg(F.max("_rk_n")).first()[0] or 0
    while biggest > BUCKET_ROWS * 16 ** (digits - prefix_hex) and digits < MAX_PREFIX_HEX:
        digits += 1
    if digits > prefix_hex:
        keyed, counts = bucketed(digits)
    w = Window.partitionBy(*group_cols).orderBy("_rk_bucket")
    offsets = counts.select(
        *group_cols,
        "_rk_bucket",
        F.coalesce(F.sum("_rk_n").over(w.rowsBetween(_PRE, -1)), F.lit(0)).alias("_rk_off"),
        *([F.sum("_rk_n").over(Window.partitionBy(*group_cols)).alias(total_col)] if total_col else []),
    )
    joined = join_small(keyed, offsets, [*group_cols, "_rk_bucket"])
    inner = Window.partitionBy(*group_cols, "_rk_bucket").orderBy("_rk_key", *tiebreak)
    return joined.withColumn(rank_col, (F.col("_rk_off") + F.row_number().over(inner)).cast("long")).drop(
        "_rk_key", "_rk_bucket", "_rk_off"
    )


def seeded_class_rank(
    df: DataFrame,
    class_col: str,
    id_col: str,
    seed: int,
    rank_col: str = "rank",
    total_col: str | None = "class_rows",
    extra_groups: Sequence[str] = (),
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Rank rows within each class by MD5 of ``'<seed>|<id>'`` (ties: smaller id)."""
    return seeded_rank(
        df,
        [*extra_groups, class_col],
        seeded_key(seed, id_col),
        list(tiebreak) if tiebreak is not None else [id_col],
        rank_col=rank_col,
        total_col=total_col,
    )


def bucket_index(df: DataFrame, points: str, value_col: str, n_points: int, out: str) -> DataFrame:
    """Add ``out`` = number of entries of the ascending array column ``points`` (length
    ``n_points``) that are at or below ``value_col``, by binary search (about log2 n_points
    comparisons per row instead of n_points)."""
    v = F.col(value_col)
    df = df.withColumn(out, F.lit(0))
    step = 1 << max(n_points, 1).bit_length()
    while step > 1:
        step //= 2
        probe = F.col(out) + step
        hit = (probe <= n_points) & F.coalesce(F.try_element_at(points, probe) <= v, F.lit(False))
        df = df.withColumn(out, F.when(hit, probe).otherwise(F.col(out)))
    return df.withColumn(out, F.col(out).cast("int"))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    buckets: int = 16,
) -> DataFrame:
    """Prefix sums over an ascending order, per group.

    ``df`` holds one row per (group, distinct value) with weight columns ``sum_cols`` (collapse
    rows to distinct values first: ties then never split). ``buckets`` is the starting number
    of quantile buckets per group; a group larger than ``buckets * BUCKET_ROWS`` values gets
    more. For each weight column ``c`` the
    result gains ``c_below`` (sum over smaller values of the group) and ``c_total`` (group sum).
    """
    if not group_cols:
        return running_totals(df.withColumn("_rt_all", F.lit(0)), ["_rt_all"], value_col, sum_cols, buckets).drop(
            "_rt_all"
        )
    group_cols = list(group_cols)

    # Counts, split points, bucket totals and the result all read the distinct values.
    df = written(df)
    biggest = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    if biggest > BUCKET_ROWS * buckets:
        buckets = min(MAX_SPLITS, 1 << (-(-biggest // BUCKET_ROWS) - 1).bit_length())
    probs = [i / buckets for i in range(1, buckets)]
    splits = df.groupBy(*group_cols).agg(F.percentile_approx(value_col, probs, 10 * buckets).alias("_rt_splits"))
    with_bucket = bucket_index(
        join_small(df, splits, group_cols), "_rt_splits", value_col, buckets - 1, "_rt_bucket"
    ).drop("_rt_splits")
    totals = with_bucket.groupBy(*group_cols, "_rt_bucket").agg(*[F.sum(c).alias(c) for c in sum_cols])
    wb = Window.partitionBy(*group_cols).orderBy("_rt_bucket")
    wg = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        "_rt_bucket",
        *[F.coalesce(F.sum(c).over(wb.rowsBetween(_PRE, -1)), F.lit(0)).alias(f"_rt_off_{c}") for c in sum_cols],
        *[F.sum(c).over(wg).alias(f"{c}_total") for c in sum_cols],
    )
    joined = join_small(with_bucket, offsets, [*group_cols, "_rt_bucket"])
    wi = Window.partitionBy(*group_cols, "_rt_bucket").orderBy(value_col).rowsBetween(_PRE, -1)
    out = joined.withColumns(
        {f"{c}_below": F.col(f"_rt_off_{c}") + F.coalesce(F.sum(c).over(wi), F.lit(0)) for c in sum_cols}
    )
    return out.drop("_rt_bucket", *[f"_rt_off_{c}" for c in sum_cols])


def exact_quantiles(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    buckets: int = 16,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics (0-based position
    p*(n-1)), per group, without collecting a group into one task.

    Returns one row per (group, p) with columns ``p`` and ``value`` (null for an empty group).
    Null and NaN values are ignored.
    """
    if not group_cols:
        out = exact_quantiles(values.withColumn("_q_all", F.lit(0)), ["_q_all"], value_col, probs, buckets)
        return out.drop("_q_all")
    group_cols = list(group_cols)
    v = F.col(value_col)
    distinct = (
        values.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_q_n"))
    )
    ranked = running_totals(distinct, group_cols, value_col, ["_q_n"], buckets)
    totals = distinct.groupBy(*group_cols).agg(F.sum("_q_n").alias("_q_total"))
    targets = (
        totals.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_q_pos", F.col("p") * (F.col("_q_total") - 1))
        .withColumn("_q_lo", F.floor("_q_pos"))
        .withColumn("_q_hi", F.ceil("_q_pos"))
    )
    hit = join_small(ranked, targets, group_cols).select(
        *group_cols,
        "p",
        "_q_pos",
        "_q_lo",
        "_q_hi",
        F.col(value_col).alias("_q_v"),
        F.col("_q_n_below").alias("_q_b"),
        F.col("_q_n").alias("_q_c"),
    )

    # a distinct value covers the 0-based positions [below, below + n - 1]
    def covers(pos: Column) -> Column:
        return (F.col("_q_b") <= pos) & (pos <= F.col("_q_b") + F.col("_q_c") - 1)

    lo, hi = F.col("_q_lo"), F.col("_q_hi")
    agg = hit.where(covers(lo) | covers(hi)).groupBy(*group_cols, "p").agg(
        F.max(F.when(covers(lo), F.col("_q_v"))).alias("_q_vlo"),
        F.max(F.when(covers(hi), F.col("_q_v"))).alias("_q_vhi"),
        F.first("_q_pos").alias("_q_pos"),
        F.first("_q_lo").alias("_q_lo"),
    )
    return agg.select(
        *group_cols,
        "p",
        (F.col("_q_vlo") + (F.col("_q_pos") - F.col("_q_lo")) * (F.col("_q_vhi") - F.col("_q_vlo"))).alias("value"),
    )
