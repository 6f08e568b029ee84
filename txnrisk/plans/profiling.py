"""Exploratory profiles of the sources: missing values, class balance, distributions, rates,
correlations, histograms, coverage and approximate sketches.

Each profile is one aggregate (or a few) over the table; wide profiles compute all columns in
a single pass and unpivot the one-row result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import features as FX
from txnrisk.functions.columns import count_if, is_missing, ratio, stack
from txnrisk.operators.ordering import exact_quantiles
from txnrisk.operators.selection import column_quantiles
from txnrisk.plans.cleaning import CARD_CLEAN_SQL, card_ingest_clean, wallet_ingest_clean
from txnrisk.sources.schemas import CARD_COLUMNS, CARD_FEATURES
from txnrisk.sources.tables import read_table


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for name in ("card_txns", "wallet_txns"):
        df = read_table(spark, data_dir, name)
        types = {f.name: f.dataType for f in df.schema.fields}
        one = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[count_if(is_missing(F.col(c), types[c])).alias(c) for c in df.columns],
        )
        long = one.select("_rows", stack(df.columns, "column_name", "missing", "bigint")).select(
            F.lit(name).alias("table_name"),
            "column_name",
            "missing",
            ratio(F.col("missing") * 100.0, F.col("_rows").cast("double")).alias("missing_pct"),
        )
        out = long if out is None else out.unionByName(long)
    return out


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for name, label in (("card_txns", "Class"), ("wallet_txns", "isFraud")):
        counts = read_table(spark, data_dir, name).groupBy(F.col(label).alias("label")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        # a handful of label values: the share is taken over that small result
        part = counts.select(
            F.lit(name).alias("table_name"),
            "label",
            "rows",
            (F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy())).alias("pct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def moments(df: DataFrame, columns: list[str], group_cols: list[str] = ()) -> DataFrame:
    """count, mean, sample std, min and max per column (and group), added up before any shuffle."""
    return df.select(*group_cols, stack(columns, "column_name", "value")).groupBy(*group_cols, "column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )


def with_quartiles(summary: DataFrame, quartiles: DataFrame, keys: list[str]) -> DataFrame:
    """``summary`` with the exact quartiles (keys, p, value) as columns."""
    wide = quartiles.groupBy(*keys).agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))
    ])
    return summary.join(wide, keys, "left").select(*keys, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every column of the clean card table."""
    clean = card_ingest_clean(spark, data_dir)
    quartiles = column_quantiles(clean, CARD_COLUMNS, [0.25, 0.5, 0.75])
    return with_quartiles(moments(clean, CARD_COLUMNS), quartiles, ["column_name"])


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of Amount and Time for fraud and legitimate rows."""
    clean, columns, keys = card_ingest_clean(spark, data_dir), ["Amount", "Time"], ["Class", "column_name"]
    values = clean.select("Class", stack(columns, "column_name", "value"))
    return with_quartiles(moments(clean, columns, ["Class"]), exact_quantiles(values, keys, "value", [0.25, 0.5, 0.75]), keys)


def _rate_by(df: DataFrame, keys, label: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), count_if(F.col(label) == 1).alias("n_fraud")).withColumn(
        "fraud_rate", F.col("n_fraud") / F.col("n")
    )


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    card = card_ingest_clean(spark, data_dir).select(
        F.lit("creditcard").alias("dataset"),
        F.pmod(F.floor(F.col("Time") / 3600), F.lit(24)).cast("int").alias("hour"),
        F.col("Class").alias("y"),
    )
    wallet = wallet_ingest_clean(spark, data_dir).select(
        F.lit("paysim").alias("dataset"), F.pmod(F.col("step"), F.lit(24)).cast("int").alias("hour"), F.col("isFraud").alias("y")
    )
    return _rate_by(card.unionByName(wallet), ["dataset", "hour"], "y")


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = wallet_ingest_clean(spark, data_dir).groupBy("type").agg(
        F.count(F.lit(1)).alias("total"), count_if(F.col("isFraud") == 1).alias("frauds")
    )
    # one row per transaction type: the ranking runs over that small result
    everything = Window.partitionBy()
    all_frauds = F.sum("frauds").over(everything)
    return agg.select(
        "type",
        "total",
        "frauds",
        (F.col("frauds") / F.col("total")).alias("fraud_rate"),
        F.when(all_frauds == 0, 0.0).otherwise(F.col("frauds") / all_frauds).alias("fraud_share"),
        F.row_number().over(Window.orderBy(F.desc("total"), "type")).cast("int").alias("total_rank"),
    )


def flagged_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    w = wallet_ingest_clean(spark, data_dir)
    counts = w.groupBy("isFraud").agg(
        count_if(F.col("isFlaggedFraud") == 0).alias("flagged_0"),
        count_if(F.col("isFlaggedFraud") == 1).alias("flagged_1"),
    )
    both = spark.createDataFrame([(0,), (1,)], "isFraud int")
    return both.join(counts, ["isFraud"], "left").fillna(0, ["flagged_0", "flagged_1"])


def native_flag_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    w = wallet_ingest_clean(spark, data_dir)
    y, f = F.col("isFraud") == 1, F.col("isFlaggedFraud") == 1
    agg = w.agg(count_if(y).alias("frauds"), count_if(f).alias("flagged"), count_if(y & f).alias("flagged_frauds"))
    return agg.select(
        "frauds",
        "flagged",
        "flagged_frauds",
        ratio(F.col("flagged_frauds").cast("double"), F.col("frauds").cast("double")).alias("recall"),
        ratio(F.col("flagged_frauds").cast("double"), F.col("flagged").cast("double")).alias("precision"),
    )


MEAN_FEATURES = [
    "is_night",
    "is_weekend",
    "amount_is_zero",
    "amount_is_round",
    "is_zero_origin_after",
    "balance_mismatch",
    "amount_log",
    "amount_to_balance_ratio",
]


def wallet_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-local features of the clean mobile-money rows (the feature table's rows without the
    whole-table and history columns)."""
    return FX.balance(FX.amount_flags(FX.wallet_temporal(wallet_ingest_clean(spark, data_dir)), "amount"))


def feature_mean_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    f = wallet_row_features(spark, data_dir)
    long = f.select("isFraud", stack(MEAN_FEATURES, "feature", "value"))
    return long.groupBy("isFraud", "feature").agg(F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean"))


def fraud_rate_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    f = wallet_row_features(spark, data_dir)
    long = f.select(
        "isFraud",
        F.expr(
            "stack(3, 'is_night', is_night, 'is_weekend', is_weekend, 'day_of_month', day_of_month) AS (dimension, value)"
        ),
    )
    return _rate_by(long, ["dimension", F.col("value").cast("int").alias("value")], "isFraud")


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = card_ingest_clean(spark, data_dir)
    one = clean.agg(*[F.corr(F.col(c), F.col("Class").cast("double")).alias(c) for c in CARD_FEATURES])
    long = one.select(stack(CARD_FEATURES, "column_name", "corr"))
    corr = F.when(F.col("corr").isNull(), float("nan")).otherwise(F.col("corr"))
    abs_key = F.when(F.isnan(F.col("corr")), None).otherwise(F.abs("corr"))
    # thirty rows: ranking them needs no partitioning
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("_k"), "column_name")).cast("int")
    return (
        long.withColumn("corr", corr)
        .withColumn("_k", abs_key)
        .select("column_name", "corr", F.abs("corr").alias("abs_corr"), rank.alias("rank"))
    )


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_correlation(spark, data_dir).where(F.col("rank") <= 4).select("column_name", "corr", "rank")


BINS = 50


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    card = card_ingest_clean(spark, data_dir).select(
        F.lit("creditcard").alias("dataset"), F.col("Class").alias("label"), F.log1p("Amount").alias("x")
    )
    wallet = wallet_ingest_clean(spark, data_dir).select(
        F.lit("paysim").alias("dataset"), F.col("isFraud").alias("label"), F.log1p("amount").alias("x")
    )
    rows = card.unionByName(wallet)
    upper = rows.groupBy("dataset").agg(F.ceil(F.max("x")).cast("double").alias("_upper"))
    j = rows.join(upper, ["dataset"])
    width = F.col("_upper") / BINS
    b = F.when(F.col("_upper") == 0, 0).otherwise(F.least(F.lit(BINS - 1), F.floor(BINS * F.col("x") / F.col("_upper"))))
    counts = j.groupBy("dataset", "label", b.cast("int").alias("bin"), "_upper").agg(F.count(F.lit(1)).alias("count"))
    class_rows = F.sum("count").over(Window.partitionBy("dataset", "label"))
    return counts.select(
        "dataset",
        "label",
        "bin",
        (F.col("bin") * width).alias("lower"),
        ((F.col("bin") + 1) * width).alias("upper"),
        "count",
        ratio(F.col("count").cast("double"), class_rows * width, float("nan")).alias("density"),
    )


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = F.col("Time")
    card = read_table(spark, data_dir, "card_txns").where(t.isNotNull() & ~F.isnan(t)).select(t.alias("v"))
    wallet = read_table(spark, data_dir, "wallet_txns").where(F.col("step").isNotNull()).select(
        F.col("step").cast("double").alias("v")
    )
    raw = read_table(spark, data_dir, "raw_transactions").where(F.col("ingested_at").isNotNull()).select(
        (F.unix_micros("ingested_at") / 1e6).alias("v")
    )
    out = None
    for name, df in (("card_txns", card), ("wallet_txns", wallet), ("raw_transactions", raw)):
        part = df.agg(F.min("v").alias("min_value"), F.max("v").alias("max_value"), F.count("v").alias("rows")).select(
            F.lit(name).alias("source"),
            "min_value",
            "max_value",
            (F.col("max_value") - F.col("min_value")).alias("span"),
            "rows",
        )
        out = part if out is None else out.unionByName(part)
    return out


QUANTILES = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per type (rank error well under 0.1 % of n)."""
    w = wallet_ingest_clean(spark, data_dir)
    q = w.groupBy("type").agg(F.percentile_approx("amount", QUANTILES, 10000).alias("_v"))
    return q.select(
        "type",
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("q"), F.col("_v").alias("value"))).alias("z")
    ).select("type", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct origin and destination accounts per day (HyperLogLog++, 1 % rsd)."""
    w = read_table(spark, data_dir, "wallet_txns").where(F.col("step").isNotNull())
    return w.groupBy((F.floor(F.col("step") / 24) + 1).cast("int").alias("day_of_month")).agg(
        F.approx_count_distinct("nameOrig", 0.01).alias("origin_accounts"),
        F.approx_count_distinct("nameDest", 0.01).alias("destination_accounts"),
    )


# Reference SQL (DuckDB) for the clean-card column summary.
def _describe_sql(columns: list[str], clean_sql: str) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
        f"quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM clean"
        for c in columns
    ]
    return f"WITH clean AS ({clean_sql})\n" + "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql(CARD_COLUMNS, CARD_CLEAN_SQL)
