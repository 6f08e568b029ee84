"""Jobs over the landing table: clean build, quarantine, unpacking, feature store, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnrisk.operators import landing as L
from txnrisk.operators.history import add_account_history
from txnrisk.operators.splits import (
    SEED,
    assign_folds,
    assign_splits,
    oversample_minority,
    require_two_classes,
    stratified_sample as sample_by_class,
)
from txnrisk.functions.features import night
from txnrisk.sources.tables import materialize, output_dir, read_table, standing_dir, table_path

FEATURE_VERSION = "v1"


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def merge_landing(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Merge the landing rows not merged yet into the clean table kept under ``table``, latest
    delivery per (source, external_id) winning; returns the current clean table.

    Merge N writes the ids of its rows to ``merged/v=N``, the rejected ones with their reason to
    ``quarantine/v=N``, the clean table to ``clean/v=N``, and last its number to ``commits``. A row
    is new if no committed merge holds its id, whenever it was ingested, so deliveries may come
    in any order and any division into batches. A merge that was stopped is written again.
    """
    try:
        last = spark.read.parquet(f"{table}/commits").agg(F.max("v")).first()[0]
    except AnalysisException:  # first run: nothing committed yet
        last = 0
    ids = raw.select("id")
    if last:
        done = spark.read.schema("id bigint, v int").parquet(f"{table}/merged").where(F.col("v") <= last)
        ids = ids.join(done, "id", "left_anti")
    version = last + 1
    ids.write.mode("overwrite").parquet(f"{table}/merged/v={version}")
    ids = spark.read.schema("id bigint").parquet(f"{table}/merged/v={version}")
    if last and ids.isEmpty():
        return spark.read.parquet(f"{table}/clean/v={last}")
    fresh = raw.join(ids, "id", "left_semi").select(*raw.columns)
    L.quarantine(fresh).write.mode("overwrite").parquet(f"{table}/quarantine/v={version}")
    merged = L.merge_clean(spark.read.parquet(f"{table}/clean/v={last}"), fresh) if last else L.upsert(fresh)
    merged.withColumn("cleaning_version", F.lit(L.CLEANING_VERSION)).write.mode("overwrite").parquet(
        f"{table}/clean/v={version}"
    )
    spark.createDataFrame([(version,)], "v int").write.mode("append").parquet(f"{table}/commits")
    return spark.read.parquet(f"{table}/clean/v={version}")


def clean_table_place(spark: SparkSession, data_dir: str) -> str:
    """Where the clean table of a landing table is kept, for batch runs and streams alike.

    Files may be added to the landing table. Once a file that was there before has changed or gone, what was
    merged from it no longer holds, and the clean table starts anew in another place."""
    source = table_path(data_dir, "raw_transactions")
    base = standing_dir(spark, "landing_clean", source)
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    try:
        seen = spark.read.parquet(f"{base}/files")
        age = seen.agg(F.max("age")).first()[0]
        seen = seen.where(F.col("age") == age).drop("age")
        if not seen.join(files, files.columns, "left_anti").isEmpty():
            age, new = age + 1, files
        else:
            new = files.join(seen, files.columns, "left_anti")
    except AnalysisException:  # first run
        age, new = 0, files
    if not new.isEmpty():
        new.withColumn("age", F.lit(age)).write.mode("append").parquet(f"{base}/files")
    return f"{base}/{age}"


def raw_transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transaction table from the landing table: invalid rows rejected (and written to
    quarantine), latest delivery per (source, external_id) kept.

    The clean table lives in one place per landing table and grows by merges: a run merges
    only deliveries that no earlier one holds (see :func:`merge_landing`)."""
    table = clean_table_place(spark, data_dir)
    return merge_landing(spark, landing(spark, data_dir), table).drop("cleaning_version")


def raw_transactions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.quarantine(landing(spark, data_dir))


def raw_card_rows_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-shaped rows rebuilt from the latest card deliveries (components from the JSON)."""
    latest = L.latest_deliveries(L.accepted(landing(spark, data_dir)))
    return L.expand_card(latest)


def raw_wallet_rows_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile-money-shaped rows rebuilt from the latest mobile-money deliveries."""
    latest = L.latest_deliveries(L.accepted(landing(spark, data_dir)))
    return L.expand_wallet(latest)


def feature_store_rows(clean: DataFrame) -> DataFrame:
    """Feature-store rows of clean mobile-money transactions (account history by hour step)."""
    rows = clean.where(
        (F.col("source") == "paysim") & F.col("transaction_step").isNotNull() & F.col("origin_account").isNotNull()
    ).select(
        "raw_id",
        F.col("origin_account").alias("_acct"),
        F.col("transaction_step").alias("_step"),
        F.col("amount").cast("double").alias("_amount"),
    )
    h = add_account_history(rows, "_acct", "_step", "_amount")
    hour = F.pmod(F.col("_step"), F.lit(24)).cast("int")
    return h.select(
        F.col("raw_id").alias("transaction_id"),
        "txn_frequency_1h",
        "txn_frequency_24h",
        F.col("user_amount_mean_so_far").cast("decimal(15,2)").alias("avg_amount_user"),
        "amount_zscore",
        "amount_deviation_pct",
        hour.alias("hour_of_day"),
        night(hour).alias("is_night"),
        F.col("time_since_last_txn").cast("double").alias("time_since_last_txn"),
        "user_anomaly_score",
    )


def _wallet_accounts(clean: DataFrame) -> DataFrame:
    """(raw_id, _acct) of the clean rows that feed the feature store."""
    rows = clean.where(
        (F.col("source") == "paysim") & F.col("transaction_step").isNotNull() & F.col("origin_account").isNotNull()
    )
    return rows.select("raw_id", F.col("origin_account").alias("_acct"))


def refresh_feature_store(previous_clean: DataFrame, clean: DataFrame, store: DataFrame) -> DataFrame:
    """Feature-store rows after the clean table moved from ``previous_clean`` to ``clean``.

    Every feature depends only on its own account's rows, so only touched accounts are
    recomputed: accounts of rows that entered the clean table and of rows that left it (a later
    delivery replaced them). The stored rows of all other accounts are kept as written. The
    result equals a full rebuild over ``clean``; ``recomputed`` marks the rows of touched accounts.
    """
    before, after = _wallet_accounts(previous_clean), _wallet_accounts(clean)
    entered = after.join(before.select("raw_id"), ["raw_id"], "left_anti")
    left = before.join(after.select("raw_id"), ["raw_id"], "left_anti")
    touched = entered.unionByName(left).select("_acct").distinct()
    kept = (
        store.join(after.withColumnRenamed("raw_id", "transaction_id"), ["transaction_id"])
        .join(touched, ["_acct"], "left_anti")
        .drop("_acct")
        .withColumn("recomputed", F.lit(False))
    )
    redo = feature_store_rows(
        clean.join(touched.withColumnRenamed("_acct", "origin_account"), ["origin_account"], "left_semi")
    ).withColumn("recomputed", F.lit(True))
    return kept.unionByName(redo.select(*kept.columns))


def feature_store_refresh(spark: SparkSession, data_dir: str, batch_days: int = 7) -> DataFrame:
    """Feature store after a second landing batch, the deliveries of the last ``batch_days`` days:
    the store of the first batch is kept, and only touched accounts are computed anew."""
    raw = landing(spark, data_dir)
    last = raw.agg(F.max("ingested_at") - F.make_dt_interval(F.lit(batch_days))).first()[0]
    path = output_dir(spark, "refresh", table_path(data_dir, "raw_transactions"), params=f"{FEATURE_VERSION},{batch_days}")
    late = F.col("ingested_at") > F.lit(last)
    before = materialize(spark, f"{path}/clean-1", lambda: L.upsert(raw.where(~late)))
    store = materialize(spark, f"{path}/store-1", lambda: feature_store_rows(before))
    after = materialize(spark, f"{path}/clean-2", lambda: L.merge_clean(before, raw.where(late)))
    return refresh_feature_store(before, after, store)


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-store table for clean mobile-money transactions, written with its feature
    version. This is the full build; when the clean table is merged with new deliveries,
    :func:`refresh_feature_store` recomputes only the touched accounts."""
    rows = feature_store_rows(L.upsert(landing(spark, data_dir)))
    out = output_dir(spark, "feature_store", table_path(data_dir, "raw_transactions"), params=FEATURE_VERSION)
    return materialize(spark, out, lambda: rows.withColumn("feature_version", F.lit(FEATURE_VERSION))).drop(
        "feature_version"
    )


def split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 stratified split of all landing rows by label, seed 42, persisted with the row
    id so later jobs reuse it (read back from the written table)."""
    raw = landing(spark, data_dir).select("id", "is_fraud")
    require_two_classes(raw, "is_fraud")
    out = output_dir(spark, "split_assignment", table_path(data_dir, "raw_transactions"), params=f"seed={SEED}")
    return materialize(spark, out, lambda: assign_splits(raw, "is_fraud", "id", SEED))


def stratified_split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_assignment(spark, data_dir).select("id", "is_fraud", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = split_assignment(spark, data_dir)
    agg = s.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
    )
    # three rows: the share needs the total over them only
    return agg.withColumn("_all", F.sum("n").over(Window.partitionBy())).select(
        "split",
        "n",
        "n_fraud",
        (F.col("n") - F.col("n_fraud")).alias("n_legit"),
        (F.col("n_fraud") / F.col("n")).alias("fraud_rate"),
        (F.col("n") / F.col("_all")).alias("share"),
    )


SAMPLE_FRACTION = 0.20


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = landing(spark, data_dir).select("id", "is_fraud")
    return sample_by_class(raw, "is_fraud", "id", SAMPLE_FRACTION, SEED)


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = landing(spark, data_dir).select("id", "is_fraud")
    return assign_folds(raw, "is_fraud", "id", 5, SEED)


def random_oversample_train(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_assignment(spark, data_dir).where(F.col("split") == "train")
    return oversample_minority(train, "is_fraud").select("id", "is_fraud", "copy")


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    before = split_assignment(spark, data_dir).where(F.col("split") == "train").groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("rows_before")
    )
    after = random_oversample_train(spark, data_dir).groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, ["is_fraud"], "full").select(
        F.lit("random_oversample").alias("method"),
        "is_fraud",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        (F.coalesce("rows_after", F.lit(0)) - F.coalesce("rows_before", F.lit(0))).alias("rows_added"),
    )


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legit rows per fraud row in the training split, and balanced class weights."""
    train = split_assignment(spark, data_dir).where(F.col("split") == "train")
    c = train.agg(
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_pos"),
        F.count(F.when(~F.col("is_fraud"), 1)).alias("n_neg"),
    )
    n = F.col("n_pos") + F.col("n_neg")
    return c.select(
        "n_pos",
        "n_neg",
        F.when(F.col("n_pos") > 0, F.col("n_neg") / F.col("n_pos")).alias("scale_pos_weight"),
        F.when(F.col("n_pos") > 0, n / (2 * F.col("n_pos"))).alias("w_pos"),
        F.when(F.col("n_neg") > 0, n / (2 * F.col("n_neg"))).alias("w_neg"),
    )


# Reference SQL (DuckDB) for the seeded assignments and the landing-table build.
_RANKED = """
r AS (SELECT id, is_fraud, row_number() OVER (PARTITION BY is_fraud ORDER BY md5('42|' || id::VARCHAR), id) AS rk,
             count(*) OVER (PARTITION BY is_fraud) AS n FROM raw_transactions)"""

STRATIFIED_SPLIT_ASSIGN_SQL = f"""
WITH {_RANKED},
s AS (SELECT *, floor((2 * n * 15 + 100) / 200) AS t FROM r),
v AS (SELECT *, floor((2 * (n - t) * 3 + 17) / 34) AS vv FROM s)
SELECT id, is_fraud, CASE WHEN rk <= t THEN 'test' WHEN rk <= t + vv THEN 'val' ELSE 'train' END AS split FROM v
"""

STRATIFIED_SAMPLE_SQL = f"""
WITH {_RANKED}
SELECT id, is_fraud FROM r WHERE rk <= floor((2 * n * 20 + 100) / 200)
"""

STRATIFIED_KFOLD_ASSIGN_SQL = f"""
WITH {_RANKED}
SELECT id, is_fraud, ((rk - 1) % 5)::INT AS fold FROM r
"""

RAW_TRANSACTIONS_QUARANTINE_SQL = """
SELECT id, CASE
  WHEN source IS NULL OR source NOT IN ('creditcard', 'paysim') THEN 'bad_source'
  WHEN external_id IS NULL THEN 'missing_external_id'
  WHEN amount < 0 THEN 'negative_amount'
  WHEN features_json IS NOT NULL
    AND NOT CASE WHEN json_valid(features_json) THEN json_type(features_json) = 'OBJECT' ELSE false END
    THEN 'bad_features_json'
  WHEN transaction_time IS NULL THEN 'missing_time' END AS reason
FROM raw_transactions WHERE reason IS NOT NULL
"""

RAW_TRANSACTIONS_UPSERT_SQL = """
SELECT id AS raw_id, source, external_id, amount, transaction_type, origin_account, destination_account,
  CAST(trunc(transaction_time) AS INT) AS transaction_step, is_fraud, ingested_at
FROM raw_transactions
WHERE source IN ('creditcard', 'paysim') AND external_id IS NOT NULL AND amount >= 0
QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY ingested_at DESC, id DESC) = 1
"""
