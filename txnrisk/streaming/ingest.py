"""Structured Streaming jobs over the landing table and the mobile-money source.

Each job reads its source as a file stream, keeps running state in Spark's state store and
writes every micro-batch through ``foreachBatch`` into a sink folder named by the batch id.
Replaying a batch after a failure overwrites that batch's folder, so the sink is exactly-once
together with the checkpoint; readers take the newest row per key across batches. Jobs run
with ``availableNow`` (process everything present, then stop) and resume from the checkpoint
on the next start, so stopping and restarting neither loses nor duplicates rows.

State stores one row per key (natural key, or key and hour); for large key spaces configure
the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnrisk.functions import features as FX
from txnrisk.functions.columns import any_missing
from txnrisk.operators import landing as L
from txnrisk.operators.rules import wallet_rules
from txnrisk.plans.landing import clean_table_place, landing, merge_landing
from txnrisk.sources.schemas import LANDING_SOURCES, RAW_SCHEMA, WALLET_COLUMNS, WALLET_SCHEMA, WALLET_TYPES
from txnrisk.sources.tables import standing_dir, table_path


def stream_source(spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` as a file stream (the pattern matches the table's file or folder); a batch
    takes all new files unless ``files_per_batch`` limits it."""
    path = table_path(data_dir, name)
    stream = spark.readStream.schema(schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path[:-1] + "[" + path[-1] + "]")


def run_keyed_updates(state: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an update-mode aggregation to completion, each batch's updated keys written to
    ``sink/_batch=<id>`` (overwritten on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/_batch={batch_id}")

    q = (
        state.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_appends(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Run a stateless stream to completion into a Parquet sink (exactly-once file sink)."""
    q = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def newest_per_key(spark: SparkSession, sink: str, keys: Sequence[str], schema_ddl: str) -> DataFrame:
    """The newest batch's row per key in a keyed-update sink."""
    try:
        rows = spark.read.parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], schema_ddl)
    cols = [c for c in rows.columns if c != "_batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("r"))
    return latest.select("r.*")


def _place(spark: SparkSession, job: str, data_dir: str, source: str) -> tuple[str, str]:
    base = standing_dir(spark, job, table_path(data_dir, source))
    return f"{base}/sink", f"{base}/checkpoint"


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the clean transaction table current from the landing stream.

    Each batch is merged into the same clean table that batch runs keep, rejected rows going to its
    quarantine. The merge knows the rows it holds, so a batch that is replayed after a stop adds
    nothing, and the stream itself needs no state. Returns the clean table."""
    table = clean_table_place(spark, data_dir)
    checkpoint = f"{table}/stream"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_landing(batch.sparkSession, batch, table)

    stream = stream_source(spark, data_dir, "raw_transactions", RAW_SCHEMA)
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return merge_landing(spark, landing(spark, data_dir).limit(0), table).select(*L.UPSERT_COLUMNS)


def stream_hourly_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, fraud deliveries and distinct external ids per ingest hour and source.

    The stream keeps per (source, hour, external_id) counts, so late rows update their hour
    and distinct ids stay exact; the final fold over that table is a small aggregate.
    """
    raw = stream_source(spark, data_dir, "raw_transactions", RAW_SCHEMA).where(F.col("source").isin(*LANDING_SOURCES))
    sink, ckpt = _place(spark, "stream_hourly_counts", data_dir, "raw_transactions")
    state = raw.groupBy("source", F.date_trunc("hour", "ingested_at").alias("window_start"), "external_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count(F.when(F.col("is_fraud"), 1)).alias("frauds")
    )
    run_keyed_updates(state, sink, ckpt)
    per_id = newest_per_key(
        spark,
        sink,
        ["source", "window_start", "external_id"],
        "source string, window_start timestamp, external_id string, deliveries bigint, frauds bigint",
    )
    return per_id.groupBy("source", "window_start").agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.sum("frauds").cast("long").alias("frauds"),
        F.count("external_id").alias("distinct_external_ids"),
    )


ALERT_RULE_COUNT = 2


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every arriving mobile-money row that passes the row-level checks and fires
    at least two heuristic rules (repeats give repeated alerts)."""
    rows = stream_source(spark, data_dir, "wallet_txns", WALLET_SCHEMA)
    ok = (
        ~any_missing(rows, WALLET_COLUMNS)
        & (F.col("amount") >= 0)
        & F.col("isFraud").isin(0, 1)
        & F.col("isFlaggedFraud").isin(0, 1)
        & F.col("type").isin(*WALLET_TYPES)
    )
    scored = wallet_rules(FX.balance(rows.where(ok)))
    alerts = scored.where(F.col("rule_count") >= ALERT_RULE_COUNT).select(
        "step", "nameOrig", "nameDest", "amount", "type", "rule_count", "score"
    )
    sink, ckpt = _place(spark, "stream_rule_alerts", data_dir, "wallet_txns")
    run_appends(alerts, sink, ckpt)
    return spark.read.schema(
        "step int, nameOrig string, nameDest string, amount double, type string, rule_count int, score double"
    ).parquet(sink)


VELOCITY_THRESHOLD = 5


def stream_account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and hour step: rows, total of valid amounts, and whether the count exceeds
    the hourly threshold; late rows update their step."""
    rows = stream_source(spark, data_dir, "wallet_txns", WALLET_SCHEMA).where(F.col("nameOrig").isNotNull())
    a = F.col("amount")
    state = rows.groupBy("nameOrig", "step").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(a.isNotNull() & ~F.isnan(a), a)), F.lit(0.0)).alias("amount_total"),
    )
    sink, ckpt = _place(spark, "stream_account_velocity", data_dir, "wallet_txns")
    run_keyed_updates(state, sink, ckpt)
    latest = newest_per_key(
        spark, sink, ["nameOrig", "step"], "nameOrig string, step int, txn_count bigint, amount_total double"
    )
    return latest.withColumn("over_threshold", F.col("txn_count") > VELOCITY_THRESHOLD)

