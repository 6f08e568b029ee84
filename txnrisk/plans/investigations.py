"""Jobs that look into single findings: where stolen money went, and whether one run beats another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.metrics import valid_score
from txnrisk.operators.ordering import written
from txnrisk.operators.significance import paired_difference
from txnrisk.operators.trails import earliest_reach
from txnrisk.plans.cleaning import WALLET_CLEAN_SQL, wallet_ingest_clean
from txnrisk.sources.tables import read_table

#: Transaction types that fraud uses.
FRAUD_TYPES = ["CASH_OUT", "TRANSFER"]


def money_trail(payments: DataFrame) -> DataFrame:
    """Every account that money from fraudulent payments reaches, and what it paid after that.

    ``payments`` has payer, payee, step, amount and a boolean ``fraud``. Payments of one step never
    pass money on to each other. Amounts are added up as decimals, so their order doesn't matter."""
    victims = payments.where("fraud and payee is not null").groupBy(F.col("payee").alias("account"))
    sources = written(victims.agg(F.min("step").alias("reached")))
    reached = written(earliest_reach(payments.where("payee is not null").select("payer", "payee", "step"), sources))
    onward = (
        payments.join(reached, F.col("payer") == F.col("account")).where("step > reached")
        .groupBy("account", "payee").agg(F.count("*").alias("n"), F.sum(F.col("amount").cast("decimal(38,6)")).alias("paid"))
        .groupBy("account").agg(
            F.sum("n").alias("passed_on"), F.sum("paid").cast("double").alias("passed_on_amount"),
            F.count("payee").alias("recipients"),
        )
    )
    direct = sources.select("account", F.lit(True).alias("direct"))
    return reached.join(direct, "account", "left").join(onward, "account", "left").select(
        "account", F.col("reached").alias("reached_step"), F.coalesce("direct", F.lit(False)).alias("direct"),
        F.coalesce("passed_on", F.lit(0)).cast("long").alias("passed_on"),
        F.coalesce("passed_on_amount", F.lit(0.0)).alias("passed_on_amount"),
        F.coalesce("recipients", F.lit(0)).cast("long").alias("recipients"),
    )


def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow stolen mobile money through all later payments to the end of the trail."""
    rows = wallet_ingest_clean(spark, data_dir).where(F.col("type").isin(FRAUD_TYPES))
    return money_trail(rows.select(
        F.col("nameOrig").alias("payer"), F.col("nameDest").alias("payee"), "step", "amount",
        (F.col("isFraud") == 1).alias("fraud"),
    ))


def shared_rows(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows that two runs of one dataset both scored, for every two runs.

    If a run scored a row several times, the score logged last (largest score_id) counts."""
    last = F.max_by(F.struct("label", "score", "prediction"), "score_id").alias("last")
    datasets = runs.select("experiment_id", "dataset").distinct()
    one = written(
        scored.where(valid_score()).groupBy("experiment_id", "split", "row_id").agg(last)
        .join(datasets, "experiment_id").select("dataset", "split", "row_id", "experiment_id", "last.*")
    )
    keys = ["dataset", "split", "row_id"]
    a, b = (
        one.select(*keys, *[F.col(c).alias(f"{name}_{side}") for c, name in (
            ("experiment_id", "run"), ("label", "label"), ("score", "score"), ("prediction", "prediction"),
        )])
        for side in "ab"
    )
    fraud = F.coalesce(F.col("label_a") == 1, F.lit(False))

    def right(prediction: str):
        return (F.coalesce(F.col(prediction) == 1, F.lit(False)) == fraud)

    return a.join(b, keys).where("run_a < run_b").select(
        "run_a", "run_b", "split", fraud.alias("fraud"), "score_a", "score_b",
        right("prediction_a").alias("right_a"), right("prediction_b").alias("right_b"),
    )


def run_significance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two runs of a dataset, whether their difference on shared rows exceeds chance."""
    shared = shared_rows(read_table(spark, data_dir, "scored_rows"), read_table(spark, data_dir, "experiments"))
    return paired_difference(shared, ["run_a", "run_b", "split"])


# Reference SQL (DuckDB) used to test both jobs.
FRAUD_MONEY_TRAIL_SQL = f"""
WITH RECURSIVE pay AS (SELECT * FROM ({WALLET_CLEAN_SQL}) WHERE type IN ('CASH_OUT', 'TRANSFER')),
trail(account, step) AS (
  SELECT nameDest, step FROM pay WHERE isFraud = 1
  UNION SELECT p.nameDest, p.step FROM trail t JOIN pay p ON p.nameOrig = t.account AND p.step > t.step),
reached AS (SELECT account, min(step) AS reached_step FROM trail GROUP BY account)
SELECT account, reached_step, account IN (SELECT nameDest FROM pay WHERE isFraud = 1) AS direct,
  count(p.nameOrig) AS passed_on, coalesce(sum(p.amount), 0) AS passed_on_amount, count(DISTINCT p.nameDest) AS recipients
FROM reached LEFT JOIN pay p ON p.nameOrig = account AND p.step > reached_step GROUP BY ALL
"""

RUN_SIGNIFICANCE_TEST_SQL = """
WITH last AS (
  SELECT s.*, e.dataset FROM scored_rows s JOIN (SELECT DISTINCT experiment_id, dataset FROM experiments) e USING (experiment_id)
  WHERE score IS NOT NULL AND NOT isnan(score)
  QUALIFY row_number() OVER (PARTITION BY experiment_id, split, row_id ORDER BY score_id DESC) = 1),
both_scored AS (
  SELECT a.experiment_id AS run_a, b.experiment_id AS run_b, a.split, a.label = 1 AS fraud, a.score AS sa, b.score AS sb,
    (a.prediction = 1) = (a.label = 1) AS ra, (b.prediction = 1) = (a.label = 1) AS rb
  FROM last a JOIN last b USING (dataset, split, row_id) WHERE a.experiment_id < b.experiment_id),
placed AS (
  SELECT *, count(*) FILTER (fraud) OVER g AS f, count(*) FILTER (NOT fraud) OVER g AS l,
    CASE WHEN fraud
      THEN (count(*) FILTER (NOT fraud) OVER ua - count(*) FILTER (NOT fraud) OVER ta / 2) / count(*) FILTER (NOT fraud) OVER g
      ELSE 1 - (count(*) FILTER (fraud) OVER ua - count(*) FILTER (fraud) OVER ta / 2) / count(*) FILTER (fraud) OVER g END AS pa,
    CASE WHEN fraud
      THEN (count(*) FILTER (NOT fraud) OVER ub - count(*) FILTER (NOT fraud) OVER tb / 2) / count(*) FILTER (NOT fraud) OVER g
      ELSE 1 - (count(*) FILTER (fraud) OVER ub - count(*) FILTER (fraud) OVER tb / 2) / count(*) FILTER (fraud) OVER g END AS pb
  FROM both_scored
  WINDOW g AS (PARTITION BY run_a, run_b, split),
    ua AS (PARTITION BY run_a, run_b, split ORDER BY sa RANGE UNBOUNDED PRECEDING), ta AS (PARTITION BY run_a, run_b, split, sa),
    ub AS (PARTITION BY run_a, run_b, split ORDER BY sb RANGE UNBOUNDED PRECEDING), tb AS (PARTITION BY run_a, run_b, split, sb)),
sums AS (
  SELECT run_a, run_b, split, count(*) AS n, count(*) FILTER (fraud) AS n_fraud,
    count(*) FILTER (ra AND NOT rb) AS only_a_right, count(*) FILTER (rb AND NOT ra) AS only_b_right,
    avg(pa) FILTER (fraud) AS auc_a, avg(pb) FILTER (fraud) AS auc_b,
    sqrt(var_samp(pa - pb) FILTER (fraud) / count(*) FILTER (fraud)
      + var_samp(pa - pb) FILTER (NOT fraud) / count(*) FILTER (NOT fraud)) AS error
  FROM placed GROUP BY ALL),
tested AS (
  SELECT * EXCLUDE (auc_a, auc_b, error), n_fraud >= 2 AND n - n_fraud >= 2 AS enough,
    CASE WHEN enough THEN auc_a END AS auc_a, CASE WHEN enough THEN auc_b END AS auc_b,
    CASE WHEN enough THEN CASE WHEN error < 1e-9 THEN 0 ELSE error END END AS std_error
  FROM sums)
SELECT * EXCLUDE (enough), CASE WHEN std_error > 0 THEN (auc_a - auc_b) / std_error END AS z FROM tested
"""
