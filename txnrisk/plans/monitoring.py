"""Jobs that watch models and data in use: thresholds chosen by cost, and drift between weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.ordering import running_totals
from txnrisk.plans.cleaning import wallet_ingest_clean
from txnrisk.sources.tables import read_table

REVIEW_COST = "10.00"
WEEK_STEPS = 168
NUMERIC_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFraud"]


def cost_thresholds(val: DataFrame, review_cents: int) -> DataFrame:
    """The cheapest threshold of each run: (experiment_id, threshold, val_cents).

    ``val`` has experiment_id, score and ``missed``, the cents lost if the row isn't flagged. At
    a threshold, the rows below it cost what they miss and all others cost a review. A null
    threshold flags nothing. Of equal costs the highest threshold wins, null before all."""
    scores = val.groupBy("experiment_id", "score").agg(F.count("*").alias("n"), F.sum("missed").alias("missed"))
    sums = running_totals(scores, ["experiment_id"], "score", ["n", "missed"])
    cost = F.col("missed_below") + review_cents * (F.col("n_total") - F.col("n_below"))
    candidates = sums.select("experiment_id", "score", cost.alias("cents")).unionByName(
        val.groupBy("experiment_id").agg(F.sum("missed").alias("cents")).withColumn("score", F.lit(None).cast("double"))
    )
    order = F.struct(-F.col("cents"), F.col("score").isNull(), F.col("score"))
    best = candidates.groupBy("experiment_id").agg(F.max_by(F.struct("score", "cents"), order).alias("best"))
    return best.select("experiment_id", F.col("best.score").alias("threshold"), F.col("best.cents").alias("val_cents"))


def cost_operating_point(spark: SparkSession, data_dir: str, review_cost: str = REVIEW_COST) -> DataFrame:
    """Each run's threshold with the lowest cost on validation rows, and what it costs on test rows.

    A flagged row costs a review, a fraud that isn't flagged its amount. Costs are exact, in cents."""
    review = round(float(review_cost) * 100)
    amounts = read_table(spark, data_dir, "raw_transactions").select(
        F.col("id").alias("row_id"), (F.greatest(F.col("amount"), F.lit(0)) * 100).cast("long").alias("cents")
    )
    scored = (
        read_table(spark, data_dir, "scored_rows").where(F.col("score").isNotNull() & ~F.isnan("score"))
        .dropDuplicates(["score_id"]).where(F.col("split").isin("val", "test")).join(amounts, "row_id")
        .select("experiment_id", "split", "score", F.when(F.col("label") == 1, F.col("cents")).otherwise(0).alias("missed"))
    )
    chosen = cost_thresholds(scored.where("split = 'val'"), review)

    def cents(flagged):
        return F.sum(F.when(flagged, review).otherwise(F.col("missed")))

    flagged = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    tested = scored.where("split = 'test'").join(chosen, "experiment_id").groupBy("experiment_id").agg(
        cents(flagged).alias("test_cost"), cents(F.col("score") >= 0.5).alias("test_cost_default"),
        F.count_if(flagged).alias("test_alerts"),
    )

    def money(column: str):
        return (F.coalesce(F.col(column), F.lit(0)).cast("decimal(36,0)") / 100).cast("decimal(38,2)").alias(column)

    return chosen.withColumnRenamed("val_cents", "val_cost").join(tested, "experiment_id", "left").select(
        "experiment_id", "threshold", money("val_cost"), money("test_cost"), money("test_cost_default"),
        F.coalesce("test_alerts", F.lit(0)).cast("long").alias("test_alerts"),
    )


def drift(rows: DataFrame, period: str, numeric: list[str], categories: list[str]) -> DataFrame:
    """Distance of each later ``period`` from the earliest, per column.

    Numeric columns: the greatest difference of the two cumulative distributions, over all values.
    Categories: half the sum of the differences of their shares."""
    first = rows.agg(F.min(period)).first()[0]
    numbers = F.explode(F.array(*(F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in numeric)))
    words = F.explode(F.array(*(F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in categories)))

    def compared(values) -> DataFrame:
        """(period, column, value, own, base): counts of the later period and of the first."""
        counts = rows.select(period, values.alias("x")).groupBy(period, "x.c", "x.v").agg(F.count("*").alias("own"))
        later = rows.select(period).where(F.col(period) > first).distinct()
        base = counts.where(F.col(period) == first).drop(period).withColumnRenamed("own", "base").crossJoin(F.broadcast(later))
        both = counts.where(F.col(period) > first).withColumn("base", F.lit(0)).unionByName(base.withColumn("own", F.lit(0)))
        return both.groupBy(period, "c", "v").agg(F.sum("own").alias("own"), F.sum("base").alias("base"))

    sums = running_totals(compared(numbers), [period, "c"], "v", ["own", "base"])
    gap = F.abs((F.col("own_below") + F.col("own")) / F.col("own_total") - (F.col("base_below") + F.col("base")) / F.col("base_total"))
    moved = sums.groupBy(period, "c").agg(
        F.max("own_total").alias("n"), F.max("base_total").alias("baseline_n"), F.max(gap).alias("distance")
    )
    shares = compared(words)
    totals = shares.groupBy(period, "c").agg(F.sum("own").alias("n"), F.sum("base").alias("baseline_n"))
    mixed = shares.join(totals, [period, "c"]).groupBy(period, "c", "n", "baseline_n").agg(
        (F.sum(F.abs(F.col("own") / F.col("n") - F.col("base") / F.col("baseline_n"))) / 2).alias("distance")
    )
    return moved.unionByName(mixed).select(
        period, F.col("c").alias("column_name"), F.col("n").cast("long").alias("n"),
        F.col("baseline_n").cast("long").alias("baseline_n"), "distance",
    )


def wallet_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week of mobile-money transactions has moved from the first one."""
    week = (F.floor(F.col("step") / WEEK_STEPS) + 1).cast("int")
    rows = wallet_ingest_clean(spark, data_dir).withColumn("week", week)
    return drift(rows, "week", NUMERIC_COLUMNS, ["type"])
