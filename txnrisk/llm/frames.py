"""Helpers shared by the text operators: stored frames, running totals, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.sources.tables import scratch_dir


#: Rows handed to Python at a time. Texts are long, and both sides hold a whole batch.
BATCH_ROWS = 2000


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to what suits texts, if it is higher."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, job: str = "llm") -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps, and tasks repeated
    after an executor was lost, start from fixed rows."""
    limit_batches(df.sparkSession)
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to this one in the given global order.

    ``order`` must tell all rows apart. Rows are range-partitioned by it and summed within each
    range; a total per range, one small row each, carries the sums across. No range holds more
    than its share of the rows, however often a value of the first sort column occurs.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = store(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
        .select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.sum(value).over(inside) + F.col("_before"))
        .drop("_range", "_before")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, component) per linked node, where
    ``component`` is the smallest node reachable.

    Large-star and small-star steps alternate until the links no longer change: each step hangs a
    node's neighbours on the smallest of them, so the number of steps grows with the logarithm of
    the component sizes. Links of a node to itself are ignored.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = store(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = state(pairs)
    while seen[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        large = store(large)
        low = smallest(large)
        small = (
            large.join(low, "a").where("b != low").select("b", "low")
            .unionByName(low.select(F.col("a").alias("b"), "low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        )
        pairs = store(small)
        if (now := state(pairs)) == seen:
            break
        seen = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
