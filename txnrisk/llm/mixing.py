"""Mixing text sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled, repeatable order. A document's virtual
finish time is the number of words its source has served by then, divided by the source's weight.
Taking all documents in the order of their finish times until the budget is spent gives every
source its share. A source that ends early is queued again, up to ``epochs`` times.

Rules for odd rows: a null text has no words and is never taken; a null source is a source of its
own, placed last; repeated rows are separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.frames import read, running_total, store

WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, 1, 2, ... for the sources by code point, null last.

    ``sources`` holds one row per source, so the one ordered window stays small."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def targets(totals: DataFrame, epochs: int, share: float = 1.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): words due to each source.

    Together the targets are ``share`` of all words, in proportion to the weights, but none is
    above ``epochs`` times its source; what is left over goes to the others by weight. All open
    sources then reach the same level of words per weight. For each source in the order in which
    they fill up, the level follows if all earlier ones are full; the true level is the highest.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source"))
    full = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(share)
    return (
        totals.withColumn("room", F.col("source_size") * epochs)
        .withColumn("level", (budget - full) / still_open)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("room").cast("double")))
        .drop("room", "level")
    )


def mix(docs: DataFrame, weights=cycled_weights, epochs: int = 3, share: float = 1.0, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, source, copies.

    ``weights`` turns a frame of sources into (source, weight). ``copies`` is how often the mix
    takes the document, ``taken`` the words that makes. The texts are read once; all later steps
    work on a few numbers per document.
    """
    sizes = store(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
    ))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = weights(totals.select("source")).withColumnRenamed("source", "_source")
    totals = totals.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    before = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    plan = store(targets(totals, epochs, share).withColumn(
        "start", F.coalesce(F.sum("source_size").over(before), F.lit(0))
    )).withColumnRenamed("source", "_source")

    numbered = sizes.withColumn("row", F.monotonically_increasing_id())
    queue = running_total(numbered, [F.col("source"), F.col("draw"), F.col("doc_id"), F.col("row")], "size", "served")
    queue = store(
        queue.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("served", F.col("served") - F.col("start"))
    )

    def finish(epoch):
        return (F.col("served") + epoch * F.col("source_size")) / F.col("weight")

    turns = queue.where("size > 0").select(
        "size", "row", "draw", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"),
        "served", "source_size", "weight",
    ).select("size", "row", "draw", "epoch", finish(F.col("epoch")).alias("finish"))
    order = ["finish", "draw", "row", "epoch"]
    spent = running_total(turns, [F.col(c) for c in order], "size", "spent")
    budget = plan.agg(F.sum("source_size") * F.lit(share)).first()[0] or 0
    last = spent.where(F.col("spent") <= budget).agg(F.max(F.struct(*order)).alias("last")).first()["last"]
    if last is None:
        copies = F.lit(0)
    else:
        end = F.struct(*(F.lit(last[c]).cast(spent.schema[c].dataType) for c in order))
        copies = sum(
            (F.struct(finish(F.lit(e)), "draw", "row", F.lit(e)) <= end).cast("int") for e in range(epochs)
        )
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return queue.withColumn("copies", copies.cast("int")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with the sources weighing 1, 2, 3 in turn and at most three repeats."""
    return mix(read(spark, data_dir, "documents"))
