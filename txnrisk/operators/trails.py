"""Following something that passes from account to account along dated payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordering import written


def _passed(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """(account, reached): who is paid by a holder after that holder was reached, and when first."""
    later = holders.join(payments, F.col("account") == F.col("payer")).where("step > reached")
    return later.groupBy(F.col("payee").alias("account")).agg(F.min("step").alias("reached"))


def _earliest(*reached: DataFrame) -> DataFrame:
    first, *others = reached
    for other in others:
        first = first.unionByName(other)
    return first.groupBy("account").agg(F.min("reached").alias("reached"))


def earliest_reach(payments: DataFrame, sources: DataFrame) -> DataFrame:
    """When each account is first reached: (account, reached).

    ``payments`` has payer, payee and step; ``sources`` has account and reached, the step at which
    an account gets what is followed. It passes on with every payment at a strictly later step.

    Only payments to accounts that pay somebody later can carry the trail on. The search runs over
    these alone, from the accounts whose step improved in the round before, until none does. All
    other payments are read once, at the end. A chain takes at most as many rounds as there are
    different steps, since steps grow along it."""
    last = payments.groupBy(F.col("payer").alias("onward")).agg(F.max("step").alias("last_step"))
    links = written(
        payments.join(last, F.col("payee") == F.col("onward")).where("last_step > step")
        .select("payer", "payee", "step").distinct()
    )
    known = written(_earliest(sources))
    improved = known
    while True:
        before = known.withColumnRenamed("reached", "before")
        found = _passed(improved, links).join(before, "account", "left").where("before is null or reached < before")
        improved = written(found.select("account", "reached"))
        if improved.isEmpty():
            return _earliest(known, _passed(known, payments))
        known = written(_earliest(known, improved))
