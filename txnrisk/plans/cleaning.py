"""Ingest jobs of the two transaction sources: validate, clean with an audit, write.

Each job function takes a Spark session and the data folder holding the source tables and
returns a DataFrame; jobs that write return the DataFrame read back from what they wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import (
    CARD_SPEC,
    WALLET_SPEC,
    CleaningSpec,
    clean_rows,
    cleaning_report,
    tagged_distinct,
    validate_card_source,
    validate_wallet_source,
    wallet_domain_ok,
    wallet_quarantine,
)
from txnrisk.sources.tables import committed, materialize, output_dir, read_table, stored_columns, table_path


class ValidationFailed(ValueError):
    pass


def _fail_on(checks: DataFrame, allowed: set[str] = frozenset()) -> None:
    failed = [r for r in checks.where(~F.col("passed")).collect() if r["check"] not in allowed]
    if failed:
        raise ValidationFailed("; ".join(f"{r['check']}: {r['violations']} ({r['detail']})" for r in failed))


def card_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns", check_columns=True)


def wallet_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_txns", check_columns=True)


def card_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean card rows (lazy; no write): distinct rows with no missing value, Amount > 0,
    Class in {0, 1}."""
    return clean_rows(read_table(spark, data_dir, "card_txns"), CARD_SPEC)


def wallet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean mobile-money rows (lazy; no write): the audit's checks plus a binary native flag
    and a type among the five."""
    return clean_rows(read_table(spark, data_dir, "wallet_txns"), WALLET_SPEC, wallet_domain_ok())


def _ingest(spark: SparkSession, source: DataFrame, spec: CleaningSpec, out: str, extra=None) -> DataFrame:
    """Write the clean table and its audit row from one grouped pass over the source (skipped
    when both were already written for the same input)."""
    if committed(spark, f"{out}/clean") and committed(spark, f"{out}/audit"):
        return spark.read.parquet(f"{out}/clean")
    tagged = tagged_distinct(source, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keep = F.col("_reason").isNull()
        if extra is not None:
            keep = keep & extra
        tagged.where(keep).select(*spec.columns).write.mode("overwrite").parquet(f"{out}/clean")
        cleaning_report(tagged, spec).write.mode("overwrite").parquet(f"{out}/audit")
    finally:
        tagged.unpersist()
    return spark.read.parquet(f"{out}/clean")


def card_ingest_clean(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Card ingest job: fixed-schema read, validation, cleaning in order, clean table and audit row
    written (reruns overwrite).

    A failed check stops the job. With ``quarantine``, rows with a bad label don't: they are written to a table
    beside the clean one, with the reason."""
    path = table_path(data_dir, "card_txns")
    src = card_source(spark, data_dir)
    checks = validate_card_source(src, stored_columns(spark, path))
    _fail_on(checks, allowed={"class_binary"} if quarantine else frozenset())
    out = output_dir(spark, "card_clean", path)
    bad_label = ~F.coalesce(F.col("Class").isin(0, 1), F.lit(False))
    materialize(spark, f"{out}/quarantine", lambda: src.where(bad_label).withColumn("reason", F.lit("non_binary_label")))
    return _ingest(spark, src, CARD_SPEC, out)


def wallet_ingest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile-money ingest job: fixed-schema read, column-set check, invalid type / flag rows
    quarantined with their reason, cleaning in order, clean table and audit row written."""
    path = table_path(data_dir, "wallet_txns")
    src = wallet_source(spark, data_dir)
    out = output_dir(spark, "wallet_clean", path)
    materialize(spark, f"{out}/quarantine", lambda: wallet_quarantine(src))
    return _ingest(spark, src, WALLET_SPEC, out, extra=wallet_domain_ok())


def card_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_report(tagged_distinct(read_table(spark, data_dir, "card_txns"), CARD_SPEC), CARD_SPEC)


def wallet_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_report(tagged_distinct(read_table(spark, data_dir, "wallet_txns"), WALLET_SPEC), WALLET_SPEC)


def card_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "card_txns")
    return validate_card_source(spark.read.parquet(path), stored_columns(spark, path))


def wallet_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "wallet_txns")
    return validate_wallet_source(spark.read.parquet(path), stored_columns(spark, path))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and exact duplicates of both sources (NaN equals NaN)."""
    out = None
    for name in ("card_txns", "wallet_txns"):
        df = read_table(spark, data_dir, name)
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("m"))
        row = grouped.agg(
            F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            F.when(F.col("rows") == 0, 0.0)
            .otherwise((F.col("rows") - F.col("distinct_rows")) * 100.0 / F.col("rows"))
            .alias("duplicate_pct"),
        )
        out = row if out is None else out.unionByName(row)
    return out



# Reference SQL (DuckDB) of the clean tables and audit rows, used to test the jobs.
def _missing_sql(columns: list[str], doubles: set[str]) -> str:
    return " OR ".join(f"{c} IS NULL" + (f" OR isnan({c})" if c in doubles else "") for c in columns)


def _report_sql(table: str, dataset: str, columns: list[str], doubles: set[str], amount_bad: str, label: str) -> str:
    return f"""
WITH d AS (SELECT *, count(*) AS m FROM {table} GROUP BY ALL),
t AS (
  SELECT m, CASE WHEN {_missing_sql(columns, doubles)} THEN 'missing'
    WHEN {amount_bad} THEN 'amount' WHEN {label} NOT IN (0, 1) THEN 'class' END AS r
  FROM d)
SELECT '{dataset}' AS dataset, coalesce(sum(m), 0)::BIGINT AS rows_initial,
  (count(*) - count(r))::BIGINT AS rows_final,
  (coalesce(sum(m), 0) - (count(*) - count(r)))::BIGINT AS rows_dropped,
  CASE WHEN coalesce(sum(m), 0) = 0 THEN 0.0
       ELSE round((sum(m) - (count(*) - count(r))) * 100.0 / sum(m), 4) END AS dropped_pct,
  (coalesce(sum(m), 0) - count(*))::BIGINT AS duplicates_removed,
  count(*) FILTER (WHERE r = 'missing') AS rows_with_missing_values,
  count(*) FILTER (WHERE r = 'amount') AS rows_with_invalid_amount,
  count(*) FILTER (WHERE r = 'class') AS rows_with_invalid_class
FROM t
"""


_CARD_DOUBLES = set(CARD_SPEC.columns) - {"Class"}
_WALLET_DOUBLES = {"amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"}

CARD_CLEAN_SQL = f"""
SELECT DISTINCT * FROM card_txns
WHERE NOT ({_missing_sql(list(CARD_SPEC.columns), _CARD_DOUBLES)}) AND Amount > 0 AND Class IN (0, 1)
"""

WALLET_CLEAN_SQL = f"""
SELECT DISTINCT * FROM wallet_txns
WHERE NOT ({_missing_sql(list(WALLET_SPEC.columns), _WALLET_DOUBLES)}) AND amount >= 0 AND isFraud IN (0, 1)
  AND isFlaggedFraud IN (0, 1) AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
"""

CARD_CLEANING_REPORT_SQL = _report_sql(
    "card_txns", "creditcard", list(CARD_SPEC.columns), _CARD_DOUBLES, "Amount <= 0", "Class"
)
WALLET_CLEANING_REPORT_SQL = _report_sql(
    "wallet_txns",
    "paysim",
    list(WALLET_SPEC.columns),
    _WALLET_DOUBLES,
    "amount < 0",
    "isFraud",
)
