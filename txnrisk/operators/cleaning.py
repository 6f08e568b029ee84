"""Audited cleaning and schema validation of the transaction sources.

Cleaning order (each step sees what the earlier ones left):
  1. exact full-row duplicates, keep one (null equals null, NaN equals NaN);
  2. rows with a null or NaN in any column;
  3. invalid amount (cards keep > 0, mobile money keeps >= 0);
  4. label outside {0, 1}.

The audit comes from ONE shuffle: rows are grouped on all columns with their multiplicity,
each distinct row is tagged with its first failing step, and a single aggregate counts the
tags. Spark's grouping normalises NaN, so NaN rows group together as required.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.columns import any_missing, count_if
from txnrisk.sources.schemas import CARD_COLUMNS, WALLET_COLUMNS, WALLET_TYPES

REPORT_SCHEMA = (
    "dataset string, rows_initial bigint, rows_final bigint, rows_dropped bigint, dropped_pct double, "
    "duplicates_removed bigint, rows_with_missing_values bigint, rows_with_invalid_amount bigint, "
    "rows_with_invalid_class bigint"
)


@dataclass(frozen=True)
class CleaningSpec:
    """What a source's cleaning checks: its columns, amount rule, label and extra domains."""

    dataset: str
    columns: tuple[str, ...]
    amount_col: str
    allow_zero_amount: bool
    label_col: str

    def amount_ok(self) -> Column:
        a = F.col(self.amount_col)
        return a >= 0 if self.allow_zero_amount else a > 0

    def label_ok(self) -> Column:
        return F.col(self.label_col).isin(0, 1)


CARD_SPEC = CleaningSpec("creditcard", tuple(CARD_COLUMNS), "Amount", False, "Class")
WALLET_SPEC = CleaningSpec("paysim", tuple(WALLET_COLUMNS), "amount", True, "isFraud")


def wallet_domain_ok() -> Column:
    """Mobile-money domain checks beyond the audit: native flag binary, type one of five."""
    return F.col("isFlaggedFraud").isin(0, 1) & F.col("type").isin(*WALLET_TYPES)


def first_failing_step(df: DataFrame, spec: CleaningSpec) -> Column:
    return (
        F.when(any_missing(df, spec.columns), "missing")
        .when(~spec.amount_ok(), "amount")
        .when(~spec.label_ok(), "class")
    )


def clean_rows(df: DataFrame, spec: CleaningSpec, extra: Column | None = None) -> DataFrame:
    """Distinct rows passing every check. Row-level filters run before the distinct so the
    shuffle carries only surviving rows; the result equals filtering after deduplication."""
    keep = ~any_missing(df, spec.columns) & spec.amount_ok() & spec.label_ok()
    if extra is not None:
        keep = keep & extra
    return df.select(*spec.columns).where(keep).distinct()


def tagged_distinct(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """One row per distinct input row with its multiplicity ``_m`` and first failing ``_reason``."""
    grouped = df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_m"))
    return grouped.withColumn("_reason", first_failing_step(grouped, spec))


def cleaning_report(tagged: DataFrame, spec: CleaningSpec) -> DataFrame:
    """The audit row from :func:`tagged_distinct` output (one small aggregate)."""
    r = F.col("_reason")
    agg = tagged.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("rows_initial"),
        F.count(F.lit(1)).alias("distinct_rows"),
        count_if(r == "missing").alias("rows_with_missing_values"),
        count_if(r == "amount").alias("rows_with_invalid_amount"),
        count_if(r == "class").alias("rows_with_invalid_class"),
    ).fillna(0)
    final = F.col("distinct_rows") - F.col("rows_with_missing_values") - F.col("rows_with_invalid_amount") - F.col(
        "rows_with_invalid_class"
    )
    dropped = F.col("rows_initial") - F.col("rows_final")
    return (
        agg.withColumn("rows_final", final)
        .withColumn("rows_dropped", dropped)
        .select(
            F.lit(spec.dataset).alias("dataset"),
            "rows_initial",
            "rows_final",
            "rows_dropped",
            F.when(F.col("rows_initial") == 0, 0.0)
            .otherwise(F.round(F.col("rows_dropped") * 100.0 / F.col("rows_initial"), 4))
            .alias("dropped_pct"),
            (F.col("rows_initial") - F.col("distinct_rows")).alias("duplicates_removed"),
            "rows_with_missing_values",
            "rows_with_invalid_amount",
            "rows_with_invalid_class",
        )
    )


def wallet_quarantine(df: DataFrame) -> DataFrame:
    """Every mobile-money row that fails a domain check, with the first reason.

    Reasons: 'unknown_type' (type not exactly one of the five) and 'non_binary_flag' (isFraud or
    isFlaggedFraud not 0 or 1). A null fails like any other value outside the domain.
    """
    def outside(column: str, *domain) -> Column:
        return ~F.coalesce(F.col(column).isin(*domain), F.lit(False))

    reason = F.when(outside("type", *WALLET_TYPES), "unknown_type").when(
        outside("isFraud", 0, 1) | outside("isFlaggedFraud", 0, 1), "non_binary_flag"
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- schema validation

VALIDATION_SCHEMA = "check string, passed boolean, violations bigint, detail string"


def _columns_check(actual: list[str], expected: list[str]) -> tuple[str, bool, int, str]:
    missing = sorted(set(expected) - set(actual))
    extra = sorted(set(actual) - set(expected))
    detail = f"missing={','.join(missing)};extra={','.join(extra)}"
    bad = len(missing) + len(extra)
    return ("columns", bad == 0, bad, detail)


def _value_check(df: DataFrame, name: str, bad: Column, value: Column, sep: str) -> DataFrame:
    """violations = rows where ``bad``; detail = distinct offending values as text, sorted, joined."""
    text = F.coalesce(value.cast("string"), F.lit("null"))
    offenders = df.where(bad).groupBy(text.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return offenders.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"),
        F.array_join(F.array_sort(F.collect_list("v")), sep).alias("detail"),
    ).select(
        F.lit(name).alias("check"),
        (F.col("violations") == 0).alias("passed"),
        "violations",
        F.coalesce("detail", F.lit("")).alias("detail"),
    )


def validate_card_source(df: DataFrame, stored_columns: list[str] | None = None) -> DataFrame:
    """Checks of the card source: column set, integer label type, binary label values."""
    spark = df.sparkSession
    actual = stored_columns if stored_columns is not None else df.columns
    rows = [_columns_check(actual, CARD_COLUMNS)]
    if "Class" in df.columns:
        is_int = isinstance(df.schema["Class"].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
        rows.append(("class_integer", is_int, 0 if is_int else 1, ""))
    fixed = spark.createDataFrame(rows, VALIDATION_SCHEMA)
    if "Class" not in df.columns:
        return fixed
    c = F.col("Class")
    binary = _value_check(df, "class_binary", c.isNull() | ~c.isin(0, 1), c, ",")
    return fixed.unionByName(binary)


def validate_wallet_source(df: DataFrame, stored_columns: list[str] | None = None) -> DataFrame:
    """Checks of the mobile-money source: column set, binary flags, exact type domain."""
    spark = df.sparkSession
    actual = stored_columns if stored_columns is not None else df.columns
    out = spark.createDataFrame([_columns_check(actual, WALLET_COLUMNS)], VALIDATION_SCHEMA)
    for name in ("isFraud", "isFlaggedFraud"):
        if name in df.columns:
            c = F.col(name)
            out = out.unionByName(_value_check(df, f"{name}_binary", c.isNull() | ~c.isin(0, 1), c, "|"))
    if "type" in df.columns:
        t = F.col("type")
        out = out.unionByName(_value_check(df, "type_domain", t.isNull() | ~t.isin(*WALLET_TYPES), t, "|"))
    return out
