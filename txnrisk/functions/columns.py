"""Column-expression helpers shared by the operators (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Null, or NaN for floating columns."""
    c = col(c)
    if dtype is not None and not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def any_missing(df: DataFrame, columns: Iterable[str]) -> Column:
    """True when any listed column is null (or NaN for floating columns)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(False)
    for c in columns:
        cond = cond | is_missing(F.col(c), types[c])
    return cond


def ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """num / den, or ``default`` when den is 0 or null (never raises in ANSI mode)."""
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(F.try_divide(num, den))


def flag(cond: Column) -> Column:
    """Boolean condition as an int 0/1 (null counts as 0)."""
    return F.when(cond, 1).otherwise(0).cast("int")


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    """Precision, recall and F1 from confusion counts, each 0 when undefined."""
    precision = ratio(tp.cast("double"), (tp + fp).cast("double"))
    recall = ratio(tp.cast("double"), (tp + fn).cast("double"))
    f1 = ratio(2 * precision * recall, precision + recall)
    return precision, recall, f1


def seeded_key(seed: int, key: str | Column) -> Column:
    """Lowercase hex MD5 of ``'<seed>|<key>'``: a reproducible pseudo-random order key."""
    return F.md5(F.concat(F.lit(f"{seed}|"), col(key).cast("string")))


def stack(columns: list[str], name_col: str, value_col: str, value_type: str = "double") -> Column:
    """Wide-to-long expression: one (name, value) row per listed column."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS {value_type})" for c in columns)
    return F.expr(f"stack({len(columns)}, {pairs}) AS ({name_col}, {value_col})")
