"""Compare a Spark DataFrame with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["card_txns", "wallet_txns", "raw_transactions", "experiments", "model_metrics", "scored_rows"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (2, v) for v in row)


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-6) -> tuple[bool, str]:
    """Multiset equality of rows, floats equal within a relative tolerance."""
    cols, ref = duckdb_rows(sql, data_dir)
    got = spark_df.select(*cols).collect()
    a = [(tuple(_norm(v, 4) for v in r), tuple(_norm(v, 15) for v in r)) for r in got]
    b = [(tuple(_norm(v, 4) for v in r), tuple(_norm(v, 15) for v in r)) for r in ref]
    a = sorted(a, key=lambda t: _key(t[1]))
    b = sorted(b, key=lambda t: _key(t[1]))
    if len(a) != len(b):
        return False, f"spark {len(a)} rows, reference {len(b)}: {a[:3]} vs {b[:3]}"
    for (ka, ra), (kb, rb) in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            return False, f"row differs: spark {ra} vs reference {rb}"
    return True, f"{len(a)} rows equal"
