"""Row-local feature expressions: temporal, amount and balance features.

These need no shuffle and run unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import flag, ratio

NIGHT_START_HOUR = 22  # night is hour >= 22 ...
NIGHT_END_HOUR = 6  # ... or hour < 6


class MissingColumns(KeyError):
    pass


def require(df: DataFrame, *columns: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumns(f"missing columns: {', '.join(missing)}")


def night(hour: Column) -> Column:
    return (hour >= NIGHT_START_HOUR) | (hour < NIGHT_END_HOUR)


def card_temporal(df: DataFrame, time_col: str = "Time") -> DataFrame:
    """Temporal features of card rows whose time is seconds since the first row.

    hour_continuous = Time/3600; hour_of_day = floor(hour_continuous) mod 24; is_night for
    hours 22..5; time_sin / time_cos encode the fractional hour on a 24 h circle.
    """
    require(df, time_col)
    hc = F.col(time_col) / 3600.0
    hour = F.pmod(F.floor(hc), F.lit(24)).cast("int")
    angle = 2 * math.pi * hc / 24.0
    return df.withColumns(
        {
            "hour_continuous": hc,
            "hour_of_day": hour,
            "is_night": flag(night(hour)),
            "time_sin": F.sin(angle),
            "time_cos": F.cos(angle),
        }
    )


def wallet_temporal(df: DataFrame, step_col: str = "step") -> DataFrame:
    """Temporal features of mobile-money rows whose time is an hour step.

    Day 1 is a Monday, so days 6 and 7 of each week are the weekend.
    """
    require(df, step_col)
    step = F.col(step_col)
    hour = F.pmod(step, F.lit(24)).cast("int")
    day = (F.floor(step / 24) + 1).cast("int")
    angle = 2 * math.pi * hour / 24.0
    return df.withColumns(
        {
            "hour_of_day": hour,
            "is_night": flag(night(hour)),
            "time_sin": F.sin(angle),
            "time_cos": F.cos(angle),
            "day_of_month": day,
            "is_weekend": flag((F.pmod(day - 1, F.lit(7)) + 1).isin(6, 7)),
        }
    )


def amount_flags(df: DataFrame, amount_col: str) -> DataFrame:
    """amount_log = ln(1+amount); amount_is_zero; amount_is_round (positive whole multiple of 10)."""
    require(df, amount_col)
    a = F.col(amount_col)
    return df.withColumns(
        {
            "amount_log": F.log1p(a),
            "amount_is_zero": flag(a == 0),
            "amount_is_round": flag((a > 0) & (F.try_mod(a, F.lit(10.0)) == 0)),
        }
    )


def balance(
    df: DataFrame,
    old_col: str = "oldbalanceOrg",
    new_col: str = "newbalanceOrig",
    amount_col: str = "amount",
    tolerance: float = 0.01,
) -> DataFrame:
    """Origin-balance features: change, ratios, emptied account, arithmetic mismatch."""
    require(df, old_col, new_col, amount_col)
    old, new, amount = F.col(old_col), F.col(new_col), F.col(amount_col)
    return df.withColumns(
        {
            "balance_change": new - old,
            "balance_ratio": ratio(new, old + 1, float("nan")),
            "amount_to_balance_ratio": ratio(amount, old + 1, float("nan")),
            "is_zero_origin_after": flag(new == 0),
            "balance_mismatch": flag(F.abs(new - (old - amount)) > tolerance),
        }
    )
