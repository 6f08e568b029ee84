"""Cleaning audit, exact splits, folds, sampling and oversampling."""

from txnrisk.operators.cleaning import CARD_SPEC, WALLET_SPEC, clean_rows, cleaning_report, tagged_distinct
from txnrisk.sources.schemas import CARD_SCHEMA, WALLET_SCHEMA

NAN = float("nan")


def card_row(**kw):
    base = {"Time": 0.0, **{f"V{i}": 0.0 for i in range(1, 29)}, "Amount": 100.0, "Class": 0}
    base.update(kw)
    return tuple(base[f.name] for f in CARD_SCHEMA.fields)


def test_card_cleaning_counts_in_order(spark):
    rows = [
        card_row(Time=1.0),
        card_row(Time=1.0),  # exact duplicate
        card_row(Time=2.0, V3=NAN),  # missing
        card_row(Time=3.0, V3=NAN),
        card_row(Time=3.0, V3=NAN),  # duplicate of a missing row: counted as a duplicate first
        card_row(Time=4.0, Amount=0.0),  # invalid amount for cards
        card_row(Time=5.0, Class=2),  # invalid class
        card_row(Time=6.0, Class=1),
    ]
    df = spark.createDataFrame(rows, CARD_SCHEMA)
    r = cleaning_report(tagged_distinct(df, CARD_SPEC), CARD_SPEC).first()
    assert (r.rows_initial, r.duplicates_removed, r.rows_with_missing_values) == (8, 2, 2)
    assert (r.rows_with_invalid_amount, r.rows_with_invalid_class, r.rows_final, r.rows_dropped) == (1, 1, 2, 6)
    assert r.dropped_pct == 75.0
    assert clean_rows(df, CARD_SPEC).count() == 2


def test_wallet_keeps_zero_and_drops_negative(spark):
    def row(amount, step=1):
        return (step, "PAYMENT", amount, "C1", 10.0, 10.0, "M1", 0.0, 0.0, 0, 0)

    df = spark.createDataFrame([row(0.0), row(-50.0, 2), row(5.0, 3), row(5.0, 3)], WALLET_SCHEMA)
    r = cleaning_report(tagged_distinct(df, WALLET_SPEC), WALLET_SPEC).first()
    assert (r.duplicates_removed, r.rows_with_invalid_amount, r.rows_final) == (1, 1, 2)


def test_empty_input_report(spark):
    df = spark.createDataFrame([], CARD_SCHEMA)
    r = cleaning_report(tagged_distinct(df, CARD_SPEC), CARD_SPEC).first()
    assert (r.rows_initial, r.rows_final, r.dropped_pct) == (0, 0, 0.0)


def frame(spark, n, positives):
    return spark.createDataFrame([(i, i < positives) for i in range(n)], "id bigint, is_fraud boolean")
