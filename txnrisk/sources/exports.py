"""Loading the CSV exports of both sources into the landing table.

An export is a file or folder of CSV files with a header. Fields may be quoted and then hold commas, doubled
quotes and line breaks; an empty field is a missing value. Since a quoted line break can't be told from the end
of a row in the middle of a file, each file is read by one task: large exports should come in many files.

The landing table keeps every export row, repeats included. Rows of a source with the same fields share an
external id, which is a digest of these fields, so the table knows how often it holds a row. A load adds only
what is missing: loading an export again adds nothing, and a load that was cut short is completed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from txnrisk.functions.columns import is_missing
from txnrisk.sources.schemas import CARD_COMPONENTS, CARD_SCHEMA, RAW_SCHEMA, WALLET_JSON_FIELDS, WALLET_SCHEMA
from txnrisk.sources.tables import SchemaMismatch, column_set_difference

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "enforceSchema": "false",
}
UNREADABLE = "_unreadable"
EXPORT_SCHEMAS = {"creditcard": CARD_SCHEMA, "paysim": WALLET_SCHEMA}
REJECTED_SCHEMA = "source string, external_id string, reason string, record string"


def read_export(spark: SparkSession, path: str, source: str, first_rows: int | None = None) -> DataFrame:
    """Rows of an export with the fixed schema of its source, whatever the order of its columns.

    Records that don't fit the schema have their text in the column ``_unreadable``. ``first_rows`` limits
    how many rows are read. An export with other columns raises :class:`SchemaMismatch`.
    """
    types = EXPORT_SCHEMAS[source]
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing, extra = column_set_difference(header, types.names)
    if missing or extra:
        raise SchemaMismatch(f"{source}: missing={','.join(missing)};extra={','.join(extra)}")
    schema = T.StructType([*(types[name] for name in header), T.StructField(UNREADABLE, T.StringType())])
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, columnNameOfCorruptRecord=UNREADABLE).csv(path)
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in types.fields if isinstance(f.dataType, T.StringType)}
    rows = rows.withColumns(texts).select(*types.names, UNREADABLE)
    return rows if first_rows is None else rows.limit(first_rows)


def _landing_fields(source: str) -> dict[str, Column]:
    """The landing columns that an export row gives, by name."""
    card = source == "creditcard"
    kept = CARD_COMPONENTS if card else WALLET_JSON_FIELDS
    label, amount = F.col("Class" if card else "isFraud"), F.col("Amount" if card else "amount")
    return {
        "transaction_time": F.col("Time" if card else "step").cast("double"),
        # By way of its text, so that 0.125 is 0.13 like in the export.
        "amount": F.when(~is_missing(amount), F.expr(f"try_cast(CAST(`{'Amount' if card else 'amount'}` AS STRING) AS DECIMAL(15,2))")),
        "transaction_type": F.lit(None).cast("string") if card else F.col("type"),
        "origin_account": F.lit(None).cast("string") if card else F.col("nameOrig"),
        "destination_account": F.lit(None).cast("string") if card else F.col("nameDest"),
        "features_json": F.to_json(F.struct(*kept), {"ignoreNullFields": "false"}),
        "is_fraud": F.when(label.isin(0, 1), label == 1),
    }


def to_landing(rows: DataFrame, source: str) -> DataFrame:
    """Export rows in the landing table's columns. Rows that can't be taken have a ``reason`` and their ``record``."""
    record = F.to_json(F.struct(*EXPORT_SCHEMAS[source].names, UNREADABLE))
    reason = (
        F.when(F.col(UNREADABLE).isNotNull(), "unreadable").when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("is_fraud").isNull(), "bad_label")
    )
    fields = _landing_fields(source)
    given = rows.select(record.alias("record"), UNREADABLE, *(column.alias(name) for name, column in fields.items()))
    return given.select(
        F.lit(source).alias("source"), F.sha2("record", 256).alias("external_id"), *fields, reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("record")).alias("record"),
    )


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{path}/*")
    except AnalysisException:  # nothing was loaded yet
        return spark.createDataFrame([], schema)


def load_exports(spark: SparkSession, exports: Mapping[str, str], table: str) -> DataFrame:
    """Add the exports (source: path) to the landing table in the folder ``table`` and return all its rows.

    Rows without a usable amount or label go to its quarantine, each with the first reason.
    """
    for source, path in exports.items():
        given = to_landing(read_export(spark, path, source), source)
        held = _read(spark, f"{table}/rows", RAW_SCHEMA)
        good, bad = given.where(F.col("reason").isNull()).drop("reason", "record"), given.where(F.col("reason").isNotNull())
        # Equal rows fall together before they are shuffled, however often one occurs.
        fields = [c for c in good.columns if c != "external_id"]
        counted = good.groupBy("external_id").agg(F.first(F.struct(*fields)).alias("row"), F.count("*").alias("given"))
        known = held.where(F.col("source") == source).groupBy("external_id").agg(F.count("*").alias("held"))
        taken = counted.join(known, "external_id", "left")
        more = F.col("given") - F.coalesce("held", F.lit(0))
        new = taken.where(more > 0).select("external_id", "row.*", F.explode(F.sequence(F.lit(1).cast("long"), more)).alias("copy"))
        next_id = (held.agg(F.max("id")).first()[0] or 0) + 1
        new = new.withColumns({"id": F.lit(next_id) + F.monotonically_increasing_id(), "ingested_at": F.current_timestamp()})
        new.select(*RAW_SCHEMA.names).write.parquet(f"{table}/rows/{uuid.uuid4().hex}")

        rejected = _read(spark, f"{table}/quarantine", REJECTED_SCHEMA).select("external_id")
        bad = bad.select("source", "external_id", "reason", "record").dropDuplicates(["external_id"])
        bad.join(rejected, "external_id", "left_anti").select("source", "external_id", "reason", "record").write.parquet(
            f"{table}/quarantine/{uuid.uuid4().hex}"
        )
    return _read(spark, f"{table}/rows", RAW_SCHEMA)


def quarantined(spark: SparkSession, table: str) -> DataFrame:
    """Rejected export rows of a landing table: source, external_id, reason and the record as JSON."""
    return _read(spark, f"{table}/quarantine", REJECTED_SCHEMA)
