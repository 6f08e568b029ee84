"""Exact deduplication of texts with mergeable counting quotient filters.

A text's 64-bit fingerprint is split into a quotient, which names a slot range, and a remainder.
Each partition builds one filter: per quotient the sorted remainders, each with a count. The number of
quotients follows from the number of rows, so that a merged run stays small however many there are.
Filters merge without loss, since equal quotients meet and their sorted remainders are added up.
A fingerprint counted once belongs to a text without copy. Only texts whose fingerprint counts
more than once are compared byte by byte.

Rules for odd rows: a null text equals an empty one; repeated rows are copies of each other, and one
of them stays even if their ids are equal too; very long texts are compared whole; an empty table gives
no rows; columns other than doc_id and text are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.frames import read, store

#: Fingerprints that a merged run holds on average, once there are enough of them.
RUN_LENGTH = 1 << 14
#: Fewest and most bits of a quotient.
QUOTIENT_BITS = (6, 30)
FILTER_COLUMNS = "quotient int, remainders array<long>, counts array<long>"


def _runs(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per quotient: its remainders in ascending order, with their counts added up."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders, counts = quotients[order], remainders[order], counts[order]
    first = np.flatnonzero(np.r_[True, (np.diff(quotients) != 0) | (np.diff(remainders) != 0)][: len(order)])
    counts = np.add.reduceat(counts, first) if len(first) else counts
    quotients, remainders = quotients[first], remainders[first]
    starts = np.flatnonzero(np.r_[True, np.diff(quotients) != 0][: len(first)])
    offsets = pa.array(np.r_[starts, len(first)].astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(quotients[starts].astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
         pa.ListArray.from_arrays(offsets, pa.array(counts))],
        ["quotient", "remainders", "counts"],
    )


def _builder(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Builds the filter of a partition, from its fingerprints alone (8 bytes a row)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column(0).to_numpy(zero_copy_only=False) for batch in batches]
        prints, counts = np.unique(np.concatenate([np.empty(0, np.int64), *parts]).view(np.uint64), return_counts=True)
        shift = np.uint64(64 - bits)
        remainders = (prints & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
        yield _runs((prints >> shift).astype(np.int64), remainders, counts)

    return build


def _merger(bits: int) -> Callable[[pa.Table], pa.Table]:
    """Merges the runs of one quotient and returns the fingerprints counted more than once."""

    def merge(filters: pa.Table) -> pa.Table:
        remainders, counts = (filters[c].combine_chunks().flatten().to_numpy() for c in ("remainders", "counts"))
        quotient = filters["quotient"][0].as_py()
        merged = _runs(np.full(len(remainders), quotient, np.int64), remainders, counts)
        remainders, counts = (merged[c].flatten().to_numpy() for c in ("remainders", "counts"))
        high = np.uint64(quotient << (64 - bits))
        return pa.table({"print": (remainders[counts > 1].view(np.uint64) | high).view(np.int64)})

    return merge


def quotient_bits(rows: int) -> int:
    fewest, most = QUOTIENT_BITS
    return min(max((rows // RUN_LENGTH).bit_length(), fewest), most)


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Fingerprints (column ``print``) that occur more than once, by merging partition filters."""
    bits = quotient_bits(prints.count())
    filters = prints.select("print").mapInArrow(_builder(bits), FILTER_COLUMNS)
    return filters.groupBy("quotient").applyInArrow(_merger(bits), "print long")


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the row with the largest doc_id stays.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("print"))
    known = store(
        hashed.select("doc_id", "print", F.sha2("text", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"))
    )
    repeated = store(repeated_fingerprints(known))
    groups = (
        hashed.join(repeated, "print", "left_semi")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # Several rows of a group may have the id that stays; the last of them is the one.
    keepers = (
        known.join(groups, "text_sha256").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .groupBy("text_sha256", "keep_id", "group_size").agg(F.max("row").alias("keep_row"))
    )
    single = F.col("keep_row").isNull()
    return known.join(keepers, "text_sha256", "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts over all documents."""
    return exact_groups(read(spark, data_dir, "documents"))
