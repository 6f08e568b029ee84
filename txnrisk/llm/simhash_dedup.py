"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

A fingerprint has one bit per hash bit of the text's word shingles: 1 if set in over half of them.
Documents are linked if their fingerprints differ in at most three bits.

To find such pairs without comparing all, the 64 bits are cut into three segments. Of at most three
errors, at least two segments get one or none. The binary Golay code (23, 12) puts every segment
value within three errors of exactly one codeword, so two values one error apart always share the
codeword nearest to the first among those within four errors of the second; there are at most six of
these. Each pair of segments gives keys of two codewords, one nearest and one nearby, which the other
fingerprint meets with nearby and nearest. A join on the keys yields candidates; the bit distance
decides. Fingerprints are made distinct first, so groups of copies take part once.

Rules for odd rows: a null text equals an empty one; texts without words have fingerprint zero and are
linked like any other; a text of fewer words than a shingle is one shingle; repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.frames import components, read, store

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011
BLOCK = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text, with A-Z in lower case; long texts are hashed in blocks."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = zip(*(islice(tokens, i, None) for i in range(words))) if len(tokens) >= words else iter([tokens])
    votes, total = np.zeros(64, np.int64), 0
    while block := [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in islice(shingles, BLOCK)]:
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print): the fingerprint as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, print long")


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator: zero for codewords."""
    values = values.copy()
    for bit in range(22, 10, -1):
        values ^= np.where(values >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return values


@cache
def _nearby_errors() -> np.ndarray:
    """For each remainder, the error patterns of up to four bits with that remainder, the lightest
    first: one or six of them. Rows with one repeat it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    remainders = _remainder(patterns)
    table = np.full((2048, 6), -1)
    for pattern, remainder in zip(patterns, remainders):
        row = table[remainder]
        row[np.argmax(row < 0)] = pattern
    return np.where(table < 0, table[:, :1], table)


def nearby_codewords(values: np.ndarray) -> np.ndarray:
    """(n, 6) indices of the codewords within four errors of each value, the nearest first."""
    return (values[:, None] ^ _nearby_errors()[_remainder(values)]) >> 11


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        bits = prints.view(np.uint64)
        near = [
            nearby_codewords((bits >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64))
            for first, width in SEGMENTS
        ]
        for pair, (i, j) in enumerate(combinations(range(3), 2)):
            for side, (left, right) in enumerate(((near[i][:, :1], near[j]), (near[i], near[j][:, :1]))):
                keys = (pair << 24 | left << 12 | right).astype(np.int64)
                new = np.c_[np.ones(len(keys), bool), keys[:, 1:] != keys[:, :1]]
                rows = np.repeat(prints, new.sum(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new]), pa.array(rows), pa.array(np.full(len(rows), side, np.int32))],
                    ["key", "print", "side"],
                )


def near_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) at most three bits apart."""
    keys = store(prints.select("print").distinct().mapInArrow(_keys, "key long, print long, side int"))
    left = keys.where("side = 0").select("key", F.col("print").alias("a"))
    right = keys.where("side = 1").select("key", F.col("print").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    return left.join(right, (left["key"] == right["key"]) & close).select("a", "b").distinct()


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id
    reachable through links)."""
    prints = store(fingerprints(docs, words))
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    linked = components(near_pairs(prints)).select(F.col("node").alias("print"), "component")
    classes = classes.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("print", "component_id")
    return prints.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_groups(read(spark, data_dir, "documents"))
