"""Choosing documents that resemble good ones by importance resampling.

Two generative models of hashed n-grams are counted: one over labelled good documents (the target),
one over all documents (the raw text). A document's n-grams have a mean log ratio
of their probabilities under the two. Its importance says how far that mean lies from what the target
model expects, in units of the deviation that a text of its length shows by chance; so a few odd words
weigh little and a long text of them weighs much. A sample without replacement in proportion to the
exponentials of the importances is the top k by importance plus Gumbel noise. ``k`` is the number of
documents whose importance isn't clearly below the expected one (``DOUBT``): clear cases stay or go
whatever the noise, and chance decides between those near the limit.

N-grams are words and pairs of words, and pairs of word shapes (case and punctuation, or "the same
word again"), which also tell unseen words apart.

Rules for odd rows: a text without words (null, empty or blank) has an importance of zero and counts as
expected; the same holds for all documents if none is labelled good; very long texts are counted whole;
repeated rows have the same importance; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.frames import read, running_total, store

#: Hash buckets for n-grams of words, and as many for n-grams of shapes.
BUCKETS = 1 << 13
#: Labelled good documents that the target model is counted on, at most.
TARGET_DOCUMENTS = 20_000
#: Factor of the noise; at 1 the sample follows the importances exactly.
TEMPERATURE = 1.0
#: Importance below zero that a good text may have; junk of more than a few words lies far below.
DOUBT = 5.0
#: Deviation of the mean log ratio between good texts of any length, since they differ in subject.
SUBJECT_DEVIATION = 0.02
SEED = 5


def _shape(word: str) -> str:
    signs = "".join(c for c in word if not c.isalnum())
    return ("A" if word.isupper() and len(word) > 1 else "T" if word[:1].isupper() else "a") + signs


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams, and the number of the text that each belongs to."""
    words = [text.split() for text in texts]
    flat = np.empty(sum(map(len, words)), object)
    flat[:] = [word for each in words for word in each]
    codes, distinct = pd.factorize(flat)
    word = np.array([zlib.crc32(w.encode(errors="replace")) for w in distinct], np.int64)[codes]
    shape = np.array([zlib.crc32(_shape(w).encode(errors="replace")) for w in distinct], np.int64)[codes]
    owner = np.repeat(np.arange(len(texts)), [len(each) for each in words])
    inside = owner[1:] == owner[:-1]
    pairs = (word[:-1] * 31 + word[1:])[inside]
    shapes = np.where(codes[1:] == codes[:-1], 1, shape[:-1] * 31 + shape[1:])[inside]
    mixed = [(x * 0x9E3779B1 >> 7) % BUCKETS for x in (word, pairs, shapes)]
    return np.concatenate([*mixed[:2], mixed[2] + BUCKETS]), np.concatenate([owner, owner[1:][inside], owner[1:][inside]])


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, len(batch), rows))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2 * BUCKETS), np.int64)
    for batch in batches:
        for part in _slices(batch):
            buckets, owner = ngrams([t or "" for t in part.column(0).to_pylist()])
            good = part.column(1).to_numpy(zero_copy_only=False)[owner]
            counts[0] += np.bincount(buckets, minlength=2 * BUCKETS)
            counts[1] += np.bincount(buckets[good], minlength=2 * BUCKETS)
    buckets = np.arange(2 * BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (buckets, *counts)], ["bucket", "raw", "target"])


class Ratios(NamedTuple):
    """Per bucket, the log of target over raw probability; their mean and variance in target texts."""

    values: np.ndarray
    mean: float
    variance: float


def log_ratios(docs: DataFrame, labels: DataFrame, target_documents: int = TARGET_DOCUMENTS) -> Ratios:
    """Count both models over all documents, each smoothed by one count a bucket."""
    good = (
        labels.where("quality = 1").select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(target_documents)
    )
    marked = docs.select("doc_id", "text").join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left")
    counted = (
        marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))
        .mapInArrow(_count, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    )
    counts = np.zeros((2, 2 * BUCKETS))
    counts[:, counted["bucket"]] = counted[["raw", "target"]].T
    if not counts[1].any():
        return Ratios(np.zeros(2 * BUCKETS), 0.0, 0.0)
    smooth = counts.reshape(2, 2, BUCKETS) + 1
    raw, target = np.log(smooth / smooth.sum(2, keepdims=True)).reshape(2, -1)
    values = target - raw
    mean = np.average(values, weights=counts[1])
    return Ratios(values, float(mean), float(np.average((values - mean) ** 2, weights=counts[1])))


def importance(docs: DataFrame, ratios: Ratios) -> DataFrame:
    """(doc_id, log_ratio, importance) of every document; the log ratio is that of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                buckets, owner = ngrams([t or "" for t in part.column(1).to_pylist()])
                values, mean, variance = shared.value
                total = np.bincount(owner, values[buckets], len(part)).astype(float)
                size = np.bincount(owner, minlength=len(part))
                some = np.maximum(size, 1)
                weight = np.where(size, total / some - mean, 0) / np.sqrt(variance / some + SUBJECT_DEVIATION**2)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(total), pa.array(weight)], ["doc_id", "log_ratio", "importance"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, log_ratio double, importance double")


def resample(docs: DataFrame, labels: DataFrame, temperature: float = TEMPERATURE, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, log_ratio, importance, kept."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = store(
        importance(docs, log_ratios(docs, labels))
        .withColumn("key", F.col("importance") / temperature - F.log(-F.log(uniform)))
    )
    size = scored.where(F.col("importance") >= -DOUBT).count()
    rows = scored.withColumn("row", F.monotonically_increasing_id()).withColumn("one", F.lit(1))
    ranked = running_total(rows, [F.desc("key"), F.col("doc_id"), F.col("row")], "one", "rank")
    return ranked.select("doc_id", "log_ratio", "importance", (F.col("rank") <= size).alias("kept"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and resample all documents towards those labelled good."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
