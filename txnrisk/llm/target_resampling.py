"""Drawing the documents that look most like a target collection.

Every run of one or two words is a feature and falls into a bucket by its CRC-32. A bucket's gain is
how much more common it is in the target texts than in the documents, on a log scale, and a document's
weight is the mean gain of its features. Adding Gumbel noise to the weights and taking the highest
scores draws documents without replacement, each in proportion to its weight. The noise comes from a
hash of the document's id, so reruns draw the same ones.

The checksum of a byte string is the exclusive or of one number for each byte, which depends on the byte
and its distance from the end, and one for the length. So all features of a batch are hashed by a table
lookup and one ``bitwise_xor.reduceat``. Features longer than the table are hashed in blocks.

Rules for odd rows: a null text is an empty one; a text without words has no features and weight 0; texts
are read whole, however long; rows that share an id share their noise and are drawn one by one; columns
other than ``doc_id`` and ``text`` are ignored, whatever their names. Empty tables of documents give an
empty result, and without target texts only the documents' own frequencies count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.frames import limit_batches, read, running_total, store
from txnrisk.llm.words import gather, runs

#: Rows of the distance table, and so the longest stretch that is hashed at once.
BLOCK = 64
#: Characters of text cut into words at a time, and features hashed at a time. Small arrays are reused from
#: step to step, where large ones are mapped anew each time; they also bound the memory that long texts need.
CHARACTERS = 1 << 16
SPANS = 1 << 12
ALL_BITS = np.uint32(0xFFFFFFFF)


@cache
def _distances() -> np.ndarray:
    """What a byte adds to a checksum, by its distance from the end and its value."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, last >> 1 ^ np.uint32(0xEDB88320), last >> 1)
    table = [last]
    for _ in range(1, BLOCK):
        table.append(last[table[-1] & 255] ^ table[-1] >> 8)
    return np.array(table, np.uint32)


def _past_block(state: np.ndarray, size: int = BLOCK) -> np.ndarray:
    """The state of a checksum after ``size`` more zero bytes, four at least."""
    table = _distances()
    return (table[size - 1][state & 255] ^ table[size - 2][state >> 8 & 255]
            ^ table[size - 3][state >> 16 & 255] ^ table[size - 4][state >> 24])


@cache
def _lengths() -> np.ndarray:
    """What the length alone adds to the checksum of up to ``BLOCK`` bytes."""
    first, states = _distances()[0], [ALL_BITS]
    for _ in range(BLOCK):
        states.append(first[states[-1] & 255] ^ states[-1] >> 8)
    return np.array(states, np.uint32) ^ ALL_BITS


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the stretches of ``data`` with these starts and lengths (one byte at least), which may
    overlap."""
    # The first block of a stretch takes what the full ones after it leave over.
    blocks = -(-lengths // BLOCK)
    first = lengths - (blocks - 1) * BLOCK
    sizes = np.full(int(blocks.sum()), BLOCK)
    opening = np.cumsum(blocks) - blocks
    sizes[opening] = first
    ends = np.cumsum(sizes)
    away = np.repeat(ends, sizes) - np.arange(1, int(lengths.sum()) + 1)
    added = np.bitwise_xor.reduceat(_distances()[away, gather(data, starts, lengths)], ends - sizes)
    found = added[opening] ^ _lengths()[first]
    longer = np.flatnonzero(blocks > 1)
    block = 1
    while len(longer):
        found[longer] = _past_block(found[longer] ^ ALL_BITS) ^ added[opening[longer] + block] ^ ALL_BITS
        block += 1
        longer = longer[blocks[longer] > block]
    return found


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """The lower-case form of each byte, and whether it is part of a word: digits, letters and all
    bytes of characters outside ASCII."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    in_word = np.zeros(256, bool)
    in_word[ord("0"):ord("9") + 1] = in_word[ord("a"):ord("z") + 1] = in_word[0x80:] = True
    return lower, in_word


def features(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksums of the runs of 1 to ``longest`` words of texts without nulls, the text that each one is
    from, and the number of words by text."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    lower, in_word = _letters()
    data = lower[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    word = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    # A word starts where the character before it isn't part of it, or where its text starts.
    starts = np.flatnonzero(word & (edge[:-1] | ~np.r_[False, word[:-1]]))
    ends = np.flatnonzero(word & (edge[1:] | ~np.r_[word[1:], False])) + 1
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    text = np.searchsorted(offsets, starts, "right") - 1
    # The words again with one space after each, so that every run is one stretch.
    lengths = ends - starts
    spaced = np.full(int(lengths.sum()) + len(lengths), ord(" "), np.uint8)
    spaced[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = data[word]
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    sums, owners = [], []
    for more in range(longest):
        whole = np.flatnonzero(text[:len(text) - more] == text[more:])
        for at in range(0, len(whole), SPANS):
            these = whole[at:at + SPANS]
            sums.append(checksums(spaced, starts[these], ends[these + more] - starts[these]))
        owners.append(text[whole])
    return np.concatenate(sums), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks add up their own counts first, so no
    more than ``buckets`` rows a task are shuffled and ``buckets`` rows reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            column = batch.column(0).fill_null("")
            for start, end in runs(column, CHARACTERS):
                found, _, _ = features(column[start:end], longest)
                total += np.bincount(found % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    limit_batches(texts.sparkSession)
    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded
    down. Every bucket counts once more than it was seen."""
    size, wanted = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * wanted)))
        for s, t in zip(source.tolist(), target.tolist())
    ], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, longest: int = 2,
    buckets: int = 10_000, seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) with at least ``min_words`` words, by likeness to the
    ``target`` texts.

    One row per document: doc_id, n_words, n_features, weight, score, and rank, which counts the drawn
    ones from the highest score on and is null for the others. Equal scores rank by id.
    """
    by_bucket = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1).fill_null("")
            parts = []
            for start, end in runs(column, CHARACTERS):
                found, text, words = features(column[start:end], longest)
                n = np.bincount(text, minlength=end - start)
                # Sums of whole numbers below 2^53 are exact in doubles.
                total = np.bincount(text, by_bucket[found % buckets], end - start).astype(np.int64)
                parts.append((words, n, total // np.maximum(n, 1)))
            sums = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] or [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"]
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    scored = store(
        docs.select("doc_id", "text").mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise)
        .withColumn("_long_enough", F.col("n_words") >= min_words).withColumn("_one", F.lit(1).cast("long"))
    )
    drawn = scored.where("_long_enough").count() * percent // 100
    order = [F.desc("_long_enough"), F.desc("score"), F.asc("doc_id"), F.asc("n_words"), F.asc("n_features")]
    ranked = running_total(scored, order, "_one", "_place")
    return ranked.select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark's texts."""
    drawn = resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
