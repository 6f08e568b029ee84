"""Quality rules for documents, first of all the removal of lines that a host repeats across its documents.

Menus, notices and other set pieces recur on many pages of one host. Each line is normalised and hashed,
and the documents of its host that hold it are counted. Lines above the limit are removed. A document
that has too little left is depleted and is rejected. Documents with equal texts count as one, so copies
of a document don't make its own lines look like set pieces.

Before that, documents are rejected that are too short or mostly repeat their own words.

Rules for odd rows: a null text is an empty one and fails for its length; documents without a host share
one; texts are read whole, however long; rows that share an id are judged one by one; columns other than
those named by the arguments are passed on or ignored, whatever their names. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.frames import limit_batches, read, store

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: A document needs so many words.
MIN_WORDS = 50
#: Highest percentage of words in repeated runs of ``RUN`` words.
MAX_REPEATED = 50
RUN = 3
#: A line may occur in so many different documents of a host.
MAX_DOCUMENTS = 10
#: Highest percentage of a document's words that its removed lines may hold.
MAX_REMOVED = 50

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def line_key(line: str) -> int:
    """Hash of a line in lower case with single spaces, as a signed number of 64 bits."""
    return xxhash.xxh64_intdigest(b" ".join(line.lower().encode().split())) - 2**63


def repeated_words(words: list[bytes], run: int = RUN) -> int:
    """How many of ``words`` lie in a run of so many words that occurs more than once."""
    runs = list(zip(*(words[i:] for i in range(run))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    found = covered = 0
    for at, this in enumerate(runs):
        if counts[this] > 1:
            found += at + run - max(at, covered)
            covered = at + run
    return found


def measure(text: str) -> tuple[list[int], list[tuple[int, int]]]:
    """The ``MEASURES`` of a text, and the hash and number of words of each of its lines with words."""
    # Bytes are split at white space within ASCII alone.
    words = text.encode().split()
    seen, keys = set(), {}
    lines, duplicates = [], 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            duplicates += line in seen
            seen.add(line)
            if line not in keys:
                keys[line] = line_key(line), len(line.encode().split())
            lines.append(keys[line])
    return [
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), duplicates,
        repeated_words(words),
    ], lines


def _measured(docs: DataFrame, host: str) -> DataFrame:
    """One row per document: row (a number of its own), doc_id, host, document (hash of its text), the
    measures, and its lines as (line, words)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
        for batch in batches:
            found = [measure(text or "") for text in batch.column(3).to_pylist()]
            numbers = [pa.array([m[i] for m, _ in found], pa.int64()) for i in range(len(MEASURES))]
            lines = pa.array([[{"line": k, "words": n} for k, n in own] for _, own in found], types)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *numbers, lines], ["doc_id", "host", "document", *MEASURES, "lines"]
            )

    limit_batches(docs.sparkSession)
    given = docs.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("document"), "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields[:3])
    schema += "".join(f", {m} long" for m in MEASURES) + ", lines array<struct<line: long, words: long>>"
    return store(given.mapInArrow(rows, schema).withColumn("row", F.monotonically_increasing_id()))


def frequent_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(host, line) of the lines that occur in more than ``max_documents`` different documents of a host."""
    # Copies fall together first, so a line that most documents hold is counted in parts.
    held = measured.select("host", "document", F.explode("lines.line").alias("line")).distinct()
    return held.groupBy("host", "line").count().where(F.col("count") > max_documents).select("host", "line")


def judge_lines(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Apply the rules to ``docs`` (doc_id, text and the column named by ``host``).

    One row per document: doc_id, the ``MEASURES``, removed_words (words of its lines above the limit),
    removed_lines (their hashes), base_failed, and kept.
    """
    measured = _measured(docs, host)
    frequent = store(frequent_lines(measured, max_documents)).select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    lines = measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.words")
    removed = (
        lines.join(frequent, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")))
        .groupBy("row").agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))
    )
    return (
        measured.drop("lines", "host", "document").join(removed, "row", "left").drop("row")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<long>")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (100 * F.col("removed_words") <= MAX_REMOVED * F.col("n_words")))
    )


def without_lines(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The kept ones of ``docs`` without the lines that ``judge_lines`` removed. Ids must be unique."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                "\n".join(line for line in text.split("\n") if line_key(line) not in gone) if gone and text else text
                for text, gone in zip(batch.column(text_at).to_pylist(), map(set, batch.column(-1).to_pylist()))
            ]
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    names = docs.columns
    text_at = names.index("text")
    kept = judged.where("kept").select(F.col("doc_id").alias("_judged"), F.col("removed_lines").alias("_removed"))
    joined = docs.join(kept, docs["doc_id"] == kept["_judged"]).select(*(docs[c] for c in names), "_removed")
    return joined.mapInArrow(rows, docs.schema)


def documents_with_own_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by their words and by the lines that their source repeats."""
    judged = judge_lines(read(spark, data_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "removed_words")
