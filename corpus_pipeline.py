"""From raw documents to token ids for training, in five stages.

Each stage reads what the one before wrote, so a lost executor or a stopped run repeats one stage at
most. All stages but the last return the columns they were given, whatever their names. Each row is
judged by itself, also if its ``doc_id`` is null or occurs again. A null text counts as empty. An empty
table stays empty through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe, exact_dedup, mixing, quality, simhash_dedup
from txnrisk.llm.frames import read, store


def _keyed(docs: DataFrame) -> DataFrame:
    """What the stages work on: a ``doc_id`` for each row alone, text, source, and all columns but the text
    as ``given``, where their names can't clash with any that an operator adds.

    Ids that are all there and all different stay as they are. Otherwise each becomes a struct of the id,
    a hash of the text and a row number, written so that it stays the same."""
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("given")
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.select("doc_id", "text", "source", given)
    row = F.struct("doc_id", F.xxhash64("text").alias("text"), F.monotonically_increasing_id().alias("row"))
    return store(docs.select(row.alias("doc_id"), "text", "source", given))


def _given(keyed: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``_keyed``: the columns of ``docs``."""
    return keyed.select(*[F.col("text") if c == "text" else F.col("given")[c].alias(c) for c in docs.columns])


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """``keyed`` but for the rows in ``dropped`` (doc_id)."""
    gone = store(dropped.select(F.col("doc_id").alias("gone")))
    return keyed.join(gone, keyed["doc_id"] == gone["gone"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    keyed = _keyed(docs)
    labels = read(spark, sf_dir, "labels")
    if keyed.schema["doc_id"].dataType != docs.schema["doc_id"].dataType:
        ids = keyed.select("doc_id", F.col("given.doc_id").alias("labelled"))
        labels = ids.join(labels.withColumnRenamed("doc_id", "labelled"), "labelled")
    return _given(_without(keyed, quality.resample(keyed, labels).where("not kept")), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep one."""
    keyed = _keyed(docs)
    return _given(_without(keyed, exact_dedup.exact_groups(keyed).where("not kept")), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    keyed = _keyed(docs)
    return _given(_without(keyed, simhash_dedup.near_groups(keyed).where("doc_id != component_id")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    keyed = _keyed(docs)
    copies = mixing.mix(keyed).select(F.col("doc_id").alias("taken_id"), "copies")
    # One plan at every size: the texts are shuffled to their counts, which have no bound.
    taken = keyed.join(copies.hint("merge"), keyed["doc_id"] == copies["taken_id"]).where("copies > 0")
    return _given(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row: doc_id, ids, n_tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, path).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "pipeline")
    return docs
