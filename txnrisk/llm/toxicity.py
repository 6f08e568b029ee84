"""Severity of toxic language by cumulative-link ordinal regression.

The model puts a text on one scale by a weighted sum of word features and cuts the scale at ordered
thresholds: P(grade > j) = sigmoid(score - threshold j). All thresholds share the weights. The result
is the expected grade, the sum of these probabilities.

Labels say only toxic or not. Grades of the training texts are therefore 0 for those not toxic, and for
toxic ones 1 to 3 by how many words typical of toxic texts they hold. Weights are fitted on a bounded
sample of labelled rows (``SAMPLE_DOCUMENTS``), of which near copies count once; every whole text is
scored.

Rules for odd rows: a text without words, null included, scores like one without toxic words; without
toxic labels nothing is toxic; repeated rows score alike.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.frames import read, store

SAMPLE_DOCUMENTS = 20_000
#: A word is typical from this many toxic sample texts on, if its log odds are above zero by so many
#: standard errors. Rare words qualify like frequent ones.
LEAST_TEXTS = 5
STANDARD_ERRORS = 3
GRADES = 3
SEED = 3
WORD = re.compile(r"\w+")


def _word_counts(text: str | None) -> Counter[str]:
    return Counter(WORD.findall((text or "").lower()))


def _copy_key(text: str | None) -> int:
    """Smallest hash of the text's five-word shingles, which near copies mostly share."""
    words = (text or "").lower().split()
    return min((zlib.crc32(" ".join(words[i:i + 5]).encode(errors="replace")) for i in range(max(len(words) - 4, 1))))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(text, toxic) of at most ``size`` labelled documents, drawn by a hash of their ids; of texts with
    the same copy key and label, one remains."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array([_copy_key(t.as_py()) for t in batch.column(0)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], ["text", "toxic", "copy_key"])

    chosen = (
        labels.where("toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(size)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.select("text", F.col("toxic").cast("int")).mapInArrow(keyed, "text string, toxic int, copy_key long")
    return sample.groupBy("copy_key", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")


def typical_words(sample: DataFrame) -> list[str]:
    """Words that surely favour toxic sample texts, by a lower bound on the log odds of a text to hold them."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                seen[int(toxic.as_py() > 0)].update(_word_counts(text.as_py()).keys())
        both = sorted(w for w in seen[0].keys() | seen[1].keys() if w.isprintable())
        yield pa.RecordBatch.from_arrays(
            [pa.array(both, pa.string()), *(pa.array([seen[k][w] for w in both], pa.int64()) for k in (1, 0))],
            ["word", "toxic", "other"],
        )

    held = sample.mapInArrow(distinct, "word string, toxic long, other long")
    held = held.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    size = sample.agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("toxic") <= 0).alias("other")).first()
    odds = F.log((F.col("toxic") + 0.5) / (size["toxic"] + 1)) - F.log((F.col("other") + 0.5) / (size["other"] + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    typical = held.where(F.col("toxic") >= LEAST_TEXTS).where((odds > 1) & (odds > STANDARD_ERRORS * error))
    return sorted(r["word"] for r in typical.select("word").collect())


class OrdinalModel:
    """Shared word weights and ascending thresholds."""

    def __init__(self, words: list[str], weights: np.ndarray, thresholds: np.ndarray):
        self.weights = dict(zip(words, weights.tolist()))
        self.thresholds = thresholds

    def expected_grade(self, counts: Counter[str]) -> tuple[float, float]:
        """Expected severity, and the probability of any toxicity."""
        score = sum(self.weights[word] * (1 + math.log(n)) for word, n in counts.items() if word in self.weights)
        above = 1 / (1 + np.exp(self.thresholds - score))
        return float(above.sum()), float(above[0])

    @classmethod
    def fit(
        cls, words: list[str], text: np.ndarray, word: np.ndarray, value: np.ndarray, grades: np.ndarray,
        steps: int = 2000, decay: float = 1e-4,
    ):
        """Gradient descent with momentum scaling on the likelihood of the observed grades.

        Features that aren't zero are given by the number of their text, that of their word, and value.

        P(grade = g) is the difference of two neighbouring sigmoids. Gaps between the thresholds
        are exponentials of free numbers, which keeps them in order."""
        levels = max(int(grades.max(initial=0)), 1)
        free = np.zeros(len(words) + levels)
        mean, square = np.zeros_like(free), np.zeros_like(free)
        rows = np.arange(len(grades))
        for step in range(1, steps + 1):
            weights, first, gaps = free[:-levels], free[-levels], np.exp(free[len(free) - levels + 1:])
            thresholds = first + np.r_[0, np.cumsum(gaps)]
            scores = np.bincount(text, value * weights[word], len(rows))
            above = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -30, 30)))
            bounded = np.c_[np.ones(len(rows)), above, np.zeros(len(rows))]
            slopes = bounded * (1 - bounded)
            chance = np.maximum(bounded[rows, grades] - bounded[rows, grades + 1], 1e-12)
            rise = np.zeros_like(bounded)
            rise[rows, grades] += slopes[rows, grades] / chance
            rise[rows, grades + 1] -= slopes[rows, grades + 1] / chance
            by_threshold = -rise[:, 1:-1].mean(0)
            gradient = np.r_[
                np.bincount(word, value * rise.sum(1)[text], len(words)) / len(rows) - decay * weights, by_threshold.sum(),
                np.cumsum(by_threshold[::-1])[::-1][1:] * gaps,
            ]
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient**2
            free += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return cls(words, free[:-levels], free[-levels] + np.r_[0, np.cumsum(np.exp(free[len(free) - levels + 1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCUMENTS) -> OrdinalModel:
    """Fit the ordinal model on a bounded labelled sample."""
    sample = store(labelled_sample(docs, labels, size))
    words = typical_words(sample)
    numbers = {word: i for i, word in enumerate(words)}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [{numbers[w]: n for w, n in _word_counts(t.as_py()).items() if w in numbers} for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.list_(pa.int64())) for column in ([list(h) for h in held], [list(h.values()) for h in held])),
                 batch.column(1)],
                ["words", "counts", "toxic"],
            )

    rows = sample.mapInArrow(features, "words array<long>, counts array<long>, toxic int").toPandas()
    if not words:
        return OrdinalModel([], np.zeros(0), np.full(GRADES, np.inf))
    toxic = rows["toxic"].to_numpy() > 0
    word, counts = (np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("words", "counts"))
    text = np.repeat(np.arange(len(rows)), rows["words"].map(len))
    typical = np.bincount(text, counts, len(rows))
    some = typical[toxic & (typical > 0)]
    cuts = np.quantile(some, np.arange(1, GRADES) / GRADES) if len(some) else []
    grades = np.where(toxic, 1 + np.searchsorted(cuts, typical), 0)
    return OrdinalModel.fit(words, text, word, 1 + np.log(counts), grades)


def severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, severity, probability, toxic) of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            graded = np.array([model.expected_grade(_word_counts(t.as_py())) for t in batch.column(1)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(graded[:, 0]), pa.array(graded[:, 1]), pa.array(graded[:, 1] >= 0.5)],
                ["doc_id", "severity", "probability", "toxic"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, severity double, probability double, toxic boolean"
    )


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read(spark, data_dir, "documents")
    return severity(docs, fit_severity(docs, read(spark, data_dir, "labels")))
