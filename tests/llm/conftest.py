import pytest
from pyspark.sql import functions as F

LONG = "A long text of plain words, said again. " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with everything that may be odd: nulls, empty and very long texts, repeated rows,
    and extra columns named like those that operators add themselves."""
    rows = [
        (1, "The same text here, word for word.", "a"), (2, "The same text here, word for word.", "b"),
        (3, None, "a"), (4, "", None), (5, " \n\t ", "b"), (6, LONG, "a"), (7, "one", None), (7, "one", None),
        (None, "No id at all, but a text.", "b"), (8, "Ünïcode 中文 <|endoftext|>   text's", "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.select("*", *(F.lit("x").alias(c) for c in (
        "print", "size", "row", "key", "ids", "copies", "kept", "count", "_range", "quality", "toxic", "component",
        "given", "gone", "taken_id", "copy", "importance", "a.b",
    )))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def odd_labels(spark):
    return spark.createDataFrame(
        [(1, 1, 0), (2, 1, None), (6, 0, 1), (None, 1, 1), (99, None, 0)], "doc_id long, quality int, toxic int"
    )
