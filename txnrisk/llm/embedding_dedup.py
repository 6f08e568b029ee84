"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Vectors are scaled to length one, so a cosine of at least ``c`` is a distance of at most
sqrt(2 - 2c). Each hash table cuts random Gaussian projections into steps of a fixed width; vectors
that agree in all steps of a table share a bucket. Within buckets the cosine is computed in double
precision. With the default tables, a pair exactly at cosine 0.9 is found with probability 0.95,
closer pairs almost surely.

Equal vectors are one class, hashed once with their number. A pair of classes counts in the first
table where it meets. A bucket above ``BLOCK_ROWS`` is dealt into blocks, and every two blocks
meet on their own, so no comparison holds more than two blocks. What a bucket returns is a count and
a group for each vector, never pairs.

Vectors of different lengths, as from two models, are hashed and compared apart from each other.

Rules for odd rows: vectors that are null, zero, or hold null or non-finite components link with nothing;
repeated rows are links of each other; columns other than ``vec_id`` and ``embedding`` are ignored, whatever
their names. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from txnrisk.llm.frames import components, read, store

MIN_COSINE = 0.9
STEP = 1.5
PROJECTIONS = 8
TABLES = 25
BLOCK_ROWS = 4096
SEED = 11
HASHED = StructType([
    StructField("id", LongType()), StructField("copies", LongType()), StructField("embedding", ArrayType(DoubleType())),
    StructField("buckets", ArrayType(IntegerType())),
])


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``buckets``: for each table, the quantised projections hashed into one number."""
    draw = np.random.default_rng(SEED)
    lines = None
    for batch in batches:
        unit = _unit(batch.column("embedding"))
        if lines is None:
            lines = draw.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
            shifts = draw.uniform(0, STEP, TABLES * PROJECTIONS)
            mixers = draw.integers(1, 2**62, PROJECTIONS, dtype=np.int64) * 2 + 1
        steps = np.floor((unit @ lines + shifts) / STEP).astype(np.int64).reshape(len(unit), TABLES, PROJECTIONS)
        buckets = ((steps * mixers).sum(2) >> 32).astype(np.int32)
        offsets = pa.array(np.arange(len(unit) + 1, dtype=np.int32) * TABLES)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel()))], HASHED.names
        )


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` rows through the links (a, b)."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Links within each bucket of ``rows``, which are sorted by bucket and id.

    Every row is compared with the next one, then with the one after, and so on, as long as both
    are in the same bucket."""
    columns = [rows[c].to_numpy() for c in ("table", "bucket", "low", "high")]
    change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    place = np.r_[0, np.cumsum(change)]
    ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
    table, split = columns[0], columns[2] != columns[3]
    unit = _unit(rows["embedding"].combine_chunks())
    buckets = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    found_a, found_b = [], []
    a, lag = np.arange(len(rows)), 0
    while True:
        lag += 1
        a = a[a + lag < len(rows)]
        a = a[place[a] == place[a + lag]]
        if not len(a):
            break
        left = a[~split[a] | (part[a] != part[a + lag])]
        left = left[np.einsum("ij,ij->i", unit[left], unit[left + lag]) >= MIN_COSINE]
        earlier = np.arange(buckets.shape[1]) < table[left][:, None]
        left = left[~((buckets[left] == buckets[left + lag]) & earlier).any(1)]
        found_a.append(left)
        found_b.append(left + lag)
    a, b = (np.concatenate(found) if found else np.zeros(0, np.int64) for found in (found_a, found_b))
    links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
    some = links > 0
    group = ids[_groups(len(ids), a, b)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[some]), pa.array(links[some]), pa.array(group[some])], ["id", "links", "first"]
    )


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the buckets of a sorted partition; the last bucket of a batch waits for the next."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
        same = np.all([rows[c].to_numpy() == rows[c][-1].as_py() for c in ("table", "bucket", "low", "high")], axis=0)
        start = int(np.argmax(same))
        if start:
            yield _compare(rows.slice(0, start))
        waiting = rows.slice(start)
    if waiting is not None:
        yield _compare(waiting)


def _classes(vectors: DataFrame) -> DataFrame:
    """(embedding, width, id, copies) of the distinct vectors that can be compared."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable = vectors.where(
        F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    ).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("width"))
    return store(
        usable.groupBy("embedding", "width").agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies"))
    )


def _class_links(classes: DataFrame) -> DataFrame:
    """For classes of one length: (id, links, first) for each bucket in which a class has links, where ``first`` is
    the smallest class that it reaches there."""
    hashed = store(classes.where("id is not null").select("id", "copies", "embedding").mapInArrow(_hash, HASHED))
    members = hashed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    large = store(members.groupBy("table", "bucket").count().where(F.col("count") > BLOCK_ROWS))
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK_ROWS), F.lit(1)).cast("int")
    blocks = (
        members.join(large, ["table", "bucket"], "left")
        .withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "copies", "embedding", "buckets", "table", "bucket", "part",
                F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    place = ["table", "bucket", "low", "high"]
    return store(
        blocks.repartition(*place).sortWithinPartitions(*place, "id")
        .mapInArrow(_links, "id long, links long, first long")
    )


def similar_groups(vectors: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept."""
    classes = _classes(vectors)
    # As many lengths as there are models; a vector alone with its length has nothing to meet.
    widths = [w["width"] for w in classes.groupBy("width").count().where("count > 1").orderBy("width").collect()]
    nothing = classes.select("id", F.col("copies").alias("links"), F.col("id").alias("first")).where("false")
    links = reduce(DataFrame.unionByName, [_class_links(classes.where(F.col("width") == w)) for w in widths] or [nothing])
    groups = components(links.select(F.col("id").alias("a"), F.col("first").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        classes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("embedding", "id", "copies", "links", "component")
    )
    same = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    component = F.coalesce("component", "id", "vec_id").cast("long")
    return same.join(found, "embedding", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of similar vectors over the whole embeddings table."""
    return similar_groups(read(spark, data_dir, "embeddings"))
