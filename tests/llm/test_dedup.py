import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from txnrisk.llm import exact_dedup, simhash_dedup
from txnrisk.llm.embedding_dedup import similar_groups
from txnrisk.llm.frames import components, running_total


def reachable(close, ids):
    """Smallest id reachable through a matrix of links."""
    low = np.array(ids)
    while True:
        new = np.where(close, low[None, :], np.iinfo(np.int64).max).min(1)
        if (new == low).all():
            return low
        low = new


def test_exact_groups_of_odd_rows(odd_docs, no_docs):
    rows = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_groups(odd_docs).collect()}
    by_id = {r.doc_id: r for r in rows.values()}
    assert exact_dedup.exact_groups(odd_docs).count() == 10
    assert (by_id[1].keep_id, by_id[1].group_size, by_id[1].kept) == (2, 2, False)
    assert by_id[2].kept and by_id[4].kept and not by_id[3].kept and by_id[3].keep_id == 4
    assert by_id[7].group_size == 2 and by_id[None].kept and by_id[5].group_size == 1
    assert by_id[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.exact_groups(no_docs).count() == 0


def test_one_row_of_each_text_stays(spark):
    """Against brute force, with repeated ids, null ids and whole rows that repeat."""
    draw = random.Random(4)
    rows = [(draw.choice([None, *range(40)]), draw.choice(["", None, *"abcdefgh", *map(str, range(60))])) for _ in range(300)]
    found = exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(doc_id)
    assert len(found) == len(rows)
    for digest, ids in groups.items():
        own = [r for r in found if r.text_sha256 == digest]
        largest = max((i for i in ids if i is not None), default=None)
        assert sorted(str(r.doc_id) for r in own) == sorted(map(str, ids))
        assert {(r.keep_id, r.group_size) for r in own} == {(largest, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [largest]


def test_quotients_follow_the_number_of_rows():
    assert exact_dedup.quotient_bits(0) == 6 and exact_dedup.quotient_bits(10**10) == 20


def test_repeated_fingerprints_equal_counts(spark):
    draw = random.Random(1)
    prints = [draw.choice((draw.getrandbits(64) - 2**63, 5, -5, 0)) for _ in range(3000)]
    frame = spark.createDataFrame([(p,) for p in prints], "print long").repartition(5)
    found = sorted(r.print for r in exact_dedup.repeated_fingerprints(frame).collect())
    assert found == sorted({p for p in prints if prints.count(p) > 1})


def test_codewords_meet_for_one_error():
    values = np.random.default_rng(0).integers(0, 1 << 23, 500)
    near = simhash_dedup.nearby_codewords(values)
    for bit in range(23):
        other = simhash_dedup.nearby_codewords(values ^ (1 << bit))
        assert (other == near[:, :1]).any(1).all() and (near == other[:, :1]).any(1).all()


def test_near_pairs_equal_brute_force(spark):
    draw = random.Random(2)
    prints = [draw.getrandbits(64) for _ in range(300)]
    for p in prints[:200]:
        for bit in draw.sample(range(64), draw.randint(1, 5)):
            p ^= 1 << bit
        prints.append(p)
    signed = np.array(prints, np.uint64).view(np.int64)
    frame = spark.createDataFrame([(int(p),) for p in signed], "print long")
    found = {(r.a, r.b) for r in simhash_dedup.near_pairs(frame).collect()}
    expected = {
        (min(a, b), max(a, b)) for i, a in enumerate(signed.tolist()) for b in signed[:i].tolist()
        if 0 < ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    }
    assert len(expected) > 80 and found == expected


def test_near_groups_of_odd_rows(odd_docs, no_docs):
    rows = simhash_dedup.near_groups(odd_docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 10 and simhash_dedup.near_groups(no_docs).count() == 0
    assert by_id[2].component_id == 1
    assert {by_id[i].fingerprint for i in (3, 4, 5)} == {"0" * 16} and by_id[5].component_id == 3


def test_long_texts_are_hashed_whole():
    words = [str(i % 977) for i in range(200_000)]
    assert simhash_dedup.simhash(" ".join(words)) != simhash_dedup.simhash(" ".join(words[:1000]))


def test_similar_embeddings_against_brute_force(spark):
    """One dense cluster, copies, chains at the threshold, and vectors that can't be compared."""
    draw = np.random.default_rng(3)
    centre = draw.standard_normal(16)
    vectors = [*draw.standard_normal((150, 16)), *(centre + 0.05 * draw.standard_normal((60, 16))), *([centre] * 5)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], [float("inf")] + [0.0] * 15, []]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in similar_groups(frame).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(len(vectors))] == (close.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == reachable(close, range(len(vectors))).tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert similar_groups(frame.where("false")).count() == 0


def test_large_buckets_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr("txnrisk.llm.embedding_dedup.BLOCK_ROWS", 16)
    draw = np.random.default_rng(4)
    vectors = 1 + 0.01 * draw.standard_normal((100, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = similar_groups(frame).collect()
    assert {r.n_links for r in rows} == {99} and {r.component_id for r in rows} == {0}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_running_total_over_ties(spark):
    frame = spark.createDataFrame([(i % 3, i, i * 2) for i in range(500)], "a int, b int, n long").repartition(7)
    rows = running_total(frame, [F.col("a"), F.col("b")], "n", "total").orderBy("a", "b").collect()
    assert [r.total for r in rows] == np.cumsum([r.n for r in rows]).tolist()


def test_embeddings_of_two_lengths_link_among_themselves(spark):
    draw = np.random.default_rng(5)
    short, long = draw.normal(size=8), draw.normal(size=20)
    rows = [(1, short), (2, short * 3), (3, short + 0.01), (4, long), (5, long), (6, long - 0.01), (7, draw.normal(size=5)), (8, -short)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    frame = frame.withColumns({name: F.lit("x") for name in ("id", "links", "width", "copies")})
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_groups(frame).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7), 8: (0, 8)}
    assert similar_groups(frame.where("false")).count() == 0
