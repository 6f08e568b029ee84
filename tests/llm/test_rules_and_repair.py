import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log

import pyarrow as pa
from pyspark.sql import functions as F

from txnrisk.llm import chat_repair, line_rules, target_resampling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_measures(text):
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
    ]


def test_text_measures_against_brute_force():
    draw = random.Random(2)
    for _ in range(400):
        text = "".join(draw.choice(["a ", "b ", "a", "\n", "é ", " ", "#", " \x0b", "\x1c"]) for _ in range(draw.randint(0, 60)))
        assert line_rules.measure(text)[0] == brute_measures(text)


def own_text(draw, n=60):
    return " ".join(str(draw.random()) for _ in range(n))


def test_lines_of_a_host_above_the_limit_are_removed(spark):
    draw = random.Random(8)
    menu, notice = "Home | About | Contact us", own_text(draw, 70)
    rows = [(i, f"{own_text(draw)}\n{menu.upper() if i % 2 else menu}", "a") for i in range(12)]
    rows += [(20 + i, f"{notice}\n{own_text(draw, 10)} {i}", "a") for i in range(12)]
    rows += [(40 + i, f"{own_text(draw)}\n{menu}", "b") for i in range(3)]
    copy = own_text(draw)
    rows += [(60 + i, copy, "b") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = line_rules.judge_lines(docs)
    found = {r.doc_id: r for r in judged.collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept and found[i].removed_words == 6 for i in range(12))
    assert not any(found[20 + i].kept or found[20 + i].base_failed for i in range(12))
    assert all(found[i].kept and not found[i].removed_words for i in [*range(40, 43), *range(60, 80)])
    texts = {r.doc_id: r.text for r in line_rules.without_lines(docs, judged).collect()}
    assert texts == {i: text.split("\n")[0] if i < 12 else text for i, text, _ in rows if found[i].kept}


def test_line_rules_of_odd_rows(odd_docs, no_docs):
    found = line_rules.judge_lines(odd_docs).collect()
    assert len(found) == 10 and not any(r.kept for r in found)
    assert [r.n_words for r in found if r.doc_id == 6] == [160_000]
    assert line_rules.judge_lines(no_docs).count() == 0


def brute_repair(initials, faults):
    """Cheapest (cost, audit) by trying every edit at every place."""
    best = {(0, 0): (0, "")}

    def put(place, cost, audit):
        best[place] = min(best.get(place, (9**9, "")), (cost, audit))

    for at in range(len(initials) + 1):
        for _ in range(4):
            for (_, state), (cost, audit) in [x for x in best.items() if x[0][0] == at]:
                for to in [t for i, t in chat_repair.FOLLOWS[state].items() if i in "ua"]:
                    put((at, to), cost + 3, audit + "I")
        for (_, state), (cost, audit) in [x for x in best.items() if x[0][0] == at < len(initials)]:
            put((at + 1, state), cost + 4, audit + "D")
            if faults[at] in (None, "truncated"):
                left = 3 if faults[at] else 0
                for initial, to in chat_repair.FOLLOWS[state].items():
                    if initial == initials[at]:
                        put((at + 1, to), cost + left, audit + "K")
                    if initial in "ua":
                        put((at + 1, to), cost + left + 3, audit + "R")
    return min(best[len(initials), s] for s in (0, 3) if (len(initials), s) in best)


def test_cheapest_edits_against_brute_force():
    draw = random.Random(3)
    for _ in range(3000):
        n = draw.randint(0, 11)
        initials = [draw.choice(["s", "u", "u", "a", "a", "x", ""]) for _ in range(n)]
        faults = [draw.choice([None] * 5 + ["blank", "duplicate", "truncated"]) for _ in range(n)]
        assert chat_repair.cheapest_edits(initials, faults) == brute_repair(initials, faults)


def test_repair_of_odd_conversations(spark):
    # Made-up turns: a good conversation, one with every fault, one of nulls, a very long one.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!")]
    rows += [(2, 5, "user", "Hi."), (2, 5, "user", "Hi."), (2, 7, "assistant", " \n"), (2, 9, "assistant", "Well, I")]
    rows += [(3, None, None, None), (3, None, None, None)]
    rows += [(4, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(3001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("turns", F.lit("x"))
    found = {r.conv_id: r for r in chat_repair.repair(turns).collect()}
    assert (found[1].cost, found[1].audit, found[1].illegal) == (0, "KKK", 0)
    assert [tuple(t) for t in found[1].repaired] == [r[2:] for r in rows[:3]]
    two = found[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (2, 1, 1, 1, 2)
    assert (two.cost, two.audit) == (11, "KDDK") and [tuple(t) for t in two.repaired] == [("user", "Hi."), ("assistant", "Well, I")]
    assert (found[3].gaps, found[3].blank, found[3].cost, found[3].audit, found[3].repaired) == (0, 2, 8, "DD", [])
    assert (found[4].cost, found[4].audit) == (3, "K" * 3001 + "I")
    assert [t.role for t in found[4].repaired] == ["user", "assistant"] * 1501
    assert chat_repair.repair_digests(turns.where("false")).count() == 0


def test_checksums_of_word_runs_against_zlib():
    draw = random.Random(1)
    texts = ["", " ", "a" * 1000 + " b", "é" * 70 + "X 9", "x" * 64, "y" * 65 + " " + "z" * 128, "tail", "Head"]
    texts += ["".join(draw.choice("aB c9,é\n") for _ in range(draw.randint(0, 300))) for _ in range(200)]
    sums, owners, words = target_resampling.features(pa.array(texts), 2)
    expected = Counter()
    for i, text in enumerate(texts):
        own = brute_features(text)
        expected.update((i, zlib.crc32(f.encode())) for f in own)
        assert words[i] == (len(own) + 1) // 2
    assert Counter(zip(owners.tolist(), sums.tolist())) == expected


def brute_features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def brute_resample(docs, target, share=25, least=20, buckets=10_000):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in brute_features(text))

    source, wanted = counts(t for _, t in docs), counts(target)
    size, aim = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    gain = defaultdict(int, {
        b: floor(1000 * log((wanted[b] + 1) * size / ((source[b] + 1) * aim))) for b in source
    })
    found, long_enough = {}, []
    for i, text in docs:
        own = [gain[zlib.crc32(f.encode()) % buckets] for f in brute_features(text)]
        weight = sum(own) // len(own) if own else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))
        found[i] = (len(own), weight, score)
        if (len(own) + 1) // 2 >= least:
            long_enough.append((-score, i))
    drawn = sorted(long_enough)[:share * len(long_enough) // 100]
    ranks = {i: rank for rank, (_, i) in enumerate(drawn, 1)}
    return {(i, *rest, ranks.get(i)) for i, rest in found.items()}


def test_resampling_against_brute_force(spark):
    draw = random.Random(6)
    docs = [(i, " ".join(draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(0, 60)))) for i in range(500)]
    docs += [(1000, None), (1001, "")]
    target = ["aa bb aa c", None, "a a a b b b cc"]
    found = target_resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
    ).collect()
    assert {(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found} == brute_resample(docs, target)


def test_resampling_of_odd_rows(odd_docs, no_docs):
    found = target_resampling.resample(odd_docs, no_docs, percent=100).collect()
    assert len(found) == 10 and [r.doc_id for r in found if r["rank"]] == [6]
    assert target_resampling.resample(no_docs, odd_docs).count() == 0
