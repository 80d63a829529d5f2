"""Near-duplicate classes equal those of an all-pairs comparison."""

import random

from pyspark.sql import functions as F

from sigtally.llm import simhash
from sigtally.llm.components import connected_components


def classes(prints: dict, max_bits: int) -> dict:
    """Least reachable id for each id, by comparing every pair."""
    ids, root = sorted(prints), {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= max_bits:
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {i: find(i) for i in ids}


def near(rng, value, bits):
    for bit in rng.sample(range(64), bits):
        value ^= 1 << bit
    return value - 2**64 if value >= 2**63 else value


def test_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(40)]
    values = sorted({near(rng, b, bits) for b in base for bits in (0, 1, 2, 3, 4, 5)} | {0, -1})
    for most in (1, 4):
        found = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most).collect()
        expected = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= most}
        assert len(found) == len(expected) and {(r.a, r.b) for r in found} == expected


def test_chain_filter_never_loses_a_pair(spark):
    rng = random.Random(4)
    rows = [(near(rng, 0, bits), bits) for bits in range(7) for _ in range(200)]
    kept = spark.createDataFrame(rows, "x long, bits int").withColumn("chain", simhash.ring_chain(F.col("x"), 4, 6))
    found = {r.bits: r.n for r in kept.where("chain").groupBy("bits").agg(F.count("*").alias("n")).collect()}
    assert all(found[bits] == 200 for bits in range(5))
    assert found.get(6, 0) < 200


def test_documents_with_odd_rows(spark):
    """Words are made up for the test."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    long = [rng.choice(words) for _ in range(300)]
    changed = [*long[:150], "other", *long[151:]]
    rows = [(10, " ".join(long)), (7, " ".join(long).upper()), (12, " ".join(changed)), (3, None), (4, ""), (5, " \n\t"), (6, "two words"), (8, "two  words"), (9, "x " * 50_000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows] + [(10, " ".join(long), "x", 1), (None, "two words", "x", 1)], "doc_id long, text string, fingerprint string, root int")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == 11
    expected = classes({i: simhash.fingerprint(t) for i, t in rows}, 4)
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == expected
    assert expected[4] == expected[5] == 3 and expected[10] == 7 and expected[8] == 6
    assert [r.component_id for r in found if r.doc_id is None] == [6]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_and_broad_graphs(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    edges = [*path, *star, (7, 7), (None, 3), (160, 100), (500, 501)]
    random.Random(1).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "x int, y int")).collect()
    assert {r.node: r.root for r in found} == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 560)}
    assert len(found) == 119
