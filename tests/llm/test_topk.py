"""Search results equal those of scoring every pair."""

import random

import pytest
from pyspark.sql import functions as F

from sigtally.llm import topk


def brute_force(vectors, queries, k):
    """Scores of all pairs; ids may repeat, and then the best score counts."""
    found = []
    for query in sorted({i for i, _ in queries}):
        best = {}
        for q, weights in queries:
            for i, values in vectors:
                if q == query != i:
                    score = sum(a * b for a, b in zip(weights, values, strict=False))
                    best[i] = max(score, best.get(i, score))
        found += [(query, rank, i, s) for rank, (i, s) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k], 1)]
    return found


def rows(found):
    return sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())


@pytest.mark.parametrize("zeros", [0.0, 0.8])
@pytest.mark.parametrize("shard_rows", [50, 10_000])
def test_equals_brute_force(spark, zeros, shard_rows):
    rng = random.Random(8)
    value = lambda: 0 if rng.random() < zeros else rng.randint(-9, 9)
    vectors = [(i, [value() for _ in range(20)]) for i in range(300)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(60)]  # many ties
    vectors += [(5, vectors[9][1]), (2000, []), (2001, [9] * 3), (2002, [9] * 40)]
    queries = [v for v in vectors if v[0] % 20 == 0 or v[0] in (5, 7)]
    frame = lambda data: spark.createDataFrame([*data, (None, [1]), (3000, None)], "vec_id long, vector array<long>")
    assert rows(topk.top_k(frame(vectors), frame(queries), 5, shard_rows, 10)) == brute_force(vectors, queries, 5)


def test_repeats_of_the_best_row_take_no_places(spark):
    vectors = [(i, [i, 1]) for i in range(40)] + [(39, [39, 1])] * 30 + [(38, [3, 1])] * 5
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    assert rows(topk.top_k(frame, frame.where("vec_id = 1"))) == brute_force(vectors, [(1, [1, 1])], 5)


def test_few_or_no_rows(spark):
    frame = lambda data: spark.createDataFrame(data, "vec_id long, vector array<long>")
    assert rows(topk.top_k(frame([]), frame([]))) == []
    assert rows(topk.top_k(frame([(1, [2])]), frame([(1, [2])]))) == []
    assert rows(topk.top_k(frame([(1, [2]), (2, [-3])]), frame([(1, [2])]))) == [(1, 1, 2, -6)]


def test_scaling_leaves_out_unusable_vectors(spark):
    data = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [float("inf")]), (6, [])]
    found = topk.scaled(spark.createDataFrame(data, "vec_id long, embedding array<float>")).orderBy(F.col("vec_id")).collect()
    assert [(r.vec_id, r.vector) for r in found] == [(1, [128, -1]), (6, [])]
