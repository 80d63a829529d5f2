"""Clusters equal those of Lloyd's rounds in plain Python integers."""

import random

import numpy as np
import pytest

from sigtally.llm import clustering

SCHEMA = "vec_id long, vector array<long>"


def lloyd(vectors, centroids, rounds):
    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for v in vectors]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(rounds):
        assigned = assign()
        for k in range(len(centroids)):
            members = [v for v, (cluster, _) in zip(vectors, assigned, strict=True) if cluster == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return assign(), centroids


@pytest.mark.parametrize("width,rows", [(16, 4096), (3, 20), (5, 1)])
def test_equals_plain_rounds(spark, width, rows):
    rng = random.Random(4)
    vectors = [[rng.randint(-50, 50) for _ in range(10)] for _ in range(60)]
    vectors += [vectors[0]] * 40 + [[clustering.LARGEST - 1] * 10]  # a hot vector, and a far one
    start = [vectors[0], vectors[0], vectors[1], vectors[2], [10**6] * 10]  # a tie, and an empty cluster
    frame = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    found, centroids = clustering.cluster(frame, np.array(start), rounds=3, width=width, rows=rows)
    assigned, expected = lloyd(vectors, [list(c) for c in start], 3)
    assert centroids.tolist() == expected
    assert [(r.cluster, r.distance) for r in found.orderBy("vec_id").collect()] == assigned


def test_few_or_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    found, centroids = clustering.cluster(none, clustering.first_by_hash(none, k=3, seed=1), rounds=2)
    assert found.collect() == [] and len(centroids) == 0
    found, centroids = clustering.cluster(none, np.array([[1, 2]]), rounds=2)
    assert found.collect() == [] and centroids.tolist() == [[1, 2]]
    repeated = spark.createDataFrame([(None, [3, 4]), (7, [3, 4]), (7, [3, 4])], SCHEMA)
    found, _ = clustering.cluster(repeated, clustering.first_by_hash(repeated, k=8, seed=1), rounds=1)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 0, 0), (7, 0, 0), (7, 0, 0)]


def test_unusable_vectors_go(spark):
    nan = float("nan")
    data = [(1, [0.5, -0.01]), (2, [nan, 1.0]), (3, [None, 1.0]), (4, None), (5, [float("inf"), 1.0]), (6, []), (7, [1.0]), (8, [1e30, 0.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in data], "vec_id long, embedding array<float>, vector string")
    assert [tuple(r) for r in clustering.integer_vectors(frame, scale=1024, dimensions=2).collect()] == [(1, [512, -11])]
