"""Cross-products are exact, and whitened vectors have the identity as covariance."""

import random

import numpy as np
import pytest

from sigtally.llm import whitening

SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize("largest", [1, 100, 1 << 52])
@pytest.mark.parametrize("rows", [1, 64, 333])
def test_sums_equal_those_of_python_integers(rows, largest):
    rng = random.Random(rows)
    values = [[rng.randint(-largest, largest) for _ in range(7)] for _ in range(rows)]
    sums, cross = whitening.scatter(np.array(values, dtype=np.int64))
    columns = list(zip(*values, strict=True))
    assert sums.tolist() == [sum(c) for c in columns]
    assert cross.tolist() == [[sum(a * b for a, b in zip(x, y, strict=True)) for y in columns] for x in columns]


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    copies = [(1000 + i, base[0].tolist()) for i in range(500)]  # count once in the fit
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(base.tolist())] + copies + [(None, base[1].tolist())], SCHEMA)
    model = whitening.fit(frame, components=4)
    found = whitening.whiten(frame, model).toPandas()
    assert len(found) == 4 * 901 and found["vec_id"].isna().sum() == 4
    distinct = np.unique(base, axis=0)
    assert model.count == len(distinct) and model.identity_error < 1e-9
    rows = found[found["vec_id"] < 400].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(np.unique(rows, axis=0), rowvar=False, bias=True), np.eye(4), atol=1e-9)
    deviations = found[(found["vec_id"] < 400) & (found["component"] == 1)].sort_values("vec_id")["deviation"]
    exact = [sum((len(distinct) * int(x) - int(s)) ** 2 for x, s in zip(v, distinct.sum(axis=0), strict=True)) for v in base]
    assert [int(d) for d in deviations] == exact


def test_vectors_without_variance_are_zero(spark):
    frame = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], SCHEMA)
    found = whitening.whiten(frame, whitening.fit(frame, components=16)).collect()
    assert sorted((r.vec_id, r.component, r.deviation, r.whitened) for r in found) == [(i, c, 0, 0.0) for i in (1, 2) for c in (1, 2)]
    assert whitening.fit(frame.where("false"), components=16) is None


def test_unusable_vectors_go(spark):
    nan, inf = float("nan"), float("inf")
    data = [(1, [0.5, -0.01]), (2, [nan, 1.0]), (3, [None, 1.0]), (4, None), (5, [inf, 1.0]), (6, []), (7, [1.0]), (8, [1e30, 0.0]), (None, [0.0, 2.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in data], "vec_id long, embedding array<float>, vector string")
    found = whitening.integer_vectors(frame, scale=64, offset=100).collect()
    assert sorted((r.vec_id or 0, r.vector) for r in found) == [(0, [100, 228]), (1, [132, 99])]
    assert whitening.integer_vectors(frame.where("false"), scale=64, offset=100).collect() == []
