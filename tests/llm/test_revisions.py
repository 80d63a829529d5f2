"""Sketches give back exactly the paragraphs that two versions don't share."""

import random

import pytest
from pyspark.sql import functions as F

from sigtally.llm import revisions


def compare(spark, pairs):
    """``(added, removed, retries, likeness)`` and the sets of digests, for pairs of texts."""
    frame = spark.createDataFrame(pairs, "id int, new string, old string")
    digests = frame.select("id", revisions.paragraph_digests(F.col("new")).alias("a"), revisions.paragraph_digests(F.col("old")).alias("b"))
    new, old = F.col("a"), F.col("b")
    found = digests.withColumn("d", revisions.differences(new, old, revisions.sketch(new), revisions.sketch(old)))
    return found.select("a", "b", "d.*", revisions.likeness(new, old, F.col("d")).alias("likeness")).orderBy("id").collect()


def check(rows):
    for r in rows:
        new, old = set(r.a), set(r.b)
        assert sorted(r.added) == sorted(new - old) and sorted(r.removed) == sorted(old - new)
        assert r.likeness == pytest.approx(len(new & old) / len(new | old) if new | old else 1.0)


def test_edits_of_any_size_are_recovered(spark):
    rng = random.Random(6)
    pairs = []
    for i in range(60):
        lines = [f"paragraph {rng.random()}" for _ in range(rng.choice([1, 5, 30, 300]))]
        edited = [f"edit {rng.random()}" if rng.random() < i / 60 else line for line in lines] + ["one more"] * (i % 3)
        pairs.append((i, "\n".join(edited), "\n".join(lines)))
    found = compare(spark, pairs)
    check(found)
    assert {0, 1, 2} <= {r.retries for r in found}


def test_odd_texts(spark):
    long = "".join(f"{i}. " for i in range(30_000))
    texts = [(None, None), ("", None), (" \n\n ", ""), ("a", None), (long, long + "end"), ("same\nsame", "same"), ("語。" * 500, "語。" * 499), ("x" * 10_000, "x")]
    found = compare(spark, [(i, *pair) for i, pair in enumerate(texts)])
    check(found)
    assert [r.likeness for r in found[:4]] == [1.0, 1.0, 1.0, 0.0]
    assert found[4].likeness > 0.99 and found[5].likeness == 1.0
    assert compare(spark, []) == []


def test_equal_texts_have_equal_fingerprints(spark):
    frame = spark.createDataFrame([("one\ntwo",), ("one\ntwo",), ("one\nthree",), (None,), ("",)], "text string")
    marks = [r[0] for r in frame.select(revisions.fingerprint(revisions.sketch(revisions.paragraph_digests(F.col("text"))))).collect()]
    cells = revisions.TABLES * revisions.PLACES
    assert marks[0] == marks[1] != marks[2] and marks[3] == marks[4] == "0" * 32 * cells
    assert {len(m) for m in marks} == {32 * cells}
    assert sum(int(marks[0][at : at + 8], 16) for at in range(0, len(marks[0]), 32)) == 2 * revisions.TABLES
