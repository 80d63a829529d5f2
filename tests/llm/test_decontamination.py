"""Overlaps equal those of comparing every alignment of every pair."""

import math
import random
import re

import pytest

from sigtally.llm import decontamination as d


def overlap(text, item):
    """The best window's agreement over all alignments, by brute force."""
    text, item = ([w for w in re.split(r"[^a-z0-9]+", t.lower()) if w] for t in (text, item))
    width, best = min(len(item), d.WINDOW), 0
    for begin in range(1 - len(item), len(text)):
        same = [0 <= begin + i < len(text) and text[begin + i] == w for i, w in enumerate(item)]
        best = max(best, *(sum(same[i : i + width]) for i in range(len(same) - width + 1)))
    return best / width


@pytest.mark.parametrize("broadcast_seeds", [0, 10_000])
def test_equals_brute_force(spark, broadcast_seeds):
    """Texts are made up from few words, so that chance overlaps occur."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(30)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    items = {i: " ".join(draw(n)) for i, n in enumerate((5, 6, 8, 10, 13, 14, 20, 40))} | {90: "w3 w7", 91: "", 92: "w1 w2 w3", 93: "w5"}
    docs = {}
    for n in range(120):
        source = items[rng.randrange(8)].split()
        cut = source[rng.randint(0, len(source) // 3) :]
        for i in rng.sample(range(len(cut)), math.ceil(rng.choice((0, 0.1, 0.2, 0.3)) * len(cut))):
            cut[i] = "other"
        docs[n] = " ".join([*draw(rng.randint(0, 20)), *cut, *draw(rng.randint(0, 20))]) + "."
    found = d.benchmark_overlaps(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"), broadcast_seeds=broadcast_seeds
    ).collect()
    expected = {(n, i): o for n, text in docs.items() for i, item in items.items() if item and (o := overlap(text, item)) >= d.AGREE}
    assert {(r.doc_id, r.item_id): pytest.approx(r.agreement) for r in found} == expected
    assert len(found) == len(expected) > 40


def test_odd_rows(spark):
    item = "One two three four five six seven."
    docs = [(1, item, "x"), (1, item, "x"), (2, None, "x"), (3, "", "x"), (None, item, "x"), (4, "ONE two, three -- four five six seven", "x"), (5, "filler " * 50_000 + item, "x")]
    bench = [(7, item), (7, item), (None, item), (8, None)]
    found = d.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 7, 1.0, 0), (4, 7, 7, 1.0, 0), (5, 7, 7, 1.0, 50_000)]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert d.benchmark_overlaps(docs, bench).collect() == []
    assert d.benchmark_overlaps(spark.createDataFrame([(1, "a b c d e f")], docs.schema), bench).collect() == []


@pytest.mark.parametrize("broadcast_seeds", [0, 10_000])
def test_scripts_without_spaces(spark, broadcast_seeds):
    """Questions of one to four runs of letters, made up for the test."""
    bench = [(1, "日本で一番高い山は何ですか。"), (2, "ภูเขาที่สูงที่สุด"), (3, "山は"), (4, "the 山 of")]
    docs = [(1, "これは質問です:日本で一番高い山は何ですか。答え"), (2, "xx ภูเขาที่สูงที่สุด yy"), (3, "日本で一番高い川は何ですか"), (4, "全く別の文章です"), (5, "The 山 of")]
    found = d.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string"), broadcast_seeds=broadcast_seeds
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (1, 3), (2, 2), (3, 1), (5, 4)]
