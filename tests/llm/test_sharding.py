"""Shards are even, slots gapless, and linked documents stay together where they fit."""

from collections import Counter, defaultdict

import pytest

from sigtally.llm import sharding


def place(spark, rows, **options):
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, link string, shard string"), **options)
    return [r.asDict() for r in found.drop("shard_").collect()]


def check(found, rows, shards):
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in found) == sorted((i is None, i or 0) for i, *_ in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


@pytest.mark.parametrize("bin_rows", [7, 50_000])
def test_small_groups_stay_whole(spark, monkeypatch, bin_rows):
    monkeypatch.setattr(sharding, "BIN_ROWS", bin_rows)
    rows = [(i, f"g{i % 40}" if i < 200 else None, "x") for i in range(500)] + [(None, "g1", "x"), (3, "g3", "x")]
    found = place(spark, rows, shards=8)
    check(found, rows, 8)
    homes = defaultdict(set)
    for r in found:
        homes[r["link"]].add(r["shard"])
    assert all(len(s) == 1 for link, s in homes.items() if link)


def test_a_group_larger_than_a_shard_takes_few_shards(spark):
    rows = [(i, "hot" if i < 400 else f"pair{i // 2}", "x") for i in range(1000)]
    found = place(spark, rows, shards=8)
    check(found, rows, 8)
    spread = Counter(r["shard"] for r in found if r["link"] == "hot")
    assert sum(n >= 100 for n in spread.values()) >= 2
    pairs = defaultdict(set)
    for r in found:
        pairs[r["link"]].add(r["shard"])
    assert sum(len(s) > 1 for s in pairs.values()) <= 30


@pytest.mark.parametrize("n", [0, 1, 5])
def test_fewer_rows_than_shards(spark, n):
    rows = [(i, "same", "x") for i in range(n)]
    check(place(spark, rows, shards=8), rows, 8)
