"""Balanced shards that keep linked documents together.

Documents with one link key are neighbours. Labels (shards) spread along links: in each
round, a group's documents move to the shard that holds most of their neighbours,
as far as that shard has room. Documents without neighbours fill the gaps at the end,
so that shards differ by one row at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

#: Rows that are numbered in one task at a time.
BIN_ROWS = 50_000
#: Groups of one size class are admitted to a full shard in so many parts.
PARTS = 32


def _lookup(key: Column, values: list) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), key + 1)


def _move(cells: DataFrame, shards: int, capacity: int, turn: int, giants: bool) -> DataFrame:
    """One round; ``giants`` lets only groups move that are larger than a shard. ``cells`` has ``link``, ``shard``, ``n`` (documents of the link's group with
    that label) and ``settled`` (whether the shard has let them in)."""
    held = {r["shard"]: r["n"] for r in cells.where("settled").groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [max(0, capacity - held.get(s, 0)) for s in range(shards)]
    unsettled = cells.where("not settled")

    # Besides its neighbours' shards, a group may choose one that is drawn by room.
    draw = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(max(1, sum(room))))
    drawn = reduce(Column.__add__, ((draw >= sum(room[: s + 1])).cast("int") for s in range(shards - 1)), F.lit(0))
    options = unsettled.select("link", "shard", "n").union(unsettled.select("link", drawn.alias("shard"), F.lit(0).alias("n")).distinct())
    open_ = _lookup(F.col("shard"), [(r > 0) + (r > capacity // 16) for r in room])  # a nearly full one comes second
    best = F.max(F.struct(open_.alias("open"), F.col("n"), F.xxhash64("link", "shard").alias("tie"), F.col("shard"))).alias("best")
    wishes = options.groupBy("link").agg(best, F.sum("n").alias("all")).where("best.open > 0")
    if giants:
        wishes = wishes.where(F.col("all") > capacity)

    # Large groups first, by a table of size classes, which doesn't grow with the data. A group
    # larger than a shard is let in as far as there is room; others are let in whole or not.
    giant = F.col("all") > capacity
    part = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(PARTS)).cast("int")
    size = F.when(giant, 64).otherwise(F.floor(F.log2("all"))).cast("int")
    wishes = wishes.select("link", F.col("best.shard").alias("target"), "all", (size * PARTS + part).alias("class"), giant.alias("giant"))
    classes = wishes.groupBy("target", "class", "giant").agg(F.sum("all").alias("all"))
    before = F.sum("all").over(Window.partitionBy("target").orderBy(F.desc("class"))) - F.col("all")
    left = F.greatest(_lookup(F.col("target"), room) - before, F.lit(0))
    share = F.when(F.col("all") <= left, 1.0).when(F.col("giant"), left / F.col("all")).otherwise(0.0)
    let_in = classes.select("target", "class", share.alias("share")).where("share > 0")
    moves = wishes.join(F.broadcast(let_in), ["target", "class"]).select("link", "target", "share")

    going = F.coalesce(F.floor(F.col("n") * F.col("share")), F.lit(0))
    parts = F.array(
        F.struct("shard", (F.col("n") - going).alias("n"), F.lit(False).alias("settled")),
        F.struct(F.coalesce("target", "shard").alias("shard"), going.alias("n"), F.lit(True).alias("settled")),
    )
    moved = unsettled.join(moves, "link", "left").select("link", F.inline(parts)).where("n > 0")
    return moved.union(cells.where("settled").select(*moved.columns)).groupBy("link", "shard", "settled").agg(F.sum("n").alias("n"))


def balanced_shards(docs: DataFrame, shards: int = 8, rounds: int = 5) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each
    shard). Shards' row counts differ by one at most.

    ``docs`` needs ``doc_id`` and ``link``; documents with equal links are neighbours,
    and a null link has none. Ids may repeat or be null. A group larger than a shard is
    spread over as few shards as there is room for.
    """
    placed = docs.where("link is not null").groupBy("link", F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int").alias("shard")).agg(F.count("*").alias("n"))
    total = docs.count()
    capacity = total // shards
    groups = placed.groupBy("link").agg(F.sum("n").alias("n")).where("n > 1").select("link")
    cells = staged(placed.join(groups, "link").withColumn("settled", F.lit(False)), "cells")
    # Fewer groups than shards can be larger than one. They fill whole shards before others move.
    giants = [r["n"] // max(capacity, 1) for r in cells.groupBy("link").agg(F.sum("n").alias("n")).where(F.col("n") > max(capacity, 1)).collect()]
    for turn in range(sum(giants) + rounds):
        cells = staged(_move(cells, shards, capacity, turn, turn < sum(giants)), "cells")
    cells = cells.groupBy("link", "shard").agg(F.sum("n").alias("n"))

    # Where each group's documents go: shares of it, in the order of a hash of the id.
    upto = Window.partitionBy("link").orderBy("shard")
    shares = cells.withColumn("upto", F.sum("n").over(upto) / F.sum("n").over(Window.partitionBy("link")))
    shares = shares.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("cells"))
    at = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.when(F.size("cells") == 1, F.col("cells")[0]["shard"]).otherwise(F.filter("cells", lambda c: c["upto"] > at)[0]["shard"])
    bins = total // BIN_ROWS + 1
    bin_ = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(bins)).cast("int") + F.when(F.size("cells") > 1, bins).otherwise(0)
    wished = staged(
        docs.join(shares, "link", "left").withColumn("_shard", F.coalesce(F.when(F.col("cells").isNotNull(), chosen), F.lit(shards))).withColumn("_bin", bin_).drop("cells"),
        "wished",
    )

    # Number each shard's documents bin by bin; those of split groups come last.
    counts = wished.groupBy("_shard", "_bin").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn("_from", F.sum("_n").over(Window.partitionBy("_shard").orderBy("_bin")) - F.col("_n")).drop("_n")
    row = F.row_number().over(Window.partitionBy("_shard", "_bin").orderBy("doc_id", "link"))
    ranked = wished.withColumn("_row", row - 1).join(offsets, ["_shard", "_bin"]).withColumn("_rank", F.col("_row") + F.col("_from"))

    # Those without neighbours, and what a shard has too much, take the open slots.
    held = {r["_shard"]: r["n"] for r in counts.groupBy("_shard").agg(F.sum("_n").alias("n")).collect()}
    quota = [capacity + (s < total % shards) for s in range(shards)]
    kept = [min(held.get(s, 0), quota[s]) for s in range(shards)] + [0]
    surplus = [held.get(s, 0) - kept[s] for s in range(shards + 1)]
    offset = [sum(surplus[:s]) for s in range(shards + 1)]
    shard, rank = F.col("_shard"), F.col("_rank")
    stays = rank < _lookup(shard, kept)
    turn = rank - _lookup(shard, kept) + _lookup(shard, offset)
    open_from = [sum(quota[t] - kept[t] for t in range(s)) for s in range(shards)]
    gap = reduce(Column.__add__, ((turn >= start).cast("int") for start in open_from[1:]), F.lit(0))
    return (
        ranked.withColumn("shard", F.when(stays, shard).otherwise(gap).cast("int"))
        .withColumn("slot", F.when(stays, rank).otherwise(turn - _lookup(F.col("shard"), open_from) + _lookup(F.col("shard"), kept)).cast("bigint"))
        .drop("_shard", "_bin", "_row", "_from", "_rank")
    )
