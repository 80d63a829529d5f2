"""Offsets already read, as ranges, so that gaps which failed runs left can be filled later.

A table of ranges holds ``topic, partition, first_offset, last_offset``, both ends read. Ranges may
touch, overlap and repeat. Runs only ever add to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = "topic string, partition int, first_offset bigint, last_offset bigint"
_PLACE = ["topic", "partition"]
#: Offsets for each key of the join between records and gaps.
_BLOCK = 4096


def unread(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``records`` outside of all ``ranges``, with ``gap``: the last offset read before them,
    or -1. Records of a partition with the same ``gap`` have no read offset between them.

    What lies before the first or after the last range takes a comparison. Gaps between ranges are
    cut into blocks of offsets, so each record meets only gaps near it.
    """
    before = F.max("last_offset").over(Window.partitionBy(*_PLACE).orderBy("first_offset").rowsBetween(Window.unboundedPreceding, -1))
    between = ranges.select(*_PLACE, before.alias("inner_gap"), F.col("first_offset").alias("until")).where("until > inner_gap + 1")
    between = between.withColumn("block", F.explode(F.expr(f"sequence((inner_gap + 1) div {_BLOCK}, (until - 1) div {_BLOCK})")))
    # One row for each partition of a topic.
    ends = F.broadcast(ranges.groupBy(*_PLACE).agg(F.min("first_offset").alias("lowest"), F.max("last_offset").alias("highest")))
    found = records.join(ends, _PLACE, "left").withColumn("block", F.expr(f"offset div {_BLOCK}")).alias("r")
    inside = (F.col("r.offset") > F.col("g.inner_gap")) & (F.col("r.offset") < F.col("g.until"))
    same = [F.col(f"r.{c}") == F.col(f"g.{c}") for c in [*_PLACE, "block"]]
    found = found.join(between.alias("g"), [*same, inside], "left")
    outside = F.when(F.col("highest").isNull() | (F.col("r.offset") < F.col("lowest")), F.lit(-1)).when(F.col("r.offset") > F.col("highest"), F.col("highest"))
    return found.select("r.*", F.coalesce(outside, "inner_gap").alias("gap")).drop("lowest", "highest", "block").where("gap IS NOT NULL")
