"""Consumer-group read positions over topic records.

A position table holds, per ``(group_id, topic, partition)``, the first offset
not yet processed. It has at most one row per partition of a topic, so its
size is bounded by the topic's partition count and plans hold it as literals.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How Kafka writes the earliest offset.
EARLIEST = -2
POSITIONS = "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"


def _positions_of(positions: DataFrame, group_id: str, topic: str) -> DataFrame:
    return positions.where((F.col("group_id") == group_id) & (F.col("topic") == topic)).select(
        "partition", "next_offset"
    )


def new_records(records: DataFrame, positions: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records of ``topic`` at or past the group's committed position (all of a
    partition's records when it has none): ``(key, value, topic, partition,
    offset, record_time)``."""
    # One row per partition; as literals, the positions reach the scan.
    stored = {r["partition"]: r["next_offset"] for r in _positions_of(positions, group_id, topic).collect() if r["next_offset"] is not None}
    unread = ~F.col("partition").isin(*stored) if stored else F.lit(True)
    for partition, offset in stored.items():
        unread = unread | ((F.col("partition") == partition) & (F.col("offset") >= offset))
    fresh = records.where((F.col("topic") == topic) & unread)
    return fresh.select("key", "value", "topic", "partition", "offset", F.col("timestamp").alias("record_time"))


def starting_offsets(positions: DataFrame, group_id: str, topic: str, partitions: int) -> str:
    """The group's positions as ``startingOffsets`` for the Kafka readers, for a topic with so
    many ``partitions``; a partition without a position is read from its start."""
    stored = {r["partition"]: r["next_offset"] for r in _positions_of(positions, group_id, topic).collect() if r["next_offset"] is not None}
    return json.dumps({topic: {str(p): stored.get(p, EARLIEST) for p in range(partitions)}})


def next_positions(records: DataFrame, positions: DataFrame, group_id: str, topic: str) -> DataFrame:
    """``(group_id, topic, partition, next_offset)`` after reading the new
    records: one past the greatest new offset, else the stored position."""
    fresh = new_records(records, positions, group_id, topic)
    read = fresh.groupBy("partition").agg((F.max("offset") + 1).alias("_read"))
    stored = _positions_of(positions, group_id, topic)
    merged = read.join(stored, "partition", "full_outer")
    return merged.select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        F.coalesce("_read", "next_offset").alias("next_offset"),
    )


def until_positions(records: DataFrame, updated: DataFrame) -> DataFrame:
    """``records`` (of one topic) before the positions in ``updated``."""
    ends = {r["partition"]: r["next_offset"] for r in updated.collect()}
    before = F.lit(False)
    for partition, offset in ends.items():
        before = before | ((F.col("partition") == partition) & (F.col("offset") < offset))
    return records.where(before)


def unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """``(group_id, topic, partition, next_offset, newest_offset, unread)`` for every partition of
    the topics that a group follows, which are those it has a position for.

    Records are counted once between the positions that any group holds, so the work doesn't
    grow with the number of groups. Offsets can have gaps, hence the counting.
    """
    place = ["topic", "partition"]
    stored = positions.groupBy("group_id", *place).agg(F.max("next_offset").alias("next_offset"))
    cuts = stored.groupBy(*place).agg(F.collect_set("next_offset").alias("cuts"))
    passed = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("offset")))
    counts = (
        records.select(*place, "offset")
        .join(cuts, place, "left")
        .groupBy(*place, passed.alias("passed"))
        .agg(F.count("*").alias("n"), F.max("offset").alias("newest"))
    )
    follows = stored.select("group_id", "topic").distinct()
    known = follows.join(counts.select(*place).distinct(), "topic").select("group_id", *place).union(stored.select("group_id", *place)).distinct()
    unread = F.when(F.col("next_offset").isNull() | (F.col("passed") >= F.col("next_offset")), F.col("n")).otherwise(0)
    return (
        known.join(stored, ["group_id", *place], "left")
        .join(counts, place, "left")
        .groupBy("group_id", *place, "next_offset")
        .agg(F.max("newest").alias("newest_offset"), F.coalesce(F.sum(unread), F.lit(0)).alias("unread"))
    )


def latest_positions(positions: DataFrame, stored_since: DataFrame) -> DataFrame:
    """One row for each partition, with the greatest position of both tables."""
    return positions.unionByName(stored_since).groupBy("group_id", "topic", "partition").agg(
        F.max("next_offset").alias("next_offset"), F.max("committed_at").alias("committed_at")
    )


def commit_positions(positions: DataFrame, updated: DataFrame) -> DataFrame:
    """The position table after storing ``updated`` rows (stamped now)."""
    key = ["group_id", "topic", "partition"]
    kept = positions.join(updated.select(*key), key, "left_anti")
    stamped = updated.select(*key, "next_offset", F.current_timestamp().alias("committed_at"))
    return kept.select(*key, "next_offset", "committed_at").unionByName(stamped)
