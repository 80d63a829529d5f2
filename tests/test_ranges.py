"""Gaps in what was read are found and filled once."""

import random

from pyspark.sql import functions as F

from sigtally.operators.ranges import RANGES, unread
from sigtally.plans.topic_jobs import fill_gaps, landed_messages, topic_decode

from .conftest import as_set, data

TOPIC = "probe.gtpv2.s11"


def test_unread_records_know_the_last_offset_read_before_them(spark):
    rng = random.Random(2)
    ranges = [("t", p, start, start + rng.choice([0, 5, 700, 9000])) for p in (0, 1) for start in rng.sample(range(100, 60_000), 12)]
    ranges += [ranges[0], ("t", 0, ranges[0][2], ranges[0][3] + 3)]  # a repeat, and an overlap
    offsets = [("t", p, o) for p in (0, 1, 2) for o in range(0, 80_000, 37)] + [("other", 0, 5)]
    found = unread(spark.createDataFrame(offsets, "topic string, partition int, offset long"), spark.createDataFrame(ranges, RANGES))
    expected = []
    for topic, partition, offset in offsets:
        own = [r for r in ranges if r[:2] == (topic, partition)]
        if not any(first <= offset <= last for *_, first, last in own):
            expected.append((topic, partition, offset, max((last for *_, last in own if last < offset), default=-1)))
    assert as_set(found.select("topic", "partition", "offset", "gap").collect()) == as_set(expected)


def test_gaps_are_filled_once(spark, tmp_path):
    records = spark.read.parquet(data("sf0.001") + "/s11_topic_records.parquet").where(F.col("topic") == TOPIC)
    first, last = records.where("partition = 0").agg(F.min("offset"), F.max("offset")).first()
    middle = (first + last) // 2
    ranges = spark.createDataFrame([(TOPIC, 0, first, middle - 10), (TOPIC, 0, middle + 10, last - 5), (TOPIC, 3, 0, 1 << 40)], RANGES)
    gaps = fill_gaps(spark, records, ranges, str(tmp_path)).collect()
    missing = records.where(f"partition NOT IN (0, 3) OR partition = 0 AND (offset > {last - 5} OR offset > {middle - 10} AND offset < {middle + 10})")
    assert sorted(g.partition for g in gaps) == [0, 0, 1, 2, 4, 5]
    assert sum(g.records for g in gaps) == sum(g.landed + g.undecodable for g in gaps) == missing.count()
    decoded = topic_decode(spark, data("sf0.001")).join(missing.select("partition", "offset"), ["partition", "offset"], "left_semi")
    landed = lambda: as_set(landed_messages(spark, str(tmp_path)).select(*decoded.columns).collect())
    assert landed() == as_set(decoded.collect())
    assert fill_gaps(spark, records, ranges, str(tmp_path)).collect() == []
    assert landed() == as_set(decoded.collect())
