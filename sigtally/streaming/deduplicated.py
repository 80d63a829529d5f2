"""Passing on each topic record once, though producers sent it again or a replay stored it twice."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import topic as TP
from ..plans.topic_jobs import RECORD_ORDER, RECORD_TABLE
from ..schema import DEFAULT_TOPIC
from ..session import new_work_path
from ..sources.tables import read_table, read_written, stream_table
from .arrival_order import ArrivalOrder, last_positions, start_batches

#: How long a record is remembered after it was last seen.
REPEAT_MS = 120_000
_RECORD = ["topic", "partition", "offset"]
PASSED = "key binary, value binary, topic string, partition int, offset bigint, record_time timestamp"
_LAST_SEEN = "digest binary, record_time timestamp"


def record_digest() -> Column:
    """Equal for records with equal key and value, where null equals only null."""
    part = lambda name: F.coalesce(F.sha2(F.col(name), 256), F.lit("null"))
    return F.unhex(F.sha2(F.concat(part("key"), part("value")), 256))


def split_raw(topic: str = DEFAULT_TOPIC):
    """Micro-batch of topic records -> the same records with their digest; none is unusable."""
    nothing = {"event_ms": F.lit(None).cast("bigint"), "reason": F.lit(None).cast("string")}
    return lambda batch: TP.of_topic(batch, topic).select("key", "value", *_RECORD, F.col("timestamp").alias("record_time"), record_digest().alias("digest")).withColumns(nothing)


class FirstSeen(ArrivalOrder):
    """Writes records to ``<out>/records`` that don't repeat one of the last ``repeat_ms``."""

    def __init__(self, *args, repeat_ms: int = REPEAT_MS, **options):
        super().__init__(*args, **options)
        self.repeat_ms = repeat_ms

    def release(self, rows: DataFrame, seen_before_ms: int | None, seen_ms: int | None, batch_id: int) -> None:
        # Of the records with one digest and time, only the first can pass. So however often a record
        # is repeated, few rows reach the sort.
        at_once = rows.groupBy("digest", "record_time").agg(F.min(F.struct("partition", "offset")).alias("first"))
        remembered = self.left_by_last(rows.sparkSession, "last_seen", batch_id, _LAST_SEEN)
        times = at_once.unionByName(remembered, allowMissingColumns=True)
        # At equal times, what an earlier batch has seen comes first.
        before = F.lag("record_time").over(Window.partitionBy("digest").orderBy("record_time", "first"))
        new = before.isNull() | (F.unix_micros("record_time") - F.unix_micros(before) > self.repeat_ms * 1000)
        passed = times.select("first", new.alias("new")).where("new AND first IS NOT NULL").select("first.*")
        self.write(rows.join(passed, ["partition", "offset"], "left_semi").drop("event_ms", "digest"), "records", batch_id)
        last = times.groupBy("digest").agg(F.max("record_time").alias("record_time"))
        newest = times.agg(F.max("record_time")).first()[0]
        # Later records have later times, so what is older can't be repeated in time.
        recent = F.unix_micros("record_time") >= F.unix_micros(F.lit(newest)) - self.repeat_ms * 1000
        self.write(last.where(recent), "last_seen", batch_id)


def passed_records(spark: SparkSession, out_path: str) -> DataFrame:
    """All records that a ``FirstSeen`` stream passed on so far."""
    return read_written(spark, os.path.join(out_path, "records"), PASSED).drop("batch_id")


def topic_deduplicated_stream(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, out_path: str | None = None) -> DataFrame:
    """Each topic record once, read as a stream: repeats within two minutes of the last copy go."""
    out_path = out_path or new_work_path(spark, "topic_deduplicated")
    ends = last_positions(TP.of_topic(read_table(spark, folder, RECORD_TABLE), topic), RECORD_ORDER)
    start_batches(stream_table(spark, folder, RECORD_TABLE), FirstSeen(split_raw(topic), RECORD_ORDER, out_path, ends=ends), out_path, available_now=True).awaitTermination()
    return passed_records(spark, out_path)
