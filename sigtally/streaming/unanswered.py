"""Requests that got no response in time, reported as soon as that is certain.

Two streams share the work. The first puts the topic's records in order of arrival and writes requests
and responses, each with the greatest event time seen before it, so that what came too late is known
whatever the batches. After each batch it writes a mark with the greatest event time so far. The second
stream joins requests with their responses. Spark keeps both in its state. The marks are the watermark,
and a request that has no response when the watermark reaches its end is reported.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timefmt import epoch_ms, event_time
from ..operators import topic as TP
from ..operators.exchanges import BOUND_MS, step_fields
from ..operators.traffic import BAD_TIMESTAMP
from ..plans.topic_jobs import RECORD_ORDER, RECORD_TABLE
from ..schema import DEFAULT_TOPIC, DELAY_MS
from ..session import new_work_path
from ..sources.tables import read_table, read_written, stream_table
from .arrival_order import ArrivalOrder, Ends, last_positions, start_batches

#: A request closes when an event this much later has been seen.
CLOSES_MS = BOUND_MS + DELAY_MS
_STEP_FIELDS = ["timestamp", "source_ip", "dest_ip", "message_type", "sequence_number"]
_KEY = ["procedure", "sequence_number", "requester", "responder"]
STEPS = (
    "topic string, partition int, offset bigint, event_ms bigint, procedure string, sequence_number int, "
    "requester string, responder string, is_response boolean, seen_ms bigint, mark timestamp"
)
UNANSWERED = (
    "topic string, partition int, offset bigint, event_time timestamp, procedure string, sequence_number int, requester string, responder string"
)


def seen_before(rows: DataFrame, order: list[str], seed_ms: int | None) -> DataFrame:
    """``rows`` with ``seen_ms``, the greatest ``event_ms`` of those that arrived before each, or
    ``seed_ms`` if that is greater. Rows are sorted within each second of arrival only."""
    rows = rows.withColumn("_second", F.unix_seconds(order[0]))
    inside = Window.partitionBy("_second").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)  # one row for each second
    highest = rows.groupBy("_second").agg(F.max("event_ms").alias("_most")).select("_second", F.max("_most").over(earlier).alias("_before"))
    seen = F.greatest(F.max("event_ms").over(inside), "_before", F.lit(seed_ms).cast("bigint"))
    return rows.join(highest, "_second").withColumn("seen_ms", seen).drop("_second", "_before")


def split_steps(topic: str = DEFAULT_TOPIC):
    """Micro-batch of topic records -> their part in an exchange, unusable ones with a ``reason``."""

    def split(batch: DataFrame) -> DataFrame:
        decoded = TP.decode_records(TP.of_topic(batch, topic), _STEP_FIELDS)
        rows = decoded.select("topic", *RECORD_ORDER, epoch_ms(event_time(F.col("timestamp"))).alias("event_ms"), *step_fields(), "error")
        reason = F.coalesce("error", F.when(F.col("event_ms").isNull(), BAD_TIMESTAMP))
        return rows.withColumn("reason", reason).drop("error")

    return split


class OrderedSteps(ArrivalOrder):
    """Writes requests and responses that came in time to ``<out>/steps``, then a mark."""

    def release(self, rows: DataFrame, seen_before_ms: int | None, seen_ms: int | None, batch_id: int) -> None:
        # A response that came too late for a request made at the same time came too late for all.
        in_time = F.col("procedure").isNotNull() & (F.coalesce("seen_ms", "event_ms") < F.col("event_ms") + CLOSES_MS)
        steps = seen_before(rows, self.order, seen_before_ms).where(in_time).withColumn("mark", F.lit(None).cast("timestamp"))
        columns = [field.split()[0] for field in STEPS.split(", ")]
        self.write(steps.select(columns).coalesce(rows.sparkSession.sparkContext.defaultParallelism), "steps/rows", batch_id)
        mark = rows.sparkSession.range(1).select(F.timestamp_millis(F.lit(seen_ms).cast("bigint")).alias("mark")).dropna()
        self.write(mark, "steps/marks", batch_id)


def unanswered(steps: DataFrame) -> DataFrame:
    """Each request that closed without a response, from a stream of steps and marks.

    A request's watermark goes by when it ``closes``, a response's by when it ``came``. Both are in
    terms of the greatest event time seen.
    """
    # These conditions read the watermark's column, so they stay behind it and the marks reach it.
    closes = F.timestamp_millis(F.coalesce(F.unix_millis("mark"), "event_ms") + CLOSES_MS)
    requests = steps.withColumn("closes", closes).withWatermark("closes", f"{CLOSES_MS} milliseconds")
    requests = requests.where(~F.coalesce("is_response", F.col("closes").isNotNull()))
    # If a batch of the first stream is run again, its rows come twice.
    requests = requests.select("topic", "partition", "offset", "event_ms", *_KEY, "closes").dropDuplicates(["partition", "offset", *_KEY, "closes"])

    # A row as old as the watermark counts as late, but a response may come without a greater event
    # time. Half a millisecond keeps it, and watermarks are whole ones.
    came = F.timestamp_micros(F.coalesce(F.unix_millis("mark"), F.greatest("event_ms", "seen_ms")) * 1000 + 500)
    responses = steps.withColumn("came", came).withWatermark("came", "0 seconds").where(F.coalesce("is_response", F.col("came").isNull()))
    # With names of their own, both sides share one read of the steps. Only marks lack these fields; with
    # nulls left, the join would filter the marks out before they reach the watermark.
    responses = responses.select("came", F.col("event_ms").alias("response_ms"), *[F.col(c).alias(f"response_{c}") for c in _KEY]).fillna("").fillna(0)

    same = reduce(Column.__and__, (F.col(c) == F.col(f"response_{c}") for c in _KEY))
    in_time = (F.col("response_ms") - F.col("event_ms")).between(0, BOUND_MS) & (F.col("came") < F.col("closes"))
    # This follows from the rest. It tells Spark when a response can be forgotten.
    forget = F.col("closes") <= F.col("came") + F.expr(f"interval {CLOSES_MS} milliseconds")
    found = requests.join(responses, same & in_time & forget, "left_outer").where(F.col("came").isNull())
    found = found.select("topic", "partition", "offset", F.timestamp_millis("event_ms").alias("event_time"), *_KEY)

    # Spark goes by the least of all watermarks. This part has no rows, only the marks' watermark, so
    # steps that can be seen before the rest of their batch don't make the rest late.
    marks = steps.withWatermark("mark", "0 seconds").where(F.year("mark") < 0)
    return found.unionByName(marks.select("topic", "partition", "offset", F.col("mark").alias("event_time"), *_KEY))


def start_ordered_steps(stream: DataFrame, out_path: str, topic: str = DEFAULT_TOPIC, *, ends: Ends | None = None, idle_ms: int | None = None, **trigger) -> StreamingQuery:
    """Start writing the requests and responses of topic records in order of arrival."""
    return start_batches(stream, OrderedSteps(split_steps(topic), RECORD_ORDER, out_path, ends=ends, idle_ms=idle_ms), out_path, **trigger)


def start_unanswered_requests(spark: SparkSession, out_path: str, *, available_now: bool = False) -> StreamingQuery:
    """Start reporting unanswered requests to ``<out>/unanswered``, from what
    ``start_ordered_steps`` writes to the same folder."""
    # RocksDB keeps the state off the heap. A session of its own leaves the caller's settings alone.
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Spark polls a store's memory use from another thread, which can crash as the store closes. An
    # interval longer than since 1970 keeps it from that.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.memoryUpdateIntervalMs", 1 << 60)
    session.conf.set("spark.sql.shuffle.partitions", session.sparkContext.defaultParallelism)
    steps = session.readStream.schema(STEPS).option("recursiveFileLookup", True).parquet(os.path.join(out_path, "steps"))
    writer = unanswered(steps).writeStream.format("parquet").option("path", os.path.join(out_path, "unanswered"))
    writer = writer.option("checkpointLocation", os.path.join(out_path, "unanswered_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def unanswered_requests_stream(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, out_path: str | None = None) -> DataFrame:
    """Each request that got no response within 10 s, read from the topic as a stream."""
    out_path = out_path or new_work_path(spark, "unanswered_requests")
    ends = last_positions(TP.of_topic(read_table(spark, folder, RECORD_TABLE), topic), RECORD_ORDER)
    start_ordered_steps(stream_table(spark, folder, RECORD_TABLE), out_path, topic, ends=ends, available_now=True).awaitTermination()
    start_unanswered_requests(spark, out_path, available_now=True).awaitTermination()
    return read_written(spark, os.path.join(out_path, "unanswered"), UNANSWERED)
