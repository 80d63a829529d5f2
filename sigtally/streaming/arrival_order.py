"""Handing a stream's rows on in arrival order, however its batches are cut.

A topic's partitions are read side by side, each at its own pace, so a batch may hold rows that
arrived long after rows of the next one. Here rows wait until every partition has been read past
their arrival time. What is handed on then follows the order of arrival over all partitions, and the
results don't depend on where batches end.

Each batch leaves the rows that still wait, and how far each partition was read, in folders under its
own id. Spark gives a batch that failed the same id again; it then starts from what the batch before
it left and replaces only its own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: The columns that name a row in the quarantine, where it has them.
IDENTITY = ["topic", "partition", "offset", "arrival_seq"]
_PROGRESS = "partition int, read_to bigint, position bigint, seen_ms bigint"
_ALWAYS, _NEVER = (1 << 63) - 1, -(1 << 63)

#: The partitions to wait for, each with its last position, or None if it never ends.
Ends = dict[int, int | None]


class ArrivalOrder:
    """A ``foreachBatch`` function that calls ``release`` with rows in arrival order.

    ``split`` turns a batch into rows with an ``event_ms`` and a ``reason``, null for usable ones;
    the others go to a quarantine. ``order`` names the columns that give the order of arrival: the
    time first, the position in the partition last. Within a partition, time must not run backwards;
    a row that breaks this counts as arriving when it is read.

    ``ends`` names the partitions to wait for. One that has been read to its end holds nothing back,
    so a bounded replay hands on its last rows too. Without it, partitions count from their first row
    on. ``idle_ms`` keeps a silent partition from holding back the others for ever: it no longer counts
    once others have been read so much further. Its later rows count as arriving when they are read.
    """

    def __init__(self, split: Callable[[DataFrame], DataFrame], order: list[str], out_path: str, *, ends: Ends | None = None, idle_ms: int | None = None):
        self.split = split
        self.order = order
        self.out_path = out_path
        self.ends = ends
        self.idle_ms = idle_ms

    def release(self, rows: DataFrame, seen_before_ms: int | None, seen_ms: int | None, batch_id: int) -> None:
        """Take ``rows``, which arrived after all rows of earlier calls. The greatest event time was
        ``seen_before_ms`` before them and is ``seen_ms`` with them."""
        raise NotImplementedError

    def path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.out_path, name, f"batch_id={batch_id}")

    def write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self.path(name, batch_id))

    def left_by_last(self, spark: SparkSession, name: str, batch_id: int, schema) -> DataFrame:
        """What the batch before ``batch_id`` wrote as ``name``; an error if that is gone."""
        return spark.read.schema(schema).parquet(self.path(name, batch_id - 1)) if batch_id else spark.createDataFrame([], schema)

    def _complete_to(self, newest: dict[int, tuple[int, int]]) -> int:
        """Rows that arrived before this time have all been read."""
        ends = self.ends if self.ends is not None else dict.fromkeys(newest)
        unread = (_NEVER, _NEVER)
        open_ = [newest.get(p, unread)[0] for p, end in ends.items() if end is None or newest.get(p, unread)[1] < end]
        if self.idle_ms is not None and newest:
            latest = max(time for time, _ in newest.values())
            open_ = [time for time in open_ if time == _NEVER or latest - time <= self.idle_ms * 1000]
        return min(open_, default=_ALWAYS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.split(batch).persist(StorageLevel.MEMORY_AND_DISK)
        progress = self.left_by_last(spark, "progress", batch_id, _PROGRESS).collect()  # one row for each partition
        newest = {r.partition: (r.read_to, r.position) for r in progress if r.partition is not None}
        seen_before = max((r.seen_ms for r in progress if r.seen_ms is not None), default=None)
        time, partition = F.unix_micros(self.order[0]), F.col("partition") if "partition" in self.order else F.lit(0)
        for r in rows.groupBy(partition.alias("p")).agg(F.max(time).alias("t"), F.max(self.order[-1]).alias("at")).collect():
            newest[r.p] = max(newest.get(r.p, (r.t, r["at"])), (r.t, r["at"]))
        complete_to = self._complete_to(newest)

        usable = rows.where(F.col("reason").isNull()).drop("reason")
        waiting = self.left_by_last(spark, "waiting", batch_id, usable.schema).unionByName(usable)
        released = waiting.where(time < complete_to).persist(StorageLevel.MEMORY_AND_DISK)
        found = released.agg(F.max("event_ms")).first()[0]
        seen = max((v for v in (seen_before, found) if v is not None), default=None)
        self.release(released, seen_before, seen, batch_id)

        names = [c for c in IDENTITY if c in rows.columns]
        self.write(rows.where(F.col("reason").isNotNull()).select(*names, "reason"), "quarantine", batch_id)
        self.write(waiting.where(time >= complete_to), "waiting", batch_id)
        # Written last: it marks the batch as done. The greatest event time stands in a row of its own.
        done = [(p, *at, None) for p, at in newest.items()] + [(None, None, None, seen)]
        self.write(spark.createDataFrame(done, _PROGRESS).coalesce(1), "progress", batch_id)
        released.unpersist()
        rows.unpersist()


def start_batches(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], out_path: str, *, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Start ``stream`` with ``handler`` for its batches and the checkpoint in ``out_path``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(out_path, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def last_positions(rows: DataFrame, order: list[str]) -> Ends:
    """The partitions of a table (one, if it has no ``partition``) with their last positions."""
    partition = F.col("partition") if "partition" in order else F.lit(0)
    return {r.p: r["at"] for r in rows.groupBy(partition.alias("p")).agg(F.max(order[-1]).alias("at")).collect()}
