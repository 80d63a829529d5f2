"""Event-time totals over a stream, with the exact late-row rule.

Spark's built-in watermark advances only between micro-batches, so which rows it drops depends on how
input happens to be batched. Here rows come in arrival order (``arrival_order``), and the rule of
``operators.late`` is applied to each batch, starting from the greatest event time before it.

Between batches, only the partial sums of open windows are kept. Each batch writes its closed windows
under its own id, so a batch that is run again after a failure replaces its own output: every window
is emitted once, with its full total, across stops and restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import label_ms
from ..operators.late import mark_late
from ..schema import DELAY_MS, WINDOW_MS
from .arrival_order import ArrivalOrder


class EventTimeTotals(ArrivalOrder):
    """Writes each window's total once it closes, and hands it to ``sink`` if there is one."""

    def __init__(self, *args, width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS, sink: Callable[[DataFrame, int], None] | None = None, **options):
        super().__init__(*args, **options)
        self.width_ms = width_ms
        self.delay_ms = delay_ms
        self.sink = sink

    def release(self, rows: DataFrame, seen_before_ms: int | None, seen_ms: int | None, batch_id: int) -> None:
        spark, cached = rows.sparkSession, []
        seed = F.lit(seen_before_ms) if seen_before_ms is not None else None
        marked = mark_late(rows, self.order, width_ms=self.width_ms, delay_ms=self.delay_ms, seen_before_ms=seed, cached=cached)
        sums = marked.where(~F.col("late")).select("prefix", "end_ms", "size")
        still_open = self.left_by_last(spark, "open", batch_id, sums.schema)
        # Micro-batch plans run without adaptive execution, so the few sums are narrowed here.
        sums = still_open.unionByName(sums).groupBy("prefix", "end_ms").agg(F.sum("size").alias("size"))
        sums = sums.coalesce(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
        closed = F.coalesce(F.col("end_ms") <= F.lit(None if seen_ms is None else seen_ms - self.delay_ms).cast("bigint"), F.lit(False))
        self.write(sums.where(closed).select(F.col("prefix").alias("sourceIp"), label_ms(F.col("end_ms")).alias("window"), "size"), "totals", batch_id)
        if self.sink is not None:
            # A batch that is run again hands its sink the same rows again.
            self.sink(spark.read.parquet(self.path("totals", batch_id)), batch_id)
        self.write(sums.where(~closed), "open", batch_id)
        for df in (sums, *cached):
            df.unpersist()


def seed_totals(earlier: DataFrame, out_path: str) -> None:
    """Start the stream's totals table with the rows it already holds
    (stored as ``batch_id=-1``; micro-batches write ``batch_id`` 0 and up).
    A stream that is started again keeps the table that it has."""
    earlier.select("sourceIp", "window", "size").write.mode("ignore").parquet(
        os.path.join(out_path, "totals", "batch_id=-1")
    )


def totals_table(spark, out_path: str) -> DataFrame:
    """The stream's totals table: earlier rows plus every emitted total."""
    return spark.read.parquet(os.path.join(out_path, "totals")).select("sourceIp", "window", "size")


def emitted_totals(spark, out_path: str) -> DataFrame:
    """All totals a stream emitted so far (each closed window once)."""
    table = spark.read.parquet(os.path.join(out_path, "totals"))
    return table.where(F.col("batch_id") >= 0).select("sourceIp", "window", "size")
