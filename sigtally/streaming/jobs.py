"""Streaming jobs, each also runnable to completion over landed tables.

A job is started with ``start_*`` on any streaming DataFrame (a Kafka source,
or a folder where files land) and writes under an output folder with its
checkpoint beside it. The ``(spark, folder)`` functions run one to completion
with an ``availableNow`` trigger over the table files in ``folder`` and return
what it wrote.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import topic as TP
from ..operators import traffic as TR
from ..operators.sink import upsert_days
from ..plans.log_jobs import LOG_TABLE, ingest_lines, publish, published_records
from ..plans.message_jobs import MESSAGE_TABLE
from ..plans.topic_jobs import RECORD_ORDER, RECORD_TABLE, TOTALS_TABLE, TRAFFIC_FIELDS, land_into, landed_messages, traffic_or_reason
from ..schema import DEFAULT_TOPIC, DELAY_MS, WINDOW_MS
from ..session import new_work_path, staged
from ..sources.tables import read_table, read_written, stream_table
from ..sources.topic import write_kafka
from .arrival_order import Ends, last_positions, start_batches
from .event_time import EventTimeTotals, emitted_totals, seed_totals

MESSAGE_ORDER = ["arrival_time", "arrival_seq"]
#: Files that a batch reads at most when a table is read as a stream.
FILES_PER_BATCH = 1000


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------ event-time totals


def split_records(topic: str = DEFAULT_TOPIC, width_ms: int = WINDOW_MS):
    """Micro-batch of topic records -> traffic rows, unusable ones with a ``reason``."""
    return lambda batch: traffic_or_reason(TP.decode_records(TP.of_topic(batch, topic), TRAFFIC_FIELDS), width_ms)


def split_landed(topic: str = DEFAULT_TOPIC, width_ms: int = WINDOW_MS):
    """Micro-batch of landed typed messages (``landed_messages`` columns) -> traffic rows,
    unusable ones with a ``reason``; nothing is decoded again."""
    return lambda batch: TR.project_traffic(TP.of_topic(batch, topic), keep=("topic", *RECORD_ORDER), width_ms=width_ms).drop("event_time")


def split_messages(width_ms: int = WINDOW_MS):
    """Micro-batch of decoded messages -> traffic rows, unusable ones with a ``reason``."""
    return lambda batch: TR.project_traffic(batch, keep=tuple(MESSAGE_ORDER), width_ms=width_ms).drop("event_time")


def start_event_time_totals(
    stream: DataFrame,
    out_path: str,
    *,
    split,
    order: list[str],
    ends: Ends | None = None,
    idle_ms: int | None = None,
    width_ms: int = WINDOW_MS,
    delay_ms: int = DELAY_MS,
    available_now: bool = False,
    processing_time: str | None = None,
    sink=None,
) -> StreamingQuery:
    """Start a stream writing each window's total once closed to ``<out>/totals``
    and, when given, to ``sink(totals, batch_id)`` (e.g. ``jdbc_sink``).

    ``ends`` and ``idle_ms`` say which partitions rows wait for (see ``ArrivalOrder``)."""
    handler = EventTimeTotals(split, order, out_path, ends=ends, idle_ms=idle_ms, width_ms=width_ms, delay_ms=delay_ms, sink=sink)
    return start_batches(stream, handler, out_path, available_now=available_now, processing_time=processing_time)


def traffic_stream(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, out_path: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The flagship as a stream over topic records: each closed window's total,
    emitted once, with late rows dropped by the arrival-order rule."""
    out_path = out_path or new_work_path(spark, "traffic_stream")
    seed_totals(read_table(spark, folder, TOTALS_TABLE), out_path)
    ends = last_positions(TP.of_topic(read_table(spark, folder, RECORD_TABLE), topic), RECORD_ORDER)
    stream = stream_table(spark, folder, RECORD_TABLE, max_files_per_trigger=files_per_batch)
    _run(start_event_time_totals(stream, out_path, split=split_records(topic), order=RECORD_ORDER, ends=ends, available_now=True))
    return emitted_totals(spark, out_path)


def traffic_stream_messages(spark: SparkSession, folder: str, out_path: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Event-time totals over decoded messages read as a stream."""
    out_path = out_path or new_work_path(spark, "traffic_stream_messages")
    ends = last_positions(read_table(spark, folder, MESSAGE_TABLE), MESSAGE_ORDER)
    stream = stream_table(spark, folder, MESSAGE_TABLE, max_files_per_trigger=files_per_batch)
    _run(start_event_time_totals(stream, out_path, split=split_messages(), order=MESSAGE_ORDER, ends=ends, available_now=True))
    return emitted_totals(spark, out_path)


# ------------------------------------------------------------ log ingestion


class IngestBatch:
    """``foreachBatch`` function publishing a micro-batch of log lines.

    Records and quarantine go to ``<out>/lines/batch_id=N/kind=...`` (a
    replayed batch overwrites its own folder, so each line is written once),
    or records go to Kafka when
    ``bootstrap_servers`` is given (Kafka's producer is at-least-once, so a
    replayed batch may publish again; consumers key on path and line).
    """

    def __init__(self, out_path: str, topic: str = DEFAULT_TOPIC, bootstrap_servers: str | None = None):
        self.out_path = out_path
        self.topic = topic
        self.bootstrap_servers = bootstrap_servers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch_id={batch_id}"
        if not self.bootstrap_servers:
            publish(batch, os.path.join(self.out_path, "lines", tag), self.topic, replace=True)
            return
        lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
        records, bad = ingest_lines(lines, self.topic)
        write_kafka(records, self.bootstrap_servers)
        bad.write.mode("overwrite").parquet(os.path.join(self.out_path, "lines", tag, "kind=quarantine"))
        lines.unpersist()


def start_log_ingest(
    stream: DataFrame,
    out_path: str,
    topic: str = DEFAULT_TOPIC,
    *,
    bootstrap_servers: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    return start_batches(stream, IngestBatch(out_path, topic, bootstrap_servers), out_path, available_now=available_now)


def log_ingest_stream(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, out_path: str | None = None) -> DataFrame:
    """Publish log lines as files land; each line once across restarts."""
    out_path = out_path or new_work_path(spark, "log_ingest_stream")
    _run(start_log_ingest(stream_table(spark, folder, LOG_TABLE), out_path, topic, available_now=True))
    return published_records(spark, os.path.join(out_path, "lines"))


# ------------------------------------------------------------ topic landing


class LandBatch:
    """``foreachBatch`` function landing a micro-batch of topic records."""

    def __init__(self, landed_path: str, topic: str = DEFAULT_TOPIC):
        self.landed_path = landed_path
        self.topic = topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        land_into(batch.sparkSession, TP.of_topic(batch, self.topic), self.landed_path, batch_id)


def start_topic_landing(stream: DataFrame, landed_path: str, topic: str = DEFAULT_TOPIC, *, available_now: bool = False) -> StreamingQuery:
    return start_batches(stream, LandBatch(landed_path, topic), landed_path, available_now=available_now)


def topic_landing_stream(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, landed_path: str | None = None) -> DataFrame:
    """Land topic records continuously into the typed table."""
    landed_path = landed_path or new_work_path(spark, "landing_stream")
    _run(start_topic_landing(stream_table(spark, folder, RECORD_TABLE), landed_path, topic, available_now=True))
    return landed_messages(spark, landed_path)


# ------------------------------------------------------------ arrival clock


class ArrivalBatch:
    """``foreachBatch`` function that totals a micro-batch by arrival window.

    Totals by arrival add up, so a batch writes only its own sums, to
    ``<out>/partial_totals/batch_id=N``, and readers add them. No window is kept in
    memory between batches and none is ever too late. A replayed batch replaces its folders.
    """

    def __init__(self, out_path: str, split, processing_clock: bool = False):
        self.out_path = out_path
        self.split = split
        self.processing_clock = processing_clock

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.split(batch).persist(StorageLevel.MEMORY_AND_DISK)
        clock = F.current_timestamp() if self.processing_clock else F.col("record_time")
        # Micro-batch plans run without adaptive execution, so the few sums are narrowed here.
        sums = TR.window_totals(TR.arrival_windows(rows.where(F.col("reason").isNull()), clock)).coalesce(batch.sparkSession.sparkContext.defaultParallelism)
        bad = rows.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
        for name, part in (("partial_totals", sums), ("quarantine", bad)):
            part.write.mode("overwrite").parquet(os.path.join(self.out_path, name, f"batch_id={batch_id}"))
        rows.unpersist()


def start_arrival_totals(
    stream: DataFrame,
    out_path: str,
    *,
    topic: str = DEFAULT_TOPIC,
    processing_clock: bool = False,
    available_now: bool = False,
    processing_time: str | None = None,
    landed: bool = False,
) -> StreamingQuery:
    """Start the arrival-clock totals, with a quarantine beside them.

    ``stream`` holds topic records, or with ``landed`` the typed messages a
    landing job already decoded (``landed_messages`` columns); then nothing is
    decoded again and the quarantine holds only rows with an unusable time or
    address, the landing job having set undecodable records aside.

    With ``processing_clock`` the window is that of the processing time of the
    micro-batch; otherwise that of the record's own timestamp (its arrival at
    the broker). ``current_totals`` reads the result.
    """
    handler = ArrivalBatch(out_path, split_landed(topic) if landed else split_records(topic), processing_clock)
    return start_batches(stream, handler, out_path, available_now=available_now, processing_time=processing_time)


def current_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The total of every pair an arrival-clock stream has met so far."""
    sums = read_written(spark, os.path.join(out_path, "partial_totals"), "sourceIp string, window string, size double, batch_id bigint")
    return sums.groupBy("sourceIp", "window").agg(F.sum("size").alias("size"))


def run_arrival_traffic_job(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, out_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Total the topic by record arrival time in checkpointed batches, and upsert the totals into the
    totals table. Returns the new totals and the table after the upsert."""
    out_path = out_path or new_work_path(spark, "arrival_traffic_job")
    stream = stream_table(spark, folder, RECORD_TABLE, max_files_per_trigger=FILES_PER_BATCH)
    _run(start_arrival_totals(stream, out_path, topic=topic, available_now=True))
    totals = staged(current_totals(spark, out_path), "arrival_totals")
    table = upsert_days(read_table(spark, folder, TOTALS_TABLE), totals, os.path.join(new_work_path(spark, "arrival_upsert"), TOTALS_TABLE))
    return totals, table


def arrival_traffic_job(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, out_path: str | None = None) -> DataFrame:
    """Checkpointed totals per prefix and 10 s window of record arrival time."""
    return run_arrival_traffic_job(spark, folder, topic, out_path)[0]


def arrival_traffic_stream(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, out_path: str | None = None) -> DataFrame:
    """Live totals per prefix over 10 s windows of processing time."""
    out_path = out_path or new_work_path(spark, "arrival_traffic_stream")
    _run(start_arrival_totals(stream_table(spark, folder, RECORD_TABLE, max_files_per_trigger=FILES_PER_BATCH), out_path, topic=topic, processing_clock=True, available_now=True))
    return current_totals(spark, out_path)
