"""Jobs over topic records (table ``s11_topic_records``, Kafka's columns).

Arrival order of records is ``(timestamp, partition, offset)``. Decoding runs
in an Arrow-batched Python UDF, so jobs that use decoded rows more than once
write a narrow staged table once (``stage_traffic``) and read it back rather
than decode twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..operators import topic as TP
from ..operators import traffic as TR
from ..operators.landing import unlanded
from ..operators.late import mark_late
from ..operators.positions import POSITIONS, commit_positions, latest_positions, new_records, next_positions, unread_records, until_positions
from ..operators.ranges import RANGES, unread
from ..operators.sink import reconcile_totals, upsert_days
from ..schema import DEFAULT_TOPIC, DELAY_MS, FIELD_NAMES, MESSAGE_FIELDS, WINDOW_MS
from ..session import new_work_path, staged
from ..sources.tables import read_table, read_written

RECORD_TABLE = "s11_topic_records"
TOTALS_TABLE = "sum_ip_message"
POSITIONS_TABLE = "read_positions"
DEFAULT_GROUP = "s11-traffic"


#: All that totals need of a message.
TRAFFIC_FIELDS = ["timestamp", "source_ip", "size"]


def decoded_topic(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, names: list[str] = FIELD_NAMES) -> DataFrame:
    """Records of ``topic`` with their decoded fields ``names`` and decode ``error``."""
    return TP.decode_records(TP.of_topic(read_table(spark, folder, RECORD_TABLE), topic), names)


def topic_decode(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decodable records of ``topic`` with their thirteen fields; undecodable
    ones are set aside in a quarantine beside them (one decode, one write)."""
    landed_path = new_work_path(spark, "decoded")
    land_into(spark, TP.of_topic(read_table(spark, folder, RECORD_TABLE), topic), landed_path)
    return landed_messages(spark, landed_path)


def topic_decode_errors(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Undecodable records of ``topic`` with a reason."""
    return TP.decode_errors(decoded_topic(spark, folder, topic))


def topic_decode_strict(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded records; the job fails at the first undecodable one."""
    return TP.fail_on_undecodable(decoded_topic(spark, folder, topic))


def prefix_traffic_topic(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Totals per prefix and 10 s event-time window over all usable records."""
    messages = TP.decoded_messages(decoded_topic(spark, folder, topic, TRAFFIC_FIELDS))
    return TR.window_totals(TR.valid_traffic(TR.project_traffic(messages)))


def traffic_rows(decoded: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Usable decoded records as traffic rows keyed by arrival order."""
    messages = TP.decoded_messages(decoded)
    projected = TR.project_traffic(messages, keep=tuple(RECORD_ORDER), width_ms=width_ms)
    return TR.valid_traffic(projected)


RECORD_ORDER = ["record_time", "partition", "offset"]


def traffic_or_reason(decoded: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Every decoded record as a narrow traffic row: ``topic, partition, offset, record_time,
    prefix, event_ms, end_ms, size, reason``. ``reason`` is NULL for usable rows, else
    ``malformed``, ``missing_field``, ``bad_timestamp`` or ``bad_source_ip``."""
    projected = TR.project_traffic(decoded, keep=("topic", *RECORD_ORDER, "error"), width_ms=width_ms)
    return projected.select("topic", *RECORD_ORDER, "prefix", "event_ms", "end_ms", "size", F.coalesce("error", "reason").alias("reason"))


def stage_traffic(decoded: DataFrame, path: str, width_ms: int = WINDOW_MS) -> DataFrame:
    """Write every record of ``decoded`` once, as a narrow traffic row
    (``traffic_or_reason``), to the table at ``path`` and return that table.

    Later passes (quarantine, the late rule's two passes) read this table, so
    records are decoded once, and lineage is cut at a reliable store rather
    than held in executor memory. ``path`` must not exist yet.
    """
    traffic_or_reason(decoded, width_ms).write.parquet(path)
    return decoded.sparkSession.read.parquet(path)


def late_filtered_totals(rows: DataFrame, *, width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Totals of usable traffic rows after the arrival-order late-row rule."""
    marked = mark_late(rows, RECORD_ORDER, width_ms=width_ms, delay_ms=delay_ms)
    return TR.window_totals(marked.where(~F.col("late")))


def event_time_totals(decoded: DataFrame, *, width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """The flagship totals: per prefix and event-time window, keeping only rows
    whose window was still open (``delay_ms`` watermark) when they arrived."""
    staged = stage_traffic(decoded, new_work_path(decoded.sparkSession, "traffic_rows"), width_ms)
    return late_filtered_totals(staged.where(F.col("reason").isNull()), width_ms=width_ms, delay_ms=delay_ms)


def _stage_and_total(decoded: DataFrame, out: str, width_ms: int, delay_ms: int) -> DataFrame:
    """Quarantine the unusable records of ``decoded`` and total the others without late
    rows. Writes ``quarantine`` and ``totals`` below ``out`` and returns the totals."""
    staged = stage_traffic(decoded, os.path.join(out, "traffic_rows"), width_ms)
    staged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason").write.parquet(
        os.path.join(out, "quarantine")
    )
    totals = late_filtered_totals(staged.where(F.col("reason").isNull()), width_ms=width_ms, delay_ms=delay_ms)
    totals.write.parquet(os.path.join(out, "totals"))
    return decoded.sparkSession.read.schema(totals.schema).parquet(os.path.join(out, "totals"))


def run_traffic_job(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS
) -> tuple[DataFrame, DataFrame]:
    """Flagship job: decode the topic, quarantine bad records, drop late rows,
    total per prefix and window and upsert the totals into the totals table.
    Returns the new totals and the totals table after the upsert."""
    out = new_work_path(spark, "traffic_job")
    totals = _stage_and_total(decoded_topic(spark, folder, topic, TRAFFIC_FIELDS), out, width_ms, delay_ms)
    return totals, upsert_days(read_table(spark, folder, TOTALS_TABLE), totals, os.path.join(out, TOTALS_TABLE))


def traffic_job(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS
) -> DataFrame:
    """The new totals of the flagship job."""
    return run_traffic_job(spark, folder, topic, width_ms, delay_ms)[0]


def traffic_job_upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """The totals table as the flagship job leaves it."""
    return run_traffic_job(spark, folder)[1]


def traffic_job_new_records(
    spark: SparkSession, folder: str, group_id: str = DEFAULT_GROUP, topic: str = DEFAULT_TOPIC, out: str | None = None
) -> DataFrame:
    """The flagship totals over the records that the group hasn't read yet.

    ``out`` keeps the totals table, which starts with the rows of the one in ``folder``, and the
    positions stored since. Each run inserts its totals in a folder named for the number of offsets
    read before it, and then stores the new positions. A run that stopped in between is repeated and
    replaces its own rows; one that finds no new records inserts none. A caller that runs the job
    again passes the same ``out``.
    """
    out = out or new_work_path(spark, "traffic_job_new_records")
    records, table = read_table(spark, folder, RECORD_TABLE), os.path.join(out, TOTALS_TABLE)
    stored = read_written(spark, os.path.join(out, POSITIONS_TABLE), POSITIONS)
    positions = latest_positions(read_table(spark, folder, POSITIONS_TABLE), stored)
    read_table(spark, folder, TOTALS_TABLE).select("sourceIp", "window", "size").write.mode("ignore").parquet(os.path.join(table, "read_before=-1"))
    # Fixed before the totals, so records that arrive meanwhile wait for the next run.
    updated = staged(next_positions(records, positions, group_id, topic), "next_positions")
    fresh = until_positions(new_records(records, positions, group_id, topic), updated).withColumnRenamed("record_time", "timestamp")
    totals = _stage_and_total(TP.decode_records(fresh, TRAFFIC_FIELDS), new_work_path(spark, "new_records"), WINDOW_MS, DELAY_MS)
    if not totals.isEmpty():
        before = positions.where((F.col("group_id") == group_id) & (F.col("topic") == topic)).agg(F.coalesce(F.sum("next_offset"), F.lit(0))).first()[0]
        totals.write.mode("overwrite").parquet(os.path.join(table, f"read_before={before}"))
    updated.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(os.path.join(out, POSITIONS_TABLE))
    return totals


def totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals against those recomputed from the topic: what is missing, outdated or
    stored without records behind it."""
    totals = event_time_totals(decoded_topic(spark, folder, names=TRAFFIC_FIELDS))
    return reconcile_totals(read_table(spark, folder, TOTALS_TABLE), totals)


def topic_partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many records of each partition every consumer group has yet to read."""
    return unread_records(read_table(spark, folder, RECORD_TABLE), read_table(spark, folder, POSITIONS_TABLE))


def traffic_job_strict(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The flagship totals, but the job fails at the first undecodable record,
    bad event time or bad address instead of setting it aside."""
    messages = TP.fail_on_undecodable(decoded_topic(spark, folder, topic, TRAFFIC_FIELDS))
    projected = TR.project_traffic(messages, keep=RECORD_ORDER)
    ident = F.concat_ws("@", F.col("partition").cast("string"), F.col("offset").cast("string"))
    path = new_work_path(spark, "traffic_rows_strict")
    TR.fail_on_unusable(projected, ident).select(*RECORD_ORDER, "prefix", "event_ms", "end_ms", "size").write.parquet(path)
    return late_filtered_totals(spark.read.parquet(path))


def arrival_totals(decoded: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Totals per prefix and window of record arrival time; nothing dropped."""
    rows = traffic_rows(decoded, width_ms)
    return TR.window_totals(TR.arrival_windows(rows, F.col("record_time"), width_ms))


LANDED_COLUMNS = ["topic", "partition", "offset", "record_time", *FIELD_NAMES]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "value_length", "reason"]
LANDED_SCHEMA = ", ".join(
    ["topic string, partition int, offset bigint, record_time timestamp"]
    + [f"{f.name} {f.spark_type.simpleString()}" for f in MESSAGE_FIELDS]
    + ["value_length int, reason string, kind string"]
)
#: Where runs outside a stream land; a stream's batches count from 0.
BATCH_RUNS = -1


def topic_landing(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, landed_path: str | None = None) -> DataFrame:
    """Land decodable records into a typed table keyed by (topic, partition,
    offset), adding only records not landed before; undecodable records go to
    a quarantine beside it. Returns the landed table."""
    landed_path = landed_path or new_work_path(spark, "landed")
    land_into(spark, TP.of_topic(read_table(spark, folder, RECORD_TABLE), topic), landed_path)
    return landed_messages(spark, landed_path)


def land_into(spark: SparkSession, records: DataFrame, landed_path: str, batch_id: int | None = None) -> None:
    """Decode ``records`` (one topic, Kafka's columns) and append those not
    landed before to ``<landed_path>/records``, partitioned by ``batch_id`` and ``kind``:
    ``message`` rows form the typed table, ``quarantine`` rows the
    undecodable records with their reason.

    One decode and one write: both outcomes go out in the same job, so nothing
    is cached. The offset ranges that bound the overlap check come from the
    raw records, which needs no decoding. A stream gives its ``batch_id``: it reads each
    record once, so nothing landed earlier is read, and a replayed batch replaces its own rows.
    """
    decoded = TP.decode_records(records)
    tagged = decoded.select(
        "topic", "partition", "offset", "record_time", *FIELD_NAMES,
        F.coalesce(F.col("_len"), F.lit(0)).cast("int").alias("value_length"),
        F.col("error").alias("reason"),
        F.when(F.col("error").isNull(), F.lit("message")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    target = os.path.join(landed_path, "records", f"batch_id={BATCH_RUNS if batch_id is None else batch_id}")
    if batch_id is None:
        tagged = unlanded(tagged, _read_if_exists(spark, os.path.join(landed_path, "records")), ranges_of=records)
    tagged.write.mode("append" if batch_id is None else "overwrite").partitionBy("kind").parquet(target)


GAPS = "topic string, partition int, first_offset bigint, last_offset bigint, records bigint, landed bigint, undecodable bigint"


def fill_gaps(spark: SparkSession, records: DataFrame, ranges: DataFrame, out: str) -> DataFrame:
    """Land the ``records`` (one topic, Kafka's columns) whose offsets are in none of ``ranges``, nor
    in those that earlier runs stored in ``out``.

    Records go to the landing folder ``out``, and then the ranges read to ``<out>/read_ranges``. A
    run that stopped in between finds its records landed and doesn't land them again. Returns a row
    for each gap: its records, and how many of them could be decoded.
    """
    stored = os.path.join(out, "read_ranges")
    ranges = staged(ranges.select(*_names(RANGES)).unionByName(read_written(spark, stored, RANGES)), "ranges")
    missing = staged(unread(records, ranges), "missing")
    land_into(spark, missing.drop("gap"), out)
    # What an interrupted run had landed counts too.
    landed = _read_if_exists(spark, os.path.join(out, "records")).select("topic", "partition", "offset", "kind")
    found = unread(landed, ranges).groupBy("topic", "partition", "gap").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records"),
        F.count_if(F.col("kind") == "message").alias("landed"), F.count_if(F.col("kind") != "message").alias("undecodable"),
    )
    found = staged(found.select(*_names(GAPS)), "gaps")
    found.select(*_names(RANGES)).write.mode("append").parquet(stored)
    return found


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def landed_messages(spark: SparkSession, landed_path: str) -> DataFrame:
    """The typed table of a landing folder."""
    records = read_written(spark, os.path.join(landed_path, "records"), LANDED_SCHEMA)
    return records.where(F.col("kind") == "message").select(*LANDED_COLUMNS)


def landed_quarantine(spark: SparkSession, landed_path: str) -> DataFrame:
    """The undecodable records of a landing folder, with their reason."""
    records = read_written(spark, os.path.join(landed_path, "records"), LANDED_SCHEMA)
    return records.where(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def incremental_topic_read(
    spark: SparkSession, folder: str, group_id: str = DEFAULT_GROUP, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Records of ``topic`` the consumer group has not processed yet."""
    return new_records(read_table(spark, folder, RECORD_TABLE), read_table(spark, folder, POSITIONS_TABLE), group_id, topic)


def next_read_positions(
    spark: SparkSession, folder: str, group_id: str = DEFAULT_GROUP, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """The positions the group commits after reading the new records; the
    updated position table is written beside the job's other outputs."""
    records = read_table(spark, folder, RECORD_TABLE)
    positions = read_table(spark, folder, POSITIONS_TABLE)
    updated = next_positions(records, positions, group_id, topic)
    out = new_work_path(spark, "read_positions")
    updated.write.parquet(os.path.join(out, "next"))
    updated = spark.read.parquet(os.path.join(out, "next"))
    commit_positions(positions, updated).write.parquet(os.path.join(out, POSITIONS_TABLE))
    return updated


# DuckDB SQL stating what the position jobs return, used by the tests.
INCREMENTAL_TOPIC_READ_SQL = """
SELECT r.key, r.value, r.topic, r.partition, r.offset, r.timestamp AS record_time
FROM s11_topic_records r
LEFT JOIN (SELECT * FROM read_positions WHERE group_id = 's11-traffic' AND topic = 'probe.gtpv2.s11') p
  ON p.partition = r.partition
WHERE r.topic = 'probe.gtpv2.s11' AND (p.next_offset IS NULL OR r.offset >= p.next_offset)
"""

NEXT_READ_POSITIONS_SQL = """
WITH p AS (SELECT partition, next_offset FROM read_positions
           WHERE group_id = 's11-traffic' AND topic = 'probe.gtpv2.s11'),
n AS (SELECT r.partition, max(r.offset) + 1 AS read_to
      FROM s11_topic_records r LEFT JOIN p ON p.partition = r.partition
      WHERE r.topic = 'probe.gtpv2.s11' AND (p.next_offset IS NULL OR r.offset >= p.next_offset)
      GROUP BY r.partition)
SELECT 's11-traffic' AS group_id, 'probe.gtpv2.s11' AS topic, coalesce(n.partition, p.partition) AS partition,
       coalesce(n.read_to, p.next_offset) AS next_offset
FROM n FULL OUTER JOIN p ON n.partition = p.partition
"""

TOPIC_PARTITION_LAG_SQL = """
WITH places AS (
  SELECT DISTINCT g.group_id, g.topic, r.partition
  FROM (SELECT DISTINCT group_id, topic FROM read_positions) g JOIN s11_topic_records r ON r.topic = g.topic
  UNION SELECT group_id, topic, partition FROM read_positions)
SELECT s.group_id, s.topic, s.partition, any_value(p.next_offset) AS next_offset, max(r.offset) AS newest_offset,
       count(r.offset) FILTER (WHERE p.next_offset IS NULL OR r.offset >= p.next_offset) AS unread
FROM places s
LEFT JOIN (SELECT group_id, topic, partition, max(next_offset) AS next_offset FROM read_positions GROUP BY ALL) p
  ON p.group_id = s.group_id AND p.topic = s.topic AND p.partition = s.partition
LEFT JOIN s11_topic_records r ON r.topic = s.topic AND r.partition = s.partition
GROUP BY s.group_id, s.topic, s.partition
"""
