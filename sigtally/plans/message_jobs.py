"""Jobs over decoded messages (table ``s11_messages``).

``arrival_seq`` identifies a message; arrival order is ``(arrival_time,
arrival_seq)``. Every job reads only the columns it needs, so the Parquet scan
prunes the wide optional fields (``user_location`` can run to kilobytes).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import label_ms, window_end_ms
from ..functions.wire import encode_message
from ..operators import exchanges as X
from ..operators import traffic as TR
from ..operators.late import late_audit, mark_late
from ..operators.topic import to_records
from ..schema import DEFAULT_TOPIC, DELAY_MS, FIELD_NAMES, WINDOW_MS
from ..session import new_work_path
from ..sources.tables import read_table

MESSAGE_TABLE = "s11_messages"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGE_TABLE)


def event_totals(messages: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Totals per prefix and event-time window of any message table."""
    return TR.window_totals(TR.valid_traffic(TR.project_traffic(messages, width_ms=width_ms)))


def arrival_totals(messages: DataFrame, arrival_ms: Column, width_ms: int = WINDOW_MS) -> DataFrame:
    """Totals per prefix and window of arrival (epoch ms); nothing dropped."""
    usable = TR.valid_traffic(TR.project_traffic(messages.withColumn("_arrival_ms", arrival_ms), keep=("_arrival_ms",)))
    return TR.window_totals(usable.withColumn("end_ms", window_end_ms(F.col("_arrival_ms"), width_ms)))


def replay_marked(messages: DataFrame, order: list[str], width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Usable rows of a message table with ``late`` set by the watermark rule,
    arrival order being the columns ``order`` (equal keys are simultaneous)."""
    valid = TR.valid_traffic(TR.project_traffic(messages, keep=tuple(order), width_ms=width_ms))
    return mark_late(valid, list(order), width_ms=width_ms, delay_ms=delay_ms)


def replay_totals(messages: DataFrame, order: list[str], width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Totals of the rows kept when replaying a message table in arrival order."""
    return TR.window_totals(replay_marked(messages, order, width_ms, delay_ms).where(~F.col("late")))


def traffic_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Each message reduced to prefix, event time, window label and size."""
    projected = TR.project_traffic(_messages(spark, folder), keep=("arrival_seq",))
    return projected.select(
        "arrival_seq", "prefix", "event_time",
        F.when(F.col("event_time").isNotNull(), label_ms(F.col("end_ms"))).alias("window"), "size",
    )


def prefix_traffic_messages(spark: SparkSession, folder: str, width_ms: int = WINDOW_MS) -> DataFrame:
    """Batch totals per prefix and event-time window; nothing dropped."""
    return event_totals(_messages(spark, folder), width_ms)


def prefix_traffic_by_width(spark: SparkSession, folder: str, width_ms: int = 60_000) -> DataFrame:
    """Totals per prefix over event-time windows of ``width_ms`` (one minute)."""
    return prefix_traffic_messages(spark, folder, width_ms=width_ms)


def message_counts_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Number of usable messages per prefix and 10 s event-time window."""
    return TR.window_counts(TR.valid_traffic(TR.project_traffic(_messages(spark, folder))))


def message_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the totals cannot use, counted by reason."""
    return TR.reason_counts(TR.project_traffic(_messages(spark, folder)))


def arrival_traffic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per prefix and 10 s window of arrival time; nothing dropped."""
    projected = TR.project_traffic(_messages(spark, folder), keep=("arrival_time",))
    return TR.window_totals(TR.arrival_windows(TR.valid_traffic(projected), F.col("arrival_time")))


def _marked(spark: SparkSession, folder: str, width_ms: int, delay_ms: int) -> DataFrame:
    return replay_marked(_messages(spark, folder), ["arrival_time", "arrival_seq"], width_ms, delay_ms)


def late_replay_messages(
    spark: SparkSession, folder: str, width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS
) -> DataFrame:
    """Totals of the rows an event-time stream would keep, replayed in arrival
    order with a ``delay_ms`` watermark: rows of already-closed windows drop."""
    return TR.window_totals(_marked(spark, folder, width_ms, delay_ms).where(~F.col("late")))


def late_drop_audit(spark: SparkSession, folder: str, width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Per prefix and window, rows and size kept and dropped by the watermark."""
    return late_audit(_marked(spark, folder, width_ms, delay_ms))


def late_rows_messages(spark: SparkSession, folder: str, width_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """The late-data side output: every usable message the watermark drops,
    with the window it missed, so dropped traffic can be audited row by row."""
    marked = _marked(spark, folder, width_ms, delay_ms).where(F.col("late"))
    return marked.select(
        "arrival_seq", "arrival_time", F.col("prefix").alias("sourceIp"), label_ms(F.col("end_ms")).alias("window"),
        "event_time", "size",
    )


def window_message_types(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and traffic per prefix, 10 s event-time window and message type."""
    return TR.type_counts(TR.valid_traffic(TR.project_traffic(_messages(spark, folder), keep=("message_type",))))


def deduplicated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The copy of each message that arrived first, and how many ``copies`` were landed. Copies
    are equal in all thirteen fields; NULLs and NaNs compare equal."""
    first = F.min(F.struct("arrival_time", "arrival_seq", "size")).alias("first")
    found = _messages(spark, folder).groupBy(*FIELD_NAMES).agg(first, F.count(F.lit(1)).alias("copies"))
    # Equal sizes can be written as 0.0 and -0.0; the first copy's own is kept.
    fields = [F.col("first.size") if name == "size" else F.col(name) for name in FIELD_NAMES]
    return found.select("first.arrival_seq", "first.arrival_time", *fields, "copies")


def request_response_pairs(spark: SparkSession, folder: str, bound_ms: int = X.BOUND_MS) -> DataFrame:
    """Each response with the latest request that it answers, and the delay between them."""
    return X.answered_pairs(X.signalling_steps(_messages(spark, folder)), bound_ms)


def procedure_report(spark: SparkSession, folder: str, bound_ms: int = X.BOUND_MS) -> DataFrame:
    """Requests sent, answered and accepted per procedure and window, and their 95th
    percentile delay: a falling share or a rising delay shows a failing node."""
    return X.service_report(X.request_outcomes(X.signalling_steps(_messages(spark, folder)), bound_ms))


def wire_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's protobuf wire bytes and their length."""
    encoded = _messages(spark, folder).select("arrival_seq", encode_message().alias("value"))
    return encoded.select("arrival_seq", "value", F.octet_length("value").alias("encoded_length"))


def messages_to_topic(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every message as a keyed record on partition 0 of ``topic``, unvalidated,
    written to a topic table (``sources.topic.write_kafka`` publishes the same
    records to a broker)."""
    records = to_records(_messages(spark, folder).select("arrival_seq", *FIELD_NAMES), topic, 0, keep=("arrival_seq",))
    path = os.path.join(new_work_path(spark, "topic"), "records")
    records.write.parquet(path)
    return spark.read.parquet(path)


# DuckDB SQL stating what the jobs above return, used by the tests.
# A usable row has an event time of exactly 'yyyy/MM/dd HH:mm:ss.SSS' naming a
# real instant and a source address with at least two dot-separated parts.
_USABLE_MESSAGES_SQL = r"""
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
              THEN epoch_ms(try_strptime("timestamp", '%Y/%m/%d %H:%M:%S.%g')) END AS event_ms,
         CASE WHEN regexp_matches(source_ip, '^[^.]*[.]+[^.]')
              THEN split_part(source_ip, '.', 1) || '.' || split_part(source_ip, '.', 2) END AS prefix
  FROM s11_messages),
usable AS (
  SELECT *, event_ms - event_ms % {width} + {width} AS end_ms
  FROM parsed WHERE event_ms IS NOT NULL AND prefix IS NOT NULL)
"""

_LABEL_SQL = "strftime(make_timestamp(end_ms * 1000), '%Y-%m-%d %H:%M:%S.%g')"

PREFIX_TRAFFIC_MESSAGES_SQL = (
    _USABLE_MESSAGES_SQL.replace("{width}", "10000")
    + f'SELECT prefix AS "sourceIp", {_LABEL_SQL} AS "window", sum(size) AS size FROM usable GROUP BY prefix, end_ms'
)

PREFIX_TRAFFIC_BY_MINUTE_SQL = (
    _USABLE_MESSAGES_SQL.replace("{width}", "60000")
    + f'SELECT prefix AS "sourceIp", {_LABEL_SQL} AS "window", sum(size) AS size FROM usable GROUP BY prefix, end_ms'
)

MESSAGE_COUNTS_BY_WINDOW_SQL = (
    _USABLE_MESSAGES_SQL.replace("{width}", "10000")
    + f'SELECT prefix AS "sourceIp", {_LABEL_SQL} AS "window", count(*) AS messages FROM usable GROUP BY prefix, end_ms'
)

MESSAGE_VALIDATION_ERRORS_SQL = _USABLE_MESSAGES_SQL.replace("{width}", "10000") + """
SELECT reason, count(*) AS "rows" FROM (
  SELECT CASE WHEN event_ms IS NULL THEN 'bad_timestamp' WHEN prefix IS NULL THEN 'bad_source_ip' END AS reason
  FROM parsed) WHERE reason IS NOT NULL GROUP BY reason
"""

ARRIVAL_TRAFFIC_MESSAGES_SQL = _USABLE_MESSAGES_SQL.replace("{width}", "10000") + """
SELECT prefix AS "sourceIp",
       strftime(make_timestamp((epoch_ms(arrival_time) - epoch_ms(arrival_time) % 10000 + 10000) * 1000),
                '%Y-%m-%d %H:%M:%S.%g') AS "window",
       sum(size) AS size
FROM usable GROUP BY 1, 2
"""

_REPLAYED_SQL = _USABLE_MESSAGES_SQL.replace("{width}", "10000") + """,
replayed AS (
  SELECT *, end_ms <= coalesce(max(event_ms) OVER (ORDER BY arrival_time, arrival_seq
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1e18) - 5000 AS late
  FROM usable)
"""

LATE_REPLAY_MESSAGES_SQL = _REPLAYED_SQL + f"""
SELECT prefix AS "sourceIp", {_LABEL_SQL} AS "window", sum(size) AS size
FROM replayed WHERE NOT late GROUP BY prefix, end_ms
"""

LATE_DROP_AUDIT_SQL = _REPLAYED_SQL + f"""
SELECT prefix AS "sourceIp", {_LABEL_SQL} AS "window",
       count(*) FILTER (WHERE NOT late) AS kept_rows,
       sum(CASE WHEN NOT late THEN size ELSE 0.0 END) AS kept_size,
       count(*) FILTER (WHERE late) AS dropped_rows,
       sum(CASE WHEN late THEN size ELSE 0.0 END) AS dropped_size
FROM replayed GROUP BY prefix, end_ms
"""

TRAFFIC_PROJECTION_SQL = r"""
WITH parsed AS (
  SELECT arrival_seq, size,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
              THEN epoch_ms(try_strptime("timestamp", '%Y/%m/%d %H:%M:%S.%g')) END AS event_ms,
         CASE WHEN regexp_matches(source_ip, '^[^.]*[.]+[^.]')
              THEN split_part(source_ip, '.', 1) || '.' || split_part(source_ip, '.', 2) END AS prefix
  FROM s11_messages)
SELECT arrival_seq, prefix, make_timestamp(event_ms * 1000) AS event_time,
       strftime(make_timestamp((event_ms - event_ms % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS "window",
       size
FROM parsed
"""

LATE_ROWS_MESSAGES_SQL = _REPLAYED_SQL + f"""
SELECT arrival_seq, arrival_time, prefix AS "sourceIp", {_LABEL_SQL} AS "window",
       make_timestamp(event_ms * 1000) AS event_time, size
FROM replayed WHERE late
"""

WINDOW_MESSAGE_TYPES_SQL = _USABLE_MESSAGES_SQL.replace("{width}", "10000") + f"""
SELECT prefix AS "sourceIp", {_LABEL_SQL} AS "window", message_type, count(*) AS messages, sum(size) AS size
FROM usable GROUP BY prefix, end_ms, message_type
"""

DEDUPLICATED_MESSAGES_SQL = f"""
SELECT arrival_seq, arrival_time, {", ".join(f'"{name}"' for name in FIELD_NAMES)}, copies
FROM (SELECT *, count(*) OVER (PARTITION BY {", ".join(f'"{name}"' for name in FIELD_NAMES)}) AS copies,
             row_number() OVER (PARTITION BY {", ".join(f'"{name}"' for name in FIELD_NAMES)}
                                ORDER BY arrival_time, arrival_seq) AS place
      FROM s11_messages)
WHERE place = 1
"""

_MATCHED_SQL = _USABLE_MESSAGES_SQL.replace("{width}", "10000") + r""",
requests AS (SELECT *, left(message_type, -8) AS procedure, event_ms - event_ms % 10000 + 10000 AS window_ms
             FROM parsed WHERE event_ms IS NOT NULL AND suffix(message_type, ' Request')),
responses AS (SELECT *, left(message_type, -9) AS procedure
              FROM parsed WHERE event_ms IS NOT NULL AND suffix(message_type, ' Response')),
matched AS (
  SELECT q.arrival_seq AS request_seq, a.arrival_seq AS response_seq, q.procedure, q.sequence_number,
         q.source_ip AS requester, q.dest_ip AS responder, a.cause, a.event_ms - q.event_ms AS delay_ms
  FROM requests q JOIN responses a
    ON q.procedure = a.procedure AND q.sequence_number = a.sequence_number
   AND q.source_ip = a.dest_ip AND q.dest_ip = a.source_ip AND a.event_ms - q.event_ms BETWEEN 0 AND 10000)
"""

REQUEST_RESPONSE_PAIRS_SQL = _MATCHED_SQL + """
SELECT response_seq, request_seq, procedure, sequence_number, requester, responder, cause, delay_ms
FROM matched QUALIFY row_number() OVER (PARTITION BY response_seq ORDER BY delay_ms, request_seq DESC) = 1
"""

PROCEDURE_REPORT_SQL = _MATCHED_SQL + """,
outcomes AS (SELECT request_seq, min(delay_ms) AS delay_ms, bool_or(lower(trim(coalesce(cause, ''))) = 'request accepted') AS accepted
             FROM matched GROUP BY request_seq)
SELECT strftime(make_timestamp(window_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS "window", procedure, count(*) AS requests,
       count(delay_ms) AS answered, count(*) FILTER (WHERE accepted) AS accepted, quantile_disc(delay_ms, 0.95) AS p95_delay_ms
FROM requests LEFT JOIN outcomes ON request_seq = arrival_seq GROUP BY window_ms, procedure
"""
