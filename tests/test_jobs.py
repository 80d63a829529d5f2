"""Jobs over whole test tables, checked against DuckDB SQL or row-at-a-time
rules, on the small scale and on the table copy with odd rows."""

import math

import duckdb
import pyarrow.parquet as pq
import pytest

from sigtally.plans import message_jobs, sink_jobs, topic_jobs

from . import row_rules as R
from .conftest import as_set, data

FOLDERS = ["sf0.001", "odd"]
TABLES = ["s11_messages", "s11_topic_records", "s11_log_lines", "sum_ip_message", "read_positions"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data(folder)}/{t}.parquet'")
    return con


SQL_JOBS = [
    ("prefix_traffic_messages", message_jobs.prefix_traffic_messages, message_jobs.PREFIX_TRAFFIC_MESSAGES_SQL),
    ("prefix_traffic_by_width", message_jobs.prefix_traffic_by_width, message_jobs.PREFIX_TRAFFIC_BY_MINUTE_SQL),
    ("message_counts_by_window", message_jobs.message_counts_by_window, message_jobs.MESSAGE_COUNTS_BY_WINDOW_SQL),
    ("message_validation_errors", message_jobs.message_validation_errors, message_jobs.MESSAGE_VALIDATION_ERRORS_SQL),
    ("arrival_traffic_messages", message_jobs.arrival_traffic_messages, message_jobs.ARRIVAL_TRAFFIC_MESSAGES_SQL),
    ("late_replay_messages", message_jobs.late_replay_messages, message_jobs.LATE_REPLAY_MESSAGES_SQL),
    ("late_drop_audit", message_jobs.late_drop_audit, message_jobs.LATE_DROP_AUDIT_SQL),
    ("late_rows_messages", message_jobs.late_rows_messages, message_jobs.LATE_ROWS_MESSAGES_SQL),
    ("sink_distinct", sink_jobs.sink_distinct, sink_jobs.SINK_DISTINCT_SQL),
    ("sink_conflicts", sink_jobs.sink_conflicts, sink_jobs.SINK_CONFLICTS_SQL),
    ("incremental_topic_read", topic_jobs.incremental_topic_read, topic_jobs.INCREMENTAL_TOPIC_READ_SQL),
    ("next_read_positions", topic_jobs.next_read_positions, topic_jobs.NEXT_READ_POSITIONS_SQL),
    ("window_message_types", message_jobs.window_message_types, message_jobs.WINDOW_MESSAGE_TYPES_SQL),
    ("deduplicated_messages", message_jobs.deduplicated_messages, message_jobs.DEDUPLICATED_MESSAGES_SQL),
    ("request_response_pairs", message_jobs.request_response_pairs, message_jobs.REQUEST_RESPONSE_PAIRS_SQL),
    ("procedure_report", message_jobs.procedure_report, message_jobs.PROCEDURE_REPORT_SQL),
    ("topic_partition_lag", topic_jobs.topic_partition_lag, topic_jobs.TOPIC_PARTITION_LAG_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name, job, sql", SQL_JOBS, ids=[j[0] for j in SQL_JOBS])
def test_job_matches_sql(spark, folder, name, job, sql):
    got = as_set(job(spark, data(folder)).collect())
    expected = as_set(duck(folder).execute(sql).fetchall())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_traffic_projection_matches_sql(spark, folder):
    rows = message_jobs.traffic_projection(spark, data(folder)).collect()
    got = as_set((r.arrival_seq, r.prefix, r.event_time.replace(tzinfo=None) if r.event_time else None, r.window, r.size) for r in rows)
    expected = as_set(duck(folder).execute(message_jobs.TRAFFIC_PROJECTION_SQL).fetchall())
    assert got == expected


def _log_rows(folder):
    return pq.read_table(f"{data(folder)}/s11_log_lines.parquet").to_pylist()


def _decoded_by_rows(folder):
    rows = [r for r in pq.read_table(f"{data(folder)}/s11_topic_records.parquet").to_pylist() if r["topic"] == "probe.gtpv2.s11"]
    return [(r, *R.decode(r["value"])) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_decode_matches_row_rules(spark, folder):
    names = [f[0] for f in R.FIELDS]
    good, bad = [], []
    for r, fields, err in _decoded_by_rows(folder):
        ident = (r["topic"], r["partition"], r["offset"])
        if err:
            bad.append((*ident, len(r["value"] or b""), err))
        else:
            good.append((*ident, r["timestamp"], *[fields[n] for n in names]))
    got = topic_jobs.topic_decode(spark, data(folder)).collect()
    assert as_set(got) == as_set(good)
    assert as_set(topic_jobs.topic_decode_errors(spark, data(folder)).collect()) == as_set(bad)


def _label(end_ms):
    import datetime

    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=end_ms)).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def _prefix(ip):
    parts = ip.split(".")
    while parts and parts[-1] == "":
        parts.pop()
    return parts[0] + "." + parts[1] if len(parts) >= 2 else None


def _event_ms(text):
    import datetime
    import re

    if not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}", text):
        return None
    try:
        t = datetime.datetime.strptime(text, "%Y/%m/%d %H:%M:%S.%f")
    except ValueError:
        return None
    return (t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(milliseconds=1)


def flagship_by_rows(folder, drop_late=True, unread=lambda r: True):
    """Replay the topic's ``unread`` records in arrival order, one at a time."""
    rows = []
    for r, fields, err in _decoded_by_rows(folder):
        if err or not unread(r):
            continue
        ms, prefix = _event_ms(fields["timestamp"]), _prefix(fields["source_ip"])
        if ms is None or prefix is None:
            continue
        rows.append(((r["timestamp"], r["partition"], r["offset"]), ms, prefix, fields["size"]))
    rows.sort(key=lambda x: x[0])
    totals, seen_before, i = {}, None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        for _k, ms, prefix, size in rows[i:j]:
            end = ms - ms % 10000 + 10000
            if drop_late and seen_before is not None and end <= seen_before - 5000:
                continue
            totals[(prefix, _label(end))] = totals.get((prefix, _label(end)), 0.0) + size
        top = max(r[1] for r in rows[i:j])
        seen_before = top if seen_before is None else max(seen_before, top)
        i = j
    return totals, seen_before


def _close(a, b):
    return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_traffic_job_matches_replay(spark, folder):
    expected, _ = flagship_by_rows(folder)
    got = {(r[0], r[1]): r[2] for r in topic_jobs.traffic_job(spark, data(folder)).collect()}
    assert got.keys() == expected.keys()
    assert all(_close(got[k], expected[k]) for k in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_prefix_traffic_topic_matches_replay(spark, folder):
    expected, _ = flagship_by_rows(folder, drop_late=False)
    got = {(r[0], r[1]): r[2] for r in topic_jobs.prefix_traffic_topic(spark, data(folder)).collect()}
    assert got.keys() == expected.keys()
    assert all(_close(got[k], expected[k]) for k in got)


def test_strict_topic_jobs_fail(spark):
    with pytest.raises(Exception, match="undecodable record"):
        topic_jobs.topic_decode_strict(spark, data("sf0.001")).collect()
    with pytest.raises(Exception, match="undecodable record|unusable message"):
        topic_jobs.traffic_job_strict(spark, data("sf0.001")).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_sinks(spark, folder):
    target = pq.read_table(f"{data(folder)}/sum_ip_message.parquet").to_pylist()
    new, _ = flagship_by_rows(folder)
    appended = sink_jobs.sink_append(spark, data(folder)).collect()
    assert as_set(appended) == as_set([tuple(t.values()) for t in target] + [(*k, v) for k, v in new.items()])
    upserted = sink_jobs.sink_upsert(spark, data(folder)).collect()
    kept = [tuple(t.values()) for t in target if (t["sourceIp"], t["window"]) not in new]
    assert as_set(upserted) == as_set(kept + [(*k, v) for k, v in new.items()])


def test_merge_is_idempotent(spark):
    from sigtally.operators.sink import merge_totals

    target = spark.createDataFrame(
        [("10.1", "w1", 1.0), ("10.1", "w1", 2.0), ("10.2", "w1", 3.0), (None, "w1", 4.0), ("10.2", None, 5.0)],
        "sourceIp string, window string, size double",
    )
    new = spark.createDataFrame([("10.1", "w1", 9.0), ("10.3", "w2", 7.0)], "sourceIp string, window string, size double")
    once = merge_totals(target, new)
    twice = merge_totals(once, new)
    assert as_set(once.collect()) == as_set(twice.collect())
    assert as_set(once.collect()) == as_set(
        [("10.1", "w1", 9.0), ("10.2", "w1", 3.0), (None, "w1", 4.0), ("10.2", None, 5.0), ("10.3", "w2", 7.0)]
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_wire_encode_matches_row_rules(spark, folder):
    names = [f[0] for f in R.FIELDS]
    rows = pq.read_table(f"{data(folder)}/s11_messages.parquet").to_pylist()
    expected = [(r["arrival_seq"], R.encode({n: r[n] for n in names})) for r in rows]
    expected = [(a, v, len(v)) for a, v in expected]
    assert as_set(message_jobs.wire_encode(spark, data(folder)).collect()) == as_set(expected)


def test_messages_to_topic(spark):
    names = [f[0] for f in R.FIELDS]
    rows = pq.read_table(f"{data('sf0.001')}/s11_messages.parquet").to_pylist()
    expected = [
        (r["arrival_seq"], (r["sequence_number"] & 0xFFFFFFFF).to_bytes(4, "big"), R.encode({n: r[n] for n in names}),
         "probe.gtpv2.s11", 0)
        for r in rows
    ]
    assert as_set(message_jobs.messages_to_topic(spark, data("sf0.001")).collect()) == as_set(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_landing_adds_each_record_once(spark, folder, tmp_path):
    landed = str(tmp_path / "landed")
    first = topic_jobs.topic_landing(spark, data(folder), landed_path=landed).count()
    again = topic_jobs.topic_landing(spark, data(folder), landed_path=landed)
    expected = sum(1 for _r, _f, err in {(r["partition"], r["offset"]): (r, f, e) for r, f, e in _decoded_by_rows(folder)}.values() if not err)
    assert first == again.count() == expected
    assert again.dropDuplicates(["topic", "partition", "offset"]).count() == expected


def test_commit_positions_replaces_only_the_groups_rows(spark):
    import datetime

    from sigtally.operators.positions import commit_positions

    before = datetime.datetime(2025, 3, 10, 7, 0, 0)
    positions = spark.createDataFrame(
        [("s11-traffic", "probe.gtpv2.s11", 0, 10, before), ("s11-traffic", "probe.gtpv2.s11", 1, 5, before),
         ("s11-landing", "probe.gtpv2.s11", 0, 99, before)],
        "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp",
    )
    updated = spark.createDataFrame(
        [("s11-traffic", "probe.gtpv2.s11", 0, 42), ("s11-traffic", "probe.gtpv2.s11", 2, 7)],
        "group_id string, topic string, partition int, next_offset bigint",
    )
    after = {(r.group_id, r.partition): (r.next_offset, r.committed_at > before) for r in commit_positions(positions, updated).collect()}
    assert after == {
        ("s11-traffic", 0): (42, True),
        ("s11-traffic", 1): (5, False),
        ("s11-traffic", 2): (7, True),
        ("s11-landing", 0): (99, False),
    }
