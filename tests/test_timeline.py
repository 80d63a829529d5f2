"""A short timeline: one prefix, 10 s windows, 5 s allowed disorder.

Times and sizes are made up for the test, in arrival order. Line 5 arrives
behind the newest event while its window is still open (kept); line 7 arrives
after its window closed (dropped).
"""

import datetime
import os

import pytest
from sigtally.operators.traffic import project_traffic, valid_traffic, window_totals
from sigtally.streaming.event_time import emitted_totals
from sigtally.streaming.jobs import MESSAGE_ORDER, split_messages, start_event_time_totals

TIMELINE = [
    ("07:42:03", 4), ("07:42:06", 6), ("07:42:08", 3), ("07:42:13", 8), ("07:42:09", 7), ("07:42:16", 2),
    ("07:42:05", 9), ("07:42:21", 5), ("07:42:24", 12), ("07:42:27", 1), ("07:42:33", 14),
]
LINES = len(TIMELINE)
SCHEMA = "arrival_time timestamp, arrival_seq bigint, timestamp string, source_ip string, size double"


def rows(lines=None):
    start = datetime.datetime(2023, 11, 21, 7, 42, 4)
    out = []
    for i, (t, size) in enumerate(TIMELINE, start=1):
        if lines and i not in lines:
            continue
        arrival = start + datetime.timedelta(seconds=2 * i)
        out.append((arrival, i, f"2023/11/21 {t}.000", f"10.77.0.{i}", float(size)))
    return out


def totals(df):
    return {r.window[11:19]: r.size for r in df.collect()}


def test_plain_batch(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    got = totals(window_totals(valid_traffic(project_traffic(df))))
    assert got == {"07:42:10": 29, "07:42:20": 10, "07:42:30": 18, "07:42:40": 14}


def _land(spark, folder, batches):
    for i, lines in enumerate(batches):
        spark.createDataFrame(rows(lines), SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch-{i:03d}"))


def _run(spark, landing, out):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(landing)
    q = start_event_time_totals(stream, out, split=split_messages(), order=MESSAGE_ORDER, available_now=True)
    q.awaitTermination()
    assert q.exception() is None


CLOSED = {"07:42:10": 20, "07:42:20": 10}


def test_stream_one_row_per_batch(spark, tmp_path):
    _land(spark, str(tmp_path / "in"), [{i} for i in range(1, LINES + 1)])
    _run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert totals(emitted_totals(spark, str(tmp_path / "out"))) == CLOSED


def test_stream_all_rows_in_one_batch(spark, tmp_path):
    _land(spark, str(tmp_path / "in"), [set(range(1, LINES + 1))])
    _run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert totals(emitted_totals(spark, str(tmp_path / "out"))) == CLOSED


def test_stream_restart_before_the_late_line(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, landing, [{1, 2, 3}, {4, 5, 6}])
    _run(spark, landing, out)
    spark.createDataFrame(rows(set(range(7, LINES + 1))), SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "batch-999"))
    _run(spark, landing, out)
    emitted = emitted_totals(spark, out)
    assert totals(emitted) == CLOSED
    assert emitted.count() == 2


def test_replayed_batch_emits_nothing_twice(spark, tmp_path):
    """A micro-batch run again with the same id overwrites its own output."""
    from sigtally.streaming.event_time import EventTimeTotals

    out = str(tmp_path / "out")
    handler = EventTimeTotals(split_messages(), MESSAGE_ORDER, out)
    first = spark.createDataFrame(rows(set(range(1, 7))), SCHEMA)
    second = spark.createDataFrame(rows(set(range(7, LINES + 1))), SCHEMA)
    handler(first, 0)
    handler(second, 1)
    handler(second, 1)
    assert totals(emitted_totals(spark, out)) == CLOSED
    assert emitted_totals(spark, out).count() == 2


def test_stream_hands_closed_totals_to_a_sink(spark, tmp_path):
    seen = {}

    def sink(totals, batch_id):
        seen[batch_id] = [(r.window[11:19], r.size) for r in totals.collect()]

    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, landing, [{1, 2, 3, 4, 5, 6}, set(range(7, LINES + 1))])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(landing)
    q = start_event_time_totals(stream, out, split=split_messages(), order=MESSAGE_ORDER, available_now=True, sink=sink)
    q.awaitTermination()
    assert dict(kv for rows in seen.values() for kv in rows) == CLOSED


def test_stream_resumes_after_failing_within_a_batch(spark, tmp_path):
    """The query stops after a batch's totals are written, but before its state is."""
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, landing, [{1, 2, 3, 4, 5, 6}, set(range(7, LINES + 1))])

    def broken(totals, batch_id):
        if batch_id == 1:
            raise OSError("the sink is away")

    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(landing)
    q = start_event_time_totals(stream, out, split=split_messages(), order=MESSAGE_ORDER, available_now=True, sink=broken)
    with pytest.raises(Exception, match="the sink is away"):
        q.awaitTermination()
    _run(spark, landing, out)
    assert totals(emitted_totals(spark, out)) == CLOSED
    assert emitted_totals(spark, out).count() == 2
