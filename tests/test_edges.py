"""Edges of the jobs: NaN sizes, other time zones, nothing valid, clean input, lost state.

Messages and lines are made up for the test."""

import datetime
import json
import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from sigtally.functions.timefmt import label_ms
from sigtally.operators.positions import starting_offsets
from sigtally.operators.topic import to_records
from sigtally.plans import sink_jobs, topic_jobs
from sigtally.schema import DEFAULT_TOPIC, MESSAGE_FIELDS
from sigtally.streaming import jobs as stream_jobs
from sigtally.streaming.event_time import EventTimeTotals

from .conftest import as_set, data

ARRIVAL = datetime.datetime(2025, 3, 10, 8, 0, 0)


@pytest.fixture
def folder(spark, tmp_path):
    """Three clean records in one window, one of which has no size that counts."""
    fields = ", ".join(f"{f.name} {f.spark_type.simpleString()}" for f in MESSAGE_FIELDS)
    sizes = {"10.1.0.1": 2.5, "10.1.0.2": 4.0, "10.2.0.1": math.nan}
    values = {"timestamp": "2025/03/10 08:00:01.000", "dest_ip": "10.9.0.1", "message_type": "Echo Request", "sequence_number": 7}
    rows = [tuple({**values, "source_ip": ip, "size": size}.get(f.name) for f in MESSAGE_FIELDS) for ip, size in sizes.items()]
    records = to_records(spark.createDataFrame(rows, fields).coalesce(1), DEFAULT_TOPIC)
    records = records.withColumn("offset", F.monotonically_increasing_id()).withColumn("timestamp", F.lit(ARRIVAL)).withColumn("timestampType", F.lit(0))
    records.write.parquet(str(tmp_path / "s11_topic_records.parquet"))
    spark.createDataFrame([("10.1", "2025-03-10 08:00:10.000", 1.0)], "sourceIp string, window string, size double").write.parquet(str(tmp_path / "sum_ip_message.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [topic_jobs.topic_decode, topic_jobs.topic_decode_strict, stream_jobs.topic_landing_stream])
def test_a_nan_size_survives_decoding(spark, folder, job):
    assert sorted(map(str, (r["size"] for r in job(spark, folder).collect()))) == ["2.5", "4.0", "nan"]


@pytest.mark.parametrize("job", [topic_jobs.traffic_job, topic_jobs.traffic_job_strict, topic_jobs.prefix_traffic_topic])
def test_a_nan_size_makes_its_window_nan(spark, folder, job):
    assert as_set(job(spark, folder).collect()) == [("10.1", "2025-03-10 08:00:10.000", 6.5), ("10.2", "2025-03-10 08:00:10.000", "nan")]


def test_append_keeps_what_was_there(spark, folder):
    assert [r["size"] for r in sink_jobs.sink_append(spark, folder).where("sourceIp = '10.1'").orderBy("size").collect()] == [1.0, 6.5]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_labels_do_not_follow_the_session_zone(spark, zone):
    times = [datetime.datetime(2025, 3, 9, h, 30, 0, 7000, tzinfo=datetime.timezone.utc) for h in range(12)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = spark.createDataFrame([(round(t.timestamp() * 1000),) for t in times], "ms long").select(label_ms(F.col("ms"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in found] == [f"2025-03-09 {h:02d}:30:00.007" for h in range(12)]


def test_lost_state_is_an_error(spark, tmp_path):
    handler = EventTimeTotals(stream_jobs.split_messages(), stream_jobs.MESSAGE_ORDER, str(tmp_path))
    with pytest.raises(AnalysisException, match="progress/batch_id=2"):
        handler(spark.read.parquet(data("sf0.001") + "/s11_messages.parquet"), 3)


def test_the_stream_resumes_on_its_own_folder(spark, folder, tmp_path):
    first = stream_jobs.traffic_stream(spark, folder, out_path=str(tmp_path / "out")).collect()
    assert stream_jobs.traffic_stream(spark, folder, out_path=str(tmp_path / "out")).collect() == first


def test_positions_become_kafka_offsets(spark):
    rows = [("g", "t", 0, 12), ("g", "t", 2, None), ("other", "t", 1, 5)]
    positions = spark.createDataFrame(rows, "group_id string, topic string, partition int, next_offset long")
    assert json.loads(starting_offsets(positions, "g", "t", 3)) == {"t": {"0": 12, "1": -2, "2": -2}}


def test_offset_bounds_reach_the_scan(spark, capsys):
    topic_jobs.incremental_topic_read(spark, data("sf0.01")).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(offset" in pushed
