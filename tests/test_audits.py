"""Jobs that compare tables with each other: logs with the topic, totals with records."""

import pyarrow.parquet as pq
import pytest

from sigtally.operators.sink import merge_totals, reconcile_totals, upsert_days
from sigtally.plans import topic_jobs
from sigtally.streaming.jobs import run_arrival_traffic_job
from .conftest import as_set, data
from .test_jobs import _close, flagship_by_rows

FOLDERS = ["sf0.001", "odd"]
TOPIC = "probe.gtpv2.s11"
TOTALS = "sourceIp string, window string, size double"


def _table(folder, name):
    return pq.read_table(f"{data(folder)}/{name}.parquet").to_pylist()


def test_upsert_table_holds_each_new_total_once(spark):
    folder = data("sf0.001")
    new = topic_jobs.traffic_job(spark, folder)
    before = spark.read.parquet(f"{folder}/sum_ip_message.parquet")
    after = topic_jobs.traffic_job_upsert_table(spark, folder)
    written = {(r[0], r[1]) for r in new.collect()}
    kept = [tuple(r) for r in before.select("sourceIp", "window", "size").collect() if (r[0], r[1]) not in written]
    assert as_set(after.collect()) == as_set(kept + [tuple(r) for r in new.collect()])
    assert as_set(merge_totals(after, new).collect()) == as_set(after.collect())


def test_new_records_are_totalled_and_inserted_once(spark, tmp_path):
    """The totals equal a replay, record by record, of what the stored positions leave unread."""
    folder, out = data("sf0.001"), str(tmp_path)
    positions = {r.partition: r.next_offset for r in spark.read.parquet(f"{folder}/read_positions.parquet").collect() if (r.group_id, r.topic) == ("s11-traffic", TOPIC)}
    expected, _ = flagship_by_rows("sf0.001", unread=lambda r: r["offset"] >= positions.get(r["partition"], 0))
    first = {(r[0], r[1]): r[2] for r in topic_jobs.traffic_job_new_records(spark, folder, out=out).collect()}
    assert first.keys() == expected.keys() and len(first) > 0
    assert all(_close(first[k], expected[k]) for k in first)

    earlier = [tuple(r) for r in spark.read.parquet(f"{folder}/sum_ip_message.parquet").select("sourceIp", "window", "size").collect()]
    table = lambda: as_set(spark.read.parquet(f"{out}/sum_ip_message").select("sourceIp", "window", "size").collect())
    assert table() == as_set(earlier + [(*k, v) for k, v in first.items()])
    assert topic_jobs.traffic_job_new_records(spark, folder, out=out).count() == 0
    assert table() == as_set(earlier + [(*k, v) for k, v in first.items()])


def test_an_upsert_writes_only_the_days_it_touches(spark, tmp_path):
    stored = [("a", f"2024-05-0{d} 10:00:00.000", float(d)) for d in (1, 2, 3)] * 2 + [(None, "2024-05-02 10:00:00.000", 7.0), ("a", None, 8.0), (None, None, 9.0)]
    new = [("a", "2024-05-02 10:00:00.000", 20.0), ("b", "2024-05-04 10:00:00.000", 40.0)]
    target, totals = spark.createDataFrame(stored, TOTALS), spark.createDataFrame(new, TOTALS)
    after = upsert_days(target, totals, str(tmp_path / "days")).collect()
    assert as_set(after) == as_set(merge_totals(target, totals).collect())
    assert sorted(p.name for p in (tmp_path / "days").glob("day=*")) == ["day=2024-05-02", "day=2024-05-04"]
    assert as_set(upsert_days(target, totals.limit(0), str(tmp_path / "none")).collect()) == as_set(stored)


def test_arrival_totals_replace_stored_ones(spark):
    new, after = run_arrival_traffic_job(spark, data("sf0.001"))
    target = spark.read.parquet(data("sf0.001") + "/sum_ip_message.parquet")
    assert as_set(after.collect()) == as_set(merge_totals(target, new).collect())


def test_reconciliation_statuses(spark):
    nan = float("nan")
    stored = [("a", "w", 1.0), ("a", "w", 1.0000001), ("b", "w", 2.0), ("b", "w", 3.0), ("c", "w", nan), ("d", "w", nan),
              ("e", "w", 5.0), ("f", "w", 6.0), ("f", "w", None), (None, "w", 1.0), ("a", None, 1.0)]
    computed = [("a", "w", 1.0), ("b", "w", 2.0), ("c", "w", nan), ("d", "w", 4.0), ("f", "w", 6.0), ("g", "w", 7.0)]
    found = reconcile_totals(spark.createDataFrame(stored, TOTALS), spark.createDataFrame(computed, TOTALS)).collect()
    assert {r["sourceIp"]: (r["stored_rows"], r["status"]) for r in found} == {
        "a": (2, "agrees"), "b": (2, "differs"), "c": (1, "agrees"), "d": (1, "differs"),
        "e": (1, "stored_only"), "f": (2, "differs"), "g": (0, "computed_only"),
    }
