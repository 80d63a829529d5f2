"""The command line lists jobs, runs one and never replaces an existing path."""

import pyarrow.parquet as pq
import pytest

from sigtally.__main__ import JOBS, main

from .conftest import data


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)
    assert "traffic_job" in listed and "late_rows_messages" in listed


def test_runs_a_job_and_keeps_existing_output(spark, tmp_path):
    out = str(tmp_path / "totals")
    assert main(["prefix_traffic_messages", data("sf0.001"), out], spark) == 0
    rows = pq.read_table(out).num_rows
    assert rows == message_count(spark)
    with pytest.raises(Exception):
        main(["prefix_traffic_messages", data("sf0.001"), out], spark)
    assert pq.read_table(out).num_rows == rows


def message_count(spark):
    from sigtally.plans.message_jobs import prefix_traffic_messages

    return prefix_traffic_messages(spark, data("sf0.001")).count()
