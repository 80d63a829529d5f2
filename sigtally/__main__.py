"""Run one job from the command line and write its result as Parquet.

    python -m sigtally traffic_job /data/tables /data/out/totals
    python -m sigtally --list

The job reads the tables in the given folder (``<name>.parquet``) and its
result is written to the output path, which must not exist yet. Spark settings come from the usual
``spark-submit`` options; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import sys

from .plans import log_jobs, message_jobs, sink_jobs, topic_jobs
from .session import build_session
from .streaming import deduplicated, unanswered
from .streaming import jobs as stream_jobs

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (log_jobs, ["log_scan", "log_parse", "log_messages", "log_validation_errors", "log_quarantine",
                    "log_ingest_job", "log_ingest_strict", "log_to_totals", "unpublished_lines"]),
        (message_jobs, ["traffic_projection", "prefix_traffic_messages", "prefix_traffic_by_width",
                        "message_counts_by_window", "message_validation_errors", "arrival_traffic_messages",
                        "late_replay_messages", "late_drop_audit", "late_rows_messages", "wire_encode",
                        "window_message_types", "deduplicated_messages", "request_response_pairs", "procedure_report",
                        "messages_to_topic"]),
        (topic_jobs, ["topic_decode", "topic_decode_errors", "topic_decode_strict", "prefix_traffic_topic",
                      "traffic_job", "traffic_job_strict", "topic_landing", "incremental_topic_read",
                      "next_read_positions", "topic_partition_lag", "traffic_job_upsert_table", "traffic_job_new_records",
                      "totals_reconciliation"]),
        (sink_jobs, ["sink_append", "sink_upsert", "sink_distinct", "sink_conflicts"]),
        (stream_jobs, ["traffic_stream", "traffic_stream_messages", "log_ingest_stream", "topic_landing_stream",
                       "arrival_traffic_job", "arrival_traffic_stream"]),
        (unanswered, ["unanswered_requests_stream"]),
        (deduplicated, ["topic_deduplicated_stream"]),
    )
    for name in names
}


def main(argv: list[str] | None = None, spark=None) -> int:
    """Run the command line; ``spark`` is an existing session to use, if any."""
    parser = argparse.ArgumentParser(prog="python -m sigtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.folder or not args.out:
        parser.error("give a known job, an input folder and an output path")
    spark = spark or build_session(app_name=f"sigtally {args.job}")
    JOBS[args.job](spark, args.folder).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
