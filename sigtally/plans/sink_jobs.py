"""Jobs that write to, or repair, the totals table ``sum_ip_message``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import sink as S
from ..session import new_work_path, shared_dir
from ..sources.tables import read_table
from . import topic_jobs

TOTALS_TABLE = "sum_ip_message"


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = os.path.join(new_work_path(spark, name), TOTALS_TABLE)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _new_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship's totals, materialised once (they are small, one row per
    prefix and window) because a merge reads them twice."""
    shared_dir(spark)
    return topic_jobs.event_time_totals(topic_jobs.decoded_topic(spark, folder, names=topic_jobs.TRAFFIC_FIELDS)).checkpoint(eager=True)


def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """The totals table after inserting the flagship totals as plain rows. Only the new rows
    are written, as files of their own."""
    return S.append_totals(read_table(spark, folder, TOTALS_TABLE), _write_and_read(spark, _new_totals(spark, folder), "sink_append"))


def sink_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The totals table after merging the flagship totals on (sourceIp, window)."""
    path = os.path.join(new_work_path(spark, "sink_upsert"), TOTALS_TABLE)
    return S.upsert_days(read_table(spark, folder, TOTALS_TABLE), _new_totals(spark, folder), path)


def sink_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The totals table without exact repeat rows."""
    return S.distinct_totals(read_table(spark, folder, TOTALS_TABLE))


def sink_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the totals table holding different totals."""
    return S.conflicting_totals(read_table(spark, folder, TOTALS_TABLE))


# DuckDB SQL stating what the repair jobs return, used by the tests.
SINK_DISTINCT_SQL = """
SELECT DISTINCT "sourceIp", "window", size FROM sum_ip_message
"""

SINK_CONFLICTS_SQL = """
SELECT "sourceIp", "window", count(*) AS "rows", count(DISTINCT size) AS versions,
       min(size) AS min_size, max(size) AS max_size
FROM sum_ip_message
WHERE "sourceIp" IS NOT NULL AND "window" IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT size) > 1
"""
