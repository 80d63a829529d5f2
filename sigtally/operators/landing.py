"""Landing decoded topic records into a typed table exactly once.

Records are identified by ``(topic, partition, offset)``. A re-run, or a read
that overlaps what was landed, must add nothing twice. Rather than anti-joining
against the whole landed history, only the slice of history inside the new
records' offset range per partition is read: the ranges, one per topic partition,
are pushed down to its scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]


def unlanded(new: DataFrame, landed: DataFrame | None, ranges_of: DataFrame | None = None) -> DataFrame:
    """Rows of ``new`` whose key is not yet in ``landed``.

    One read of a topic holds each (topic, partition, offset) once, so no
    shuffle is spent on the new rows themselves; repeats across runs or
    overlapping reads are caught by the anti-join against what was landed.
    ``ranges_of`` (default ``new``) is a cheaper frame with the same keys to
    take the per-partition offset ranges from.
    """
    fresh = new
    if landed is None:
        return fresh
    source = ranges_of if ranges_of is not None else fresh
    # One row per topic partition; as literals, the ranges reach the scan of the landed table.
    ranges = source.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    inside = F.lit(False)
    for r in ranges:
        inside = inside | ((F.col("topic") == r.topic) & (F.col("partition") == r.partition) & F.col("offset").between(r.lo, r.hi))
    return fresh.join(landed.select(*RECORD_KEY).where(inside), RECORD_KEY, "left_anti")
