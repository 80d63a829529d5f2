"""What the operators share: staged tables and bounded samples of labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session

#: Writes a table to the shared work folder and reads it back.
staged = session.staged


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``buckets``: a stable split of
    documents into training and held-out parts."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def label_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of the usable labels, as ``doc_id`` and ``label``,
    chosen by a hash of the id, so the choice doesn't depend on file order. Ids with
    several different labels, and null ids or labels, are left out."""
    usable = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_most"))
        .where("label = _most")
    )
    order = F.xxhash64(F.col("doc_id"))
    return usable.select("doc_id", F.col("label").cast("int").alias("label")).orderBy(order, "doc_id").limit(max_rows)


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``max_rows`` rows; else joins
    shuffle. The result is the same. ``table`` should be staged, since it is counted."""
    return F.broadcast(table) if table.count() <= max_rows else table
