"""Traffic totals per source prefix and tumbling window.

``project_traffic`` reduces a message to the three fields the totals need and
flags rows whose event time or address is unusable. Totals aggregate on
``(prefix, window end in ms)`` with Spark's partial/final hash aggregation, so a
hot prefix is combined map-side before the shuffle; labels are formatted only
on the (small) aggregated output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.address import ip_prefix
from ..functions.timefmt import epoch_ms, event_time, label_ms, window_end_ms
from ..schema import WINDOW_MS
from .rows import keep_where

BAD_TIMESTAMP = "bad_timestamp"
BAD_SOURCE_IP = "bad_source_ip"


def project_traffic(messages: DataFrame, *, keep: tuple[str, ...] = (), width_ms: int = WINDOW_MS) -> DataFrame:
    """``(*keep, prefix, event_time, event_ms, end_ms, size, reason)``.

    ``prefix`` is NULL for an address with fewer than two parts, ``event_time``
    NULL unless the text is exactly ``yyyy/MM/dd HH:mm:ss.SSS`` and real;
    ``reason`` is NULL, ``bad_timestamp`` or ``bad_source_ip`` (in that order).
    """
    ts = event_time(F.col("timestamp"))
    prefix = ip_prefix(F.col("source_ip"))
    projected = messages.select(*keep, prefix.alias("prefix"), ts.alias("event_time"), F.col("size"))
    ms = epoch_ms(F.col("event_time"))
    return projected.select(
        *keep,
        "prefix",
        "event_time",
        ms.alias("event_ms"),
        window_end_ms(ms, width_ms).alias("end_ms"),
        "size",
        F.when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("prefix").isNull(), F.lit(BAD_SOURCE_IP))
        .alias("reason"),
    )


def valid_traffic(projected: DataFrame) -> DataFrame:
    """Rows with a usable event time and prefix (each row parsed once)."""
    return keep_where(projected, F.col("reason").isNull())


def arrival_windows(projected: DataFrame, arrival: Column, width_ms: int = WINDOW_MS) -> DataFrame:
    """Replace ``end_ms`` by the end of the window holding the arrival instant."""
    return projected.withColumn("end_ms", window_end_ms(epoch_ms(arrival), width_ms))


def window_totals(rows: DataFrame, *, end_col: str = "end_ms") -> DataFrame:
    """``(sourceIp, window, size)``: sum of ``size`` per prefix and window end.
    A NaN size makes its window's total NaN."""
    sums = rows.groupBy("prefix", end_col).agg(F.sum("size").alias("size"))
    return sums.select(F.col("prefix").alias("sourceIp"), label_ms(F.col(end_col)).alias("window"), "size")


def window_counts(rows: DataFrame, *, end_col: str = "end_ms") -> DataFrame:
    """``(sourceIp, window, messages)``: number of rows per prefix and window."""
    counts = rows.groupBy("prefix", end_col).agg(F.count(F.lit(1)).alias("messages"))
    return counts.select(F.col("prefix").alias("sourceIp"), label_ms(F.col(end_col)).alias("window"), "messages")


def type_counts(rows: DataFrame) -> DataFrame:
    """``(sourceIp, window, message_type, messages, size)``: number of rows and sum of
    ``size`` per prefix, window and message type."""
    sums = rows.groupBy("prefix", "end_ms", "message_type").agg(F.count(F.lit(1)).alias("messages"), F.sum("size").alias("size"))
    return sums.select(F.col("prefix").alias("sourceIp"), label_ms(F.col("end_ms")).alias("window"), "message_type", "messages", "size")


def reason_counts(projected: DataFrame) -> DataFrame:
    """``(reason, rows)`` for rows the totals cannot use."""
    bad = keep_where(projected, F.col("reason").isNotNull(), ["reason"])
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def fail_on_unusable(projected: DataFrame, ident: Column) -> DataFrame:
    """Valid rows, but the job fails at a row with a bad time or address."""
    message = F.concat(F.lit("unusable message "), ident.cast("string"), F.lit(": "), F.col("reason"))
    return keep_where(projected, F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull())
