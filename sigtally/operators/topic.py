"""Topic records: publishing messages as keyed records and decoding them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.wire import decode_message, encode_message, int32_be_bytes
from ..schema import FIELD_NAMES
from .rows import keep_where


def to_records(messages: DataFrame, topic: str, partition: int | None = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed topic records ``(*keep, key, value, topic, partition)``: the key is
    ``sequence_number`` as four big-endian bytes, the value the message's wire
    bytes. ``partition=None`` leaves the choice to the producer (by key)."""
    part = F.lit(partition).cast("int") if partition is not None else F.lit(None).cast("int")
    return messages.select(
        *keep,
        int32_be_bytes(F.col("sequence_number")).alias("key"),
        encode_message().alias("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
    )


def message_digest() -> Column:
    """A digest of all thirteen fields: equal for equal messages, however they were encoded. An
    absent field differs from an empty one; 0.0 equals -0.0, and NaN any NaN."""
    size = F.col("size")
    size = F.when(F.isnan(size), float("nan")).when(size == 0, 0.0).otherwise(size)
    return F.unhex(F.sha2(encode_message({"size": size}), 256))


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic; the predicate reaches the Parquet scan."""
    return records.where(F.col("topic") == F.lit(topic))


def decode_records(records: DataFrame, names: list[str] = FIELD_NAMES) -> DataFrame:
    """``(topic, partition, offset, record_time, <fields in names>, error)`` with
    ``error`` NULL for decodable records, else ``malformed``/``missing_field``."""
    decoded = records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        F.octet_length("value").alias("_len"),
        decode_message(F.col("value"), names).alias("_m"),
    )
    return decoded.select(
        "topic", "partition", "offset", "record_time", "_len", *[F.col("_m")[n].alias(n) for n in FIELD_NAMES if n in names],
        F.col("_m")["error"].alias("error"),
    )


def decoded_messages(decoded: DataFrame) -> DataFrame:
    """Decodable records with their fields."""
    return decoded.where(F.col("error").isNull()).select(*_message_columns(decoded))


def _message_columns(decoded: DataFrame) -> list[str]:
    return ["topic", "partition", "offset", "record_time", *[n for n in FIELD_NAMES if n in decoded.columns]]


def decode_errors(decoded: DataFrame) -> DataFrame:
    """``(topic, partition, offset, value_length, reason)`` of undecodable records."""
    return decoded.where(F.col("error").isNotNull()).select(
        "topic", "partition", "offset", F.coalesce(F.col("_len"), F.lit(0)).cast("int").alias("value_length"),
        F.col("error").alias("reason"),
    )


def fail_on_undecodable(decoded: DataFrame) -> DataFrame:
    """Decoded messages, but the job fails at the first undecodable record."""
    message = F.concat(
        F.lit("undecodable record "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"), F.lit("@"),
        F.col("offset").cast("string"), F.lit(": "), F.col("error"),
    )
    return keep_where(decoded, F.when(F.col("error").isNotNull(), F.raise_error(message)).isNull(), _message_columns(decoded))
