"""Record layouts shared by every job.

A signalling message has thirteen fields. Each field has a protobuf tag (its
wire identity), a log key (its name in ``key=value`` probe logs) and a Spark
type. The tags, wire types and log keys must stay as listed for the records to
interoperate with existing producers and consumers of the topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    tag: int
    log_key: str
    kind: str  # "string", "int32" or "double"
    required: bool

    @property
    def spark_type(self) -> T.DataType:
        return {"string": T.StringType(), "int32": T.IntegerType(), "double": T.DoubleType()}[self.kind]


# The message layout: column name, protobuf tag, log key, value kind, required.
# Note the optional field dpi_ip keeps an underscore in its log key.
MESSAGE_FIELDS: tuple[Field, ...] = (
    Field("timestamp", 1, "timestamp", "string", True),
    Field("source_ip", 2, "source-ip", "string", True),
    Field("dest_ip", 3, "dest-ip", "string", True),
    Field("message_type", 4, "message-type", "string", True),
    Field("sequence_number", 5, "sequence-number", "int32", True),
    Field("imsi", 6, "imsi", "string", False),
    Field("msisdn", 7, "msisdn", "string", False),
    Field("teid", 8, "teid", "string", False),
    Field("cause", 9, "cause", "string", False),
    Field("user_location", 10, "user-location", "string", False),
    Field("bearer_context", 11, "bearer-context", "string", False),
    Field("dpi_ip", 12, "dpi_ip", "string", False),
    Field("size", 13, "size", "double", True),
)

FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in MESSAGE_FIELDS)
REQUIRED_FIELDS: tuple[Field, ...] = tuple(f for f in MESSAGE_FIELDS if f.required)
OPTIONAL_FIELDS: tuple[Field, ...] = tuple(f for f in MESSAGE_FIELDS if not f.required)

MESSAGE_TYPE = T.StructType([T.StructField(f.name, f.spark_type, not f.required) for f in MESSAGE_FIELDS])

# Columns of a topic record as Spark's Kafka source yields them.
TOPIC_RECORD_TYPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Columns of the totals table the traffic jobs write.
TOTALS_TYPE = T.StructType(
    [
        T.StructField("sourceIp", T.StringType()),
        T.StructField("window", T.StringType()),
        T.StructField("size", T.DoubleType()),
    ]
)

LOG_LINE_TYPE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

DEFAULT_TOPIC = "probe.gtpv2.s11"
WINDOW_MS = 10_000
DELAY_MS = 5_000
