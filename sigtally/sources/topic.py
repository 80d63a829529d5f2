"""Topic records from a Kafka cluster, or from a table with Kafka's columns.

Both give ``key, value, topic, partition, offset, timestamp, timestampType``.
The Kafka connector must be on the classpath for the Kafka readers and writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, *, starting_offsets: str = "earliest") -> DataFrame:
    """A batch read of ``topic``."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """``topic`` as a stream; read positions live in the query's checkpoint."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``(key, value, topic, partition)`` records."""
    records.select("key", "value", "topic", "partition").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()
