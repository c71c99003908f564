"""Streaming readers for the incident feed from a Kafka topic, a directory or export files.

Every reader returns the ``feed_messages`` schema, so any streaming job can run on any of these
sources.
"""

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from schoolrun.sources.exports import stream_exports
from schoolrun.sources.tables import stream_folder

_EXPORTS_PREFIX = "exports:"

# A message ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 48


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offset. Requires the Kafka connector on the classpath.

    ``options`` are passed through to the connector, e.g. for security settings or a rate limit.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **(options or {}),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema, using the record key, if any, as the sender."""
    partition = col("partition").cast("long")
    return records.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("message_id"),
        partition.alias("partition_no"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("sender"),
        col("value").alias("payload"),
    )


def read_message_folder(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream messages from the Parquet files in a directory."""
    return stream_folder(spark, path, "feed_messages", options)


def read_messages(
    spark: SparkSession, source: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream messages from a source URI.

    ``kafka://host:port[,host:port]/topic`` selects a Kafka topic and ``exports:<folder>`` selects
    export files. Anything else is treated as a directory of messages.
    """
    if source.startswith(_EXPORTS_PREFIX):
        return stream_exports(spark, source.removeprefix(_EXPORTS_PREFIX), options)
    uri = urlsplit(source)
    if uri.scheme != "kafka":
        return read_message_folder(spark, source, options)
    topic = uri.path.strip("/")
    if not uri.netloc or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {source!r}")
    return read_topic(spark, uri.netloc, topic, options)
