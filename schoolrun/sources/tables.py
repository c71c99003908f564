"""Readers for the four input tables, each a file or directory at ``<data_dir>/<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from schoolrun.files import escape_glob
from schoolrun.operators.cleaning import with_slot
from schoolrun.operators.decoding import decode_lines, decode_messages
from schoolrun.session import NO_FILE_AGE_LIMIT_OPTIONS

SCHEMAS = {
    "feed_messages": (
        "message_id bigint, partition_no bigint, log_offset bigint, arrived_at timestamp, "
        "sender string, payload binary"
    ),
    "export_lines": "file_name string, line_no bigint, line_text string",
    "incident_archive": (
        "record_id bigint, occurred_at timestamp, borough string, delay_min bigint, reason string, "
        "company string, route string, bus string, riders int, ingested_at timestamp"
    ),
    "meter_polls": (
        "run_id bigint, query_no int, window_hours int, polled_at timestamp, "
        "reply_in string, reply_out string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    table_name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.options(**(options or {})).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table, reading all existing rows as a single backlog."""
    # The file stream source rejects a single file path but accepts a glob that matches one file.
    pattern = f"{escape_glob(str(data_dir))}/{{{table_name}.parquet}}"
    return stream_folder(spark, pattern, table_name)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incident topic's messages."""
    return read_table(spark, data_dir, "feed_messages")


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incident topic's messages."""
    return stream_table(spark, data_dir, "feed_messages")


def feed_incidents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read incidents from the topic, decoding only what ``columns`` require."""
    return decode_messages(feed(spark, data_dir), *columns)


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export file lines, skipping each file's header."""
    return read_table(spark, data_dir, "export_lines").filter(col("line_no") != 1)


def export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export file lines, skipping each file's header."""
    return stream_table(spark, data_dir, "export_lines").filter(col("line_no") != 1)


def export_incidents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read incidents from the export files, decoding only what ``columns`` require."""
    return decode_lines(export(spark, data_dir), *columns)


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived incidents and add their slot. Records are not deduplicated."""
    return with_slot(read_table(spark, data_dir, "incident_archive"))


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archived incidents and add their slot."""
    return with_slot(stream_table(spark, data_dir, "incident_archive"))
