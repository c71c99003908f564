"""Persist the feed as a raw landing table and a table of deduplicated incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from schoolrun.catalog import query
from schoolrun.functions.text import fingerprint, decode_message_line
from schoolrun.functions.times import occurred_on, utc_date
from schoolrun.operators.decoding import INCIDENT_VALUES
from schoolrun.operators.triage import validate_messages
from schoolrun.scratch import job_folder
from schoolrun.sinks.table import Table
from schoolrun.sources import tables
from schoolrun.streaming.run import ParquetAppendSink, Run

_ENVELOPE_COLUMNS = ("message_id", "partition_no", "log_offset", "arrived_at", "sender")
_DISTINCT_INCIDENTS_SCHEMA = (
    "digest binary, incident_no string, occurred_at timestamp, borough string, reason string, "
    "company string, delay_min bigint, occurred_on date"
)


def start_landing(messages: DataFrame, run: Run) -> ParquetAppendSink:
    """Append every message as text to a table partitioned by arrival date."""
    landed_df = messages.select(
        *_ENVELOPE_COLUMNS,
        utc_date("arrived_at").alias("arrival_date"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        decode_message_line(col("payload")).alias("line"),
    )
    return run.append(landed_df, "landed", partition_by=["arrival_date"])


def replay(landed_df: DataFrame) -> DataFrame:
    """Convert landed rows back to messages so that any job can read them instead of the topic."""
    payload = col("line").cast("binary").alias("payload")
    return landed_df.select(*_ENVELOPE_COLUMNS, payload)


def start_deduplication(messages: DataFrame, run: Run) -> Table:
    """Append incidents, deduplicating on a hash of the message line.

    Duplicates can arrive arbitrarily late, so they are checked against the output table rather
    than Spark's state store. Duplicates share an event time, so each micro-batch is checked only
    against the date partitions it touches.
    """
    distinct_incidents = run.table(
        "distinct_incidents", _DISTINCT_INCIDENTS_SCHEMA, partition_by="occurred_on"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = batch_df.select("*", occurred_on()).distinct()
        distinct_incidents.insert_new(deduplicated, ["digest"], position=batch_id)

    hashed = messages.withColumn(
        "digest", fingerprint(decode_message_line(col("payload")))
    )
    validated = validate_messages(hashed, "digest", "incident_no", *INCIDENT_VALUES)
    run.handle_incidents(validated, "distinct_incidents", process_batch)
    return distinct_incidents


@query
def topic_landing_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Land every topic message once as text for downstream jobs to replay."""
    with Run(spark, job_folder(spark, store)) as run:
        sink = start_landing(tables.feed_stream(spark, data_dir), run)
    return sink.read().drop("arrived_at", "sender")


@query
def dedupe_feed_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the feed's incidents, deduplicated by message line."""
    with Run(spark, job_folder(spark, store)) as run:
        distinct_incidents = start_deduplication(
            tables.feed_stream(spark, data_dir), run
        )
    return distinct_incidents.read().select("incident_no", *INCIDENT_VALUES)
