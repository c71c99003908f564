"""Decode the feed once into an incident table and quarantine the invalid messages."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from schoolrun.catalog import query
from schoolrun.functions.times import parse_time_leniently, utc_date
from schoolrun.operators.cleaning import with_slot
from schoolrun.operators.decoding import INCIDENT_COLUMNS, is_accepted, parse_messages
from schoolrun.operators.triage import rejected, validate_messages
from schoolrun.scratch import job_folder
from schoolrun.sinks.table import Table
from schoolrun.sources import tables

_QUARANTINE = "quarantine"


class IncidentStore:
    """Stores each message as either a cleaned, date-partitioned incident or a quarantined row.

    The quarantine is a partition of the same table, so both are written in one pass and committed
    together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by="filed_under")

    def incidents(self) -> DataFrame:
        """Return all incidents. Recovered rows keep their raw timestamp in ``recovered_from``."""
        incidents = self.table.read(self.table.partitions() - {_QUARANTINE})
        event_date = col("filed_under").cast("date").alias("occurred_on")
        return incidents.select(
            "message_id", *INCIDENT_COLUMNS, "recovered_from", event_date
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their payload and rejection reason."""
        return self.table.read({_QUARANTINE}).select("evidence.*")

    def rebuild(self, messages: DataFrame) -> "IncidentStore":
        """Overwrite the table in one decoding pass and reconcile row counts with the input."""
        observation = Observation()
        validated = validate_messages(messages, "message_id", *INCIDENT_COLUMNS)
        counts = count_if(is_accepted()).alias("accepted"), count("evidence").alias(
            "rejected"
        )
        self.table.replace(
            _to_intake_rows(
                validated.observe(observation, *counts), recovered_from=lit(None)
            )
        )
        if (input_count := messages.count()) and sum(
            observation.get.values()
        ) != input_count:
            raise RuntimeError(
                f"{observation.get} do not add up to {input_count} messages"
            )
        return self

    def recover_times(self) -> "IncidentStore":
        """Reprocess quarantined messages as incidents if their timestamp parses leniently.

        Reads only the quarantine partition and skips the write if nothing is recoverable.
        """
        quarantined = self.table.read({_QUARANTINE})
        event_time = parse_time_leniently(col("evidence.time_text"))
        recoverable = quarantined.filter(event_time.isNotNull()).select(
            "message_id", "evidence", "evidence.payload"
        )
        if not recoverable.isEmpty():
            columns = ("message_id", "evidence", "time_text", *INCIDENT_COLUMNS)
            parsed = parse_messages(recoverable, *columns)
            recovered = with_slot(
                parsed.withColumns({"occurred_at": event_time, "evidence": lit(None)})
            )
            rows = quarantined.filter(event_time.isNull()).unionByName(
                _to_intake_rows(recovered, col("time_text"))
            )
            self.table.rewrite({_QUARANTINE}, rows)
        return self


def _to_intake_rows(validated: DataFrame, recovered_from: Column) -> DataFrame:
    event_date = utc_date("occurred_at").cast("string")
    return validated.select(
        "message_id",
        *INCIDENT_COLUMNS,
        recovered_from.cast("string").alias("recovered_from"),
        "evidence",
        when(isnull("evidence"), event_date)
        .otherwise(_QUARANTINE)
        .alias("filed_under"),
    )


def write_quarantine(messages: DataFrame, output_path: str) -> DataFrame:
    """Write only the rejected messages, so that their senders can correct them."""
    rejected_messages = rejected(validate_messages(messages))
    return Table(messages.sparkSession, output_path).replace(rejected_messages).read()


@query
def decode_incidents(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Decode the full feed into a typed incident table that reports can share."""
    incident_store = IncidentStore(spark, job_folder(spark, store))
    incident_store.rebuild(tables.feed(spark, data_dir))
    return incident_store.incidents().select("message_id", *INCIDENT_COLUMNS)


@query
def reject_malformed(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Quarantine malformed feed messages and return them with their rejection reason."""
    quarantined = write_quarantine(
        tables.feed(spark, data_dir), job_folder(spark, store)
    )
    return quarantined.select("message_id", "reject_reason", "field_count", "time_text")


@query
def reprocess_rejected_times(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the incidents recovered from quarantine by lenient timestamp parsing.

    Updates the ``decode_incidents`` store, decoding the feed only if the store does not exist yet.
    """
    incident_store = IncidentStore(spark, job_folder(spark, store))
    if not incident_store.table.exists():
        incident_store.rebuild(tables.feed(spark, data_dir))
    incident_store.recover_times()
    time_text = col("recovered_from").alias("time_text")
    recovered = incident_store.incidents().filter(time_text.isNotNull())
    return recovered.select(
        "message_id",
        time_text,
        "occurred_at",
        "slot",
        "borough",
        "reason",
        "company",
        "delay_min",
    )
