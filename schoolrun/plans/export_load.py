"""Incremental loading of export files, with an audit trail of each line's outcome."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    last,
    max_by,
    min_by,
    unix_seconds,
    when,
)

from schoolrun.operators.decoding import INCIDENT_COLUMNS, is_accepted
from schoolrun.operators.triage import validate_lines
from schoolrun.sinks.table import Table
from schoolrun.sources.exports import (
    BLOCK_KEYS,
    is_header,
    list_exports,
    read_export_blocks,
)


class ExportStore:
    """Store of all loaded export lines, each classified as incident, quarantine or header.

    The three outcomes are partitions of one table, so each load is a single commit and the small
    header partition serves as the manifest of loaded exports.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._lines = Table(spark, path, partition_by="outcome", regroup=False)

    def load(self, export_dir: str) -> "ExportStore":
        """Append new exports from a directory. Previously loaded files are not opened."""
        new_files = self._not_loaded(export_dir) if self._lines.exists() else None
        if new_files != []:
            self._lines.append(
                _classify_lines(read_export_blocks(self._spark, export_dir, new_files))
            )
        return self

    def incidents(self) -> DataFrame:
        """Return the cleaned incidents with their source file name."""
        return self._lines.read({"incident"}).select("file_name", *INCIDENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source position and rejection reason."""
        return self._lines.read({"quarantine"}).select(
            "file_name", *BLOCK_KEYS, "row_no", "evidence.*"
        )

    def ledger(self) -> DataFrame:
        """Return line counts by outcome, time range and out-of-order incident count per export.

        An incident is out of order if it occurred before the preceding one. These are counted
        within each block, shuffling only positions and timestamps. Those at block boundaries are
        derived from each block's first and last incident.
        """
        outcome = col("outcome")
        reject_reason = when(outcome == "quarantine", col("reject_reason"))
        event_time = _incident_time()
        epoch_secs = unix_seconds(_incident_time())
        incident_row_no = when(outcome == "incident", col("row_no"))
        count_filters = {
            "data_lines": outcome != "header",
            "accepted": outcome == "incident",
            "bad_field_count": reject_reason == "field_count",
            "bad_timestamp": reject_reason == "timestamp",
        }
        block_window = Window.partitionBy("file_name", *BLOCK_KEYS).orderBy("row_no")
        block_stats = (
            self._lines.read()
            .withColumn(
                "steps_back", epoch_secs < _previous_non_null(epoch_secs, block_window)
            )
            .groupBy("file_name", *BLOCK_KEYS)
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in count_filters.items()
                ),
                F.min(event_time).alias("earliest"),
                F.max(event_time).alias("latest"),
                count_if("steps_back").alias("steps_within"),
                min_by(epoch_secs, incident_row_no).alias("opening"),
                max_by(epoch_secs, incident_row_no).alias("closing"),
            )
        )
        file_window = Window.partitionBy("file_name").orderBy(*BLOCK_KEYS)
        starts_out_of_order = col("opening") < _previous_non_null(
            col("closing"), file_window
        )
        return (
            block_stats.withColumn("opens_earlier", starts_out_of_order)
            .groupBy("file_name")
            .agg(
                *(F.sum(name).alias(name) for name in count_filters),
                F.min("earliest").alias("first_occurred_at"),
                F.max("latest").alias("last_occurred_at"),
                (F.sum("steps_within") + count_if("opens_earlier")).alias("steps_back"),
            )
        )

    def _not_loaded(self, export_dir: str) -> list[str]:
        all_files = list_exports(self._spark, export_dir)
        new_files = all_files.join(self._lines.read({"header"}), "file_name", "anti")
        return [row.file_name for row in new_files.collect()]


def _classify_lines(blocks: DataFrame) -> DataFrame:
    outcome = (
        when(is_header(), "header")
        .when(is_accepted(), "incident")
        .otherwise("quarantine")
    )
    validated = validate_lines(
        blocks, "file_name", *BLOCK_KEYS, "row_no", *INCIDENT_COLUMNS
    )
    return validated.withColumn("outcome", outcome)


def _incident_time() -> Column:
    # A header may parse as an incident, but must not contribute an event time.
    return when(col("outcome") == "incident", col("occurred_at"))


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
