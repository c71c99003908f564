"""Tables that track incident corrections: current state (SCD Type 1) and history (SCD Type 2).

Lines with the same non-empty incident number are versions of one incident. Each incremental load
appends only the rows it changes, regardless of table size.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from schoolrun.catalog import query
from schoolrun.functions.incidents import has_incident_number
from schoolrun.functions.times import parse_time
from schoolrun.operators.decoding import (
    INCIDENT_VALUES,
    decode_messages,
    is_accepted,
    parse_messages,
)
from schoolrun.operators.running import (
    next_non_null,
    get_boundary_groups,
    with_range_segments,
    previous_value,
    running_sum,
    with_running_columns,
)
from schoolrun.scratch import cached, job_folder, materialize, scratch_scope
from schoolrun.sinks.table import Table
from schoolrun.sources import tables
from schoolrun.streaming.increments import load_new_rows
from schoolrun.streaming.run import Run

# The version that sorts highest on these columns is current. "feed" sorts after "export".
_SOURCE_COLUMNS = ("origin", "file_name", "sequence_no")
_PRECEDENCE_ORDER = ("updated_at", *_SOURCE_COLUMNS)

_INCIDENT_KEYS = ("incident_no",)
_PAYLOAD_COLUMNS = (*_INCIDENT_KEYS, *INCIDENT_VALUES)
_ARRIVAL_ORDER = ("valid_from", "message_id")
_UPDATE_COLUMNS = (*_INCIDENT_KEYS, *_ARRIVAL_ORDER, *INCIDENT_VALUES)

_VALUES_SCHEMA = "occurred_at timestamp, borough string, reason string, company string, delay_min bigint"
_CURRENT_SCHEMA = (
    f"incident_no string, {_VALUES_SCHEMA}, updated_at timestamp, origin string, file_name string, "
    "sequence_no bigint"
)
_HISTORY_SCHEMA = (
    f"incident_no string, valid_from timestamp, message_id bigint, {_VALUES_SCHEMA}, "
    "version_no bigint, valid_to timestamp"
)


class CurrentIncidents:
    """The current version of each incident. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            f"{path}/current",
            _CURRENT_SCHEMA,
            key=_INCIDENT_KEYS,
            newest_by=_PRECEDENCE_ORDER,
        )
        self.quarantine = Table(spark, f"{path}/quarantine", key=_SOURCE_COLUMNS)

    def merge_export(self, lines: DataFrame) -> "CurrentIncidents":
        """Upsert export lines. The input must not include header lines."""
        raw_lines = lines.select(
            lit("export").alias("origin"),
            "file_name",
            col("line_no").alias("sequence_no"),
            col("line_text").cast("binary").alias("payload"),
        )
        with self._screened(_parse_versions(raw_lines)) as parsed:
            return self._merge(parsed)

    def merge_feed(
        self, messages: DataFrame, decoded: bool = False, **notes: Any
    ) -> "CurrentIncidents":
        """Upsert topic messages, recording ``notes`` as commit metadata.

        Set ``decoded`` if they come from a batch that ``catch_up`` already decoded and validated.
        """
        if decoded:
            return self._merge(messages, **notes)
        with self._screened(_parse_versions(_extract_feed_lines(messages))) as parsed:
            return self._merge(parsed, **notes)

    def catch_up(
        self, lines: DataFrame, messages: DataFrame, increments: int = 1
    ) -> "CurrentIncidents":
        """Upsert new rows from both streams: export lines first, then messages in increments."""
        with Run(self.table.spark, self.table.path) as run:
            run.handle(lines, "export", lambda batch_df, _: self.merge_export(batch_df))
        parsed = _parse_versions(
            _extract_feed_lines(messages, "arrived_at"), "arrived_at"
        )
        merge = partial(self.merge_feed, decoded=True)
        load_new_rows(
            parsed, self.table, merge, "arrived_at", increments, hold=self._screened
        )
        return self

    def read(self) -> DataFrame:
        """Return one row per incident number."""
        return self.table.read().select(
            "incident_no", "updated_at", "origin", *INCIDENT_VALUES
        )

    @contextmanager
    def _screened(self, parsed: DataFrame) -> Iterator[DataFrame]:
        """Quarantine rejected rows and keep the batch cached for merges inside the context."""
        # A batch can be an arbitrarily large backlog, so cache it on disk, not in executor memory.
        with cached(parsed, StorageLevel.DISK_ONLY):
            rejected = parsed.filter(~is_accepted()).select(
                *_SOURCE_COLUMNS, "reject_reason", "payload"
            )
            self.quarantine.append(rejected)
            yield parsed

    def _merge(self, parsed: DataFrame, **notes: Any) -> "CurrentIncidents":
        self.table.append(
            parsed.filter(is_accepted()).select(*_PAYLOAD_COLUMNS, *_PRECEDENCE_ORDER),
            **notes,
        )
        return self


class IncidentHistory:
    """SCD Type 2 history of each incident, with validity intervals based on arrival time.

    No-op updates are also stored, with a null version number, because one can become a version
    if a message with an earlier arrival time is loaded later.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, _HISTORY_SCHEMA, key=[*_INCIDENT_KEYS, "message_id"]
        )

    def extend(
        self, messages: DataFrame, decoded: bool = False, **notes: Any
    ) -> "IncidentHistory":
        """Apply messages idempotently and in any order, recording ``notes`` as commit metadata.

        Set ``decoded`` if ``catch_up`` already decoded and materialized the batch they come from.
        """
        with scratch_scope(self.table.spark):
            updates = messages if decoded else materialize(_extract_updates(messages))
            changed = _build_versions(
                self.table.fetch(updates, _INCIDENT_KEYS), updates
            )
            # Sort by incident key to enable data skipping in later lookups.
            self.table.append(changed.sortWithinPartitions(*_INCIDENT_KEYS), **notes)
        return self

    def catch_up(self, messages: DataFrame, increments: int = 1) -> "IncidentHistory":
        """Apply new messages from a stream, split into increments by arrival time."""
        extend = partial(self.extend, decoded=True)
        load_new_rows(
            _extract_updates(messages),
            self.table,
            extend,
            "valid_from",
            increments,
            store=True,
        )
        return self

    def read(self) -> DataFrame:
        """Return one row per version. ``valid_to`` is null for the current version."""
        versions = self.table.read().filter(col("version_no").isNotNull())
        return versions.select(
            *_INCIDENT_KEYS, "version_no", "valid_from", "valid_to", *INCIDENT_VALUES
        )

    def as_of(self, timestamp: Column) -> DataFrame:
        """Return the version of each incident that was current at ``timestamp``."""
        is_superseded = coalesce(col("valid_to") <= timestamp, lit(False))
        return self.read().filter((col("valid_from") <= timestamp) & ~is_superseded)


def _extract_feed_lines(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each message's source columns, payload and ``extra_cols``."""
    return messages.select(
        lit("feed").alias("origin"),
        lit("").alias("file_name"),
        col("message_id").alias("sequence_no"),
        "payload",
        *extra_cols,
    )


def _parse_versions(raw_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse each line into a version or a rejected row with its payload, keeping ``extra_cols``."""
    reject_reason = coalesce("reject_reason", when(~has_incident_number(), "no_number"))
    parsed = parse_messages(
        raw_lines,
        *raw_lines.columns,
        *_PAYLOAD_COLUMNS,
        "updated_text",
        "reject_reason",
    )
    return parsed.select(
        *_SOURCE_COLUMNS,
        *_PAYLOAD_COLUMNS,
        parse_time(col("updated_text")).alias("updated_at"),
        reject_reason.alias("reject_reason"),
        when(reject_reason.isNotNull(), col("payload")).alias("payload"),
        *extra_cols,
    )


def _extract_updates(messages: DataFrame) -> DataFrame:
    """Decode messages that have an incident number into updates valid from their arrival time."""
    updates = decode_messages(
        messages.withColumn("valid_from", col("arrived_at")), *_UPDATE_COLUMNS
    )
    return updates.filter(has_incident_number())


def _build_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign version numbers to updates that change a value, ending each where the next starts.

    Returns deduplicated new updates, plus ``existing`` rows whose ``version_no`` or ``valid_to``
    changed.
    """
    arrival, values, is_new, is_change = map(
        col, ("arrival", "stated", "is_new", "changes")
    )
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        updates.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    segmented = with_range_segments(combined, _INCIDENT_KEYS, _ARRIVAL_ORDER)
    partitioned = _repartition_updates(segmented)
    boundaries = _repartition_updates(get_boundary_groups(segmented, "incident_no"))
    # This ordering makes duplicates adjacent and puts the existing row first.
    order = ["arrival", "stated", "is_new"]
    segment = ["segment"]

    def detect_changes(df: DataFrame) -> DataFrame:
        lag_cols = {
            "arrival_before": previous_value(arrival),
            "stated_before": previous_value(values),
        }
        is_duplicate = ~is_change & arrival.eqNullSafe(col("arrival_before"))
        return (
            with_running_columns(
                df, _INCIDENT_KEYS, order, segment, lag_cols, boundaries
            )
            .withColumn("changes", ~values.eqNullSafe(col("stated_before")))
            .filter(~is_duplicate)
        )

    version_cols = {
        "changes_so_far": running_sum(is_change.cast("long")),
        "next_change": next_non_null(when(is_change, arrival)),
    }
    versioned = with_running_columns(
        detect_changes(partitioned),
        _INCIDENT_KEYS,
        order,
        segment,
        version_cols,
        detect_changes(boundaries),
    )
    version_no = when(is_change, col("changes_so_far"))
    valid_to = when(is_change, col("next_change.valid_from"))
    is_up_to_date = version_no.eqNullSafe(col("version_no")) & valid_to.eqNullSafe(
        col("valid_to")
    )
    return versioned.filter(is_new | ~is_up_to_date).select(
        *_INCIDENT_KEYS,
        "arrival.*",
        "stated.*",
        version_no.alias("version_no"),
        valid_to.alias("valid_to"),
    )


def _repartition_updates(segmented: DataFrame) -> DataFrame:
    """Add arrival and value structs, shuffling once for both change detection and versioning."""
    structs = {"arrival": struct(*_ARRIVAL_ORDER), "stated": struct(*INCIDENT_VALUES)}
    return segmented.repartition(*_INCIDENT_KEYS, "segment").withColumns(structs)


@query
def incident_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the export, then the feed in increments; return each incident's current version."""
    current = CurrentIncidents(spark, job_folder(spark, store))
    streams = tables.export_stream(spark, data_dir), tables.feed_stream(spark, data_dir)
    return current.catch_up(*streams, increments=2).read()


@query
def incident_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally build and return the version history of each incident in the feed."""
    history = IncidentHistory(spark, job_folder(spark, store))
    return history.catch_up(tables.feed_stream(spark, data_dir), increments=2).read()
