"""Lifecycle management for a job's streaming queries: start, resume and await termination."""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from schoolrun.files import HadoopDirectory
from schoolrun.operators.decoding import is_accepted
from schoolrun.operators.triage import accepted, rejected
from schoolrun.scratch import cached, scratch_scope
from schoolrun.session import (
    CONCURRENT_WRITERS_CONF,
    PARQUET_TIMESTAMP_CONF,
    ROCKSDB_STATE_CONF,
    default_settings,
    is_local,
)
from schoolrun.sinks.table import Table

# Processes one micro-batch, given its DataFrame and batch ID. The batch is replayed after a
# failure, so handlers pass the batch ID as the position of each write to make it idempotent.
BatchHandler = Callable[[DataFrame, int], None]

_POLL_INTERVAL_S = 0.5

# A plain rename is atomic on local disk, and the default manager spawns a process for each file.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


class ParquetAppendSink:
    """The append-only Parquet output of a streaming query, with exactly-once semantics."""

    def __init__(self, stream: DataFrame, path: str):
        self._stream = stream
        self.path = path

    def read(self) -> DataFrame:
        """Return the rows committed so far."""
        df = self._stream.sparkSession.read.schema(self._stream.schema).parquet(
            self.path
        )
        return df.select(self._stream.columns)

    def follow(self) -> DataFrame:
        """Read the output as a stream for downstream queries."""
        return self._stream.sparkSession.readStream.schema(self._stream.schema).parquet(
            self.path
        )


class Run:
    """One execution of a streaming job. Exiting its ``with`` block awaits termination.

    Checkpoints and tables are stored in ``<output>/runs/<number>``. The latest run is resumed
    unless ``fresh`` is set, which starts a new run that supersedes it. ``every`` is the trigger
    interval, such as "10 seconds"; if omitted, the job processes the available data and stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        fresh: bool = False,
        every: str | None = None,
    ):
        self.spark = spark
        self.output = output
        self._every = every
        self._queries: list[StreamingQuery] = []
        self._quarantines: list[Callable[[], DataFrame]] = []

        runs_dir = HadoopDirectory(spark, f"{output}/runs")
        latest_run = max(map(int, runs_dir.names("[0-9]*")), default=0)
        run_id = f"{latest_run + 1 if fresh or not latest_run else latest_run:06d}"
        self.folder = f"{output}/runs/{run_id}"
        self.start_no = len(runs_dir.names(f"{run_id}/starts/[0-9]*")) + 1
        runs_dir.create(
            f"{run_id}/starts/{self.start_no:06d}", spark.sparkContext.applicationId
        )
        self._settings = _stream_defaults(spark, runs_dir)

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self.wait()
        finally:
            self.stop()

    def fix(self, name: str, **parameters: object) -> None:
        """Record the parameters that stored results depend on; raise if they differ on resume."""
        params_dir = HadoopDirectory(self.spark, f"{self.folder}/parameters")
        current = repr(parameters)
        if not params_dir.has(name):
            params_dir.create(name, current)
        elif (previous := params_dir.read(name)) != current:
            raise ValueError(
                f"{name} began with {previous}, so {current} needs a fresh start"
            )

    def table(self, name: str, schema: str | None = None, **table_options) -> Table:
        """Return a table stored in this run's directory."""
        return Table(self.spark, f"{self.folder}/{name}", schema, **table_options)

    def append(
        self,
        stream: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> ParquetAppendSink:
        """Start appending a stream to Parquet files."""
        path = f"{self.folder}/{name}"
        writer = stream.writeStream.format("parquet").option("path", path)
        self._start(writer.partitionBy(*partition_by), name, settings or {})
        return ParquetAppendSink(stream, path)

    def handle(
        self, stream: DataFrame, name: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``handler``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        return self._start(stream.writeStream.foreachBatch(process_batch), name, {})

    def handle_incidents(
        self,
        validated: DataFrame,
        name: str,
        handler: BatchHandler,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start routing rejected messages to a quarantine table and incidents to ``handler``.

        Each micro-batch is decoded once and cached for both outputs. ``condense`` pre-aggregates
        it using ``group_incidents``, so that only totals are cached and passed to the handler.
        """
        quarantine = self.table(f"{name}_quarantine")
        self._quarantines.append(quarantine.read)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(condense(batch_df) if condense else batch_df) as decoded:
                if not quarantine.exists() or not rejected(decoded).isEmpty():
                    quarantine.append(rejected(decoded), position=batch_id)
                handler(accepted(decoded), batch_id)

        return self.handle(validated, name, process_batch)

    def share_incidents(self, validated: DataFrame, name: str) -> DataFrame:
        """Return the accepted incidents as a stream that multiple queries can read.

        A stateful query has only one sink, so it cannot also write the rejected messages. An
        upstream query therefore decodes the feed once and stages it, partitioned by ``accepted``.
        """
        flagged = validated.withColumn("accepted", is_accepted())
        staging = self.append(
            flagged, f"{name}_intake", ["accepted"], CONCURRENT_WRITERS_CONF
        )
        self._quarantines.append(
            lambda: rejected(staging.read().filter("NOT accepted"))
        )
        if not self._every:
            self.wait()
        return accepted(staging.follow().filter("accepted").drop("accepted"))

    def rejects(self) -> DataFrame:
        """Return the malformed messages that this run has quarantined so far."""
        return reduce(DataFrame.union, (read() for read in self._quarantines))

    def wait(self, timeout_s: float = float("inf")) -> bool:
        """Return whether all queries terminate within the timeout. Raise if any query fails."""
        deadline = time.monotonic() + timeout_s
        while not all(
            [query.awaitTermination(_POLL_INTERVAL_S) for query in self._queries]
        ):
            if time.monotonic() >= deadline:
                return False
        return True

    def stop(self) -> None:
        """Stop all queries. A restart resumes from their checkpoints."""
        for query in self._queries:
            query.stop()

    def _start(
        self, writer: DataStreamWriter, name: str, settings: Mapping[str, object]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        with default_settings(self.spark, {**self._settings, **settings}):
            query = writer.outputMode("append").trigger(**trigger).start()
        self._queries.append(query)
        return query


def _stream_defaults(
    spark: SparkSession, checkpoint_dir: HadoopDirectory
) -> dict[str, object]:
    # State partitions are never coalesced, and Spark's default of 200 overloads a single machine.
    local_conf = {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    state_conf = local_conf if is_local(spark) else ROCKSDB_STATE_CONF
    checkpoint_conf = (
        _CHECKPOINT_MANAGER_CONF if checkpoint_dir.is_on_local_disk() else {}
    )
    return {**PARQUET_TIMESTAMP_CONF, **state_conf, **checkpoint_conf}
