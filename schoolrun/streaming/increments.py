"""Incremental batch loads that resume from a checkpoint."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from schoolrun.scratch import materialize
from schoolrun.sinks.table import Table
from schoolrun.streaming.run import Run


def load_new_rows(
    stream: DataFrame,
    table: Table,
    apply_increment: Callable[..., object],
    timestamp_col: str,
    num_increments: int = 1,
    store: bool = False,
    hold: Callable[[DataFrame], AbstractContextManager[DataFrame]] = nullcontext,
) -> None:
    """Pass rows added since the last load to ``apply_increment(df, position=...)``, then stop.

    Spark's checkpoint tracks new data by file or offset, so rows may have any timestamp. They are
    applied in ``num_increments`` equal ranges of ``timestamp_col``; null timestamps are dropped.
    ``apply_increment`` must commit the position to ``table`` so that an interrupted load does not
    repeat an increment.

    Filters are not pushed down to the stream's source, so each action rereads and recomputes the
    whole micro-batch. With ``store``, it is materialized once and increments are read from that
    copy, where Spark can skip the other time ranges. ``hold`` provides a context manager around
    all increments of a micro-batch, for callers that cache it instead.
    """
    micros = unix_micros(timestamp_col)
    bound_exprs = F.min(micros).alias("first"), F.max(micros).alias("last")

    def load_increments(batch_df: DataFrame, batch_id: int) -> None:
        if store:
            observation = Observation()
            batch_df = materialize(batch_df.observe(observation, *bound_exprs))
            min_ts = observation.get["first"]
            max_ts = observation.get["last"]
        else:
            min_ts, max_ts = batch_df.agg(*bound_exprs).first()
        if min_ts is None:
            return
        for step in range(1, num_increments + 1):
            end_ts = min_ts + (max_ts - min_ts) * step // num_increments
            if not table.has_reached([batch_id, end_ts]):
                _, prev_end_ts = max(
                    table.notes.get("position", []), [batch_id, min_ts - 1]
                )
                bounds = (timestamp_micros(lit(ts)) for ts in (prev_end_ts + 1, end_ts))
                apply_increment(
                    batch_df.filter(col(timestamp_col).between(*bounds)),
                    position=[batch_id, end_ts],
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with hold(batch_df.filter(col(timestamp_col).isNotNull())) as valid_df:
            load_increments(valid_df, batch_id)

    with Run(table.spark, table.path) as run:
        run.handle(stream, "load", process_batch)
