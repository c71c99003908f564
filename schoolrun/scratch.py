"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json, zeroifnull

from schoolrun.files import HadoopDirectory
from schoolrun.session import PARQUET_TIMESTAMP_CONF, default_settings, is_local

BROADCAST_BYTES = 32 * 2**20

_SHORT_LIVED_CACHE = {
    # Compression costs nearly as much as decoding the feed, and the cache is read only a few times.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small results; otherwise every shuffle partition costs a task and a file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="schoolrun-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def job_folder(spark: SparkSession, store: str | None) -> str:
    """Return a named query's table directory: ``store`` to resume from, or a new scratch path."""
    return store or scratch_path(spark, "job")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    This truncates the lineage, lets several steps reuse an expensive result, and gives Spark
    accurate size statistics, so it broadcasts the result only if it is small.
    """
    spark = rows.sparkSession
    dir_name = f"step-{uuid4().hex}"
    if (scoped_dirs := _scoped_paths.get()) is not None:
        scoped_dirs.append(dir_name)
    path = f"{get_scratch_root(spark)}/{dir_name}"
    with default_settings(spark, PARQUET_TIMESTAMP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def text_size_bytes(*columns: str) -> Column:
    """Return an aggregate of the columns' JSON size in bytes, a safe bound on broadcast size."""
    return zeroifnull(F.sum(octet_length(to_json(struct(*columns)))))


def is_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast."""
    return df.agg(text_size_bytes("*")).first()[0] <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its JSON size is within ``max_bytes``.

    Larger DataFrames are left to shuffle joins.
    """
    return df.hint("broadcast") if is_small(df, max_bytes) else df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's ``materialize`` output on exit, so long runs do not leak files."""
    scoped_dirs: list[str] = []
    token = _scoped_paths.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for dir_name in scoped_dirs:
            HadoopDirectory(spark, get_scratch_root(spark)).discard(dir_name)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lost partitions are recomputed from lineage."""
    with default_settings(rows.sparkSession, _SHORT_LIVED_CACHE):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
