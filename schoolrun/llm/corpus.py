"""Shared helpers for corpus operators: input tables, document keys and materialization."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from schoolrun.scratch import materialize
from schoolrun.session import default_settings

# Composite key that identifies and orders documents even when doc_id is null or not unique.
KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id bigint, key_hash bigint"
_MAX_ID = 2**63 - 1

MAX_BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from ``<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def coalesce_id(column: str = "doc_id") -> Column:
    """Cast an id column to bigint, replacing nulls with the maximum bigint value."""
    return coalesce(col(column).cast("bigint"), lit(_MAX_ID))


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS``, the sanitized ``text`` and a ``row`` struct of the original columns."""
    return docs.select(
        coalesce_id().alias("key_id"),
        xxhash64(sanitize_text()).alias("key_hash"),
        sanitize_text().alias("text"),
        struct("*").alias("row"),
    )


def unpack_rows(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing columns of the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def with_computed_columns(
    df: DataFrame,
    batch_func: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    input_col: Column,
    schema: str,
) -> DataFrame:
    """Add the columns that ``batch_func`` computes from ``input_col``, the only column sent to Python."""
    _set_default_arrow_batch_size(df.sparkSession)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (batch.to_struct_array() for batch in batch_func(batches))

    packed_df = df.select(
        struct("*").alias("row"), compute_columns(input_col).alias("computed")
    )
    names = packed_df.schema["computed"].dataType.names
    return unpack_rows(packed_df, **{name: col("computed")[name] for name in names})


def map_batches(
    df: DataFrame,
    batch_func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a default batch size of a few megabytes."""
    _set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(batch_func, schema)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage to survive executor loss, and clean up its shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def broadcast_if_few(
    narrow_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few numeric columns, up to ``max_rows`` rows."""
    return narrow_df.hint("broadcast") if narrow_df.count() <= max_rows else narrow_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    # Lower Spark's 64 MB default, since the JVM and Python hold several copies of each batch.
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
