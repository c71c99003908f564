"""Readers for a directory of text exports, with one incident per line and a header in each file.

An export is either a single file or a subdirectory of part files ordered by name.
Large files are split into blocks and read in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from schoolrun.files import HadoopDirectory, escape_glob
from schoolrun.session import NO_FILE_AGE_LIMIT_OPTIONS
from schoolrun.sources.line_numbers import number_rows

BLOCK_KEYS = ("part", "block_start")


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` of each export under ``path`` without opening any files."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.select(_export_name(spark, path)).distinct()


def scan_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-header lines, including blank ones, as ``line_text`` in no guaranteed order."""
    lines = _number_lines(spark.read.text(path, recursiveFileLookup=True))
    return lines.filter(~is_header()).select("line_text")


def stream_exports(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream non-header export lines as messages, so streaming jobs can run without a broker.

    ``sender`` is the file path and ``arrived_at`` is the file's modification time. The message
    ID, partition and offset are null.
    """
    reader = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS).options(
        **(options or {})
    )
    lines = _number_lines(
        reader.text(path, recursiveFileLookup=True),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("_metadata.file_path").alias("sender"),
    )
    null_cols = ("message_id", "partition_no", "log_offset")
    return lines.filter(~is_header()).select(
        *(lit(None).cast("long").alias(name) for name in null_cols),
        "arrived_at",
        "sender",
        col("line_text").cast("binary").alias("payload"),
    )


def read_export_blocks(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read each line of the named exports (default: all) with its export ``file_name`` and block.

    Headers and blank lines are included, and ``row_no`` is the line number within each block.
    """
    paths = (
        [path] if names is None else [escape_glob(f"{path}/{name}") for name in names]
    )
    return _number_lines(
        spark.read.text(paths, recursiveFileLookup=True),
        _export_name(spark, path),
        col("_metadata.file_path").alias("part"),
    )


def is_header() -> Column:
    """Return a predicate matching the first line of each file, regardless of its content."""
    return (col("block_start") == 0) & (col("row_no") == 1)


def _export_name(spark: SparkSession, path: str) -> Column:
    name_pattern = rf"\A[^:/]+:(?://[^/]*)?/(?:[^/]+/){{{HadoopDirectory(spark, path).depth()}}}([^/]+)"
    encoded_name = regexp_extract("_metadata.file_path", name_pattern, 1)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def _number_lines(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``extra_cols``, ``block_start`` and ``line_text``, and add a per-block ``row_no``."""
    lines = text_df.select(
        *extra_cols,
        col("_metadata.file_block_start").alias("block_start"),
        make_valid_utf8("value").alias("line_text"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block_id"),
    )
    return lines.mapInArrow(
        number_rows, StructType(lines.schema.fields[:-1]).add("row_no", "long")
    )
