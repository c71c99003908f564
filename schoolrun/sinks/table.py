"""Parquet tables with atomic commits.

Overwriting Parquet in place corrupts the table if the job fails mid-write, and cannot record the
job's progress. Instead, every write goes to a new directory, and a small commit file then lists
the directories that make up the table. Nothing is overwritten or deleted::

    <table>/data/write=<tier>_<id>/<partition column>=<value>/part-*.parquet
    <table>/commits/<version>.json
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from itertools import count
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from schoolrun.files import HadoopDirectory
from schoolrun.operators.ranking import latest
from schoolrun.scratch import BROADCAST_BYTES, materialize, text_size_bytes
from schoolrun.session import (
    CONCURRENT_WRITERS_CONF,
    PARQUET_TIMESTAMP_CONF,
    default_settings,
)

# Number of same-tier writes to a partition that triggers compaction into one next-tier write.
PACK_WRITES = 32

# Per-file overhead dominates for small partitions, so spread them across all cores.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_WRITTEN_IN_COLUMN = "_written_in"

# Takes the union of existing rows and incoming changes, and returns the rows to keep.
Combine = Callable[[DataFrame], DataFrame]


class Table:
    """A single-writer, multi-reader table.

    Every write accepts keyword ``notes``, metadata that is committed atomically with the rows.
    The ``position`` note is a monotonically increasing number, such as a micro-batch ID, or a list
    of them. Writes at or before the committed position are skipped, so replays are idempotent.

    ``schema`` allows reading the table before its first write. ``partition_by`` names a non-null
    column of dates, numbers or plain words. Rows are rebalanced on it to produce few, evenly sized
    files; disable ``regroup`` if it has low cardinality.

    With a non-null ``key``, the table is merge-on-read: an appended row supersedes those with the
    same key, so an update writes only the changed rows. The row that sorts highest on
    ``newest_by`` is kept, by default the last one written. Superseded rows are filtered out on
    read and dropped permanently during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
        regroup: bool = True,
        key: Sequence[str] = (),
        newest_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition_by = partition_by
        self._regroup = regroup
        self._key = list(key)
        self._newest_by = list(newest_by)
        self._commits = HadoopDirectory(spark, f"{path}/commits")
        self._version = 0
        self._commit: dict[str, Any] = {"folders": [], "notes": {}}
        self._current()

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata, with the latest value for each key."""
        return self._current()["notes"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return "schema" in self._current()

    def has_reached(self, position: int | list[int] | None) -> bool:
        """Return whether a write at or after ``position`` has been committed."""
        committed = self.notes.get("position")
        return position is not None and committed is not None and position <= committed

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all partitions, or the given ones. Later writes are not visible."""
        return self._resolved(self._read(self._folders(partitions))).drop(
            _WRITTEN_IN_COLUMN
        )

    def log(self) -> DataFrame:
        """Read the rows as stored, including superseded ones. This requires no shuffle."""
        return self._read(self._folders()).drop(_WRITTEN_IN_COLUMN)

    def lookup(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Semi-join the table with ``df`` on ``on``, reading only the partitions ``df`` touches.

        Files outside the range of the first join key are skipped, and the rest are shuffled only
        if ``df`` is large. ``df`` is evaluated twice, so it should be cached or materialized.
        """
        if not self._folders():
            return self.read()
        first_key = col(on[0])
        can_prune = dict(df.dtypes)[on[0]] in ("string", "bigint")
        bounds = [F.min(first_key), F.max(first_key)] if can_prune else []
        key_bytes, partitions, *bounds = df.agg(
            text_size_bytes(*on), self._partitions_of(), *bounds
        ).first()
        existing = self._read(self._folders(partitions))
        existing = (
            existing.filter(first_key.between(*map(lit, bounds)))
            if can_prune
            else existing
        )
        keys_df = df.select(*on).hint(
            "broadcast" if key_bytes <= BROADCAST_BYTES else "merge"
        )
        return self._resolved(existing.join(keys_df, list(on), "semi")).select(
            self._schema.names
        )

    def fetch(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the result of ``lookup``, materialized for reuse.

        A new table's empty result is not materialized, so the optimizer can eliminate its joins.
        """
        matched = self.lookup(df, on)
        return materialize(matched) if self._folders() else matched

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return {
            _partition_of(folder) for folder in self._folders() if self._partition_by
        }

    def replace(self, df: DataFrame, **notes: Any) -> Self:
        """Overwrite the whole table with ``df``."""
        return self.rewrite(None, df, **notes)

    def append(self, df: DataFrame, **notes: Any) -> Self:
        """Append ``df`` to the table."""
        return self.rewrite((), df, **notes)

    def insert_new(self, df: DataFrame, on: Sequence[str], **notes: Any) -> Self:
        """Insert the rows with no ``lookup`` match. ``df`` should be cached or materialized."""
        existing_keys = self.lookup(df, on).select(*on)
        return self.append(
            df.join(existing_keys, list(on), "anti").select(df.columns), **notes
        )

    def upsert(self, changes: DataFrame, combine: Combine, **notes: Any) -> Self:
        """Upsert cached or materialized ``changes`` via ``combine``, writing only affected keys."""
        return self.append(
            combine(self.lookup(changes, self._key).unionByName(changes)), **notes
        )

    def merge(self, changes: DataFrame, combine: Combine, **notes: Any) -> Self:
        """Merge cached or materialized ``changes`` by rewriting the affected partitions in full."""
        affected = (
            changes.agg(self._partitions_of()).first()[0] if self._folders() else None
        )
        return self.rewrite(
            affected, combine(self.read(affected).unionByName(changes)), **notes
        )

    def rewrite(
        self, partitions: Collection[str] | None, df: DataFrame, **notes: Any
    ) -> Self:
        """Remove the given partitions (all if None) and add ``df`` in a single commit."""
        if not self.has_reached(notes.get("position")):
            self._swap(self._folders(partitions), df, notes)
            self._pack()
        return self

    def retired_folders(self) -> list[str]:
        """List unreferenced write directories for a retention job to delete."""
        active = {folder.partition("/")[0] for folder in self._folders()}
        write_dirs = HadoopDirectory(self.spark, f"{self.path}/data").names("write=*")
        return [f"{self.path}/data/{name}" for name in write_dirs if name not in active]

    def _partitions_of(self) -> Column:
        """Return an aggregate of distinct partition values, or null (all) if unpartitioned."""
        column = self._partition_by
        return collect_set(col(column).cast("string")) if column else lit(None)

    def _resolved(self, df: DataFrame) -> DataFrame:
        return (
            latest(df, self._key, [*self._newest_by, _WRITTEN_IN_COLUMN])
            if self._key
            else df
        )

    def _folders(self, partitions: Collection[str] | None = None) -> list[str]:
        folders = self._current()["folders"]
        return [
            name
            for name in folders
            if partitions is None or _partition_of(name) in partitions
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType(list(self._schema))
        if self._key:
            schema.add(_WRITTEN_IN_COLUMN, "long")
        if not folders:
            return empty_dataframe(self.spark, schema)
        base_path = f"{self.path}/data"
        parallelism = self.spark.sparkContext.defaultParallelism
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with default_settings(self.spark, listing_conf):
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            df = reader.parquet(*(f"{base_path}/{name}" for name in folders))
        return df.select(schema.names)

    def _pack(self) -> None:
        """Run tiered compaction to limit files per partition with low write amplification."""
        for tier in count():
            in_tier = [
                name for name in self._folders() if name.startswith(f"write={tier}_")
            ]
            counts = Counter(map(_partition_of, in_tier))
            to_compact = [
                name for name in in_tier if counts[_partition_of(name)] >= PACK_WRITES
            ]
            if not to_compact:
                return
            self._swap(to_compact, self._resolved(self._read(to_compact)), {}, tier + 1)

    def _swap(
        self, old_folders: Sequence[str], df: DataFrame, notes: dict, tier: int = 0
    ) -> None:
        """Atomically replace ``old_folders`` with ``df``. Fails if another writer commits first."""
        retained = set(self._commit["folders"]).difference(old_folders)
        if self._key and _WRITTEN_IN_COLUMN not in df.columns:
            df = df.withColumn(_WRITTEN_IN_COLUMN, lit(self._version + 1).cast("long"))
        commit = {
            "schema": df.drop(_WRITTEN_IN_COLUMN).schema.jsonValue(),
            "key": self._key,
            "newest_by": self._newest_by,
            "partition_by": self._partition_by,
            "folders": sorted(
                retained.union(self._write(df, f"write={tier}_{uuid4().hex}"))
            ),
            "notes": {**self._commit["notes"], **notes},
        }
        self._commits.create(_commit_name(self._version + 1), json.dumps(commit))

    def _write(self, df: DataFrame, write_dir: str) -> list[str]:
        path = f"{self.path}/data/{write_dir}"
        if self._partition_by is None:
            with default_settings(df.sparkSession, PARQUET_TIMESTAMP_CONF):
                df.write.parquet(path)
            return [write_dir]
        if self._regroup:
            df = df.hint("rebalance", self._partition_by)
        write_conf = _PARALLEL_WRITE_CONF if self._regroup else CONCURRENT_WRITERS_CONF
        with default_settings(
            df.sparkSession, {**PARQUET_TIMESTAMP_CONF, **write_conf}
        ):
            df.write.partitionBy(self._partition_by).parquet(path)
        return [
            f"{write_dir}/{name}"
            for name in HadoopDirectory(self.spark, path).names("*=*")
        ]

    def _current(self) -> dict[str, Any]:
        """Return the latest commit.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, step = self._version, 1
        while step:
            found = self._commits.has(_commit_name(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        if version > self._version:
            self._load(version)
        return self._commit

    def _load(self, version: int) -> None:
        commit = json.loads(self._commits.read(_commit_name(version)))
        self._schema = StructType.fromJson(commit["schema"])
        self._partition_by = commit["partition_by"]
        self._key, self._newest_by = commit["key"], commit["newest_by"]
        self._commit, self._version = commit, version


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]
