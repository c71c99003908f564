"""Cross-document line deduplication, backed by an index with incremental inserts and deletes."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    first,
    lit,
    struct,
)

from schoolrun.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    broadcast_if_few,
    coalesce_id,
    pack_with_key,
    map_batches,
    stored,
    sanitize_text,
    unpack_rows,
    with_computed_columns,
)
from schoolrun.llm.cuckoo import (
    FILTER_SCHEMA,
    with_filter_address,
    count_keys,
    probe_filters,
    update_filters,
)

_TABLE_SCHEMAS = {
    "members": f"{KEY_SCHEMA}, lines array<binary>, sign bigint",
    "counts": "line binary, refs bigint",
    "filters": FILTER_SCHEMA,
}
_SETTINGS = ("min_documents", "min_chars", "shards", "shard_lines")


@dataclass(frozen=True)
class LineIndex:
    """Index of common lines, meaning those that occur in at least ``min_documents`` documents.

    Lines are normalised by stripping leading and trailing ASCII whitespace and lowercasing A-Z,
    then identified by a 128-bit digest. Normalised lines shorter than ``min_chars`` code points
    are never counted.

    - ``counts`` stores exact reference counts as deltas to be summed per ``line``.
    - ``members`` is a change log of each document's lines, with ``sign`` 1 for an insert and -1 for
      a delete. This allows a document to be deleted when its text is no longer available.
    - ``filters`` stores ``shards`` cuckoo filters of the common lines, using a few bytes per line.
      They let nearly all other lines skip the lookup in ``counts``. Each shard is updated by a
      single task, so once shards average more than ``shard_lines`` lines, the shard count is
      increased and the filters are rebuilt from ``counts``.

    Updates append to the first two tables and return a new index. The previous index stays valid.
    """

    members: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_documents: int = 10
    min_chars: int = 1
    shards: int = 256
    shard_lines: int = 100_000

    @classmethod
    def empty(cls, spark: SparkSession, **settings: int) -> "LineIndex":
        """Create an empty index."""
        tables = {
            name: _create_empty_df(spark, schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, **settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index from a directory written by ``save``."""
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in _TABLE_SCHEMAS}
        return cls(**tables, **spark.read.parquet(f"{path}/settings").first().asDict())

    def save(self, path: str) -> None:
        """Write a compacted snapshot of the index to a new directory."""
        settings = (lit(getattr(self, name)).alias(name) for name in _SETTINGS)
        _get_active_members(self.members).write.parquet(f"{path}/members")
        _sum_ref_counts(self.counts).write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")
        # Write the settings last so that a partially saved index cannot be loaded.
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index, skipping any that are already indexed."""
        incoming_docs = stored(self._lines_of(docs).dropDuplicates(KEY_COLUMNS))
        new_docs = incoming_docs.join(
            self._members_among(incoming_docs), KEY_COLUMNS, "left_anti"
        )
        return self._changed(new_docs.withColumn("sign", lit(1)))

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove all documents with a matching ``doc_id``. Unknown IDs are ignored."""
        to_delete = self._members_among(
            stored(doc_ids.select(coalesce_id().alias("key_id")).distinct())
        )
        return self._changed(to_delete.withColumn("sign", lit(-1)))

    def references(self, lines: DataFrame) -> DataFrame:
        """Return the document frequency (``refs``) of each ``line`` in a materialised DataFrame.

        Lines that occur in no indexed document are omitted.
        """
        lookup_keys = broadcast_if_few(lines.select("line"))
        return _sum_ref_counts(self.counts.join(lookup_keys, "line", "left_semi"))

    def remove_common_lines(self, docs: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text`` (the text with common lines removed).

        Lines are split on LF. Null or empty text counts as one empty line, and ``kept_text`` is
        empty if every line is removed. The documents do not need to be in the index.
        """
        lines = self._lines_of(docs).select(
            *KEY_COLUMNS, explode("lines").alias("line")
        )
        candidates = stored(
            probe_filters(with_filter_address(lines, "line", self.shards), self.filters)
        )
        ref_counts = self.references(stored(candidates.select("line").distinct()))
        common_lines = stored(ref_counts.filter(col("refs") >= self.min_documents))
        to_drop = (
            candidates.join(broadcast_if_few(common_lines), "line", "left_semi")
            .groupBy(*KEY_COLUMNS)
            .agg(collect_set("line").alias("common"))
        )
        cleaned = with_computed_columns(
            pack_with_key(docs).drop("text").join(stored(to_drop), KEY_COLUMNS, "left"),
            _remove_lines,
            struct(sanitize_text("row.text").cast("binary").alias("text"), "common"),
            "n_lines bigint, n_dropped bigint, kept_text string",
        )
        return unpack_rows(
            cleaned, **{name: col(name) for name in cleaned.columns[-3:]}
        )

    def _lines_of(self, docs: DataFrame) -> DataFrame:
        texts = pack_with_key(docs).select(*KEY_COLUMNS, col("text").cast("binary"))
        compute_digests = partial(_compute_line_digests, self.min_chars)
        return map_batches(texts, compute_digests, f"{KEY_SCHEMA}, lines array<binary>")

    def _members_among(self, ids: DataFrame) -> DataFrame:
        lookup_keys = broadcast_if_few(ids.select("key_id"))
        return stored(
            _get_active_members(self.members.join(lookup_keys, "key_id", "left_semi"))
        )

    def _changed(self, changes: DataFrame) -> "LineIndex":
        deltas = stored(
            _sum_ref_counts(
                changes.select(explode("lines"), "sign").toDF("line", "refs")
            )
        )
        previous_refs = coalesce("before", lit(0))
        is_common = previous_refs + col("refs") >= self.min_documents
        filter_updates = stored(
            deltas.join(self.references(deltas).toDF("line", "before"), "line", "left")
            .filter(is_common != (previous_refs >= self.min_documents))
            .select("line", is_common.alias("added"))
        )
        updated_index = replace(
            self,
            members=self.members.unionByName(changes),
            counts=self.counts.unionByName(deltas),
        )
        return updated_index._with_filters_updated(filter_updates)

    def _with_filters_updated(self, updates: DataFrame) -> "LineIndex":
        """Update the filters for lines that crossed ``min_documents`` in either direction.

        ``counts`` must already be up to date.
        """
        is_added = col("added")
        net_added = updates.agg(count_if(is_added) - count_if(~is_added)).first()[0]
        required_shards = ceil(
            (count_keys(self.filters) + net_added) / self.shard_lines
        )
        if required_shards > self.shards:
            resized_index = replace(
                self, filters=self.filters.limit(0), shards=2 * required_shards
            )
            return resized_index._with_shards_built(self.counts)

        filters = stored(
            update_filters(
                self.filters, with_filter_address(updates, "line", self.shards)
            )
        )
        full_shards = filters.filter(col("slots").isNull()).select("shard")
        if full_shards.isEmpty():
            return replace(self, filters=filters)
        shard_counts = with_filter_address(self.counts, "line", self.shards).join(
            broadcast_if_few(full_shards), "shard"
        )
        return replace(self, filters=filters.dropna())._with_shards_built(shard_counts)

    def _with_shards_built(self, counts: DataFrame) -> "LineIndex":
        """Build the filters for missing shards. ``counts`` must hold all rows for those shards."""
        common_lines = _sum_ref_counts(counts).filter(col("refs") >= self.min_documents)
        keys = with_filter_address(common_lines, "line", self.shards).withColumn(
            "added", lit(True)
        )
        return replace(self, filters=stored(update_filters(self.filters, keys)))


def remove_common_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """Build an index from ``docs`` and apply ``LineIndex.remove_common_lines`` to them."""
    return (
        LineIndex.empty(docs.sparkSession, **settings)
        .insert(docs)
        .remove_common_lines(docs)
    )


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>))").limit(0)


def _sum_ref_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("line").agg(F.sum("refs").alias("refs")).filter(col("refs") != 0)
    )


def _get_active_members(members: DataFrame) -> DataFrame:
    totals = members.groupBy(*KEY_COLUMNS).agg(
        first("lines").alias("lines"), F.sum("sign").alias("sign")
    )
    return totals.filter(col("sign") > 0)


def _digest(key: bytes) -> bytes:
    return hashlib.sha256(key).digest()[:16]


def _compute_line_digests(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_lines(text: bytes) -> list[bytes]:
        unique_lines = dict.fromkeys(map(bytes.strip, text.lower().split(b"\n")))
        return [
            _digest(line) for line in unique_lines if len(line.decode()) >= min_chars
        ]

    for batch in batches:
        digests = pa.array(
            map(hash_lines, batch["text"].to_pylist()), pa.list_(pa.binary())
        )
        yield batch.select(KEY_COLUMNS).append_column("lines", digests)


def _remove_lines(batches: Iterator[pa.StructArray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for text, common_digests in zip(
            *(column.to_pylist() for column in batch.flatten())
        ):
            kept_lines = lines = text.split(b"\n")
            if to_drop := set(common_digests or ()):
                kept_lines = [
                    line
                    for line in lines
                    if _digest(line.strip().lower()) not in to_drop
                ]
            results.append(
                (len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines))
            )
        n_lines, n_dropped, texts = zip(*results)
        kept_text = pa.array(texts, pa.string())
        yield pa.record_batch(
            {"n_lines": n_lines, "n_dropped": n_dropped, "kept_text": kept_text}
        )
