"""Count tokens without materialising token ids, tokenising each distinct pre-token only once."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    sequence,
    when,
)

from schoolrun.llm.arrays import sizes_to_offsets, slice_batches
from schoolrun.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    pack_with_key,
    map_batches,
    stored,
)
from schoolrun.llm.piece_counters import PieceCounter

# Longer pre-tokens are never broadcast, which bounds the size of the broadcast table.
MAX_COMMON_CHARS = 32

_PRE_TOKENS_PER_TASK = 1_000_000
_SLICE_BYTES = 2**22


def build_pre_token_table(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and ``pieces``."""
    partial_counts = map_batches(
        pack_with_key(docs).select("text"),
        partial(_count_pre_tokens, counter),
        "pre_token string, occurrences bigint",
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    schema = "pre_token string, occurrences bigint, pieces bigint"
    return stored(
        map_batches(total_counts, partial(_with_piece_counts, counter), schema)
    )


def count_tokens(
    docs: DataFrame, counter: PieceCounter, max_common: int = 200_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row. Null or empty texts count as 0.

    Each document's pre-token frequencies are joined to the output of ``build_pre_token_table``.
    The join key is heavily skewed, so up to ``max_common`` frequent pre-tokens are broadcast and
    summed map-side, and the rest go through a shuffle join. Texts are never shuffled, which is why
    the other columns of ``docs`` are not returned.
    """
    pre_token_table = build_pre_token_table(docs, counter)
    terms = map_batches(
        pack_with_key(docs).select(
            *KEY_COLUMNS, col("row.doc_id").isNull().alias("anonymous"), "text"
        ),
        partial(
            _count_document_terms,
            counter,
            _collect_most_common(pre_token_table, max_common),
        ),
        f"{KEY_SCHEMA}, anonymous boolean, pre_token string, amount bigint, n_bytes bigint",
    )
    is_subtotal = col("pre_token").isNull()
    # Subtotal rows need no match. Salt their null join keys so they do not all go to one task.
    join_key = coalesce("pre_token", F.hash(*KEY_COLUMNS).cast("string"))
    piece_counts = pre_token_table.select(col("pre_token").alias("known"), "pieces")
    totals = (
        terms.join(piece_counts, join_key == col("known"), "left")
        .groupBy(*KEY_COLUMNS, "anonymous")
        .agg(
            F.sum(col("amount") * when(is_subtotal, 1).otherwise(col("pieces"))).alias(
                "all"
            ),
            F.max("n_bytes").alias("n_bytes"),
            count_if(is_subtotal).alias("copies"),
        )
    )
    return totals.select(
        when(~col("anonymous"), col("key_id")).alias("doc_id"),
        "n_bytes",
        expr("`all` div copies").alias("n_tokens"),
        explode(sequence(lit(1), "copies")).alias("copy"),
    ).drop("copy")


def _collect_most_common(pre_token_table: DataFrame, max_common: int) -> pa.Table:
    """Collect up to ``max_common`` of the most frequent short pre-tokens, in whole frequency bins."""
    candidates = pre_token_table.filter(length("pre_token") <= MAX_COMMON_CHARS)
    frequency_bin = floor(4 * log2("occurrences"))
    histogram = sorted(
        candidates.groupBy(frequency_bin).count().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if total <= max_common
    ]
    return (
        candidates.filter(frequency_bin.isin(top_bins))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_pre_tokens(
    counter: PieceCounter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    distinct = pa.array([], pa.string())
    occurrences = np.zeros(0, np.int64)
    for batch in slice_batches(batches, _SLICE_BYTES):
        pre_tokens = counter.pre_tokens(batch["text"])
        merged = pa.concat_arrays([distinct, pre_tokens.distinct]).dictionary_encode()
        codes = merged.indices.to_numpy()[len(distinct) :][pre_tokens.codes]
        totals = np.bincount(codes, minlength=len(merged.dictionary))
        totals[: len(distinct)] += occurrences
        distinct, occurrences = merged.dictionary, totals
        if len(distinct) >= _PRE_TOKENS_PER_TASK:
            yield pa.record_batch({"pre_token": distinct, "occurrences": occurrences})
            distinct = distinct[:0]
            occurrences = occurrences[:0]
    yield pa.record_batch({"pre_token": distinct, "occurrences": occurrences})


def _with_piece_counts(
    counter: PieceCounter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        piece_counts = map(
            counter.pieces, batch["pre_token"].to_numpy(zero_copy_only=False)
        )
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _count_document_terms(
    counter: PieceCounter, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token subtotal for common pre-tokens and frequencies for rare ones."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        pre_tokens = counter.pre_tokens(batch["text"])
        doc_keys = batch.drop_columns("text")
        piece_counts = common["pieces"].take(
            pc.index_in(pre_tokens.distinct, common["pre_token"])
        )
        subtotals = np.diff(
            sizes_to_offsets(piece_counts.fill_null(0).to_numpy()[pre_tokens.codes])[
                pre_tokens.offsets
            ]
        )
        byte_counts = pc.binary_length(batch["text"])
        yield _build_term_batch(doc_keys, pa.nulls(len(batch)), subtotals, byte_counts)

        is_rare = piece_counts.is_null().to_numpy()[pre_tokens.codes]
        n_distinct = len(pre_tokens.distinct)
        pairs, frequencies = np.unique_counts(
            pre_tokens.owners()[is_rare] * n_distinct + pre_tokens.codes[is_rare]
        )
        doc_indices, codes = np.divmod(pairs, n_distinct)
        rare_pre_tokens = pre_tokens.distinct.take(codes)
        yield _build_term_batch(
            doc_keys.take(doc_indices),
            rare_pre_tokens,
            frequencies,
            pa.nulls(len(doc_indices)),
        )


def _build_term_batch(
    doc_keys: pa.RecordBatch,
    pre_tokens: pa.Array,
    counts: np.ndarray,
    byte_counts: pa.Array,
) -> pa.RecordBatch:
    return (
        doc_keys.append_column("pre_token", pre_tokens.cast(pa.string()))
        .append_column("amount", pa.array(counts, pa.int64()))
        .append_column("n_bytes", byte_counts.cast(pa.int64()))
    )
