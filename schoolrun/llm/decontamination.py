"""Benchmark decontamination: detect documents with exact or near-exact copies of benchmark items."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from schoolrun.llm.arrays import TokenizedTexts, slice_batches
from schoolrun.llm.cgk import ItemIndex
from schoolrun.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    broadcast_if_few,
    pack_with_key,
    map_batches,
    stored,
    sanitize_text,
    unpack_rows,
)
from schoolrun.scratch import broadcast_if_small

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.15,
    target_recall: float = 0.95,
    min_part_words: int = 8,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return the document's ``KEY_COLUMNS``, the ``item_id`` and the word ``edits`` for each match.

    A document matches an item if the word-level edit distance between the item and some span of
    the document is at most ``max_edit_share`` times the item's word count. Case and punctuation
    are ignored. Items that are null or have no words never match.

    Line deduplication removes the inner lines of a frequently quoted item and leaves the rest. So
    each line of an item also counts as a match, as do its first and last lines combined, provided
    that part has at least ``min_part_words`` words.

    Every match is verified, and exact copies are always found. Recall for copies with the maximum
    number of edits is at least ``target_recall``. The benchmark is sent to the tasks in blocks of
    about ``block_bytes``, and the corpus is scanned once per block and never shuffled.
    """
    if not 0 <= max_edit_share < 0.5:
        raise ValueError("max_edit_share must be at least 0 and below one half")
    items_df = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    items_df = stored(items_df.distinct())
    n_blocks = (
        items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    match_dfs = []
    for block in range(n_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        sequences, ids = _deduplicate_items(block_df.collect(), min_part_words)
        scan = partial(
            _scan_batches, ItemIndex(sequences, max_edit_share, target_recall), ids
        )
        schema = f"{KEY_SCHEMA}, item_id bigint, edits bigint"
        match_dfs.append(
            stored(
                map_batches(pack_with_key(docs).drop("row"), scan, schema).distinct()
            )
        )
    return reduce(DataFrame.union, match_dfs)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add ``contaminated``, sorted ``item_ids`` and ``min_edits``, based on ``find_contamination``.

    Clean documents, including all null or empty ones, get empty ``item_ids`` and null ``min_edits``.
    An item with a null id still flags the document but is omitted from ``item_ids``.
    """
    doc_matches_df = (
        find_contamination(docs, benchmark, **options)
        .groupBy(*KEY_COLUMNS)
        .agg(
            sort_array(collect_set("item_id")).alias("ids"),
            F.min("edits").alias("edits"),
        )
    )
    return unpack_rows(
        pack_with_key(docs).join(
            broadcast_if_small(stored(doc_matches_df)), KEY_COLUMNS, "left"
        ),
        contaminated=col("edits").isNotNull(),
        item_ids=coalesce("ids", array()),
        min_edits=col("edits"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents matched by ``find_contamination`` and return the rest unchanged."""
    matches_df = broadcast_if_few(find_contamination(docs, benchmark, **options))
    return unpack_rows(pack_with_key(docs).join(matches_df, KEY_COLUMNS, "left_anti"))


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and tokenize them into runs of letters, marks and digits."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    normalized = (
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in lowercased.cast("binary").to_pylist()
    )
    return TokenizedTexts(pa.array(normalized, pa.binary()).view(pa.string()))


def _deduplicate_items(
    items: list[Row], min_part_words: int
) -> tuple[list[np.ndarray], list[set[int | None]]]:
    """Return the distinct word-hash sequences to search for, and the item ids for each sequence."""
    variants = []
    for item_id, text in items:
        lines = text.strip().split("\n")
        parts = [*lines, f"{lines[0]} {lines[-1]}"] if len(lines) > 1 else []
        variants += [
            (text, item_id, 1),
            *((part, item_id, max(min_part_words, 1)) for part in parts),
        ]
    words = _tokenize_normalized(pa.array([text for text, *_ in variants], pa.string()))
    ids = defaultdict(set)
    for (_, item_id, min_words), hashes in zip(
        variants, np.split(words.hashes(), words.offsets[1:])
    ):
        if len(hashes) >= min_words:
            ids[hashes.tobytes()].add(item_id)
    sorted_keys = sorted(ids)
    return [np.frombuffer(key, np.uint64) for key in sorted_keys], [
        ids[key] for key in sorted_keys
    ]


def _scan_batches(
    index: ItemIndex, ids: list[set[int | None]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = _tokenize_normalized(batch["text"])
        matches = index.matches(words.hashes(), words.offsets).items()
        if records := [
            (row, id_, edits) for (row, item), edits in matches for id_ in ids[item]
        ]:
            row_indices, item_ids, edits = (
                pa.array(column, pa.int64()) for column in zip(*records)
            )
            doc_keys = batch.select(KEY_COLUMNS).take(row_indices)
            yield doc_keys.append_column("item_id", item_ids).append_column(
                "edits", edits
            )
