"""Exact substring deduplication using super-k-mer partitioning.

Every window of ``width`` words has a minimiser: the minimum hash of its shorter n-grams. Equal
windows have equal minimisers, so partitioning by minimiser puts all duplicates in the same bucket.
Consecutive windows usually share a minimiser and are shuffled as one string, a super-k-mer. This
shuffles about three times the corpus size, versus twenty times for individual windows. Each bucket
sorts its windows and compares their words, so the result is exact.

Very frequent passages would skew their buckets, so identical super-k-mers within a batch are
deduplicated map-side and only the earliest text is shuffled. A task that detects a hot minimiser
also salts its super-k-mers across all buckets, leaving one unsalted as a hot-key marker for the
original bucket. Buckets deduplicate locally, then pass their earliest occurrence of each hot-key
window to a second shuffle keyed on the window text.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length, struct

from schoolrun.llm.arrays import (
    TokenizedTexts,
    changes,
    factorize,
    coverage_mask,
    gram_hashes,
    is_first_occurrence,
    list_array,
    mix64,
    sizes_to_offsets,
    runs,
    slice_batches,
)
from schoolrun.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    pack_with_key,
    map_batches,
    get_shuffle_partitions,
    stored,
    sanitize_text,
    unpack_rows,
    with_computed_columns,
)
from schoolrun.operators.groups import with_group_aggregates

# Target amount of input text per bucket.
BUCKET_TEXT_BYTES = 2**21
# Limit on the bytes of super-k-mers that a task packs or sorts at once.
WORKING_BYTES = 2**24
# A task salts a minimiser once it has seen more than this many of its super-k-mers.
HOT_KEY_THRESHOLD = 16

_NUM_COUNTERS = 2**22

# Header shuffled with each super-k-mer. The tag holds the minimiser's low bits, enough to identify
# it within a bucket.
_HEADER_DTYPE = np.dtype(
    {
        "names": [*KEY_COLUMNS, "start", "words", "size", "tag", "role"],
        "formats": ["<i8", "<i8", "<i4", "<i4", "<i4", "<u2", "u1"],
    }
)
_AT_HOME, _HERALD, _SCATTERED, _KNOWN_REPEAT = range(4)

_MATCH_SCHEMA = f"{KEY_SCHEMA}, start bigint, end bigint, unsettled string"


def find_repeated_spans(
    docs: DataFrame, width: int = 20, minimiser_words: int = 4
) -> DataFrame:
    """Return ``KEY_COLUMNS`` and the word spans ``[start, end)`` whose windows all occurred earlier.

    Earlier means in an earlier document, or at a lower offset in the same one. Spans may overlap.
    """
    if width < 1 or minimiser_words < 1:
        raise ValueError("windows and minimisers need at least one word")
    texts = pack_with_key(docs).drop("row")
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // BUCKET_TEXT_BYTES, 2 * get_shuffle_partitions(docs.sparkSession)
    )
    build_packets = partial(_build_packets, width, min(minimiser_words, width), buckets)

    def find_duplicates(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(width, packets)

    packets = map_batches(texts, build_packets, "bucket bigint, packet binary")
    matches = stored(
        packets.groupBy("bucket").applyInArrow(find_duplicates, _MATCH_SCHEMA)
    )

    position = struct(*KEY_COLUMNS, "start")
    is_resolved = col("unsettled").isNull()
    candidates = with_group_aggregates(
        matches.filter(~is_resolved), ["unsettled"], first=F.min(position)
    )
    duplicates = candidates.filter(position > col("first")).drop("first")
    return matches.filter(is_resolved).union(duplicates).drop("unsettled")


def remove_repeats(
    docs: DataFrame, width: int = 20, minimiser_words: int = 4
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that duplicates an earlier window.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.
    Words are compared without normalisation, and duplicates are detected on the original input.
    Texts shorter than ``width`` words keep all their words. Null or empty texts have no words.
    """
    spans = find_repeated_spans(docs, width, minimiser_words)
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("cuts")
    )
    schema = "n_words bigint, n_removed bigint, kept_text string"
    joined = (
        pack_with_key(docs).drop("text").join(stored(spans_by_doc), KEY_COLUMNS, "left")
    )
    cleaned = with_computed_columns(
        joined,
        _remove_spans,
        struct(sanitize_text("row.text").alias("text"), "cuts"),
        schema,
    )
    return unpack_rows(
        cleaned, **{name: col(name) for name in ("n_words", "n_removed", "kept_text")}
    )


def _build_packets(
    width: int, minimiser_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract super-k-mers and yield them as compressed packets, grouped by bucket."""
    extract_kmers = partial(
        _extract_super_kmers, width, minimiser_words, buckets, crowds=_Crowds()
    )
    for chunk, _ in _chunk_by_size(
        map(extract_kmers, slice_batches(batches)), pa.RecordBatch.get_total_buffer_size
    ):
        if any(map(len, chunk)):
            yield _pack_kmers(pa.concat_batches(chunk))


def _pack_kmers(kmers: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise super-k-mers into one compressed packet per bucket: count, headers, then texts."""
    compress = zstandard.ZstdCompressor().compress
    order = np.argsort(kmers["bucket"], kind="stable")
    headers = np.rec.fromarrays(
        [kmers[name].to_numpy()[order] for name in _HEADER_DTYPE.names], _HEADER_DTYPE
    )
    offsets = sizes_to_offsets(headers["size"]).tolist()
    bucket_ids = kmers["bucket"].to_numpy()[order]
    # A large corpus has so many buckets that packets are tiny. Plain bytes are fastest to slice.
    headers, text = (
        headers.tobytes(),
        kmers["text"].take(order).buffers()[2].to_pybytes(),
    )
    packets = (
        compress(
            (end - start).to_bytes(4, "little")
            + headers[start * _HEADER_DTYPE.itemsize : end * _HEADER_DTYPE.itemsize]
            + text[offsets[start] : offsets[end]]
        )
        for start, end in runs(bucket_ids)
    )
    return pa.record_batch(
        {"bucket": np.unique(bucket_ids), "packet": pa.array(packets)}
    )


def _unpack_kmers(packets: list[bytes]) -> pa.RecordBatch:
    header_ends = [
        4 + int.from_bytes(packet[:4], "little") * _HEADER_DTYPE.itemsize
        for packet in packets
    ]
    headers = np.frombuffer(
        b"".join(p[4:end] for p, end in zip(packets, header_ends)), _HEADER_DTYPE
    )
    text = pa.py_buffer(
        b"".join(packet[end:] for packet, end in zip(packets, header_ends))
    )
    offsets = pa.py_buffer(sizes_to_offsets(headers["size"]).astype(np.int32))
    texts = pa.StringArray.from_buffers(len(headers), offsets, text)
    return pa.record_batch(
        {name: headers[name].copy() for name in _HEADER_DTYPE.names} | {"text": texts}
    )


def _extract_super_kmers(
    width: int,
    minimiser_words: int,
    buckets: int,
    docs: pa.RecordBatch,
    crowds: "_Crowds",
) -> pa.RecordBatch:
    """Extract the super-k-mers of a document batch, each with its ``bucket`` and header fields."""
    docs = _sort_and_deduplicate(docs, KEY_COLUMNS)
    words = TokenizedTexts(docs["text"])
    window_starts = words.window_starts(width)
    minimisers = _compute_minimisers(words.hashes(), width, minimiser_words)[
        window_starts
    ]
    doc_indices = words.owners()[window_starts]
    # Periodic text has the same minimiser throughout, so split long runs.
    segment_ids = (window_starts - words.offsets[doc_indices]) // (32 * width)
    run_starts = np.flatnonzero(
        changes(minimisers) | changes(doc_indices) | changes(segment_ids)
    )
    sizes = np.diff(run_starts, append=len(window_starts)) + width - 1
    starts, doc_indices, minimisers = (
        window_starts[run_starts],
        doc_indices[run_starts],
        minimisers[run_starts],
    )
    texts = words.phrases(starts, sizes)

    roles = crowds.roles(minimisers, texts)
    salts = (docs["key_hash"].to_numpy()[doc_indices] + starts) * (roles >= _SCATTERED)
    texts = pc.if_else(roles == _KNOWN_REPEAT, "", texts)
    return pa.record_batch(
        {
            "bucket": (
                mix64(minimisers + salts.view(np.uint64)) % np.uint64(buckets)
            ).view(np.int64),
            **{name: docs[name].take(doc_indices) for name in KEY_COLUMNS},
            "start": starts - words.offsets[doc_indices],
            "words": sizes * (roles == _KNOWN_REPEAT),
            "size": pc.binary_length(texts),
            "tag": minimisers.astype(np.uint16),
            "role": roles,
            "text": texts,
        }
    )


class _Crowds:
    """Per-task hot-key detector that tracks minimiser frequencies in a fixed number of counters.

    Counter collisions may cause unnecessary salting, which does not affect the result.
    """

    def __init__(self):
        self._counters = np.zeros(_NUM_COUNTERS, np.uint8)
        self._counted = 0
        self._heralded: set[int] = set()

    def roles(self, minimisers: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Classify each super-k-mer as unsalted, hot-key marker, salted or known duplicate.

        The inputs must be sorted by corpus position.
        """
        if self._counted > _NUM_COUNTERS:
            self._counters[:], self._counted, self._heralded = 0, 0, set()
        distinct, first_indices, inverse, counts = np.unique_all(minimisers)
        slots = distinct % np.uint64(_NUM_COUNTERS)
        totals = self._counters[slots] + counts
        self._counters[slots] = np.minimum(totals, HOT_KEY_THRESHOLD)
        self._counted += len(distinct)

        roles = np.where(totals[inverse] > HOT_KEY_THRESHOLD, _SCATTERED, _AT_HOME)
        candidates = np.flatnonzero(counts[inverse] > 1)
        roles[candidates[~is_first_occurrence(factorize(texts.take(candidates)))]] = (
            _KNOWN_REPEAT
        )
        for index in first_indices[totals > HOT_KEY_THRESHOLD]:
            if minimisers[index] not in self._heralded:
                self._heralded.add(minimisers[index])
                roles[index] = _HERALD
        return roles


def _sort_and_deduplicate(batch: pa.RecordBatch, columns: list[str]) -> pa.RecordBatch:
    """Sort and deduplicate by ``columns``, so that a row stored twice does not match itself."""
    batch = batch.sort_by([(name, "ascending") for name in columns])
    return batch.filter(
        np.any([changes(batch[name].to_numpy()) for name in columns], axis=0)
    )


def _compute_minimisers(
    hashes: np.ndarray, width: int, minimiser_words: int
) -> np.ndarray:
    """Compute the sliding-window minimum of the n-gram hashes, doubling the span on each pass."""
    min_hashes = gram_hashes(hashes, minimiser_words)
    span = 1
    n_ngrams = width - minimiser_words + 1
    while span < n_ngrams:
        step = min(span, n_ngrams - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return min_hashes


def _chunk_by_size(
    items: Iterator, size_of: Callable[..., int]
) -> Iterator[tuple[list, bool]]:
    """Yield ``(chunk, is_only_chunk)`` pairs, with about ``WORKING_BYTES`` of items per chunk.

    The yielded list is reused: it is cleared when the next chunk is requested.
    """
    chunk, size, is_only_chunk = [], 0, True
    for item in items:
        if size >= WORKING_BYTES:
            yield chunk, False
            chunk.clear()
            size, is_only_chunk = 0, False
        chunk.append(item)
        size += size_of(item)
    if chunk:
        yield chunk, is_only_chunk


def _find_bucket_duplicates(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicate spans, and unresolved windows that may occur earlier elsewhere."""
    decompress = zstandard.ZstdDecompressor().decompress
    packets = (
        decompress(packet)
        for batch in batches
        for packet in batch["packet"].to_pylist()
    )
    for chunk, is_only_chunk in _chunk_by_size(packets, len):
        kmers = _unpack_kmers(chunk)
        roles = kmers["role"].to_numpy()
        known_duplicates = np.flatnonzero(roles == _KNOWN_REPEAT)
        starts, sizes = (
            kmers[name].to_numpy()[known_duplicates] for name in ("start", "words")
        )
        yield _build_match_batch(kmers, known_duplicates, starts, sizes)

        hot_tags = kmers["tag"].to_numpy()[roles == _HERALD]
        kmers = _sort_and_deduplicate(
            kmers.filter(roles != _KNOWN_REPEAT), [*KEY_COLUMNS, "start"]
        )
        needs_global_check = np.isin(kmers["tag"], hot_tags) | (
            kmers["role"].to_numpy() == _SCATTERED
        )
        needs_global_check |= not is_only_chunk
        words = TokenizedTexts(kmers["text"])
        window_starts = words.window_starts(width)
        kmer_indices = words.owners()[window_starts]
        is_duplicate = _flag_duplicate_windows(
            factorize(words.strings), window_starts, width
        )
        positions = (
            window_starts
            - words.offsets[kmer_indices]
            + kmers["start"].to_numpy()[kmer_indices]
        )

        duplicates = np.flatnonzero(is_duplicate)
        after_gap = changes(duplicates - np.arange(len(duplicates)))
        run_starts = np.flatnonzero(after_gap | changes(kmer_indices[duplicates]))
        sizes = np.diff(run_starts, append=len(duplicates)) + width - 1
        duplicates = duplicates[run_starts]
        yield _build_match_batch(
            kmers, kmer_indices[duplicates], positions[duplicates], sizes
        )

        unresolved = np.flatnonzero(needs_global_check[kmer_indices] & ~is_duplicate)
        for indices in np.array_split(unresolved, len(unresolved) * width // 2**20 + 1):
            sizes = np.full(len(indices), width)
            window_texts = words.phrases(window_starts[indices], sizes)
            yield _build_match_batch(
                kmers, kmer_indices[indices], positions[indices], sizes, window_texts
            )


def _flag_duplicate_windows(
    codes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that have the same words as an earlier window.

    Windows are sorted by hash, and each is compared word for word with the earliest in its group.
    Mismatches are hash collisions, and are compared with each other on the next pass.
    """
    hashes = gram_hashes(mix64(codes.astype(np.uint64)), width)[window_starts]
    is_duplicate = np.zeros(len(window_starts), bool)
    pending = np.argsort(hashes)
    while len(pending):
        is_group_start = changes(hashes[pending])
        first_indices = np.minimum.reduceat(pending, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        pending, first_indices = (
            pending[pending != first_indices],
            first_indices[pending != first_indices],
        )
        starts = window_starts[pending]
        first_starts = window_starts[first_indices]
        is_match = np.ones(len(pending), bool)
        for offset in range(width):
            is_match &= codes[starts + offset] == codes[first_starts + offset]
        is_duplicate[pending[is_match]] = True
        pending = pending[~is_match]
    return is_duplicate


def _build_match_batch(
    kmers: pa.RecordBatch,
    kmer_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    unsettled: pa.Array | None = None,
) -> pa.RecordBatch:
    starts = starts.astype(np.int64)
    unsettled = (
        pa.nulls(len(kmer_indices), pa.string()) if unsettled is None else unsettled
    )
    keys = {name: kmers[name].take(kmer_indices) for name in KEY_COLUMNS}
    return pa.record_batch(
        keys | {"start": starts, "end": starts + sizes, "unsettled": unsettled}
    )


def _remove_spans(batches: Iterator[pa.StructArray]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
        words, spans = TokenizedTexts(batch["text"]), batch["cuts"]
        doc_offsets = words.offsets[spans.value_parent_indices().to_numpy()]
        starts, ends = (
            doc_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
        )
        keep_mask = ~coverage_mask(starts, ends, len(words))
        n_kept = words.totals(keep_mask)
        kept_text = pc.binary_join(
            list_array(sizes_to_offsets(n_kept), words.strings.filter(keep_mask)), " "
        )
        yield pa.record_batch(
            {
                "n_words": words.counts,
                "n_removed": words.counts - n_kept,
                "kept_text": kept_text,
            }
        )
