"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterator[Batch], max_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Split batches into slices whose text exceeds ``max_bytes`` by at most one row.

    Accepts string arrays or record batches with a ``text`` column.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        for start, end in runs(byte_offsets // max_bytes):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each segment's start offset, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first entry is true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``[start, end)`` bounds of each run of equal values."""
    bounds = [*np.flatnonzero(changes(values)).tolist(), len(values)]
    return zip(bounds, bounds[1:])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, assigned in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code produced by ``factorize``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 output function."""
    mixed = values + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def gram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    combined = np.zeros(len(hashes), np.uint64)
    for offset in range(ngram_size):
        combined *= _GOLDEN_GAMMA
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return mix64(combined)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace and stored as a flat array of words."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.strings = word_lists.flatten()
        self.counts = (
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        self.offsets = sizes_to_offsets(self.counts)

    def __len__(self) -> int:
        return len(self.strings)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.strings.cast(pa.binary()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashed[encoded.indices.to_numpy()]

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start positions of word n-grams that do not cross a text boundary."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        words = self.strings.take(concat_ranges(starts, sizes))
        return pc.binary_join(list_array(sizes_to_offsets(sizes), words), " ")
