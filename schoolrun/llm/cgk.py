"""Approximate sequence matching under edit distance, using the CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk along a sequence. At each
step it emits the symbol at its pointer, and advances based on a random bit that depends only on
the step and the symbol. Two walks diverge after an edit, but stay aligned once they resynchronize,
so a small edit distance gives a small Hamming distance between the outputs. A few sampled steps of
the output then form a locality-sensitive hash (LSH).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from schoolrun.llm.arrays import sizes_to_offsets, concat_ranges

SAMPLED_STEPS = 4
# In longer windows, with proportionally more edits, two walks would rarely stay aligned.
MAX_WINDOW = 64

# Items share their hash tables if the longest is at most this many times as long as the shortest.
_LENGTH_RATIO = 1.7
_MIN_SAMPLED_POSITIONS = 3
_RECALL_TRIALS = 600
_MAX_TABLES = 1_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGN_BIT_SHIFT = np.uint64(63)


class HashTable:
    """An LSH table that indexes items by their symbols at sampled steps of one random walk."""

    def __init__(
        self,
        items: dict[int, np.ndarray],
        prefilter_bits: int,
        rng: np.random.Generator,
    ):
        symbols = np.concatenate(list(items.values()))
        offsets = sizes_to_offsets(np.array([len(item) for item in items.values()]))
        # Stop as soon as any walk reaches the end of its item. A window's hash is then independent
        # of its size, so one walk covers the windows of all these items.
        self.coins, pointers = [], offsets[:-1]
        while (pointers < offsets[1:]).all():
            self.coins.append(rng.integers(2**64, dtype=np.uint64) | np.uint64(1))
            pointers = random_walk(symbols, pointers, self.coins[-1:])
        strata = np.array_split(np.arange(len(self.coins)), SAMPLED_STEPS)
        self.steps = [int(rng.choice(stratum)) for stratum in strata if len(stratum)]

        positions = [offsets[:-1]]
        for start, end in zip([0, *self.steps], self.steps):
            positions.append(random_walk(symbols, positions[-1], self.coins[start:end]))
        positions = np.array(positions[1:])
        # Skip items whose walk barely advanced: hashing only a symbol or two causes many collisions.
        n_distinct_positions = 1 + np.count_nonzero(np.diff(positions, axis=0), axis=0)
        is_selective = n_distinct_positions >= min(
            _MIN_SAMPLED_POSITIONS, np.diff(offsets).min()
        )

        # Bit n of the prefilter is set for the hash of each item's first n + 1 samples.
        self._sieve = np.zeros(2**prefilter_bits, np.uint8)
        self._shift = np.uint64(64 - prefilter_bits)
        hashes = np.zeros(is_selective.sum(), np.uint64)
        for sample_idx, pointers in enumerate(positions[:, is_selective]):
            hashes = hashes * _HASH_MULTIPLIER + symbols[pointers]
            self._sieve[hashes >> self._shift] |= 1 << sample_idx
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self.items = np.array(list(items))[is_selective][order]
        self._walked = (positions[-1] - offsets[:-1])[is_selective][order]

    def collisions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the items whose hash matches a window of ``symbols``, and their estimated starts.

        A window starts at every symbol, so pointers are initialized on every symbol at the first
        sampled step, skipping the steps before it. A pointer is pruned once no item can match it.
        """
        pointers = self._passing(symbols, 0)
        hashes = symbols[pointers]
        for sample_idx, (start, end) in enumerate(zip(self.steps, self.steps[1:]), 1):
            pointers = random_walk(symbols, pointers, self.coins[start:end])
            hashes = hashes * _HASH_MULTIPLIER + symbols.take(pointers, mode="clip")
            candidate_indices = self._passing(hashes, sample_idx)
            pointers = pointers[candidate_indices]
            hashes = hashes[candidate_indices]
        bucket_starts = np.searchsorted(self._hashes, hashes)
        counts = np.searchsorted(self._hashes, hashes, "right") - bucket_starts
        match_indices = concat_ranges(bucket_starts, counts)
        return (
            self.items[match_indices],
            np.repeat(pointers, counts) - self._walked[match_indices],
        )

    def _passing(self, hashes: np.ndarray, sample_idx: int) -> np.ndarray:
        flags = self._sieve.take((hashes >> self._shift).view(np.int64))
        return np.flatnonzero((flags & (1 << sample_idx)) > 0)


class ItemIndex:
    """An LSH index of 64-bit symbol sequences, allowing edits up to ``max_edit_share`` of each length.

    Hash tables are added until every item is indexed and recall on trial copies with the maximum
    number of edits exceeds ``target_recall`` by two standard errors. An exact copy collides in
    every table that contains its item.

    An item longer than ``MAX_WINDOW`` is indexed as consecutive sections, at least one of which has
    no more than its proportional share of the edits. Matches are verified against the whole item.
    """

    def __init__(
        self, items: Sequence[np.ndarray], max_edit_share: float, target_recall: float
    ):
        self.items = items
        self._max_edit_share = max_edit_share
        self._sections, origins = [], []
        for item_idx, item in enumerate(items):
            for positions in np.array_split(
                np.arange(len(item)), -(-len(item) // MAX_WINDOW)
            ):
                self._sections.append(item[positions])
                origins.append((item_idx, positions[0], self._max_edits(item) + 1))
        self._origins = np.array(origins)

        self.tables: list[HashTable] = []
        rng = np.random.default_rng(0)
        for section_ids in _group_by_length(list(map(len, self._sections))):
            self.tables += self._enough_tables(section_ids, target_recall, rng)

    def matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Search concatenated sequences and return verified edit distances keyed by (sequence, item)."""
        distances: dict[tuple[int, int], int] = {}
        for item_idx, start in self._candidates(symbols):
            item = self.items[item_idx]
            max_edits = self._max_edits(self.items[item_idx])
            seq_idx = np.searchsorted(
                offsets[1:-1], start + len(item) // 2, "right"
            ).item()
            min_edits = distances.get((seq_idx, item_idx), max_edits + 1)
            if min_edits:
                region_start = max(start - 2 * max_edits, offsets[seq_idx])
                region = symbols[
                    region_start : min(
                        start + len(item) + 2 * max_edits, offsets[seq_idx + 1]
                    )
                ]
                if (
                    edits := infix_edit_distance(
                        item.tolist(), region.tolist(), min_edits
                    )
                ) < min_edits:
                    distances[seq_idx, item_idx] = edits
        return distances

    def _max_edits(self, item: np.ndarray) -> int:
        return int(len(item) * self._max_edit_share + 1e-9)

    def _candidates(self, symbols: np.ndarray) -> set[tuple[int, int]]:
        """Return (item, start) candidates, with starts rounded so a copy is verified once or twice."""
        candidates = set()
        for table in self.tables:
            section_ids, starts = table.collisions(symbols)
            item_indices, section_offsets, bin_widths = self._origins[section_ids].T
            starts = (
                (starts - section_offsets + bin_widths // 2) // bin_widths * bin_widths
            )
            candidates.update(zip(item_indices.tolist(), starts.tolist()))
        return candidates

    def _enough_tables(
        self, section_ids: list[int], target_recall: float, rng: np.random.Generator
    ) -> Iterator[HashTable]:
        sections = {
            section_id: self._sections[section_id] for section_id in section_ids
        }
        source_ids = rng.choice(section_ids, _RECALL_TRIALS)
        trials = [
            apply_random_edits(sections[i], self._max_edits(sections[i]), rng)
            for i in source_ids
        ]
        symbols = np.concatenate(trials)
        offsets = sizes_to_offsets(np.array(list(map(len, trials))))
        prefilter_bits = min(max(len(section_ids).bit_length() + 5, 14), 20)
        recalled = np.zeros(_RECALL_TRIALS, bool)
        unindexed_ids = np.array(section_ids)
        for _ in range(_MAX_TABLES):
            table = HashTable(sections, prefilter_bits, rng)
            yield table
            hit_ids, starts = table.collisions(symbols)
            tolerance = np.array(
                [self._max_edits(sections[section_id]) for section_id in hit_ids]
            )
            trial = np.searchsorted(offsets[1:-1], starts + tolerance, "right")
            recalled[
                trial[
                    (source_ids[trial] == hit_ids)
                    & (starts - offsets[trial] <= tolerance)
                ]
            ] = True
            recall_lower_bound = recalled.mean() - 2 * recalled.std() / np.sqrt(
                _RECALL_TRIALS
            )
            unindexed_ids = np.setdiff1d(unindexed_ids, table.items)
            if recall_lower_bound >= target_recall and not len(unindexed_ids):
                return
        raise ValueError("the target recall is out of reach with so many edits")


def random_walk(
    symbols: np.ndarray, pointers: np.ndarray, multipliers: Sequence[np.uint64]
) -> np.ndarray:
    """Return the pointers after one step per multiplier, advancing by a 1-bit multiply-shift hash."""
    pointers = pointers.copy()
    for multiplier in multipliers:
        increments = symbols.take(pointers, mode="clip")
        increments *= multiplier
        increments >>= _SIGN_BIT_SHIFT
        pointers += increments.view(np.int64)
    return pointers


def apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``item`` with random insertions, deletions and substitutions."""
    for _ in range(n_edits):
        n_removed, n_added = ((0, 1), (1, 0), (1, 1))[rng.integers(3)]
        position = rng.integers(len(item))
        new_symbols = rng.integers(2**64, size=n_added, dtype=np.uint64)
        item = np.concatenate(
            [item[:position], new_symbols, item[position + n_removed :]]
        )
    return item


def infix_edit_distance(item: Sequence[int], text: Sequence[int], limit: int) -> int:
    """Return the minimum edit distance from ``item`` to any substring of ``text``, capped at ``limit``.

    Uses Myers' bit-parallel algorithm, which computes one column of the distance matrix per text symbol.
    """
    if len(set(item).difference(text)) >= limit:
        return limit
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(item):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    v_pos, v_neg, distance = full_mask, 0, len(item)
    min_distance = min(distance, limit)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _group_by_length(lengths: Sequence[int]) -> Iterator[list[int]]:
    group: list[int] = []
    for idx in sorted(range(len(lengths)), key=lengths.__getitem__):
        if group and lengths[idx] > _LENGTH_RATIO * lengths[group[0]]:
            yield group
            group = []
        group.append(idx)
    if group:
        yield group
