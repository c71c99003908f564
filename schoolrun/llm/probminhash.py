"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

Probability Jaccard similarity (Moulton and Jiang, 2018) extends the Jaccard index to weighted sets,
and equals it when all weights are the same. It is the probability that two ProbMinHash signatures
(Ertl, 2020) match in any given register.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from schoolrun.llm.arrays import (
    TokenizedTexts,
    factorize,
    gram_hashes,
    is_first_occurrence,
    mix64,
    sizes_to_offsets,
)

_REGISTER_BITS = np.uint64(20)
_ARRIVALS_AT_ONCE = 2**19


class Shingles:
    """The distinct shingles of each text, in flat arrays, weighted by relative frequency in the text.

    A shingle is ``width`` consecutive lowercased words. Shorter texts have no shingles.
    """

    def __init__(self, texts: pa.Array, width: int):
        self.words = TokenizedTexts(pc.utf8_lower(texts))
        starts = self.words.window_starts(width)
        hashes = gram_hashes(self.words.hashes(), width)[starts]
        text_indices = self.words.owners()[starts]
        codes = factorize(hashes + text_indices.view(np.uint64))
        is_first = is_first_occurrence(codes)
        self.hashes = hashes[is_first]
        self.owners = text_indices[is_first]
        self.weights = np.bincount(codes) / (self.words.counts[self.owners] - width + 1)
        self.offsets = sizes_to_offsets(np.bincount(self.owners, minlength=len(texts)))

    def of(self, text_index: int) -> slice:
        """Return the slice that selects one text's shingles."""
        return slice(self.offsets[text_index], self.offsets[text_index + 1])

    def signatures(self, n_registers: int) -> np.ndarray:
        """Return the hash of the earliest-arriving shingle per text and register, or 0 if none.

        Each shingle generates Poisson arrivals with its weight as the rate, each assigned to a
        random register, all seeded by its hash. Sampling stops once the arrival time exceeds the
        text's largest register minimum, so most shingles of a long text need only one draw rather
        than one per register.
        """
        n_texts = len(self.offsets) - 1
        min_times = np.full(n_texts * n_registers, np.inf)
        signatures = np.zeros(n_texts * n_registers, np.uint64)
        active = np.arange(len(self.hashes))
        last_times = np.zeros(len(self.hashes))
        n_drawn = 0
        while len(active):
            batch_size = max(1, min(n_drawn // 2, _ARRIVALS_AT_ONCE // len(active)))
            hashes = self.hashes[active]
            text_indices = self.owners[active]
            random_bits = mix64(
                hashes
                + mix64(np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64))[
                    :, None
                ]
            )
            uniform = ((random_bits >> _REGISTER_BITS) + 0.5) / 2.0 ** (
                64 - _REGISTER_BITS
            )
            times = (
                last_times - np.cumsum(np.log(uniform), axis=0) / self.weights[active]
            )
            register_indices = (random_bits & (2**_REGISTER_BITS - 1)) * np.uint64(
                n_registers
            ) >> _REGISTER_BITS
            register_indices = (
                text_indices * n_registers + register_indices.view(np.int64)
            ).ravel()
            np.minimum.at(min_times, register_indices, times.ravel())
            min_indices = np.flatnonzero(min_times[register_indices] == times.ravel())
            signatures[register_indices[min_indices]] = hashes[
                min_indices % len(active)
            ]

            is_active = (
                times[-1]
                < min_times.reshape(n_texts, n_registers).max(axis=1)[text_indices]
            )
            active = active[is_active]
            last_times = times[-1][is_active]
            n_drawn = n_drawn + batch_size
        return signatures.reshape(n_texts, n_registers)

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of two texts.

        This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
        After sorting by x / y, the maximum is the first term for j >= i and the second for j < i.
        """
        left, right = self.of(left), self.of(right)
        _, left_indices, right_indices = np.intersect1d(
            self.hashes[left], self.hashes[right], True, True
        )
        x = self.weights[left][left_indices]
        y = self.weights[right][right_indices]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = 1 - (np.cumsum(x) - x)
        y_prefix_sum = 1 - np.cumsum(y[::-1])[::-1]
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
