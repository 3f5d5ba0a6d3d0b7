"""An FM-index over integer symbols with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000.
"""

from __future__ import annotations

import numpy as np

from tracklake.llm import ragged

_ONE = np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = ragged.lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & _ONE == _ONE

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A balanced wavelet tree, with all nodes of a level in one bit vector.

    Each level partitions the symbols by one bit, least significant first, so the leaves are sorted
    (Claude and Navarro, "The Wavelet Matrix", 2012). A root-to-leaf traversal therefore yields the
    number of smaller symbols plus the symbol's own rank, which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            is_right = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the occurrences of each symbol before its position."""
        for level, bits in enumerate(self._levels):
            positions = self._child(bits, positions, symbols & (1 << level) != 0)
        return positions

    def sorted_position(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``sorted_rank`` of the symbols stored at ``positions``."""
        for bits in self._levels:
            positions = self._child(bits, positions, bits[positions])
        return positions

    @staticmethod
    def _child(
        bits: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones_before = bits.rank(positions)
        return np.where(is_right, bits.zeros + ones_before, positions - ones_before)


class FMIndex:
    """The Burrows-Wheeler transform of ``text`` with a sampled suffix array.

    Every ``sample_rate``-th text position is sampled. Symbols must be in ``[1, alphabet_size)``, as
    0 is the end-of-text sentinel. A *row* is an index into the sorted list of suffixes.
    """

    def __init__(
        self, text: np.ndarray, alphabet_size: int, sample_rate: int = 8
    ) -> None:
        text = np.append(text, 0).astype(np.min_scalar_type(alphabet_size))
        suffix_array = build_suffix_array(text)
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase ``symbols[end - length:end]``.

        Returns the half-open row range of each phrase, which is empty if the phrase is not found.
        """
        rows = np.repeat([[0], [self._rows]], len(ends), axis=1)
        active, n_matched = np.arange(len(ends)), 0
        while len(active):
            n_matched += 1
            bounds = self._transform.sorted_rank(
                symbols[ends[active] - n_matched], rows[:, active]
            )
            rows[:, active] = bounds
            active = active[(bounds[0] < bounds[1]) & (lengths[active] > n_matched)]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.sorted_position(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    for offset in range(min(prefix_len, size)):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][order]
        is_run_start = ragged.run_starts(keys[order])
        ranks[suffixes] = group_ranks = np.maximum.accumulate(tied * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied[still_tied]
        keys = group_ranks[still_tied] * size + ranks[suffixes[still_tied] + prefix_len]
        prefix_len *= 2
    return suffix_array
