"""A run-length encoded Burrows-Wheeler transform (BWT) with suffix samples at run boundaries.

See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space", 2020. Matching statistics are streamed as in Boucher et al., "PHONI: Streamed
Matching Statistics with Multi-Genome References", 2021, vectorised across many patterns.
"""

from __future__ import annotations

import numpy as np

from tracklake.llm import ragged
from tracklake.llm.fm_index import BitVector, build_suffix_array
from tracklake.llm.passages import sliding_uint64

# UTF-8 never uses the highest byte values, so bytes can be shifted up to reserve two sentinels.
_END, _GAP, _FIRST_BYTE = 0, 1, 2


class RunIndex:
    """An r-index over the UTF-8 texts in ``data``, delimited by ``offsets``.

    Matches never cross text boundaries. A *row* is an index into the suffix array, and a *run* is a
    range of rows with the same BWT symbol. The suffix array is sampled only at the first and last
    row of each run.
    """

    def __init__(self, data: bytes, offsets: np.ndarray) -> None:
        symbols = np.insert(
            np.frombuffer(data, np.uint8) + _FIRST_BYTE, offsets[1:], _GAP
        )
        text = np.append(symbols, np.uint8(_END))
        self._words = sliding_uint64(text.tobytes())
        self._origins = offsets + np.arange(len(offsets))

        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_run_start = ragged.run_starts(bwt)
        self._opens_run = BitVector(is_run_start)
        self._bounds = ragged.run_offsets(is_run_start)
        self._symbols = bwt[is_run_start]
        self._first_samples = suffix_array[self._bounds[:-1]]
        self._last_samples = suffix_array[self._bounds[1:] - 1]

        # Stably sorting the runs by symbol puts each one where the LF mapping sends its rows.
        self._by_symbol = np.argsort(self._symbols, kind="stable")
        self._keys = self._key(self._symbols[self._by_symbol], self._by_symbol)
        self._shifts = -self._bounds[:-1]
        lf_offsets = ragged.lengths_to_offsets(np.diff(self._bounds)[self._by_symbol])
        self._shifts[self._by_symbol] += lf_offsets[:-1]

    @property
    def runs(self) -> int:
        return len(self._symbols)

    def matching_statistics(
        self, data: bytes, offsets: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest indexed substring starting at each byte of the patterns.

        Returns match lengths, capped at ``max_length``, and positions to pass to ``texts_at``.
        """
        symbols = np.frombuffer(data, np.uint8) + _FIRST_BYTE
        sizes = np.diff(offsets)
        all_lengths, all_positions = np.zeros((2, len(symbols)), np.int32)
        longest_first = np.argsort(-sizes)
        cursors = offsets[1:][longest_first]
        rows, lengths = np.zeros((2, len(sizes)), np.int64)
        positions = np.full(len(sizes), self._first_samples[0])
        for num_active in np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        ):
            cursors = cursors[:num_active] - 1
            rows = rows[:num_active]
            positions = positions[:num_active]
            lengths = lengths[:num_active]
            targets = symbols[cursors]
            runs = self._opens_run.rank(rows + 1) - 1
            mismatch = np.flatnonzero(self._symbols[runs] != targets)
            runs[mismatch], rows[mismatch], positions[mismatch], lengths[mismatch] = (
                self._nearest(
                    targets[mismatch],
                    runs[mismatch],
                    positions[mismatch],
                    lengths[mismatch],
                )
            )
            rows = rows + self._shifts[runs]
            positions = positions - 1
            lengths = np.minimum(lengths + 1, max_length)
            all_lengths[cursors], all_positions[cursors] = lengths, positions
        return all_lengths, all_positions

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of ``positions``."""
        return np.searchsorted(self._origins, positions, "right") - 1

    def _nearest(
        self,
        targets: np.ndarray,
        runs: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """For each match, find the row with the target BWT symbol that keeps the longest prefix.

        The candidates are the last row of the symbol's previous run and the first row of its next
        run. Returns the run, row, text position and common prefix length. The length is -1 if the
        symbol does not occur in any text.
        """

        def score_candidate(
            run: np.ndarray, row: np.ndarray, sample: np.ndarray
        ) -> list[np.ndarray]:
            lcp = self._shared_length(positions, sample, lengths)
            return [run, row, sample, np.where(self._symbols[run] == targets, lcp, -1)]

        indices = np.searchsorted(self._keys, self._key(targets, runs))
        prev_run = self._by_symbol[indices - 1]
        next_run = self._by_symbol[indices % self.runs]
        pred = score_candidate(
            prev_run, self._bounds[prev_run + 1] - 1, self._last_samples[prev_run]
        )
        succ = score_candidate(
            next_run, self._bounds[next_run], self._first_samples[next_run]
        )
        return np.where(pred[-1] >= succ[-1], pred, succ)

    def _shared_length(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of each suffix pair, capped at ``limits``."""
        lcp = np.zeros(len(limits), np.int64)
        active = np.flatnonzero(limits)
        offset = 0
        while len(active):
            diff_bits = (
                self._words[left[active] + offset] ^ self._words[right[active] + offset]
            )
            lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            offset += 8
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(lcp, limits)

    def _key(self, symbols: np.ndarray, runs: np.ndarray) -> np.ndarray:
        return symbols.astype(np.int64) * self.runs + runs
