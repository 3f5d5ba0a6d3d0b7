"""Byte-level document passages, and the anchors used to group their identical windows.

A *window* is a string of ``width`` bytes. Its *anchor* is a substring determined only by its content
(a minimizer), so identical windows have identical anchors and adjacent windows usually share one
(Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracklake.llm import ragged
from tracklake.llm.texts import mix64, to_utf8_bytes

# ``version`` distinguishes texts that share an id, and ``start`` is the first byte's offset.
PASSAGE = "doc_id bigint, version bigint, start bigint, data binary"

_BYTES_AT_ONCE = 1 << 16
_POSITION_BITS = np.uint64((1 << 24) - 1)


class WindowRuns(NamedTuple):
    """Runs of ``counts[i]`` consecutive windows within one passage, starting at ``firsts[i]``."""

    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def marked(cls, window_mask: np.ndarray) -> WindowRuns:
        starts, ends = ragged.nonzero_runs(window_mask)
        return cls(starts, ends - starts)

    def only(self, selection: np.ndarray) -> WindowRuns:
        return WindowRuns(self.firsts[selection], self.counts[selection])

    def joined(self, labels: np.ndarray) -> tuple[WindowRuns, np.ndarray]:
        """Merge contiguous runs with the same label. Also return offsets into the original runs."""
        is_run_start = ragged.run_starts(labels)
        is_run_start[1:] |= self.firsts[1:] != (self.firsts + self.counts)[:-1]
        offsets = ragged.run_offsets(is_run_start)
        return (
            WindowRuns(
                self.firsts[is_run_start], ragged.segment_sums(self.counts, offsets)
            ),
            offsets,
        )

    def split(self, max_windows: int) -> WindowRuns:
        offsets = ragged.lengths_to_offsets(-(-self.counts // max_windows))
        run_indices = ragged.owners(offsets)
        window_offsets = ragged.places(offsets) * max_windows
        counts = np.minimum(self.counts[run_indices] - window_offsets, max_windows)
        return WindowRuns(self.firsts[run_indices] + window_offsets, counts)


class Passages:
    """``PASSAGE`` rows concatenated into one byte buffer. Each passage has at least one window."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        self.rows = rows.drop_columns("data")
        self.width = width
        self.data, self.offsets = to_utf8_bytes(rows["data"].combine_chunks())

    def windows(self) -> WindowRuns:
        return WindowRuns(self.offsets[:-1], np.diff(self.offsets) - self.width + 1)

    def values(self, column: str, positions: np.ndarray) -> np.ndarray:
        """Return the ``column`` value of the passage containing each position."""
        return self.rows[column].to_numpy()[self._holders(positions)]

    def place(self, runs: WindowRuns) -> pa.Table:
        """Return each run's passage row, with ``start`` set to the run's offset in the document."""
        passage_indices = self._holders(runs.firsts)
        rows = self.rows.take(passage_indices)
        starts = rows["start"].to_numpy() + runs.firsts - self.offsets[passage_indices]
        return rows.set_column(rows.column_names.index("start"), "start", [starts])

    def cut(self, runs: WindowRuns) -> pa.Table:
        """Extract each run as a separate passage."""
        ends = runs.firsts + runs.counts + self.width - 1
        byte_slices = map(slice, runs.firsts.tolist(), ends.tolist())
        data = pa.array(map(self.data.__getitem__, byte_slices), pa.binary())
        return self.place(runs).append_column("data", data)

    def anchors(self, whole_windows: bool) -> tuple[WindowRuns, np.ndarray]:
        """Return the runs of windows that share an anchor, and each run's anchor hash.

        If ``whole_windows`` is true, each window is its own anchor.
        """
        results, windows = [], self.windows()
        for batch in ragged.slices(np.diff(self.offsets), _BYTES_AT_ONCE):
            batch_start, batch_end = self.offsets[[batch.start, batch.stop]]
            words = sliding_uint64(self.data[batch_start:batch_end])
            window_starts = ragged.ranges(
                windows.firsts[batch] - batch_start, windows.counts[batch]
            )
            anchor_starts = window_starts
            anchor_size = self.width
            if not whole_windows:
                anchor_starts, anchor_size = _minimizers(
                    words, window_starts, self.width
                )
            runs, offsets = WindowRuns(
                window_starts + batch_start, np.ones_like(window_starts)
            ).joined(anchor_starts)
            hashes = _hashes(words, anchor_starts[offsets[:-1]], anchor_size)
            runs, offsets = runs.joined(hashes)
            results.append((*runs, hashes[offsets[:-1]]))
        window_starts, counts, hashes = map(np.concatenate, zip(*results))
        return WindowRuns(window_starts, counts), hashes

    def _holders(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def _minimizers(
    words: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, int]:
    """Return the start position of each window's anchor, and the anchor size.

    A window has twice as many positions for a short *seed* as for an anchor. The seed with the
    lowest hash selects the anchor that starts with it or, failing that, the one that ends with it.
    """
    seed_size = min(7 + width % 2, width)
    num_candidates = max((width - seed_size + 1) // 2, 1)
    min_hashes = (words << 64 - 8 * seed_size) * np.uint64(
        0x9E3779B97F4A7C15
    ) & ~_POSITION_BITS
    min_hashes |= np.arange(len(words), dtype=np.uint64)
    seeds_covered = 1
    while step := min(seeds_covered, width - seed_size + 1 - seeds_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        seeds_covered = seeds_covered + step
    seed_starts = (min_hashes[window_starts] & _POSITION_BITS).view(np.int64)
    return (
        seed_starts - num_candidates * (seed_starts - window_starts >= num_candidates),
        width - num_candidates + 1,
    )


def _hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, size, 8):
        hashes = mix64(hashes ^ words[starts + offset] << 8 * max(offset + 8 - size, 0))
    return hashes
