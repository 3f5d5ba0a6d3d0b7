"""Vectorised byte-pair encoding (BPE) over a batch of sequences.

Sequences are stored in one ragged array of symbols. In each pass, every sequence merges its own
lowest-rank pair. Sequences with no mergeable pairs leave the batch with their final token count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tracklake.llm import ragged

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeRules:
    """Array-backed BPE merge table for symbol ids below ``size``.

    ``pairs`` holds the sorted keys ``left * size + right`` of all mergeable pairs. ``results`` and
    ``ranks`` hold the corresponding merged symbols and merge ranks.
    """

    size: int
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of_rules(
        cls, rules: Iterable[tuple[int, int, int, float]], size: int
    ) -> MergeRules:
        """Build the table from ``(left, right, result, rank)`` tuples. Ranks may tie."""
        left, right, results, ranks = map(np.array, zip(*sorted(rules)))
        _, ranks = np.unique(ranks, return_inverse=True)
        return cls(
            size=size,
            pairs=np.append(left * size + right, size * size),
            ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            results=np.append(results, size - 1).astype(np.int32),
        )

    @classmethod
    def of_pieces(
        cls, vocab: Mapping[Sequence, int], rank_fn: Callable[[int], float], size: int
    ) -> MergeRules:
        """Build a table in which two tokens merge if their concatenation is also in ``vocab``."""
        rules = (
            (vocab[token[:split]], vocab[token[split:]], symbol, rank_fn(symbol))
            for token, symbol in vocab.items()
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        )
        return cls.of_rules(rules, size)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges and return the token count of each sequence.

        While merging, ``ranks[i]`` is the rank of the pair at positions ``i`` and ``i + 1``.
        """
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = ragged.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            positions = np.flatnonzero(
                (ranks == np.repeat(min_ranks, lengths)) & keep_mask
            )
            positions = self._safe_together(symbols, ranks, positions, offsets)

            symbols[positions] = self.results[
                self._find(symbols[positions], symbols[positions + 1])
            ]
            keep_mask[positions + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[positions] = True
            lengths = (lengths - np.diff(np.searchsorted(positions, offsets)))[
                can_merge
            ]
            active = active[can_merge]
            token_counts[active] = lengths

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_merged = is_merged[keep_mask]
            changed = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return token_counts

    def _safe_together(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Select the lowest-rank pairs that sequential, leftmost-first BPE would merge next.

        Batching these merges bounds the number of passes by vocabulary size rather than word length.
        In a run of overlapping pairs, every second pair is merged. If a merge creates a pair of equal
        or lower rank, later merges in that sequence are deferred, as the new pair may take priority.
        """
        overlap_offsets = ragged.run_offsets(
            ragged.run_starts(positions - np.arange(len(positions)))
        )
        positions = positions[ragged.places(overlap_offsets) % 2 == 0]
        is_first = ragged.run_starts(np.searchsorted(offsets, positions, "right"))
        non_last = np.flatnonzero(~is_first[1:])
        current = positions[non_last]
        merged = self.results[self._find(symbols[current], symbols[current + 1])]
        left = np.where(
            np.roll(current, 1) == current - 2, np.roll(merged, 1), symbols[current - 1]
        )
        next_rank = np.minimum(
            self._rank(left, merged), self._rank(merged, symbols[current + 2])
        )
        conflicts = np.zeros(len(positions), np.int64)
        conflicts[non_last + 1] = next_rank <= ranks[current]
        conflicts = conflicts.cumsum()
        return positions[conflicts == np.maximum.accumulate(conflicts * is_first)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[self._find(left, right)]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or -1 (the sentinel entry) if it has no rule."""
        keys = left.astype(np.int64) * self.size + right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, indices, -1)
