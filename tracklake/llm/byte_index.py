"""Link 64-bit fingerprints by Hamming distance using a byte-position inverted index.

Fingerprints within distance ``d`` have the same byte in at least ``8 - d`` positions. The index has
a posting list for each (position, byte). These lists are used to count matching positions per pair,
and pairs with at least ``8 - d`` matches become candidates for an exact distance check.

A single index would put 1/256 of the corpus in every posting list, so the index is sharded. Members
of a shard agree on the bytes selected by a *mask*. If the other positions are divided into ``d + 1``
groups, two linked fingerprints must agree on at least one group. An oversized shard can therefore
be split by each group without losing links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from tracklake.llm import ragged
from tracklake.operators.joins import lookup
from tracklake.sources.scratch import ScratchSpace

_FINGERPRINT_BYTES = 8
_SHARD_KEY = ["mask", "masked"]
_MEMBER_BATCH_SIZE = 200_000
_PAIR_BATCH_SIZE = 2_000_000


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(fingerprint, key)`` rows whose shared keys encode the connected components.

    ``fingerprints`` must be distinct. Each shard emits its connected components rather than its
    pairs, so the output for a dense cluster is linear in the cluster size.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}")

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for rows in ragged.slices(sizes, _MEMBER_BATCH_SIZE):
                members, offsets = ragged.from_lists(batch["members"][rows])
                masks = batch["mask"][rows].to_numpy()
                roots = np.arange(len(members))
                for left, right in find_close_pairs(
                    members, offsets, masks, max_distance
                ):
                    roots = _union_pairs(roots, left, right)
                is_linked = np.bincount(roots)[roots] > 1
                links = {
                    "fingerprint": members[is_linked],
                    "key": members[roots[is_linked]],
                }
                yield pa.record_batch(links)

    return (
        _assign_shards(fingerprints, max_distance, shard_size, scratch)
        .groupBy(*_SHARD_KEY)
        .agg(collect_set("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .mapInArrow(link_partition, "fingerprint bigint, key bigint")
    )


def find_close_pairs(
    members: np.ndarray, offsets: np.ndarray, masks: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-shard pairs within ``max_distance``, as indices into ``members``."""
    shard_ids = ragged.owners(offsets)
    is_indexed = _indexed_positions(masks, max_distance)
    fixed_matches = _FINGERPRINT_BYTES - is_indexed.sum(1)
    member_idx, byte_idx = np.nonzero(is_indexed[shard_ids])
    keys = (
        shard_ids[member_idx] * _FINGERPRINT_BYTES + byte_idx
    ) << 8 | _to_byte_matrix(members)[member_idx, byte_idx]

    order = np.argsort(keys, kind="stable")
    postings = member_idx[order]
    posting_idx = np.argsort(order)
    n_candidates = np.searchsorted(keys[order], keys, "right") - posting_idx - 1
    member_offsets = np.searchsorted(member_idx, np.arange(len(members) + 1))

    for batch in ragged.slices(
        ragged.segment_sums(n_candidates, member_offsets), _PAIR_BATCH_SIZE
    ):
        entries = slice(member_offsets[batch.start], member_offsets[batch.stop])
        candidates = postings[
            ragged.ranges(posting_idx[entries] + 1, n_candidates[entries])
        ]
        packed_pairs = (
            np.repeat(member_idx[entries], n_candidates[entries]) << 32 | candidates
        )
        pairs, counts = np.unique(packed_pairs, return_counts=True)
        pairs = pairs[
            counts + fixed_matches[shard_ids[pairs >> 32]]
            >= _FINGERPRINT_BYTES - max_distance
        ]
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        is_close = (
            np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_close], right[is_close]


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign fingerprints to shards, repeatedly splitting shards larger than ``shard_size``.

    An unsplittable shard varies in at most ``max_distance`` bytes, so its size is still bounded.
    """
    splits = _build_mask_splits(max_distance)
    child_masks = map_from_arrays(
        lit(list(splits)).cast("array<bigint>"),
        array(*(lit(masks).cast("array<bigint>") for masks in splits.values())),
    )
    pending = fingerprints.selectExpr("fingerprint", "0L AS mask")
    assigned = []
    while True:
        entries = pending.select(
            "fingerprint", explode(child_masks[col("mask")]).alias("mask")
        )
        entries = entries.withColumn("masked", expr("fingerprint & mask"))
        sizes = (
            entries.filter(col("mask").isin(list(splits))).groupBy(*_SHARD_KEY).count()
        )
        oversized = scratch.save(sizes.filter(col("count") > shard_size))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, entries)
        assigned.append(lookup(entries, oversized, _SHARD_KEY, "left_anti"))
        pending = scratch.save(lookup(entries, oversized, _SHARD_KEY, "left_semi"))


def _build_mask_splits(max_distance: int) -> dict[int, list[int]]:
    """Map each splittable mask to its child masks, starting from the empty mask."""
    byte_masks = (
        (0xFF * np.eye(_FINGERPRINT_BYTES, dtype=np.uint8))
        .view(np.int64)
        .ravel()
        .tolist()
    )
    n_groups = max_distance + 1
    splits = {}
    stack = [0]
    while stack:
        mask = stack.pop()
        unmasked = [byte for byte in byte_masks if not mask & byte]
        if len(unmasked) >= n_groups and mask not in splits:
            splits[mask] = [
                mask + sum(unmasked[group::n_groups]) for group in range(n_groups)
            ]
            stack += splits[mask]
    return splits


def _indexed_positions(masks: np.ndarray, max_distance: int) -> np.ndarray:
    """Flag the byte positions to index for each shard.

    Includes all unmasked positions, plus enough masked ones that linked pairs share a posting list.
    """
    is_masked = _to_byte_matrix(masks) != 0
    n_extra = max_distance + 1 - (~is_masked).sum(1, keepdims=True)
    return ~is_masked | (is_masked.cumsum(1) <= n_extra)


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each pair using union-find and return the updated roots."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
