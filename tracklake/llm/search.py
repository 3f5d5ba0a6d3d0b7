"""Exact top-k inner-product search using the threshold algorithm.

Each vector shard keeps a sorted list per dimension. A query scans each list in the direction given
by the sign of its component and scores every vector it encounters. The values at the current scan
depth give an upper bound for any unseen vector, so the query stops once its k-th best score exceeds
that bound (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001).

Each pair of query block and shard is searched in its own task, and per-shard results are merged.
One shard is searched first, and its k-th best scores are the initial thresholds for the others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from tracklake.llm import ragged
from tracklake.operators.ranking import top_rows
from tracklake.sources.scratch import materialize

_MAX_SCORE = 2**63 - 1
_NO_SCORE = -_MAX_SCORE - 1
_TILE_COLUMNS = ("vec_id", "vector", "bar", "shard", "block")
_QUERY_BATCH_SIZE = 256
_VECTOR_BATCH_SIZE = 4096


class SortedLists:
    """A shard's ``vectors`` and, for each dimension, their indices sorted by ascending value.

    ``scored`` counts the inner products computed across all searches.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.lists = np.argsort(vectors, axis=0).astype(np.int32)
        self.scored = 0

    def top_k(
        self,
        queries: np.ndarray,
        self_indices: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` vector indices and scores, excluding ``self_indices``.

        Queries scan the lists as a batch, and each scores the candidates found by any of them. Ties
        go to the lower index. Scores below a query's entry in ``min_scores`` are ignored, and
        unfilled slots have index -1. Scores that overflow 64 bits saturate at the range limits.
        """
        num_vectors, num_dims = self.vectors.shape
        top_indices = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), _NO_SCORE)
        seen, active, depth = np.zeros(num_vectors, bool), np.arange(len(queries)), 0

        def get_thresholds() -> np.ndarray:
            return np.maximum(scores.min(1), min_scores)[active]

        while len(active):
            active_queries = queries[active]
            next_depth = max(2 * depth, k)
            from_top = self.lists[::-1][depth:next_depth, (active_queries >= 0).any(0)]
            from_bottom = self.lists[depth:next_depth, (active_queries < 0).any(0)]
            candidates = np.append(from_top, from_bottom)
            candidates = ragged.distinct(candidates[~seen[candidates]])
            seen[candidates], depth = True, next_depth
            for start in range(0, len(candidates), _VECTOR_BATCH_SIZE):
                indices = candidates[start : start + _VECTOR_BATCH_SIZE]
                new_scores = _inner_products(active_queries, self.vectors[indices])
                indices, new_scores = _select_candidates(
                    indices, new_scores, get_thresholds()
                )
                new_scores[self_indices[active, None] == indices] = _NO_SCORE
                merged = _merge_top_k(
                    top_indices[active], scores[active], indices, new_scores
                )
                top_indices[active], scores[active] = merged
            self.scored += len(candidates) * len(active)
            if seen.all():
                break
            highest, lowest = self.vectors[
                self.lists[[-1 - depth, depth]], np.arange(num_dims)
            ]
            terms = _to_python_ints(active_queries) * _to_python_ints(
                np.where(active_queries >= 0, highest, lowest)
            )
            upper_bound = np.maximum(terms.sum(1), -_MAX_SCORE)
            # Keep scanning on a tie with the bound, as an unseen vector may have a lower index.
            active = active[get_thresholds() <= upper_bound]
        return np.where(scores == _NO_SCORE, -1, top_indices), scores


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the element-wise floor of ``scale`` times ``embedding``.

    The integers are stored as doubles to avoid overflow. Rows with a null id, a null vector, or a
    null or non-finite component are dropped. Rows are deduplicated by id, keeping the greatest
    vector.
    """

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return (
        embeddings.filter(isnotnull("vec_id") & is_finite)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .select("vec_id", transform("embedding", quantise_component).alias("vector"))
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    values_per_shard: int = 4_000_000,
    values_per_block: int = 4_000_000,
) -> DataFrame:
    """Return the ``k`` highest inner products for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs must be in
    the format returned by ``quantise``; extra columns are ignored. A query never matches the vector
    with its own id, and returns all others if there are fewer than ``k``. Ties go to the lower
    ``vec_id``. Shorter vectors, including empty ones, are zero-padded. Scores are exact, and an
    error is raised if a returned score would overflow 64 bits. The result is empty if either input
    is empty. Each task holds about ``values_per_shard`` vector components and ``values_per_block``
    query components. Both are hash-partitioned by id so that duplicate vectors do not cause skew.
    """
    num_blocks = _num_partitions(queries, values_per_block)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _num_partitions(vectors, values_per_shard), math.ceil(parallelism / num_blocks)
    )

    def group_by_tile(
        df: DataFrame, shard: Column, block: Column, num_tasks: int
    ) -> GroupedData:
        # Re-alias the columns to avoid self-join ambiguity when queries are a subset of vectors.
        tiled = df.select("vec_id", "vector", "bar", shard, block).toDF(*_TILE_COLUMNS)
        return tiled.repartition(num_tasks, "shard", "block").groupBy("shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k)

    def search_shards(query_df: DataFrame, shard_ids: range) -> DataFrame:
        vector_df = vectors.filter(
            _hash_partition_id(num_shards).between(shard_ids[0], shard_ids[-1])
        ).withColumns(no_threshold)
        num_tasks = len(shard_ids) * num_blocks
        return (
            group_by_tile(
                query_df,
                _explode_partition_ids(shard_ids),
                _hash_partition_id(num_blocks),
                num_tasks,
            )
            .cogroup(
                group_by_tile(
                    vector_df,
                    _hash_partition_id(num_shards),
                    _explode_partition_ids(range(num_blocks)),
                    num_tasks,
                )
            )
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        )

    queries = queries.select("vec_id", "vector")
    no_threshold = {"bar": lit(None).cast("bigint")}
    candidates = materialize(search_shards(queries.withColumns(no_threshold), range(1)))
    if num_shards > 1:
        thresholds = candidates.groupBy("query_id").agg(
            when(count("*") == k, F.min("score"))
        )
        queries_with_thresholds = queries.join(
            thresholds.toDF("vec_id", "bar"), "vec_id", "left"
        )
        candidates = candidates.union(
            search_shards(queries_with_thresholds, range(1, num_shards))
        )
    ranked = top_rows(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    error_msg = format_string(
        "the score of %d and %d is beyond 64 bits", "query_id", "vec_id"
    )
    score = when(F.abs("score") < _MAX_SCORE, col("score")).otherwise(
        raise_error(error_msg)
    )
    return ranked.select(
        "query_id", col("rank").cast("int"), "vec_id", score.alias("score")
    )


def _num_partitions(df: DataFrame, values_per_partition: int) -> int:
    (num_values,) = df.selectExpr("count(*) * greatest(max(size(vector)), 1)").first()
    return max(math.ceil(num_values / values_per_partition), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(partition_ids: range) -> Column:
    return explode(sequence(lit(partition_ids[0]), lit(partition_ids[-1])))


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        matrix = _to_padded_matrix(
            pa.chunked_array(block["vector"].chunks + shard["vector"].chunks)
        )
        queries = matrix[: len(block)]
        sorted_lists = SortedLists(matrix[len(block) :])
        self_indices = np.where(
            np.isin(query_ids, vec_ids), np.searchsorted(vec_ids, query_ids), -1
        )
        min_scores = block["bar"].fill_null(_NO_SCORE).to_numpy()
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            indices, scores = sorted_lists.top_k(
                queries[batch], self_indices[batch], k, min_scores[batch]
            )
            hits = np.stack(
                [
                    np.repeat(query_ids[batch], k),
                    vec_ids[indices.ravel()],
                    scores.ravel(),
                ]
            )
            results.append(hits[:, indices.ravel() >= 0])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = ragged.from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster floats where no sum can reach 2 ** 53."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    l1_norms = np.abs(left).sum(1)
    max_norms = np.abs(right).max(1)
    if l1_norms.max() * max_norms.max() < 2**52:
        return (left @ right.T).astype(np.int64)
    maybe_inexact = np.outer(l1_norms, max_norms) >= 2**52
    products = np.where(maybe_inexact, 0, left @ right.T).astype(np.int64)
    for row in np.flatnonzero(maybe_inexact.any(1)):
        exact = _to_python_ints(vectors[maybe_inexact[row]]) @ _to_python_ints(
            queries[row]
        )
        products[row, maybe_inexact[row]] = exact.clip(-_MAX_SCORE, _MAX_SCORE)
    return products


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)


def _select_candidates(
    indices: np.ndarray, scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores that meet each query's threshold, padded to equal width.

    Top-k selection costs far more than scoring, and few scores qualify after the first batches.
    """
    rows, cols = np.divmod(np.flatnonzero(scores >= thresholds[:, None]), len(indices))
    counts = np.bincount(rows, minlength=len(scores))
    mask = np.arange(counts.max()) < counts[:, None]
    selected_indices = np.full(mask.shape, -1)
    selected_scores = np.full(mask.shape, _NO_SCORE)
    selected_indices[mask], selected_scores[mask] = indices[cols], scores[rows, cols]
    return selected_indices, selected_scores


def _merge_top_k(
    top_indices: np.ndarray,
    top_scores: np.ndarray,
    indices: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    k = top_indices.shape[1]
    indices = np.hstack([top_indices, indices])
    scores = np.hstack([top_scores, new_scores])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    sort_keys = np.where(
        scores == kth_score, indices, np.where(scores > kth_score, -2, 2**62)
    )
    selected = np.argpartition(sort_keys, k - 1, axis=1)[:, :k]
    return np.take_along_axis(indices, selected, 1), np.take_along_axis(
        scores, selected, 1
    )
