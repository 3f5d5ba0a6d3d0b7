"""Recommend unheard artists using matrix factorisation of library-artist interactions.

A score is the dot product of a library's and an artist's factors, so it is bounded by the product
of their norms. Artists are sorted by descending norm and split into blocks of bounded size. Every
library is scored against the first block, and then only against blocks whose upper bound could
place an artist in its top k. Results are exact, and the long tail is pruned for most libraries.
Within a block, the same bound allows early termination after each strip (sub-block) of artists.
"""

from __future__ import annotations

import sys
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit

from tracklake.functions.times import timestamp_literal
from tracklake.model import Tables
from tracklake.operators.ids import assign_ids
from tracklake.operators.joins import lookup
from tracklake.operators.links import TRACK_JOIN_KEY, tracks_with_artist
from tracklake.operators.ranking import number_all_rows, top_rows
from tracklake.session import run_in_parallel, shuffle_partitions
from tracklake.sources.scratch import ScratchSpace, checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTENS_PER_ALS_BLOCK = 2_000_000
_ARTISTS_PER_STRIP = 512
_LIBRARIES_AT_ONCE = 1024
_SCORED = "library_id string, artist_name string, score double"


def recommend_unheard(
    tables: Tables,
    learn_before: datetime,
    size: int = 10,
    rank: int = 32,
    artists_per_block: int = 50_000,
    listens_per_shard: int = 500_000,
    libraries_per_block: int = 10_000,
) -> DataFrame:
    """Return each library's top ``size`` unheard artists, based on plays before ``learn_before``."""
    plays = tables.play.filter(col("played_at") < timestamp_literal(learn_before))
    played_tracks = tracks_with_artist(tables).join(
        plays.select(*TRACK_JOIN_KEY).distinct(), TRACK_JOIN_KEY
    )
    with ScratchSpace(plays.sparkSession) as scratch:
        listens = scratch.save(
            played_tracks.select("library_id", "artist_name").distinct()
        )
        candidates = listens.selectExpr("*", "0D AS score").limit(0)
        if not listens.isEmpty():
            libraries, artists = _factorise(listens, rank, listens_per_shard, scratch)
            block_sizes = (artists_per_block, libraries_per_block)
            candidates = _top_unheard_artists(
                libraries, artists, listens, size, *block_sizes, scratch
            )
        ranked = _top_per_library(candidates, size).select(
            "library_id", "row_number", "artist_name", "score"
        )
        return checkpoint(ranked)


def _factorise(
    listens: DataFrame, rank: int, listens_per_shard: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Fit ALS and return the ``factors`` and their ``norm`` for libraries and for artists.

    ALS solves each library or artist in a single task. To limit skew, hot keys are salted into
    shards whose factors are solved separately and then summed.
    """
    side_columns = {
        "user": ("library_id", "artist_name"),
        "item": ("artist_name", "library_id"),
    }

    def assign_shard_ids(side: str) -> DataFrame:
        key = side_columns[side][0]
        shards = listens.groupBy(key).agg(
            expr(f"count(*) div {listens_per_shard} + 1 AS parts")
        )
        shards = shards.selectExpr("*", "explode(sequence(0L, parts - 1)) AS part")
        return assign_ids(shards, side, [], scratch)

    ids = dict(
        zip(
            side_columns,
            run_in_parallel(
                scratch.spark, *(partial(assign_shard_ids, s) for s in side_columns)
            ),
        )
    )
    ratings = listens.withColumn("rating", lit(1.0))
    for side, (key, other_key) in side_columns.items():
        ratings = (
            ratings.join(ids[side].filter("part = 0").select(key, "parts"), key)
            .withColumn("part", expr(f"pmod(xxhash64({other_key}), parts)"))
            .join(ids[side], [key, "parts", "part"])
            .drop("parts", "part")
        )
    num_blocks = max(listens.count() // _LISTENS_PER_ALS_BLOCK, 4)
    model = ALS(
        rank=rank,
        maxIter=8,
        regParam=0.3,
        implicitPrefs=True,
        alpha=10.0,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(ratings)

    def sum_shard_factors(side: str, factors: DataFrame) -> DataFrame:
        sum_exprs = ", ".join(f"sum(features[{index}])" for index in range(rank))
        return scratch.save(
            ids[side]
            .join(factors.withColumnRenamed("id", side), side)
            .groupBy(side_columns[side][0])
            .agg(expr(f"array({sum_exprs}) AS factors"))
            .selectExpr(
                "*", "sqrt(aggregate(factors, 0D, (total, x) -> total + x * x)) AS norm"
            )
        )

    return run_in_parallel(
        scratch.spark,
        partial(sum_shard_factors, "user", model.userFactors),
        partial(sum_shard_factors, "item", model.itemFactors),
    )


def _top_unheard_artists(
    libraries: DataFrame,
    artists: DataFrame,
    listens: DataFrame,
    size: int,
    artists_per_block: int,
    libraries_per_block: int,
    scratch: ScratchSpace,
) -> DataFrame:
    ranked_artists = number_all_rows(artists, [desc("norm"), "artist_name"], "place")
    artists = scratch.save(
        ranked_artists.selectExpr("*", f"(place - 1) div {artists_per_block} AS block")
    )
    heard = scratch.save(
        lookup(listens, artists.select("artist_name", "block", "place"), "artist_name")
        .groupBy("library_id", "block")
        .agg(expr("collect_list(place) AS heard"))
    )
    num_groups = libraries.count() // libraries_per_block + 1
    libraries = libraries.selectExpr(
        "*", f"pmod(xxhash64(library_id), {num_groups}) AS library_group"
    )

    def score_pairs(library_blocks: DataFrame, num_blocks: int) -> DataFrame:
        library_blocks = library_blocks.join(heard, ["library_id", "block"], "left")
        return _score_blocks(library_blocks, artists, size, num_groups * num_blocks)

    initial_scores = scratch.save(
        score_pairs(libraries.selectExpr("*", "0L AS block", "double(NULL) AS bar"), 1)
    )
    threshold_expr = expr(f"if(count(*) = {size}, min(score), NULL) AS bar")
    thresholds = initial_scores.groupBy("library_id").agg(threshold_expr)
    max_norms = (
        artists.filter("block > 0").groupBy("block").agg(expr("max(norm) AS norm"))
    )
    norms = [norm for _, norm in sorted(max_norms.collect())]
    max_norms = lit(norms).cast("array<double>")
    candidate_norms = F.filter(
        max_norms,
        lambda max_norm: isnull("bar") | (col("bar") <= col("norm") * max_norm),
    )
    remaining_pairs = (
        libraries.join(thresholds, "library_id", "left")
        .withColumn("last_block", F.size(candidate_norms))
        .filter("last_block > 0")
        .selectExpr("*", "explode(sequence(1L, last_block)) AS block")
    )
    return initial_scores.union(score_pairs(scratch.save(remaining_pairs), len(norms)))


def _score_blocks(
    library_blocks: DataFrame, artists: DataFrame, size: int, max_tiles: int
) -> DataFrame:
    """Return the top artists for each library and ``block`` pair, excluding those in ``heard``.

    Each artist block is replicated once per library group that needs it, forming a tile. Scores
    below a library's threshold (``bar``) are dropped.
    """
    tile_key = ["block", "library_group"]
    candidates = lookup(artists, library_blocks.select(*tile_key).distinct(), "block")
    # Tiles are small but compute-heavy, so the partition count must not be derived from data size.
    num_partitions = max(shuffle_partitions(library_blocks.sparkSession), max_tiles)

    def group_by_tile(rows: DataFrame, *columns: str) -> GroupedData:
        # Both cogroup sides derive from library_blocks, so re-alias to avoid ambiguous columns.
        aliased = rows.select(
            *(col(name).alias(name) for name in (*tile_key, *columns))
        )
        return aliased.repartition(num_partitions, *tile_key).groupBy(*tile_key)

    def score_tile(libraries: pa.Table, block: pa.Table) -> pa.Table:
        strip_ids = pc.divide(
            pc.subtract(block["place"], pc.min(block["place"])), _ARTISTS_PER_STRIP
        )
        sort_keys = [("strip", "ascending"), ("artist_name", "ascending")]
        block = block.append_column("strip", strip_ids).sort_by(sort_keys)
        factors = _factor_matrix(block)
        artist_ranks = block["place"].combine_chunks()
        results = []
        for batch in libraries.to_batches(_LIBRARIES_AT_ONCE):
            heard_library_idx = np.repeat(
                np.arange(len(batch)), batch["heard"].value_lengths().fill_null(0)
            )
            heard_pairs = (
                heard_library_idx,
                pc.index_in(batch["heard"].flatten(), artist_ranks).to_numpy(),
            )
            thresholds = batch["bar"].fill_null(-np.inf).to_numpy()
            library_idx, artist_idx, scores = _search_strips(
                _factor_matrix(batch), factors, heard_pairs, thresholds, size
            )
            columns = {
                "library_id": batch["library_id"].take(library_idx),
                "artist_name": block["artist_name"].take(artist_idx),
                "score": scores,
            }
            results.append(pa.table(columns))
        return pa.concat_tables(results)

    return (
        group_by_tile(library_blocks, "library_id", "factors", "heard", "bar")
        .cogroup(group_by_tile(candidates, "artist_name", "factors", "place"))
        .applyInArrow(score_tile, _SCORED)
    )


def _factor_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["factors"]).to_numpy().reshape(len(rows), -1)


def _search_strips(
    libraries: np.ndarray,
    artists: np.ndarray,
    heard_pairs: tuple[np.ndarray, np.ndarray],
    thresholds: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return library indices, artist indices and scores for each library's top unheard artists.

    A library's threshold rises to its ``size``-th best score so far. Each strip is scored only for
    libraries whose upper bound meets the threshold, and top-k selection runs only for those with
    an actual score that meets it.
    """
    # Add a tolerance so that floating-point error does not prune ties.
    library_norms = np.linalg.norm(libraries, axis=1) * (1 + 1e-9)
    top_scores = np.repeat(thresholds[:, None], size, axis=1)
    candidates = []
    heard_library_idx, heard_artist_idx = heard_pairs
    for start in range(0, len(artists), _ARTISTS_PER_STRIP):
        strip = artists[start : start + _ARTISTS_PER_STRIP]
        is_active = (
            library_norms * np.linalg.norm(strip, axis=1).max() >= top_scores[:, 0]
        )
        rows = np.flatnonzero(is_active)
        scores = libraries[rows] @ strip.T
        heard_mask = (start <= heard_artist_idx) & (
            heard_artist_idx < start + len(strip)
        )
        heard_mask &= is_active[heard_library_idx]
        scores[
            np.searchsorted(rows, heard_library_idx[heard_mask]),
            heard_artist_idx[heard_mask] - start,
        ] = -np.inf

        meets_threshold = scores.max(1) >= top_scores[rows, 0]
        rows = rows[meets_threshold]
        scores = scores[meets_threshold]
        row_idx, col_idx = _highest(scores, size)
        candidates.append((rows[row_idx], start + col_idx, scores[row_idx, col_idx]))
        top_scores[rows] = np.partition(
            np.hstack([top_scores[rows], scores]), -size, axis=1
        )[:, -size:]
    library_idx, artist_idx, candidate_scores = map(np.concatenate, zip(*candidates))
    in_top_k = candidate_scores >= top_scores[library_idx, 0]
    return library_idx[in_top_k], artist_idx[in_top_k], candidate_scores[in_top_k]


def _highest(scores: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``size`` finite scores, breaking ties by lowest index."""
    size = min(size, scores.shape[1])
    threshold = np.partition(scores, -size, axis=1)[:, [-size]]
    above = scores > threshold
    tied = scores == threshold
    tied &= tied.cumsum(1, dtype=np.int32) <= size - above.sum(1, keepdims=True)
    return np.nonzero((above | tied) & np.isfinite(scores))


def _top_per_library(scored: DataFrame, size: int) -> DataFrame:
    return top_rows(scored, ["library_id"], [desc("score"), "artist_name"], size)
