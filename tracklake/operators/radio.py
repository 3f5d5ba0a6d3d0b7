"""Personal radio: score tracks with personalized PageRank, seeded from loved tracks."""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracklake.model import Tables
from tracklake.operators.joins import lookup
from tracklake.operators.links import TRACK_JOIN_KEY
from tracklake.operators.listening import transition_counts
from tracklake.operators.skew import by_library_size
from tracklake.sources.scratch import ScratchSpace, checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHECKPOINT_INTERVAL = 5

# A random walk state is either a track or the restart state (``at_start`` with track id 0).
_STATE_KEY = ["track_id", "library_id", "at_start"]
_NEXT_STATE_KEY = ["next_track_id", "library_id", "next_at_start"]


def radio_scores(tables: Tables, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Run personalized PageRank on each library's transitions. Scores sum to 1 per library.

    The random walk starts on a loved track, or on any track if none is loved. It follows a
    transition with probability ``damping``; otherwise, or at a dangling node, it restarts. Graphs
    that fit in one task run all iterations there. Larger graphs use one join per iteration.
    """
    with ScratchSpace(tables.track.sparkSession) as scratch:
        tracks = tables.track.select(*TRACK_JOIN_KEY, "itunes_id", "loved")
        transitions = scratch.save(transition_counts(tables))
        scores = by_library_size(
            [tracks, transitions],
            sized_by=tracks.select("library_id").union(
                transitions.select("library_id")
            ),
            small=partial(_pagerank_in_tasks, steps=steps, damping=damping),
            large=partial(
                _pagerank_with_joins, steps=steps, damping=damping, scratch=scratch
            ),
        )
        return checkpoint(scores)


def _pagerank_in_tasks(
    tracks: DataFrame, transitions: DataFrame, steps: int, damping: float
) -> DataFrame:
    def compute_pagerank(nodes: pa.Table, edges: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("track_id")
        sources, targets = (
            np.searchsorted(nodes["track_id"].to_numpy(), edges[column].to_numpy())
            for column in ("track_id", "next_track_id")
        )
        counts = edges["transitions"].to_numpy()
        loved = nodes["loved"].to_numpy()
        outgoing = np.bincount(sources, counts, len(nodes))
        probabilities = counts / outgoing[sources]
        score = start_weights = (
            loved / loved.sum() if loved.any() else np.full(len(nodes), 1 / len(nodes))
        )
        for _ in range(steps):
            inflow = np.bincount(targets, score[sources] * probabilities, len(nodes))
            dangling_mass = score[outgoing == 0].sum()
            score = (1 - damping) * start_weights + damping * (
                inflow + start_weights * dangling_mass
            )
        return nodes.select(["library_id", "itunes_id"]).append_column(
            "score", pa.array(score)
        )

    graphs = tracks.groupBy("library_id").cogroup(transitions.groupBy("library_id"))
    return graphs.applyInArrow(
        compute_pagerank, "library_id string, itunes_id string, score double"
    )


def _pagerank_with_joins(
    tracks: DataFrame,
    transitions: DataFrame,
    steps: int,
    damping: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run distributed PageRank. A restart state per library makes each step one join and sum."""
    tracks = scratch.save(_with_start_weight(tracks))
    matrix = _transition_matrix(
        tracks,
        scratch.save(_track_transition_probabilities(tracks, transitions, damping)),
        scratch,
    )

    ranks = matrix.filter("at_start").selectExpr(*_STATE_KEY, "1D AS mass").distinct()
    for step in range(1, steps + 1):
        ranks = (
            lookup(matrix, ranks, _STATE_KEY)
            .groupBy(*_NEXT_STATE_KEY)
            .agg(expr("sum(mass * chance)"))
            .toDF(*_STATE_KEY, "mass")
        )
        if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
            ranks = scratch.save(ranks)

    restart_mass = ranks.filter("at_start").selectExpr("library_id", "mass AS starting")
    return (
        tracks.join(ranks.filter("NOT at_start"), TRACK_JOIN_KEY, "left")
        .transform(lookup, restart_mass, "library_id")
        .selectExpr(
            "library_id", "itunes_id", "coalesce(mass, 0) + starting * weight AS score"
        )
    )


def _with_start_weight(tracks: DataFrame) -> DataFrame:
    track_counts = tracks.groupBy("library_id").agg(
        expr("count(*) AS held"), expr("count_if(loved) AS favourites")
    )
    weight = "CASE WHEN favourites = 0 THEN 1 / held WHEN loved THEN 1 / favourites ELSE 0 END"
    return lookup(tracks, track_counts, "library_id").selectExpr(
        *TRACK_JOIN_KEY, "itunes_id", f"{weight} AS weight"
    )


def _track_transition_probabilities(
    tracks: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Return the probability (``chance``) of each transition from a track to the next state."""
    outgoing = transitions.groupBy(*TRACK_JOIN_KEY).agg(
        expr("sum(transitions) AS outgoing")
    )
    track_edges = lookup(transitions, outgoing, TRACK_JOIN_KEY).selectExpr(
        *TRACK_JOIN_KEY,
        "false AS next_at_start",
        "next_track_id",
        f"{damping}D * transitions / outgoing AS chance",
    )
    restart_edges = tracks.join(outgoing, TRACK_JOIN_KEY, "left").selectExpr(
        *TRACK_JOIN_KEY,
        "true AS next_at_start",
        "0L AS next_track_id",
        f"if(outgoing IS NULL, 1D, 1 - {damping}D) AS chance",
    )
    return track_edges.unionByName(restart_edges)


def _transition_matrix(
    tracks: DataFrame, edges_from_tracks: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build the full transition matrix by adding the restart state's outgoing edges.

    Restarting does not consume a step, so these are the weighted sum of the seed tracks' edges.
    """
    edges_from_restart = scratch.save(
        lookup(edges_from_tracks, tracks.filter("weight > 0"), TRACK_JOIN_KEY)
        .groupBy(*_NEXT_STATE_KEY)
        .agg(expr("sum(weight * chance) AS chance"))
    )
    return edges_from_tracks.selectExpr("*", "false AS at_start").unionByName(
        edges_from_restart.selectExpr("*", "true AS at_start", "0L AS track_id")
    )
