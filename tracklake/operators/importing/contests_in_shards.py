"""Replay id conflicts in parallel shards, for libraries that are too large for one task.

A *conflict group* is a connected component of ids linked by shared natural keys. Groups interact in
only one way: a key collision in any group rejects the snapshot for all of them. Each shard
therefore replays the whole backlog, given the snapshots that other shards rejected in the previous
pass. Each pass corrects the first snapshot that the previous one got wrong, so the fixed point is
the correct history. Convergence takes one pass without collisions, and two if they are independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, xxhash64

from tracklake.operators.graphs import linked_groups
from tracklake.operators.importing.catalogue import ALBUM_KEY
from tracklake.operators.importing.contests_in_task import replay_in_tasks
from tracklake.operators.importing.matching import conflict_key
from tracklake.operators.importing.snapshots import TURN_KEY
from tracklake.operators.joins import lookup
from tracklake.operators.links import EXTERNAL_ID_KEY
from tracklake.operators.skew import max_group_rows
from tracklake.sources.scratch import ScratchSpace


def with_conflict_groups(
    events: DataFrame, literal: bool, scratch: ScratchSpace
) -> DataFrame:
    """Add a ``contest`` column to each claim, holding the lowest id in its conflict group."""
    claims = events.filter("kind = 'claim'")
    id_key_pairs = claims.select(
        *EXTERNAL_ID_KEY, xxhash64(*conflict_key(literal)).alias("key")
    )
    conflict_groups = linked_groups(id_key_pairs, "itunes_id", scratch, ["library_id"])
    labelled_claims = claims.join(
        conflict_groups.withColumnRenamed("root", "contest"), EXTERNAL_ID_KEY
    )
    return labelled_claims.unionByName(
        events.filter("kind <> 'claim'"), allowMissingColumns=True
    )


def replay_in_shards(
    events: DataFrame, literal: bool, scratch: ScratchSpace
) -> DataFrame:
    """Compute the ``replay_in_tasks`` result from the output of ``with_conflict_groups``."""
    sharded_events = scratch.save(_assign_shards(events))
    collisions = _conflicting_shard_range(sharded_events.limit(0))
    while True:
        outcomes = scratch.save(
            replay_in_tasks(_with_vetoes(sharded_events, collisions), literal)
        )
        previous_collisions = collisions
        collisions = scratch.save(
            _conflicting_shard_range(outcomes.filter("status = 'key_clash'"))
        )
        if (
            collisions.union(previous_collisions)
            .groupBy(*collisions.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            break
    statuses = outcomes.drop("shard").filter("status IS NOT NULL").distinct()
    return statuses.union(outcomes.drop("shard").filter("status IS NULL"))


def _assign_shards(events: DataFrame) -> DataFrame:
    """Assign whole conflict groups to each ``shard``, with their albums and every snapshot."""
    claims = events.filter("kind = 'claim'")
    unsharded_events = events.drop("shard")
    target_shard_rows = max_group_rows(events.sparkSession) / 2
    shard_counts = claims.groupBy("library_id").agg(
        ceil(count("*") / target_shard_rows).alias("shards")
    )
    shard = expr("int(pmod(xxhash64(contest), shards))")
    claims = (
        lookup(claims, shard_counts, "library_id")
        .withColumn("shard", shard)
        .drop("shards")
    )
    # A library without conflicts still needs one shard to determine its snapshot statuses.
    default_shards = unsharded_events.selectExpr("library_id", "0 AS shard")
    library_shards = (
        claims.select("library_id", "shard").union(default_shards).distinct()
    )
    snapshots = lookup(
        library_shards, unsharded_events.filter("kind = 'snapshot'"), "library_id"
    )
    album_shards = claims.select(*ALBUM_KEY, "shard").distinct()
    albums = lookup(album_shards, unsharded_events.filter("kind = 'album'"), ALBUM_KEY)
    return claims.unionByName(snapshots).unionByName(albums).drop("contest")


def _conflicting_shard_range(collisions: DataFrame) -> DataFrame:
    return collisions.groupBy(*TURN_KEY).agg(
        expr("min(shard) AS lowest"), expr("max(shard) highest")
    )


def _with_vetoes(events: DataFrame, collisions: DataFrame) -> DataFrame:
    """Mark snapshots rejected by another shard ``vetoed``; a shard redetects its own collisions."""
    snapshots = lookup(events.filter("kind = 'snapshot'"), collisions, TURN_KEY, "left")
    kind = expr("if(shard <> lowest OR shard <> highest, 'vetoed', kind)")
    marked_snapshots = snapshots.withColumn("kind", kind).select(*events.columns)
    return events.filter("kind <> 'snapshot'").union(marked_snapshots)
