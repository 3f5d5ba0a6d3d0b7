"""Build and compact the events that a task needs to replay a library's conflicting ids.

An event is valid from ``turn`` to ``last_turn``. Its ``kind`` is a pending ``snapshot``, an
``album`` with its ``year``, or a ``claim`` (a row of a conflicting id). Turn 0 is the stored state.
Claims to the same natural key are prioritised by lowest ``rank``, then lowest ``itunes_id``. In a
sharded library each event has a ``shard``, and a snapshot rejected by another shard is ``vetoed``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number
from pyspark.sql.types import StructType

from tracklake.operators.importing.matching import NATURAL_KEY
from tracklake.operators.importing.snapshots import TURN_KEY
from tracklake.operators.joins import lookup
from tracklake.operators.links import EXTERNAL_ID_KEY
from tracklake.operators.ranking import number_rows

_EVENT_SCHEMA = (
    "library_id string, turn bigint, last_turn bigint, kind string, snapshot_at timestamp_ntz, "
    "itunes_id string, artist_name string, album_name string, track_name string, "
    "track_number int, year int, rank bigint, track_id bigint, shard int"
)
_CONTENT_COLUMNS = ["library_id", "kind", "itunes_id", *NATURAL_KEY, "year", "rank"]


def build_conflict_events(
    pending_snapshots: DataFrame, claims: DataFrame, albums: DataFrame
) -> DataFrame:
    """Build one single-turn event for each row of the three inputs."""
    sources = (
        pending_snapshots.selectExpr(*TURN_KEY, "snapshot_at", "'snapshot' AS kind"),
        albums.selectExpr("*", "release_year AS year", "'album' AS kind"),
        claims.selectExpr("*", "-bigint(play_count) AS rank", "'claim' AS kind"),
    )
    schema = StructType.fromDDL(_EVENT_SCHEMA)
    events = (
        source.selectExpr("*", "turn AS last_turn").to(schema) for source in sources
    )
    return reduce(DataFrame.union, events)


def drop_unmatchable_ids(events: DataFrame) -> DataFrame:
    """Drop ids that can never be assigned a track, to keep heavily duplicated songs cheap.

    These ids are not stored and never rank first for their natural key and year. A higher-priority
    claim is either unassigned and wins, or already has a track that another would collide with.
    """
    claims = events.filter("kind = 'claim'")
    claims_by_key = claims.filter("turn > 0").groupBy(*TURN_KEY, *NATURAL_KEY, "year")
    best_claims = claims_by_key.agg(
        expr("min(struct(rank, itunes_id)).itunes_id AS itunes_id")
    )
    candidate_ids = best_claims.select(*EXTERNAL_ID_KEY).union(
        claims.filter("turn = 0").select(*EXTERNAL_ID_KEY)
    )
    candidate_claims = claims.join(
        candidate_ids.distinct(), EXTERNAL_ID_KEY, "left_semi"
    )
    return events.filter("kind <> 'claim'").unionByName(candidate_claims)


def merge_unchanged_events(events: DataFrame) -> DataFrame:
    """Merge events that are unchanged across consecutive pending snapshots into one.

    Play counts keep rising, so only a claim's relative rank within its natural key is compared.
    """
    is_mergeable = expr("turn > 0 AND kind <> 'snapshot'")
    deduplicated = (
        events.filter(is_mergeable)
        .groupBy(*_CONTENT_COLUMNS, "turn")
        .agg(expr("min(track_id) track_id"))
    )
    ranked = number_rows(
        deduplicated, [*TURN_KEY, *NATURAL_KEY], ["rank", "itunes_id"], "place"
    )

    # Renumber the turns so that gaps left by rejected snapshots do not split an event.
    step = row_number().over(Window.partitionBy("library_id").orderBy("turn"))
    steps = events.filter("kind = 'snapshot'").select(*TURN_KEY, step.alias("step"))
    island_id = col("step") - row_number().over(
        Window.partitionBy(*_CONTENT_COLUMNS).orderBy("step")
    )
    return (
        lookup(ranked.withColumn("rank", col("place")), steps, TURN_KEY)
        .withColumn("stretch", island_id)
        .groupBy(*_CONTENT_COLUMNS, "stretch")
        .agg(
            expr("min(turn) AS turn"),
            expr("max(turn) AS last_turn"),
            expr("min(track_id) AS track_id"),
        )
        .drop("stretch")
        .unionByName(events.filter(~is_mergeable), allowMissingColumns=True)
    )
