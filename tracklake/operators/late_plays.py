"""Recover plays from snapshots that arrived too late to be imported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tracklake.operators.importing.matching import NATURAL_KEY
from tracklake.operators.importing.snapshots import SNAPSHOT_KEY
from tracklake.operators.joins import lookup
from tracklake.operators.links import EXTERNAL_ID_KEY
from tracklake.operators.ranking import first_rows
from tracklake.sources.scratch import ScratchSpace


def late_snapshots(snapshots: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return snapshots older than their library's high-water mark, which imports will skip."""
    with_watermark = snapshots.join(
        watermarks.select("library_id", "mark"), "library_id"
    )
    return with_watermark.filter("snapshot_at < mark").select(*SNAPSHOT_KEY)


def played_rows(rows: DataFrame, tracks: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return typed rows that have a ``last_played``, with the matching ``track_id`` or null.

    Within a snapshot, a track is matched by external id, falling back to the top-ranked row that
    has its natural key and an unmatched external id. Tracks are never updated, so snapshots can be
    processed in any order.
    """
    joined_by_id = scratch.save(
        lookup(
            rows, tracks.select(*EXTERNAL_ID_KEY, "track_id"), EXTERNAL_ID_KEY, "left"
        )
    )
    id_matches = joined_by_id.filter("track_id IS NOT NULL")
    unmatched = joined_by_id.filter("track_id IS NULL")
    join_key = [*NATURAL_KEY, "library_id"]
    rank_order = [desc("play_count"), "itunes_id"]
    candidates = first_rows(
        unmatched.drop("track_id"), [*NATURAL_KEY, *SNAPSHOT_KEY], rank_order
    )
    key_matches = (
        lookup(
            candidates.filter("last_played IS NOT NULL"),
            tracks.select(*join_key, "track_id"),
            join_key,
        )
        .join(id_matches, ["track_id", *SNAPSHOT_KEY], "left_anti")
        .select("itunes_id", *SNAPSHOT_KEY, "track_id")
    )
    fallback_rows = unmatched.drop("track_id").join(
        key_matches, ["itunes_id", *SNAPSHOT_KEY], "left"
    )
    played = id_matches.unionByName(fallback_rows).filter("last_played IS NOT NULL")
    return played.select(
        *SNAPSHOT_KEY, "track_key", "itunes_id", "last_played", "track_id"
    )
