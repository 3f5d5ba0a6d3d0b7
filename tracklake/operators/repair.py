"""Determine the repair actions needed for stored tables to satisfy their constraints.

Each album, track and play gets an ``action``, which is null if the row is unchanged:

* ``bad_value``: one of the row's own values is out of range;
* ``orphan``: a foreign key references a missing or quarantined row;
* ``merged``: the row is a duplicate of the row ``kept_id``;
* ``moved``: the play is reassigned to the track ``kept_id``, into which its track was merged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnull, lit, nullif, when

from tracklake.model import Tables
from tracklake.operators.importing.matching import NATURAL_KEY
from tracklake.operators.joins import lookup
from tracklake.operators.links import ALBUM_JOIN_KEY, ARTIST_JOIN_KEY, TRACK_JOIN_KEY
from tracklake.operators.quality import has_bad_value
from tracklake.operators.ranking import first_rows
from tracklake.sources.scratch import ScratchSpace


def assign_repair_actions(
    stored: Tables, scratch: ScratchSpace, now: datetime | None = None
) -> Tables:
    """Return ``album``, ``track`` and ``play`` with ``action`` and ``kept_id`` columns added."""
    albums = scratch.save(_assign_album_actions(stored, now))
    tracks = scratch.save(_assign_track_actions(stored.track, albums, now))
    flagged = {
        "album": albums,
        "track": tracks,
        "play": _assign_play_actions(stored.play, tracks, scratch),
    }
    return Tables(
        lambda name: flagged[name].select(*stored[name].columns, "action", "kept_id")
    )


def _assign_album_actions(stored: Tables, now: datetime | None) -> DataFrame:
    artists = stored.artist.withColumn("is_linked", lit(True))
    albums = _flag_for_quarantine(
        stored.album.join(artists, ARTIST_JOIN_KEY, "left"), "album", now
    )
    return albums.withColumn("kept_id", lit(None).cast("bigint"))


def _assign_track_actions(
    tracks: DataFrame, albums: DataFrame, now: datetime | None
) -> DataFrame:
    """Flag invalid and duplicate tracks, keeping the most played per library and natural key.

    A valid album always has an artist, so the artist reference needs no separate check.
    """
    valid_albums = albums.filter("action IS NULL").selectExpr(
        *ALBUM_JOIN_KEY, "album_name", "artist_name", "true AS is_linked"
    )
    tracks = _flag_for_quarantine(
        tracks.join(valid_albums, ALBUM_JOIN_KEY, "left"), "track", now
    )
    dedup_key = ["library_id", *NATURAL_KEY]
    valid_tracks = tracks.filter("action IS NULL")
    canonical = first_rows(
        valid_tracks, dedup_key, [desc("play_count"), "itunes_id", "track_id"]
    )
    merged = (
        lookup(
            valid_tracks,
            canonical.selectExpr(*dedup_key, "track_id AS kept_id"),
            dedup_key,
        )
        .withColumn("kept_id", nullif("kept_id", "track_id"))
        .withColumn("action", expr("if(kept_id IS NULL, NULL, 'merged')"))
    )
    return merged.unionByName(
        tracks.filter("action IS NOT NULL"), allowMissingColumns=True
    )


def _assign_play_actions(
    plays: DataFrame, tracks: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Flag orphaned, moved and duplicate plays, keeping the lowest id per final track and timestamp."""
    track_mapping = tracks.filter("action IS NULL OR action = 'merged'").selectExpr(
        *TRACK_JOIN_KEY, "coalesce(kept_id, track_id) AS heir"
    )
    mapped_plays = scratch.save(plays.join(track_mapping, TRACK_JOIN_KEY, "left"))
    dedup_key = ["heir", "played_at", "library_id"]
    duplicates = scratch.save(
        mapped_plays.filter("heir IS NOT NULL")
        .groupBy(*dedup_key)
        .agg(expr("min(play_id) AS first_id"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    action = """CASE WHEN track_id IS NOT NULL AND heir IS NULL THEN 'orphan'
                     WHEN play_id > first_id THEN 'merged'
                     WHEN heir <> track_id THEN 'moved' END"""
    kept_id = "CASE action WHEN 'merged' THEN first_id WHEN 'moved' THEN heir END"
    flagged = mapped_plays.join(duplicates, dedup_key, "left").withColumn(
        "action", expr(action)
    )
    return flagged.withColumn("kept_id", expr(kept_id))


def _flag_for_quarantine(df: DataFrame, table: str, now: datetime | None) -> DataFrame:
    action = when(has_bad_value(table, now), "bad_value").when(
        isnull("is_linked"), "orphan"
    )
    return df.withColumn("action", action).drop("is_linked")
