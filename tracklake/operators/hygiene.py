"""Detect data quality issues that distort a library's charts and playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracklake.functions.names import normalize_name
from tracklake.functions.tags import tag_value
from tracklake.model import Tables
from tracklake.operators.joins import lookup
from tracklake.operators.links import ARTIST_JOIN_KEY, EXTERNAL_ID_KEY, with_play_totals
from tracklake.operators.ranking import number_rows
from tracklake.sources.scratch import checkpoint


def surplus_copies(staged: DataFrame) -> DataFrame:
    """Return each song's duplicates except the most played, with ``copy_rank`` and ``kept_track_id``."""
    song_key = ["library_id", "name", "album", "artist", "track_number"]
    tracks = (
        staged.withColumns(
            {tag: tag_value(tag) for tag in ("track_number", "play_count")}
        )
        .select(*song_key, "track_id", "persistent_id", "play_count")
        .dropna(subset=["name", "track_number", "play_count"])
    )
    sort_key = expr(
        "struct(-cast(play_count AS bigint), persistent_id IS NULL, persistent_id, track_id)"
    )
    duplicate_keys = tracks.groupBy(*song_key).count().filter("count > 1")
    duplicates = checkpoint(
        lookup(tracks, duplicate_keys, song_key, "left_semi").withColumn(
            "merit", sort_key
        )
    )
    survivors = duplicates.groupBy(*song_key).agg(
        expr("min_by(track_id, merit) AS kept_track_id")
    )
    return (
        number_rows(duplicates, song_key, ["merit"], "copy_rank")
        .filter("copy_rank > 1")
        .transform(lookup, survivors, song_key)
        .select(
            "library_id",
            "track_id",
            "persistent_id",
            "play_count",
            "copy_rank",
            "kept_track_id",
        )
    )


def tracks_missing_from_staging(tables: Tables, playlists: DataFrame) -> DataFrame:
    """Return warehouse tracks no longer in staging, with their play totals and playlist counts."""
    staged_ids = tables.staged_tracks.selectExpr(
        "library_id", "persistent_id AS itunes_id"
    ).distinct()
    playlist_counts = playlists.groupBy(*EXTERNAL_ID_KEY).agg(
        expr("count(DISTINCT view_name) AS listings")
    )
    missing_tracks = tables.track.join(staged_ids, EXTERNAL_ID_KEY, "left_anti")
    return with_play_totals(
        missing_tracks.join(playlist_counts, EXTERNAL_ID_KEY, "left"), tables.play
    ).selectExpr(
        "track_id",
        "library_id",
        "itunes_id",
        "track_name",
        "plays",
        "latest_play",
        "coalesce(listings, 0) AS playlists",
    )


def split_compilations(staged: DataFrame) -> DataFrame:
    """Find multi-artist releases that the warehouse splits into one album per track artist."""
    release_key = ["library_id", "album", "album_artist"]
    return (
        staged.filter("album_artist IS NOT NULL OR compilation = 'true'")
        .withColumn("album_artist", expr("coalesce(album_artist, '')"))
        .groupBy(*release_key, "artist")
        .count()
        .groupBy(*release_key)
        .agg(
            expr("count(*) AS artists"),
            expr("sum(count) AS tracks"),
            expr("min_by(artist, struct(-count, artist)) AS main_artist"),
        )
        .filter("artists > 1")
    )


def spelling_variants(tables: Tables) -> DataFrame:
    """Find artists sharing a normalized name in a library, and the spelling with the most tracks."""
    name_key = ["library_id", "folded_name"]
    track_counts = tables.track.groupBy(*ARTIST_JOIN_KEY).agg(
        expr("count(*) AS tracks")
    )
    artists = checkpoint(
        tables.artist.join(track_counts, ARTIST_JOIN_KEY, "left")
        .fillna({"tracks": 0})
        .withColumn("folded_name", normalize_name("artist_name"))
    )
    name_groups = artists.groupBy(*name_key).agg(
        expr("count(*) AS spellings"),
        expr("min_by(artist_name, struct(-tracks, artist_name)) AS preferred_name"),
    )
    return lookup(artists, name_groups.filter("spellings > 1"), name_key).select(
        "artist_id",
        "library_id",
        "artist_name",
        "folded_name",
        "tracks",
        "spellings",
        "preferred_name",
    )
