"""Foreign key joins between warehouse tables.

File storage does not enforce foreign keys, so any referenced row may be missing. Every join key
combines a row id with the library id, which spreads a large library across all tasks; adaptive
query execution handles skewed ids. There are no broadcast hints, because every table grows with
the number of libraries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tracklake.functions.times import calendar_parts
from tracklake.model import Tables

# The id comes first because Spark sorts fastest by the first column of a key.
TRACK_JOIN_KEY = ["track_id", "library_id"]
ARTIST_JOIN_KEY = ["artist_id", "library_id"]
ALBUM_JOIN_KEY = ["album_id", *ARTIST_JOIN_KEY]
EXTERNAL_ID_KEY = ["itunes_id", "library_id"]


def linked_tracks(tables: Tables) -> DataFrame:
    """Return the tracks whose artist and album both exist."""
    albums = tables.album.join(tables.artist, ARTIST_JOIN_KEY, "left_semi")
    return tables.track.join(albums, ALBUM_JOIN_KEY, "left_semi")


def tracks_with_artist(tables: Tables) -> DataFrame:
    """Return the tracks whose artist exists, with ``artist_name`` added."""
    return tables.track.join(tables.artist, ARTIST_JOIN_KEY)


def with_names(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the artist and album columns. ``rows`` is read once, but may be shuffled twice."""
    return rows.join(tables.artist, ARTIST_JOIN_KEY, "left").join(
        tables.album, ALBUM_JOIN_KEY, "left"
    )


def enriched_tracks(tables: Tables) -> DataFrame:
    """Return every track with its artist and album columns, null where the parent is missing.

    Both are joined to the distinct foreign keys first, so the wide track rows are shuffled once.
    """
    dimensions = with_names(tables.track.select(*ALBUM_JOIN_KEY).distinct(), tables)
    key_aliases = {key: f"_{key}" for key in ALBUM_JOIN_KEY}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return (
        tables.track.selectExpr(
            *ALBUM_JOIN_KEY, f"* EXCEPT ({', '.join(ALBUM_JOIN_KEY)})"
        )
        .join(dimensions.withColumnsRenamed(key_aliases), key_conditions, "left")
        .drop(*key_aliases.values())
    )


def with_play_totals(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Add each track's ``plays`` count and its ``first_played`` and ``latest_play`` timestamps."""
    totals = plays.groupBy(*TRACK_JOIN_KEY).agg(
        expr("count(*) AS plays"),
        expr("min(played_at) AS first_played"),
        expr("max(played_at) AS latest_play"),
    )
    return tracks.join(totals, TRACK_JOIN_KEY, "left").fillna({"plays": 0})


def track_overview(tables: Tables) -> DataFrame:
    """Return every track with its artist and album columns and its play totals."""
    return with_play_totals(enriched_tracks(tables), tables.play)


def enriched_plays(tables: Tables) -> DataFrame:
    """Return one denormalized row per play whose track, artist and album all exist."""
    tracks = tracks_with_artist(tables).join(tables.album, ALBUM_JOIN_KEY)
    return (
        tables.play.join(tracks, TRACK_JOIN_KEY)
        .withColumns(calendar_parts("played_at"))
        .select(
            "play_id",
            "library_id",
            "played_at",
            "year",
            "month",
            "itunes_id",
            "track_name",
            "length",
            "artist_name",
            "album_name",
            "release_year",
        )
    )
