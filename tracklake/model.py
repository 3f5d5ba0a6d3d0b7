"""The data model: table schemas and the table container used by jobs.

All joins and comparisons are scoped by ``library_id``. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tracklake.operators.joins import lookup

# The player's track keys that always have a staging column, all stored as strings.
KNOWN_COLUMNS = (
    "track_id",
    "persistent_id",
    "name",
    "artist",
    "album_artist",
    "album",
    "grouping",
    "genre",
    "size",
    "total_time",
    "track_number",
    "year",
    "bpm",
    "date_added",
    "bit_rate",
    "sample_rate",
    "comments",
    "play_count",
    "play_date",
    "play_date_utc",
    "loved",
    "compilation",
    "podcast",
    "music_video",
    "location",
)

# Constraints that warehouse rows must satisfy.
MAX_ID_LENGTH = 16
EARLIEST_RELEASE_YEAR = 1900
LATEST_RELEASE_YEAR = 2050

_KNOWN_COLUMNS_DDL = ", ".join(f"`{column}` string" for column in KNOWN_COLUMNS)
OTHER_TAGS_DDL = "other_tags array<struct<tag_name: string, tag_value: string>>"

# Per-track metadata: the snapshot that first added the track, and the timestamp of a play that is
# already recorded, so that imports can skip looking it up again.
TRACK_METADATA_DDL = "first_seen_at timestamp_ntz, recorded_play timestamp_ntz"

SCHEMAS = {
    "artist": "artist_id bigint, library_id string, artist_name string",
    "album": (
        "album_id bigint, library_id string, album_name string, artist_id bigint, release_year int"
    ),
    "track": (
        "track_id bigint, library_id string, track_name string, length bigint, album_id bigint, "
        "artist_id bigint, play_count int, last_played timestamp_ntz, date_added timestamp_ntz, "
        "track_number int, bpm int, loved boolean, itunes_id string"
    ),
    "play": "play_id bigint, library_id string, track_id bigint, played_at timestamp_ntz",
    "staged_tracks": f"library_id string, snapshot_at timestamp_ntz, {_KNOWN_COLUMNS_DDL}",
    "snapshot_tracks": (
        "library_id string, snapshot_at timestamp_ntz, received_at timestamp_ntz, "
        f"{_KNOWN_COLUMNS_DDL}, {OTHER_TAGS_DDL}"
    ),
    "library_files": (
        "file_id bigint, library_id string, modified_at timestamp_ntz, "
        "received_at timestamp_ntz, xml_text string"
    ),
    "playlist_rows": "library_id string, view_name string, itunes_id string, row_number bigint",
    "export_requests": (
        "request_id bigint, library_id string, playlist_name string, view_name string, "
        "file_format string"
    ),
    "view_definitions": "view_name string, sql_text string",
}

NORMALISED_TABLES = ("artist", "album", "track", "play")

# Maps each id column to the tables that use it as a primary or foreign key.
TABLES_BY_ID_COLUMN = {
    "artist_id": ("artist", "album", "track"),
    "album_id": ("album", "track"),
    "track_id": ("track", "play"),
    "play_id": ("play",),
}


class Tables:
    """One version of the warehouse tables. Each table is lazily loaded by name and memoised."""

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._load = cache(loader)

    @classmethod
    def of(cls, **tables: DataFrame) -> Tables:
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    @property
    def artist(self) -> DataFrame:
        return self["artist"]

    @property
    def album(self) -> DataFrame:
        return self["album"]

    @property
    def track(self) -> DataFrame:
        return self["track"]

    @property
    def play(self) -> DataFrame:
        return self["play"]

    @property
    def staged_tracks(self) -> DataFrame:
        return self["staged_tracks"]

    def within(self, libraries: DataFrame) -> Tables:
        """Return these tables filtered to the ``library_id`` values in ``libraries``."""
        library_ids = libraries.select("library_id")
        return Tables(
            lambda name: lookup(self[name], library_ids, "library_id", "left_semi")
        )
