"""Row-by-row Python reference implementation of the import rules, used to verify Spark results."""

import plistlib
import re
from collections import defaultdict
from copy import deepcopy
from dataclasses import dataclass, field
from datetime import datetime
from xml.parsers.expat import ExpatError

from tracklake.model import KNOWN_COLUMNS
from tracklake.queries.workspace import CLOCK


def is_music(row):
    return (
        None not in (row.get("artist"), row.get("album"), row.get("year"))
        and row.get("music_video") is None
        and row.get("podcast") != "true"
        and "iTunes%20Media/Audiobooks" not in (row.get("location") or "")
    )


def integer(text, default=None, bits=32):
    if text is None:
        return default
    if not re.fullmatch("-?[0-9]+", text) or not -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1):
        raise ValueError(text)
    return int(text)


def instant(text):
    if text is not None and str(datetime.strptime(text, "%Y-%m-%d %H:%M:%S")) != text:
        raise ValueError(text)
    return text and datetime.fromisoformat(text)


def _parse_valid_rows(music_rows):
    """Parse a snapshot into typed rows, or return None if it fails validation."""
    try:
        rows = [
            {
                "itunes_id": row.get("persistent_id"),
                "track_name": row.get("name"),
                "artist_name": row["artist"],
                "album_name": row["album"],
                "year": integer(row["year"]),
                "length": integer(row.get("total_time"), bits=64),
                "play_count": integer(row.get("play_count"), 0),
                "track_number": integer(row.get("track_number"), 1),
                "bpm": integer(row.get("bpm")),
                "last_played": instant(row.get("play_date_utc")),
                "date_added": instant(row.get("date_added")),
                "loved": [None, "false", "true"].index(row.get("loved")) == 2,
            }
            for row in music_rows
        ]
    except ValueError:
        return None
    is_valid = (
        all(
            None not in (row["itunes_id"], row["track_name"], row["length"])
            for row in rows
        )
        and all(len(row["itunes_id"]) <= 16 and row["play_count"] >= 0 for row in rows)
        and all((row["date_added"] or CLOCK) <= CLOCK for row in rows)
        and all(1900 <= year <= 2050 for year in _album_years(rows).values())
        and len({row["itunes_id"] for row in rows}) == len(rows)
    )
    return rows if is_valid else None


def _album_key(row):
    return row["artist_name"], row["album_name"]


def _album_years(rows):
    return {
        _album_key(row): row["year"]
        for row in sorted(rows, key=lambda row: row["year"])
    }


def _key(row):
    return (*_album_key(row), row["track_name"], row["track_number"])


@dataclass
class Library:
    """In-memory library state. Each track is a dict with ``(played_at, seen_at)`` pairs in ``plays``."""

    artists: set = field(default_factory=set)
    years: dict = field(default_factory=dict)
    tracks: list = field(default_factory=list)
    instants: set = field(default_factory=set)
    staging: list = field(default_factory=list)
    mark: datetime = datetime.min

    def take(self, snapshot_at, rows, literal=False):
        """Import one snapshot and return its status."""
        if snapshot_at <= self.mark:
            return "not_pending"
        music_rows = [row for row in rows if is_music(row)]
        parsed_rows = _parse_valid_rows(music_rows)
        if parsed_rows is None:
            return "invalid"

        years = _album_years(parsed_rows) | self.years
        tracks = deepcopy(self.tracks)
        ranked_rows = sorted(
            parsed_rows, key=lambda row: (-row["play_count"], row["itunes_id"])
        )
        existing_ids = {track["itunes_id"] for track in tracks}
        for track in tracks:
            matches = [
                row for row in parsed_rows if row["itunes_id"] == track["itunes_id"]
            ] or [
                row
                for row in ranked_rows
                if row["itunes_id"] not in existing_ids and _key(row) == _key(track)
            ]
            if matches:
                track |= matches[0] | {"release_year": years[_album_key(matches[0])]}
        blocked_keys = {_key(track)[:3] for track in tracks} if literal else set()
        for row in ranked_rows:
            exists = _key(row)[:3] in blocked_keys or any(
                _key(row) == _key(track) for track in tracks
            )
            if not exists and row["year"] == years[_album_key(row)]:
                initial_fields = {
                    "stored_id": None,
                    "first_seen_at": snapshot_at,
                    "plays": [],
                }
                tracks.append(row | initial_fields | {"release_year": row["year"]})

        keys = [_key(track) for track in tracks if None not in _key(track)]
        if len(set(keys)) < len(keys):
            return "key_clash"

        for track in tracks:
            recorded_times = (
                self.instants
                if literal
                else {played_at for played_at, _ in track["plays"]}
            )
            if track["last_played"] and track["last_played"] not in recorded_times:
                track["plays"].append((track["last_played"], snapshot_at))
        self.instants |= {
            played_at for track in tracks for played_at, _ in track["plays"]
        }
        self.artists |= {row["artist_name"] for row in parsed_rows}
        self.staging = [row | {"snapshot_at": snapshot_at} for row in music_rows]
        self.years, self.tracks, self.mark = years, tracks, snapshot_at
        return "imported"

    def backfill(self, snapshot_at, rows):
        """Backfill plays from a late snapshot, yielding ``(itunes_id, played_at, track_name)`` for each."""
        parsed_rows = _parse_valid_rows(
            [row for row in rows if is_music(row) and snapshot_at < self.mark]
        )
        parsed_rows = sorted(
            parsed_rows or [], key=lambda row: (-row["play_count"], row["itunes_id"])
        )
        existing_ids = {track["itunes_id"] for track in self.tracks}
        for track in self.tracks:
            matches = [
                row for row in parsed_rows if row["itunes_id"] == track["itunes_id"]
            ] or [
                r
                for r in parsed_rows
                if r["itunes_id"] not in existing_ids and _key(r) == _key(track)
            ]
            played_at = matches[0]["last_played"] if matches else None
            if played_at and played_at not in dict(track["plays"]):
                track["plays"].append((played_at, snapshot_at))
                yield track["itunes_id"], played_at, track["track_name"]


def build_stored_libraries(tables):
    """Build a ``Library`` per ``library_id`` from the stored tables, given as lists of rows."""
    libraries = defaultdict(Library)
    artist_names, albums, tracks = {}, {}, {}
    for row in tables.get("artist", []):
        artist_names[row["library_id"], row["artist_id"]] = row["artist_name"]
        libraries[row["library_id"]].artists.add(row["artist_name"])
    for row in tables.get("album", []):
        albums[row["library_id"], row["album_id"], row["artist_id"]] = row
        artist = artist_names.get((row["library_id"], row["artist_id"]))
        if artist is not None:
            libraries[row["library_id"]].years[artist, row["album_name"]] = row[
                "release_year"
            ]
    for row in tables.get("track", []):
        album = albums.get((row["library_id"], row["album_id"], row["artist_id"]), {})
        tracks[row["library_id"], row["track_id"]] = track = row | {
            "artist_name": artist_names.get((row["library_id"], row["artist_id"])),
            "album_name": album.get("album_name"),
            "release_year": album.get("release_year"),
            "stored_id": row["track_id"],
            "first_seen_at": None,
            "plays": [],
        }
        libraries[row["library_id"]].tracks.append(track)
    for row in tables.get("play", []):
        libraries[row["library_id"]].instants.add(row["played_at"])
        if track := tracks.get((row["library_id"], row["track_id"])):
            track["plays"].append((row["played_at"], None))
    for row in tables.get("staged_tracks", []):
        library = libraries[row["library_id"]]
        library.staging.append(row)
        library.mark = max(library.mark, row["snapshot_at"])
    return libraries


def snapshots_from_rows(snapshot_tracks):
    """Return ``(library_id, snapshot_at, file_id, rows)`` tuples, oldest first within each library."""
    rows_by_snapshot = defaultdict(dict)
    for row in snapshot_tracks:
        rows_by_snapshot[row["library_id"], row["snapshot_at"]][row["track_id"]] = row
    return [
        (*key, -1, list(rows_by_snapshot[key].values()))
        for key in sorted(rows_by_snapshot)
    ]


def _to_text(value):
    return str(value).lower() if isinstance(value, bool) else str(value)


def snapshots_from_files(library_files):
    """Return ``(library_id, snapshot_at, file_id, rows)`` for each parseable file, in arrival order."""
    snapshots = []
    for file in sorted(
        library_files, key=lambda file: (file["received_at"], file["file_id"])
    ):
        try:
            library = plistlib.loads(file["xml_text"].encode(), fmt=plistlib.FMT_XML)
            tracks = library["Tracks"].values()
        except (ExpatError, KeyError):
            continue
        rows = [
            {
                key.lower().replace(" ", "_"): _to_text(value)
                for key, value in track.items()
            }
            for track in tracks
        ]
        snapshot_at = library.get("Date", file["modified_at"])
        snapshots.append((file["library_id"], snapshot_at, file["file_id"], rows))
    return snapshots


def by_time(snapshots):
    """Deduplicate and sort snapshots by library and timestamp, keeping the lowest ``file_id``."""
    deduplicated = {
        snapshot[:2]: snapshot for snapshot in sorted(snapshots, key=lambda s: -s[2])
    }
    return [deduplicated[key] for key in sorted(deduplicated)]


def newest(snapshots):
    return list({snapshot[0]: snapshot for snapshot in by_time(snapshots)}.values())


def import_all(libraries, snapshots, literal=False):
    """Import the snapshots in the given order, and return each one's status."""
    return {
        (library_id, snapshot_at, file_id): libraries[library_id].take(
            snapshot_at, rows, literal
        )
        for library_id, snapshot_at, file_id, rows in snapshots
    }


def stage_all(libraries, snapshots):
    """Overwrite each library's staging rows with its pending snapshots, without importing them.

    Snapshots with duplicate persistent IDs are skipped.
    """
    for library_id, snapshot_at, _, rows in snapshots:
        music_rows = [
            row | {"snapshot_at": snapshot_at} for row in rows if is_music(row)
        ]
        ids = [row["persistent_id"] for row in music_rows if "persistent_id" in row]
        if snapshot_at > libraries[library_id].mark and len(set(ids)) == len(ids):
            libraries[library_id].staging = music_rows


def track_rows(libraries, columns):
    """Return each track as a tuple of ``columns``, which may include aggregates of its plays."""
    return [
        tuple(values[column] for column in columns)
        for library_id, library in libraries.items()
        for track in library.tracks
        for values in [
            track
            | {
                "library_id": library_id,
                "plays": len(track["plays"]),
                "first_played": min(
                    (played_at for played_at, _ in track["plays"]), default=None
                ),
            }
        ]
    ]


def play_rows(libraries):
    """Return ``(library_id, itunes_id, played_at, track_name, stored_id, seen_at)`` for each play."""
    return [
        (
            library_id,
            track["itunes_id"],
            played_at,
            track["track_name"],
            track["stored_id"],
            seen_at,
        )
        for library_id, library in libraries.items()
        for track in library.tracks
        for played_at, seen_at in track["plays"]
    ]


def staging_rows(libraries):
    return [
        (library_id, row["snapshot_at"], *map(row.get, KNOWN_COLUMNS))
        for library_id, library in libraries.items()
        for row in library.staging
    ]
