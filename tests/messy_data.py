"""Generate a small, deliberately dirty synthetic dataset for tests.

Names and IDs have low cardinality, so renames, key changes, duplicates and collisions are
frequent. Timestamps fall on session, month and daylight saving time (DST) boundaries.
"""

import itertools
import random
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from tracklake.model import KNOWN_COLUMNS

LIBRARIES = [
    "007",
    "7",
    "a/b",
    "..",
    "",
    "Zoë's 100%+",
    *(f"lib{n}" for n in range(34)),
]
ARTISTS = ["Ana", "ana ", "Björk", "Björk", "", "ΟΔΟΣ", "οδος"]
ALBUMS = ["One", "Two"]
TITLES = ["Song", "song", "A & <B>", "Line\r\nBreak", "🎶\x01", "～"]
LOCATIONS = [
    None,
    "",
    "file:///m/a+b%20c.mp3",
    "file:///m/Bj%C3%B6rk/100%.mp3",
    "file://localhost/%FF%ED%A0%80%0A%e2%82/file%3A//x",
]
INVALID_TAG_VALUES = {
    "name": [None],
    "total_time": [None, "", "9223372036854775808"],
    "persistent_id": [None, "X" * 17],
    "year": ["1899", "2051", "n/a"],
    "play_count": ["-1", "+1", "2147483648"],
    "track_number": [" 1", "1\n", "١"],
    "bpm": ["92.5"],
    "play_date_utc": [
        "2019-02-30 10:00:00",
        "2019-01-01T10:00:00",
        "2019-01-01 24:00:00",
    ],
    "date_added": ["2019-06-01 00:00:01", "2019-1-1 00:00:00"],
    "loved": ["True", "yes"],
}
NON_MUSIC_TAGS = [
    {"podcast": "true"},
    {"music_video": "false"},
    {"artist": None},
    {"album": None},
    {"year": None},
    {"location": "file:///iTunes%20Media/Audiobooks/a.m4b"},
]
EXTRA_TAG_KEYS = ["Disc Number", "Sort Album", "Mood.Tag `(x)`", "Library ID"]

# The second timestamp falls in a DST gap in the test session's time zone.
TIMESTAMPS = [
    datetime(2019, 1, 31, 23, 30),
    datetime(2019, 3, 10, 2, 30),
    datetime(2018, 12, 31, 23, 30),
    datetime(2019, 1, 7, 5, 30),
    datetime(2019, 4, 30, 23, 30),
    datetime(1969, 12, 31, 23, 30),
]
STAGED_AT = datetime(2019, 3, 10, 2, 15)


def generate_tables(seed=0):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    ids = itertools.count(1)
    table_names = "artist album track play staged_tracks snapshot_tracks library_files playlist_rows"
    tables = {name: [] for name in [*table_names.split(), "export_requests"]}
    for library in LIBRARIES:
        rows = {name: [] for name in tables}
        if rng.random() < 0.8:
            _add_stored_rows(rows, rng, ids)
        _add_library_files(rows, rng, ids)
        _add_playlists(rows, rng, ids)
        for name, table in tables.items():
            table += [row | {"library_id": library} for row in rows[name]]
    tables["play"][0]["play_id"] = 2**63 - 1
    tables["play"][1]["play_id"] = -(2**63)
    for table in tables.values():
        rng.shuffle(table)
    return tables


def generate_incremental_snapshots(libraries, polls, tracks=12, seed=0, calm=0):
    """Generate ``snapshot_tracks`` rows with small, realistic changes between polls.

    ``calm`` is the fraction of those changes to suppress.
    """
    rng = random.Random(seed)
    ids = itertools.count()

    def random_update():
        return rng.choice(
            [
                {"persistent_id": f"P{next(ids)}"},
                {"name": f"Song {rng.randrange(4 * tracks)}"},
                {"album": rng.choice(ALBUMS)},
                {"year": rng.choice(["2001", "2002"])},
                {"track_number": rng.choice(["1", "2"])},
                {"play_count": str(rng.randrange(4))},
                {"play_date_utc": None},
                *[{"play_date_utc": str(_random_timestamp(rng))}] * 6,
            ]
        )

    rows = []
    for library in range(libraries):
        current_tracks = [
            track_row(f"P{next(ids)}", f"Song {n}") | random_update()
            for n in range(tracks)
        ]
        for poll in range(polls):
            current_tracks = [
                row | random_update() if rng.random() < 0.2 * (1 - calm) else row
                for row in current_tracks
            ]
            snapshot = [
                row for row in current_tracks if rng.random() < 0.9 + 0.1 * calm
            ]
            snapshot += [track_row("BAD", bpm="fast")] * (rng.random() < 0.1)
            polled_at = STAGED_AT + timedelta(hours=2 * poll)
            metadata = {
                "library_id": f"lib{library}",
                "snapshot_at": polled_at,
                "received_at": polled_at,
            }
            snapshot = [
                row | metadata | {"track_id": str(n)} for n, row in enumerate(snapshot)
            ]
            rows += snapshot + snapshot[: rng.choice([0, 0, 3])]
    return rows


def track_row(persistent_id, name="Song", **tags):
    """Build a valid music track row, with optional tag overrides."""
    row = {
        "track_id": "1",
        "artist": "Ana",
        "album": "One",
        "year": "2001",
        "total_time": "1000",
    }
    return row | {"persistent_id": persistent_id, "name": name} | tags


def library_xml(rows, date=None):
    """Serialise ``rows`` as library XML, writing all tag values as strings."""

    def render_entry(key, value):
        return f"<key>{escape(key)}</key><string>{escape(value, {chr(13): '&#13;'})}</string>"

    def render_track(row):
        tags = [
            (name.replace("_", " ").title(), row.get(name)) for name in KNOWN_COLUMNS
        ]
        tags += [
            (tag["tag_name"], tag["tag_value"]) for tag in row.get("other_tags") or []
        ]
        body = "".join(
            render_entry(key, value) for key, value in tags if None not in (key, value)
        )
        return f"<key>{row['track_id']}</key><dict>{body}</dict>"

    date_xml = f"<key>Date</key><date>{date:%Y-%m-%dT%H:%M:%SZ}</date>" if date else ""
    tracks_xml = "".join(map(render_track, rows))
    return f"<plist><dict>{date_xml}<key>Tracks</key><dict>{tracks_xml}</dict></dict></plist>"


def _random_persistent_ids(rng):
    return rng.sample([f"P{n}" for n in range(7)], rng.randint(0, 6))


def _random_timestamp(rng):
    return rng.choice(TIMESTAMPS) + timedelta(minutes=30) * rng.randint(0, 2)


def _add_stored_rows(rows, rng, ids):
    def random_foreign_key(table, column):
        return (
            rng.choice(rows[table])[column]
            if rng.random() < 0.93
            else 100_000 + next(ids)
        )

    for name in sorted({"Ana", *rng.sample(ARTISTS, 3)}):
        rows["artist"].append({"artist_id": next(ids), "artist_name": name})
    for artist in rows["artist"]:
        for name in rng.sample(ALBUMS, rng.randint(1, 2)):
            rows["album"].append(
                {
                    "album_id": next(ids),
                    "album_name": name,
                    "artist_id": (
                        artist["artist_id"] if rng.random() < 0.9 else next(ids)
                    ),
                    "release_year": rng.choice(
                        [2001, 2001, 2001, 2002, None, 1899, 2050]
                    ),
                }
            )
    for persistent_id in _random_persistent_ids(rng) or ["P0"]:
        album = rng.choice(rows["album"])
        rows["track"].append(
            {
                "track_id": next(ids),
                "track_name": rng.choice(TITLES[:3]),
                "length": rng.choice([0, 1000, 1_200_000, 1_800_000, 3_600_001]),
                "album_id": (
                    album["album_id"]
                    if rng.random() < 0.9
                    else random_foreign_key("album", "album_id")
                ),
                "artist_id": album["artist_id"],
                "play_count": rng.randint(-1, 2),
                "last_played": rng.choice([None, _random_timestamp(rng)]),
                "date_added": rng.choice(
                    [None, TIMESTAMPS[1], datetime(2019, 6, 1, 0, 0, 0, 1)]
                ),
                "track_number": rng.randint(1, 2),
                "bpm": rng.choice([None, 119, 120, 140, 130]),
                "loved": rng.random() < 0.2,
                "itunes_id": persistent_id,
            }
        )
    for _ in range(rng.choice([0, 3, 60])):
        rows["play"].append(
            {
                "play_id": next(ids),
                "track_id": rng.choice(
                    [None, 20, *[random_foreign_key("track", "track_id")] * 10]
                ),
                "played_at": _random_timestamp(rng)
                + timedelta(microseconds=rng.choice([0, 0, 1, -1])),
            }
        )
    rows["staged_tracks"] = [
        row
        | {
            "snapshot_at": STAGED_AT,
            "track_id": row["track_id"] + rng.choice(["x", *[""] * 20]),
        }
        for row in _random_snapshot(rng, faults=0.15)
        if None not in (row["artist"], row["album"], row["year"])
    ]


def _random_snapshot(rng, faults):
    rows = []
    for track_id, persistent_id in enumerate(_random_persistent_ids(rng), start=8):
        extra_tags = [
            {"tag_name": key, "tag_value": "1"} for key in rng.sample(EXTRA_TAG_KEYS, 1)
        ]
        row = track_row(
            persistent_id if rng.random() > faults / 3 else "P0",
            rng.choice(TITLES[: rng.choice([2, 2, 3, 6])]),
            track_id=str(track_id),
            artist=rng.choice(["Ana", "Ana", rng.choice(ARTISTS)]),
            album=rng.choice(ALBUMS),
            album_artist=rng.choice([None, None, "", "Various"]),
            genre=rng.choice([None, "Rock", "Jazz", "rock"]),
            year=rng.choice(["2001", "2001", "2001", "02001", "2002"]),
            total_time=rng.choice(["2500", "3500", "-500", "0001"]),
            track_number=rng.choice([None, "1", "01", "2"]),
            play_count=rng.choice([None, "1", "2", "10"]),
            play_date_utc=rng.choice(
                [None, str(_random_timestamp(rng)), str(TIMESTAMPS[0])]
            ),
            date_added=rng.choice([None, "2019-06-01 00:00:00"]),
            bpm=rng.choice([None, "120"]),
            loved=rng.choice([None, None, "true", "false"]),
            compilation=rng.choice([None, "true", "false", ""]),
            podcast=rng.choice([None, "false"]),
            comments=rng.choice([None, "", "tab\t\r"]),
            location=rng.choice(LOCATIONS),
            other_tags=rng.choice(
                [None, [], extra_tags, [{"tag_name": None, "tag_value": "?"}]]
            ),
        )
        if rng.random() < faults:
            column = rng.choice(list(INVALID_TAG_VALUES))
            row[column] = rng.choice(INVALID_TAG_VALUES[column])
        if rng.random() < 0.1:
            row |= rng.choice(NON_MUSIC_TAGS)
        rows.append(row)
    return rows


def _add_library_files(rows, rng, ids):
    def get_poll_time(offset_hours):
        return STAGED_AT + timedelta(hours=offset_hours)

    tracks = []
    for offset_hours in rng.sample(range(-1, 8), rng.randint(0, 4)):
        timestamps = {
            "snapshot_at": get_poll_time(offset_hours),
            "received_at": get_poll_time(rng.randint(8, 10)),
        }
        tracks = tracks if rng.random() < 0.3 else _random_snapshot(rng, faults=0.05)
        snapshot = [
            row | timestamps for row in tracks or [track_row("P0", podcast="true")]
        ]
        rows["snapshot_tracks"] += snapshot + snapshot[: rng.randint(0, 2)]

    for _ in range(rng.randint(0, 4)):
        xml_text = library_xml(
            _random_snapshot(rng, faults=0.05),
            rng.choice([None, *map(get_poll_time, range(-1, 6))]),
        )
        rows["library_files"].append(
            {
                "file_id": next(ids),
                "modified_at": get_poll_time(3)
                + timedelta(microseconds=rng.randint(0, 1)),
                "received_at": get_poll_time(rng.randint(8, 10)),
                "xml_text": rng.choice(["", xml_text[:-9], *[xml_text] * 12]),
            }
        )


def _add_playlists(rows, rng, ids):
    for _ in range(rng.randint(0, 10)):
        entry = {
            "view_name": rng.choice(["mix", "mix", "other"]),
            "itunes_id": rng.choice([None, "p1", *(f"P{n}" for n in range(7))]),
            "row_number": rng.choice([None, -1, 1, 1, 2, 10]),
        }
        rows["playlist_rows"] += [entry] * rng.randint(1, 2)
    for _ in range(rng.randint(0, 5)):
        rows["export_requests"].append(
            {
                "request_id": next(ids),
                "playlist_name": rng.choice(
                    ["Mix", "../a\\b%", "<&>\r🚗", "", "bell\x07"]
                ),
                "view_name": rng.choice(["mix", "mix", "other", "none"]),
                "file_format": rng.choice([None, "M3U", "XML", "XML", "m3u"]),
            }
        )
