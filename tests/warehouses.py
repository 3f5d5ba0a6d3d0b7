"""Helpers to set up test warehouses and inboxes and compare them with the brute-force import."""

from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote

from tests import brute_force
from tests.support import assert_same_rows
from tracklake.model import KNOWN_COLUMNS
from tracklake.operators.importing.matching import TRACK_VALUES
from tracklake.sources.folders import generate_unique_name
from tracklake.sources.tables import read_tables
from tracklake.sources.warehouse import DATA_TABLES, Warehouse

# CSV dumps of a single-library database, with deliberate edge-case strings and broken foreign keys.
DUMPS = {
    "artist": 'artist_name,artist_id\n" ""Bj\x00örk"",\r\n\\N ",1\n"",2\n',
    "album": "album_id,album_name,artist_id,release_year\n1,NULL,1,\n",
    "track": (
        "track_id,track_name,length,album_id,artist_id,play_count,last_played,date_added,"
        "track_number,bpm,loved,itunes_id,unknown\n"
        "1,Song,9,1,1,3,2019-03-10 02:30:00.000001,,1,,t,A,x\n2,Lost,9,7,2,-1,,,1,,f,B,x\n"
    ),
    "play": (
        "play_id,track_id,played_at\n1,1,2019-03-10 02:30:00.000001\n1,,2019-01-01\n3,3,2019-01-01"
    ),
}


def write_dumps(root, library_id, **overrides):
    """Write a library's ``DUMPS`` with ``overrides`` applied, and return the dumps root path."""
    library_dir = root / "dumps" / f"library_id={library_id}"
    library_dir.mkdir(parents=True)
    for name, text in (DUMPS | overrides).items():
        if text is not None:
            (library_dir / f"{name}.csv").write_bytes(text.encode())
    return str(root / "dumps")


def open_warehouse(spark, root, stored_dir=None):
    """Open the warehouse in ``root`` under a new schema name, simulating a session restart."""
    warehouse = Warehouse(
        spark, f"test_{generate_unique_name()}", str(root / "ware house"), buckets=3
    )
    if stored_dir:
        warehouse.adopt(read_tables(spark, stored_dir))
    return warehouse


def write_to_inbox(inbox, files):
    """Write ``library_files`` rows to an inbox as XML files, and return the inbox path."""
    for file in files:
        modified_micros, received_micros = (
            (file[column] - datetime(1970, 1, 1)) // timedelta(microseconds=1)
            for column in ("modified_at", "received_at")
        )
        library_dir = Path(inbox) / f"library_id={quote(file['library_id'], safe='')}"
        library_dir.mkdir(parents=True, exist_ok=True)
        path = (
            library_dir / f"{file['file_id']}_{modified_micros}_{received_micros}.xml"
        )
        path.write_bytes(file["xml_text"].encode())
    return str(inbox)


def read_contents(warehouse):
    return {name: warehouse.read(name).toArrow().to_pylist() for name in DATA_TABLES}


def assert_same_contents(actual, expected):
    for name in DATA_TABLES:
        assert sorted(map(repr, actual[name])) == sorted(
            map(repr, expected[name])
        ), name


def assert_warehouse_matches(warehouse, libraries, stored):
    """Assert that the warehouse matches the brute-force ``libraries``.

    Ids in ``stored`` must be preserved, and new ids must not collide with any id it references.
    """
    tables = read_contents(warehouse)
    for name in ("artist", "album", "track", "play"):
        ids = [row[f"{name}_id"] for row in tables[name]]
        existing_ids = {row[f"{name}_id"] for row in stored.get(name, [])}
        referenced_ids = {
            row.get(f"{name}_id") for table in stored.values() for row in table
        }
        assert len(set(ids)) == len(ids) and None not in ids
        assert set(ids) & referenced_ids == existing_ids

    actual = brute_force.build_stored_libraries(tables)
    columns = ["library_id", *TRACK_VALUES, "release_year", "plays"]
    assert_same_rows(
        *(brute_force.track_rows(side, columns) for side in (actual, libraries))
    )
    assert_same_rows(*map(brute_force.staging_rows, (actual, libraries)))
    for library_id, library in libraries.items():
        assert actual[library_id].artists == library.artists
        assert actual[library_id].years == library.years

    lineage_columns = ["library_id", "itunes_id", "first_seen_at", "stored_id"]
    stored_ids = {row["track_id"] for row in stored.get("track", [])}
    assert_same_rows(
        [
            (row["library_id"], row["itunes_id"], row["first_seen_at"], track_id)
            for row in tables["track"]
            for track_id in [row["track_id"] if row["track_id"] in stored_ids else None]
        ],
        brute_force.track_rows(libraries, lineage_columns),
    )
    external_ids = {row["track_id"]: row["itunes_id"] for row in tables["track"]}
    new_plays = [row for row in tables["play"] if row["seen_at"]]
    assert len(tables["play"]) - len(new_plays) == len(stored.get("play", []))
    assert_same_rows(
        [
            (
                play["library_id"],
                external_ids[play["track_id"]],
                play["played_at"],
                play["seen_at"],
            )
            for play in new_plays
        ],
        [
            (*play[:3], play[-1])
            for play in brute_force.play_rows(libraries)
            if play[-1]
        ],
    )


def logged_statuses(log):
    """Return the statuses of readable, selected snapshots, keyed as in the brute-force import."""
    rows = log.filter(
        "status NOT IN ('unreadable', 'superseded', 'not_pending')"
    ).collect()
    return {(row.library_id, row.snapshot_at, row.file_id): row.status for row in rows}


def filter_pending(statuses):
    return {
        snapshot: status
        for snapshot, status in statuses.items()
        if status != "not_pending"
    }


def read_staged_tracks(warehouse):
    return warehouse.read("staged_tracks").select(
        "library_id", "snapshot_at", *KNOWN_COLUMNS
    )
