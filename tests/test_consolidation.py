"""Tests for play backfill, library merging and dump migration against row-by-row references."""

from collections import defaultdict

import pytest

from tests import brute_force
from tests.messy_data import generate_incremental_snapshots, track_row
from tests.support import assert_same_rows, at, create_df, write_tables
from tests.warehouses import (
    DUMPS,
    assert_same_contents,
    read_contents,
    open_warehouse,
    write_dumps,
)
from tracklake.operators.importing.snapshots import SnapshotBatch
from tracklake.operators.links import enriched_tracks, track_overview
from tracklake.plans.backfill import backfill_plays
from tracklake.plans.copies import merge_copies_into
from tracklake.plans.imports import import_rows
from tracklake.plans.migration import migrate_dumps
from tracklake.queries.consolidation import backfill_late_plays, merge_library_copies
from tracklake.sources.dumps import list_dumps, read_dumps
from tracklake.sources.tables import read_tables


def test_backfill_adds_plays_found_only_in_late_snapshots(spark, tmp_path, messy):
    incremental_rows = [
        row | {"library_id": f"+{row['library_id']}"}
        for row in generate_incremental_snapshots(9, 9)
    ]
    tables = messy | {"snapshot_tracks": messy["snapshot_tracks"] + incremental_rows}
    libraries = brute_force.build_stored_libraries(tables)
    snapshots = brute_force.snapshots_from_rows(tables["snapshot_tracks"])
    brute_force.import_all(libraries, brute_force.newest(snapshots))
    expected = [
        (library_id, *play, snapshot_at)
        for library_id, snapshot_at, _, rows in snapshots
        for play in libraries[library_id].backfill(snapshot_at, rows)
    ]
    assert len(expected) > 30
    backfilled_df = backfill_late_plays(spark, write_tables(tmp_path, **tables))
    assert_same_rows(backfilled_df.collect(), expected)


def test_backfill_only_appends_plays_and_reports_rejected_rows(spark, tmp_path):
    def make_row(day, persistent_id, name="Song", **tags):
        metadata = {
            "library_id": "L",
            "snapshot_at": at(f"2019-01-0{day}"),
            "track_id": persistent_id,
        }
        play_tags = {"play_date_utc": f"2018-01-0{day} 00:00:00"}
        return track_row(persistent_id, name, **play_tags, **tags) | metadata

    rows = [
        make_row(1, "OLD"),
        make_row(2, "A", bpm="fast"),
        make_row(3, "A"),
        make_row(3, "B", "Gone"),
        make_row(4, "A"),
    ]
    warehouse = open_warehouse(spark, tmp_path)
    snapshots_df = create_df(spark, "snapshot_tracks", rows * 2)
    import_rows(warehouse, snapshots_df)
    before = read_contents(warehouse)
    for _ in range(2):
        run = backfill_plays(warehouse, SnapshotBatch.of_rows(snapshots_df))
        after = read_contents(warehouse)
        assert sorted(play["played_at"].day for play in after["play"]) == [1, 3, 4]
        assert len({play["play_id"] for play in after["play"]}) == 3
        assert_same_contents(after | {"play": []}, before | {"play": []})
    statuses = {row.snapshot_at.day: row.status for row in run.snapshots().collect()}
    assert statuses == {1: "backfilled", 2: "invalid", 3: "backfilled"}
    issues = run.issues().select("persistent_id", "rule").collect()
    assert_same_rows(issues, [("A", "malformed_value"), ("B", "no_track")])


def _expected_components(keys_by_member):
    """Map each member to its connected component, linking members that share a key."""
    groups = []
    for member, keys in keys_by_member.items():
        overlapping = [group for group in groups if group[1] & keys]
        merged = [
            {member}.union(*(g[0] for g in overlapping)),
            keys.union(*(g[1] for g in overlapping)),
        ]
        groups = [group for group in groups if group not in overlapping] + [merged]
    return {member: members for members, _ in groups for member in members}


def test_merging_library_copies_deduplicates_tracks_and_plays(spark, tmp_path, messy):
    # Only libraries whose IDs end in the same character share external IDs.
    tracks = [
        t | {"itunes_id": t["itunes_id"] + t["library_id"][-1:]} for t in messy["track"]
    ]
    folder = write_tables(tmp_path / "stored", **messy | {"track": tracks})
    libraries = brute_force.build_stored_libraries(messy | {"track": tracks})
    tracks_by_id = {
        track["track_id"]: track
        for library in libraries.values()
        for track in library.tracks
    }
    copies = _expected_components(
        {key: {t["itunes_id"] for t in lib.tracks} for key, lib in libraries.items()}
    )
    key_columns = ("artist_name", "album_name", "track_name", "track_number")
    keys_by_track = defaultdict(set)
    for track_id, track in tracks_by_id.items():
        for key in (track["itunes_id"],), tuple(map(track.get, key_columns)):
            if None not in key and len(copies[track["library_id"]]) > 1:
                keys_by_track[track_id].add((min(copies[track["library_id"]]), key))
    expected = [
        (track_id, library_id, min(copies[library_id]), canonical_id, len(play_times))
        for track_id, component in _expected_components(keys_by_track).items()
        for library_id in [tracks_by_id[track_id]["library_id"]]
        for *_, canonical_id in [
            min(
                (-tracks_by_id[t]["play_count"], tracks_by_id[t]["itunes_id"], t)
                for t in component
            )
        ]
        for play_times in [
            {played_at for t in component for played_at, _ in tracks_by_id[t]["plays"]}
        ]
    ]
    assert 50 < len(expected) < len(tracks_by_id)
    assert_same_rows(merge_library_copies(spark, folder).collect(), expected)

    target = open_warehouse(spark, tmp_path / "first")
    first_merge = merge_copies_into(target, read_tables(spark, folder))
    duplicate_ids = {
        track_id
        for track_id, *_, canonical_id, _ in expected
        if canonical_id != track_id
    }
    retained_tracks = [
        track
        for track_id, track in tracks_by_id.items()
        if track_id not in duplicate_ids
    ]
    assert_same_rows(
        enriched_tracks(target.tables())
        .select("track_id", "library_id", *key_columns)
        .collect(),
        [
            (t["track_id"], min(copies[t["library_id"]]), *map(t.get, key_columns))
            for t in retained_tracks
        ],
    )
    for name, key in (
        ("artist", ["artist_name"]),
        ("album", ["album_name", "artist_id"]),
    ):
        assert (
            target.read(name)
            .groupBy("library_id", *key)
            .count()
            .filter("count > 1")
            .isEmpty()
        )
    assert {play.play_id for play in first_merge.strays.collect()} == {
        play["play_id"]
        for play in messy["play"]
        if len(copies[play["library_id"]]) > 1
        and tracks_by_id.get(play["track_id"], {}).get("library_id")
        != play["library_id"]
    }
    second_merge = merge_copies_into(
        open_warehouse(spark, tmp_path / "second"), target.tables()
    )
    assert second_merge.heirs.isEmpty()


SPECIAL_CHARS_NAME = ' "Bj\x00örk",\r\n\\N '


def test_migration_remaps_colliding_ids_and_supports_later_imports(spark, tmp_path):
    warehouse = open_warehouse(spark, tmp_path)
    migrate_dumps(warehouse, write_dumps(tmp_path, "007"))
    first = read_contents(warehouse)
    migration = migrate_dumps(warehouse, write_dumps(tmp_path, "7"))
    second = read_contents(warehouse)
    for name in DUMPS:
        assert all(row in second[name] for row in first[name])
        assert len({row[f"{name}_id"] for row in second[name]}) == 2 * len(first[name])
    row_counts = {"artist": 2, "album": 1, "track": 2, "play": 3}
    assert_same_rows(
        migration.counts.collect(), [("7", key, n, n) for key, n in row_counts.items()]
    )
    dangling = (
        migration.id_map.filter("dangles").select("id_column", "old_id").collect()
    )
    assert_same_rows(dangling, [("album_id", 7), ("track_id", 3)] * 2)

    metadata = {"library_id": "7", "snapshot_at": at("2019-04-01")}
    import_rows(
        warehouse, create_df(spark, "snapshot_tracks", [track_row("C") | metadata])
    )
    columns = (
        "itunes_id",
        "artist_name",
        "album_name",
        "loved",
        "plays",
        "latest_play",
    )
    migrated = [
        ("A", SPECIAL_CHARS_NAME, "NULL", True, 1, at("2019-03-10 02:30:00.000001"))
    ]
    migrated += [("B", "", None, False, 0, None)]
    assert_same_rows(
        track_overview(warehouse.tables()).select(*columns).collect(),
        [*migrated, *migrated, ("C", "Ana", "One", False, 0, None)],
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 27])
def test_reading_dump_in_splits_returns_each_line_once(spark, tmp_path, split_bytes):
    root = write_dumps(tmp_path, "L")
    plays_df = read_dumps(list_dumps(spark, root), root, "play", split_bytes)
    assert_same_rows(
        plays_df.select("play_id", "track_id").collect(), [(1, 1), (1, None), (3, 3)]
    )


# Deliberately corrupt dumps, made up for the test.
@pytest.mark.parametrize(
    ("play", "message"),
    [
        (None, "one of each"),
        ("play_id\n1\n", "play.csv"),
        (DUMPS["play"] + "x", "no timestamp"),
    ],
)
def test_invalid_dump_aborts_migration_before_any_write(spark, tmp_path, play, message):
    warehouse = open_warehouse(spark, tmp_path)
    with pytest.raises(Exception, match=message):
        migrate_dumps(warehouse, write_dumps(tmp_path, "L", play=play))
    assert warehouse.is_new
