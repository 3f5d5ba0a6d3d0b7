import os
import re
from dataclasses import replace
from functools import partial

import pytest

from tests import brute_force
from tests.messy_data import (
    STAGED_AT,
    generate_incremental_snapshots,
    library_xml,
    track_row,
)
from tests.support import assert_same_rows, at, create_df, read_table_rows, write_tables
from tests.warehouses import (
    assert_warehouse_matches,
    assert_same_contents,
    read_contents,
    write_to_inbox,
    logged_statuses,
    open_warehouse,
    filter_pending,
    read_staged_tracks,
)
from tracklake.operators.importing import contests
from tracklake.operators.importing.snapshots import ImportOrder
from tracklake.operators.skew import MAX_GROUP_ROWS_SETTING
from tracklake.plans.drills import crash_between_writes
from tracklake.plans.imports import (
    extend_albums,
    extend_artists,
    extend_plays,
    import_inbox,
    import_rows,
    stage_inbox,
)
from tracklake.queries.dry_runs import snapshot_statuses
from tracklake.queries.imports import create_warehouse, replay_play_history
from tracklake.queries.workspace import RULES
from tracklake.sources.warehouse import DATA_TABLES


@pytest.mark.parametrize("literal", [False, True])
@pytest.mark.parametrize(
    "rows_per_task", [1000, 5], ids=["in tasks", "in shards and joins"]
)
def test_backlog_import_matches_sequential_import(
    spark, tmp_path, configure, messy, messy_dir, rows_per_task, literal
):
    configure({MAX_GROUP_ROWS_SETTING: rows_per_task})
    warehouse = open_warehouse(spark, tmp_path, messy_dir)
    snapshots_df = create_df(spark, "snapshot_tracks", messy["snapshot_tracks"])
    run = import_rows(
        warehouse, snapshots_df, ImportOrder.BY_TIME, replace(RULES, literal=literal)
    )

    libraries = brute_force.build_stored_libraries(messy)
    snapshots = brute_force.snapshots_from_rows(messy["snapshot_tracks"])
    statuses = brute_force.import_all(libraries, snapshots, literal)
    assert set(statuses.values()) == {"imported", "invalid", "key_clash", "not_pending"}
    assert logged_statuses(run.snapshots()) == filter_pending(statuses)
    assert_warehouse_matches(warehouse, libraries, messy)


@pytest.mark.parametrize(
    "literal", [(False, False), (True, False), (False, True)], ids=str
)
def test_long_history_imports_incrementally_under_either_rule(spark, tmp_path, literal):
    rows = generate_incremental_snapshots(libraries=150, polls=12) + [
        row | {"library_id": "old"}
        for row in generate_incremental_snapshots(libraries=1, polls=300, tracks=40)
    ]
    warehouse = open_warehouse(spark, tmp_path)
    libraries = brute_force.build_stored_libraries({})
    cutoff = at("2019-03-10 14:00:00")
    for batch_rows, is_literal in zip(
        [[r for r in rows if r["snapshot_at"] < cutoff], rows], literal
    ):
        snapshots_df = create_df(spark, "snapshot_tracks", batch_rows)
        rules = replace(RULES, literal=is_literal)
        run = import_rows(warehouse, snapshots_df, ImportOrder.BY_TIME, rules)
        statuses = brute_force.import_all(
            libraries, brute_force.snapshots_from_rows(batch_rows), is_literal
        )
        assert set(statuses.values()) >= {"imported", "invalid", "key_clash"}
        assert logged_statuses(run.snapshots()) == filter_pending(statuses)
        assert_warehouse_matches(warehouse, libraries, {})


@pytest.mark.parametrize("literal", [False, True])
def test_long_conflict_backlog_is_compacted_before_task_replay(
    spark, tmp_path, configure, monkeypatch, literal
):
    rows = generate_incremental_snapshots(libraries=4, polls=250, tracks=40, calm=0.97)
    rows += [
        row
        | {
            "persistent_id": f"copy {row['persistent_id']}",
            "track_id": f"+{row['track_id']}",
        }
        for row in rows
    ]
    event_counts = []
    original_replay = contests.replay_in_tasks

    def spy_replay(events, literal):
        event_counts.extend(
            count for _, count in events.groupBy("library_id").count().collect()
        )
        return original_replay(events, literal)

    configure({MAX_GROUP_ROWS_SETTING: 1500})
    monkeypatch.setattr(contests, "replay_in_tasks", spy_replay)
    monkeypatch.delattr(contests, "_replay_in_joins")
    warehouse = open_warehouse(spark, tmp_path)
    rules = replace(RULES, literal=literal)
    run = import_rows(
        warehouse, create_df(spark, "snapshot_tracks", rows), ImportOrder.BY_TIME, rules
    )
    assert len(event_counts) == 4 and max(event_counts) <= 1500 < len(rows) / 40

    libraries = brute_force.build_stored_libraries({})
    statuses = brute_force.import_all(
        libraries, brute_force.snapshots_from_rows(rows), literal
    )
    assert set(statuses.values()) >= {"imported", "invalid", "key_clash"}
    assert logged_statuses(run.snapshots()) == statuses
    assert_warehouse_matches(warehouse, libraries, {})


def test_single_library_import_scans_only_affected_partitions(
    spark, tmp_path, messy_dir, written_plans
):
    warehouse = open_warehouse(spark, tmp_path, messy_dir)

    def import_and_get_scans(day):
        metadata = {"library_id": "new", "snapshot_at": at(day), "received_at": at(day)}
        rows = [track_row("A", play_date_utc=f"{day} 00:00:00") | metadata]
        written_plans.clear()
        import_rows(warehouse, create_df(spark, "snapshot_tracks", rows))
        scan_pattern = rf"FileScan parquet \S+{warehouse.schema}\.(\w+).*?PartitionFilters: \[(.*?)\]"
        return re.findall(scan_pattern, "".join(written_plans))

    first_scans = import_and_get_scans("2019-02-01")
    second_scans = import_and_get_scans("2019-03-01")
    assert (
        "play" not in dict(first_scans)
        and {"play", "track", "artist"} <= dict(second_scans).keys()
    )
    assert [table for table, _ in second_scans].count(
        "track"
    ) == 2, "once to merge, once to rewrite"
    for table, partition_filters in first_scans + second_scans:
        expected_filter = (
            r"IN \(201900,201903\)" if table == "play" else r"library_bucket#\d+ = \d"
        )
        assert re.search(expected_filter, partition_filters), table
    assert warehouse.read("play").filter("library_id = 'new'").count() == 2


def test_single_row_import_stays_within_job_limit(spark, tmp_path, messy_dir):
    warehouse = open_warehouse(spark, tmp_path, messy_dir)
    sc = spark.sparkContext
    metadata = {
        "library_id": "new",
        "snapshot_at": at("2019-02-01"),
        "received_at": at("2019-02-01"),
    }
    rows = [track_row("A", play_date_utc="2019-01-31 00:00:00") | metadata]
    sc.setLocalProperty("spark.jobGroup.id", "one row")
    try:
        import_rows(warehouse, create_df(spark, "snapshot_tracks", rows))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert warehouse.read("play").filter("library_id = 'new'").count() == 1
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("one row")) <= 52


def test_ids_stay_unique_when_free_id_files_are_truncated(
    spark, tmp_path, messy, messy_dir
):
    warehouse = open_warehouse(spark, tmp_path, messy_dir)
    free_id_files = list(tmp_path.glob("*/_free_ids/*.json"))
    assert len(free_id_files) == 4
    for path in free_id_files:
        path.write_text(path.read_text()[:-4])
    import_rows(
        warehouse,
        create_df(spark, "snapshot_tracks", messy["snapshot_tracks"]),
        rules=RULES,
    )

    libraries = brute_force.build_stored_libraries(messy)
    snapshots = brute_force.snapshots_from_rows(messy["snapshot_tracks"])
    brute_force.import_all(libraries, brute_force.newest(snapshots))
    assert_warehouse_matches(warehouse, libraries, messy)


def test_sample_backlog_statuses_and_plays_match_sequential_import(spark, data_dir):
    stored = {name: read_table_rows(data_dir, name) for name in DATA_TABLES}
    libraries = brute_force.build_stored_libraries(stored)
    snapshots = brute_force.snapshots_from_rows(
        read_table_rows(data_dir, "snapshot_tracks")
    )
    statuses = brute_force.import_all(libraries, snapshots)

    status_rows = snapshot_statuses(spark, data_dir).collect()
    assert {
        (row.library_id, row.snapshot_at, -1): row.status for row in status_rows
    } == statuses
    assert all((row.violations > 0) == (row.status == "invalid") for row in status_rows)
    new_plays = [play for play in brute_force.play_rows(libraries) if play[-1]]
    assert_same_rows(replay_play_history(spark, data_dir).collect(), new_plays)


def test_initial_load_assigns_unique_track_artist_and_album_ids(
    spark, messy, messy_dir
):
    libraries = brute_force.build_stored_libraries({})
    snapshots = brute_force.snapshots_from_rows(messy["snapshot_tracks"])
    brute_force.import_all(libraries, brute_force.newest(snapshots))

    tracks_df = create_warehouse(spark, messy_dir)
    attributes_df = tracks_df.drop("track_id", "artist_id", "album_id")
    assert_same_rows(
        attributes_df.collect(),
        brute_force.track_rows(libraries, attributes_df.columns),
    )
    rows = tracks_df.collect()
    for id_column, key_columns in {
        "track_id": ["itunes_id"],
        "artist_id": ["artist_name"],
        "album_id": ["artist_name", "album_name"],
    }.items():
        pairs = {
            (row[id_column], (row.library_id, *(row[name] for name in key_columns)))
            for row in rows
        }
        assert [len(set(values)) for values in zip(*pairs)] == [len(pairs)] * 2


def test_import_preserves_stored_tracks_with_duplicate_external_ids(
    spark, tmp_path, messy
):
    duplicates = [
        track | {"track_id": -track["track_id"], "track_name": "Twin"}
        for track in messy["track"][::6]
    ]
    stored = messy | {"track": messy["track"] + duplicates}
    warehouse = open_warehouse(
        spark, tmp_path, write_tables(tmp_path / "stored", **stored)
    )
    snapshots_df = create_df(spark, "snapshot_tracks", messy["snapshot_tracks"])
    import_rows(warehouse, snapshots_df, ImportOrder.BY_TIME, RULES)

    libraries = brute_force.build_stored_libraries(stored)
    brute_force.import_all(
        libraries, brute_force.snapshots_from_rows(messy["snapshot_tracks"])
    )
    assert_warehouse_matches(warehouse, libraries, stored)


def test_large_library_import_skips_stale_late_arriving_files(
    spark, tmp_path, as_on_a_cluster, messy, messy_dir
):
    warehouse = open_warehouse(spark, tmp_path, messy_dir)
    inbox = write_to_inbox(tmp_path / "inbox", messy["library_files"])
    run = import_inbox(warehouse, inbox, ImportOrder.BY_ARRIVAL, RULES)

    libraries = brute_force.build_stored_libraries(messy)
    statuses = brute_force.import_all(
        libraries, brute_force.snapshots_from_files(messy["library_files"])
    )
    assert (
        max(time for _, time, _ in statuses.keys() - filter_pending(statuses).keys())
        > STAGED_AT
    )
    assert logged_statuses(run.snapshots()) == filter_pending(statuses)
    assert_warehouse_matches(warehouse, libraries, messy)


def test_inbox_import_loads_latest_file_and_is_idempotent(
    spark, tmp_path, messy, messy_dir
):
    warehouse = open_warehouse(spark, tmp_path, messy_dir)
    inbox = write_to_inbox(tmp_path / "inbox", messy["library_files"])
    run = import_inbox(warehouse, inbox, rules=RULES)

    libraries = brute_force.build_stored_libraries(messy)
    latest_snapshots = brute_force.newest(
        brute_force.snapshots_from_files(messy["library_files"])
    )
    outcomes = {
        file["library_id"]: (None, None, "unreadable")
        for file in messy["library_files"]
    } | {
        library_id: (file_id, snapshot_at, status)
        for (library_id, snapshot_at, file_id), status in (
            brute_force.import_all(libraries, latest_snapshots).items()
        )
    }
    assert_warehouse_matches(warehouse, libraries, messy)

    after_first_run = read_contents(warehouse)
    expected = [
        (
            library_id,
            *outcome,
            *(
                sum(row["library_id"] == library_id for row in after_first_run[name])
                for name in ("staged_tracks", "artist", "album", "track", "play")
            ),
            sum(track["play_count"] for track in libraries[library_id].tracks),
        )
        for library_id, outcome in outcomes.items()
    ]
    assert_same_rows(run.summary().collect(), expected)

    rerun = import_inbox(warehouse, inbox, rules=RULES)
    assert_same_contents(read_contents(warehouse), after_first_run)
    imported_file_ids = {
        file_id for file_id, _, status in outcomes.values() if status == "imported"
    }
    assert imported_file_ids.isdisjoint(
        row.file_id for row in rerun.snapshots().collect()
    )
    assert_same_rows(
        rerun.summary().collect(),
        [
            (*row[:3], row[3].replace("imported", "not_pending"), *row[4:])
            for row in expected
        ],
    )


def test_overwritten_library_file_is_reimported(spark, tmp_path):
    file = tmp_path / "inbox" / "library_id=me" / "Library.xml"
    file.parent.mkdir(parents=True)
    warehouse = open_warehouse(spark, tmp_path)
    for day in (1, 2):
        file.write_text(
            library_xml([track_row("A", play_date_utc=f"1970-01-0{day} 00:00:00")])
        )
        os.utime(file, (86_400 * day, 86_400 * day))
        import_inbox(warehouse, str(tmp_path / "inbox"))
    assert sorted(play.played_at.day for play in warehouse.read("play").collect()) == [
        1,
        2,
    ]


def test_rebuild_from_archive_recovers_from_interrupted_commit(spark, tmp_path, messy):
    inbox = write_to_inbox(tmp_path / "inbox", messy["library_files"])
    job = partial(import_inbox, inbox=inbox, order=ImportOrder.BY_TIME, rules=RULES)
    crashed_warehouse = open_warehouse(
        spark, tmp_path, write_tables(tmp_path / "empty")
    )
    crash_between_writes(crashed_warehouse, job, written={"play", "staged_tracks"})
    assert (
        crashed_warehouse.read("track").isEmpty()
        and not crashed_warehouse.read("play").isEmpty()
    )
    assert crashed_warehouse.read("import_log").isEmpty()

    warehouse = open_warehouse(spark, tmp_path)
    assert warehouse.read(
        "track"
    ).isEmpty(), "a reader must not touch a commit in progress"
    with pytest.raises(RuntimeError, match="finished first"):
        warehouse.commit("too early")
    warehouse.finish_interrupted()
    libraries = brute_force.build_stored_libraries({})
    snapshots = brute_force.by_time(
        brute_force.snapshots_from_files(messy["library_files"])
    )
    statuses = brute_force.import_all(libraries, snapshots)
    assert logged_statuses(warehouse.read("import_log")) == statuses
    assert_warehouse_matches(warehouse, libraries, {})


def test_interrupted_initial_load_can_be_rerun(spark, tmp_path, messy):
    snapshots_df = create_df(spark, "snapshot_tracks", messy["snapshot_tracks"])
    job = partial(import_rows, snapshot_tracks=snapshots_df, rules=RULES)
    written_tables = {"artist", "play", "staged_tracks"}
    crash_between_writes(open_warehouse(spark, tmp_path), job, written_tables)

    warehouse = open_warehouse(spark, tmp_path)
    libraries = brute_force.build_stored_libraries({})
    job(warehouse)
    snapshots = brute_force.snapshots_from_rows(messy["snapshot_tracks"])
    brute_force.import_all(libraries, brute_force.newest(snapshots))
    assert_warehouse_matches(warehouse, libraries, {})


def test_tracks_are_matched_across_renames_and_id_changes(spark, tmp_path):
    def make_snapshot(day, *rows):
        metadata = {"library_id": "L", "snapshot_at": at(day), "received_at": at(day)}
        return [
            row | metadata | {"track_id": str(index)} for index, row in enumerate(rows)
        ]

    def make_play_tags(count, hour):
        return {"play_count": str(count), "play_date_utc": f"2019-01-01 0{hour}:00:00"}

    less_played_duplicate = track_row("02", "One", **make_play_tags(1, 0))
    year_mismatch_row = track_row("04", "Old", year="1999", **make_play_tags(2, 0))
    rows = make_snapshot(
        "2019-02-01",
        track_row("01", "One", **make_play_tags(3, 1)),
        less_played_duplicate,
        track_row("03", "Two"),
        year_mismatch_row,
        track_row("05", "Five", **make_play_tags(1, 2)),
        track_row("06", "Gone", **make_play_tags(1, 3)),
    ) + make_snapshot(
        "2019-02-02",
        track_row("01", "One", **make_play_tags(6, 4)),
        less_played_duplicate,
        track_row("03", "Two (Live)", **make_play_tags(1, 2)),
        year_mismatch_row,
        track_row("A5", "Five", **make_play_tags(1, 2)),
        track_row("07", "One", track_number="9"),
    )
    warehouse = open_warehouse(spark, tmp_path)
    run = import_rows(
        warehouse, create_df(spark, "snapshot_tracks", rows), ImportOrder.BY_TIME
    )

    tables = read_contents(warehouse)
    itunes_ids = {track["track_id"]: track["itunes_id"] for track in tables["track"]}
    assert sorted(itunes_ids.values()) == ["01", "03", "06", "07", "A5"]
    history = sorted(
        (itunes_ids[play["track_id"]], play["played_at"].hour)
        for play in tables["play"]
    )
    assert history == [("01", 1), ("01", 4), ("03", 2), ("06", 3), ("A5", 2)]
    issues = run.issues().select("persistent_id", "rule").collect()
    assert_same_rows(issues, [("04", "year_mismatch")] * 2)


def test_extending_tables_is_idempotent(spark, tmp_path, messy, messy_dir):
    warehouse = open_warehouse(spark, tmp_path, messy_dir)
    snapshots_df = create_df(spark, "snapshot_tracks", messy["snapshot_tracks"])
    extend_albums(warehouse, snapshots_df, RULES.clock)
    extend_plays(warehouse)
    after_first_run = read_contents(warehouse)
    assert all(
        len(after_first_run[name]) > len(messy[name])
        for name in ("artist", "album", "play")
    )

    extend_artists(warehouse, snapshots_df, RULES.clock)
    extend_albums(warehouse, snapshots_df, RULES.clock)
    extend_plays(warehouse)
    assert_same_contents(read_contents(warehouse), after_first_run)


def test_stage_inbox_overwrites_staging_per_library(spark, tmp_path, messy, messy_dir):
    warehouse = open_warehouse(spark, tmp_path, messy_dir)
    stage_inbox(warehouse, write_to_inbox(tmp_path / "inbox", messy["library_files"]))

    libraries = brute_force.build_stored_libraries(messy)
    snapshots = brute_force.snapshots_from_files(messy["library_files"])
    brute_force.stage_all(libraries, brute_force.newest(snapshots))
    assert_same_rows(
        read_staged_tracks(warehouse).collect(), brute_force.staging_rows(libraries)
    )


def test_extra_tags_become_staging_columns_per_library(spark, tmp_path):
    def stage(library_id, **tags):
        other_tags = [
            {"tag_name": key, "tag_value": value} for key, value in tags.items()
        ]
        timestamps = dict.fromkeys(("modified_at", "received_at"), at("2019-01-01"))
        xml_text = library_xml([track_row("P", other_tags=other_tags)])
        file = {
            "file_id": 1,
            "library_id": library_id,
            "xml_text": xml_text,
            **timestamps,
        }
        stage_inbox(
            open_warehouse(spark, tmp_path),
            write_to_inbox(tmp_path / library_id, [file]),
        )

    stage("first", **{f"Junk {number}": str(number) for number in range(1100)})
    stage(
        "second",
        **{"Mood.Tag `(x)`": "calm", "Library ID": "mine", "${Disc}": "2", "": "blank"},
    )

    warehouse = open_warehouse(spark, tmp_path)
    first, second = warehouse.staging().toArrow().sort_by("library_id").to_pylist()
    expected_tags = {
        "mood.tag_`(x)`": "calm",
        "library_id_": "mine",
        "${disc}": "2",
        "_": "blank",
    }
    assert all(first[f"junk_{number}"] == str(number) for number in range(1100))
    assert expected_tags.items() <= second.items() and second["junk_7"] is None

    single_library_df = warehouse.staging(
        create_df(spark, "library_id string", [("second",)])
    )
    assert set(single_library_df.columns) == {
        *read_staged_tracks(warehouse).columns,
        *expected_tags,
    }
