"""Libraries whose ID conflicts exceed the per-task row limit replay without a job per snapshot."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from tests import brute_force
from tests.messy_data import STAGED_AT, generate_incremental_snapshots, track_row
from tests.support import create_df
from tests.warehouses import (
    assert_warehouse_matches,
    logged_statuses,
    open_warehouse,
    filter_pending,
)
from tracklake.operators.importing import contests, contests_in_shards
from tracklake.operators.importing.snapshots import ImportOrder
from tracklake.operators.skew import MAX_GROUP_ROWS_SETTING
from tracklake.plans.imports import import_rows
from tracklake.queries.workspace import RULES


@pytest.fixture
def passes(monkeypatch):
    """Record the claim count per shard for each pass, and fail on any join-based replay."""
    shard_sizes = []
    original_replay = contests_in_shards.replay_in_tasks

    def replay_spy(events, literal):
        claim_counts = (
            events.filter("kind = 'claim'").groupBy("library_id", "shard").count()
        )
        shard_sizes.append([row["count"] for row in claim_counts.collect()])
        return original_replay(events, literal)

    monkeypatch.setattr(contests_in_shards, "replay_in_tasks", replay_spy)
    monkeypatch.delattr(contests, "_replay_in_joins")
    return shard_sizes


def _assert_import_matches_brute_force(spark, warehouse_dir, rows, literal=False):
    warehouse = open_warehouse(spark, warehouse_dir)
    rules = replace(RULES, literal=literal)
    input_df = create_df(spark, "snapshot_tracks", rows)
    run = import_rows(warehouse, input_df, ImportOrder.BY_ARRIVAL, rules)
    arrival_times = {
        (row["library_id"], row["snapshot_at"]): row["received_at"] for row in rows
    }
    snapshots = sorted(
        brute_force.snapshots_from_rows(rows),
        key=lambda snapshot: arrival_times[snapshot[:2]],
    )
    libraries = brute_force.build_stored_libraries({})
    statuses = brute_force.import_all(libraries, snapshots, literal)
    assert logged_statuses(run.snapshots()) == filter_pending(statuses)
    assert_warehouse_matches(warehouse, libraries, {})
    return list(statuses.values())


@pytest.mark.parametrize("literal", [False, True])
def test_independent_conflicts_are_replayed_in_parallel(
    spark, tmp_path, configure, passes, literal
):
    rows = generate_incremental_snapshots(libraries=2, polls=150, tracks=80, calm=0.8)
    rows += [
        row
        | {
            "persistent_id": f"copy {row['persistent_id']}",
            "track_id": f"+{row['track_id']}",
        }
        for row in rows
    ]
    for row in rows:
        row["received_at"] += timedelta(hours=5 * (row["snapshot_at"].hour == 4))
    configure({MAX_GROUP_ROWS_SETTING: 400})
    statuses = _assert_import_matches_brute_force(spark, tmp_path, rows, literal)
    assert set(statuses) == {"imported", "invalid", "key_clash", "not_pending"}
    assert len(passes) == 2 < statuses.count("key_clash")
    assert len(passes[0]) > 4 and max(passes[0]) <= 400


def test_key_clash_is_cleared_when_another_conflict_rejects_its_source_snapshot(
    spark, tmp_path, configure, passes
):
    # Each pair clashes only if the previous snapshot, where the previous pair clashed, was imported.
    def make_snapshot(index):
        songs = {f"A{index}": f"{index}", f"B{index}": f"{index}"}
        songs |= {
            f"A{index + 1}": f"{index + 1}",
            f"B{index + 1}": f"other {index + 1}",
        }
        timestamps = dict.fromkeys(
            ("snapshot_at", "received_at"), STAGED_AT + timedelta(hours=index)
        )
        return [
            track_row(key, songs[key], track_id=key, library_id="L") | timestamps
            for key in songs
        ]

    configure({MAX_GROUP_ROWS_SETTING: 4})
    rows = [row for index in range(5) for row in make_snapshot(index)]
    statuses = _assert_import_matches_brute_force(spark, tmp_path, rows)
    assert statuses == ["imported", "key_clash"] * 2 + ["imported"] and len(passes) > 2


@pytest.mark.parametrize("literal", [False, True])
def test_conflict_spanning_many_snapshots_is_streamed_in_one_pass(
    spark, tmp_path, configure, passes, literal
):
    rng = random.Random(1)
    rows = [
        track_row(
            f"P{copy_id}", track_id=str(copy_id), play_count=str(rng.randrange(10**6))
        )
        | {"library_id": "L", "snapshot_at": snapshot_at, "received_at": snapshot_at}
        | {"play_date_utc": str(snapshot_at - timedelta(seconds=copy_id))}
        for snapshot_at in (STAGED_AT + timedelta(hours=poll) for poll in range(300))
        for copy_id in rng.sample(range(40), 20)
    ]
    configure({MAX_GROUP_ROWS_SETTING: 250})
    assert set(_assert_import_matches_brute_force(spark, tmp_path, rows, literal)) == {
        "imported"
    }
    assert len(passes) == 1 and max(passes[0]) > 10 * 250


def test_heavily_duplicated_song_replays_only_top_ranked_copies(
    spark, tmp_path, configure, passes
):
    rng = random.Random(0)
    rows = [
        track_row(
            f"P{copy_id}", track_id=str(copy_id), play_count=str(rng.randrange(10**6))
        )
        | {"library_id": "L", "snapshot_at": snapshot_at, "received_at": snapshot_at}
        | {"year": rng.choice(["2001", "2002"]), "play_date_utc": str(snapshot_at)}
        for snapshot_at in (STAGED_AT + timedelta(hours=poll) for poll in range(12))
        for copy_id in rng.sample(range(600), 300)
    ]
    configure({MAX_GROUP_ROWS_SETTING: 250})
    assert (
        set(_assert_import_matches_brute_force(spark, tmp_path, rows)) == {"imported"}
        and not passes
    )
