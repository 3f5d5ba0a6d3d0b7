"""Test that each import step shuffles only the rows and columns it needs."""

import pytest

from tests.support import assert_same_rows, at, write_tables
from tracklake.operators.importing import contests, merge
from tracklake.queries.imports import import_snapshot_literal, replay_play_history

PLAYED_AT = at("2019-02-01")


@pytest.fixture
def two_libraries(tmp_path):
    """Write two libraries with one track and one play each.

    Only the first has an incoming snapshot, which contains a new play.
    """
    tables = {"artist": [], "album": [], "track": [], "play": []}
    for row_id, library_id in enumerate("ab"):
        row = dict(
            library_id=library_id,
            artist_name="Ana",
            album_name="One",
            release_year=2000,
        )
        row |= dict(
            track_name="Song", itunes_id="A", track_number=1, played_at=at("2019-01-01")
        )
        for rows in tables.values():
            rows.append(row | {f"{name}_id": row_id for name in tables})
    snapshot_row = dict(
        library_id="a", snapshot_at=at("2019-03-01"), track_id="1", persistent_id="A"
    )
    snapshot_row |= dict(
        name="Song", artist="Ana", album="Two", year="2001", total_time="1"
    )
    return write_tables(
        tmp_path,
        snapshot_tracks=[snapshot_row | {"play_date_utc": str(PLAYED_AT)}],
        **tables,
    )


def test_non_conflicting_tracks_are_hashed_before_name_join(
    spark, monkeypatch, two_libraries
):
    joined_columns = set()
    original_with_names = contests.with_names

    def spy_with_names(df, tables):
        joined_columns.update(df.columns)
        return original_with_names(df, tables)

    monkeypatch.setattr(contests, "with_names", spy_with_names)
    tracks_df = import_snapshot_literal(spark, two_libraries)
    actual = tracks_df.select("library_id", "album_name", "plays").collect()
    assert_same_rows(actual, [("a", "Two", 2), ("b", "One", 1)])
    assert joined_columns and not joined_columns & {
        "track_name",
        "itunes_id",
        "last_played",
    }


def test_first_import_searches_only_plays_of_imported_libraries(
    spark, monkeypatch, two_libraries
):
    searched_library_ids = []
    original_unrecorded_plays = merge.unrecorded_plays

    def spy_unrecorded_plays(incoming_plays, stored_plays, *rules):
        searched_library_ids.extend(play.library_id for play in stored_plays.collect())
        return original_unrecorded_plays(incoming_plays, stored_plays, *rules)

    monkeypatch.setattr(merge, "unrecorded_plays", spy_unrecorded_plays)
    new_plays_df = replay_play_history(spark, two_libraries).select(
        "library_id", "played_at"
    )
    assert new_plays_df.collect() == [("a", PLAYED_AT)]
    assert searched_library_ids == ["a"]


def test_album_and_track_matching_uses_single_shuffle(
    spark, written_plans, two_libraries
):
    new_plays_df = replay_play_history(spark, two_libraries).select(
        "stored_id", "played_at"
    )
    assert new_plays_df.collect() == [(0, PLAYED_AT)]
    (merge_plan,) = (plan for plan in written_plans if "AS shows_play" in plan)
    assert not any(
        "Join" in line and "album_name" in line for line in merge_plan.splitlines()
    )
    assert merge_plan.count("Exchange hashpartitioning(library_id") == 1
