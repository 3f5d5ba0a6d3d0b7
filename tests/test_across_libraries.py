from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.support import assert_matches_sql, assert_same_rows, at, create_df
from tracklake.model import Tables
from tracklake.operators import related
from tracklake.operators.graphs import linked_groups
from tracklake.operators.recordings import match_recordings
from tracklake.operators.related import artist_neighbours
from tracklake.operators.similarity import alike_libraries
from tracklake.queries import across_libraries
from tracklake.queries.across_libraries import RELATED_ARTISTS_SQL
from tracklake.sources.tables import read_tables


def _tables_from_tracks(spark, tracks):
    """Build tables from ``(library, artist, album, title, number, length)``, with one play per track."""
    rows = {"artist": [], "album": [], "track": [], "play": []}
    for key, (library, artist, album, title, number, length) in enumerate(tracks):
        rows["artist"].append((key, library, artist))
        rows["album"].append((key, library, album, key))
        rows["track"].append(
            (key, library, title, length, key, key, 0, None, None, number)
        )
        rows["play"].append((key, library, key, at("2019-01-01")))
    return Tables.of(
        **{name: create_df(spark, name, table) for name, table in rows.items()}
    )


def test_related_artists_match_sql_when_lists_and_artists_are_split(
    spark, large_data_dir
):
    tables = read_tables(spark, large_data_dir)
    neighbours_df = artist_neighbours(tables, codes_per_list=10, codes_per_task=200)
    assert_matches_sql(neighbours_df, large_data_dir, RELATED_ARTISTS_SQL)


def _tables_from_listens(listens_df):
    """Build tables from a DataFrame of numeric ``library`` and ``artist`` IDs."""
    df = listens_df.selectExpr(
        "string(library) AS library_id",
        "artist AS track_id",
        "artist AS artist_id",
        "format_string('%05d', artist) AS artist_name",
    )
    return Tables.of(artist=df.drop("track_id"), track=df.drop("artist_name"), play=df)


@pytest.fixture
def pairs_met(monkeypatch):
    """Record the number of candidate pairs processed by each ``_count_partners`` call."""
    counts = []
    count_partners = related._count_partners

    def count_partners_spy(lists_df):
        counts.append(lists_df.select(F.sum(size("partners"))).first()[0])
        return count_partners(lists_df)

    monkeypatch.setattr(related, "_count_partners", count_partners_spy)
    return counts


@pytest.mark.parametrize(("libraries", "artists"), [(3, 30_000), (50, 4000)])
def test_identical_artist_sets_avoid_pair_explosion(
    spark, pairs_met, libraries, artists
):
    df = spark.range(libraries * artists)
    listens_df = df.selectExpr(
        f"id % {libraries} AS library", f"id div {libraries} AS artist"
    )
    neighbours_df = artist_neighbours(_tables_from_listens(listens_df))
    assert neighbours_df.count() == 10 * artists and sum(pairs_met) < 100
    assert_same_rows(
        neighbours_df.filter("artist_name = '00003'")
        .drop("artist_name", "row_number")
        .collect(),
        [
            (f"{artist_id:05d}", libraries, 1.0)
            for artist_id in range(11)
            if artist_id != 3
        ],
    )


def test_prunes_long_tail_artist_pairs_in_large_libraries(spark, pairs_met):
    rng = np.random.default_rng(0)
    popularity = rng.permutation(np.minimum(1200 / np.arange(1, 12_001), 0.95))
    listen_matrix = (rng.random((50, len(popularity))) < popularity).astype(int)
    listens_df = create_df(
        spark, "library bigint, artist bigint", np.argwhere(listen_matrix).tolist()
    )
    neighbours_df = artist_neighbours(_tables_from_listens(listens_df)).filter(
        "artist_name < '00300'"
    )
    assert sum(pairs_met) < 0.2 * (listen_matrix.sum(1) ** 2).sum()

    expected = []
    for artist, shared_counts in enumerate(listen_matrix.T[:300] @ listen_matrix):
        shared_counts[artist] = 0
        top_ids = np.argsort(-shared_counts, kind="stable")[:10]
        expected += [
            (f"{artist:05d}", f"{n:05d}", shared_counts[n])
            for n in top_ids
            if shared_counts[n] >= 2
        ]
    assert_same_rows(neighbours_df.drop("row_number", "similarity").collect(), expected)


def test_duplicate_libraries_match_each_other_and_similar_libraries(spark):
    songs = {name: range(10) for name in "acd"} | {
        "b": range(9),
        "e": range(9),
        "z": range(8, 30),
    }
    tracks = [
        (key, "A", "B", str(song), 1, 1)
        for key, song_ids in songs.items()
        for song in song_ids
    ]
    actual = alike_libraries(
        _tables_from_tracks(spark, tracks), libraries_per_block=1
    ).collect()
    expected = [
        (left, right, overlap, overlap / len({*songs[left], *songs[right]}))
        for left, right in combinations("abcde", 2)
        for overlap in [min(len(songs[left]), len(songs[right]))]
    ]
    assert_same_rows(actual, expected)


def test_recordings_are_matched_across_spellings_but_not_across_versions(spark):
    recordings = [
        [
            ("The Été Band", "First", "Rock & Roll", 3, 200_000),
            ("The Été Band", "Best Of", "Rock & Roll", 9, 201_900),
            ("ete band, the ", "Hits", "ROCK AND ROLL!", 1, 199_000),
            (
                "Été Band feat. Guest",
                "First",
                "Rock & Roll (2011 Remaster)",
                3,
                200_500,
            ),
            ("The Été Band", "Singles", "Rock & Roll - Remastered", 2, 200_000),
            ("The Été Band", "Mix", "Rock & Roll (feat. Guest)\x01", 2, 200_000),
            ("The Été Band", "First (Deluxe Edition)", "Rokc & Roll", 3, 200_000),
            ("Teh Été Band", "First", "Rock & Roll", 3, 200_000),
        ],
        [("The Été Band", "On Stage", "Rock & Roll (Live)", 3, 200_000)],
        [("The Été Band", "Long Cuts", "Rock & Roll", 3, 420_000)],
        [("The Été Band", "First", "Rock & Roll, Pt. 2", 4, 200_000)],
        [("Cover Band", "Covers", "Rock & Roll", 3, 200_000)],
        [("!!!", "One", "🎶", 1, 1000), ("!!!", "Two", "🎶", 2, 1000)],
        [("!!!", "One", "🚗", 2, 1000)],
        [
            ("Ana", "Hues", "Blue", 1, 5000),
            ("Ana", "Hues", "Blue - 2011 Remaster", 1, 5000),
        ],
        [
            ("Ana", "Hues", "Blue (Live)", 1, 5000),
            ("Ana", "On Stage", "Blue (Live, 2011 Remaster)", 1, 5000),
        ],
        [
            ("Little", "Hits", "Sail", 1, 7000),
            ("Little ft. Ana", "More", "Sail", 2, 7000),
        ],
        [
            ("Little Feat", "Hits", "Sail", 1, 7000),
            ("Little Feat feat. Ana", "X", "Sail", 2, 7000),
        ],
        [("Ana", "Letters", "Alpha", 1, 9000)],
        [("Ana", "Letters", "Omega", 1, 9000)],
        [("Ana", "Parts", "Movement 1", 1, 9000)],
        [("Ana", "Parts", "Movement 2", 1, 9000)],
        [("", "", "Track 1", 1, 1000)],
        [("", "", "Track 1", 1, 1000)],
    ]
    tracks = [track for copies in recordings for track in copies]
    tables = _tables_from_tracks(
        spark, [(f"L{key}", *track) for key, track in enumerate(tracks)]
    )
    rows = match_recordings(tables).orderBy("track_id").collect()

    expected, first_track_id = [], 0
    for copies in recordings:
        expected += [(first_track_id, copies[0][0], copies[0][2], len(copies))] * len(
            copies
        )
        first_track_id += len(copies)
    assert [row[-4:] for row in rows] == expected


def test_recording_chart_merges_spelling_variants_but_not_distinct_recordings(
    spark, monkeypatch
):
    tracks = [
        ("a", "Ana", "One", "Song", 1, 200_000),
        ("a", "Ana", "Hits", "Song", 5, 200_000),
        ("b", "ANA", "One", "Song (Remastered)", 1, 200_500),
        ("c", "Ana", "Long Cuts", "Song", 1, 420_000),
    ]
    monkeypatch.setattr(
        across_libraries, "read_tables", lambda *_: _tables_from_tracks(spark, tracks)
    )
    assert_same_rows(
        across_libraries.global_recording_chart(spark, "").collect(),
        [(2019, 1, 1, "Ana", "Song", 0, 2, 3), (2019, 1, 2, "Ana", "Song", 3, 1, 1)],
    )


def test_identical_tracks_are_deduplicated_for_matching_but_still_counted(
    spark, monkeypatch
):
    titles = ["Yesterdai"] + ["Yesterday"] * 50
    tracks = [
        (f"L{key}", "Ana", "One", title, 1, 200_000) for key, title in enumerate(titles)
    ]
    linked_track_ids = set()

    def linked_groups_spy(keyed_df, *args):
        linked_track_ids.update(row.track_id for row in keyed_df.collect())
        return linked_groups(keyed_df, *args)

    monkeypatch.setattr(
        "tracklake.operators.recordings.linked_groups", linked_groups_spy
    )
    rows = match_recordings(_tables_from_tracks(spark, tracks)).collect()
    assert [row[-4:] for row in rows] == [(0, "Ana", "Yesterday", 51)] * 51
    assert linked_track_ids == {0, 1}
