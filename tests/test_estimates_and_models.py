"""Test estimates against exact results, and models against baselines on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    at,
    to_multiset,
    create_df,
    run_sql,
    write_tables,
)
from tracklake.model import Tables
from tracklake.models import recommend as recommender
from tracklake.models.loved import loved_probabilities
from tracklake.models.recommend import recommend_unheard
from tracklake.models.replays import replay_probabilities
from tracklake.models.tastes import cluster_tastes
from tracklake.queries import across_libraries, predictions
from tracklake.queries.across_libraries import (
    ALL_SIMILAR_LIBRARIES_SQL,
    CREDITED_PLAYS_SQL,
)
from tracklake.queries.listening import approx_replay_gaps
from tracklake.queries.staging import library_file_intake
from tracklake.sources.tables import read_tables


def _auc(scores, labels):
    positives, ranks = labels.sum(), scores.rank()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_artist_reach_is_close_to_exact_count(spark, large_data_dir):
    sql = f"""
        SELECT artist_name, period, count(*), count(DISTINCT library_id)
        FROM (SELECT *, unnest([strftime(played_at, '%Y-%m'), 'all']) AS period
              FROM {CREDITED_PLAYS_SQL})
        GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in run_sql(large_data_dir, sql).fetchall()}
    rows = across_libraries.approx_artist_reach(spark, large_data_dir).collect()
    assert_same_rows([row[:3] for row in rows], exact)
    assert all(row.libraries == pytest.approx(exact[row[:3]], rel=0.05) for row in rows)


@pytest.mark.parametrize("folder", ["messy_dir", "large_data_dir"])
def test_replay_gap_quantiles_are_within_rank_tolerance(
    spark, as_on_a_cluster, request, folder
):
    folder = request.getfixturevalue(folder)
    sql = """
        SELECT library_id, list(gap ORDER BY gap)
        FROM (SELECT library_id, (epoch_us(played_at) - epoch_us(lag(played_at) OVER (
                         PARTITION BY library_id, track_id ORDER BY played_at))) // 1000000 AS gap
              FROM (SELECT DISTINCT library_id, track_id, played_at FROM play
                    WHERE track_id IS NOT NULL))
        WHERE gap IS NOT NULL GROUP BY library_id"""
    gaps_by_library = dict(run_sql(folder, sql).fetchall())
    rows = approx_replay_gaps(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, len(gaps)) for key, gaps in gaps_by_library.items()],
    )
    for library_id, count, *estimates in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                estimate in gaps_by_library[library_id][max(min_rank - 1, 0) : max_rank]
            )


@pytest.mark.parametrize("folder", ["messy_dir", "large_data_dir"])
def test_similar_libraries_has_no_false_positives_and_high_recall(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    exact = to_multiset(run_sql(folder, ALL_SIMILAR_LIBRARIES_SQL).fetchall())
    actual = to_multiset(across_libraries.similar_libraries(spark, folder).collect())
    missed = exact - actual
    assert exact and not actual - exact
    assert len(missed) <= 0.1 * len(exact) and all(
        float(pair[3]) < 0.8 for pair in missed
    )


def test_recommendations_beat_popularity_baseline_on_held_out_plays(
    spark, large_data_dir
):
    sql = f"""
        SELECT library_id, artist_name, min(played_at) < TIMESTAMP '2019-01-01'
        FROM {CREDITED_PLAYS_SQL} GROUP BY ALL"""
    train_artists = defaultdict(set)
    held_out_pairs = set()
    for library_id, artist, is_before_cutoff in run_sql(large_data_dir, sql).fetchall():
        if is_before_cutoff:
            train_artists[library_id].add(artist)
        else:
            held_out_pairs.add((library_id, artist))
    listener_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    artists_by_popularity = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = {
        (library_id, artist)
        for library_id, artists in train_artists.items()
        for artist in [name for name in artists_by_popularity if name not in artists][
            :10
        ]
    }

    rows = predictions.recommend_artists(spark, large_data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, n + 1) for key in train_artists for n in range(10)],
    )
    assert all(
        row.artist_name in listener_counts.keys() - train_artists[row.library_id]
        for row in rows
    )
    recommended = {(row.library_id, row.artist_name) for row in rows}
    assert len(recommended & held_out_pairs) > 1.5 * len(baseline & held_out_pairs)


def test_recommendations_are_independent_of_block_size(spark, data_dir):
    def recommend(artists_per_block):
        tables = read_tables(spark, data_dir)
        sizes = (artists_per_block, 20, artists_per_block // 10)
        return recommend_unheard(tables, at("2019-01-01"), 10, 4, *sizes).collect()

    single_block = sorted(recommend(1000))
    multi_block = sorted(recommend(120))
    assert [row[:2] for row in multi_block] == [row[:2] for row in single_block]
    assert [row.score for row in multi_block] == pytest.approx(
        [row.score for row in single_block], abs=1e-5
    )


def test_block_search_prunes_long_tail_and_preserves_top_k(monkeypatch):
    rng = np.random.default_rng(0)
    searched_sizes = []
    original_top_k = recommender._highest
    library_factors = rng.normal(size=(50, 8))
    artist_factors = rng.normal(size=(20_000, 8)) / np.linspace(1, 30, 20_000)[:, None]
    scores = library_factors @ artist_factors.T
    heard_indices = np.nonzero(rng.random(scores.shape) < 0.3)
    scores[heard_indices] = -np.inf

    def spy_top_k(strip_scores, k):
        searched_sizes.append(strip_scores.size)
        return original_top_k(strip_scores, k)

    monkeypatch.setattr(recommender, "_highest", spy_top_k)
    *top_indices, _ = recommender._search_strips(
        library_factors, artist_factors, heard_indices, np.full(50, -np.inf), 10
    )
    assert_same_rows(zip(*top_indices), zip(*original_top_k(scores, 10)))
    assert sum(searched_sizes) < scores.size / 5


def test_loved_predictions_beat_play_count_baseline(spark, data_dir):
    tracks_df = read_tables(spark, data_dir).track.select(
        "library_id", "itunes_id", "play_count"
    )
    scored_pdf = (
        predictions.predict_loved(spark, data_dir)
        .join(tracks_df, tracks_df.columns[:2])
        .toPandas()
    )
    assert (
        len(scored_pdf) == tracks_df.count()
        and scored_pdf.probability.between(0, 1).all()
    )
    assert _auc(scored_pdf.probability, scored_pdf.loved) > _auc(
        scored_pdf.play_count, scored_pdf.loved
    )


def test_loved_label_does_not_leak_into_own_prediction(spark, messy, messy_dir):
    tables = read_tables(spark, messy_dir)
    track = messy["track"][0]
    flipped_df = tables.track.withColumn(
        "loved", expr(f"loved <> (track_id = {track['track_id']})")
    )

    def score(tracks_df):
        rows = loved_probabilities(
            Tables.of(track=tracks_df, play=tables.play)
        ).collect()
        return {row[:2]: row.probability for row in rows}[
            track["library_id"], track["itunes_id"]
        ]

    assert score(flipped_df) == pytest.approx(score(tables.track), abs=1e-6)


def test_replay_predictions_beat_base_rate_without_temporal_leakage(spark, data_dir):
    tables = read_tables(spark, data_dir)
    rows = sorted(predictions.predict_replays(spark, data_dir).collect())
    sql = """
        SELECT library_id, itunes_id, count(*) FILTER (played_at < TIMESTAMP '2019-03-01') AS n,
               bool_or(strftime(played_at, '%Y-%m') = '2019-03')
        FROM play JOIN track USING (library_id, track_id) GROUP BY ALL HAVING n > 0"""
    assert_same_rows([row[:4] for row in rows], run_sql(data_dir, sql).fetchall())
    replayed, probability = np.array([row[3:] for row in rows], dtype=float).T
    assert np.mean((probability - replayed) ** 2) < 0.95 * np.var(replayed)

    pre_cutoff_tables = Tables.of(
        play=tables.play.where("played_at < timestamp_ntz'2019-03-01'"),
        track=tables.track.drop("play_count", "last_played", "loved"),
    )
    pre_cutoff_predictions = sorted(
        replay_probabilities(pre_cutoff_tables, 2019, 3).collect()
    )
    assert [row.probability for row in pre_cutoff_predictions] == pytest.approx(
        probability, abs=1e-6
    )


def test_taste_clusters_meet_explained_variance_threshold(spark, large_data_dir):
    staged_df = read_tables(spark, large_data_dir).staged_tracks.select(
        "library_id", "genre"
    )
    counts = (
        staged_df.toPandas()
        .groupby(["library_id", "genre"])
        .size()
        .unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = predictions.taste_clusters(spark, large_data_dir).toPandas()
    result = result.set_index("library_id").sort_index()
    distances = (
        (profiles - profiles.groupby(result.cluster).transform("mean")) ** 2
    ).sum(axis=1)
    assert set(result.cluster) == set(range(6))
    assert result.tracks.to_dict() == counts.sum(axis=1).to_dict()
    assert result.top_genre.to_dict() == counts.idxmax(axis=1).to_dict()
    assert np.allclose(result.distance, distances, atol=1e-9)
    assert (
        distances.sum() <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_separates_libraries_by_rare_genres(spark):
    rows = [(f"L{n}", f"common {genre}") for n in range(6) for genre in range(400)]
    rows += [(f"L{n}", f"rare {n}") for n in range(6)]
    clusters = cluster_tastes(
        create_df(spark, "library_id string, genre string", rows)
    ).collect()
    assert sorted(row.cluster for row in clusters) == list(range(6))


def test_single_library_forms_its_own_cluster(spark):
    staged_df = create_df(
        spark, "library_id string, genre string", [("L", genre) for genre in "abb"]
    )
    assert_same_rows(cluster_tastes(staged_df).collect(), [("L", 3, "b", 0, 0.0)])


@pytest.mark.parametrize(
    "query",
    [
        across_libraries.approx_artist_reach,
        across_libraries.similar_libraries,
        across_libraries.global_recording_chart,
        approx_replay_gaps,
        library_file_intake,
        predictions.recommend_artists,
        predictions.predict_loved,
        predictions.predict_replays,
        predictions.taste_clusters,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
