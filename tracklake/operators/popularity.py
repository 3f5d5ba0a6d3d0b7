"""Popularity metrics across all libraries, matching artists and songs by exact name.

Plays are pre-aggregated per track before names are joined, so a popular artist contributes only
a few partial counts to the shuffle by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tracklake.model import Tables
from tracklake.operators.charts import MONTH, monthly_play_counts, play_counts
from tracklake.operators.links import TRACK_JOIN_KEY, tracks_with_artist
from tracklake.operators.ranking import top_rows
from tracklake.sources.scratch import checkpoint


def song_charts(
    plays: DataFrame,
    named_tracks: DataFrame,
    song_key: Sequence[str] = ("artist_name", "track_name"),
    limit: int = 50,
) -> DataFrame:
    """Return each month's top songs, ranked by distinct libraries and then by plays.

    ``song_key`` lists the columns of ``named_tracks`` that identify a song. They also break ties.
    """
    totals = (
        monthly_play_counts(plays)
        .join(named_tracks, TRACK_JOIN_KEY)
        .groupBy(*MONTH, *song_key)
        .agg(
            expr("count(DISTINCT library_id) AS libraries"), expr("sum(count) AS plays")
        )
    )
    top_songs = top_rows(
        totals, MONTH, [desc("libraries"), desc("plays"), *song_key], limit
    )
    return top_songs.select(*MONTH, "row_number", *song_key, "libraries", "plays")


def artist_reach(tables: Tables, hll_precision: int = 13) -> DataFrame:
    """Return each artist's exact ``plays`` and estimated ``libraries``, monthly and all-time.

    The monthly HyperLogLog sketches are merged for the ``all`` period, so plays are read once.
    At 13 bits of precision, the standard error is about 1%.
    """
    return (
        monthly_play_counts(tables.play)
        .join(tracks_with_artist(tables), TRACK_JOIN_KEY)
        .groupBy("artist_name", *MONTH)
        .agg(
            expr("sum(count) AS plays"),
            expr(f"hll_sketch_agg(xxhash64(library_id), {hll_precision}) AS listeners"),
        )
        .selectExpr(
            "*",
            "explode(array(format_string('%04d-%02d', year, month), 'all')) AS period",
        )
        .groupBy("artist_name", "period")
        .agg(
            expr("sum(plays) AS plays"),
            expr("hll_sketch_estimate(hll_union_agg(listeners)) AS libraries"),
        )
    )


def heavy_hitter_artists(tables: Tables, min_share: float = 0.0015) -> DataFrame:
    """Return the artists with at least ``min_share`` of all plays.

    Counts are exact, because a sketch would save nothing after the join to artist names.
    """
    totals = checkpoint(
        play_counts(tables.play)
        .join(tracks_with_artist(tables), TRACK_JOIN_KEY)
        .groupBy("artist_name")
        .agg(expr("sum(count) AS plays"))
    )
    total_plays = totals.selectExpr("sum(plays)").scalar()
    return totals.withColumn("total_plays", total_plays).filter(
        f"plays >= {min_share} * total_plays"
    )
