"""Playlist queries other than the capped charts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import playlists
from tracklake.plans.user_playlists import register_playlists
from tracklake.sources.tables import read_table, read_tables
from tracklake.sources.views import offer_playlist


def most_played_sql(tracks_sql: str) -> str:
    return f"""
    SELECT library_id,
           row_number() OVER (PARTITION BY library_id
                              ORDER BY play_count DESC, itunes_id) AS row_number,
           itunes_id, play_count, track_name
    FROM {tracks_sql}
    QUALIFY row_number <= 500"""


def middle_played_sql(tracks_sql: str) -> str:
    return f"""
    SELECT library_id, overall_rank - skipped AS row_number, itunes_id, play_count, track_name,
           overall_rank
    FROM (SELECT *, greatest(count(*) OVER (PARTITION BY library_id) - 500, 0) // 2 AS skipped,
                 row_number() OVER (PARTITION BY library_id
                                    ORDER BY play_count DESC, itunes_id) AS overall_rank
          FROM {tracks_sql})
    WHERE overall_rank - skipped BETWEEN 1 AND 500"""


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each library's all-time 500 most-played tracks and register the view ``top_500``."""
    return offer_playlist(
        playlists.most_played(read_table(spark, data_dir, "track")), "top_500"
    )


TOP_TRACKS_SQL = most_played_sql("track")


def middle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each library's middle 500 tracks by plays and register the view ``middle_500``."""
    middle_df = playlists.middle_played(read_table(spark, data_dir, "track"))
    return offer_playlist(middle_df, "middle_500")


MIDDLE_TRACKS_SQL = middle_played_sql("track")


def define_playlist_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the users' SQL playlists as views and read each back; errors are logged."""
    tables = read_tables(spark, data_dir)
    return register_playlists(tables, tables["view_definitions"]).drop("error")


def forgotten_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each library's 50 most-played tracks unplayed for three months as of 1 May 2019."""
    return playlists.forgotten(
        read_tables(spark, data_dir),
        quiet_since=datetime(2019, 2, 1),
        as_of=datetime(2019, 5, 1),
    )


FORGOTTEN_FAVOURITES_SQL = """
SELECT library_id,
       row_number() OVER (PARTITION BY library_id ORDER BY count(*) DESC, itunes_id) AS row_number,
       itunes_id, track_name, count(*) AS count, max(played_at) AS latest_play
FROM play JOIN track USING (library_id, track_id)
WHERE played_at < TIMESTAMP '2019-05-01'
GROUP BY library_id, track_id, itunes_id, track_name
HAVING count(*) >= 2 AND max(played_at) < TIMESTAMP '2019-02-01'
QUALIFY row_number <= 50
"""


def unplayed_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each library's tracks that are on disk but were never played, newest first."""
    return playlists.never_played(read_tables(spark, data_dir))


UNPLAYED_ADDITIONS_SQL = """
SELECT library_id,
       row_number() OVER (PARTITION BY library_id
                          ORDER BY date_added DESC NULLS LAST, itunes_id) AS row_number,
       itunes_id, track_name, date_added
FROM track t
WHERE play_count = 0 AND last_played IS NULL
  AND NOT EXISTS (FROM play p WHERE p.library_id = t.library_id AND p.track_id = t.track_id)
  AND EXISTS (FROM staged_tracks s WHERE s.library_id = t.library_id
              AND s.persistent_id = t.itunes_id AND s.location IS NOT NULL)
"""


def trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 tracks by month-over-month increase in plays, per library and month."""
    return playlists.trending(read_tables(spark, data_dir))


TRENDING_TRACKS_SQL = """
WITH counts AS (
    SELECT library_id, track_id, itunes_id, year(played_at)::INT AS year,
           month(played_at)::INT AS month, count(*) AS count
    FROM play JOIN track USING (library_id, track_id)
    GROUP BY ALL),
compared AS (
    SELECT c.*, coalesce(p.count, 0) AS previous_count
    FROM counts c
    LEFT JOIN counts p ON p.track_id = c.track_id
                      AND p.year * 12 + p.month + 1 = c.year * 12 + c.month)
SELECT library_id, year, month,
       row_number() OVER (PARTITION BY library_id, year, month
                          ORDER BY count - previous_count DESC, itunes_id) AS row_number,
       itunes_id, count, previous_count
FROM compared
WHERE count >= 2 AND count > previous_count
QUALIFY row_number <= 50
"""


def tempo_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-hour workout playlist per library from tracks at 120 to 140 BPM."""
    return playlists.workout(read_table(spark, data_dir, "track"))


TEMPO_PLAYLIST_SQL = """
SELECT library_id, row_number() OVER liked AS row_number, itunes_id, bpm, length,
       (sum(length) OVER liked)::BIGINT AS elapsed_ms
FROM track
WHERE bpm BETWEEN 120 AND 140 AND length > 0
WINDOW liked AS (PARTITION BY library_id ORDER BY loved DESC, play_count DESC, itunes_id)
QUALIFY elapsed_ms <= 3600000
"""
