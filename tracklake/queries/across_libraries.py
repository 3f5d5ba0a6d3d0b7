"""Cross-library queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import popularity
from tracklake.operators.links import TRACK_JOIN_KEY, tracks_with_artist
from tracklake.operators.recordings import match_recordings
from tracklake.operators.related import artist_neighbours
from tracklake.operators.similarity import alike_libraries
from tracklake.sources.tables import read_tables

CREDITED_PLAYS_SQL = """(
    FROM play JOIN track USING (library_id, track_id) JOIN artist USING (library_id, artist_id))"""


def global_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 50 songs, ranked by the number of libraries that played them."""
    tables = read_tables(spark, data_dir)
    return popularity.song_charts(tables.play, tracks_with_artist(tables))


GLOBAL_CHART_SQL = f"""
SELECT year, month,
       row_number() OVER (PARTITION BY year, month
                          ORDER BY libraries DESC, plays DESC, artist_name, track_name)
           AS row_number,
       artist_name, track_name, libraries, plays
FROM (SELECT year(played_at)::INT AS year, month(played_at)::INT AS month, artist_name, track_name,
             count(DISTINCT library_id) AS libraries, count(*) AS plays
      FROM {CREDITED_PLAYS_SQL}
      GROUP BY ALL)
QUALIFY row_number <= 50
"""


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the ten artists most often played in the same libraries."""
    return artist_neighbours(read_tables(spark, data_dir))


RELATED_ARTISTS_SQL = f"""
WITH listens AS (
    SELECT *, count(*) OVER (PARTITION BY artist_name) AS libraries
    FROM (SELECT DISTINCT library_id, artist_name
          FROM {CREDITED_PLAYS_SQL} WHERE artist_name <> ''))
SELECT a.artist_name,
       row_number() OVER (PARTITION BY a.artist_name
                          ORDER BY count(*) DESC, b.artist_name) AS row_number,
       b.artist_name AS related_name, count(*) AS shared_libraries,
       count(*) / (a.libraries + b.libraries - count(*)) AS similarity
FROM listens a JOIN listens b ON a.library_id = b.library_id AND a.artist_name <> b.artist_name
GROUP BY a.artist_name, a.libraries, b.artist_name, b.libraries
HAVING count(*) >= 2
QUALIFY row_number <= 10
"""


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct libraries play each artist, per month and over all time."""
    return popularity.artist_reach(read_tables(spark, data_dir))


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: artists that account for at least 0.15% of all plays."""
    return popularity.heavy_hitter_artists(read_tables(spark, data_dir))


APPROX_HEAVY_ARTISTS_SQL = f"""
SELECT artist_name, count(*) AS plays, (sum(count(*)) OVER ())::BIGINT AS total_plays
FROM {CREDITED_PLAYS_SQL}
GROUP BY artist_name
QUALIFY plays >= 0.0015 * total_plays
"""


def similar_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of libraries whose song sets have a Jaccard similarity of at least 0.5."""
    return alike_libraries(read_tables(spark, data_dir))


# Exact all-pairs comparison. The Spark query may occasionally miss a pair just above the threshold.
ALL_SIMILAR_LIBRARIES_SQL = """
WITH songs AS (
    SELECT *, count(*) OVER (PARTITION BY library_id) AS n
    FROM (SELECT DISTINCT library_id, artist_name, track_name
          FROM track JOIN artist USING (library_id, artist_id)))
SELECT a.library_id, b.library_id AS other_library_id, count(*) AS shared_songs,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM songs a JOIN songs b USING (artist_name, track_name)
WHERE a.library_id < b.library_id
GROUP BY a.library_id, a.n, b.library_id, b.n
HAVING similarity >= 0.5
"""


def match_songs_across_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every track to its canonical recording, regardless of spelling or album."""
    return match_recordings(read_tables(spark, data_dir))


def global_recording_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``global_chart`` by ``recording_id``, using each recording's most common spelling."""
    tables = read_tables(spark, data_dir)
    canonical_tracks = match_recordings(tables).selectExpr(
        *TRACK_JOIN_KEY,
        "recording_id",
        "recording_artist artist_name",
        "recording_title track_name",
    )
    song_key = ["artist_name", "track_name", "recording_id"]
    return popularity.song_charts(
        tables.play, canonical_tracks.filter("artist_name IS NOT NULL"), song_key
    )
