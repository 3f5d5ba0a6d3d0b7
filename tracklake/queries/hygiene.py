"""Data quality queries for duplicate tracks, removed tracks, split albums and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import hygiene
from tracklake.queries.staging import integer_sql
from tracklake.sources.tables import read_table, read_tables


def duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each library's duplicate tracks, excluding the most-played copy of each song."""
    return hygiene.surplus_copies(read_table(spark, data_dir, "staged_tracks"))


DUPLICATE_TRACKS_SQL = f"""
SELECT library_id, track_id, persistent_id, plays AS play_count,
       row_number() OVER song AS copy_rank, first_value(track_id) OVER song AS kept_track_id
FROM (SELECT *, {integer_sql("coalesce(play_count, '0')")} AS plays,
             {integer_sql("coalesce(track_number, '1')")} AS number
      FROM staged_tracks)
WHERE name IS NOT NULL AND plays IS NOT NULL AND number IS NOT NULL
WINDOW song AS (PARTITION BY library_id, name, album, artist, number
                ORDER BY plays DESC, persistent_id NULLS LAST, track_id)
QUALIFY copy_rank > 1
"""


def removed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks removed from their library, which still rank in charts but are not exported."""
    tables = read_tables(spark, data_dir)
    return hygiene.tracks_missing_from_staging(tables, tables["playlist_rows"])


REMOVED_TRACKS_SQL = """
SELECT t.track_id, t.library_id, t.itunes_id, t.track_name, count(DISTINCT p.play_id) AS plays,
       max(p.played_at) AS latest_play, count(DISTINCT r.view_name) AS playlists
FROM track t
ANTI JOIN staged_tracks s ON s.library_id = t.library_id AND s.persistent_id = t.itunes_id
LEFT JOIN play p ON p.library_id = t.library_id AND p.track_id = t.track_id
LEFT JOIN playlist_rows r ON r.library_id = t.library_id AND r.itunes_id = t.itunes_id
GROUP BY ALL
"""


def split_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compilations that split into one album per track artist, bypassing the album cap."""
    return hygiene.split_compilations(read_table(spark, data_dir, "staged_tracks"))


SPLIT_ALBUMS_SQL = """
SELECT library_id, album, credited AS album_artist, count(*) AS artists, sum(n)::BIGINT AS tracks,
       first(artist ORDER BY n DESC, artist) AS main_artist
FROM (SELECT library_id, album, coalesce(album_artist, '') AS credited, artist, count(*) AS n
      FROM staged_tracks
      WHERE album_artist IS NOT NULL OR compilation = 'true'
      GROUP BY ALL)
GROUP BY library_id, album, credited
HAVING count(*) >= 2
"""


def artist_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists stored under multiple spellings, which weakens the artist cap."""
    return hygiene.spelling_variants(read_tables(spark, data_dir))


# DuckDB lowercases each character independently, so handle final sigma and dotted I first.
ARTIST_SPELLING_VARIANTS_SQL = r"""
SELECT *, count(*) OVER same AS spellings,
       first_value(artist_name) OVER (same ORDER BY tracks DESC, artist_name) AS preferred_name
FROM (SELECT artist_id, library_id, artist_name,
             lower(replace(regexp_replace(nfc_normalize(trim(artist_name, ' ')),
                                          '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'),
                           'İ', 'i' || chr(775))) AS folded_name,
             count(track_id) AS tracks
      FROM artist LEFT JOIN track USING (library_id, artist_id)
      GROUP BY artist_id, library_id, artist_name)
WINDOW same AS (PARTITION BY library_id, folded_name)
QUALIFY spellings > 1
"""
