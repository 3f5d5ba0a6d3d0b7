"""Queries that profile and validate incoming data before import."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.tags import classify_track
from tracklake.model import KNOWN_COLUMNS
from tracklake.operators.importing.snapshots import import_marks
from tracklake.operators.importing.validation import constraint_violations
from tracklake.operators.monitoring import file_arrivals
from tracklake.operators.staging import SNAPSHOT_ROW_KEY, column_usage, typed_music
from tracklake.queries.workspace import CLOCK
from tracklake.session import ensure_parallelism
from tracklake.sources.plist import parse_library_files, with_track_columns
from tracklake.sources.scratch import ScratchSpace, checkpoint
from tracklake.sources.tables import read_table

MUSIC_ROWS_SQL = """(
    SELECT DISTINCT * FROM snapshot_tracks
    WHERE artist IS NOT NULL AND album IS NOT NULL AND year IS NOT NULL
      AND music_video IS NULL AND podcast IS DISTINCT FROM 'true'
      AND NOT contains(coalesce(location, ''), 'iTunes%20Media/Audiobooks'))"""


def integer_sql(expr: str, sql_type: str = "INT") -> str:
    return f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


def time_sql(expr: str) -> str:
    timestamp_expr = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN {timestamp_expr}::VARCHAR = {expr} THEN {timestamp_expr} END"


def library_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming XML files as new, duplicate, late or unreadable."""
    files_df = read_table(spark, data_dir, "library_files").withColumnRenamed(
        "xml_text", "content"
    )
    parsed_df = with_track_columns(
        parse_library_files(ensure_parallelism(files_df, "file_id"))
    )
    return file_arrivals(
        parsed_df, import_marks(read_table(spark, data_dir, "staged_tracks"))
    )


def classify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each incoming track as music or with the reason it is filtered out."""
    snapshots_df = read_table(spark, data_dir, "snapshot_tracks")
    category_col = classify_track().alias("verdict")
    return snapshots_df.select(
        *SNAPSHOT_ROW_KEY, "persistent_id", category_col
    ).distinct()


CLASSIFY_TRACKS_SQL = """
SELECT DISTINCT library_id, snapshot_at, track_id, persistent_id,
       CASE WHEN podcast = 'true' THEN 'podcast'
            WHEN music_video IS NOT NULL THEN 'music_video'
            WHEN artist IS NULL THEN 'no_artist'
            WHEN album IS NULL THEN 'no_album'
            WHEN year IS NULL THEN 'no_year'
            WHEN contains(location, 'iTunes%20Media/Audiobooks') THEN 'audiobook'
            ELSE 'music' END AS verdict
FROM snapshot_tracks
"""


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns populated in each library's music rows and when each first appeared."""
    return column_usage(read_table(spark, data_dir, "snapshot_tracks"))


_NON_NULL_COLUMNS_SQL = ", ".join(
    f"""if("{name}" IS NULL, NULL, '{name}')""" for name in KNOWN_COLUMNS
)

DISCOVER_COLUMNS_SQL = f"""
WITH carried AS (
    SELECT library_id, snapshot_at, track_id, unnest([{_NON_NULL_COLUMNS_SQL}]) AS column_name
    FROM {MUSIC_ROWS_SQL}
    UNION
    SELECT library_id, snapshot_at, track_id, replace(lower(tag.tag_name), ' ', '_')
    FROM (SELECT *, unnest(other_tags) AS tag FROM {MUSIC_ROWS_SQL}))
SELECT library_id, column_name, count(*) AS track_rows, count(DISTINCT snapshot_at) AS snapshots,
       min(snapshot_at) AS first_seen_at
FROM carried
WHERE column_name IS NOT NULL
GROUP BY library_id, column_name
"""


def cast_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming music rows to their target types and list each row's malformed columns."""
    return typed_music(read_table(spark, data_dir, "snapshot_tracks")).distinct()


CAST_TRACKS_SQL = f"""
SELECT library_id, snapshot_at, track_id, persistent_id AS itunes_id, name AS track_name,
       artist AS artist_name, album AS album_name, v_length AS length, v_year AS year,
       v_count AS play_count, v_number AS track_number, v_bpm AS bpm, v_played AS last_played,
       v_added AS date_added, v_loved AS loved,
       concat_ws(',', if(m.bpm IS NOT NULL AND v_bpm IS NULL, 'bpm', NULL),
                      if(m.date_added IS NOT NULL AND v_added IS NULL, 'date_added', NULL),
                      if(v_loved IS NULL, 'loved', NULL),
                      if(v_count IS NULL, 'play_count', NULL),
                      if(m.play_date_utc IS NOT NULL AND v_played IS NULL, 'play_date_utc', NULL),
                      if(m.total_time IS NOT NULL AND v_length IS NULL, 'total_time', NULL),
                      if(v_number IS NULL, 'track_number', NULL),
                      if(v_year IS NULL, 'year', NULL)) AS malformed
FROM (SELECT *,
             {integer_sql("total_time", "BIGINT")} AS v_length,
             {integer_sql("year")} AS v_year,
             {integer_sql("coalesce(play_count, '0')")} AS v_count,
             {integer_sql("coalesce(track_number, '1')")} AS v_number,
             {integer_sql("bpm")} AS v_bpm,
             {time_sql("play_date_utc")} AS v_played,
             {time_sql("date_added")} AS v_added,
             CASE coalesce(loved, 'false') WHEN 'true' THEN true WHEN 'false' THEN false END
                 AS v_loved
      FROM {MUSIC_ROWS_SQL}) m
"""


def validate_snapshots(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return incoming tracks that violate a constraint and would block their snapshot's import."""
    typed_df = typed_music(read_table(spark, data_dir, "snapshot_tracks"))
    snapshot_key = ["library_id", "snapshot_at"]
    with ScratchSpace(spark) as scratch:
        return checkpoint(
            constraint_violations(typed_df, snapshot_key, "track_id", scratch, clock)
        )


VALIDATE_SNAPSHOTS_SQL = f"""
WITH checked AS (
    SELECT *, count(itunes_id) OVER (PARTITION BY library_id, snapshot_at, itunes_id) AS holders,
           max(year) OVER (PARTITION BY library_id, snapshot_at, artist_name, album_name) AS latest
    FROM ({CAST_TRACKS_SQL})),
broken AS (
    SELECT library_id, snapshot_at, track_id, unnest([
               if(track_name IS NULL OR itunes_id IS NULL
                  OR length IS NULL AND NOT contains(malformed, 'total_time'),
                  'missing_value', NULL),
               if(malformed <> '', 'malformed_value', NULL),
               if(length(itunes_id) > 16, 'long_id', NULL),
               if(holders > 1, 'shared_id', NULL),
               if(play_count < 0, 'negative_count', NULL),
               if(date_added > TIMESTAMP '2019-06-01', 'future_date', NULL),
               if(year = latest AND year NOT BETWEEN 1900 AND 2050, 'year_range', NULL)]) AS rule,
           itunes_id AS persistent_id
    FROM checked)
SELECT * FROM broken WHERE rule IS NOT NULL
"""
