"""Streaming queries that process all available rows of a table and return the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.queries.charts import ALL_MONTHLY_CHARTS_SQL
from tracklake.queries.listening import numbered_sessions_sql
from tracklake.queries.staging import MUSIC_ROWS_SQL, time_sql
from tracklake.queries.workspace import new_store
from tracklake.sources.scratch import new_scratch_folder
from tracklake.sources.store import BUCKET_COLUMN
from tracklake.sources.tables import read_table, read_tables, stream_table, table_path
from tracklake.streaming import live_tables
from tracklake.streaming.feeds import read_play_feed, start_play_feed


def stream_plays(
    spark: SparkSession, data_dir: str, lateness: str | None = None
) -> DataFrame:
    """Stream the snapshots into a deduplicated feed that contains each play exactly once."""
    feed_dir = new_scratch_folder(spark, "feed").uri
    snapshots_df = stream_table(spark, data_dir, "snapshot_tracks")
    start_play_feed(snapshots_df, feed_dir, lateness).awaitTermination()
    return read_play_feed(spark, feed_dir)


STREAM_PLAYS_SQL = f"""
SELECT DISTINCT library_id, persistent_id AS itunes_id, {time_sql("play_date_utc")} AS played_at
FROM {MUSIC_ROWS_SQL}
WHERE itunes_id IS NOT NULL AND played_at IS NOT NULL
"""


def stream_recent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the play feed with a seven-day watermark to bound state; older plays may be dropped."""
    return stream_plays(spark, data_dir, lateness="7 days")


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshot rows into the staging table, keeping each library's latest snapshot."""
    store = new_store(
        spark, live_tables.STAGING_TABLES, table_path(data_dir, "snapshot_tracks")
    )
    snapshots_df = stream_table(spark, data_dir, "snapshot_tracks")
    live_tables.start_staging(snapshots_df, store).awaitTermination()
    return store.read("staged_tracks").select(*STAGED_COLUMNS)


STAGED_COLUMNS = (
    "library_id",
    "track_id",
    "snapshot_at",
    "persistent_id",
    "name",
    "artist",
    "album",
    "total_time",
    "play_count",
    "play_date_utc",
    "location",
)

STREAM_STAGING_SQL = f"""
SELECT {", ".join(STAGED_COLUMNS)}
FROM {MUSIC_ROWS_SQL}
SEMI JOIN (SELECT library_id, max(snapshot_at) AS snapshot_at FROM snapshot_tracks GROUP BY ALL)
    USING (library_id, snapshot_at)
"""


def stream_monthly_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update all monthly charts from the play stream."""
    store = new_store(spark, live_tables.CHART_TABLES, table_path(data_dir, "play"))
    plays = stream_table(spark, data_dir, "play")
    live_tables.start_monthly_charts(
        plays, read_tables(spark, data_dir), store
    ).awaitTermination()
    return store.read("monthly_charts").drop(BUCKET_COLUMN)


STREAM_MONTHLY_CHARTS_SQL = ALL_MONTHLY_CHARTS_SQL


def stream_daily_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate listens, distinct tracks and listening time per library and day."""
    store = new_store(spark, live_tables.DAILY_TABLES, table_path(data_dir, "play"))
    plays = stream_table(spark, data_dir, "play")
    tracks = read_table(spark, data_dir, "track")
    live_tables.start_daily_listening(plays, tracks, store).awaitTermination()
    return store.read("daily_listening").drop(BUCKET_COLUMN)


STREAM_DAILY_LISTENING_SQL = """
SELECT library_id, played_at::DATE AS play_day, count(*) AS listens,
       count(DISTINCT track_id) AS tracks, sum(length)::BIGINT AS listened_ms
FROM (SELECT DISTINCT library_id, track_id, played_at FROM play)
JOIN track USING (library_id, track_id)
GROUP BY library_id, play_day
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update listening sessions from the play stream."""
    store = new_store(spark, live_tables.SESSION_TABLES, table_path(data_dir, "play"))
    live_tables.start_sessions(
        stream_table(spark, data_dir, "play"), store
    ).awaitTermination()
    return store.read("sessions").drop(BUCKET_COLUMN)


STREAM_SESSIONS_SQL = f"""
SELECT library_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays
FROM {numbered_sessions_sql("play")}
GROUP BY library_id, session_number
"""
