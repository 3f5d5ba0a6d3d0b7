"""Queries that import incoming snapshot rows into a working copy of the stored tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tracklake.model import Tables
from tracklake.operators.importing.snapshots import ImportOrder
from tracklake.operators.links import ARTIST_JOIN_KEY, TRACK_JOIN_KEY, track_overview
from tracklake.plans.drills import crash_between_writes
from tracklake.plans.imports import (
    ImportRules,
    extend_albums,
    extend_artists,
    extend_plays,
    import_rows,
)
from tracklake.queries.import_sql import PENDING_SQL, imported_sql, imported_tracks_sql
from tracklake.queries.workspace import (
    CLOCK,
    RULES,
    catalogue_copy,
    new_warehouse,
    working_copy,
)
from tracklake.sources.tables import read_table, read_tables, table_path
from tracklake.sources.warehouse import Warehouse

_TRACK_DETAILS = (
    "track_name",
    "artist_name",
    "album_name",
    "release_year",
    "track_number",
    "length",
    "play_count",
    "last_played",
    "date_added",
    "bpm",
    "loved",
    "plays",
)


def with_stored_id(
    df: DataFrame, stored_df: DataFrame, id_col: str, *extra_keys: str
) -> DataFrame:
    """Add ``stored_id``: the row's ID if it exists in ``stored_df``, or null for a new row."""
    join_keys = [id_col, *extra_keys]
    return df.join(
        stored_df.selectExpr(*join_keys, f"{id_col} AS stored_id"), join_keys, "left"
    )


def imported_tracks(after: Tables, before: Tables) -> DataFrame:
    """Return every track after an import, with its names, play count and pre-import ID."""
    # Join on the full key to reuse the partitioning from the track-to-play join.
    return with_stored_id(track_overview(after), before.track, *TRACK_JOIN_KEY).select(
        "library_id", "itunes_id", "track_id", "stored_id", *_TRACK_DETAILS
    )


def import_snapshot(
    spark: SparkSession, data_dir: str, rules: ImportRules = RULES
) -> DataFrame:
    """Upsert each library's latest snapshot and return all tracks after the import."""
    stored = read_tables(spark, data_dir)
    warehouse = working_copy(spark, data_dir)
    import_rows(warehouse, stored["snapshot_tracks"], ImportOrder.NEWEST, rules)
    return imported_tracks(warehouse.tables(), stored)


# Generated IDs are arbitrary, so the SQL versions of the imports omit those columns.
IMPORT_SNAPSHOT_WITHOUT_IDS_SQL = imported_tracks_sql(literal=False)


def import_snapshot_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``import_snapshot`` with the two broader existence checks of ``ImportRules.literal``."""
    return import_snapshot(spark, data_dir, replace(RULES, literal=True))


IMPORT_SNAPSHOT_LITERAL_WITHOUT_IDS_SQL = imported_tracks_sql(literal=True)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables in a new schema for an initial load of each library's latest snapshot."""
    warehouse = new_warehouse(spark, table_path(data_dir, "snapshot_tracks"))
    snapshots_df = read_table(spark, data_dir, "snapshot_tracks")
    import_rows(warehouse, snapshots_df, ImportOrder.NEWEST, RULES)
    return track_overview(warehouse.tables()).select(
        "library_id", "itunes_id", "track_id", "artist_id", "album_id", *_TRACK_DETAILS
    )


def replay_play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all pending snapshots in chronological order and return the backfilled plays."""
    warehouse = working_copy(spark, data_dir)
    snapshots_df = read_table(spark, data_dir, "snapshot_tracks")
    import_rows(warehouse, snapshots_df, ImportOrder.BY_TIME, RULES)
    after = warehouse.tables()
    new_plays_df = after.play.filter("seen_at IS NOT NULL")
    return new_plays_df.join(after.track, TRACK_JOIN_KEY).selectExpr(
        "library_id",
        "itunes_id",
        "played_at",
        "track_name",
        "if(first_seen_at IS NULL, track_id, NULL) AS stored_id",
        "seen_at",
    )


def resume_stopped_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash an import between the track and play writes, rerun it and return the play history."""
    stored = read_tables(spark, data_dir)
    warehouse = new_warehouse(spark, table_path(data_dir, "staged_tracks"))
    warehouse.adopt(stored)
    import_job = partial(
        import_rows, snapshot_tracks=stored["snapshot_tracks"], rules=RULES
    )
    crash_between_writes(warehouse, import_job, written={"artist", "album", "track"})

    reopened = Warehouse(spark, warehouse.schema, warehouse.location)
    import_job(reopened)
    after = reopened.tables()
    # Repartition by the track key so the aggregation and the join share one shuffle.
    return (
        after.play.repartition(*TRACK_JOIN_KEY)
        .groupBy(*TRACK_JOIN_KEY, "played_at")
        .agg(expr("count(*) AS copies"), expr("every(seen_at IS NOT NULL) AS is_new"))
        .join(after.track, TRACK_JOIN_KEY)
        .select("library_id", "itunes_id", "played_at", "copies", "is_new")
    )


RESUME_STOPPED_IMPORT_SQL = f"""
WITH {imported_sql()}
SELECT library_id, itunes_id, played_at, count(*) AS copies, bool_and(is_new) AS is_new
FROM plays
GROUP BY library_id, itunes_id, played_at
"""


def merge_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new artists from all valid pending snapshots and return the artist table."""
    stored = read_tables(spark, data_dir)
    warehouse = catalogue_copy(spark, data_dir)
    extend_artists(warehouse, stored["snapshot_tracks"], CLOCK)
    return with_stored_id(warehouse.tables().artist, stored.artist, "artist_id").select(
        "library_id", "artist_name", "artist_id", "stored_id"
    )


MERGE_ARTISTS_WITHOUT_IDS_SQL = f"""
WITH {PENDING_SQL}
SELECT library_id, artist_name, artist_id AS stored_id
FROM artist
FULL JOIN (SELECT DISTINCT library_id, artist_name FROM typed) USING (library_id, artist_name)
"""


def merge_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new albums from all valid pending snapshots and return all albums."""
    stored = read_tables(spark, data_dir)
    warehouse = catalogue_copy(spark, data_dir)
    extend_albums(warehouse, stored["snapshot_tracks"], CLOCK)
    after = warehouse.tables()
    albums_df = after.album.join(after.artist, ARTIST_JOIN_KEY)
    return with_stored_id(albums_df, stored.album, "album_id").select(
        "library_id",
        "artist_name",
        "album_name",
        "release_year",
        "album_id",
        "stored_id",
    )


MERGE_ALBUMS_WITHOUT_IDS_SQL = f"""
WITH {PENDING_SQL}
SELECT library_id, artist_name, album_name, release_year, album_id AS stored_id FROM stored_albums
UNION ALL
SELECT library_id, artist_name, album_name, first(year ORDER BY snapshot_at, year DESC), NULL
FROM typed ANTI JOIN stored_albums USING (library_id, artist_name, album_name)
GROUP BY library_id, artist_name, album_name
"""


def append_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each track's last-played timestamp to the play history and return the new rows."""
    warehouse = working_copy(spark, data_dir, ("track", "play"))
    extend_plays(warehouse)
    new_plays_df = warehouse.tables().play.join(
        read_table(spark, data_dir, "play"), "play_id", "left_anti"
    )
    return new_plays_df.select("track_id", "library_id", "played_at", "play_id")


APPEND_PLAYS_WITHOUT_IDS_SQL = """
SELECT track_id, library_id, last_played AS played_at FROM track WHERE last_played IS NOT NULL
EXCEPT
SELECT track_id, library_id, played_at FROM play
"""
