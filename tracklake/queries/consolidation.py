"""Queries that backfill play history from late-arriving snapshots and merge library copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tracklake.operators.copies import MERGED_LIBRARY_ID
from tracklake.operators.importing.snapshots import SnapshotBatch
from tracklake.operators.joins import lookup
from tracklake.operators.links import TRACK_JOIN_KEY
from tracklake.plans.backfill import backfill_plays
from tracklake.plans.copies import merge_copies_into
from tracklake.plans.imports import import_rows
from tracklake.queries.import_sql import TRACK_KEY_SQL, imported_sql
from tracklake.queries.staging import CAST_TRACKS_SQL, VALIDATE_SNAPSHOTS_SQL
from tracklake.queries.workspace import CLOCK, RULES, new_warehouse, working_copy
from tracklake.sources.tables import read_table, read_tables, table_path


def backfill_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the latest snapshots, then return the plays backfilled from older snapshots."""
    warehouse = working_copy(spark, data_dir)
    snapshot_tracks = read_table(spark, data_dir, "snapshot_tracks")
    import_rows(warehouse, snapshot_tracks, rules=RULES)
    backfill_plays(warehouse, SnapshotBatch.of_rows(snapshot_tracks), CLOCK)
    tables = warehouse.tables()
    backfilled_plays = lookup(tables.play, tables["import_marks"], "library_id").filter(
        "seen_at < mark"
    )
    return backfilled_plays.join(tables.track, TRACK_JOIN_KEY).select(
        "library_id", "itunes_id", "played_at", "track_name", "seen_at"
    )


BACKFILL_LATE_PLAYS_SQL = f"""
WITH {imported_sql()},
    late AS (
        SELECT t.* FROM ({CAST_TRACKS_SQL}) t
        ANTI JOIN ({VALIDATE_SNAPSHOTS_SQL}) USING (library_id, snapshot_at)
        JOIN (SELECT library_id, max(mark) AS mark FROM (FROM marks UNION ALL FROM imported)
              GROUP BY library_id) USING (library_id)
        WHERE snapshot_at < mark),
    best_free AS (
        FROM late ANTI JOIN tracks USING (library_id, itunes_id)
        QUALIFY row_number() OVER (
            PARTITION BY snapshot_at, {TRACK_KEY_SQL} ORDER BY play_count DESC, itunes_id) = 1),
    shown AS (
        SELECT library_id, itunes_id, s.last_played AS played_at, t.track_name, snapshot_at
        FROM tracks t JOIN late s USING (library_id, itunes_id)
        UNION ALL
        FROM (SELECT library_id, t.itunes_id, s.last_played, track_name, snapshot_at
              FROM tracks t JOIN best_free s USING ({TRACK_KEY_SQL}))
        ANTI JOIN late USING (library_id, itunes_id, snapshot_at))
SELECT library_id, itunes_id, played_at, track_name, min(snapshot_at) AS seen_at
FROM shown ANTI JOIN plays USING (library_id, itunes_id, played_at)
WHERE played_at IS NOT NULL
GROUP BY ALL
"""


def merge_library_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge library copies and map each original track to its surviving track and play count."""
    warehouse = new_warehouse(spark, table_path(data_dir, "track"))
    track_mapping = merge_copies_into(warehouse, read_tables(spark, data_dir)).heirs
    play_counts = (
        warehouse.tables()
        .play.groupBy(*TRACK_JOIN_KEY)
        .count()
        .toDF("kept_id", MERGED_LIBRARY_ID, "plays")
    )
    return lookup(
        track_mapping, play_counts, ["kept_id", MERGED_LIBRARY_ID], "left"
    ).select(
        *TRACK_JOIN_KEY,
        MERGED_LIBRARY_ID,
        "kept_id",
        expr("coalesce(plays, 0) AS plays"),
    )


MERGE_LIBRARY_COPIES_SQL = """
WITH RECURSIVE
    links AS (
        SELECT DISTINCT a.library_id AS other, b.library_id AS further
        FROM track a JOIN track b USING (itunes_id) WHERE a.library_id <> b.library_id),
    reached(library_id, other) AS (
        FROM links UNION SELECT library_id, further FROM reached JOIN links USING (other)),
    members AS (
        SELECT *, if(artist_name IS NULL OR album_name IS NULL, NULL,
                     [track_name, album_name, artist_name, track_number::VARCHAR]) AS natural_key
        FROM track
        JOIN (SELECT library_id, min(other) AS merged_library_id FROM reached GROUP BY library_id)
            USING (library_id)
        LEFT JOIN artist USING (library_id, artist_id)
        LEFT JOIN album USING (library_id, album_id, artist_id)),
    keyed AS (
        SELECT merged_library_id, track_id, unnest([[itunes_id], natural_key]) AS key FROM members),
    twins AS (
        SELECT DISTINCT a.track_id AS other, b.track_id AS further
        FROM keyed a JOIN keyed b USING (merged_library_id, key)),
    songs(track_id, other) AS (
        FROM twins UNION SELECT track_id, further FROM songs JOIN twins USING (other))
SELECT own.track_id, own.library_id, own.merged_library_id,
       first(kin.track_id ORDER BY kin.play_count DESC, kin.itunes_id, kin.track_id) AS kept_id,
       count(DISTINCT played_at) AS plays
FROM members own
JOIN songs USING (track_id)
JOIN members kin ON kin.track_id = other
LEFT JOIN play ON play.library_id = kin.library_id AND play.track_id = kin.track_id
GROUP BY ALL
"""
