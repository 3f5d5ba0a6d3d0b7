"""Import logic as DuckDB SQL fragments, shared by the import queries' ``*_SQL`` constants."""

from __future__ import annotations

from tracklake.queries.staging import (
    MUSIC_ROWS_SQL,
    CAST_TRACKS_SQL,
    VALIDATE_SNAPSHOTS_SQL,
)

_VALUE_COLUMNS_SQL = (
    "track_name, artist_name, album_name, release_year, track_number, length, play_count, "
    "last_played, date_added, bpm, loved"
)

PENDING_SQL = f"""
    marks AS (SELECT library_id, max(snapshot_at) AS mark FROM staged_tracks GROUP BY library_id),
    pending AS (
        SELECT DISTINCT library_id, snapshot_at
        FROM snapshot_tracks
        LEFT JOIN marks USING (library_id)
        ANTI JOIN ({VALIDATE_SNAPSHOTS_SQL}) USING (library_id, snapshot_at)
        WHERE mark IS NULL OR snapshot_at > mark),
    typed AS (FROM ({CAST_TRACKS_SQL}) SEMI JOIN pending USING (library_id, snapshot_at)),
    stored_albums AS (FROM album JOIN artist USING (library_id, artist_id))"""

TRACK_KEY_SQL = "library_id, track_name, album_name, artist_name, track_number"
DEDUPLICATE_BY_KEY_SQL = f"row_number() OVER (PARTITION BY {TRACK_KEY_SQL} ORDER BY play_count DESC, itunes_id) = 1"

MATCHED_SQL = f"""{PENDING_SQL},
    chosen AS (
        SELECT library_id, max(snapshot_at) AS snapshot_at FROM snapshot_tracks GROUP BY library_id
        INTERSECT FROM pending),
    sent AS (
        SELECT t.*, if(a.album_id IS NOT NULL, a.release_year, max(year) OVER (
                   PARTITION BY library_id, artist_name, album_name)) AS release_year
        FROM typed t
        SEMI JOIN chosen USING (library_id, snapshot_at)
        LEFT JOIN stored_albums a USING (library_id, artist_name, album_name)),
    held AS (
        FROM track
        LEFT JOIN artist USING (library_id, artist_id)
        LEFT JOIN album USING (library_id, album_id, artist_id)),
    by_id AS (
        SELECT h.track_id AS stored_id, s.* FROM held h JOIN sent s USING (library_id, itunes_id)),
    best_unclaimed AS (
        FROM sent ANTI JOIN held USING (library_id, itunes_id) QUALIFY {DEDUPLICATE_BY_KEY_SQL}),
    by_key AS (
        SELECT h.track_id AS stored_id, s.*
        FROM (FROM held ANTI JOIN sent USING (library_id, itunes_id)) h
        JOIN best_unclaimed s USING ({TRACK_KEY_SQL})),
    taken AS (FROM by_id UNION ALL FROM by_key)"""


def imported_sql(literal: bool = False) -> str:
    """Build CTEs for the state of ``tracks``, ``plays`` and ``staging`` after an import."""
    columns = f"library_id, itunes_id, {_VALUE_COLUMNS_SQL}"
    anti_join_key = (
        TRACK_KEY_SQL.removesuffix(", track_number") if literal else TRACK_KEY_SQL
    )
    same_track_condition = "true" if literal else "p.track_id = t.stored_id"
    return f"""{MATCHED_SQL},
    updated AS (
        SELECT stored_id, {columns} FROM taken
        UNION ALL
        SELECT track_id, {columns} FROM held WHERE track_id NOT IN (SELECT stored_id FROM taken)),
    merged AS (
        FROM updated
        UNION ALL
        SELECT NULL, {columns}
        FROM sent
        ANTI JOIN taken USING (library_id, itunes_id)
        ANTI JOIN updated USING ({anti_join_key})
        WHERE year = release_year
        QUALIFY {DEDUPLICATE_BY_KEY_SQL}),
    imported AS (
        FROM chosen WHERE library_id NOT IN (
            SELECT library_id FROM merged WHERE artist_name IS NOT NULL AND album_name IS NOT NULL
            GROUP BY {TRACK_KEY_SQL} HAVING count(*) > 1)),
    tracks AS (
        FROM merged SEMI JOIN imported USING (library_id)
        UNION ALL
        SELECT track_id, {columns} FROM held ANTI JOIN imported USING (library_id)),
    plays AS (
        SELECT t.library_id, t.itunes_id, p.played_at, false AS is_new
        FROM play p JOIN tracks t ON p.library_id = t.library_id AND p.track_id = t.stored_id
        UNION ALL
        SELECT t.library_id, t.itunes_id, t.last_played, true
        FROM tracks t SEMI JOIN imported USING (library_id)
        WHERE t.last_played IS NOT NULL AND NOT EXISTS (
            FROM play p
            WHERE p.library_id = t.library_id AND p.played_at = t.last_played AND {same_track_condition})),
    linked_plays AS (
        SELECT library_id, itunes_id, track_name, itunes_id AS track_id, artist_name AS artist_id,
               [artist_name, album_name] AS album_id,
               year(played_at)::INT AS year, month(played_at)::INT AS month
        FROM plays JOIN tracks USING (library_id, itunes_id)
        WHERE artist_name IS NOT NULL AND album_name IS NOT NULL),
    staging AS (
        FROM staged_tracks ANTI JOIN imported USING (library_id)
        UNION ALL BY NAME
        FROM {MUSIC_ROWS_SQL} SEMI JOIN imported USING (library_id, snapshot_at))"""


def imported_tracks_sql(literal: bool) -> str:
    return f"""
    WITH {imported_sql(literal)},
    counts AS (SELECT library_id, itunes_id, count(*) AS n FROM plays GROUP BY ALL)
    SELECT library_id, itunes_id, stored_id, {_VALUE_COLUMNS_SQL}, coalesce(n, 0) AS plays
    FROM tracks LEFT JOIN counts USING (library_id, itunes_id)"""
