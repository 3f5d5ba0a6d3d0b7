"""Queries over each library's full snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.model import KNOWN_COLUMNS
from tracklake.operators import history
from tracklake.operators.monitoring import poll_history, recorded_share
from tracklake.queries.staging import MUSIC_ROWS_SQL, integer_sql, time_sql
from tracklake.sources.tables import read_table, read_tables

_TRACK_OBSERVATIONS_SQL = f"""
calendar AS (
    SELECT *, row_number() OVER polls AS poll, lag(snapshot_at) OVER polls AS previous_at,
           lead(snapshot_at) OVER polls AS next_at
    FROM (SELECT DISTINCT library_id, snapshot_at FROM snapshot_tracks)
    WINDOW polls AS (PARTITION BY library_id ORDER BY snapshot_at)),
sightings AS (
    FROM {MUSIC_ROWS_SQL} JOIN calendar USING (library_id, snapshot_at)
    WHERE persistent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY library_id, snapshot_at, persistent_id
                               ORDER BY track_id) = 1)"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks added, removed or changed between consecutive snapshots."""
    return history.change_feed(read_table(spark, data_dir, "snapshot_tracks"))


_CHANGED_COLUMNS_SQL = ", ".join(
    f"""if(n."{column}" IS DISTINCT FROM o."{column}", '{column}', NULL)"""
    for column in sorted(KNOWN_COLUMNS)
    if column != "track_id"
)

SNAPSHOT_CHANGES_SQL = f"""
WITH {_TRACK_OBSERVATIONS_SQL},
compared AS (
    SELECT library_id, poll, persistent_id, concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS differing,
           CASE WHEN o.track_id IS NULL THEN 'added'
                WHEN n.track_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
    FROM sightings n
    FULL JOIN (SELECT * REPLACE (poll + 1 AS poll) FROM sightings) o
        USING (library_id, poll, persistent_id))
SELECT library_id, snapshot_at, persistent_id, previous_at, change_kind,
       if(change_kind = 'changed', differing, '') AS changed_columns
FROM compared JOIN calendar USING (library_id, poll)
WHERE poll > 1 AND differing <> ''
"""


def track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tag history lost to in-place updates, with one validity interval per version."""
    return history.tag_versions(read_table(spark, data_dir, "snapshot_tracks"))


TRACK_VERSIONS_SQL = f"""
WITH {_TRACK_OBSERVATIONS_SQL}
SELECT library_id, persistent_id, min(snapshot_at) AS valid_from,
       last(next_at ORDER BY poll) AS valid_to, count(*) AS snapshots,
       name, artist, album, track_number, year, loved
FROM (SELECT *, poll - row_number() OVER (
                 PARTITION BY library_id, persistent_id, name, artist, album, track_number, year,
                              loved
                 ORDER BY poll) AS run
      FROM sightings)
GROUP BY library_id, persistent_id, name, artist, album, track_number, year, loved, run
"""


def missed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays between polls that incremented the play count but have no play record."""
    return history.unrecorded_listens(read_table(spark, data_dir, "snapshot_tracks"))


MISSED_PLAYS_SQL = f"""
WITH {_TRACK_OBSERVATIONS_SQL},
steps AS (
    SELECT library_id, snapshot_at, counter::BIGINT - lag(counter) OVER life AS rise,
           play_date_utc IS NOT NULL
               AND play_date_utc IS DISTINCT FROM lag(play_date_utc) OVER life AS moved
    FROM (SELECT *, {integer_sql("coalesce(play_count, '0')")} AS counter FROM sightings)
    WHERE counter IS NOT NULL AND (play_date_utc IS NULL OR {time_sql("play_date_utc")} IS NOT NULL)
    WINDOW life AS (PARTITION BY library_id, persistent_id ORDER BY snapshot_at))
SELECT library_id, snapshot_at, count(*) AS pairs, sum(greatest(rise, 0))::BIGINT AS listens,
       count(*) FILTER (rise > 0 AND moved) AS recorded, listens - recorded AS missed,
       count(*) FILTER (rise < 0) AS resets
FROM steps
WHERE rise IS NOT NULL
GROUP BY library_id, snapshot_at
"""


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed polls, late arrivals and duplicate deliveries per library and snapshot."""
    return poll_history(read_table(spark, data_dir, "snapshot_tracks"))


POLLING_GAPS_SQL = """
WITH snapshots AS (
    SELECT library_id, snapshot_at, count(*) AS track_rows,
           sum(copies - 1)::BIGINT AS repeated_rows,
           min(received_at) AS arrived_at,
           (epoch_us(snapshot_at) - epoch_us(lag(snapshot_at) OVER (
               PARTITION BY library_id ORDER BY snapshot_at))) // 1000000 AS gap_seconds
    FROM (SELECT *, count(*) AS copies FROM snapshot_tracks GROUP BY ALL)
    GROUP BY library_id, snapshot_at)
SELECT *,
       if(gap_seconds IS NULL, NULL, greatest(floor(gap_seconds / 7200 + 0.5)::BIGINT - 1, 0))
           AS missed_polls,
       EXISTS (FROM snapshots n WHERE n.library_id = s.library_id
               AND n.snapshot_at > s.snapshot_at AND n.arrived_at < s.arrived_at) AS overtaken
FROM snapshots s
"""


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each library's plays that are recorded, to gauge chart reliability."""
    return recorded_share(read_tables(spark, data_dir))


HISTORY_COVERAGE_SQL = """
SELECT library_id, count(*) AS tracks, sum(counter)::BIGINT AS counted,
       sum(least(plays, counter))::BIGINT AS recorded,
       count(last_played) FILTER (plays = 0 OR last_played > latest_play) AS tracks_behind,
       recorded / nullif(counted, 0) AS coverage
FROM (SELECT library_id, track_id, last_played, greatest(play_count, 0) AS counter,
             count(play_id) AS plays, max(played_at) AS latest_play
      FROM track LEFT JOIN play USING (library_id, track_id)
      GROUP BY ALL)
GROUP BY library_id
"""


def track_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the external IDs that refer to the same song across re-adds, renames and duplicates."""
    tables = read_tables(spark, data_dir)
    return history.identity_chains(tables["snapshot_tracks"], tables.staged_tracks)


TRACK_IDENTITY_CHAINS_SQL = f"""
WITH RECURSIVE keyed AS (
    SELECT DISTINCT library_id, persistent_id, name, album, artist,
           {integer_sql("coalesce(track_number, '1')")} AS number
    FROM (FROM {MUSIC_ROWS_SQL} UNION ALL BY NAME FROM staged_tracks)
    WHERE persistent_id IS NOT NULL),
held AS (
    SELECT library_id, persistent_id,
           if(name IS NULL OR number IS NULL, persistent_id, min(persistent_id) OVER (
               PARTITION BY library_id, name, album, artist, number)) AS lowest
    FROM keyed),
links AS (
    SELECT library_id, persistent_id, lowest AS further FROM held
    UNION
    SELECT library_id, lowest, persistent_id FROM held),
reach AS (
    SELECT library_id, lowest AS persistent_id, lowest FROM held
    UNION
    SELECT library_id, further, lowest FROM reach JOIN links USING (library_id, persistent_id))
SELECT *, count(*) OVER (PARTITION BY library_id, chain_id) AS chain_size
FROM (SELECT library_id, persistent_id, min(lowest) AS chain_id FROM reach GROUP BY ALL)
"""
