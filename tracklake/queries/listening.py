"""Queries on each library's listening activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import listening
from tracklake.operators.links import enriched_plays
from tracklake.operators.radio import radio_scores
from tracklake.queries.charts import JOINED_PLAYS_SQL
from tracklake.sources.scratch import new_scratch_folder
from tracklake.sources.tables import read_table, read_tables, write_by_month

_TRANSITIONS_SQL = """
transitions AS (
    SELECT library_id, itunes_id, next_itunes_id, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY library_id, itunes_id) AS share
    FROM (SELECT library_id, itunes_id, lead(itunes_id) OVER heard AS next_itunes_id,
                 lead(played_at) OVER heard - played_at AS gap
          FROM play JOIN track USING (library_id, track_id)
          WINDOW heard AS (PARTITION BY library_id ORDER BY played_at, play_id))
    WHERE next_itunes_id <> itunes_id AND gap <= INTERVAL 30 MINUTE
    GROUP BY library_id, itunes_id, next_itunes_id)"""


def numbered_sessions_sql(plays_sql: str) -> str:
    return f"""(
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE) OVER (
               PARTITION BY library_id ORDER BY played_at, play_id) AS session_number
    FROM (SELECT *, played_at - lag(played_at) OVER (
                     PARTITION BY library_id ORDER BY played_at, play_id) AS gap
          FROM {plays_sql}))"""


def enrich_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the denormalised play history, partitioned by month, and read it back."""
    out_dir = out_dir or f"{new_scratch_folder(spark, 'plays').uri}/enriched"
    return write_by_month(enriched_plays(read_tables(spark, data_dir)), out_dir)


ENRICH_PLAYS_SQL = f"""
SELECT play_id, library_id, played_at, year, month, itunes_id, track_name, length, artist_name,
       album_name, release_year
FROM {JOINED_PLAYS_SQL}
"""


def listening_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening totals by library, year and artist, with subtotals at every level."""
    return listening.listening_totals(read_tables(spark, data_dir))


LISTENING_ROLLUP_SQL = f"""
SELECT CASE grouping(library_id, year, artist_name)
           WHEN 0 THEN 'artist' WHEN 1 THEN 'year' WHEN 3 THEN 'library' ELSE 'all' END AS grain,
       library_id, year, artist_name, count(*) AS plays, count(DISTINCT track_id) AS tracks,
       sum(length)::BIGINT AS listened_ms
FROM {JOINED_PLAYS_SQL}
GROUP BY ROLLUP (library_id, year, artist_name)
HAVING count(*) > 0
"""


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each library's listening sessions, using a 30-minute inactivity gap."""
    return listening.describe_sessions(read_tables(spark, data_dir))


LISTENING_SESSIONS_SQL = f"""
SELECT library_id, session_number, min(played_at) AS started_at, max(played_at) AS ended_at,
       count(*) AS plays, count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists,
       first(itunes_id ORDER BY played_at, play_id) AS opening_itunes_id
FROM {numbered_sessions_sql("play JOIN track USING (library_id, track_id)")}
GROUP BY library_id, session_number
"""


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tracks most often played immediately after each track."""
    return listening.top_next_tracks(read_tables(spark, data_dir))


TRACK_TRANSITIONS_SQL = f"""
WITH {_TRANSITIONS_SQL}
SELECT library_id, itunes_id,
       row_number() OVER (PARTITION BY library_id, itunes_id
                          ORDER BY transitions DESC, next_itunes_id) AS row_number,
       next_itunes_id, transitions, share
FROM transitions
QUALIFY row_number <= 3
"""


def track_radio_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's radio score: personalised PageRank seeded with the loved tracks."""
    return radio_scores(read_tables(spark, data_dir))


TRACK_RADIO_SCORES_SQL = f"""
WITH RECURSIVE {_TRANSITIONS_SQL},
nodes AS (
    SELECT library_id, itunes_id, base::INT / sum(base::INT) OVER (PARTITION BY library_id) AS b,
           (library_id, itunes_id) NOT IN (SELECT (library_id, itunes_id) FROM transitions) AS dead
    FROM (SELECT *, loved OR NOT bool_or(loved) OVER (PARTITION BY library_id) AS base FROM track)),
walk AS (
    SELECT *, 0 AS step, b AS score FROM nodes
    UNION ALL
    SELECT library_id, itunes_id, b, dead, step + 1,
           0.15 * b + 0.85 * (coalesce(inflow, 0)
                              + b * sum(if(dead, score, 0)) OVER (PARTITION BY library_id))
    FROM walk
    LEFT JOIN (SELECT library_id, next_itunes_id AS itunes_id, sum(score * share) AS inflow
               FROM walk JOIN transitions USING (library_id, itunes_id)
               GROUP BY library_id, next_itunes_id) USING (library_id, itunes_id)
    WHERE step < 20)
SELECT library_id, itunes_id, score FROM walk WHERE step = 20
"""


def approx_replay_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate replay gap quantiles per library, which indicate how often to poll it."""
    return listening.replay_gap_quantiles(read_table(spark, data_dir, "play"))
