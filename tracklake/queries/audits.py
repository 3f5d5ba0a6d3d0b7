"""Data quality checks and repair for the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import quality
from tracklake.plans.repair import repair_into
from tracklake.queries.staging import integer_sql, time_sql
from tracklake.queries.workspace import CLOCK, new_warehouse
from tracklake.sources.tables import read_tables, table_path


def _violations_sql(detail_column: str, rules: list[tuple[str, str, str, str]]) -> str:
    """Build SQL for rules given as (table, rule name, reported value, violation predicate)."""
    return "\nUNION ALL\n".join(
        f"SELECT library_id, '{table}' AS table_name, '{rule}' AS rule, "
        f"{table.replace('staged_tracks', 'track')}_id::VARCHAR AS row_key, {value} AS {detail_column} "
        f"FROM {table} t WHERE {predicate}"
        for table, rule, value, predicate in rules
    )


def _has_parent_sql(parent: str, condition: str = "true") -> str:
    return (
        f"EXISTS (FROM {parent} p WHERE p.library_id = t.library_id "
        f"AND p.{parent}_id = t.{parent}_id AND {condition})"
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values, malformed values and overlong ids in staging and tracks."""
    return quality.column_violations(read_tables(spark, data_dir))


_PARSED_VALUE_SQL = {
    "total_time": integer_sql("total_time", "BIGINT"),
    **{tag: integer_sql(tag) for tag in ("year", "play_count", "track_number", "bpm")},
    **{tag: time_sql(tag) for tag in ("play_date_utc", "date_added")},
    "loved": "if(loved IN ('true', 'false'), loved, NULL)",
}

CHECK_COLUMNS_SQL = _violations_sql(
    "bad_value",
    [
        ("staged_tracks", "null_name", "NULL", "name IS NULL"),
        ("staged_tracks", "null_total_time", "NULL", "total_time IS NULL"),
        ("staged_tracks", "null_persistent_id", "NULL", "persistent_id IS NULL"),
        *(
            (
                "staged_tracks",
                f"malformed_{tag}",
                tag,
                f"{tag} IS NOT NULL AND {value} IS NULL",
            )
            for tag, value in _PARSED_VALUE_SQL.items()
        ),
        ("staged_tracks", "long_id", "persistent_id", "length(persistent_id) > 16"),
        ("track", "long_id", "itunes_id", "length(itunes_id) > 16"),
    ],
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary and unique keys within each library."""
    return quality.duplicate_keys(read_tables(spark, data_dir))


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT library_id, '{table}' AS table_name, '{rule}' AS rule, "
    f"min({table.replace('staged_tracks', 'track')}_id)::VARCHAR AS row_key, count(*) AS copies "
    f"FROM {table} WHERE {key.split(',')[0]} IS NOT NULL "
    f"GROUP BY library_id, {key} HAVING count(*) > 1"
    for table, rule, key in [
        ("artist", "primary_key", "artist_id"),
        ("artist", "name", "artist_name"),
        ("album", "primary_key", "album_id"),
        ("album", "name_artist", "album_name, artist_id"),
        ("track", "primary_key", "track_id"),
        ("track", "itunes_id", "itunes_id"),
        ("track", "natural_key", "track_name, album_id, artist_id, track_number"),
        ("play", "primary_key", "play_id"),
        ("play", "track_instant", "track_id, played_at"),
        ("staged_tracks", "persistent_id", "persistent_id"),
    ]
)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations: albums, tracks and plays whose parent row is missing."""
    return quality.foreign_key_violations(read_tables(spark, data_dir))


CHECK_REFERENCES_SQL = _violations_sql(
    "parent_id",
    [
        ("album", "artist", "artist_id", f"NOT {_has_parent_sql('artist')}"),
        ("track", "artist", "artist_id", f"NOT {_has_parent_sql('artist')}"),
        ("track", "album", "album_id", f"NOT {_has_parent_sql('album')}"),
        (
            "track",
            "album_artist",
            "album_id",
            _has_parent_sql("album", "p.artist_id <> t.artist_id"),
        ),
        (
            "play",
            "track",
            "track_id",
            f"track_id IS NOT NULL AND NOT {_has_parent_sql('track')}",
        ),
    ],
)


def check_ranges(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Find out-of-range release years, play counts and ``date_added`` values."""
    return quality.range_violations(read_tables(spark, data_dir), clock)


CHECK_RANGES_SQL = _violations_sql(
    "bad_value",
    [
        (
            "album",
            "release_year",
            "release_year::TEXT",
            "release_year NOT BETWEEN 1900 AND 2050",
        ),
        ("track", "play_count", "play_count::VARCHAR", "play_count < 0"),
        (
            "track",
            "date_added",
            "strftime(date_added, '%Y-%m-%d %H:%M:%S')",
            "date_added > TIMESTAMP '2019-06-01'",
        ),
    ],
)


def repair_warehouse(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Repair the tables into a new warehouse, and report each quarantined or modified row."""
    target = new_warehouse(spark, table_path(data_dir, "track"))
    return repair_into(target, read_tables(spark, data_dir), clock).actions


REPAIR_WAREHOUSE_SQL = """
WITH albums AS (
    SELECT *, CASE WHEN release_year NOT BETWEEN 1900 AND 2050 THEN 'bad_value'
                   WHEN artist_name IS NULL THEN 'orphan' END AS action
    FROM album LEFT JOIN artist USING (library_id, artist_id)),
checked AS (
    SELECT *, CASE WHEN play_count < 0 OR date_added > TIMESTAMP '2019-06-01'
                        OR length(itunes_id) > 16 THEN 'bad_value'
                   WHEN album_name IS NULL THEN 'orphan' END AS set_aside
    FROM track LEFT JOIN (FROM albums WHERE action IS NULL)
        USING (library_id, album_id, artist_id)),
tracks AS (
    SELECT library_id, track_id, first(track_id) OVER (
               PARTITION BY library_id, track_name, album_name, artist_name, track_number
               ORDER BY play_count DESC, itunes_id, track_id) AS heir
    FROM checked WHERE set_aside IS NULL),
plays AS (
    SELECT *, min(play_id) OVER (PARTITION BY library_id, heir, played_at) AS first_id
    FROM play LEFT JOIN tracks USING (library_id, track_id) WHERE track_id IS NOT NULL)
SELECT 'album' AS table_name, album_id AS row_id, library_id, action, NULL::BIGINT AS kept_id
FROM albums WHERE action IS NOT NULL
UNION ALL SELECT 'track', track_id, library_id, set_aside, NULL FROM checked WHERE set_aside NOTNULL
UNION ALL SELECT 'track', track_id, library_id, 'merged', heir FROM tracks WHERE heir <> track_id
UNION ALL SELECT 'play', play_id, library_id, 'orphan', NULL FROM plays WHERE heir IS NULL
UNION ALL SELECT 'play', play_id, library_id, 'merged', first_id
FROM plays WHERE heir IS NOT NULL AND play_id > first_id
UNION ALL SELECT 'play', play_id, library_id, 'moved', heir
FROM plays WHERE heir <> track_id AND play_id = first_id
"""
