"""Data quality audits for constraints that a database would enforce but file storage does not.

Each audit returns one row per violation: ``library_id``, ``table_name``, ``rule``, the invalid
row's id as ``row_key``, and one detail column. Valid tables produce no rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, struct, when

from tracklake.functions.tags import TYPED_TAGS, is_malformed
from tracklake.functions.times import timestamp_literal, format_timestamp
from tracklake.model import (
    EARLIEST_RELEASE_YEAR,
    LATEST_RELEASE_YEAR,
    MAX_ID_LENGTH,
    Tables,
)
from tracklake.operators.links import ARTIST_JOIN_KEY, TRACK_JOIN_KEY

_ROW_ID_COLUMNS = {
    "artist": "artist_id",
    "album": "album_id",
    "track": "track_id",
    "play": "play_id",
    "staged_tracks": "track_id",
}

# The keys that must be unique within a library, by table and rule.
UNIQUE_KEYS = {
    ("artist", "primary_key"): ["artist_id"],
    ("artist", "name"): ["artist_name"],
    ("album", "primary_key"): ["album_id"],
    ("album", "name_artist"): ["album_name", "artist_id"],
    ("track", "primary_key"): ["track_id"],
    ("track", "itunes_id"): ["itunes_id"],
    ("track", "natural_key"): ["track_name", "album_id", "artist_id", "track_number"],
    ("play", "primary_key"): ["play_id"],
    ("play", "track_instant"): ["track_id", "played_at"],
    ("staged_tracks", "persistent_id"): ["persistent_id"],
}

_REQUIRED_TAGS = ("name", "total_time", "persistent_id")

# Rule name -> (violation predicate, value to report).
Rules = dict[str, tuple[Column, Column]]


def column_violations(tables: Tables) -> DataFrame:
    """Find missing required values, malformed values and overlong ids, with the ``bad_value``."""
    staging_rules = {
        **{f"null_{tag}": (isnull(tag), col(tag)) for tag in _REQUIRED_TAGS},
        **{f"malformed_{tag}": (is_malformed(tag), col(tag)) for tag in TYPED_TAGS},
        **_id_length_rule("persistent_id"),
    }
    return _union(
        [
            _row_violations(tables, "staged_tracks", staging_rules),
            _row_violations(tables, "track", _id_length_rule("itunes_id")),
        ]
    )


def range_violations(tables: Tables, clock: datetime | None = None) -> DataFrame:
    """Find out-of-range release years, negative play counts and ``date_added`` after ``clock``."""
    rules = _range_rules(clock)
    return _union(_row_violations(tables, table, rules[table]) for table in rules)


def has_bad_value(table: str, clock: datetime | None = None) -> Column:
    """Return a predicate for ``album`` or ``track`` rows that violate a range or column rule."""
    rules = _range_rules(clock)[table] | (
        _id_length_rule("itunes_id") if table == "track" else {}
    )
    return reduce(or_, (predicate for predicate, _ in rules.values()))


def duplicate_keys(tables: Tables) -> DataFrame:
    """Find duplicate key values, with their row count (``copies``) and lowest row id."""

    def find_duplicates(table: str, rule: str) -> DataFrame:
        key = UNIQUE_KEYS[table, rule]
        key_counts = (
            tables[table]
            .filter(" AND ".join(f"{column} IS NOT NULL" for column in key))
            .groupBy("library_id", *key)
            .agg(
                expr(f"min({_ROW_ID_COLUMNS[table]}) AS lowest"),
                expr("count(*) AS copies"),
            )
        )
        return _format_violations(
            key_counts.filter("copies > 1"), table, f"'{rule}'", "copies", "lowest"
        )

    return _union(find_duplicates(table, rule) for table, rule in UNIQUE_KEYS)


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Find rows whose ``parent_id`` is missing from their library or belongs to another artist."""
    artist_violations = [
        _format_violations(
            tables[table].join(tables.artist, ARTIST_JOIN_KEY, "left_anti"),
            table,
            "'artist'",
            "artist_id AS parent_id",
        )
        for table in ("album", "track")
    ]
    album_artists = tables.album.selectExpr(
        "library_id", "album_id", "artist_id AS owner_id"
    )
    album_mismatches = tables.track.join(
        album_artists, ["library_id", "album_id"], "left"
    ).filter("NOT owner_id <=> artist_id")
    album_rule = "if(owner_id IS NULL, 'album', 'album_artist')"
    orphaned_plays = tables.play.filter("track_id IS NOT NULL").join(
        tables.track, TRACK_JOIN_KEY, "left_anti"
    )
    return _union(
        [
            *artist_violations,
            _format_violations(
                album_mismatches, "track", album_rule, "album_id AS parent_id"
            ),
            _format_violations(
                orphaned_plays, "play", "'track'", "track_id AS parent_id"
            ),
        ]
    )


def all_violations(tables: Tables, clock: datetime | None = None) -> DataFrame:
    """Combine all four audits into one report, with the ``audit`` name and a string ``detail``."""
    audits = {
        "columns": column_violations(tables),
        "unique": duplicate_keys(tables),
        "links": foreign_key_violations(tables),
        "ranges": range_violations(tables, clock),
    }
    return _union(
        rows.selectExpr(
            f"'{audit}' AS audit",
            *rows.columns[:-1],
            f"string({rows.columns[-1]}) AS detail",
        )
        for audit, rows in audits.items()
    )


def _id_length_rule(column: str) -> Rules:
    return {"long_id": (expr(f"char_length({column}) > {MAX_ID_LENGTH}"), col(column))}


def _range_rules(clock: datetime | None) -> dict[str, Rules]:
    out_of_range = (
        f"release_year NOT BETWEEN {EARLIEST_RELEASE_YEAR} AND {LATEST_RELEASE_YEAR}"
    )
    return {
        "album": {"release_year": (expr(out_of_range), expr("string(release_year)"))},
        "track": {
            "play_count": (expr("play_count < 0"), expr("string(play_count)")),
            "date_added": (
                col("date_added") > timestamp_literal(clock),
                format_timestamp("date_added"),
            ),
        },
    }


def _row_violations(tables: Tables, table: str, rules: Rules) -> DataFrame:
    """Check all ``rules`` in one scan."""
    violation_structs = [
        when(predicate, struct(expr(f"'{rule}' AS rule"), value.alias("bad_value")))
        for rule, (predicate, value) in rules.items()
    ]
    rows = tables[table].select(
        "library_id", _ROW_ID_COLUMNS[table], inline(array(*violation_structs))
    )
    return _format_violations(
        rows.filter("rule IS NOT NULL"), table, "rule", "bad_value"
    )


def _format_violations(
    rows: DataFrame,
    table: str,
    rule_expr: str,
    detail_expr: str,
    id_column: str | None = None,
) -> DataFrame:
    return rows.selectExpr(
        "library_id",
        f"'{table}' AS table_name",
        f"{rule_expr} AS rule",
        f"string({id_column or _ROW_ID_COLUMNS[table]}) AS row_key",
        detail_expr,
    )


def _union(reports: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)
