"""Parse a player's string tags: classify tracks as music or non-music, and cast tag values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, lower, replace

# Substring of a URL-encoded location that identifies the player's audiobook folder.
AUDIOBOOK_FOLDER = "iTunes%20Media/Audiobooks"

# Conditions that mark a row as non-music, in priority order. None of them evaluates to null.
_NON_MUSIC_CONDITIONS = {
    "podcast": "podcast <=> 'true'",
    "music_video": "music_video IS NOT NULL",
    "no_artist": "artist IS NULL",
    "no_album": "album IS NULL",
    "no_year": "year IS NULL",
    "audiobook": f"location IS NOT NULL AND contains(location, '{AUDIOBOOK_FOLDER}')",
}


class TypedTag(NamedTuple):
    name: str
    sql_type: str
    default: str = "NULL"


# String columns to cast, mapped to their warehouse name, SQL type and default for nulls.
TYPED_TAGS = {
    "total_time": TypedTag("length", "bigint"),
    "year": TypedTag("year", "int"),
    "play_count": TypedTag("play_count", "int", "0"),
    "track_number": TypedTag("track_number", "int", "1"),
    "bpm": TypedTag("bpm", "int"),
    "play_date_utc": TypedTag("last_played", "timestamp_ntz"),
    "date_added": TypedTag("date_added", "timestamp_ntz"),
    "loved": TypedTag("loved", "boolean", "false"),
}

# Stricter than Spark's casts, which accept padding, plus signs, partial dates and words like 'yes'.
_PATTERNS_BY_SQL_TYPE = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "boolean": "(?:true|false)",
}


def is_music() -> Column:
    return expr(
        " AND ".join(f"NOT ({cond})" for cond in _NON_MUSIC_CONDITIONS.values())
    )


def classify_track() -> Column:
    """Return the first matching non-music reason, or ``music`` if none matches."""
    cases = " ".join(
        f"WHEN {cond} THEN '{reason}'" for reason, cond in _NON_MUSIC_CONDITIONS.items()
    )
    return expr(f"CASE {cases} ELSE 'music' END")


def strict_cast(column: str, sql_type: str) -> Column:
    """Cast a string column to ``sql_type``, returning null for malformed values."""
    return expr(_strict_cast_sql(column, sql_type, "NULL"))


def tag_value(column: str) -> Column:
    """Parse a typed tag, returning its default for null input and null for malformed input."""
    return expr(_tag_value_sql(column))


def is_malformed(column: str) -> Column:
    return expr(_is_malformed_sql(column))


def column_name(tag_name: Column) -> Column:
    """Convert a tag name to its column name, e.g. ``Play Date UTC`` to ``play_date_utc``."""
    return replace(lower(tag_name), lit(" "), lit("_"))


def _strict_cast_sql(column: str, sql_type: str, default: str) -> str:
    return (
        f"CASE WHEN {column} IS NULL THEN {default} "
        rf"WHEN {column} RLIKE r'\A{_PATTERNS_BY_SQL_TYPE[sql_type]}\z' "
        f"THEN try_cast({column} AS {sql_type}) END"
    )


def _tag_value_sql(column: str) -> str:
    tag = TYPED_TAGS[column]
    return _strict_cast_sql(column, tag.sql_type, tag.default)


def _is_malformed_sql(column: str) -> str:
    return f"{column} IS NOT NULL AND {_tag_value_sql(column)} IS NULL"
