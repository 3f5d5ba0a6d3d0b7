"""Staging transforms that filter, cast and pivot a player's sparse, string-typed track rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_union,
    bit_get,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    transform,
)

from tracklake.functions.tags import TYPED_TAGS, column_name, is_music, tag_value
from tracklake.model import KNOWN_COLUMNS

SNAPSHOT_ROW_KEY = ("library_id", "snapshot_at", "track_id")


def music_rows(df: DataFrame) -> DataFrame:
    """Drop podcasts, videos, audiobooks and files that lack an artist, album or year."""
    return df.filter(is_music())


def typed_music(df: DataFrame, key_cols: Sequence[str] = SNAPSHOT_ROW_KEY) -> DataFrame:
    """Return the music rows with warehouse column names and types, retaining ``key_cols``.

    ``malformed`` lists the columns that failed to parse. Rows are not deduplicated.
    """
    typed = music_rows(df).select(
        *key_cols,
        expr("persistent_id AS itunes_id"),
        expr("name AS track_name"),
        expr("artist AS artist_name"),
        expr("album AS album_name"),
        *(tag_value(column).alias(tag.name) for column, tag in TYPED_TAGS.items()),
        *(expr(f"{column} IS NOT NULL AS has_{column}") for column in TYPED_TAGS),
    )
    malformed_exprs = ", ".join(
        f"if(has_{column} AND {tag.name} IS NULL, '{column}', NULL)"
        for column, tag in sorted(TYPED_TAGS.items())
    )
    output_cols = typed.columns[: -len(TYPED_TAGS)]
    return typed.selectExpr(
        *output_cols, f"concat_ws(',', {malformed_exprs}) AS malformed"
    )


def column_usage(df: DataFrame) -> DataFrame:
    """Return the music row count, snapshot count and first-seen time per library and column.

    Most rows in a snapshot share a few key sets, so rows are aggregated by key set first and only
    the sets are exploded.
    """
    presence_mask = " + ".join(
        f"if(`{column}` IS NULL, 0, {1 << bit})"
        for bit, column in enumerate(KNOWN_COLUMNS)
    )
    known_cols = F.filter(
        lit(list(KNOWN_COLUMNS)), lambda _, bit: bit_get("present", bit) == 1
    )
    extra_cols = transform(array_compact("tag_names"), column_name)
    key_sets = (
        music_rows(df)
        .selectExpr(
            *SNAPSHOT_ROW_KEY,
            f"{presence_mask} AS present",
            "other_tags.tag_name AS tag_names",
        )
        .distinct()
        .groupBy("library_id", "snapshot_at", "present", "tag_names")
        .count()
    )
    exploded_names = explode(array_union(known_cols, coalesce(extra_cols, array())))
    return (
        key_sets.withColumn("column_name", exploded_names)
        .groupBy("library_id", "column_name")
        .agg(
            expr("sum(count) AS track_rows"),
            expr("count(DISTINCT snapshot_at) AS snapshots"),
            expr("min(snapshot_at) AS first_seen_at"),
        )
    )


def pivot_other_tags(df: DataFrame) -> DataFrame:
    """Pivot ``other_tags`` into one string column per distinct key in ``df``.

    Underscores are appended to column names that are empty or collide case-insensitively.
    """
    tag_names = (
        df.selectExpr("explode(other_tags.tag_name) AS tag_name").dropna().distinct()
    )
    keys = tag_names.select(column_name(col("tag_name"))).distinct()
    base_cols = df.drop("other_tags").columns
    used_names = {name.upper() for name in ("", *base_cols)}
    extra_cols = []
    for (key,) in sorted(keys.collect()):
        name = key
        while name.upper() in used_names:
            name += "_"
        used_names.add(name.upper())
        position = array_position("tag_keys", key).cast("int")
        extra_cols.append(get("tag_values", position - 1).alias(name))
    tags = {
        "tag_keys": transform("other_tags.tag_name", column_name),
        "tag_values": col("other_tags.tag_value"),
    }
    return df.withColumns(tags).select(*base_cols, *extra_cols)
