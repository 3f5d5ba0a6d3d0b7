"""Derive track history, which the warehouse does not retain, from successive library snapshots.

Tracks are identified by ``persistent_id``. Each window partition holds at most one row per poll
(12 per day), regardless of library size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, struct, when

from tracklake.functions.tags import tag_value
from tracklake.model import KNOWN_COLUMNS
from tracklake.operators.graphs import fingerprint, linked_groups
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import first_rows
from tracklake.operators.skew import has_hot_group
from tracklake.operators.staging import music_rows
from tracklake.sources.scratch import ScratchSpace, checkpoint, materialize

VERSIONED_TAGS = ("name", "artist", "album", "track_number", "year", "loved")

_SNAPSHOT_KEY = ["library_id", "snapshot_at"]
_TRACK_COLUMNS = ["library_id", "persistent_id"]
_TRACK_KEY = ["persistent_id", "library_id"]


def snapshot_calendar(rows: DataFrame) -> DataFrame:
    """List every snapshot, even without music, with its library's ``previous_at`` and ``next_at``."""
    library_window = Window.partitionBy("library_id").orderBy("snapshot_at")
    window_cols = {
        "previous_at": lag("snapshot_at").over(library_window),
        "next_at": lead("snapshot_at").over(library_window),
    }
    return materialize(rows.select(*_SNAPSHOT_KEY).distinct().withColumns(window_cols))


def track_observations(rows: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Deduplicate music rows by snapshot and persistent id, keeping the lowest ``track_id`` string.

    This normally shares a shuffle with the downstream per-track windows. Rows are deduplicated
    ahead of that shuffle only if an id is heavily skewed.
    """
    rows_with_id = rows.filter("persistent_id IS NOT NULL")
    observations = music_rows(rows_with_id).select(
        *_TRACK_COLUMNS, "snapshot_at", "track_id", *tags
    )
    if has_hot_group(rows_with_id, _TRACK_KEY):
        return first_rows(
            observations, [*_TRACK_KEY, "snapshot_at"], ["track_id"]
        ).drop("track_id")
    track_window = Window.partitionBy(*_TRACK_KEY).orderBy("snapshot_at", "track_id")
    return (
        observations.withColumn("row_before_at", lag("snapshot_at").over(track_window))
        .filter("NOT row_before_at <=> snapshot_at")
        .drop("track_id", "row_before_at")
    )


def change_feed(rows: DataFrame) -> DataFrame:
    """Return the tracks ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
    tags = sorted(set(KNOWN_COLUMNS) - {"track_id", "persistent_id"})
    changed_tags_sql = ", ".join(
        f"if(`{tag}` <=> earlier.`{tag}`, NULL, '{tag}')" for tag in tags
    )
    diffs = (
        track_observations(rows, tags)
        .withColumns(
            {
                "earlier": lag(struct("snapshot_at", *tags)).over(
                    _track_history_window()
                ),
                "seen_again_at": lead("snapshot_at").over(_track_history_window()),
            }
        )
        .selectExpr(
            *_TRACK_COLUMNS,
            "snapshot_at",
            "earlier.snapshot_at AS seen_before_at",
            "seen_again_at",
            f"concat_ws(',', {changed_tags_sql}) AS differing",
        )
    )
    # An observation emits up to two events: an add or change in its snapshot, and a removal in the next.
    return (
        lookup(diffs, snapshot_calendar(rows), _SNAPSHOT_KEY)
        .selectExpr(
            *_TRACK_COLUMNS,
            """stack(2,
                snapshot_at, previous_at,
                CASE WHEN NOT seen_before_at <=> previous_at THEN 'added'
                     WHEN previous_at IS NOT NULL AND differing <> '' THEN 'changed' END,
                if(seen_before_at = previous_at, differing, ''),
                next_at, snapshot_at, if(seen_again_at <=> next_at, NULL, 'removed'), ''
            ) AS (snapshot_at, previous_at, change_kind, changed_columns)""",
        )
        .filter("change_kind IS NOT NULL")
        .select(
            *_SNAPSHOT_KEY,
            "persistent_id",
            "previous_at",
            "change_kind",
            "changed_columns",
        )
    )


def tag_versions(rows: DataFrame, tags: Sequence[str] = VERSIONED_TAGS) -> DataFrame:
    """Build each track's SCD Type 2 history: one row per run of consecutive snapshots with equal tags."""
    previous = lag(struct("snapshot_at", *tags)).over(_track_history_window())
    expected_previous = struct(expr("previous_at AS snapshot_at"), *tags)
    starts_at = when(~previous.eqNullSafe(expected_previous), col("snapshot_at"))
    return (
        lookup(track_observations(rows, tags), snapshot_calendar(rows), _SNAPSHOT_KEY)
        .withColumn("starts_at", starts_at)
        .withColumn("valid_from", F.max("starts_at").over(_track_history_window()))
        .groupBy(*_TRACK_COLUMNS, "valid_from", *tags)
        .agg(
            expr("max_by(next_at, snapshot_at) AS valid_to"),
            expr("count(*) AS snapshots"),
        )
        .select(*_TRACK_COLUMNS, "valid_from", "valid_to", "snapshots", *tags)
    )


def unrecorded_listens(rows: DataFrame) -> DataFrame:
    """Reconcile play count increases with new last-played timestamps for each snapshot."""
    parsed = (
        track_observations(rows, ["play_count", "play_date_utc"])
        .withColumns(
            {
                "counter": tag_value("play_count"),
                "played_at": tag_value("play_date_utc"),
            }
        )
        .filter(
            "counter IS NOT NULL AND (play_date_utc IS NULL OR played_at IS NOT NULL)"
        )
    )
    return (
        parsed.withColumns(
            {
                "rise": col("counter").cast("bigint")
                - lag("counter").over(_track_history_window()),
                "played_before": lag("played_at").over(_track_history_window()),
            }
        )
        .filter("rise IS NOT NULL")
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            expr("count(*) AS pairs"),
            expr("sum(greatest(rise, 0)) AS listens"),
            expr(
                "count(nullif(played_at, played_before)) FILTER (WHERE rise > 0) AS recorded"
            ),
            expr("count_if(rise < 0) AS resets"),
        )
        .withColumn("missed", expr("listens - recorded"))
        .select(*_SNAPSHOT_KEY, "pairs", "listens", "recorded", "missed", "resets")
    )


def identity_chains(rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Group a library's persistent ids that ever shared a natural key into connected components.

    ``chain_id`` is the lowest id in the component and ``chain_size`` is its number of ids.
    """
    columns = [*_TRACK_COLUMNS, "name", "album", "artist", "track_number"]
    has_key = expr("name IS NOT NULL AND number IS NOT NULL")
    key = when(has_key, fingerprint("name", "album", "artist", "number"))
    track_keys = (
        music_rows(rows)
        .select(*columns)
        .union(staged.select(*columns))
        .filter("persistent_id IS NOT NULL")
        .withColumn("number", tag_value("track_number"))
        .select(*_TRACK_COLUMNS, key.alias("key"))
        .distinct()
    )
    with ScratchSpace(rows.sparkSession) as scratch:
        components = linked_groups(
            scratch.save(track_keys), "persistent_id", scratch, ["library_id"]
        )
        components = checkpoint(components)
    non_root_counts = materialize(
        components.filter("persistent_id <> root").groupBy("library_id", "root").count()
    )
    return lookup(
        components, non_root_counts, ["library_id", "root"], "left"
    ).selectExpr(
        *_TRACK_COLUMNS, "root AS chain_id", "coalesce(count, 0) + 1 AS chain_size"
    )


def _track_history_window() -> WindowSpec:
    return Window.partitionBy(*_TRACK_KEY).orderBy("snapshot_at")
