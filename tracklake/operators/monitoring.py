"""Monitor late, duplicate, unreadable and missing snapshots, and their effect on play coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lead

from tracklake.functions.tags import is_music
from tracklake.functions.times import seconds_between
from tracklake.model import Tables
from tracklake.operators.joins import lookup
from tracklake.operators.links import with_play_totals
from tracklake.operators.ranking import running_aggregate
from tracklake.sources.scratch import checkpoint


def file_arrivals(parsed: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Classify each parsed file by comparing its snapshot time with its library's latest so far."""
    files = checkpoint(
        parsed.groupBy("file_id", "library_id", "received_at", "snapshot_at").agg(
            expr("count(track_key) AS tracks"),
            count_if(is_music()).alias("music_tracks"),
        )
    )
    arrival_order = ["received_at", "file_id"]
    return (
        running_aggregate(
            files,
            ["library_id"],
            arrival_order,
            "sent_before",
            F.max,
            col("snapshot_at"),
        )
        .transform(lookup, watermarks, "library_id", "left")
        .selectExpr(
            "file_id",
            "library_id",
            "snapshot_at",
            """CASE WHEN snapshot_at IS NULL THEN 'unreadable'
                    WHEN snapshot_at < greatest(mark, sent_before) THEN 'late'
                    WHEN snapshot_at = greatest(mark, sent_before) THEN 'repeat'
                    ELSE 'new' END AS status""",
            "if(snapshot_at IS NULL, NULL, tracks) AS tracks",
            "if(snapshot_at IS NULL, NULL, music_tracks) AS music_tracks",
        )
    )


def poll_history(rows: DataFrame, poll_seconds: int = 7200) -> DataFrame:
    """Report each snapshot's size, duplicate count, preceding missed polls and late arrival flag.

    The windows process one row per poll (12 a day), regardless of how many tracks a library has.
    """
    snapshots = rows.groupBy("library_id", "snapshot_at").agg(
        expr("count(DISTINCT track_id) AS track_rows"),
        expr("count(*) - count(DISTINCT track_id) AS repeated_rows"),
        expr("min(received_at) AS arrived_at"),
    )
    newest_first = Window.partitionBy("library_id").orderBy(desc("snapshot_at"))
    elapsed_polls = f"(2 * gap_seconds + {poll_seconds}) div {2 * poll_seconds}"
    return (
        snapshots.withColumns(
            {
                "previous_at": lead("snapshot_at").over(newest_first),
                "first_arrival_since": F.min("arrived_at").over(newest_first),
            }
        )
        .withColumn("gap_seconds", seconds_between("previous_at", "snapshot_at"))
        .selectExpr(
            *snapshots.columns,
            "gap_seconds",
            f"if(gap_seconds IS NULL, NULL, greatest({elapsed_polls} - 1, 0)) AS missed_polls",
            "first_arrival_since < arrived_at AS overtaken",
        )
    )


def recorded_share(tables: Tables) -> DataFrame:
    """Compare each library's ``recorded`` play history with the plays its player ``counted``.

    A track's recorded plays are capped at its play counter, since counters can be reset.
    ``tracks_behind`` counts tracks last played after their latest recorded play. ``coverage`` is
    null when ``counted`` is zero.
    """
    is_behind = "coalesce(last_played > latest_play, last_played IS NOT NULL)"
    return (
        with_play_totals(tables.track, tables.play)
        .withColumn("counter", expr("greatest(play_count, 0)"))
        .groupBy("library_id")
        .agg(
            expr("count(*) AS tracks"),
            expr("sum(counter) AS counted"),
            expr("sum(least(plays, counter)) AS recorded"),
            expr(f"count_if({is_behind}) AS tracks_behind"),
        )
        .withColumn("coverage", expr("try_divide(recorded, counted)"))
    )
