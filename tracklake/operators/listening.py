"""Per-library listening metrics: totals, sessions, track transitions and replay gaps.

No operator sorts a large library's entire play history. Plays are either pre-aggregated by track
or time slot, or partitioned into time buckets that are sorted independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lag,
    percentile_approx,
    struct,
)

from tracklake.functions.times import seconds_between, time_bucket
from tracklake.model import Tables
from tracklake.operators.joins import lookup
from tracklake.operators.links import ALBUM_JOIN_KEY, TRACK_JOIN_KEY, tracks_with_artist
from tracklake.operators.ranking import running_aggregate, top_rows
from tracklake.operators.skew import by_library_size, has_hot_group
from tracklake.sources.scratch import checkpoint, materialize

SESSION_GAP_SECONDS = 30 * 60
_GAPS_PER_TIME_BUCKET = 48
_PLAY_ORDER = ["played_at", "play_id"]


def listening_totals(tables: Tables) -> DataFrame:
    """Roll up plays, distinct tracks and listening time by library, year and artist."""
    tracks = tracks_with_artist(tables).join(tables.album, ALBUM_JOIN_KEY, "left_semi")
    first_year = F.min("year").over(Window.partitionBy(*TRACK_JOIN_KEY))
    grain = "elt(bit_count(grouping_id()) + 1, 'artist', 'year', 'library', 'all')"
    # Pre-aggregating to one row per track and year makes distinct track counts additive. In
    # multi-year totals, a track is counted only in its first year.
    return (
        tables.play.groupBy(*TRACK_JOIN_KEY, expr("year(played_at) AS year"))
        .count()
        .withColumn("is_first_year", col("year") == first_year)
        .join(tracks, TRACK_JOIN_KEY)
        .rollup("library_id", "year", "artist_name")
        .agg(
            expr(f"{grain} AS grain"),
            expr("sum(count) AS plays"),
            expr("if(grouping(year) = 0, count(*), count_if(is_first_year)) AS tracks"),
            expr("sum(count * length) AS listened_ms"),
        )
        .select(
            "grain",
            "library_id",
            "year",
            "artist_name",
            "plays",
            "tracks",
            "listened_ms",
        )
    )


def play_spans(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Compute ``started_at``, ``ended_at`` and ``plays`` per library and time ``slot``.

    Slots are ``gap_seconds`` long, so plays in one slot always share a session. The number of
    slots per day is bounded regardless of play volume.
    """
    return plays.groupBy(
        "library_id", time_bucket("played_at", gap_seconds).alias("slot")
    ).agg(
        expr("min(played_at) AS started_at"),
        expr("max(played_at) AS ended_at"),
        expr("count(*) AS plays"),
    )


def number_sessions(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add ``session_number``, shared by spans that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("library_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(
        f"coalesce(started_at - heard_until > INTERVAL {gap_seconds} SECONDS, true)"
    )
    return (
        spans.withColumn("heard_until", max_previous_end)
        .withColumn("session_number", count_if(is_new_session).over(window))
        .drop("heard_until")
    )


def describe_sessions(
    tables: Tables, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session. A gap longer than ``gap_seconds`` starts a new session."""

    def sessionize_by_play(plays: DataFrame, tracks: DataFrame) -> DataFrame:
        span_columns = dict.fromkeys(("started_at", "ended_at"), col("played_at"))
        track_plays = plays.join(tracks, TRACK_JOIN_KEY).withColumns(span_columns)
        return _session_totals(
            number_sessions(track_plays, gap_seconds), fits_in_task=True
        )

    def sessionize_by_slot(plays: DataFrame, tracks: DataFrame) -> DataFrame:
        track_plays = plays.join(tracks, TRACK_JOIN_KEY)
        slots = number_sessions(play_spans(track_plays, gap_seconds), gap_seconds)
        slots = materialize(slots.select("library_id", "slot", "session_number"))
        track_plays = track_plays.withColumn(
            "slot", time_bucket("played_at", gap_seconds)
        )
        return _session_totals(
            lookup(track_plays, slots, ["library_id", "slot"]), fits_in_task=False
        )

    tracks = tables.track.select(*TRACK_JOIN_KEY, "artist_id", "itunes_id")
    return by_library_size(
        [tables.play, tracks],
        sized_by=tables.play,
        small=sessionize_by_play,
        large=sessionize_by_slot,
    )


def transition_counts(
    tables: Tables,
    track_columns: Sequence[str] = ("track_id",),
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Count the direct ``transitions`` from each track to a different track within a session.

    ``track_columns`` are kept for both tracks, prefixed with ``next_`` for the second.
    """
    track_plays = tables.play.join(
        tables.track.select("library_id", *track_columns), TRACK_JOIN_KEY
    ).select(
        "library_id", "played_at", "play_id", struct(*track_columns).alias("track")
    )
    bucket_seconds = _GAPS_PER_TIME_BUCKET * gap_seconds
    bucketed_plays = tables.play.withColumn(
        "stretch", time_bucket("played_at", bucket_seconds)
    )
    if has_hot_group(bucketed_plays, ["stretch", "library_id"]):
        play = struct(*_PLAY_ORDER, "track")
        play_pairs = running_aggregate(
            track_plays, ["library_id"], _PLAY_ORDER, "before", F.max, play, hot=True
        )
    else:
        play_pairs = _with_previous_play(track_plays, gap_seconds)
    return (
        play_pairs.filter("before.track.track_id <> track.track_id")
        .filter(f"played_at - before.played_at <= INTERVAL {gap_seconds} SECONDS")
        .selectExpr(
            "library_id",
            "before.track.*",
            *(f"track.{c} AS next_{c}" for c in track_columns),
        )
        .groupBy(
            *track_columns,
            "library_id",
            *(f"next_{column}" for column in track_columns),
        )
        .agg(expr("count(*) AS transitions"))
    )


def top_next_tracks(tables: Tables, limit: int = 3) -> DataFrame:
    """Return each track's most frequent next tracks and their ``share`` of its transitions."""
    counts = checkpoint(transition_counts(tables, ["track_id", "itunes_id"]))
    outgoing = counts.groupBy(*TRACK_JOIN_KEY).agg(expr("sum(transitions) AS outgoing"))
    top_transitions = top_rows(
        counts, TRACK_JOIN_KEY, [desc("transitions"), "next_itunes_id"], limit
    )
    return top_transitions.join(outgoing, TRACK_JOIN_KEY).selectExpr(
        "library_id",
        "itunes_id",
        "row_number",
        "next_itunes_id",
        "transitions",
        "transitions / outgoing AS share",
    )


def replay_gap_quantiles(plays: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Return each library's count and approximate p10/p50/p90 of gaps between plays of a track."""
    track_plays = plays.filter("track_id IS NOT NULL").select(
        *TRACK_JOIN_KEY, "played_at"
    )
    is_skewed = has_hot_group(track_plays, TRACK_JOIN_KEY)
    if is_skewed:
        track_plays = track_plays.distinct()
    play_pairs = running_aggregate(
        track_plays,
        TRACK_JOIN_KEY,
        ["played_at"],
        "before",
        F.max,
        col("played_at"),
        is_skewed,
    )
    gap = seconds_between("before", "played_at")
    quantiles = percentile_approx(gap, [0.1, 0.5, 0.9], int(1 / relative_error))
    return (
        play_pairs.filter("before < played_at")
        .groupBy("library_id")
        .agg(expr("count(*) AS gaps"), quantiles.alias("quantiles"))
        .selectExpr(
            "library_id",
            "gaps",
            "quantiles[0] AS p10_seconds",
            "quantiles[1] AS p50_seconds",
            "quantiles[2] AS p90_seconds",
        )
    )


def _with_previous_play(plays: DataFrame, gap_seconds: int) -> DataFrame:
    """Add the previous play as ``before``, guaranteed only if it is within ``gap_seconds``.

    Plays are partitioned into time buckets of about a day that are sorted independently. Plays in
    a bucket's last slot are replicated to the next bucket, so its first play can look back at them.
    """
    window = Window.partitionBy("stretch", "library_id").orderBy(*_PLAY_ORDER)
    bucket_offsets = (
        f"if((slot + 1) % {_GAPS_PER_TIME_BUCKET} = 0, array(0, 1), array(0))"
    )
    return (
        plays.withColumn("slot", time_bucket("played_at", gap_seconds))
        .withColumn("lent", explode(expr(bucket_offsets)))
        .withColumn("stretch", expr(f"slot div {_GAPS_PER_TIME_BUCKET} + lent"))
        .withColumn("before", lag(struct("played_at", "track")).over(window))
        .filter("lent = 0")
    )


def _session_totals(plays: DataFrame, fits_in_task: bool) -> DataFrame:
    """Aggregate plays per session.

    ``collect_set`` is faster than ``count(DISTINCT)``, but only safe for small sessions.
    """
    count_distinct_sql = (
        "bigint(size(collect_set({})))" if fits_in_task else "count(DISTINCT {})"
    )
    return plays.groupBy("library_id", "session_number").agg(
        expr("min(played_at) AS started_at"),
        expr("max(played_at) AS ended_at"),
        expr("count(*) AS plays"),
        expr(count_distinct_sql.format("track_id")).alias("tracks"),
        expr(count_distinct_sql.format("artist_id")).alias("artists"),
        expr("min_by(itunes_id, struct(played_at, play_id)) AS opening_itunes_id"),
    )
