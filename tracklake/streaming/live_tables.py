"""Streaming jobs that update tables incrementally, accepting out-of-order and arbitrarily late rows.

Each job requires a ``TableStore`` with the table specs defined above it. A micro-batch recomputes
only the affected libraries, months or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, month, year
from pyspark.sql.streaming import StreamingQuery

from tracklake.functions.periods import PLAY_PERIOD, PLAY_PERIOD_SQL, prune_to_months
from tracklake.model import KNOWN_COLUMNS, SCHEMAS, Tables
from tracklake.operators import charts, listening
from tracklake.operators.charts import MONTH, ChartRules
from tracklake.operators.joins import lookup
from tracklake.operators.links import TRACK_JOIN_KEY
from tracklake.operators.staging import music_rows
from tracklake.sources.scratch import ScratchSpace
from tracklake.sources.store import LIBRARY_PARTITION, TableSpec, TableStore, TableWrite
from tracklake.streaming.runner import start_incremental_writes

STAGING_TABLES = (
    TableSpec("staged_tracks", SCHEMAS["staged_tracks"], LIBRARY_PARTITION),
    TableSpec(
        "newest_snapshots",
        "library_id string, snapshot_at timestamp_ntz",
        LIBRARY_PARTITION,
    ),
)


def start_staging(
    snapshot_rows: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Keep ``staged_tracks`` in sync with the music rows of each library's latest snapshot.

    ``newest_snapshots`` stores that snapshot's timestamp, as one without music leaves no staged rows.
    """
    snapshot_key = ["library_id", "snapshot_at"]
    columns = [*snapshot_key, *KNOWN_COLUMNS]

    def build_writes(batch_df: DataFrame, scratch: ScratchSpace) -> list[TableWrite]:
        incoming_snapshots = batch_df.groupBy("library_id").agg(
            expr("max(snapshot_at) AS snapshot_at")
        )
        existing_snapshots = store.read("newest_snapshots").selectExpr(
            "library_id", "snapshot_at AS known_at"
        )
        latest_snapshots = scratch.save(
            incoming_snapshots.join(existing_snapshots, "library_id", "left")
            .filter("known_at IS NULL OR snapshot_at >= known_at")
            .select(*snapshot_key)
        )
        staged_tracks = (
            store.read_matching("staged_tracks", latest_snapshots)
            .select(*columns)
            .unionByName(
                lookup(
                    music_rows(batch_df), latest_snapshots, snapshot_key, "left_semi"
                )
            )
            .distinct()
        )
        affected_libraries = latest_snapshots.select("library_id")
        return [
            TableWrite("staged_tracks", staged_tracks, replacing=affected_libraries),
            TableWrite(
                "newest_snapshots", latest_snapshots, replacing=affected_libraries
            ),
        ]

    return start_incremental_writes(
        snapshot_rows.select(*columns), store, "staging", build_writes, interval
    )


_CHART_KEY_DDL = "library_id string, year int, month int"
_CHART_ENTRY_DDL = "itunes_id string, count bigint, track_name string"

CHART_TABLES = (
    TableSpec(
        "monthly_charts",
        f"{_CHART_KEY_DDL}, row_number bigint, {_CHART_ENTRY_DDL}",
        LIBRARY_PARTITION,
    ),
    TableSpec(
        "chart_contenders",
        f"{_CHART_KEY_DDL}, {_CHART_ENTRY_DDL}, track_id bigint, album_id bigint, artist_id bigint",
        LIBRARY_PARTITION,
    ),
)


def start_monthly_charts(
    plays: DataFrame,
    tables: Tables,
    store: TableStore,
    rules: ChartRules = charts.DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``monthly_charts`` up to date, recomputing a past month when a late play arrives.

    Play counts are held in streaming state. They only increase, so a track can only enter its
    artist's ``chart_contenders`` in a micro-batch that contains a play of that track.
    """

    def build_writes(play_counts: DataFrame, scratch: ScratchSpace) -> list[TableWrite]:
        updated_counts = scratch.save(play_counts.filter(f"count >= {rules.min_plays}"))
        affected_months = updated_counts.select("library_id", *MONTH).distinct()
        updated_tracks = charts.with_chart_tracks(updated_counts, tables)
        unchanged_tracks = (
            store.read_matching("chart_contenders", affected_months)
            .join(updated_counts, [*TRACK_JOIN_KEY, *MONTH], "left_anti")
            .select(*updated_tracks.columns)
        )
        candidates = scratch.save(
            charts.chart_contenders(
                updated_tracks.union(unchanged_tracks), MONTH, rules
            )
        )
        ranked_tracks = charts.rank_candidates(candidates, MONTH, rules)
        return [
            TableWrite("chart_contenders", candidates, replacing=affected_months),
            TableWrite("monthly_charts", ranked_tracks, replacing=affected_months),
        ]

    return start_incremental_writes(
        charts.monthly_play_counts(plays), store, "charts", build_writes, interval
    )


DAILY_TABLES = (
    TableSpec(
        "daily_listening",
        "library_id string, play_day date, listens bigint, tracks bigint, listened_ms bigint",
        LIBRARY_PARTITION,
    ),
    TableSpec(
        "listens",
        "track_id bigint, library_id string, played_at timestamp_ntz",
        (PLAY_PERIOD, PLAY_PERIOD_SQL),
    ),
)


def start_daily_listening(
    plays: DataFrame, tracks: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Keep ``daily_listening`` up to date, deduplicating plays into listens by track and timestamp.

    Late plays are never dropped, so every listen must be retained indefinitely. They are stored in
    the ``listens`` table rather than executor memory, and each micro-batch recomputes the affected days.
    """
    day_key = ["library_id", "play_day"]
    listen_key = [*TRACK_JOIN_KEY, "played_at"]

    def with_play_day(df: DataFrame) -> DataFrame:
        return df.selectExpr(*listen_key, "cast(played_at AS date) AS play_day")

    def build_writes(batch_df: DataFrame, scratch: ScratchSpace) -> list[TableWrite]:
        affected_days = scratch.save(
            with_play_day(batch_df).select(*day_key).distinct()
        )
        months = (
            affected_days.select(year("play_day"), month("play_day"))
            .dropna()
            .distinct()
            .collect()
        )
        pruned_df = with_play_day(prune_to_months(store.read("listens"), months))
        existing_df = lookup(pruned_df, affected_days, day_key, "left_semi").select(
            *listen_key
        )
        new_df = scratch.save(
            batch_df.distinct().join(existing_df, listen_key, "left_anti")
        )
        totals = (
            lookup(
                with_play_day(new_df.union(existing_df)),
                tracks.select(*TRACK_JOIN_KEY, "length"),
                TRACK_JOIN_KEY,
            )
            .groupBy(*day_key)
            .agg(
                expr("count(*) AS listens"),
                expr("count(DISTINCT track_id) AS tracks"),
                expr("coalesce(sum(length), 0) AS listened_ms"),
            )
        )
        return [
            TableWrite("listens", new_df),
            TableWrite("daily_listening", totals, replacing=affected_days),
        ]

    valid_plays = plays.filter("track_id IS NOT NULL").select(*listen_key)
    return start_incremental_writes(valid_plays, store, "daily", build_writes, interval)


SESSION_TABLES = (
    TableSpec(
        "sessions",
        "library_id string, started_at timestamp_ntz, ended_at timestamp_ntz, plays bigint",
        LIBRARY_PARTITION,
    ),
)


def start_sessions(
    plays: DataFrame,
    store: TableStore,
    gap_seconds: int = listening.SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``sessions`` up to date; a late play may extend one session or merge two.

    Spark's session windows require a watermark to emit a session, which would drop late plays.
    Instead, the table serves as the state, and each micro-batch's play spans are merged into it.
    """

    def build_writes(batch_df: DataFrame, scratch: ScratchSpace) -> list[TableWrite]:
        spans = scratch.save(listening.play_spans(batch_df, gap_seconds).drop("slot"))
        affected_libraries = spans.select("library_id").distinct()
        existing_sessions = store.read_matching("sessions", affected_libraries).select(
            *spans.columns
        )
        merged_sessions = (
            listening.number_sessions(spans.union(existing_sessions), gap_seconds)
            .groupBy("library_id", "session_number")
            .agg(
                expr("min(started_at) AS started_at"),
                expr("max(ended_at) AS ended_at"),
                expr("sum(plays) AS plays"),
            )
        )
        return [TableWrite("sessions", merged_sessions, replacing=affected_libraries)]

    play_times = plays.select("library_id", "played_at")
    return start_incremental_writes(
        play_times, store, "sessions", build_writes, interval
    )
