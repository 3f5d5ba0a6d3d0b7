"""Backfill the play history with plays found only in late-arriving or superseded snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import expr

from tracklake.operators.ids import with_ids
from tracklake.operators.importing.merge import last_plays, unrecorded_plays
from tracklake.operators.importing.snapshots import (
    SNAPSHOT_KEY,
    SnapshotBatch,
    reject_snapshots,
)
from tracklake.operators.importing.validation import constraint_violations
from tracklake.operators.joins import lookup
from tracklake.operators.late_plays import late_snapshots, played_rows
from tracklake.operators.links import TRACK_JOIN_KEY, enriched_tracks
from tracklake.operators.staging import typed_music
from tracklake.plans.imports import ImportRun
from tracklake.sources.folders import generate_unique_name
from tracklake.sources.scratch import leaving_nothing
from tracklake.sources.store import TableWrite
from tracklake.sources.warehouse import Warehouse


def backfill_plays(
    warehouse: Warehouse, batch: SnapshotBatch, now: datetime | None = None
) -> ImportRun:
    """Append unrecorded plays from valid snapshots older than their library's watermark.

    A play's ``seen_at`` is the time of the earliest snapshot containing it. No other data changes,
    and the backfill is idempotent. The run logs each late snapshot as ``backfilled`` or ``invalid``,
    and reports played rows without a matching track as ``no_track`` issues.
    """
    warehouse.finish_interrupted()
    run = ImportRun(warehouse, generate_unique_name())
    with leaving_nothing(warehouse.spark) as scratch, run.committing() as add_writes:
        watermarks = warehouse.read_matching(
            "import_marks", batch.snapshots.select("library_id")
        )
        late = scratch.save(late_snapshots(batch.snapshots, watermarks))
        selection = warehouse.select(late)
        stored = warehouse.tables(selection)

        late_rows = lookup(batch.rows, late, SNAPSHOT_KEY, "left_semi")
        typed = scratch.save(typed_music(late_rows, [*SNAPSHOT_KEY, "track_key"]))
        violations = scratch.save(
            constraint_violations(typed, SNAPSHOT_KEY, "track_key", scratch, now)
        )
        valid = lookup(
            typed,
            violations.select(*SNAPSHOT_KEY).distinct(),
            SNAPSHOT_KEY,
            "left_anti",
        )
        played = scratch.save(played_rows(valid, enriched_tracks(stored), scratch))

        grouped_plays = last_plays(played.filter("track_id IS NOT NULL")).groupBy(
            *TRACK_JOIN_KEY, "played_at"
        )
        observed_plays = scratch.save(
            grouped_plays.agg(expr("min(snapshot_at) AS seen_at"))
        )
        new_plays = unrecorded_plays(observed_plays, stored.play)
        new_plays = with_ids(new_plays, "play_id", warehouse.reserve_ids, scratch)

        log = reject_snapshots(
            late.selectExpr("*", "string(NULL) AS status"), violations, "invalid"
        )
        unmatched = played.filter("track_id IS NULL").selectExpr(
            *SNAPSHOT_KEY,
            "track_key",
            "'no_track' AS rule",
            "itunes_id AS persistent_id",
        )
        reports = log.fillna({"status": "backfilled"}), violations.unionByName(
            unmatched.distinct()
        )
        buckets = selection.buckets
        add_writes(
            TableWrite("play", new_plays, buckets=buckets),
            *run.report_writes(*reports, buckets),
        )
    return run
