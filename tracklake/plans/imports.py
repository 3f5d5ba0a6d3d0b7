"""Import jobs that load incoming snapshots into the warehouse tables.

Every job validates before writing, isolates invalid libraries from the others, records what it
rejected, and is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit

from tracklake.operators.ids import with_ids
from tracklake.operators.importing import catalogue
from tracklake.operators.importing.contests import resolve_conflicts
from tracklake.operators.importing.merge import (
    last_plays,
    merge_snapshots,
    unrecorded_plays,
)
from tracklake.operators.importing.snapshots import (
    SNAPSHOT_KEY,
    PendingImport,
    SnapshotBatch,
    ImportOrder,
    queue_snapshots,
    reject_snapshots,
)
from tracklake.operators.importing.validation import rows_with_duplicate_ids
from tracklake.operators.ranking import first_rows
from tracklake.operators.staging import music_rows
from tracklake.session import run_in_parallel
from tracklake.sources.folders import generate_unique_name
from tracklake.sources.inbox import FILE_KEY, file_delivery, list_inbox, read_inbox
from tracklake.sources.scratch import ScratchSpace, leaving_nothing
from tracklake.sources.store import AddWrites, TableWrite
from tracklake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# An import's intermediate tables of up to this size are too small to justify a shuffle.
ONE_TASK_BYTES_SETTING = "spark.tracklake.oneTaskBytes"
DEFAULT_ONE_TASK_BYTES = 512 * 1024


@dataclass(frozen=True)
class ImportRules:
    """Validation and deduplication options for an import.

    ``clock`` is the cutoff after which a ``date_added`` counts as a future date. Defaults to now.

    ``literal`` broadens two duplicate checks, for warehouses that have always been loaded that way:
    a track is skipped if another has the same name, album and artist, regardless of track number,
    and a play is skipped if any track in the library already has a play at that timestamp.
    """

    clock: datetime | None = None
    literal: bool = False


DEFAULT_RULES = ImportRules()


@dataclass(frozen=True)
class ImportRun:
    """Access to the reports stored in the warehouse for one import run.

    ``settled`` returns the ``SNAPSHOT_KEY`` columns of the files skipped as already processed.
    """

    warehouse: Warehouse
    run_id: str
    settled: Callable[[], DataFrame] | None = None

    def snapshots(self) -> DataFrame:
        """Return the ``status`` of every snapshot that the run evaluated."""
        return self._report("import_log")

    def issues(self) -> DataFrame:
        """Return the rows that violated a ``rule`` or were dropped for an album year mismatch."""
        return self._report("import_issues")

    def changed_libraries(self, libraries: DataFrame) -> DataFrame:
        """Return the ``libraries`` last imported by this run, with their ``snapshot_at``.

        This reads the high-water marks, which unlike the log do not grow with the number of runs.
        """
        watermarks = self.warehouse.read_matching(
            "import_marks", libraries.select("library_id")
        )
        run_watermarks = watermarks.filter(col("run_id") == self.run_id)
        return run_watermarks.selectExpr("library_id", "mark AS snapshot_at")

    def summary(self) -> DataFrame:
        """Return each library's latest snapshot status in this run and its table row counts."""
        tables = self.warehouse.tables()
        tables_to_count = {
            "staged": tables.staged_tracks,
            "artists": tables.artist,
            "albums": tables.album,
            "tracks": tables.track,
            "plays": tables.play,
        }
        counts = [
            table.groupBy("library_id").agg(
                expr(f"count(*) AS {name}"),
                *(
                    [expr("sum(play_count) AS total_play_count")]
                    if name == "tracks"
                    else []
                ),
            )
            for name, table in tables_to_count.items()
        ]
        statuses = self.snapshots().selectExpr(
            *SNAPSHOT_KEY, "status", "true AS was_read"
        )
        if self.settled:
            statuses = statuses.union(
                self.settled().selectExpr(*SNAPSHOT_KEY, "'not_pending'", "false")
            )
        newest_first = [desc_nulls_last("snapshot_at"), "file_id", desc("was_read")]
        latest = first_rows(statuses, ["library_id"], newest_first).selectExpr(
            "library_id",
            "if(status = 'unreadable', NULL, file_id) AS file_id",
            "snapshot_at",
            "status",
        )
        joined = reduce(
            lambda acc, df: acc.join(df, "library_id", "left"), counts, latest
        )
        count_columns = [*tables_to_count, "total_play_count"]
        return joined.select(*latest.columns, *count_columns).fillna(0, count_columns)

    def committing(self) -> AbstractContextManager[AddWrites]:
        """Open the commit context for this run.

        The log is written last, so a snapshot counts as imported only after all other writes.
        """
        log.info("run %s reports to %s.import_log", self.run_id, self.warehouse.schema)
        return self.warehouse.committing(self.run_id, last="import_log")

    def report_writes(
        self, snapshots: DataFrame, issues: DataFrame, buckets: list[int] | None = None
    ) -> list[TableWrite]:
        audit_columns = {"run_id": lit(self.run_id)}
        return [
            TableWrite(
                "import_log", snapshots.withColumns(audit_columns), buckets=buckets
            ),
            TableWrite(
                "import_issues", issues.withColumns(audit_columns), buckets=buckets
            ),
        ]

    def _report(self, table: str) -> DataFrame:
        return (
            self.warehouse.read(table)
            .filter(col("run_id") == self.run_id)
            .drop("run_id")
        )


def import_inbox(
    warehouse: Warehouse,
    inbox: str,
    order: ImportOrder = ImportOrder.NEWEST,
    rules: ImportRules = DEFAULT_RULES,
) -> ImportRun:
    """Import each library's latest readable XML file, or all of them with ``BY_TIME``.

    Files that an earlier run imported or found stale can never be pending, so they are skipped.
    """
    spark = warehouse.spark

    def read_processed_snapshots() -> DataFrame:
        return warehouse.read("import_log").filter(
            "status IN ('imported', 'not_pending')"
        )

    def get_skipped_snapshots() -> DataFrame:
        return read_processed_snapshots().join(
            list_inbox(spark, inbox), FILE_KEY, "left_semi"
        )

    warehouse.finish_interrupted()
    with ScratchSpace(spark) as scratch:
        batch = file_delivery(
            read_inbox(spark, inbox, known=read_processed_snapshots()), scratch
        )
        return replace(
            import_batch(warehouse, batch, order, rules), settled=get_skipped_snapshots
        )


def import_rows(
    warehouse: Warehouse,
    snapshot_tracks: DataFrame,
    order: ImportOrder = ImportOrder.NEWEST,
    rules: ImportRules = DEFAULT_RULES,
) -> ImportRun:
    """Import each library's latest snapshot from rows, or all pending ones with ``BY_TIME``."""
    return import_batch(warehouse, SnapshotBatch.of_rows(snapshot_tracks), order, rules)


def import_batch(
    warehouse: Warehouse,
    batch: SnapshotBatch,
    order: ImportOrder,
    rules: ImportRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> ImportRun:
    """Validate the batch's pending snapshots, merge the valid ones and commit the result.

    Only libraries in the batch are read, and only the buckets of imported libraries are rewritten.
    """
    warehouse.finish_interrupted()
    spark = warehouse.spark
    run = ImportRun(warehouse, run_id or generate_unique_name())
    selection = None if warehouse.is_new else warehouse.select(batch.snapshots)
    batch_buckets = selection.buckets if selection else []
    stored = warehouse.tables(selection)
    one_task_bytes = int(
        spark.conf.get(ONE_TASK_BYTES_SETTING, str(DEFAULT_ONE_TASK_BYTES))
    )
    with leaving_nothing(
        spark, one_task_bytes
    ) as scratch, run.committing() as add_writes:
        watermarks = stored["import_marks"]
        pending = PendingImport(
            batch, watermarks, warehouse.reserve_ids, order, scratch, rules.clock
        )
        resolution = resolve_conflicts(stored, pending, scratch, rules.literal)
        if resolution.imported().isEmpty():
            add_writes(
                *run.report_writes(resolution.queue, pending.violations, batch_buckets)
            )
            return run
        buckets = (
            warehouse.buckets_of(resolution.latest())
            if len(batch_buckets) > 1
            else batch_buckets
        )

        def write_staging() -> None:
            add_writes(
                *warehouse.staging_writes(
                    batch, resolution.latest(), run.run_id, buckets
                )
            )

        def write_normalised_tables() -> None:
            selected_tables = (
                stored if selection else stored.within(resolution.latest())
            )
            changes = merge_snapshots(
                selected_tables, resolution, scratch, rules.literal
            )
            issues = pending.violations.unionByName(changes.year_mismatches)
            writes = [
                TableWrite("artist", changes.artists, buckets=buckets),
                TableWrite("album", changes.albums, buckets=buckets),
                TableWrite("track", changes.tracks, changes.libraries, buckets),
                *run.report_writes(resolution.queue, issues, batch_buckets),
            ]
            run_in_parallel(
                spark,
                lambda: add_writes(_play_write(changes.plays, warehouse, scratch)),
                partial(add_writes, *writes),
            )

        run_in_parallel(spark, write_staging, write_normalised_tables)
    return run


def stage_inbox(warehouse: Warehouse, inbox: str) -> ImportRun:
    """Overwrite each library's staging with its latest pending file, without normalising it.

    Text is staged as is. A file is rejected only if two of its music rows share a persistent id.
    """
    warehouse.finish_interrupted()
    run = ImportRun(warehouse, generate_unique_name())
    with ScratchSpace(warehouse.spark) as scratch, run.committing() as add_writes:
        batch = file_delivery(read_inbox(warehouse.spark, inbox), scratch)
        ids = music_rows(batch.rows).selectExpr(
            *SNAPSHOT_KEY, "track_key", "persistent_id", "persistent_id AS itunes_id"
        )
        duplicates = rows_with_duplicate_ids(ids, SNAPSHOT_KEY, "track_key", scratch)
        watermarks = warehouse.read("import_marks")
        queue = queue_snapshots(batch.snapshots, watermarks, ImportOrder.NEWEST)
        queue = scratch.save(
            reject_snapshots(queue, duplicates, "invalid").fillna({"status": "staged"})
        )
        staged = queue.filter("status = 'staged'")
        issues = duplicates.join(
            queue.filter("status = 'invalid'"), SNAPSHOT_KEY, "left_semi"
        )
        add_writes(
            *warehouse.staging_writes(batch, staged, run.run_id),
            *run.report_writes(queue, issues.withColumn("rule", lit("shared_id"))),
        )
    return run


def extend_artists(
    warehouse: Warehouse, snapshot_tracks: DataFrame, clock: datetime | None = None
) -> None:
    """Insert new artists from all valid pending snapshots, without importing their tracks."""
    with ScratchSpace(warehouse.spark) as scratch:
        pending = _prepare_import(warehouse, snapshot_tracks, scratch, clock)
        artists = catalogue.shown_artists(warehouse.tables(), pending, only_valid=True)
        warehouse.commit(
            generate_unique_name(), TableWrite("artist", catalogue.new_artists(artists))
        )


def extend_albums(
    warehouse: Warehouse, snapshot_tracks: DataFrame, clock: datetime | None = None
) -> None:
    """Insert new albums from all valid pending snapshots, and any new artists they reference."""
    with ScratchSpace(warehouse.spark) as scratch:
        pending = _prepare_import(warehouse, snapshot_tracks, scratch, clock)
        queue, snapshot_albums = run_in_parallel(
            warehouse.spark,
            pending.queue,
            partial(catalogue.shown_albums, warehouse.tables(), pending, scratch),
        )
        albums = catalogue.imported_albums(
            snapshot_albums, queue.filter("status IS NULL")
        )
        warehouse.commit(
            generate_unique_name(),
            TableWrite("artist", catalogue.new_artists(albums)),
            TableWrite("album", catalogue.new_albums(albums)),
        )


def extend_plays(warehouse: Warehouse) -> None:
    """Append each stored track's last-played timestamp to the play history if it is missing."""
    warehouse.finish_interrupted()
    stored = warehouse.tables()
    candidate_plays = last_plays(stored.track).select(
        "library_id", "track_id", "played_at"
    )
    with ScratchSpace(warehouse.spark) as scratch:
        plays = unrecorded_plays(candidate_plays, stored.play)
        warehouse.commit(generate_unique_name(), _play_write(plays, warehouse, scratch))


def _play_write(
    plays: DataFrame, warehouse: Warehouse, scratch: ScratchSpace
) -> TableWrite:
    return TableWrite(
        "play", with_ids(plays, "play_id", warehouse.reserve_ids, scratch)
    )


def _prepare_import(
    warehouse: Warehouse,
    snapshot_tracks: DataFrame,
    scratch: ScratchSpace,
    clock: datetime | None,
) -> PendingImport:
    warehouse.finish_interrupted()
    batch = SnapshotBatch.of_rows(snapshot_tracks)
    watermarks = warehouse.read("import_marks")
    return PendingImport(
        batch, watermarks, warehouse.reserve_ids, ImportOrder.BY_TIME, scratch, clock
    )
