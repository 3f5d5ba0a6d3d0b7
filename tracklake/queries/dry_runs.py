"""Dry-run queries that preview a snapshot import without writing to a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tracklake.model import Tables
from tracklake.operators import charts
from tracklake.operators.ids import dry_run_id_allocator
from tracklake.operators.importing import catalogue, matching
from tracklake.operators.importing.contests import resolve_conflicts
from tracklake.operators.importing.merge import merge_snapshots
from tracklake.operators.importing.snapshots import (
    SNAPSHOT_KEY,
    PendingImport,
    SnapshotBatch,
    ImportOrder,
    import_marks,
)
from tracklake.queries.charts import ALL_MONTHLY_CHARTS_SQL, chart_sql
from tracklake.queries.import_sql import (
    DEDUPLICATE_BY_KEY_SQL,
    TRACK_KEY_SQL,
    MATCHED_SQL,
    imported_sql,
)
from tracklake.queries.workspace import CLOCK
from tracklake.session import run_in_parallel
from tracklake.sources.scratch import ScratchSpace, checkpoint
from tracklake.sources.tables import read_tables


def _run_admission(
    tables: Tables, scratch: ScratchSpace, order: ImportOrder = ImportOrder.NEWEST
) -> PendingImport:
    batch = SnapshotBatch.of_rows(tables["snapshot_tracks"])
    watermarks = import_marks(tables.staged_tracks)
    return PendingImport(
        batch, watermarks, dry_run_id_allocator(tables), order, scratch, CLOCK
    )


def snapshot_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's ``status`` and violation count for a chronological backlog import.

    Unlike validation alone, this detects conflicts with the state left by earlier snapshots.
    """
    tables = read_tables(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        pending_import = _run_admission(tables, scratch, ImportOrder.BY_TIME)
        queue = resolve_conflicts(tables, pending_import, scratch).queue
        violation_counts = pending_import.violations.groupBy(*SNAPSHOT_KEY).agg(
            expr("count(*) AS violations")
        )
        statuses = queue.join(violation_counts, SNAPSHOT_KEY, "left").fillna(
            {"violations": 0}
        )
        return checkpoint(
            statuses.select("library_id", "snapshot_at", "status", "violations")
        )


def match_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each incoming track would update a stored track, be inserted or be dropped."""
    tables = read_tables(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        pending_import = _run_admission(tables, scratch)
        valid_rows, albums = run_in_parallel(
            spark,
            pending_import.valid_rows,
            partial(catalogue.shown_albums, tables, pending_import, scratch),
        )
        incoming_tracks = catalogue.with_album(valid_rows.drop("turn"), albums)
        return checkpoint(
            matching.match_outcomes(
                matching.select_stored_tracks(tables), incoming_tracks, scratch
            )
        )


MATCH_TRACKS_SQL = f"""
WITH {MATCHED_SQL},
left_over AS (FROM sent ANTI JOIN taken USING (library_id, itunes_id)),
inserted AS (
    SELECT library_id, itunes_id, true AS inserted
    FROM left_over ANTI JOIN taken USING ({TRACK_KEY_SQL})
    WHERE year = release_year
    QUALIFY {DEDUPLICATE_BY_KEY_SQL})
SELECT library_id, itunes_id, 'by_id' AS outcome, min(stored_id) AS stored_id
FROM by_id GROUP BY library_id, itunes_id
UNION ALL
SELECT library_id, itunes_id, 'by_key', min(stored_id) FROM by_key GROUP BY library_id, itunes_id
UNION ALL
SELECT library_id, itunes_id,
       CASE WHEN year IS DISTINCT FROM release_year THEN 'year_mismatch'
            WHEN inserted THEN 'insert' ELSE 'duplicate' END, NULL
FROM left_over LEFT JOIN inserted USING (library_id, itunes_id)
"""


def track_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored track value that the next import would overwrite."""
    tables = read_tables(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        incoming_tracks = _run_admission(tables, scratch).valid_rows()
        return checkpoint(
            matching.overwritten_values(
                matching.select_stored_tracks(tables), incoming_tracks
            )
        )


TRACK_UPDATE_AUDIT_SQL = f"WITH {MATCHED_SQL}" + " UNION ALL ".join(
    f"""
    SELECT h.track_id, '{column}' AS column_name, h.library_id,
           {template.format(f"h.{column}")} AS old_value, {template.format(f"t.{column}")} AS new_value
    FROM held h JOIN taken t ON t.stored_id = h.track_id
    WHERE h.{column} IS DISTINCT FROM t.{column}"""
    for column, template in (
        dict.fromkeys(matching.TRACK_VALUES, "{}::VARCHAR")
        | dict.fromkeys(
            ("last_played", "date_added"), "strftime({}, '%Y-%m-%d %H:%M:%S')"
        )
    ).items()
)


def chart_changes_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly chart entries that the next import would change, across all months."""
    tables = read_tables(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        pending_import = _run_admission(tables, scratch)
        resolution = resolve_conflicts(tables, pending_import, scratch)
        changes = merge_snapshots(tables, resolution, scratch)
        before = tables.within(changes.libraries)
        after = changes.applied_to(tables)
        return checkpoint(
            charts.chart_differences(
                charts.monthly_charts(before), charts.monthly_charts(after)
            )
        )


CHART_CHANGES_AFTER_IMPORT_SQL = f"""
WITH {imported_sql()},
old_charts AS ({ALL_MONTHLY_CHARTS_SQL}),
new_charts AS ({chart_sql("linked_plays", "library_id, year, month")})
SELECT library_id, year, month, itunes_id, o.row_number AS old_row_number, o.count AS old_count,
       n.row_number AS new_row_number, n.count AS new_count
FROM old_charts o FULL JOIN new_charts n USING (library_id, year, month, itunes_id)
WHERE o.row_number IS DISTINCT FROM n.row_number OR o.count IS DISTINCT FROM n.count
"""
