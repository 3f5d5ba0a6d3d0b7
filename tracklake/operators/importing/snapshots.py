"""Select which incoming snapshots to import, and in what order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lag, when

from tracklake.model import KNOWN_COLUMNS
from tracklake.operators.ids import NumberedRows, ReserveIds, save_numbered
from tracklake.operators.importing.validation import constraint_violations
from tracklake.operators.joins import lookup
from tracklake.operators.links import EXTERNAL_ID_KEY
from tracklake.operators.skew import has_hot_group, max_group_rows
from tracklake.operators.staging import music_rows, typed_music
from tracklake.session import run_in_parallel
from tracklake.sources.scratch import ScratchSpace

SNAPSHOT_KEY = ["library_id", "snapshot_at", "file_id"]
TURN_KEY = ["library_id", "turn"]
NO_FILE_ID = -1


@dataclass(frozen=True)
class SnapshotBatch:
    """A batch of incoming snapshots, received as rows or as files.

    ``snapshots`` has one row per snapshot: the ``SNAPSHOT_KEY`` columns, ``received_at``, and a
    ``problem`` if the file is unreadable. ``rows`` holds the tracks: the ``SNAPSHOT_KEY`` columns,
    a ``track_key`` shared only by duplicate rows, the known columns and ``other_tags``.
    """

    snapshots: DataFrame
    rows: DataFrame
    may_repeat_rows: bool = True

    @classmethod
    def of_rows(cls, snapshot_tracks: DataFrame) -> SnapshotBatch:
        rows = snapshot_tracks.selectExpr(
            "*", f"{NO_FILE_ID}L AS file_id", "track_id AS track_key"
        )
        snapshots = rows.groupBy(*SNAPSHOT_KEY).agg(
            expr("min(received_at) AS received_at"),
            expr("cast(NULL AS string) AS problem"),
        )
        return cls(snapshots, rows)

    def music_of(self, snapshots: DataFrame) -> DataFrame:
        """Return the music rows of ``snapshots``, before type casting and deduplication."""
        music = lookup(music_rows(self.rows), snapshots, SNAPSHOT_KEY, "left_semi")
        return music.select("library_id", "snapshot_at", *KNOWN_COLUMNS, "other_tags")


class ImportOrder(Enum):
    """Strategy for selecting and ordering a library's pending snapshots.

    When files share a snapshot time, ``NEWEST`` and ``BY_TIME`` keep only the lowest ``file_id``.
    ``BY_ARRIVAL`` attempts every snapshot, skipping any superseded by an earlier import.
    """

    NEWEST = "newest"
    BY_TIME = "by-time"
    BY_ARRIVAL = "by-arrival"


def import_marks(imported: DataFrame) -> DataFrame:
    """Return each library's high-water ``mark``: its latest imported ``snapshot_at``."""
    return imported.groupBy("library_id").agg(expr("max(snapshot_at) AS mark"))


def queue_snapshots(
    snapshots: DataFrame, watermarks: DataFrame, order: ImportOrder
) -> DataFrame:
    """Assign each snapshot a 1-based import position (``turn``) or a skip reason (``status``).

    The windows process one row per poll, regardless of how many tracks a library has.
    """
    status_window = Window.partitionBy("library_id", "status")
    if order is ImportOrder.NEWEST:
        row_number = F.row_number().over(
            status_window.orderBy(desc("snapshot_at"), "file_id")
        )
        position = when(row_number == 1, 1)
    elif order is ImportOrder.BY_TIME:
        time_window = status_window.orderBy("snapshot_at", "file_id")
        is_duplicate = (
            lag("snapshot_at").over(time_window).eqNullSafe(col("snapshot_at"))
        )
        position = when(~is_duplicate, F.row_number().over(time_window))
    else:
        position = F.row_number().over(
            status_window.orderBy("received_at", "file_id", "snapshot_at")
        )

    status = expr("""CASE WHEN problem IS NOT NULL THEN 'unreadable'
                WHEN snapshot_at <= mark THEN 'not_pending' END""")
    return (
        snapshots.join(watermarks, "library_id", "left")
        .withColumn("status", status)
        .withColumn("turn", when(isnull("status"), position).cast("bigint"))
        .selectExpr(
            *SNAPSHOT_KEY,
            "problem",
            "turn",
            "if(turn IS NULL, coalesce(status, 'superseded'), NULL) AS status",
        )
    )


class PendingImport:
    """A batch awaiting import. Intermediate results are computed and saved on first use."""

    def __init__(
        self,
        batch: SnapshotBatch,
        watermarks: DataFrame,
        reserve_ids: ReserveIds,
        order: ImportOrder,
        scratch: ScratchSpace,
        clock: datetime | None = None,
    ) -> None:
        self._delivery = batch
        self._scratch = scratch
        self._clock = clock
        self._reserve_ids = reserve_ids
        self._queued = scratch.save(queue_snapshots(batch.snapshots, watermarks, order))
        # Concurrent jobs must all see the same serial numbers.
        self._lock = Lock()

    @property
    def rows(self) -> DataFrame:
        """The typed music rows of the snapshots selected for import, each with a ``serial``."""
        return self._numbered_once().rows

    def new_id_sql(self, column: str) -> str:
        """Return a SQL expression that maps a ``serial`` to an unused id for ``column``."""
        return self._reserve_ids(column, self._numbered_once())

    @cached_property
    def violations(self) -> DataFrame:
        violations = constraint_violations(
            self.rows, SNAPSHOT_KEY, "track_key", self._scratch, self._clock
        )
        return self._scratch.save(violations)

    def queue(self) -> DataFrame:
        """Return all snapshots, with a null ``status`` for those pending, selected and valid."""
        return (
            self._queued
            if self._all_valid
            else reject_snapshots(self._queued, self.violations, "invalid")
        )

    def candidates(self) -> DataFrame:
        """Return the snapshots selected for import, including invalid ones."""
        return self._queued.filter("turn IS NOT NULL")

    def valid_rows(self) -> DataFrame:
        """Return valid snapshots' ``rows``, deduplicated only if a hot key would overload a task."""
        all_valid, is_skewed = run_in_parallel(
            self._scratch.spark, lambda: self._all_valid, self._is_flooded
        )
        invalid_keys = self.violations.select(*SNAPSHOT_KEY).distinct()
        valid_df = (
            self.rows
            if all_valid
            else lookup(self.rows, invalid_keys, SNAPSHOT_KEY, "left_anti")
        )
        if not is_skewed:
            return valid_df
        return valid_df.groupBy(*valid_df.drop("serial").columns).agg(
            expr("min(serial) AS serial")
        )

    def _is_flooded(self) -> bool:
        may_exceed_limit = self._numbered_once().span > max_group_rows(
            self._scratch.spark
        )
        may_be_skewed = self._delivery.may_repeat_rows and may_exceed_limit
        return may_be_skewed and has_hot_group(self.rows, EXTERNAL_ID_KEY)

    @cached_property
    def _all_valid(self) -> bool:
        return self.violations.isEmpty()

    def _numbered_once(self) -> NumberedRows:
        with self._lock:
            return self._numbered

    @cached_property
    def _numbered(self) -> NumberedRows:
        positions = self.candidates().select(*SNAPSHOT_KEY, "turn")
        candidate_rows = lookup(self._delivery.rows, positions, SNAPSHOT_KEY)
        return save_numbered(
            typed_music(candidate_rows, [*positions.columns, "track_key"]),
            self._scratch,
        )


def reject_snapshots(queue: DataFrame, violations: DataFrame, status: str) -> DataFrame:
    """Set ``status`` on the pending snapshots that have a row in ``violations``."""
    rejected = violations.selectExpr(*SNAPSHOT_KEY, f"'{status}' AS refusal").distinct()
    return (
        queue.join(rejected, SNAPSHOT_KEY, "left")
        .withColumn("status", expr("coalesce(status, refusal)"))
        .drop("refusal")
    )
