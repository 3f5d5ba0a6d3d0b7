"""Warehouse storage for staging, the four normalised tables and the import history."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracklake.functions.periods import PLAY_PERIOD, PLAY_PERIOD_SQL
from tracklake.model import (
    TABLES_BY_ID_COLUMN,
    NORMALISED_TABLES,
    OTHER_TAGS_DDL,
    SCHEMAS,
    TRACK_METADATA_DDL,
    Tables,
)
from tracklake.operators.distinct import distinct_rows
from tracklake.operators.ids import FreeIdRange, NumberedRows, find_free_ids
from tracklake.operators.importing.snapshots import SnapshotBatch, import_marks
from tracklake.operators.joins import lookup
from tracklake.operators.staging import SNAPSHOT_ROW_KEY, pivot_other_tags
from tracklake.sources.saved_views import SavedViewStore
from tracklake.sources.store import (
    BUCKET_COLUMN,
    LIBRARY_PARTITION,
    DEFAULT_BUCKETS,
    AddWrites,
    TableSpec,
    TableStore,
    TableWrite,
)

DATA_TABLES = (*NORMALISED_TABLES, "staged_tracks")

# Maximum number of library ids to collect to the driver for use in a filter.
MAX_NAMED_LIBRARIES = 2_000

# For IN lists longer than this threshold, Parquet filters pages only by the list's min and max.
# Filters are therefore split into several lists, capped because Spark generates code for each.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_IN_LISTS = 8

_RUN_SNAPSHOT_DDL = (
    "run_id string, library_id string, snapshot_at timestamp_ntz, file_id bigint"
)
_ISSUE_DDL = "track_key string, persistent_id string, rule string"

_TABLES = (
    TableSpec("artist", SCHEMAS["artist"], LIBRARY_PARTITION),
    TableSpec("album", SCHEMAS["album"], LIBRARY_PARTITION),
    TableSpec("track", f"{SCHEMAS['track']}, {TRACK_METADATA_DDL}", LIBRARY_PARTITION),
    TableSpec(
        "play",
        f"{SCHEMAS['play']}, seen_at timestamp_ntz",
        (PLAY_PERIOD, PLAY_PERIOD_SQL),
    ),
    TableSpec(
        "staged_tracks",
        f"{SCHEMAS['staged_tracks']}, {OTHER_TAGS_DDL}",
        LIBRARY_PARTITION,
    ),
    TableSpec(
        "import_marks",
        "library_id string, mark timestamp_ntz, run_id string",
        LIBRARY_PARTITION,
    ),
    TableSpec(
        "import_log",
        f"{_RUN_SNAPSHOT_DDL}, status string, problem string",
        LIBRARY_PARTITION,
    ),
    TableSpec("import_issues", f"{_RUN_SNAPSHOT_DDL}, {_ISSUE_DDL}", LIBRARY_PARTITION),
)


@dataclass(frozen=True)
class LibrarySelection:
    """Selected ``libraries``, their ``buckets``, and their ids (``names``) if few enough to collect."""

    libraries: DataFrame
    buckets: list[int]
    names: list[str] | None

    def of(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the selected libraries, with predicate pushdown if ``names`` is set."""
        if self.names is None:
            return lookup(
                rows, self.libraries.select("library_id"), "library_id", "left_semi"
            )
        threshold = int(rows.sparkSession.conf.get(_IN_FILTER_THRESHOLD_SETTING))
        should_split = threshold < len(self.names) <= threshold * _MAX_IN_LISTS
        in_lists = batched(self.names, threshold) if should_split else [self.names]
        return rows.filter(" OR ".join(map(_library_filter_sql, in_lists)))


class Warehouse(TableStore):
    """Open the warehouse in ``schema``, creating any missing tables.

    ``track.first_seen_at`` and ``play.seen_at`` identify the snapshot that inserted the row.
    ``import_marks`` holds each library's high-water mark: the time and run of its last import, even
    one without music. ``import_log`` holds the status of each snapshot that a run processed, and
    ``import_issues`` the rows that invalidated a snapshot or were dropped from it. ``views`` holds
    the users' saved playlists.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        location: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, schema, _TABLES, location, buckets)
        self.views = SavedViewStore(spark, f"{self.location}/_views")
        self._id_locks = {column: Lock() for column in TABLES_BY_ID_COLUMN}
        self._left_by_first_commit: dict[str, FreeIdRange] = {}

    def select(self, libraries: DataFrame) -> LibrarySelection:
        """Build a selection by resolving the bucket of each ``library_id`` in ``libraries``."""
        library_buckets = libraries.selectExpr(
            "library_id", self._partition_sql(LIBRARY_PARTITION)
        ).distinct()
        head_rows = library_buckets.head(MAX_NAMED_LIBRARIES + 1)
        if len(head_rows) > MAX_NAMED_LIBRARIES:
            return LibrarySelection(libraries, self.buckets_of(libraries), None)
        bucket_by_library = dict(sorted(head_rows))
        return LibrarySelection(
            libraries, sorted(set(bucket_by_library.values())), list(bucket_by_library)
        )

    def tables(self, selection: LibrarySelection | None = None) -> Tables:
        """Return the current tables, optionally filtered to ``selection``. Call again after an import."""

        def load_table(name: str) -> DataFrame:
            if selection is None:
                return self.read(name).drop(BUCKET_COLUMN)
            return selection.of(
                self.read_buckets(name, selection.buckets).drop(BUCKET_COLUMN)
            )

        return Tables(load_table)

    def staging(self, libraries: DataFrame | None = None) -> DataFrame:
        """Return the staged tracks of ``libraries`` (default: all), with a string column per tag key.

        Tag keys are client-defined, so extra tags are stored as an array and pivoted on read. This
        prevents a library with many keys from widening the schema for all other libraries.
        """
        if libraries is None:
            staged_tracks = self.read("staged_tracks")
        else:
            staged_tracks = self.read_matching(
                "staged_tracks", libraries.select("library_id")
            )
        return pivot_other_tags(staged_tracks.drop(BUCKET_COLUMN))

    def start_from(self, tables: Mapping[str, DataFrame]) -> None:
        """Initialise from ``tables``, deriving default high-water marks from any staged tracks."""
        if "staged_tracks" in tables:
            tables = {"import_marks": import_marks(tables["staged_tracks"]), **tables}
        super().start_from(tables)
        self._left_by_first_commit.clear()

    @contextmanager
    def committing(self, label: str, last: str | None = None) -> Iterator[AddWrites]:
        is_first_commit = self.is_new
        with super().committing(label, last) as add_writes:
            yield add_writes
        for free_range in (
            self._left_by_first_commit.values() if is_first_commit else ()
        ):
            self._note_free_ids(free_range)

    def adopt(self, source_tables: Tables) -> None:
        """Bootstrap a new warehouse from a copy of existing tables, preserving all their ids."""
        self.load({name: source_tables[name] for name in DATA_TABLES})
        for column in TABLES_BY_ID_COLUMN:
            self._note_free_ids(self._free_ids(column))

    def reserve_ids(self, column: str, numbered_rows: NumberedRows) -> str:
        """Reserve unused ids and return the SQL expression that maps each ``serial`` to an id.

        The remaining range is recorded before any row is written, so later imports need not scan
        the tables for it. An interrupted import only leaves its reserved ids unused.
        """
        with self._id_locks[column]:
            free_range = self._free_ids(column)
            id_sql = free_range.sql_for(numbered_rows)
            self._note_free_ids(
                free_range._replace(first=free_range.first + numbered_rows.span)
            )
        return id_sql

    def staging_writes(
        self,
        batch: SnapshotBatch,
        snapshots: DataFrame,
        run_id: str,
        buckets: list[int] | None = None,
    ) -> list[TableWrite]:
        """Build writes that replace staged tracks and high-water marks, given one snapshot per library."""
        tracks = batch.music_of(snapshots)
        libraries = snapshots.select("library_id")
        staged_tracks = (
            distinct_rows(tracks, SNAPSHOT_ROW_KEY) if batch.may_repeat_rows else tracks
        )
        high_water_marks = snapshots.withColumns(
            {"mark": col("snapshot_at"), "run_id": lit(run_id)}
        )
        return [
            TableWrite("staged_tracks", staged_tracks, libraries, buckets),
            TableWrite("import_marks", high_water_marks, libraries, buckets),
        ]

    def _free_ids(self, column: str) -> FreeIdRange:
        """Return the recorded free id range, scanning the tables if its file is missing or truncated."""
        if self.is_new and column in self._left_by_first_commit:
            return self._left_by_first_commit[column]
        try:
            return FreeIdRange(
                *json.loads(self._folder.read_text(f"_free_ids/{column}.json"))
            )
        except (Py4JJavaError, json.JSONDecodeError):
            return find_free_ids(
                column, [self.read(name) for name in TABLES_BY_ID_COLUMN[column]]
            )

    def _note_free_ids(self, free_range: FreeIdRange) -> None:
        # Keep the range in memory until the first commit, as the warehouse may still be
        # initialised from other tables with different ids.
        if self.is_new:
            self._left_by_first_commit[free_range.column] = free_range
        else:
            self._folder.write_text(
                f"_free_ids/{free_range.column}.json", json.dumps(free_range)
            )


def _library_filter_sql(names: Iterable[str]) -> str:
    literals = ", ".join(f"string(X'{name.encode().hex()}')" for name in names)
    return f"library_id IN ({literals or 'NULL'})"
