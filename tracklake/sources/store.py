"""A Spark schema of Parquet tables with multi-table commits and crash recovery.

Parquet tables support neither ``UPDATE`` nor transactions, so a table whose rows get replaced is
partitioned by a hash bucket of ``library_id``, and a commit has two phases:

1. All output, including the unchanged libraries in affected buckets, is staged under ``_pending``.
   A manifest is then written next to it to mark staging as complete.
2. The staged files are moved into the tables, and a commit marker is written to ``_commits``. The
   replaced files are archived in ``_replaced``, which the store never cleans up.

Each row is therefore written once. A job that fails in phase 1 has changed nothing. Phase 2 is
idempotent, and the next writer starts by replaying it. The store is considered new until its first
commit completes. It supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tracklake.operators.joins import lookup
from tracklake.session import run_in_parallel
from tracklake.sources.folders import Folder, ManagedFolder
from tracklake.sources.scratch import PARQUET_CODEC

BUCKET_COLUMN = "library_bucket"
LIBRARY_PARTITION = (BUCKET_COLUMN, "pmod(xxhash64(library_id), {buckets})")
DEFAULT_BUCKETS = 64

_MAX_BUCKETS = 4096
_BYTES_PER_BUCKET = 1 << 30
_LAYOUT_FILE = "_layout.json"
_NOTE_FILE = "_note.json"
_LOAD = "load"

# Files are sorted by library, so filtering on a few libraries skips all other row groups and pages.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 250_000,
    "parquet.page.row.count.limit": 1_000,
}


@dataclass(frozen=True)
class TableSpec:
    """A table's columns as DDL, and the name and SQL expression of its integer partition column."""

    name: str
    columns: str
    partition: tuple[str, str] | None = None


@dataclass(frozen=True)
class TableWrite:
    """Rows to append or upsert into a table. Columns not in the table's schema are dropped.

    Existing rows that match a row of ``replacing`` on all its columns are deleted. Those columns
    must include ``library_id``, and the table must be partitioned by ``LIBRARY_PARTITION``. Passing
    all the affected ``buckets``, if known, saves some Spark jobs. Alternatively, the rows can
    replace the files in ``partitions`` that are smaller than ``below`` bytes.
    """

    table: str
    rows: DataFrame
    replacing: DataFrame | None = None
    buckets: list[int] | None = None
    partitions: Sequence[int] = ()
    below: int | None = None


AddWrites = Callable[..., None]


def estimate_bucket_count(spark: SparkSession, path: str) -> int:
    """Estimate the bucket count for a table about as large as the data at ``path``."""
    size_bytes = Folder(spark, path).size_in_bytes()
    return min(max(math.ceil(size_bytes / _BYTES_PER_BUCKET), 1), _MAX_BUCKETS)


class TableStore:
    """Manages the ``tables`` of one ``schema``, creating them if they do not exist.

    Files are stored under ``location``, which defaults to the schema's folder. They hold all the
    state, so tables missing from a session's catalog are registered again. ``buckets`` only applies
    when the store is first created.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        tables: Sequence[TableSpec],
        location: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.specs = {spec.name: spec for spec in tables}
        self._folder = self._create_schema(location)
        self.location = self._folder.uri
        self.buckets = self._claim_folder(buckets)
        self._commits = Folder(spark, f"{self.location}/_commits")
        self._pending = Folder(spark, f"{self.location}/_pending")
        self._known_in_use = False
        self._initial: dict[str, DataFrame] = {}
        run_in_parallel(spark, *(partial(self._create_table, spec) for spec in tables))

    def read(self, name: str) -> DataFrame:
        if not self.is_new:
            self.spark.catalog.refreshTable(self._table(name))
            return self.spark.table(self._table(name))
        if name in self._initial:
            return self._shaped(name, self._initial[name])
        return self.spark.table(self._table(name)).limit(0)

    def read_buckets(self, name: str, buckets: Collection[int]) -> DataFrame:
        """Read the rows in ``buckets``, or all rows if the table is not stored by bucket."""
        df = self.read(name)
        if self.is_new or self.specs[name].partition != LIBRARY_PARTITION:
            return df
        return df.filter(col(BUCKET_COLUMN).isin(*buckets))

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys_df``, scanning only the buckets of its libraries."""
        df = self.read_buckets(name, self.buckets_of(keys_df))
        return lookup(df, keys_df, keys_df.columns, "left_semi")

    def buckets_of(self, libraries_df: DataFrame) -> list[int]:
        if self.buckets == 1:
            return [0]
        buckets_df = libraries_df.selectExpr(
            self._partition_sql(LIBRARY_PARTITION)
        ).distinct()
        return [bucket for (bucket,) in buckets_df.collect()]

    def start_from(self, tables: Mapping[str, DataFrame]) -> None:
        """Seed a new store with ``tables``, which are written once, as part of its first commit."""
        if not self.is_new:
            raise ValueError(f"schema {self.schema} is already in use")
        self._initial = dict(tables)

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Load ``tables`` into a new store. Safe to retry if interrupted."""
        if _LOAD not in self.finish_interrupted():
            self.start_from(tables)
            self.commit(_LOAD)

    def is_committed(self, label: str) -> bool:
        return self._commits.holds(f"{label}.done")

    @contextmanager
    def committing(self, label: str, last: str | None = None) -> Iterator[AddWrites]:
        """Yield a function that stages ``TableWrite`` objects, and commit them together on exit.

        At most one write per table is allowed, and the table ``last`` is published after the
        others. The function is thread-safe. Labels must be unique.
        """
        if self._unfinished():
            raise RuntimeError(
                f"schema {self.schema} has a commit that must be finished first"
            )
        staging = ManagedFolder(self.spark, self._pending.uri, "commit")
        replaced: dict[str, list[int]] = {}
        size_limits: dict[str, int | None] = {}

        def stage_writes(*writes: TableWrite) -> None:
            buckets = run_in_parallel(
                self.spark, *(partial(self._save, w, staging) for w in writes)
            )
            for write, partitions in zip(writes, buckets):
                replaced[write.table], size_limits[write.table] = (
                    partitions,
                    write.below,
                )

        try:
            yield stage_writes
            unstaged_tables = (
                self._initial.keys() - replaced.keys() if self.is_new else ()
            )
            stage_writes(
                *(
                    TableWrite(name, self.read(name).limit(0))
                    for name in unstaged_tables
                )
            )
        except BaseException:
            staging.remove()
            raise
        manifest = dict(
            label=label,
            folder=staging.name,
            buckets=replaced,
            below=size_limits,
            last=last,
        )
        staging.create_text(_NOTE_FILE, json.dumps(manifest))
        self._apply(manifest)
        staging.remove()

    def commit(self, label: str, *writes: TableWrite) -> None:
        with self.committing(label) as stage_writes:
            stage_writes(*writes)

    def finish_interrupted(self) -> list[str]:
        """Recover interrupted commits and return their labels. Writers call this before reading."""
        manifests = self._unfinished()
        for manifest in manifests:
            self._apply(manifest)
        return [manifest["label"] for manifest in manifests]

    def publish(
        self, name: str, commit: str, partitions: Sequence[int], below: int | None
    ) -> None:
        """Move the files staged by ``commit`` into the table, replacing those in ``partitions``.

        New files are prefixed with the commit name, so a retry can tell them from the old ones.
        """
        staged = f"{self._pending.uri}/{commit}/{name}"
        target = f"{self.location}/{name}"
        if self.specs[name].partition is None:
            Folder(self.spark, staged).move_parts(target, prefix=commit)
            return
        replaced = {f"{self.specs[name].partition[0]}={value}" for value in partitions}
        written = {entry for entry in Folder(self.spark, staged) if "=" in entry}

        def swap(partition: str) -> None:
            if partition in replaced:
                archive_path = f"{self.location}/_replaced/{commit}/{name}/{partition}"
                partition_folder = Folder(self.spark, f"{target}/{partition}")
                partition_folder.move_parts(archive_path, sparing=commit, below=below)
            Folder(self.spark, f"{staged}/{partition}").move_parts(
                f"{target}/{partition}", commit
            )

        run_in_parallel(
            self.spark, *(partial(swap, partition) for partition in written | replaced)
        )
        if written:
            clauses = " ".join(
                "PARTITION ({} = '{}')".format(*part.split("=")) for part in written
            )
            self.spark.sql(
                f"ALTER TABLE {self._table(name)} ADD IF NOT EXISTS {clauses}"
            )

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits. Rechecked until false, as another job may commit."""
        if not self._known_in_use:
            self._known_in_use = any(name.endswith(".done") for name in self._commits)
        return not self._known_in_use

    def _unfinished(self) -> list[dict]:
        """Return the manifests of incomplete commits. Only interrupted jobs leave any behind."""
        paths = (f"{folder}/{_NOTE_FILE}" for folder in self._pending.names())
        manifests = map(
            json.loads, map(self._pending.read_text, filter(self._pending.holds, paths))
        )
        return [
            manifest
            for manifest in manifests
            if not self.is_committed(manifest["label"])
        ]

    def _save(self, write: TableWrite, staging: Folder) -> list[int]:
        """Stage the files for ``write`` and return the partitions that they replace."""
        name = write.table
        partition = self.specs[write.table].partition
        df = self._shaped(name, write.rows)
        replaced = list(write.partitions)
        if self.is_new:
            df = self._merged(write, self.read(name))
        elif write.replacing is not None:
            replaced = write.buckets or self.buckets_of(write.replacing)
            df = self._merged(write, self.read_buckets(name, replaced))
        if partition:
            if self.buckets > 1 and (self.is_new or len(write.buckets or ()) != 1):
                df = _rebalance_by_library(df, partition[0])
            df = df.sortWithinPartitions(partition[0], "library_id")
        writer = df.write.options(compression=PARQUET_CODEC, **_SMALL_ROW_GROUP_OPTIONS)
        writer.parquet(f"{staging.uri}/{name}", partitionBy=partition and partition[0])
        return replaced

    def _apply(self, manifest: dict) -> None:
        size_limits = manifest.get("below", {})
        jobs = {
            name: partial(
                self.publish,
                name,
                manifest["folder"],
                buckets or (),
                size_limits.get(name),
            )
            for name, buckets in manifest["buckets"].items()
        }
        for group in (
            jobs.keys() - {manifest["last"]},
            jobs.keys() & {manifest["last"]},
        ):
            run_in_parallel(self.spark, *map(jobs.get, group))
        self._commits.create_text(f"{manifest['label']}.done", "")

    def _merged(self, write: TableWrite, existing_df: DataFrame) -> DataFrame:
        """Merge ``write`` into ``existing_df``: drop the replaced rows and append the new ones."""
        if write.replacing is not None:
            existing_df = lookup(
                existing_df, write.replacing, write.replacing.columns, "left_anti"
            )
        return self._shaped(write.table, write.rows).unionByName(existing_df)

    def _shaped(self, name: str, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema, filling missing columns with null."""
        partition = self.specs[name].partition
        if partition:
            df = df.withColumn(partition[0], expr(self._partition_sql(partition)))
        return df.to(self.spark.table(self._table(name)).schema)

    def _partition_sql(self, partition: tuple[str, str]) -> str:
        return f"cast({partition[1].format(buckets=self.buckets)} AS int)"

    def _table(self, name: str) -> str:
        return f"{_quote_identifier(self.schema)}.{name}"

    def _has_files(self, name: str) -> bool:
        return not Folder(self.spark, f"{self.location}/{name}").is_empty()

    def _create_schema(self, location: str | None) -> Folder:
        requested_uri = location and Folder(self.spark, location).uri
        clause = f"LOCATION {_string_literal(requested_uri)}" if requested_uri else ""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema)} {clause}"
        )
        database = self.spark.catalog.getDatabase(_quote_identifier(self.schema))
        folder = Folder(self.spark, unquote(database.locationUri))
        if requested_uri and requested_uri != folder.uri:
            raise ValueError(
                f"schema {self.schema} lies in {folder.uri}, not in {requested_uri}"
            )
        return folder

    def _claim_folder(self, buckets: int) -> int:
        """Create or validate the store's layout file and return its bucket count.

        Raise if a new store's table names are already taken, or if the existing layout differs.
        """
        partitions = {
            name: list(spec.partition or ()) for name, spec in self.specs.items()
        }
        if not self._folder.holds(_LAYOUT_FILE):
            conflicts = [
                name
                for name in self.specs
                if self._folder.holds(name)
                or self.spark.catalog.tableExists(self._table(name))
            ]
            if conflicts:
                raise ValueError(
                    f"schema {self.schema} already has other tables named {conflicts}"
                )
            layout = {"buckets": buckets, "partitions": partitions}
            self._folder.create_text(_LAYOUT_FILE, json.dumps(layout))
        layout = json.loads(self._folder.read_text(_LAYOUT_FILE))
        if layout.get("partitions") != partitions:
            raise ValueError(
                f"{self.location} holds other tables, or partitions them otherwise"
            )
        return layout["buckets"]

    def _create_table(self, spec: TableSpec) -> None:
        table = self._table(spec.name)
        path = f"{self.location}/{spec.name}"
        if self.spark.catalog.tableExists(table):
            return
        Folder(self.spark, path).create()
        partition_clause = (
            f"PARTITIONED BY ({spec.partition[0]} int)" if spec.partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({spec.columns}) USING parquet {partition_clause} "
            f"LOCATION {_string_literal(path)}"
        )
        if spec.partition and self._has_files(spec.name):
            self.spark.catalog.recoverPartitions(table)


def _rebalance_by_library(df: DataFrame, partition_column: str) -> DataFrame:
    """Cluster each library's rows into few files. Unlike hash partitioning, splits skewed keys."""
    if partition_column == BUCKET_COLUMN:
        return df.hint("rebalance", BUCKET_COLUMN)
    return df.repartitionByRange(partition_column, "library_id", df.columns[0])


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
