"""Scratch warehouses, table stores and a fixed clock for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tracklake.operators.importing.snapshots import import_marks
from tracklake.plans.imports import ImportRules
from tracklake.sources.scratch import new_scratch_folder
from tracklake.sources.store import TableSpec, TableStore, estimate_bucket_count
from tracklake.sources.tables import read_tables, table_path
from tracklake.sources.warehouse import DATA_TABLES, Warehouse

CLOCK = datetime(2019, 6, 1)
RULES = ImportRules(clock=CLOCK)


def new_warehouse(spark: SparkSession, data_path: str) -> Warehouse:
    """Create an empty warehouse in a new schema, estimating its bucket count from ``data_path``."""
    folder = new_scratch_folder(spark, "warehouse")
    return Warehouse(
        spark, folder.name, folder.uri, estimate_bucket_count(spark, data_path)
    )


def working_copy(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = DATA_TABLES
) -> Warehouse:
    """Create a warehouse initialised from the stored tables in ``data_dir``."""
    warehouse = new_warehouse(spark, table_path(data_dir, "staged_tracks"))
    stored = read_tables(spark, data_dir)
    warehouse.start_from({name: stored[name] for name in table_names})
    return warehouse


def catalogue_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a working copy for jobs that only insert artists and albums.

    Only the snapshot timestamps are copied from the staging table.
    """
    warehouse = new_warehouse(spark, table_path(data_dir, "track"))
    stored = read_tables(spark, data_dir)
    tables = {name: stored[name] for name in ("artist", "album", "track")}
    warehouse.start_from(tables | {"import_marks": import_marks(stored.staged_tracks)})
    return warehouse


def new_store(
    spark: SparkSession, specs: Sequence[TableSpec], data_path: str
) -> TableStore:
    """Create empty tables in a new schema, estimating their bucket count from ``data_path``."""
    folder = new_scratch_folder(spark, "tables")
    return TableStore(
        spark, folder.name, specs, folder.uri, estimate_bucket_count(spark, data_path)
    )
