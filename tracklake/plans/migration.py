"""Migrate single-library databases with colliding ids into one warehouse, preserving history."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tracklake.model import TABLES_BY_ID_COLUMN, NORMALISED_TABLES, Tables
from tracklake.operators.ids import with_ids
from tracklake.operators.joins import lookup
from tracklake.session import run_in_parallel
from tracklake.sources.dumps import list_dumps, read_dumps
from tracklake.sources.folders import Folder, generate_unique_name
from tracklake.sources.scratch import ScratchSpace, leaving_nothing, write_and_read
from tracklake.sources.store import TableWrite
from tracklake.sources.warehouse import Warehouse

_ID_MAP_SCHEMA = (
    "library_id string, old_id bigint, new_id bigint, dangles boolean, id_column string"
)
_ROW_COUNT_KEY = ["library_id", "table_name"]


@dataclass(frozen=True)
class MigrationResult:
    """Reconciliation counts and id mappings for a migration.

    ``counts`` holds the ``dumped`` and ``stored`` row counts per library and table for this run.
    ``id_map`` covers all runs so far. It maps each ``library_id``, ``id_column`` and ``old_id`` to
    a ``new_id``, and flags orphaned foreign keys with ``dangles``.
    """

    counts: DataFrame
    id_map: DataFrame


def migrate_dumps(warehouse: Warehouse, dumps_dir: str) -> MigrationResult:
    """Load the dumps of every library not yet in the warehouse, in a single commit.

    Each row gets a new id and its foreign keys are remapped; null and orphaned keys remain so. No
    row is dropped or merged. A missing or unreadable dump fails the job before it changes anything.
    Existing libraries keep their rows and ids, so the job is safe to rerun.
    """
    warehouse.finish_interrupted()
    spark = warehouse.spark
    label = f"migration_{generate_unique_name()}"
    folder = f"{warehouse.location}/_migrations/{label}"
    with leaving_nothing(spark) as scratch:
        existing = _row_counts(warehouse.tables(), "stored")
        dumps = scratch.save(
            list_dumps(spark, dumps_dir).join(existing, "library_id", "left_anti")
        )
        _require_one_dump_of_each_table(dumps)

        def read_with_new_ids(name: str) -> DataFrame:
            df = read_dumps(dumps, dumps_dir, name).withColumnRenamed(
                f"{name}_id", "old_id"
            )
            return with_ids(df, f"{name}_id", warehouse.reserve_ids, scratch)

        tables = _for_each_table(warehouse, read_with_new_ids)
        id_maps = _for_each_table(
            warehouse, partial(_build_id_map, warehouse, tables, scratch)
        )
        reduce(DataFrame.union, id_maps.values()).write.parquet(f"{folder}/id_map")
        warehouse.commit(
            label, *(TableWrite(n, _remap_ids(n, tables[n], id_maps)) for n in tables)
        )

        source_counts = _row_counts(Tables.of(**tables), "dumped")
        target_counts = _row_counts(warehouse.tables(warehouse.select(dumps)), "stored")
        counts = write_and_read(
            source_counts.join(target_counts, _ROW_COUNT_KEY, "full"),
            f"{folder}/counts",
            spark,
        )
    if not counts.filter("NOT dumped <=> stored").isEmpty():
        raise RuntimeError(
            f"the warehouse and the dumps differ in size; see {folder}/counts"
        )
    return MigrationResult(counts, migrated_ids(warehouse))


def migrated_ids(warehouse: Warehouse) -> DataFrame:
    """Return the combined ``id_map`` of all committed migrations."""
    runs = Folder(warehouse.spark, f"{warehouse.location}/_migrations")
    paths = [
        f"{runs.uri}/{label}/id_map" for label in runs if warehouse.is_committed(label)
    ]
    return warehouse.spark.read.schema(_ID_MAP_SCHEMA).parquet(*paths)


def _require_one_dump_of_each_table(dumps: DataFrame) -> None:
    tables = dumps.groupBy("library_id").agg(
        expr("sort_array(collect_list(table_name)) found")
    )
    if mismatch := tables.filter(
        col("found") != lit(sorted(NORMALISED_TABLES))
    ).first():
        raise ValueError(
            f"library {mismatch.library_id} has the dumps {mismatch.found}, not one of each"
        )


def _for_each_table(
    warehouse: Warehouse, job: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    results = run_in_parallel(
        warehouse.spark, *(partial(job, name) for name in NORMALISED_TABLES)
    )
    return dict(zip(NORMALISED_TABLES, results))


def _build_id_map(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    scratch: ScratchSpace,
    name: str,
) -> DataFrame:
    """Map a table's old ids to new ones. Orphaned foreign keys get ids that no row will use."""
    id_column = f"{name}_id"
    source_key = ["old_id", "library_id"]
    id_map = tables[name].selectExpr(*source_key, id_column, "false AS dangles")
    if foreign_keys := [
        tables[child].select(id_column, "library_id")
        for child in TABLES_BY_ID_COLUMN[id_column][1:]
    ]:
        referenced_ids = (
            reduce(DataFrame.union, foreign_keys).toDF(*source_key).dropna().distinct()
        )
        orphaned_ids = referenced_ids.join(id_map, source_key, "left_anti")
        orphaned_ids = with_ids(orphaned_ids, id_column, warehouse.reserve_ids, scratch)
        id_map = id_map.union(orphaned_ids.selectExpr(*source_key, id_column, "true"))
    return id_map.withColumnRenamed(id_column, "new_id").withColumn(
        "id_column", lit(id_column)
    )


def _remap_ids(name: str, df: DataFrame, id_maps: Mapping[str, DataFrame]) -> DataFrame:
    """Remap a table's foreign keys. An id duplicated in a dump maps to its lowest new id."""
    for parent, id_map in id_maps.items():
        if name in TABLES_BY_ID_COLUMN[id_column := f"{parent}_id"][1:]:
            join_key = [id_column, "library_id"]
            new_ids = (
                id_map.groupBy("old_id", "library_id")
                .agg(F.min("new_id"))
                .toDF(*join_key, "new_id")
            )
            df = (
                lookup(df, new_ids, join_key, "left")
                .drop(id_column)
                .withColumnRenamed("new_id", id_column)
            )
    return df


def _row_counts(tables: Tables, name: str) -> DataFrame:
    dfs = (
        tables[n].selectExpr("library_id", f"'{n}' AS table_name")
        for n in NORMALISED_TABLES
    )
    return (
        reduce(DataFrame.union, dfs)
        .groupBy(*_ROW_COUNT_KEY)
        .agg(count("*").alias(name))
    )
