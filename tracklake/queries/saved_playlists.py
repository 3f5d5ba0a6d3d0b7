"""Queries that persist user playlists in the warehouse and use them by name in a new session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.model import NORMALISED_TABLES
from tracklake.operators.importing.snapshots import SnapshotBatch
from tracklake.plans.imports import extend_plays
from tracklake.plans.refresh import PlaylistList, run_cycle
from tracklake.plans.user_playlists import describe_saved_playlists, save_playlists
from tracklake.queries.workspace import RULES, working_copy
from tracklake.sources.folders import generate_unique_name
from tracklake.sources.scratch import ScratchSpace, leaving_nothing, new_scratch_folder
from tracklake.sources.tables import read_table
from tracklake.sources.warehouse import Warehouse


def save_playlist_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the valid views, append the latest plays, and list the views from a new session.

    The result includes each view's SQL and its row and library counts after the append.
    """
    warehouse = working_copy(spark, data_dir, NORMALISED_TABLES)
    save_playlists(warehouse, read_table(spark, data_dir, "view_definitions"))
    extend_plays(warehouse)

    reopened = _reopen_in_new_session(warehouse)
    with leaving_nothing(reopened.spark):
        return ScratchSpace(spark).save(describe_saved_playlists(reopened))


def refresh_user_playlists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run one refresh cycle: import the latest snapshots, then export each saved view by name."""
    definitions_df = read_table(spark, data_dir, "view_definitions")
    warehouse = working_copy(spark, data_dir)
    warehouse.commit("load")
    save_playlists(warehouse, definitions_df)
    views = {name: name for (name,) in definitions_df.select("view_name").collect()}

    reopened = _reopen_in_new_session(warehouse)
    batch = SnapshotBatch.of_rows(
        read_table(reopened.spark, data_dir, "snapshot_tracks")
    )
    folder = out_dir or new_scratch_folder(spark, "playlists").uri
    with ScratchSpace(reopened.spark) as scratch:
        _, export = run_cycle(
            reopened, batch, folder, RULES, PlaylistList(None, views), scratch
        )
        join_keys = ["library_id", "playlist_name"]
        statuses_df = export.manifest.select(*join_keys, "status", "charted", "entries")
        documents_df = export.documents().select(*join_keys, "document")
        return ScratchSpace(spark).save(
            statuses_df.join(documents_df, join_keys, "left")
        )


def _reopen_in_new_session(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse in a new Spark session, using only its location."""
    return Warehouse(
        warehouse.spark.newSession(),
        f"later_{generate_unique_name()}",
        warehouse.location,
    )
