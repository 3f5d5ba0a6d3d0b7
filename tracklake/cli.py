"""Command-line interface: ``python -m tracklake <job> --schema <name> ...``."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tracklake.functions.playlist_xml import DEFAULT_XML_OPTIONS, XmlOptions
from tracklake.model import SCHEMAS
from tracklake.operators.documents import DEFAULT_FORMAT, FILE_ENDINGS
from tracklake.operators.importing.snapshots import SnapshotBatch, ImportOrder
from tracklake.operators.quality import all_violations
from tracklake.plans.backfill import backfill_plays
from tracklake.plans.compaction import DEFAULT_MAX_SMALL_FILES, compact
from tracklake.plans.copies import merge_copies_into
from tracklake.plans.exports import Export, export_view, offer_saved_view
from tracklake.plans.imports import ImportRules, import_inbox, import_rows
from tracklake.plans.migration import migrate_dumps
from tracklake.plans.refresh import PlaylistList, StandingPlaylists, refresh_playlists
from tracklake.plans.repair import repair_into
from tracklake.plans.user_playlists import save_playlists
from tracklake.session import build_session
from tracklake.sources.database import Database
from tracklake.sources.inbox import file_delivery, read_inbox
from tracklake.sources.notices import announce_unnoticed
from tracklake.sources.scratch import ScratchSpace
from tracklake.sources.store import DEFAULT_BUCKETS
from tracklake.sources.tables import read_tables
from tracklake.sources.views import define_playlist, expose_tables, offer_playlist
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming.imports import (
    ListedInbox,
    NoticedInbox,
    start_import,
    start_import_and_refresh,
)

_INBOX_HELP = "holds library_id=<id>/<name>.xml"
_IMPORT_STATE_TABLES = ("staged_tracks", "import_marks")


def adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize a new warehouse from a directory of existing Parquet tables."""
    warehouse.adopt(read_tables(warehouse.spark, args.data_dir))


def migrate(warehouse: Warehouse, args: Namespace) -> None:
    """Load CSV dumps of single-library databases, assigning new ids to their rows."""
    migrate_dumps(warehouse, args.dumps).counts.groupBy("table_name").sum(
        "stored"
    ).show()


def run_import(warehouse: Warehouse, args: Namespace) -> None:
    """Import library snapshots from XML files or a Parquet table."""
    order = ImportOrder(args.order)
    rules = _import_rules_from_args(args)
    if args.inbox:
        run = import_inbox(warehouse, args.inbox, order, rules)
    else:
        run = import_rows(warehouse, _read_snapshot_rows(warehouse, args), order, rules)
    run.snapshots().groupBy("status").count().orderBy("status").show()


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill plays from snapshots that arrived too late to be imported."""
    with ScratchSpace(warehouse.spark) as scratch:
        if args.inbox:
            batch = file_delivery(read_inbox(warehouse.spark, args.inbox), scratch)
        else:
            batch = SnapshotBatch.of_rows(_read_snapshot_rows(warehouse, args))
        run = backfill_plays(warehouse, batch, args.clock)
    run.snapshots().groupBy("status").count().orderBy("status").show()


def save_view(warehouse: Warehouse, args: Namespace) -> int:
    """Validate a playlist's SQL and save it in the warehouse. Exit with 1 if it is rejected."""
    rows = [(args.view, args.sql_file.read_text(encoding="utf-8"))]
    definitions = warehouse.spark.createDataFrame(rows, SCHEMAS["view_definitions"])
    return 1 if save_playlists(warehouse, definitions) else 0


def drop_view(warehouse: Warehouse, args: Namespace) -> int:
    """Drop a saved playlist view, keeping its exported files. Exit with 1 if it does not exist."""
    if warehouse.views.drop(args.view):
        return 0
    print(f"no view is saved as {args.view!r}")
    return 1


def list_views(warehouse: Warehouse, args: Namespace) -> None:
    """Print the saved playlist views."""
    for name, sql_text in warehouse.views.texts().items():
        print(f"-- {name}\n{sql_text}\n")


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Export one playlist per library from a saved or built-in playlist, a view or a query."""
    spark = warehouse.spark
    tables = warehouse.tables()
    expose_tables(tables)
    if args.sql_file:
        define_playlist(spark, args.view, args.sql_file.read_text(encoding="utf-8"))
    elif args.url:
        offer_playlist(_database_from_args(args).playlist(spark, args.view), args.view)
    elif (
        not offer_saved_view(warehouse, args.view)
        and args.view in _standing_playlists_from_args(args).titles()
    ):
        _standing_playlists_from_args(args).offer_views(tables)
    output_args = (args.name, args.out, args.format, _xml_options_from_args(args))
    _show_summary(
        export_view(tables, args.view, *output_args, only_changed=args.only_changed)
    )


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Run an import, then refresh the playlists of every library."""
    run_import(warehouse, args)
    _show_summary(refresh_playlists(warehouse, args.out, _playlists_from_args(args)))


def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Import XML files as they arrive; with --out, refresh the changed libraries' playlists too."""
    listed_inbox = ListedInbox(args.inbox, args.files_per_batch)
    inbox = NoticedInbox(args.inbox) if args.notices else listed_inbox
    if args.out:
        query = start_import_and_refresh(
            warehouse,
            inbox,
            args.out,
            _import_rules_from_args(args),
            _playlists_from_args(args),
            args.interval,
        )
    else:
        query = start_import(
            warehouse, inbox, _import_rules_from_args(args), interval=args.interval
        )
    query.awaitTermination()


def announce(warehouse: Warehouse, args: Namespace) -> None:
    """Write arrival notifications for inbox files that do not have one."""
    print(f"{announce_unnoticed(warehouse.spark, args.inbox)} new notices")


def run_compaction(warehouse: Warehouse, args: Namespace) -> None:
    """Compact partitions in which imports have left many small files."""
    for table, partitions in compact(warehouse, args.max_small_files).items():
        print(f"{table}: {len(partitions)} partitions rewritten")


def audit(warehouse: Warehouse, args: Namespace) -> int:
    """Write all constraint violations to a new table. Exit with 1 if there are any."""
    all_violations(warehouse.tables(), args.clock).write.parquet(args.out)
    violations = warehouse.spark.read.parquet(args.out)
    rule_columns = ["audit", "table_name", "rule"]
    violations.groupBy(*rule_columns).count().orderBy(*rule_columns).show(
        50, truncate=False
    )
    return 0 if violations.isEmpty() else 1


def repair(warehouse: Warehouse, args: Namespace) -> int:
    """Copy the warehouse without invalid or duplicate rows. Exit with 1 if violations remain."""
    target = Warehouse(
        warehouse.spark, args.to_schema, args.to_location, warehouse.buckets
    )
    result = repair_into(target, warehouse.tables(), args.clock, _IMPORT_STATE_TABLES)
    warehouse.views.copy_to(target.views)
    result.actions.groupBy("table_name", "action").count().orderBy(
        "table_name", "action"
    ).show()
    return 0 if result.breaches.isEmpty() else 1


def merge_copies(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the warehouse, merging libraries that share external ids."""
    target = Warehouse(
        warehouse.spark, args.to_schema, args.to_location, warehouse.buckets
    )
    result = merge_copies_into(target, warehouse.tables(), _IMPORT_STATE_TABLES)
    warehouse.views.copy_to(target.views)
    result.heirs.groupBy("merged_library_id", "library_id").count().show()


def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the artist, album, track and play tables to a relational database."""
    _database_from_args(args).publish(warehouse.tables())


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tracklake").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    warehouse = Warehouse(spark, args.schema, args.location, args.buckets)
    return args.job(warehouse, args) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tracklake")
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job, add_options in (
        ("adopt", adopt, _add_adopt_options),
        ("migrate", migrate, _add_migrate_options),
        ("import", run_import, _add_import_options),
        ("backfill", backfill, _add_backfill_options),
        ("save-view", save_view, _add_save_view_options),
        ("drop-view", drop_view, _add_view_option),
        ("views", list_views, lambda _: None),
        ("export", export, _add_export_options),
        ("refresh", refresh, _add_refresh_options),
        ("watch", watch, _add_watch_options),
        ("announce", announce, _add_inbox_option),
        ("compact", run_compaction, _add_compact_options),
        ("audit", audit, _add_audit_options),
        ("repair", repair, _add_repair_options),
        ("merge-copies", merge_copies, _add_target_options),
        ("publish", publish, _add_database_options),
    ):
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--schema", required=True, help="the warehouse's Spark schema"
        )
        command.add_argument(
            "--location", help="its folder, if not the catalog's default"
        )
        command.add_argument(
            "--buckets",
            type=int,
            default=DEFAULT_BUCKETS,
            help="partitions of a new warehouse",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        add_options(command)
    return parser


def _add_adopt_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--data-dir", required=True, help="holds <table>.parquet for each table"
    )


def _add_migrate_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--dumps", required=True, help="holds library_id=<id>/<table>.csv"
    )


def _add_snapshot_options(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--inbox", help=_INBOX_HELP)
    source.add_argument("--rows", help="a Parquet table shaped like snapshot_tracks")


def _add_backfill_options(command: ArgumentParser) -> None:
    _add_snapshot_options(command)
    _add_clock_option(command)


def _add_import_options(command: ArgumentParser) -> None:
    _add_snapshot_options(command)
    orders = [order.value for order in ImportOrder]
    command.add_argument("--order", choices=orders, default=ImportOrder.NEWEST.value)
    _add_rule_options(command)


def _add_view_option(command: ArgumentParser) -> None:
    command.add_argument("--view", required=True)


def _add_save_view_options(command: ArgumentParser) -> None:
    _add_view_option(command)
    command.add_argument(
        "--sql-file", required=True, type=Path, help="the query of the view"
    )


def _add_export_options(command: ArgumentParser) -> None:
    command.add_argument("--view", default="year_2019")
    command.add_argument("--name", default="Top 2019", help="title and file name")
    command.add_argument("--sql-file", type=Path, help="a query that defines the view")
    command.add_argument(
        "--literal", action="store_true", help="any compilation text is true"
    )
    _add_playlist_options(command)
    _add_database_options(command, required=False)


def _add_refresh_options(command: ArgumentParser) -> None:
    _add_import_options(command)
    _add_cycle_options(command)


def _add_inbox_option(command: ArgumentParser) -> None:
    command.add_argument("--inbox", required=True, help=_INBOX_HELP)


def _add_watch_options(command: ArgumentParser) -> None:
    _add_inbox_option(command)
    command.add_argument(
        "--interval", help="such as '2 hours'; by default, catch up and end"
    )
    source = command.add_mutually_exclusive_group()
    source.add_argument(
        "--notices", action="store_true", help="follow notices, and list nothing"
    )
    source.add_argument("--files-per-batch", type=int)
    _add_rule_options(command)
    _add_cycle_options(command, required=False)


def _add_compact_options(command: ArgumentParser) -> None:
    command.add_argument("--max-small-files", type=int, default=DEFAULT_MAX_SMALL_FILES)


def _add_audit_options(command: ArgumentParser) -> None:
    command.add_argument("--out", required=True, help="a new folder for the report")
    _add_clock_option(command)


def _add_target_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--to-schema", required=True, help="the new warehouse's Spark schema"
    )
    command.add_argument(
        "--to-location", help="its folder, if not the catalog's default"
    )


def _add_repair_options(command: ArgumentParser) -> None:
    _add_target_options(command)
    _add_clock_option(command)


def _add_rule_options(command: ArgumentParser) -> None:
    literal_help = (
        "use the wider existence tests; in XML playlists, any compilation text is true"
    )
    command.add_argument("--literal", action="store_true", help=literal_help)
    _add_clock_option(command)


def _add_clock_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--clock", type=datetime.fromisoformat, help="now, for future dates"
    )


def _add_playlist_options(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--out", required=required, help="the folder for playlist files"
    )
    command.add_argument("--year", type=int, default=StandingPlaylists.year)
    command.add_argument(
        "--months", type=int, nargs="*", default=StandingPlaylists.months
    )
    command.add_argument("--format", choices=list(FILE_ENDINGS), default=DEFAULT_FORMAT)
    command.add_argument("--music-folder", default=DEFAULT_XML_OPTIONS.music_folder)
    command.add_argument(
        "--library-persistent-id", default=DEFAULT_XML_OPTIONS.library_persistent_id
    )
    command.add_argument(
        "--only-changed", action="store_true", help="leave equal files alone"
    )


def _add_cycle_options(command: ArgumentParser, required: bool = True) -> None:
    _add_playlist_options(command, required)
    command.add_argument(
        "--playlist",
        action="append",
        default=[],
        metavar="NAME=VIEW",
        help="export a saved view",
    )
    command.add_argument(
        "--only-saved", action="store_true", help="leave out the standing ones"
    )


def _add_database_options(command: ArgumentParser, required: bool = True) -> None:
    login_help = "TRACKLAKE_DB_USER and TRACKLAKE_DB_PASSWORD log in"
    command.add_argument(
        "--url", required=required, help=f"a database's JDBC URL; {login_help}"
    )
    command.add_argument("--db-schema", default="music")


def _database_from_args(args: Namespace) -> Database:
    credentials = {
        key: os.environ.get(f"TRACKLAKE_DB_{key.upper()}")
        for key in ("user", "password")
    }
    properties = {key: value for key, value in credentials.items() if value is not None}
    return Database(args.url, args.db_schema, properties)


def _read_snapshot_rows(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return warehouse.spark.read.schema(SCHEMAS["snapshot_tracks"]).parquet(args.rows)


def _import_rules_from_args(args: Namespace) -> ImportRules:
    return ImportRules(args.clock, args.literal)


def _standing_playlists_from_args(args: Namespace) -> StandingPlaylists:
    return StandingPlaylists(args.year, tuple(args.months))


def _playlists_from_args(args: Namespace) -> PlaylistList:
    pairs = (playlist.rpartition("=") for playlist in args.playlist)
    saved = {name or view: view for name, _, view in pairs}
    builtin = None if args.only_saved else _standing_playlists_from_args(args)
    return PlaylistList(
        builtin, saved, args.only_changed, args.format, _xml_options_from_args(args)
    )


def _xml_options_from_args(args: Namespace) -> XmlOptions:
    return XmlOptions(None, args.music_folder, args.library_persistent_id, args.literal)


def _show_summary(result: Export) -> None:
    result.manifest.groupBy("playlist_name", "status").count().orderBy(
        "playlist_name"
    ).show()
