"""User-defined SQL playlists, isolated so that one invalid definition cannot fail the others."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tracklake.failures import (
    SPARK_ERRORS,
    is_cluster_failure,
    is_exhaustion,
    is_query_error,
    root_cause_message,
)
from tracklake.model import Tables
from tracklake.operators.documents import DEFAULT_FORMAT
from tracklake.plans.exports import Export, export_for_libraries
from tracklake.session import JobTimeoutError, run_in_parallel, time_limit
from tracklake.sources.folders import generate_unique_name
from tracklake.sources.scratch import ScratchSpace, leaving_nothing, materialize
from tracklake.sources.user_sql import QueryRejectedError, UserQuery
from tracklake.sources.views import (
    NotAPlaylist,
    as_playlist,
    drop_playlist,
    expose_tables,
    offer_playlist,
    read_playlist,
    read_view,
)
from tracklake.sources.warehouse import LibrarySelection, Warehouse

log = logging.getLogger(__name__)

# Per-view timeout, disabled by default. A view that exceeds it is cancelled and marked invalid.
VIEW_SECONDS_SETTING = "spark.tracklake.viewSeconds"

_REPORT = (
    "view_name string, status string, library_id string, itunes_id string, row_number bigint, "
    "error string"
)


@dataclass(frozen=True)
class View:
    """The result of evaluating a view definition, which is valid unless ``error`` is set."""

    name: str
    sql_text: str
    status: str
    entries: DataFrame | None = None
    error: str | None = None


def register_playlists(tables: Tables, definitions: DataFrame) -> DataFrame:
    """Register and run a view for each ``view_name`` and ``sql_text``, and return all entries.

    Entries have ``status`` ``ok``. A view with no entries yields one row with status ``empty``,
    ``missing_column`` or ``invalid``. The last two include an ``error`` and leave any existing view
    in place.
    """
    return view_rows(definitions.sparkSession, try_definitions(tables, definitions))


def save_playlists(warehouse: Warehouse, definitions: DataFrame) -> dict[str, str]:
    """Save the valid definitions to the warehouse, and return the others' errors by view name.

    Each definition is run before it overwrites a saved view of the same name.
    """
    with leaving_nothing(warehouse.spark):
        views = try_definitions(warehouse.tables(), definitions)
    for view in views:
        if not view.error:
            warehouse.views.save(view.name, view.sql_text)
    return {view.name: view.error for view in views if view.error}


def describe_saved_playlists(warehouse: Warehouse) -> DataFrame:
    """Return each saved view's ``sql_text`` and current ``view_rows`` and ``libraries`` counts."""
    definitions = warehouse.views.definitions()
    counts = (
        register_playlists(warehouse.tables(), definitions)
        .groupBy("view_name")
        .agg(
            expr("count_if(status = 'ok') AS view_rows"),
            expr("count(DISTINCT library_id) AS libraries"),
        )
    )
    return definitions.join(counts, "view_name")


def export_definitions(
    tables: Tables,
    definitions: DataFrame,
    out_dir: str,
    file_format: str = DEFAULT_FORMAT,
) -> Export:
    """Export one playlist file per library and valid definition, named after its view."""
    spark = definitions.sparkSession
    with leaving_nothing(spark):
        valid_views = [
            view for view in try_definitions(tables, definitions) if not view.error
        ]
        entries = view_rows(spark, valid_views).filter("status = 'ok'")
        views = {view.name: view.name for view in valid_views}
        return export_for_libraries(tables, entries, views, out_dir, file_format)


def try_definitions(tables: Tables, definitions: DataFrame) -> list[View]:
    """Run each definition, and register the valid ones as views in this session.

    Definitions are collected to the driver because Spark has to plan their SQL; entries are not.
    """
    expose_tables(tables)
    texts = definitions.select("view_name", "sql_text").collect()
    return _validate_views(tables, texts, partial(_register, tables))


def run_saved_views(
    warehouse: Warehouse,
    names: Iterable[str],
    selection: LibrarySelection | None = None,
) -> list[View]:
    """Run the saved views among ``names``, for all libraries or for a ``selection``.

    Each table is filtered to the selected libraries, unless the view compares libraries within it.
    """
    full_tables = warehouse.tables()
    selected_tables = warehouse.tables(selection)

    def run_view(_: str, sql_text: str) -> DataFrame:
        query = UserQuery(sql_text, full_tables)
        if selection is None:
            return materialize(as_playlist(query.over(full_tables)))
        cross_library = query.tables_across_libraries()
        tables = Tables(
            lambda name: (
                full_tables[name] if name in cross_library else selected_tables[name]
            )
        )
        return materialize(selection.of(as_playlist(query.over(tables))))

    return _validate_views(
        selected_tables, warehouse.views.texts(set(names)).items(), run_view
    )


def view_rows(spark: SparkSession, views: Sequence[View]) -> DataFrame:
    """Union the entries of all ``views``, with a placeholder row for each view that has none."""
    schema = StructType.fromDDL(_REPORT)
    placeholder = spark.range(1, numPartitions=1)

    def build_report_rows(view: View) -> DataFrame:
        labels = {"view_name": view.name, "status": view.status, "error": view.error}
        entries = placeholder if view.entries is None else view.entries
        return entries.withColumns(
            {name: lit(text) for name, text in labels.items()}
        ).to(schema)

    return reduce(
        DataFrame.union, map(build_report_rows, views), placeholder.limit(0).to(schema)
    )


def _register(tables: Tables, name: str, sql_text: str) -> DataFrame:
    """Register a playlist view and return its entries.

    The SQL runs under a temporary name first, so an invalid query leaves the old view in place.
    """
    spark = tables.track.sparkSession
    temp_view = f"trial_{generate_unique_name()}"
    offer_playlist(UserQuery(sql_text, tables).over(tables), temp_view)
    try:
        entries = materialize(read_playlist(spark, temp_view))
        offer_playlist(read_view(spark, temp_view), name)
        return entries
    except NotAPlaylist:
        # Force execution, so that a query that also fails at runtime is reported as invalid.
        read_view(spark, temp_view).write.format("noop").mode("append").save()
        raise
    finally:
        drop_playlist(spark, temp_view)


def _validate_views(
    tables: Tables,
    texts: Collection[tuple[str, str]],
    run_view: Callable[[str, str], DataFrame],
) -> list[View]:
    """Call ``run_view`` on each name and SQL text, capturing view errors but not cluster failures.

    A view that runs out of memory also kills concurrent tasks, so the errors do not identify the
    cause. All views that failed with it are retried sequentially. A view that still runs out of
    memory in isolation is marked invalid, provided that a health check job on ``tables`` succeeds.
    An error attributable to neither the view nor the cluster is also reported only if it recurs.
    """
    spark = tables.track.sparkSession
    timeout_seconds = float(spark.conf.get(VIEW_SECONDS_SETTING, "0"))

    def evaluate_view(name: str, sql_text: str) -> View | Exception:
        try:
            with time_limit(spark, timeout_seconds):
                entries = run_view(name, sql_text)
            if entries.isEmpty():
                return View(name, sql_text, "empty")
            return View(name, sql_text, "ok", entries)
        except (
            NotAPlaylist,
            QueryRejectedError,
            JobTimeoutError,
            *SPARK_ERRORS,
        ) as error:
            return (
                _build_failed_view(name, sql_text, error)
                if _is_deterministic_error(error)
                else error
            )

    def retry_in_isolation(name: str, sql_text: str, first_error: Exception) -> View:
        log.warning(
            "playlist %r is run again, alone, after: %s",
            name,
            root_cause_message(first_error),
        )
        outcome = evaluate_view(name, sql_text)
        if isinstance(outcome, View):
            return outcome
        if is_exhaustion(outcome):
            _scan_shuffle_and_write(tables)
        elif is_cluster_failure(outcome):
            raise outcome
        return _build_failed_view(name, sql_text, outcome)

    outcomes = run_in_parallel(
        spark, *(partial(evaluate_view, *definition) for definition in texts)
    )
    errors = (outcome for outcome in outcomes if not isinstance(outcome, View))
    cluster_failures = list(filter(is_cluster_failure, errors))
    if cluster_failures and not any(map(is_exhaustion, cluster_failures)):
        raise cluster_failures[0]
    return [
        (
            outcome
            if isinstance(outcome, View)
            else retry_in_isolation(*definition, outcome)
        )
        for outcome, definition in zip(outcomes, texts)
    ]


def _is_deterministic_error(error: Exception) -> bool:
    """Return whether a retry is certain to fail as well."""
    cause = error.__cause__ if isinstance(error, QueryRejectedError) else error
    return not isinstance(cause, SPARK_ERRORS) or is_query_error(cause)


def _build_failed_view(name: str, sql_text: str, error: Exception) -> View:
    log.warning("playlist %r is unusable: %s", name, root_cause_message(error))
    status = "missing_column" if isinstance(error, NotAPlaylist) else "invalid"
    return View(name, sql_text, status, error=root_cause_message(error))


def _scan_shuffle_and_write(tables: Tables) -> None:
    with ScratchSpace(tables.track.sparkSession) as scratch:
        scratch.save(tables.track.groupBy("library_id").count())
