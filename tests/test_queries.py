"""Check every query that has reference SQL against the results of that SQL."""

import importlib
import pkgutil

import pytest

import tracklake.queries
from tests.support import assert_matches_sql, write_tables

_EXCLUDED_COLUMNS_BY_SUFFIX = {
    "_SQL": (),
    "_WITHOUT_DOCUMENT_SQL": ("document",),
    "_WITHOUT_IDS_SQL": None,
}
_GENERATED_ID_COLUMNS = {
    "merge_artists": "artist_id",
    "merge_albums": "album_id",
    "append_plays": "play_id",
}

# Imports are slow even on small inputs, and are also covered by dedicated tests.
_SLOW_MODULES = ("imports", "streams", "consolidation")
_SLOW_QUERIES = (
    "scheduled_refresh",
    "refresh_changed_playlists",
    "export_changed_playlists",
)


def _discover_cases():
    for module_info in pkgutil.iter_modules(tracklake.queries.__path__):
        module = importlib.import_module(f"tracklake.queries.{module_info.name}")
        for name, query in vars(module).items():
            for suffix, excluded_columns in _EXCLUDED_COLUMNS_BY_SUFFIX.items():
                sql = getattr(module, name.upper() + suffix, None)
                if sql and getattr(query, "__module__", None) == module.__name__:
                    yield pytest.param(query, sql, excluded_columns, id=name)


CASES = list(_discover_cases())
QUICK_CASES = [
    case
    for case in CASES
    if not case.values[0].__module__.endswith(_SLOW_MODULES)
    and case.id not in _SLOW_QUERIES
]


def _assert_query_matches_sql(spark, input_dir, query, sql, excluded_columns):
    result_df = query(spark, input_dir)
    if excluded_columns is None:
        excluded_columns = [_GENERATED_ID_COLUMNS.get(query.__name__, "track_id")]
        ids = [row[0] for row in result_df.select(*excluded_columns).collect()]
        assert None not in ids and len(set(ids)) == len(ids)
    assert_matches_sql(result_df.drop(*excluded_columns), input_dir, sql)


@pytest.mark.parametrize(("query", "sql", "left_out"), CASES)
def test_matches_sql_on_messy_data_with_cluster_settings(
    spark, as_on_a_cluster, messy_dir, query, sql, left_out
):
    _assert_query_matches_sql(spark, messy_dir, query, sql, left_out)


@pytest.mark.parametrize(("query", "sql", "left_out"), QUICK_CASES)
def test_matches_sql_on_messy_data_without_oversized_groups(
    spark, messy_dir, query, sql, left_out
):
    _assert_query_matches_sql(spark, messy_dir, query, sql, left_out)


@pytest.mark.parametrize(("query", "sql", "left_out"), QUICK_CASES)
def test_matches_sql_on_sample_tables(spark, data_dir, query, sql, left_out):
    _assert_query_matches_sql(spark, data_dir, query, sql, left_out)


@pytest.mark.parametrize(("query", "sql", "left_out"), CASES)
def test_matches_sql_on_empty_tables(spark, tmp_path, query, sql, left_out):
    _assert_query_matches_sql(spark, write_tables(tmp_path), query, sql, left_out)
