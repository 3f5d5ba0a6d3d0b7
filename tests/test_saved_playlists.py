from tests.support import (
    assert_same_rows,
    at,
    create_df,
    run_sql,
    read_table_rows,
    write_tables,
)
from tests.warehouses import open_warehouse
from tracklake.plans.imports import import_rows
from tracklake.plans.user_playlists import save_playlists
from tracklake.queries.export_sql import playlist_request_ctes_sql, m3u_sql
from tracklake.queries.imports import APPEND_PLAYS_WITHOUT_IDS_SQL
from tracklake.queries.saved_playlists import (
    refresh_user_playlists,
    save_playlist_views,
)
from tracklake.queries.workspace import RULES, working_copy
from tracklake.sources.saved_views import SavedViewStore
from tracklake.sources.tables import read_table
from tracklake.sources.warehouse import DATA_TABLES

ALL_TRACKS_SQL = "SELECT library_id, itunes_id, track_number AS row_number FROM track"


def test_new_session_evaluates_saved_views_against_current_data(
    spark, tmp_path, data_dir
):
    tables = {name: read_table_rows(data_dir, name) for name in DATA_TABLES}
    tables["play"] += (
        run_sql(data_dir, APPEND_PLAYS_WITHOUT_IDS_SQL).df().to_dict("records")
    )
    updated_dir = write_tables(tmp_path, **tables)
    sql_by_view = {
        row["view_name"]: row["sql_text"]
        for row in read_table_rows(data_dir, "view_definitions")
    }

    rows = save_playlist_views(spark, data_dir).collect()
    assert len(rows) == len(sql_by_view) - 3
    for name, sql_text, *counts in rows:
        count_sql = (
            f"SELECT count(*), count(DISTINCT library_id) FROM ({sql_by_view[name]})"
        )
        assert (sql_text, *counts) == (
            sql_by_view[name],
            *run_sql(updated_dir, count_sql).fetchone(),
        )


def test_refresh_exports_saved_views_from_imported_tables(spark, tmp_path, data_dir):
    warehouse = working_copy(spark, data_dir)
    import_rows(warehouse, read_table(spark, data_dir, "snapshot_tracks"), rules=RULES)
    tables = {name: warehouse.read(name).toArrow().to_pylist() for name in DATA_TABLES}
    updated_dir = write_tables(tmp_path / "after", **tables)
    sql_by_view = {
        row["view_name"]: row["sql_text"]
        for row in read_table_rows(data_dir, "view_definitions")
    }

    rows = refresh_user_playlists(spark, data_dir, str(tmp_path / "out")).collect()
    unknown_views = {row.playlist_name for row in rows if row.status == "unknown_view"}
    assert len(unknown_views) == 3
    request_ctes = playlist_request_ctes_sql(
        "track",
        {name: sql_by_view[name] for name in sql_by_view.keys() - unknown_views},
    )
    expected = run_sql(
        updated_dir,
        f"""WITH {request_ctes}
            SELECT library_id, view_name, if(document IS NULL, 'failed', 'written'), charted,
                   entries, document
            FROM ({m3u_sql("requests", "listings")})""",
    ).fetchall()
    library_ids = {row[0] for row in expected}
    expected += [
        (library_id, name, "unknown_view", *[None] * 3)
        for library_id in library_ids
        for name in unknown_views
    ]
    assert_same_rows(rows, expected)
    assert len(list(tmp_path.glob("out/*/*.m3u8"))) == sum(
        row.status == "written" for row in rows
    )


def test_only_valid_sql_overwrites_saved_view(spark, tmp_path):
    def save(*definitions):
        warehouse = open_warehouse(spark, tmp_path)
        return save_playlists(
            warehouse, create_df(spark, "view_definitions", definitions)
        )

    path_unsafe_name = "Mix/" * 100
    loved_sql = f"{ALL_TRACKS_SQL} WHERE loved"
    assert (
        save(
            ("mix", ALL_TRACKS_SQL),
            ("MIX", ALL_TRACKS_SQL),
            (path_unsafe_name, ALL_TRACKS_SQL),
        )
        == {}
    )
    invalid_url_sql = (
        "SELECT 'L' library_id, parse_url('a b', 'HOST') itunes_id, 1 row_number"
    )
    errors = save(("url", invalid_url_sql), ("mix", loved_sql), ("MIX", "FROM track"))
    assert errors.keys() == {"url", "MIX"} and "row_number" in errors["MIX"]
    assert_same_rows(
        open_warehouse(spark.newSession(), tmp_path).views.definitions().collect(),
        [
            ("mix", loved_sql),
            ("MIX", ALL_TRACKS_SQL),
            (path_unsafe_name, ALL_TRACKS_SQL),
        ],
    )


def test_dropped_view_is_absent_from_other_sessions_until_saved_again(spark, tmp_path):
    store, other_store = (
        SavedViewStore(session, str(tmp_path))
        for session in (spark, spark.newSession())
    )
    for name in ("mix", "MIX"):
        store.save(name, ALL_TRACKS_SQL)
    assert [store.drop(name) for name in ("mix", "mix", "never")] == [
        True,
        False,
        False,
    ]
    assert (
        other_store.texts() == {"MIX": ALL_TRACKS_SQL}
        and other_store.texts(["mix"]) == {}
    )
    store.save("mix", f"{ALL_TRACKS_SQL} WHERE loved")
    assert other_store.texts(["mix"]) == {"mix": f"{ALL_TRACKS_SQL} WHERE loved"}
