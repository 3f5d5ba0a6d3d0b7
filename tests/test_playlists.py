"""Tests for charts and user-defined playlists, using hand-computed cases."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    run_sql,
    read_table_rows,
    write_tables,
)
from tracklake.failures import SPARK_ERRORS
from tracklake.model import Tables
from tracklake.operators import charts
from tracklake.plans import user_playlists
from tracklake.plans.user_playlists import VIEW_SECONDS_SETTING, register_playlists
from tracklake.queries.charts import monthly_chart
from tracklake.queries.export_sql import playlist_request_ctes_sql, m3u_sql
from tracklake.queries.exports import export_user_playlists
from tracklake.queries.playlists import define_playlist_views
from tracklake.sources.tables import read_tables

BY_TEMPO_SQL = "SELECT library_id, itunes_id, bpm AS row_number FROM track"

# Synthetic adversarial view definition. It builds a string too large for any JVM.
OUT_OF_MEMORY_SQL = f"{BY_TEMPO_SQL} WHERE track_name = repeat('x', {2**31 - 1})"

# These follow Spark's cluster failure messages; the details are made up for the tests.
EXECUTOR_LOST_MESSAGE = (
    "Job aborted due to stage failure: ExecutorLostFailure (executor 3 exited)"
)
FETCH_FAILED_MESSAGE = (
    "Job aborted due to stage failure: org.apache.spark.shuffle.FetchFailedException"
)
UNCLASSIFIED_ERROR_MESSAGE = "key not found"


@pytest.fixture
def register_failing(spark, messy_dir, monkeypatch):
    """Register valid views whose first attempts raise the given errors; return their statuses."""
    original_register = user_playlists._register

    def register_views(**messages):
        def flaky_register(tables, name, sql_text):
            if messages[name]:
                message, jvm = messages[name].pop(0), spark._jvm
                if message == UNCLASSIFIED_ERROR_MESSAGE:
                    raise Py4JJavaError(
                        name, jvm.java.util.NoSuchElementException(message)
                    )
                raise Py4JJavaError(name, jvm.org.apache.spark.SparkException(message))
            return original_register(tables, name, sql_text)

        monkeypatch.setattr(user_playlists, "_register", flaky_register)
        definitions = create_df(
            spark, "view_definitions", [(name, BY_TEMPO_SQL) for name in messages]
        )
        views = user_playlists.try_definitions(
            read_tables(spark, messy_dir), definitions
        )
        return {view.name: view.status for view in views}

    return register_views


def test_track_excluded_by_album_cap_counts_toward_artist_cap(spark):
    # Track name -> (artist ID, album ID, December play count, expected verdict).
    cases = {
        "a": (1, 1, 9, "charted"),
        "b": (1, 1, 8, "charted"),
        "c": (1, 1, 7, "album_cap"),
        "d": (1, 2, 6, "charted"),
        "e": (1, 2, 5, "charted"),
        "f": (1, 3, 4, "artist_cap"),
        "g": (2, 4, 2, "charted"),
        "h": (2, 4, 2, "over_limit"),
        "i": (2, 5, 1, "too_few"),
    }
    tracks = [
        dict(
            track_id=ord(name),
            library_id="L",
            itunes_id=name,
            artist_id=artist_id,
            album_id=album_id,
        )
        for name, (artist_id, album_id, _, _) in cases.items()
    ]
    plays = [
        (0, "L", ord(name), at("2019-12-31 23:59:59.999999"))
        for name, (_, _, play_count, _) in cases.items()
        for _ in range(play_count)
    ]
    tables = Tables.of(
        artist=create_df(spark, "artist", [(1, "L", "P"), (2, "L", "R")]),
        album=create_df(
            spark,
            "album",
            {
                (album_id, "L", "", artist_id)
                for artist_id, album_id, *_ in cases.values()
            },
        ),
        track=create_df(spark, "track", tracks),
        play=create_df(spark, "play", [*plays, (0, "L", ord("i"), at("2020-01-01"))]),
    )
    rules = charts.ChartRules(size=5)
    chart = charts.period_chart(tables, 2019, 12, rules).orderBy("row_number").collect()
    assert "".join(row.itunes_id for row in chart) == "abdeg"
    verdicts = (
        charts.explain_monthly_charts(tables, rules).filter("year = 2019").collect()
    )
    assert {row.itunes_id: row.verdict for row in verdicts} == {
        name: case[-1] for name, case in cases.items()
    }


def test_valid_views_match_their_sql(spark, data_dir):
    rows = define_playlist_views(spark, data_dir).collect()
    valid_names = {row.view_name for row in rows if row.status == "ok"}
    assert {row.status for row in rows} == {"ok", "empty", "missing_column", "invalid"}
    expected = [
        (view["view_name"], "ok", *entry)
        for view in read_table_rows(data_dir, "view_definitions")
        if view["view_name"] in valid_names
        for entry in run_sql(
            data_dir,
            f"SELECT library_id, itunes_id, row_number FROM ({view['sql_text']})",
        ).fetchall()
    ]
    assert_same_rows([row for row in rows if row.status == "ok"], expected)


def test_exports_each_valid_view_for_every_library(spark, tmp_path, data_dir):
    manifest = export_user_playlists(spark, data_dir, str(tmp_path)).collect()
    valid_names = {row.view_name for row in manifest}
    sql_by_view = {
        row["view_name"]: row["sql_text"]
        for row in read_table_rows(data_dir, "view_definitions")
    }
    assert len(valid_names) == len(sql_by_view) - 3

    request_ctes = playlist_request_ctes_sql(
        "track", {name: sql_by_view[name] for name in valid_names}
    )
    expected = run_sql(
        data_dir,
        f"""WITH {request_ctes} SELECT library_id, view_name, charted, entries, document
            FROM ({m3u_sql("requests", "listings")})""",
    )

    def read_playlist(row):
        library_dir = tmp_path / f"library_id={row.library_id}"
        return row.file_name and (library_dir / row.file_name).read_bytes().decode()

    assert_same_rows(
        [
            (
                row.library_id,
                row.view_name,
                row.charted,
                row.entries,
                read_playlist(row),
            )
            for row in manifest
        ],
        expected.fetchall(),
    )


def test_exports_nothing_without_valid_views(spark, tmp_path, messy_dir):
    assert export_user_playlists(spark, messy_dir, str(tmp_path)).isEmpty()


def test_timeout_cancels_only_the_slow_view(spark, configure, messy_dir):
    valid_sql = "SELECT library_id, itunes_id, bpm AS row_number FROM track"
    slow_sql = f"{valid_sql} WHERE bpm < (SELECT max(hash(id)) FROM range(0, 1000000000000000, 1, 1))"
    configure({VIEW_SECONDS_SETTING: 8})
    definitions = create_df(
        spark, "view_definitions", [("good", valid_sql), ("endless", slow_sql)]
    )
    rows = register_playlists(read_tables(spark, messy_dir), definitions).collect()
    assert {(row.view_name, row.status, row.error) for row in rows} == {
        ("good", "ok", None),
        ("endless", "invalid", "it ran for more than 8 seconds"),
    }


def test_out_of_memory_view_does_not_affect_other_views(spark, messy_dir):
    definitions = create_df(
        spark,
        "view_definitions",
        [("good", BY_TEMPO_SQL), ("greedy", OUT_OF_MEMORY_SQL)],
    )
    rows = register_playlists(read_tables(spark, messy_dir), definitions).collect()
    assert {(row.view_name, row.status) for row in rows} == {
        ("good", "ok"),
        ("greedy", "invalid"),
    }


def test_only_the_view_causing_executor_loss_is_marked_invalid(register_failing):
    statuses = register_failing(
        greedy=[EXECUTOR_LOST_MESSAGE, EXECUTOR_LOST_MESSAGE],
        beside=[EXECUTOR_LOST_MESSAGE],
        after=[FETCH_FAILED_MESSAGE],
        spared=[],
    )
    assert statuses == {
        "greedy": "invalid",
        "beside": "ok",
        "after": "ok",
        "spared": "ok",
    }


@pytest.mark.parametrize(
    "messages",
    [[FETCH_FAILED_MESSAGE], [EXECUTOR_LOST_MESSAGE, FETCH_FAILED_MESSAGE]],
    ids=["first", "alone"],
)
def test_shuffle_fetch_failure_raises_instead_of_invalidating_view(
    register_failing, messages
):
    with pytest.raises(SPARK_ERRORS, match="FetchFailed"):
        register_failing(sound=list(messages))


def test_unclassified_error_invalidates_view_only_if_retry_fails(register_failing):
    statuses = register_failing(
        once=[UNCLASSIFIED_ERROR_MESSAGE],
        again=[UNCLASSIFIED_ERROR_MESSAGE, UNCLASSIFIED_ERROR_MESSAGE],
    )
    assert statuses == {"once": "ok", "again": "invalid"}


def test_health_check_failure_raises_instead_of_invalidating_view(
    register_failing, monkeypatch
):
    monkeypatch.setattr(user_playlists, "_scan_shuffle_and_write", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        register_failing(sound=[EXECUTOR_LOST_MESSAGE, EXECUTOR_LOST_MESSAGE])


def test_storage_failure_raises_instead_of_invalidating_view(spark, tmp_path):
    tables = read_tables(spark, write_tables(tmp_path))
    # Intentionally corrupt one of the test table's Parquet files.
    next(tmp_path.glob("track.parquet/*")).write_text("no Parquet at all")
    sql_text = "SELECT library_id, itunes_id, bpm AS row_number FROM track"
    with pytest.raises(SPARK_ERRORS):
        register_playlists(
            tables, create_df(spark, "view_definitions", [("sound", sql_text)])
        )
