"""Queries on a subset of libraries scan only those libraries, regardless of warehouse size."""

import re

import pytest
from pyspark.sql.functions import count, lit

from tests.support import at, create_df, read_table_rows
from tests.warehouses import open_warehouse
from tracklake.operators.importing.merge import unrecorded_plays
from tracklake.sources.tables import read_tables
from tracklake.sources.user_sql import UserQuery
from tracklake.sources.warehouse import LibrarySelection

BASE_SQL = "SELECT library_id, itunes_id, bpm AS row_number FROM track t"
RANKED_SQL_TEMPLATE = "SELECT library_id, itunes_id, rank() OVER ({} ORDER BY track_id) row_number FROM track"
UNPLAYED_FILTER_TEMPLATE = (
    "NOT EXISTS (SELECT 1 FROM play p WHERE p.track_id = t.track_id {})"
)

# View SQL -> tables that cannot be proven safe to filter by library.
VIEWS = {
    f"{BASE_SQL} JOIN artist USING (library_id, artist_id)": set(),
    f"{BASE_SQL} LEFT JOIN album USING (library_id, album_id) WHERE release_year IS NULL": set(),
    f"{BASE_SQL} WHERE {UNPLAYED_FILTER_TEMPLATE.format('AND p.library_id = t.library_id')}": set(),
    f"WITH e AS ({BASE_SQL}) SELECT * FROM e UNION ALL SELECT * FROM e WHERE row_number > 120": set(),
    RANKED_SQL_TEMPLATE.format("PARTITION BY library_id"): set(),
    RANKED_SQL_TEMPLATE.format(""): {"track"},
    f"{BASE_SQL} ORDER BY track_id LIMIT 60": {"track"},
    f"{BASE_SQL} WHERE length > (SELECT avg(length) FROM track)": {"track"},
    f"{BASE_SQL} WHERE {UNPLAYED_FILTER_TEMPLATE.format('')}": {"play"},
    f"{BASE_SQL} UNION ALL SELECT '7', itunes_id, 1 FROM track WHERE loved": {"track"},
    BASE_SQL.replace("library_id", "if(loved, '7', library_id) AS library_id"): {
        "track"
    },
    BASE_SQL.replace("library_id", "who AS library_id")
    + ", VALUES '7' AS v(who)": {"track"},
    f"{BASE_SQL} WHERE bpm < (SELECT count(*) FROM album)": {"album"},
    f"{BASE_SQL} WHERE library_id = '7' AND bpm < (SELECT count(*) FROM album)": {
        "album",
        "track",
    },
}


@pytest.fixture(scope="module")
def warehouse(spark, messy_dir, tmp_path_factory):
    warehouse = open_warehouse(spark, tmp_path_factory.mktemp("selective"), messy_dir)
    for i, sql_text in enumerate(VIEWS):
        warehouse.views.save(str(i), sql_text)
    return warehouse


def _make_libraries_df(spark, *library_ids):
    return create_df(spark, "library_id string", zip(library_ids))


def _make_plays_df(spark, num_libraries, plays_per_library=300):
    return spark.range(plays_per_library * num_libraries).selectExpr(
        "id AS play_id",
        f"string(id % {num_libraries}) AS library_id",
        "id AS track_id",
        "timestamp_ntz'2019-03-01' AS played_at",
    )


def _count_scanned_plays(executed_df):
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        node
        for node in map(leaves.apply, range(leaves.size()))
        if "play" in node.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_flags_only_tables_with_cross_library_dependencies(spark, data_dir):
    tables = read_tables(spark, data_dir)
    assert {
        sql_text: UserQuery(sql_text, tables).tables_across_libraries()
        for sql_text in VIEWS
    } == VIEWS
    for view in read_table_rows(data_dir, "view_definitions")[:7]:
        assert not UserQuery(view["sql_text"], tables).tables_across_libraries()


@pytest.mark.parametrize(
    "sql_text",
    [
        f"WITH e AS ({BASE_SQL} WHERE rand() < 2) SELECT a.* FROM e a JOIN e b USING (itunes_id)",
        f"{BASE_SQL}, LATERAL (SELECT count(*) FROM track o WHERE o.itunes_id = t.itunes_id) n(n) "
        "WHERE n > 1",
        f"WITH RECURSIVE e AS ({BASE_SQL} UNION ALL SELECT t.library_id, e.itunes_id, row_number + 99 "
        "FROM e JOIN track t USING (itunes_id) WHERE row_number < 130) SELECT * FROM e",
        f"{BASE_SQL} WHERE itunes_id IN (SELECT itunes_id FROM track GROUP BY 1 HAVING count(*) > 9)",
    ],
    ids=["shared", "lateral", "recursive", "popular"],
)
def test_detects_cross_library_dependencies_in_ctes_and_subqueries(
    spark, data_dir, sql_text
):
    assert (
        "track"
        in UserQuery(sql_text, read_tables(spark, data_dir)).tables_across_libraries()
    )


def test_plays_scanned_for_one_library_do_not_grow_with_library_count(
    spark, tmp_path, configure
):
    def count_rows_scanned(num_libraries):
        warehouse = open_warehouse(spark, tmp_path / str(num_libraries))
        plays_df = _make_plays_df(spark, num_libraries)
        warehouse.load({"play": plays_df})
        selected_df = warehouse.tables(
            warehouse.select(_make_libraries_df(spark, "17"))
        ).play
        incoming_df = plays_df.filter("play_id IN (17, 18)").withColumn(
            "library_id", lit("17")
        )
        new_plays_df = unrecorded_plays(
            spark.createDataFrame(incoming_df.toArrow(), incoming_df.schema),
            selected_df,
        )
        assert [play.track_id for play in new_plays_df.collect()] == [18]
        return _count_scanned_plays(new_plays_df)

    configure({"spark.sql.adaptive.enabled": "false"})
    assert all(
        300 <= count_rows_scanned(num_libraries) <= 2_000
        for num_libraries in (40, 4_000)
    )


def test_sparse_library_selection_skips_unrelated_parquet_pages(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    warehouse = open_warehouse(spark, tmp_path)
    warehouse.load({"play": _make_plays_df(spark, 10_000)})
    rows_scanned = {}
    for in_filter_threshold, num_libraries in [
        (256, 20),
        (256, 250),
        (256, 625),
        (10, 80),
    ]:
        configure({"spark.sql.parquet.pushdown.inFilterThreshold": in_filter_threshold})
        library_ids = map(str, range(0, 10_000, 10_000 // num_libraries))
        selected_df = warehouse.tables(
            warehouse.select(_make_libraries_df(spark, *library_ids))
        ).play
        count_df = selected_df.agg(count("track_id"))
        assert count_df.collect() == [(300 * num_libraries,)]
        rows_scanned[num_libraries] = _count_scanned_plays(count_df)
    assert all(
        num_rows <= 2_000 * num_libraries
        for num_libraries, num_rows in rows_scanned.items()
    ), rows_scanned


@pytest.mark.parametrize("list_length", [0, 1, 2, 256])
def test_selection_returns_same_rows_for_any_in_filter_threshold(
    spark, configure, list_length
):
    configure({"spark.sql.parquet.pushdown.inFilterThreshold": list_length})
    library_ids = ["", "Zoë's 100%+", "${env:HOME}", "a\\", *"bcdefgh"]
    df = _make_libraries_df(spark, *library_ids, "other", None)
    for selected_ids in ([], library_ids[:5], library_ids):
        selection = LibrarySelection(
            _make_libraries_df(spark, *selected_ids), [0], selected_ids
        )
        assert sorted(row.library_id for row in selection.of(df).collect()) == sorted(
            selected_ids
        )
