from contextlib import suppress
from pathlib import Path

import pytest

from tests.support import assert_same_rows, create_df
from tracklake.sources import scratch as scratch_module
from tracklake.sources.folders import Folder, generate_unique_name
from tracklake.sources.scratch import ScratchSpace, get_checkpoint_dir
from tracklake.sources.store import (
    BUCKET_COLUMN,
    LIBRARY_PARTITION,
    TableSpec,
    TableStore,
    TableWrite,
)

TABLE_SCHEMA = "library_id string, value int"
TABLES = (
    TableSpec("state", TABLE_SCHEMA, LIBRARY_PARTITION),
    TableSpec("events", TABLE_SCHEMA),
)
ROWS = [(f"L{i}", i) for i in range(20)]


def _open_store(spark, store_dir, buckets=4):
    return TableStore(
        spark, f"test_{generate_unique_name()}", TABLES, str(store_dir), buckets
    )


@pytest.fixture
def store(spark, tmp_path):
    store = _open_store(spark, tmp_path)
    store.load({"state": create_df(spark, TABLE_SCHEMA, ROWS)})
    return store


def test_rewrites_only_buckets_of_replaced_libraries(spark, tmp_path, store):
    files_before = set(tmp_path.glob("state/*/*.parquet"))
    df = create_df(spark, TABLE_SCHEMA, [("L0", 7), ("L0", 8)])
    store.commit("first", TableWrite("state", df, replacing=df.select("library_id")))

    assert_same_rows(
        store.read("state").drop(BUCKET_COLUMN).collect(), [*df.collect(), *ROWS[1:]]
    )
    assert (
        len(
            {
                path.parent
                for path in files_before ^ set(tmp_path.glob("state/*/*.parquet"))
            }
        )
        == 1
    )
    assert not list((tmp_path / "_pending").iterdir())


def test_emptied_bucket_stays_empty_after_reopening(spark, tmp_path, store):
    deleted_df = create_df(spark, TABLE_SCHEMA, ROWS[1:])
    store.commit(
        "first",
        TableWrite(
            "state", deleted_df.limit(0), replacing=deleted_df.select("library_id")
        ),
    )
    reopened = _open_store(spark, tmp_path, buckets=99)
    assert reopened.buckets == 4
    assert_same_rows(reopened.read("state").drop(BUCKET_COLUMN).collect(), ROWS[:1])


def test_commit_failure_during_prepare_leaves_store_unchanged(spark, tmp_path, store):
    with pytest.raises(ZeroDivisionError), store.committing("first") as add_write:
        add_write(TableWrite("events", create_df(spark, TABLE_SCHEMA, ROWS)))
        raise ZeroDivisionError
    reopened = _open_store(spark, tmp_path)
    assert reopened.read("events").isEmpty() and not reopened.is_committed("first")


@pytest.mark.parametrize("table", ["events", "state"])
@pytest.mark.parametrize(
    "is_first", [True, False], ids=["first commit", "later commit"]
)
def test_repeatedly_interrupted_commit_writes_rows_exactly_once(
    spark, tmp_path, monkeypatch, table, is_first
):
    original_move, allowed_moves = Folder.move, []

    def move_or_fail(*args):
        allowed_moves.pop()
        original_move(*args)

    store = _open_store(spark, tmp_path)
    df = create_df(spark, TABLE_SCHEMA, ROWS).repartition(3)
    if not is_first:
        store.load({"state": df.selectExpr("library_id", "-1 AS value")})
    write = TableWrite(table, df, df.select("library_id") if table == "state" else None)
    monkeypatch.setattr(Folder, "move", move_or_fail)
    allowed_moves.append("for the note")
    with pytest.raises(IndexError):
        store.commit("stopped", write)
    while not store.is_committed("stopped"):
        allowed_moves.append("for one more file")
        with suppress(IndexError):
            store.finish_interrupted()
    for reader in (store, _open_store(spark, tmp_path)):
        assert_same_rows(reader.read(table).drop(BUCKET_COLUMN).collect(), ROWS)


def test_rows_are_written_once_and_replaced_files_are_retained(
    spark, tmp_path, store, written_plans
):
    df = create_df(spark, TABLE_SCHEMA, [(library_id, -1) for library_id, _ in ROWS])
    store.commit(
        "first",
        TableWrite("state", df, df.select("library_id")),
        TableWrite("events", df),
    )
    assert len(written_plans) == 2 and "_pending" not in "".join(written_plans)
    assert_same_rows(store.read("state").drop(BUCKET_COLUMN).collect(), df.collect())
    (replaced_dir,) = tmp_path.glob("_replaced/*/state")
    assert_same_rows(
        spark.read.parquet(str(replaced_dir)).drop(BUCKET_COLUMN).collect(), ROWS
    )


def test_load_interrupted_during_publish_can_be_retried(spark, tmp_path, monkeypatch):
    tables = {"state": create_df(spark, TABLE_SCHEMA, ROWS)}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableStore, "publish", lambda *_: 1 / 0)
        _open_store(spark, tmp_path).load(tables)
    store = _open_store(spark, tmp_path)
    store.load(tables)
    assert_same_rows(store.read("state").drop(BUCKET_COLUMN).collect(), ROWS)


def test_commit_does_not_list_full_commit_history(spark, monkeypatch, store):
    for i in range(20):
        store.commit(f"earlier {i}")
    listed_names, original_iter = [], Folder.__iter__

    def iter_spy(folder):
        for name in original_iter(folder):
            listed_names.append(name)
            yield name

    monkeypatch.setattr(Folder, "__iter__", iter_spy)
    reopened = TableStore(spark, store.schema, TABLES)
    reopened.finish_interrupted()
    reopened.commit("next")
    assert sum(name.endswith(".done") for name in listed_names) == 1


def test_store_opened_empty_detects_first_commit_by_another_writer(spark, tmp_path):
    first_store = _open_store(spark, tmp_path)
    other_store = TableStore(spark, first_store.schema, TABLES)
    other_store.commit(
        "first", TableWrite("events", create_df(spark, TABLE_SCHEMA, ROWS[:5]))
    )
    first_store.commit(
        "second", TableWrite("events", create_df(spark, TABLE_SCHEMA, ROWS[5:]))
    )
    assert_same_rows(first_store.read("events").collect(), ROWS)


def test_store_rejects_conflicting_location_tables_or_existing_data(
    spark, tmp_path, store
):
    with pytest.raises(ValueError, match="lies in"):
        TableStore(spark, store.schema, TABLES, str(tmp_path / "elsewhere"))

    schema = f"test_{generate_unique_name()}"
    spark.sql(f"CREATE SCHEMA {schema}")
    spark.sql(f"CREATE TABLE {schema}.state (other int) USING parquet")
    with pytest.raises(ValueError, match="other tables"):
        TableStore(spark, schema, TABLES)

    store.commit("first", TableWrite("events", create_df(spark, TABLE_SCHEMA, ROWS)))
    with pytest.raises(ValueError, match="in use"):
        store.load({"events": create_df(spark, TABLE_SCHEMA, [])})


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        assert all(
            str(checkpoint_dir) in file
            for file in scratch.save(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    ("size", "tasks", "counted"),
    [(0, 4, 0), (7, 1, 7), (7, 2, None), (100_000, 1, None)],
)
def test_footer_row_count_is_used_only_for_small_single_task_tables(
    spark, size, tasks, counted
):
    with ScratchSpace(spark, one_task_bytes=10_000) as scratch:
        saved_df, row_count = scratch.save_counted(
            spark.range(size, numPartitions=tasks)
        )
        assert (saved_df.count(), row_count) == (size, counted)


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch_module, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
