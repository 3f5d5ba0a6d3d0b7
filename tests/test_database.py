import pytest

from tests.support import assert_same_rows, create_df
from tracklake.model import NORMALISED_TABLES, Tables
from tracklake.sources import database as database_module
from tracklake.sources.database import Database, get_session_database


def test_publish_is_idempotent_and_preserves_values(spark, messy):
    long_name_artist = {
        "artist_id": -1,
        "library_id": " ",
        "artist_name": "\x00é🎶 " * 20_000,
    }
    rows = messy | {"artist": [*messy["artist"], long_name_artist]}
    tables = Tables(lambda name: create_df(spark, name, rows[name]))
    database = get_session_database(spark, "library")
    database.publish(tables)
    database.publish(tables)

    published = database.tables(spark)
    for name in NORMALISED_TABLES:
        assert published[name].dtypes == tables[name].dtypes
        assert_same_rows(published[name].collect(), tables[name].collect())


def test_publish_rewrites_table_when_task_retry_duplicates_rows(
    spark, monkeypatch, messy
):
    original_write = Database._write
    retried_tables = []

    def write_with_one_retry(database, name, df):
        if name == "play" and not retried_tables:
            retried_tables.append(name)
            df = df.union(df.limit(5))
        original_write(database, name, df)

    monkeypatch.setattr(Database, "_write", write_with_one_retry)
    database = get_session_database(spark)
    database.publish(Tables(lambda name: create_df(spark, name, messy[name])))
    assert retried_tables and database.tables(spark).play.count() == len(messy["play"])


def test_view_is_readable_as_playlist_after_republishing(spark, messy):
    tables = Tables(lambda name: create_df(spark, name, messy[name]))
    database = get_session_database(spark)
    database.publish(tables)
    database.execute(
        spark,
        """CREATE VIEW music.by_tempo AS
           SELECT "library_id", "itunes_id", "bpm" AS "row_number" FROM music.track""",
    )
    database.publish(tables)
    assert_same_rows(
        database.playlist(spark, "by_tempo").collect(),
        tables.track.select("library_id", "itunes_id", "bpm").collect(),
    )


def test_session_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database_module, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="all executors"):
        get_session_database(spark)


def test_database_hides_credentials_and_rejects_unsafe_schema_names():
    # The password is made up for the test.
    assert "sesame" not in repr(
        Database("jdbc:x?password=sesame", "music", {"password": "sesame"})
    )
    with pytest.raises(ValueError, match="schema name"):
        Database("jdbc:x", "music; DROP TABLE play")
