"""Each stream receives its input in out-of-order batches and is restarted between batches."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from tests.messy_data import track_row
from tests.support import append_rows, assert_matches_sql, assert_same_rows, at, run_sql
from tracklake.queries import streams
from tracklake.sources.folders import generate_unique_name
from tracklake.sources.store import BUCKET_COLUMN, TableStore
from tracklake.sources.tables import read_tables, stream_table
from tracklake.streaming import live_tables
from tracklake.streaming.feeds import read_play_feed, start_play_feed


def _fail(*_):
    raise OSError("a failure made up for the test")


def _fail_after(func):
    return lambda *args, **kwargs: _fail(func(*args, **kwargs))


LIVE_TABLES = {
    "staged_tracks": (
        "snapshot_tracks",
        live_tables.STAGING_TABLES,
        lambda stream, _, store: live_tables.start_staging(stream, store),
        streams.STREAM_STAGING_SQL,
    ),
    "monthly_charts": (
        "play",
        live_tables.CHART_TABLES,
        live_tables.start_monthly_charts,
        streams.STREAM_MONTHLY_CHARTS_SQL,
    ),
    "daily_listening": (
        "play",
        live_tables.DAILY_TABLES,
        lambda plays, tables, store: live_tables.start_daily_listening(
            plays, tables.track, store
        ),
        streams.STREAM_DAILY_LISTENING_SQL,
    ),
    "sessions": (
        "play",
        live_tables.SESSION_TABLES,
        lambda plays, _, store: live_tables.start_sessions(plays, store),
        streams.STREAM_SESSIONS_SQL,
    ),
}


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_live_table_matches_batch_result_after_failures(
    spark, tmp_path, monkeypatch, messy, messy_dir, table
):
    source, specs, start_query, sql = LIVE_TABLES[table]

    def run_stream():
        schema = f"test_{generate_unique_name()}"
        store = TableStore(spark, schema, specs, str(tmp_path / "store"), buckets=3)
        stream = stream_table(spark, str(tmp_path), source)
        start_query(stream, read_tables(spark, messy_dir), store).awaitTermination()
        return store

    # The first run fails after writing its tables, the second after completing its commit.
    for batch_index, step in enumerate(["publish", "commit"]):
        append_rows(tmp_path, source, messy[source][batch_index::3])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableStore, step, _fail_after(getattr(TableStore, step)))
            run_stream()
    append_rows(tmp_path, source, messy[source][2::3])

    result = run_stream().read(table).drop(BUCKET_COLUMN)
    if table == "staged_tracks":
        result = result.select(*streams.STAGED_COLUMNS)
    assert_matches_sql(result, messy_dir, sql)


def test_play_feed_emits_each_play_once(spark, tmp_path, messy, messy_dir):
    for batch_index in range(3):
        append_rows(
            tmp_path, "snapshot_tracks", messy["snapshot_tracks"][batch_index::3]
        )
        stream = stream_table(spark, str(tmp_path), "snapshot_tracks")
        start_play_feed(stream, str(tmp_path / "feed")).awaitTermination()
    feed = read_play_feed(spark, str(tmp_path / "feed"))
    assert_matches_sql(feed, messy_dir, streams.STREAM_PLAYS_SQL)


def test_bounded_feed_evicts_old_state_without_emitting_duplicates(spark, tmp_path):
    latest = at("2019-03-12 12:00:00")
    expired = latest - timedelta(days=30)
    within_watermark = latest - timedelta(days=7, seconds=-1)

    def ingest_and_count_state_rows(*plays):
        metadata = {"library_id": "L", "snapshot_at": latest, "received_at": latest}
        rows = [
            track_row(track, play_date_utc=str(ts)) | metadata for track, ts in plays
        ]
        append_rows(tmp_path, "snapshot_tracks", rows)
        stream = stream_table(spark, str(tmp_path), "snapshot_tracks")
        query = start_play_feed(stream, str(tmp_path / "feed"), "7 days")
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert (
        ingest_and_count_state_rows(("A", expired), ("WRONG CLOCK", at("2031-01-01")))
        == 1
    )
    assert ingest_and_count_state_rows(("A", expired), ("B", latest)) == 1
    assert (
        ingest_and_count_state_rows(
            ("A", expired), ("B", latest), ("C", within_watermark)
        )
        == 2
    )
    assert_same_rows(
        read_play_feed(spark, str(tmp_path / "feed")).collect(),
        [("L", "A", expired), ("L", "B", latest), ("L", "C", within_watermark)],
    )


def test_bounded_feed_contains_all_plays_from_last_week(spark, data_dir):
    valid_plays_sql = f"{streams.STREAM_PLAYS_SQL} AND played_at <= snapshot_at"
    valid_plays = set(run_sql(data_dir, valid_plays_sql).fetchall())
    cutoff = max(played_at for *_, played_at in valid_plays) - timedelta(days=7)
    feed = streams.stream_recent_plays(spark, data_dir).collect()
    assert len(set(feed)) == len(feed)
    assert (
        {play for play in valid_plays if play[-1] > cutoff} <= set(feed) <= valid_plays
    )


def test_daily_totals_deduplicate_plays_without_streaming_state(spark, tmp_path):
    append_rows(tmp_path, "track", [{"track_id": 1, "library_id": "a", "length": 10}])
    tracks = read_tables(spark, str(tmp_path)).track
    store = TableStore(
        spark,
        f"s_{generate_unique_name()}",
        live_tables.DAILY_TABLES,
        f"{tmp_path}/store",
    )
    for hours in (["08", "08"], ["08", "09"]):
        timestamps = [at(f"2019-01-31 {hour}:00") for hour in hours]
        plays = [
            {"track_id": 1, "library_id": "a", "played_at": ts} for ts in timestamps
        ]
        append_rows(tmp_path, "play", plays)
        stream = stream_table(spark, str(tmp_path), "play")
        query = live_tables.start_daily_listening(stream, tracks, store)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    totals = store.read("daily_listening").drop(BUCKET_COLUMN).collect()
    assert_same_rows(totals, [("a", at("2019-01-31").date(), 2, 1, 20)])
