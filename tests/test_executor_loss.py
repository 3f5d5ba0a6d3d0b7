"""Test write jobs under executor loss, simulated by repeatedly dropping shuffle output."""

import pytest

from tests.support import assert_matches_sql
from tracklake.queries import exports, imports, listening, playlists, streams


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (imports.resume_stopped_import, imports.RESUME_STOPPED_IMPORT_SQL),
        (exports.scheduled_refresh, exports.SCHEDULED_REFRESH_SQL),
        (playlists.middle_tracks, playlists.MIDDLE_TRACKS_SQL),
        (listening.track_radio_scores, listening.TRACK_RADIO_SCORES_SQL),
        (streams.stream_daily_listening, streams.STREAM_DAILY_LISTENING_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_under_executor_loss(
    spark, as_on_a_cluster, losing_executors, messy_dir, query, sql
):
    assert_matches_sql(query(spark, messy_dir), messy_dir, sql)
