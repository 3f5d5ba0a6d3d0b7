from tests.support import at, write_tables
from tracklake.queries.imports import resume_stopped_import


def test_history_aggregation_and_join_shuffle_each_table_once(
    spark, as_on_a_cluster, tmp_path
):
    played_at = at("2019-01-01")
    join_key = {"library_id": "a", "track_id": 1}
    plays = [
        join_key | {"play_id": play_id, "played_at": played_at} for play_id in range(2)
    ]
    input_dir = write_tables(
        tmp_path, track=[join_key | {"itunes_id": "A"}], play=plays
    )
    history_df = resume_stopped_import(spark, input_dir)
    plan = history_df._jdf.queryExecution().executedPlan().toString()
    # One shuffle for plays and one for tracks.
    assert plan.count("Exchange hashpartitioning") == 2
    assert history_df.collect() == [("a", "A", played_at, 2, False)]
