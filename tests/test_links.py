from tests.support import assert_same_rows, create_df
from tracklake.model import Tables
from tracklake.operators.links import ALBUM_JOIN_KEY, ARTIST_JOIN_KEY, enriched_tracks


def _count_shuffles_with_column(column, plan):
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    shuffles_column = (
        plan.nodeName() == "Exchange" and column in plan.schema().fieldNames()
    )
    return shuffles_column + sum(
        _count_shuffles_with_column(column, child) for child in children
    )


def test_enrichment_shuffles_tracks_once(spark, as_on_a_cluster, configure, messy):
    configure({"spark.sql.adaptive.enabled": "false"})
    null_key_tracks = [messy["track"][0] | {key: None} for key in ALBUM_JOIN_KEY]
    rows_by_table = messy | {
        "track": [*messy["track"], *null_key_tracks],
        "artist": messy["artist"] * 2,
    }
    tables = Tables(lambda name: create_df(spark, name, rows_by_table[name]))
    enriched_df = enriched_tracks(tables)
    assert (
        _count_shuffles_with_column(
            "track_name", enriched_df._jdf.queryExecution().executedPlan()
        )
        == 1
    )

    with_artist_df = tables.track.join(tables.artist, ARTIST_JOIN_KEY, "left")
    expected_df = with_artist_df.join(tables.album, ALBUM_JOIN_KEY, "left")
    assert enriched_df.columns == expected_df.columns
    assert_same_rows(enriched_df.collect(), expected_df.collect())
