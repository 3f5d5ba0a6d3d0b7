import pytest

from tests.support import assert_same_rows, create_df
from tracklake.operators.ranking import as_ranks, rank_index
from tracklake.operators.skew import MAX_GROUP_ROWS_SETTING
from tracklake.sources.scratch import ScratchSpace


@pytest.mark.parametrize("rows_per_task", [1000, 1])
def test_ranks_full_int64_range_and_packs_nearby_ids_into_one_row(
    spark, configure, rows_per_task
):
    configure({MAX_GROUP_ROWS_SETTING: rows_per_task})
    ids_by_key = {
        "close": range(640),
        "far": [-(2**63), -65, -64, -1, 0, 63, 64, 10**12, 2**63 - 1],
    }
    expected = [
        (key, n, rank)
        for key, ids in ids_by_key.items()
        for rank, n in enumerate(ids, 1)
    ]
    expected += [("far", 63, 6), ("far", None, None), (None, 1, None)]
    df = create_df(
        spark, "key string, old long, id long", [(key, n, n) for key, n, _ in expected]
    )
    with ScratchSpace(spark) as scratch:
        index_df = rank_index(df, ["key"], "id", scratch)
        assert index_df.filter("key = 'close'").count() == 10
        assert_same_rows(as_ranks(df, ["key"], "id", index_df).collect(), expected)
