import pytest

from tests.support import assert_same_rows
from tracklake.operators import distinct


@pytest.mark.parametrize("most_hashes, compared", [(2, 4), (1, 1002)])
def test_deduplication_compares_only_rows_with_duplicate_keys(
    spark, monkeypatch, most_hashes, compared
):
    input_df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "'text' AS text")
    input_df = input_df.union(spark.sql("VALUES (NULL, 'text'), (1, 'another text')"))
    expected = input_df.distinct().collect()
    original_distinct = type(input_df).distinct
    shuffled_counts = []

    def spy_distinct(df):
        shuffled_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(distinct, "MAX_BROADCAST_HASHES", most_hashes)
    monkeypatch.setattr(type(input_df), "distinct", spy_distinct)
    assert_same_rows(distinct.distinct_rows(input_df, ["key"]).collect(), expected)
    assert shuffled_counts == [compared]
