import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import SCHEMAS, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, create_df
from tracklake.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tracklake.llm.search import SortedLists, quantise, top_k_search

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def _brute_force_top_k(query_id, vectors, k):
    scores = {
        vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return [
        (vec_id, scores[vec_id])
        for vec_id in sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
    ]


@pytest.mark.parametrize("dimensions", [1, 2, 3, 16])
@pytest.mark.parametrize("spread", [1, 3, 1000, 2**28])
def test_top_k_with_early_termination_matches_brute_force(dimensions, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (400, dimensions))
    vectors[0] = 0
    index = SortedLists(vectors)
    vectors_by_id = dict(enumerate(vectors.tolist()))
    for query_ids in (np.arange(20), *np.arange(6)[:, None]):
        for query_id, neighbour_ids, scores in zip(
            query_ids, *index.top_k(vectors[query_ids], query_ids, 5)
        ):
            assert sorted(zip(neighbour_ids, scores)) == sorted(
                _brute_force_top_k(query_id, vectors_by_id, 5)
            )


def test_large_scores_are_exact_within_int64_and_saturate_on_overflow():
    vectors = np.array([[3, 1], [2**60 + 1, 0], [2**61, 5], [-(2**61), 0]])
    neighbour_ids, scores = SortedLists(vectors).top_k(vectors[:2], np.arange(2), 3)
    assert dict(zip(neighbour_ids[0], scores[0])) == {
        1: 3 * 2**60 + 3,
        2: 3 * 2**61 + 5,
        3: -3 * 2**61,
    }
    assert dict(zip(neighbour_ids[1], scores[1])) == {
        0: 3 * 2**60 + 3,
        2: 2**63 - 1,
        3: 1 - 2**63,
    }


def test_large_finite_vectors_raise_only_when_a_returned_score_overflows(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1e17]), (2, [1.0, 3e38]), (3, [-3e38, 0.0])]
    vectors_df = quantise(create_df(spark, SCHEMAS["embeddings"], rows))
    result_df = top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, k=2)
    assert_same_rows(result_df.collect(), [(0, 1, 1, 2**21), (0, 2, 2, 2**20)])
    with pytest.raises(
        PySparkException, match="the score of 0 and 3 is beyond 64 bits"
    ):
        top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, k=3).collect()


def test_threshold_from_another_shard_improves_pruning_without_losing_matches():
    vectors = np.random.default_rng(0).normal(0, 300, (40_000, 4)).astype(np.int64)
    queries = vectors[:50]
    no_exclusions = np.full(50, -1)
    thresholds = (
        SortedLists(vectors[:20_000]).top_k(queries, no_exclusions, 10)[1].min(1)
    )
    baseline = SortedLists(vectors[20_000:])
    pruned = SortedLists(vectors[20_000:])
    baseline_scores = baseline.top_k(queries, no_exclusions, 10)[1]
    pruned_scores = pruned.top_k(queries, no_exclusions, 10, thresholds)[1]
    for threshold, *score_arrays in zip(thresholds, baseline_scores, pruned_scores):
        assert (
            len({tuple(sorted(scores[scores >= threshold])) for scores in score_arrays})
            == 1
        )
    assert pruned.scored < baseline.scored


def test_upper_bound_prunes_most_vectors_in_low_dimensions():
    vectors = np.random.default_rng(0).normal(0, 300, (50_000, 3)).astype(np.int64)
    index = SortedLists(vectors)
    index.top_k(vectors[:100], np.arange(100), 10)
    assert index.scored < 0.2 * 100 * len(vectors)


def test_sharded_batched_search_matches_brute_force_with_many_duplicates(spark):
    values = np.random.default_rng(1).integers(-5, 6, (300, 4)).tolist()
    vectors = {7 * i - 500: row if i % 3 else [5, 5] for i, row in enumerate(values)}
    vectors |= {10_000: [], 10_010: [1] * 60}
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, vectors.items()).toDF("vec_id", "values")
    )
    vectors_df = vectors_df.drop("vector").withColumnRenamed("values", "vector")
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 10, 3000, 700
    )
    expected = [
        (query_id, rank, *neighbour)
        for query_id in vectors
        if query_id % 10 == 0
        for rank, neighbour in enumerate(_brute_force_top_k(query_id, vectors, 10), 1)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf]]
    rows = [(0, [0.5, -0.0001]), (1, [0.25]), (1, [0.25]), (2, []), (None, [1.0])]
    embeddings_df = create_df(
        spark, SCHEMAS["embeddings"], rows + list(enumerate(invalid_vectors, 3))
    )
    vectors_df = quantise(with_conflicting_columns(embeddings_df))
    assert sorted(vectors_df.collect()) == [(0, [512, -1]), (1, [256]), (2, [])]
    result_df = top_k_search(vectors_df.filter("vec_id = 0"), vectors_df)
    assert_same_rows(result_df.collect(), [(0, 1, 1, 512 * 256), (0, 2, 2, 0)])
    assert top_k_search(vectors_df, vectors_df.limit(0)).collect() == []


def test_query_matches_sql_on_sample_embeddings(spark, data_dir):
    assert_matches_sql(nearest_vectors(spark, data_dir), data_dir, NEAREST_VECTORS_SQL)
