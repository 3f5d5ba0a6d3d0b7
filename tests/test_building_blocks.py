"""Test ranking, joins, ID assignment and connected components against naive implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from tests.support import assert_same_rows, create_df
from tracklake.operators.graphs import linked_groups
from tracklake.operators.ids import assign_ids
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import running_aggregate, number_rows, top_rows
from tracklake.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    by_library_size,
    has_hot_group,
)
from tracklake.sources.scratch import ScratchSpace


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with half its rows on one key, null keys and many tied scores."""
    return spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 'hot', nullif(string(id % 101), '7')) AS key",
        "nullif(id % 5, 3) AS score",
        "id",
    )


def _max_task_row_fraction(df):
    """Return the fraction of rows processed by the largest task in the final stage."""
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def test_number_rows_splits_skewed_group_across_partitions(as_on_a_cluster, lopsided):
    order = [desc_nulls_last("score"), "id"]
    actual_df = number_rows(lopsided, ["key"], order)
    expected_df = lopsided.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())
    assert (
        _max_task_row_fraction(actual_df)
        < 0.2
        < 0.5
        <= _max_task_row_fraction(expected_df)
    )


@pytest.mark.parametrize("fold", [F.max, F.min, F.sum])
def test_running_aggregate_carries_across_partitions(as_on_a_cluster, lopsided, fold):
    value = expr("if(id % 7000 < 2, pmod(hash(id), 1000), NULL)")
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        running_aggregate(lopsided, ["key"], ["id"], "folded", fold, value).collect(),
        lopsided.withColumn("folded", fold(value).over(window)).collect(),
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_rows_are_exact_below_and_above_the_built_in_limit(lopsided, limit):
    order = [desc("score"), "id"]
    ranked_df = lopsided.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    actual_df = top_rows(lopsided, ["key"], order, limit)
    assert_same_rows(actual_df.collect(), ranked_df.where(f"n <= {limit}").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_join_without_shuffling_hash_column(
    as_on_a_cluster, capsys, lopsided, how
):
    join_keys = ["score", "key"]
    totals_df = lopsided.where("id < 300").groupBy(*join_keys).count()
    actual_df = lookup(lopsided, totals_df, join_keys, how)
    expected_df = lopsided.join(totals_df, join_keys, how)
    actual_df.explain()
    projections = [
        line for line in capsys.readouterr().out.splitlines() if "Project" in line
    ]
    assert projections and not any("xxhash64" in line for line in projections)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_lookup_against_aggregate_splits_skewed_key(configure, lopsided):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    totals_df = lopsided.groupBy("key").count()
    actual_df = lookup(lopsided, totals_df, "key")
    expected_df = lopsided.join(totals_df, "key")
    assert_same_rows(actual_df.collect(), expected_df.collect())
    assert (
        _max_task_row_fraction(actual_df)
        < 0.2
        < 0.5
        <= _max_task_row_fraction(expected_df)
    )


def test_has_hot_group_detects_only_groups_above_limit(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 500})
    df = spark.range(90_000).selectExpr(
        "id % 9000 AS even", "if(id < 900, -1, id) AS lopsided"
    )
    assert has_hot_group(df, ["lopsided"]) and not has_hot_group(df, ["even"])


def test_selects_strategy_by_library_size(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 2})
    libraries_df = create_df(spark, "library_id string", zip("aabbbc"))
    actual_df = by_library_size(
        [
            libraries_df.union(
                create_df(spark, "library_id string", [("uncounted",)])
            ).distinct()
        ],
        sized_by=libraries_df,
        small=lambda df: df.withColumn("way", lit("small")),
        large=lambda df: df.withColumn("way", lit("large")),
    )
    assert dict(actual_df.collect()) == {
        "a": "small",
        "b": "large",
        "c": "small",
        "uncounted": "small",
    }


def test_assign_ids_avoids_collisions_and_large_gaps(spark):
    existing_df = create_df(
        spark, "id bigint", [(5,), (None,), (-(2**63),), (2**63 - 1,)]
    )
    dangling_df = create_df(spark, "id bigint", [(90,)])
    df = spark.range(1000, numPartitions=7).toDF("n")
    with ScratchSpace(spark) as scratch:
        ids = {
            row.id
            for row in assign_ids(
                df, "id", [existing_df, dangling_df], scratch
            ).collect()
        }
        assert len(ids) == 1000 and min(ids) == 91 and max(ids) < 1100
        with pytest.raises(OverflowError):
            assign_ids(
                df,
                "id",
                [create_df(spark, "id bigint", [(2**62 - 9,), (2**62,)])],
                scratch,
            )


def test_linked_groups_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    rows = [
        ("chain", node, index + offset)
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [("star", node, 0) for node in range(5000)]
    rows += [("mixed", rng.randrange(400), rng.randrange(400)) for _ in range(450)]
    rows += [("mixed", node, None) for node in range(390, 410)]

    neighbours = defaultdict(set)
    for scope, node, key in rows:
        key_vertex = (scope, "key", node + 0.5 if key is None else key)
        neighbours[scope, node].add(key_vertex)
        neighbours[key_vertex].add((scope, node))
    roots = {}
    for start in sorted({row[:2] for row in rows}):
        stack = [start]
        while stack:
            if (vertex := stack.pop()) not in roots:
                roots[vertex] = start[1]
                stack += neighbours[vertex]

    keyed_df = create_df(spark, "scope string, node int, key int", rows)
    with ScratchSpace(spark) as scratch:
        actual = linked_groups(keyed_df, "node", scratch, ["scope"]).collect()
    assert_same_rows(actual, {(*row[:2], roots[row[:2]]) for row in rows})
