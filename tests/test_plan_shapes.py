"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from tests.warehouses import open_warehouse
from tracklake.operators.charts import period_chart
from tracklake.operators.skew import MAX_GROUP_ROWS_SETTING
from tracklake.queries import (
    across_libraries,
    audits,
    charts,
    exports,
    history,
    imports,
    listening,
    playlists,
    staging,
)

TOP_K_QUERIES = [
    charts.monthly_chart,
    charts.all_monthly_charts,
    charts.rolling_charts,
    playlists.top_tracks,
    playlists.forgotten_favourites,
    playlists.trending_tracks,
    across_libraries.global_chart,
]
OTHER_QUERIES = [
    charts.chart_cut_reasons,
    playlists.middle_tracks,
    playlists.tempo_playlist,
    staging.discover_columns,
    audits.check_references,
    history.snapshot_changes,
    listening.listening_sessions,
    listening.listening_rollup,
]


@pytest.fixture
def plan_of(as_on_a_cluster, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", TOP_K_QUERIES + OTHER_QUERIES)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "query",
    [staging.validate_snapshots, imports.replay_play_history, exports.export_playlists],
)
def test_write_plans_have_no_cross_join_broadcast_or_single_partition(
    spark, as_on_a_cluster, configure, written_plans, messy_dir, query
):
    configure({MAX_GROUP_ROWS_SETTING: 1000})
    query(spark, messy_dir)
    plans = "".join(written_plans)
    assert "SortMergeJoin" in plans
    assert not re.search("Cartesian|Broadcast|SinglePartition|EvalPython", plans)


def test_export_manifest_does_not_read_text_column(spark, written_plans, messy_dir):
    exports.export_playlists(spark, messy_dir)
    (manifest_plan,) = (plan for plan in written_plans if "superseded" in plan)
    assert "renders:boolean" in manifest_plan and "text:string" not in manifest_plan


@pytest.mark.parametrize("query", TOP_K_QUERIES)
def test_top_k_applies_partial_limit_before_shuffle(spark, data_dir, plan_of, query):
    last_shuffle_child = (
        plan_of(query(spark, data_dir)).split("Exchange")[1].splitlines()[1]
    )
    assert re.search("WindowGroupLimit.*Partial", last_shuffle_child)


def test_period_chart_prunes_partitions_and_columns(
    spark, tmp_path, messy_dir, plan_of
):
    tables = open_warehouse(spark, tmp_path, messy_dir).tables()
    (scan,) = re.findall(
        r"FileScan parquet \S+\.play\[.*", plan_of(period_chart(tables, 2019, 1))
    )
    assert re.search(
        r"PartitionFilters: \[.*play_period#\d+ IN \(201900,201901\)", scan
    )
    assert "GreaterThanOrEqual(played_at" in scan and "LessThan(played_at" in scan
    assert "play_id" not in scan


def test_rolling_charts_avoid_per_window_aggregation_and_scale_partitions_with_plays(
    spark, monkeypatch, messy, messy_dir, plan_of
):
    monkeypatch.setattr("tracklake.operators.charts._PLAYS_PER_TASK", 5)
    plan = plan_of(charts.rolling_charts(spark, messy_dir))
    assert not re.search(r"Aggregate\(keys=\[[^]]*chart_date", plan)
    assert f", {len(messy['play']) // 5}), REPARTITION_BY_NUM" in plan


def test_playlist_write_excludes_skipped_requests_with_anti_join(
    spark, written_plans, messy_dir
):
    exports.export_playlists(spark, messy_dir)
    (write_plan,) = (plan for plan in written_plans if "MapInArrow write" in plan)
    assert "LeftAnti" in write_plan and "Inner" not in write_plan
    assert write_plan.count("Exchange hashpartitioning") == 1
