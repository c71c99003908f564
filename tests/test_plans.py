"""Test the physical plan properties that determine how the jobs scale."""

import pytest
from pyspark.sql.functions import col, count

from schoolrun.catalog import get_queries
from schoolrun.operators.decoding import decode_messages
from schoolrun.operators.groups import with_group_aggregates
from schoolrun.session import default_settings
from schoolrun.sources import tables
from schoolrun.streaming.alerts import follow_ups


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(query):
        if isinstance(query, str):
            query = get_queries()[query](spark, small_data_dir)
        query.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("kind", ["borough", "reason", "company"])
def test_report_scans_and_splits_once_without_python_udfs(plan_of, kind):
    plan = plan_of(f"render_{kind}_report")

    assert (
        plan.count("ReadSchema: struct<payload:binary>")
        == plan.count("ReadSchema")
        == 1
    )
    assert plan.count("split(") == 1
    assert "partial_sum" in plan
    assert not any(keyword in plan for keyword in ("Python", "SinglePartition", "Join"))


@pytest.mark.parametrize("name", ["top_reasons", "top_companies", "worst_routes"])
def test_top_k_applies_partial_limit_before_shuffle(plan_of, name):
    limit_lines = [
        line for line in plan_of(name).splitlines() if "row_number()" in line
    ]
    assert any(line.endswith("Partial") for line in limit_lines)


def test_filters_and_projections_are_pushed_down_to_archive_scan(plan_of):
    plan = plan_of("rank_boroughs")

    assert "GreaterThanOrEqual(delay_min,0)" in plan
    assert (
        "ReadSchema: struct<occurred_at:timestamp,borough:string,delay_min:bigint>"
        in plan
    )


def test_envelope_filter_is_pushed_down_through_decoding(
    spark, small_data_dir, plan_of
):
    incidents_df = decode_messages(
        tables.feed(spark, small_data_dir), "partition_no", "borough"
    )
    plan = plan_of(incidents_df.filter(col("partition_no") == 3))

    assert "EqualTo(partition_no,3)" in plan
    assert "regexp_extract" not in plan


@pytest.mark.parametrize(
    "name",
    ["score_weight_sensitivity", "lateness_allowance_sweep", "borough_delay_trend"],
)
def test_parameter_sweeps_and_calendars_avoid_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_group_aggregates_use_skew_join_when_broadcast_is_disabled(spark, plan_of):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 30,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with default_settings(spark, skew_conf):
        result_df = with_group_aggregates(df, ["key"], members=count("*"))
        assert sum(row.members == 10_000 for row in result_df.collect()) == 10_000
    assert "skew=true" in plan_of(result_df)


def test_follow_ups_avoid_pairwise_comparison_of_simultaneous_breakdowns(spark):
    breakdowns_df = spark.range(0, 300_001, numPartitions=4).selectExpr(
        "id AS record_id",
        "'ALFA' AS company",
        "'V1' AS bus",
        "'Mechanical Problem' AS reason",
        "timestamp_seconds(if(id = 0, 60, 0)) AS occurred_at",
    )
    result_df = (
        follow_ups(breakdowns_df, breakdowns_df)
        .groupBy("follow_up_id", "gap_s")
        .count()
    )
    assert result_df.collect() == [(0, 60, 300_000)]
