"""Test the physical plan properties that determine whether queries scale on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from chartmill.operators.joins import lookup, generate_tiled_pairs
from chartmill.operators.skew import HOT_KEY_SETTING
from chartmill.plans.stream_reports import StreamFilter
from chartmill.plans.streams import track_streams
from chartmill.queries import (
    analysis,
    catalog,
    chart_loading,
    dashboard,
    extraction,
    harvest,
    table,
    views,
)
from chartmill.session import materialize
from tests.support import assert_same_rows, data_dir, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    """Run the query and return its final physical plan, after adaptive execution, as a string."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.toArrow()
        plan = df._jdf.queryExecution().executedPlan()
        return (
            plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        ).toString()


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        extraction.api_request_outcomes,
        chart_loading.read_chart_csv,
        views.view_latest_week,
        dashboard.artist_market_share,
        harvest.missing_chart_weeks,
        analysis.resolve_chart_artists,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, sample, query):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(query(spark, sample))
        )


def test_dashboard_query_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_executed_plan(
        dashboard.streams_by_country(
            spark, sample, StreamFilter(["FR"], start=date(2026, 1, 1))
        )
    )
    assert (
        "EqualTo(country,FR)" in plan
        and "GreaterThanOrEqual(chart_date,2026-01-01)" in plan
    )
    assert "ReadSchema: struct<chart_date:date,country:string,streams:bigint>" in plan


def test_deduplication_drops_old_versions_before_single_shuffle(spark, sample):
    plan = get_executed_plan(table(spark, sample, "silver_tracks"))
    assert plan.count("Exchange") == 1 and re.search(
        r"WindowGroupLimit .* Partial", plan
    )


def test_responses_are_parsed_once(spark, sample):
    assert (
        get_executed_plan(extraction.api_request_outcomes(spark, sample)).count(
            "FileScan"
        )
        == 1
    )


def test_chart_entries_are_shuffled_once_for_catalog_join_and_running_total(
    spark, sample
):
    non_broadcast_catalog_df = materialize(catalog(spark, sample)).hint("merge")
    plan = get_executed_plan(
        track_streams(table(spark, sample, "chart_entries"), non_broadcast_catalog_df)
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, 8\)", plan) == [
        "track_id",
        "track_id",
    ]
    assert plan.count(" Exchange ") == 2


def test_partition_count_scales_with_chart_entries_without_extra_shuffle(
    spark, sample, monkeypatch
):
    charts_df = table(spark, sample, "chart_entries")
    catalog_df = materialize(catalog(spark, sample)).hint("merge")
    expected_df = track_streams(charts_df, catalog_df)
    monkeypatch.setattr(
        "chartmill.plans.streams.TASK_LINES", charts_df.count() // 20 + 1, raising=False
    )
    result_df = track_streams(charts_df, catalog_df)
    plan = get_executed_plan(result_df)
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, 20\)", plan) == [
        "track_id",
        "track_id",
    ]
    assert plan.count(" Exchange ") == 2
    assert_same_rows(result_df, expected_df)


def test_hot_key_running_total_is_distributed_across_tasks(spark, sample):
    charts_df = table(spark, sample, "chart_entries").withColumns(
        {"track_id": lit(""), "country": lit("FR")}
    )
    with settings(
        spark,
        {
            HOT_KEY_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result_df = track_streams(charts_df, catalog(spark, sample))
        counts_df = (
            result_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(F.count("cumulative_streams"))
        )
        rows_per_task = [count for _, count in counts_df.collect()]
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_lookup_allows_skew_join_between_aggregations_on_join_key(spark):
    range_df = spark.range(0, 200_000, numPartitions=16)
    fact_df = range_df.selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    dimension_df = spark.range(1000).selectExpr("id AS key").groupBy("key").count()
    low_skew_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST_CONF | low_skew_threshold_conf):
        plain_join_df = fact_df.join(dimension_df, "key", "left")
        lookup_join_df = lookup(fact_df, dimension_df, ["key"])
        assert "skew=true" not in get_executed_plan(
            plain_join_df.groupBy("key").max("value", "count")
        )
        assert "skew=true" in get_executed_plan(
            lookup_join_df.groupBy("key").max("value", "count")
        )


def test_deep_pagination_uses_no_limit_operator(spark, sample):
    page_df = dashboard.track_leaderboard(spark, sample, page=1_000_000)
    assert not re.search(
        "TakeOrdered|Limit", page_df._jdf.queryExecution().executedPlan().toString()
    )
    assert page_df.isEmpty()


def test_pair_generation_for_large_group_is_distributed_across_tasks(spark):
    members_df = spark.range(1000).selectExpr("'track' AS group", "id AS member")
    pairs_df = generate_tiled_pairs(
        members_df, members_df.groupBy("group").count(), "group", "member"
    )
    rows_per_task = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == pairs_df.distinct().count() == 1000**2
        and max(rows_per_task) < sum(rows_per_task) / 2
    )


def get_scan_row_counts(df):
    """Run the query and return (row count, columns) for each Parquet scan, including scans in subqueries."""

    def iter_scans(plan):
        name = plan.nodeName()
        subplans = plan.children().toList().concat(plan.subqueries())
        if name.startswith("Scan parquet"):
            yield plan.metrics().apply("numOutputRows").value(), list(
                plan.requiredSchema().fieldNames()
            )
        elif name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from iter_scans(
                plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
            )
        for index in range(subplans.size()):
            yield from iter_scans(subplans.apply(index))

    df.toArrow()
    return list(iter_scans(df._jdf.queryExecution().executedPlan()))


def test_published_latest_week_view_prunes_to_latest_month_partition(spark, sample):
    april_count = (
        table(spark, sample, "chart_entries")
        .where("chart_date >= '2026-04-01'")
        .count()
    )
    row_counts = [
        count
        for count, columns in get_scan_row_counts(views.view_latest_week(spark, sample))
        if columns
    ]
    # One scan finds the latest date. The other runs twice because the sort samples its input first.
    assert sorted(row_counts) == [april_count, 2 * april_count]
