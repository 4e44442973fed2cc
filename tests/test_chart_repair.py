"""Tests for repairing a chart table that contains duplicate rows."""

from chartmill.jobs import charts
from chartmill.jobs.tables import CHART_TABLE
from tests.support import make_input_df, settings, list_table_files, to_sorted_tuples


def test_repair_scales_task_count_with_table_size_and_preserves_session_config(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(charts, "REPAIR_TASK_LINES", 200, raising=False)
    template_df = make_input_df(spark, CHART_TABLE, {}).drop("rank")
    duplicated_df = (
        spark.range(6000).selectExpr("id % 3000 AS rank").crossJoin(template_df)
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        original_conf = spark.conf.getAll
        repaired_df = charts.repair_chart_table(warehouse, duplicated_df)
        assert spark.conf.getAll == original_conf
    assert sorted(to_sorted_tuples(repaired_df, "rank", "copies")) == [
        (rank, 2) for rank in range(3000)
    ]
    assert len(list_table_files(warehouse, charts.REPAIRED_TABLE)) >= 20
