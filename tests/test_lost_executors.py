"""Test that results stay correct when shuffle output is lost mid-query, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from chartmill.queries.definitions import build_sql_definition
from tests.odd_snapshot import write_edge_case_snapshot
from tests.support import assert_same_rows, connect_duckdb, settings
from tests.test_definitions import LARGE_DATA_CONF, QUERIES


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output when a stage is first seen partly (under half) done. Yield those stage IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    stop_event = threading.Event()
    affected_stage_ids = set()

    def monitor_stages():
        while not stop_event.wait(0.02):
            for stage in filter(
                None,
                map(
                    status_tracker.getStageInfo,
                    set(status_tracker.getActiveStageIds()) - affected_stage_ids,
                ),
            ):
                if 0 < stage.numCompletedTasks < stage.numTasks / 2:
                    affected_stage_ids.add(stage.stageId)
                    map_output_tracker.removeOutputsOnHost(host)

    monitor_thread = threading.Thread(target=monitor_stages)
    monitor_thread.start()
    try:
        yield affected_stage_ids
    finally:
        stop_event.set()
        monitor_thread.join()


@pytest.mark.parametrize("name", ["gold_track_streams", "track_leaderboard"])
def test_range_slicing_and_row_numbering_are_correct_after_stage_retry(
    spark, tmp_path, name
):
    write_edge_case_snapshot(tmp_path)
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "64"}
    ), losing_shuffle_output(spark) as affected_stage_ids:
        actual = QUERIES[name](spark, str(tmp_path)).toArrow()
    stages = filter(
        None, map(spark.sparkContext.statusTracker().getStageInfo, affected_stage_ids)
    )
    assert any(stage.currentAttemptId > 0 for stage in stages)
    assert_same_rows(
        actual,
        connect_duckdb(tmp_path).sql(build_sql_definition(name)).to_arrow_table(),
    )
