"""Tests for the number of Spark tasks used to read a folder of small chart files."""

from chartmill.sources.archive import restore_chart_folder
from chartmill.sources.chart_files import read_chart_folder
from tests.support import assert_same_rows, make_input_df, settings


def test_task_count_is_bounded_for_small_files_on_remote_storage(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tasks.link./store", tmp_path.as_uri()
    )
    archived_df = make_input_df(
        spark,
        "chart_files",
        *({"file_id": n, "content": f"rank\n{n}"} for n in range(400)),
    )
    restore_chart_folder(archived_df, tmp_path / "box")
    restored_df = read_chart_folder(spark, "viewfs://tasks/store/box")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "reading")
    try:
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            assert_same_rows(restored_df, archived_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup("reading")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts = [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]
    assert max(task_counts) <= max(sc.defaultParallelism, 8)
