from contextlib import ExitStack
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from chartmill import files
from chartmill.plans.models import Model
from chartmill.session import (
    create_literal_df,
    materialize,
    new_scratch_path,
    override_boolean_conf,
)
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.sinks import catch_up
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    local_path,
    settings,
    stopping_at,
    list_table_files,
    to_sorted_tuples,
)


def test_replace_partitions_clusters_and_registers_table(spark, warehouse):
    df = spark.range(90).selectExpr("string(id % 3) AS part", "id * 7 % 90 AS id")
    model = Model(lambda: df, inputs=(), partition_by=("part",), cluster_by=("id",))
    assert (
        warehouse.replace("silver_things", model.clustered(df), model.partition_by)
        == 90
    )
    assert warehouse.read("silver_things").dtypes == df.dtypes
    assert_same_rows(
        spark.table(f"{warehouse.namespace}_silver.silver_things").select("part", "id"),
        df,
    )
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in list_table_files(warehouse, "silver_things", "part=")
    ]
    assert len(ids_per_file) >= 3 and all(ids == sorted(ids) for ids in ids_per_file)


def test_replace_supports_self_overwrite_and_preserves_data_on_failure(
    spark, warehouse
):
    warehouse.replace("gold_things", spark.range(2))
    warehouse.replace(
        "gold_things", warehouse.read("gold_things").selectExpr("id + 10 AS id")
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(
            "gold_things",
            spark.range(5).selectExpr("if(id < 4, id, raise_error('no')) AS id"),
        )
    assert_same_rows(warehouse.read("gold_things"), [(10,), (11,)])
    assert warehouse.replace("gold_things", spark.range(0)) == 0
    assert warehouse.read("gold_things").isEmpty()


def test_tables_can_be_reopened_under_new_namespace(spark, tmp_path):
    root = tmp_path / "it's here"
    Warehouse(spark, root, "before").replace("gold_things", spark.range(2))
    reopened = Warehouse(spark, root, "after")
    assert_same_rows(spark.table(reopened.register("gold_things")), [(0,), (1,)])
    with pytest.raises(LookupError):
        reopened.read("gold_other_things")


CRASH_POINTS = {
    "before the receipt": (files, "move"),
    "before the catalog knows": (Warehouse, "_register"),
    "before the switch": (Warehouse, "_switch"),
}


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_interrupted_append_is_atomic_and_retry_is_idempotent(spark, warehouse, stop):
    df = spark.range(0, 40, numPartitions=4)
    warehouse.create_if_absent("things", df)
    with stopping_at(*CRASH_POINTS[stop]), pytest.raises(SimulatedCrash):
        warehouse.append("things", df, "load")
    assert (
        warehouse.read("things").count() in (0, 40)
        and spark.table(warehouse.sql_name("things")).isEmpty()
    )
    assert warehouse.append("things", df, "load").row_count == 40
    assert_same_rows(spark.table(warehouse.sql_name("things")), df)
    streamed_rows = []
    catch_up(
        warehouse,
        "things",
        warehouse.stream("things"),
        lambda batch_df, _: streamed_rows.extend(to_sorted_tuples(batch_df)),
    )
    assert_same_rows(streamed_rows, df)


def test_append_moves_only_commit_marker(spark, warehouse):
    warehouse.append("things", spark.range(5))
    with mock.patch.object(files, "move", wraps=files.move) as mock_move:
        warehouse.append("things", spark.range(0, 40, numPartitions=8))
    assert mock_move.call_count == 1 and warehouse.read("things").count() == 45


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_interrupted_partition_overwrite_is_atomic_and_retry_is_idempotent(
    spark, warehouse, stop
):
    initial_rows = [(0, None), (1, "kept: 50%/'a'"), (2, "doubled"), (3, "cleared")]
    expected_rows = [*initial_rows[:2], (4, "doubled"), (4, "new")]
    warehouse.replace(
        "things",
        create_literal_df(spark, initial_rows, "id bigint, part string").coalesce(1),
        ["part"],
    )

    def overwrite_partitions():
        partition_df = warehouse.read("things").where("part = 'doubled'")
        replacement_df = partition_df.selectExpr(
            "id * 2 AS id", "explode(array(part, 'new')) AS part"
        )
        warehouse.replace_partitions(
            "things", replacement_df, "load", cleared=["cleared"]
        )

    with stopping_at(*CRASH_POINTS[stop]), pytest.raises(SimulatedCrash):
        overwrite_partitions()
    assert to_sorted_tuples(warehouse.read("things")) in (initial_rows, expected_rows)
    assert to_sorted_tuples(spark.table(warehouse.sql_name("things"))) == initial_rows
    for _ in range(2):
        overwrite_partitions()
        assert (
            to_sorted_tuples(spark.table(warehouse.sql_name("things")))
            == to_sorted_tuples(warehouse.read("things"))
            == expected_rows
        )


def test_view_stays_readable_throughout_table_replacement(
    spark, warehouse, monkeypatch
):
    def replace_table_and_view(row_count):
        warehouse.replace(
            "gold_things",
            spark.range(row_count).selectExpr("id", "string(id) AS part"),
            ["part"],
        )
        warehouse.create_view(
            "view_things",
            f"SELECT id FROM {warehouse.sql_name('gold_things')}",
            "Things.",
        )

    def run_sql_and_record_view_count(statement, original_sql=spark.sql):
        result = original_sql(statement)
        view_counts.append(spark.table(warehouse.sql_name("view_things")).count())
        return result

    view_counts = []
    replace_table_and_view(1)
    monkeypatch.setattr(spark, "sql", run_sql_and_record_view_count)
    replace_table_and_view(2)
    replace_table_and_view(3)
    assert view_counts == sorted(view_counts) and set(view_counts) == {1, 2, 3}
    assert len(spark.catalog.listTables(f"{warehouse.namespace}_gold")) == 3


def test_superseded_folders_lists_only_unreferenced_folders(spark, warehouse):
    warehouse.replace("things", spark.range(2))
    (old_dir,) = {path.parent for path in list_table_files(warehouse, "things")}
    warehouse.replace("things", spark.range(3))
    warehouse.append("things", spark.range(4))
    assert (
        list(map(local_path, warehouse.superseded_folders())) == [old_dir]
        and old_dir.exists()
    )


def test_append_rejects_schema_mismatch_and_invalid_load_id(spark, warehouse):
    warehouse.append("things", spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        warehouse.append("things", spark.range(1).toDF("other"))
    with pytest.raises(ValueError, match="load id"):
        warehouse.append("things", spark.range(1), "../elsewhere")


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    warehouse.replace("gold_things", spark.range(1))
    spark.range(3).write.saveAsTable(warehouse.sql_name("gold_theirs"))
    with pytest.raises(ValueError, match="taken"):
        warehouse.replace("gold_theirs", spark.range(1))
    assert spark.table(warehouse.sql_name("gold_theirs")).count() == 3


def test_missing_snapshot_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.scratch(spark, Snapshot(spark, str(tmp_path / "missing")))


def test_scratch_databases_are_dropped_from_persistent_catalog_at_exit(
    spark, warehouse
):
    hive_conf = {"spark.sql.catalogImplementation": "hive"}
    with mock.patch.object(spark.conf, "get", hive_conf.get), mock.patch(
        "atexit.register"
    ) as mock_register:
        scratch_warehouse = Warehouse.scratch(spark)
    for target_warehouse in (warehouse, scratch_warehouse):
        target_warehouse.replace("gold_things", spark.range(1))
    exit_handler, *handler_args = mock_register.call_args.args
    exit_handler(*handler_args)
    assert not spark.catalog.databaseExists(f"{scratch_warehouse.namespace}_gold")
    assert spark.table(warehouse.sql_name("gold_things")).count() == 1


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    with mock.patch.object(
        spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    ):
        materialized_df = materialize(spark.range(3))
    assert materialized_df.inputFiles() and all(
        tmp_path in local_path(path).parents for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_stays_unset_in_local_mode_and_is_required_on_cluster():
    def make_mock_session(master):
        no_checkpoint_attrs = {
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
        return mock.Mock(**no_checkpoint_attrs, **{"sparkContext.master": master})

    with mock.patch.object(files, "make_temporary_folder"):
        assert new_scratch_path(
            local_session := make_mock_session("local[2]"), "rows"
        ).startswith("file:/")
        local_session.sparkContext.setCheckpointDir.assert_not_called()
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(make_mock_session("local-cluster[2,1,1024]"), "rows")


def test_conf_is_restored_only_after_last_override_exits(spark):
    conf_key = "spark.sql.caseSensitive"
    first_override = override_boolean_conf(spark, conf_key)
    second_override = override_boolean_conf(spark, conf_key)
    with settings(spark, {conf_key: "false"}), ExitStack() as stack:
        with first_override:
            stack.enter_context(second_override)
        assert spark.conf.get(conf_key) == "true"
        stack.close()
        assert spark.conf.get(conf_key) == "false"
