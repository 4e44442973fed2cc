"""Test streaming jobs with out-of-order rows, multiple micro-batches and a failure between write and commit."""

import os
import random
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from chartmill import cli
from chartmill.jobs import refresh
from chartmill.queries import catalog
from chartmill.queries.definitions import build_sql_definition
from chartmill.session import create_literal_df
from chartmill.sources.bronze import write_bronze
from chartmill.sources.chart_files import stream_chart_folder
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.catalog import current_albums, request_status
from chartmill.streaming.charts import ingest_chart_files, monthly_totals, track_totals
from chartmill.streaming.sinks import KeyedTable
from tests.odd_snapshot import write_edge_case_snapshot
from tests.support import (
    add_snapshot_file,
    assert_same_rows,
    at,
    connect_duckdb,
    read_rows,
    make_input_df,
    list_table_files,
    to_sorted_tuples,
)

STREAMS = {
    "stream_chart_files": (ingest_chart_files, ["chart_files"]),
    "stream_silver_albums": (current_albums, ["bronze_albums", "bronze_artist_albums"]),
    "stream_api_requests": (request_status, ["api_pages"]),
    "stream_monthly_totals": (monthly_totals, ["chart_entries"]),
    "stream_track_totals": (track_totals, ["chart_entries"]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_row_order_batching_and_restarts(
    spark, warehouse, tmp_path, monkeypatch, name
):
    job, sources = STREAMS[name]
    snapshot_dir = tmp_path / "complete"
    input_dir = tmp_path / "inbox"
    write_edge_case_snapshot(snapshot_dir)
    static_dfs = [catalog(spark, str(snapshot_dir))] if job is track_totals else []

    def write_input_batch(batch_index):
        for source in sources:
            rows = read_rows(snapshot_dir, source)
            add_snapshot_file(
                input_dir,
                source,
                random.Random(0).sample(rows, len(rows))[batch_index::3],
            )

    def run_job():
        stream_dfs = [
            Snapshot(spark, str(input_dir)).stream(source, max_files_per_batch=1)
            for source in sources
        ]
        return job(warehouse, *stream_dfs, *static_dfs)

    def append_then_fail(*args, original_append=Warehouse.append):
        original_append(*args)
        raise RuntimeError("stopped")

    write_input_batch(0)
    run_job()
    write_input_batch(1)
    write_input_batch(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Warehouse, "append", append_then_fail)
        run_job()
    expected = (
        connect_duckdb(snapshot_dir).sql(build_sql_definition(name)).to_arrow_table()
    )
    assert_same_rows(run_job(), expected)
    assert_same_rows(run_job(), expected)


def test_folder_stream_ingests_each_file_once(spark, warehouse, tmp_path):
    def ingest_and_get_ranks(filename, content, age=timedelta()):
        (tmp_path / filename).write_text(content)
        os.utime(tmp_path / filename, (time.time() - age.total_seconds(),) * 2)
        return to_sorted_tuples(
            ingest_chart_files(warehouse, stream_chart_folder(spark, tmp_path)), "rank"
        )

    assert ingest_and_get_ranks(
        "regional-fr-weekly-2026-01-08.csv", "rank,streams\n1,9"
    ) == [(1,)]
    assert ingest_and_get_ranks(
        "regional-be-weekly-2026-01-08.csv", "streams,rank\n9,2"
    ) == [(1,), (2,)]
    (tmp_path / "done").mkdir()
    assert ingest_and_get_ranks(
        "done/regional-fr-weekly-2026-01-08.csv", "rank\n1"
    ) == [(1,), (2,)]
    assert ingest_and_get_ranks("notes.csv", "rank\n3") == [(1,), (2,)]
    assert ingest_and_get_ranks(
        "regional-ch-weekly-2025-01-09.csv", "rank\n4", age=timedelta(days=400)
    ) == [(1,), (2,), (4,)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_catch_up_processes_history_then_new_warehouse_rows(spark, tmp_path):
    add_snapshot_file(tmp_path / "history", "chart_entries", [{"streams": 5}])
    add_snapshot_file(
        tmp_path / "history",
        "bronze_albums",
        [{"id": "b", "name": "Old", "_extraction_timestamp": at(1)}],
    )
    warehouse = Warehouse(
        spark, tmp_path / "root", "live", Snapshot(spark, str(tmp_path / "history"))
    )
    refresh.rebuild(warehouse, ["silver_artists", "silver_tracks"], at(5).date())

    def run_catch_up():
        args = f"--warehouse {tmp_path}/root --history {tmp_path}/history --namespace live catch-up"
        assert cli.main(args.split(), spark) == 0
        albums_df = spark.table("live_silver.silver_albums_live")
        totals_df = spark.table("live_gold.gold_monthly_totals")
        return to_sorted_tuples(albums_df, "name") + to_sorted_tuples(
            totals_df.where("year_month = '2026-01'"), "streams"
        )

    assert run_catch_up() == [("Old",), (5,)]
    write_bronze(
        warehouse,
        "artist_albums",
        make_input_df(spark, "bronze_artist_albums", {"id": "b", "name": "New"}),
    )
    warehouse.append(
        "chart_entries",
        make_input_df(spark, "chart_entries", {"streams": 5}, {"streams": 2}).drop(
            "loaded_at"
        ),
    )
    assert run_catch_up() == [("New",), (7,)]


def test_page_batch_does_not_read_unaffected_buckets(spark, warehouse, tmp_path):
    def ingest_page(request_id):
        add_snapshot_file(
            tmp_path,
            "api_pages",
            [{"resource": "tracks", "request_id": request_id, "body": "{}"}],
        )
        return to_sorted_tuples(
            request_status(
                warehouse, Snapshot(spark, str(tmp_path)).stream("api_pages")
            ),
            "request_id",
        )

    assert ingest_page("a") == [("a",)]
    (bucket_file,) = list_table_files(warehouse, "harvest_pages")
    # Corrupt the file so that any attempt to read it fails.
    bucket_file.write_text("no Parquet")
    assert ingest_page("b") == [("a",), ("b",)]


def test_keyed_table_compaction_preserves_current_rows(spark, warehouse):
    def make_df(*rows):
        return create_literal_df(spark, rows, "id string, value int")

    table = KeyedTable(
        warehouse, "gold_things", ["id"], like=make_df(), compact_every=2
    )
    table.upsert(make_df(("a", 1), ("b", 1)), 0)
    table.upsert(make_df(("a", 2), (None, 2)), 1)
    assert warehouse.read("gold_things_changes").count() == 3
    table.upsert(make_df(("b", None)), 2)
    table.upsert(make_df(("b", None)), 2)
    for current_df in (table.read(), spark.table(warehouse.sql_name("gold_things"))):
        assert_same_rows(current_df, [("a", 2), ("b", None), (None, 2)])
