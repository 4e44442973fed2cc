"""Test multi-table pipeline runs against a DuckDB reference implementation of the same steps."""

import dataclasses
import json

import pytest

from chartmill import cli
from chartmill.jobs import flows, refresh
from chartmill.jobs.extract import CATALOG_RESOURCES, ExtractionRun
from chartmill.jobs.tables import write_model_table
from chartmill.plans.models import MODELS
from chartmill.plans.views import VIEWS
from chartmill.queries import AS_OF, create_delivery_folder, runs, table, views
from chartmill.queries.definitions import build_sql_definition
from chartmill.schemas import LINEAGE_COLUMNS
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    data_dir,
    connect_duckdb,
    stopping_at,
    to_sorted_tuples,
)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, Snapshot(spark, data_dir("sf0.001")))


class DuckDBReference:
    """Compute expected results by applying pipeline steps to the sample tables in DuckDB."""

    def __init__(self, scale):
        self.tables = connect_duckdb(data_dir(scale))
        self.added = {}

    def rows(self, name):
        return self.tables.sql(
            f"FROM {name}" if name in self.added else build_sql_definition(name)
        ).to_arrow_table()

    def replace(self, name, query):
        self.tables.from_arrow(self.tables.sql(query).to_arrow_table()).create_view(
            name
        )

    def append(self, name, arrow_table):
        self.tables.register("appended", arrow_table)
        self.replace(name, f"FROM {name} UNION ALL BY NAME FROM appended")
        self.added[name] = arrow_table.num_rows

    def land_catalog(self, search_page_cap):
        def pad_release_date(obj):
            date_parts = str(obj.get("release_date")).split("-")
            if len(date_parts) < 3 and date_parts[-1].isdigit():
                obj["release_date"] = "-".join([*date_parts, "01", "01"][:3])
            return obj

        records_sql = build_sql_definition("records_read").replace(
            "page_no = 9", f"page_no = {search_page_cap - 1}"
        )
        extracted_rows = self.tables.sql(records_sql).to_arrow_table().to_pylist()
        for resource in CATALOG_RESOURCES:
            parent_table = {
                "artist_albums": "silver_artists",
                "album_tracks": "silver_albums",
            }.get(resource)
            parents_by_id = (
                {row["id"]: row for row in self.rows(parent_table).to_pylist()}
                if parent_table
                else {}
            )
            records = []
            for row in extracted_rows:
                should_ingest = (
                    row["parent_id"] in parents_by_id
                    if parent_table
                    else not row["is_broken"]
                )
                if row["resource"] == resource and should_ingest:
                    record = json.loads(row["entry"], object_hook=pad_release_date) | {
                        name: row[name] for name in LINEAGE_COLUMNS
                    }
                    if resource == "album_tracks":
                        album = parents_by_id[row["parent_id"]]
                        record["album"] = album | {
                            "release_date": album["release_date"]
                            and str(album["release_date"])
                        }
                    records.append(record)
            self.append(
                f"bronze_{resource}", make_arrow_table(f"bronze_{resource}", records)
            )

    def sizes(self, models):
        return [
            (name, self.rows(name).num_rows, self.added.get(name))
            for name in [*self.added, *models]
        ]

    def weekly_summary(self):
        self.land_catalog(10)
        self.append("chart_entries", self.rows("load_chart_files"))
        failed_checks = {
            row["table_name"]: row["failed_checks"]
            for row in self.rows("refresh_all").to_pylist()
        }
        return [
            (name, *row_counts, failed_checks.get(name, 0))
            for name, *row_counts in self.sizes(MODELS)
        ]


def test_weekly_flow(spark):
    assert_same_rows(
        runs.weekly_flow(spark, data_dir("sf0.01")),
        DuckDBReference("sf0.01").weekly_summary(),
    )


def test_restarted_weekly_flow_does_not_append_duplicates(spark, warehouse):
    pages_df = table(spark, data_dir("sf0.001"), "api_pages")
    charts_dir = create_delivery_folder(spark, data_dir("sf0.001"))
    with stopping_at(refresh, "rebuild", call=3), pytest.raises(SimulatedCrash):
        flows.run_weekly_flow(warehouse, pages_df, charts_dir, AS_OF)
    reference = DuckDBReference("sf0.001")
    assert_same_rows(
        flows.run_weekly_flow(warehouse, pages_df, charts_dir, AS_OF).summary,
        reference.weekly_summary(),
    )
    for name in MODELS:
        assert_same_rows(warehouse.read(name).toArrow(), reference.rows(name))


def test_first_weekly_run_succeeds_without_history_or_weekly_regional_chart(
    spark, tmp_path, capsys
):
    (tmp_path / "charts").mkdir()
    (tmp_path / "charts" / "viral-fr-daily-2026-04-23.csv").write_text("rank\n1\n")
    args = f"--warehouse {tmp_path}/new --namespace first_run --as-of {AS_OF} weekly --no-checks"
    input_args = (
        f"--pages {data_dir('sf0.001')}/api_pages.parquet --charts {tmp_path}/charts"
    )
    assert cli.main(f"{args} {input_args}".split(), spark) == 0
    assert "gold_track_streams" in capsys.readouterr().out
    assert spark.table("first_run_gold.gold_track_streams").isEmpty()
    assert not spark.table("first_run_silver.silver_playlists").isEmpty()


def test_full_harvest(spark):
    reference = DuckDBReference("sf0.01")
    reference.land_catalog(20)
    catalog_tables = MODELS.keys() - {"gold_track_streams"}
    assert_same_rows(
        runs.full_harvest(spark, data_dir("sf0.01")), reference.sizes(catalog_tables)
    )


def test_failed_harvest_phases_are_reported_as_warnings(spark, warehouse, monkeypatch):
    monkeypatch.setattr(ExtractionRun, "land", lambda *_: 1 / 0)
    report = flows.run_full_harvest(
        warehouse, table(spark, data_dir("sf0.001"), "api_pages"), AS_OF
    )
    assert report.succeeded and report.summary.count() == 14
    assert sum("ZeroDivisionError" in warning for warning in report.warnings) == 6


def test_weekly_chart_update(spark):
    reference = DuckDBReference("sf0.01")
    reference.append("chart_entries", reference.rows("load_chart_files"))
    assert_same_rows(
        runs.weekly_chart_update(spark, data_dir("sf0.01")).toArrow(),
        reference.rows("gold_track_streams"),
    )


def test_refresh_selected(spark):
    current = DuckDBReference("sf0.001")
    previous = DuckDBReference("sf0.001")
    for resource in CATALOG_RESOURCES:
        previous.replace(
            f"bronze_{resource}",
            f"FROM bronze_{resource} WHERE [year, month, day] < [2026, 3, 1]",
        )
    expected = [
        (
            name,
            "album" in name,
            previous.rows(name).num_rows,
            (current if "album" in name else previous).rows(name).num_rows,
        )
        for name in MODELS
    ]
    assert_same_rows(runs.refresh_selected(spark, data_dir("sf0.001")), expected)


def test_failed_model_keeps_existing_rows_and_downstream_models_still_run(
    warehouse, monkeypatch
):
    (row_count,) = refresh.rebuild(warehouse, ["silver_playlists"], AS_OF).values()
    failing_model = dataclasses.replace(
        MODELS["silver_playlists"], plan=lambda _: 1 / 0
    )
    monkeypatch.setitem(MODELS, "silver_playlists", failing_model)
    report = refresh.refresh_selected(warehouse, AS_OF, ["playlist"])
    assert not report.succeeded
    assert to_sorted_tuples(report.summary.where("rebuilt"), "table_name") == [
        ("gold_playlist_insights",)
    ]
    assert ("silver_playlists", False, row_count, row_count) in to_sorted_tuples(
        report.summary
    )


def test_failed_quality_check_fails_command_but_keeps_tables_and_report(
    spark, tmp_path
):
    args = f"--warehouse {tmp_path} --history {data_dir('sf0.01')} --namespace checked refresh"
    assert cli.main(args.split(), spark) == 1
    failed_checks_df = spark.table(f"checked_gold.{refresh.QUALITY_TABLE}").where(
        "NOT passed"
    )
    assert to_sorted_tuples(failed_checks_df, "table_name", "column_name") == [
        ("silver_albums", "album_type")
    ]
    assert not spark.table("checked_silver.silver_albums").isEmpty()


def test_cli_builds_optional_tables_reports_loaded_files_and_lists_superseded_dirs(
    spark, tmp_path, capsys
):
    def run_cli(command):
        args = f"--warehouse {tmp_path}/root --history {data_dir('sf0.001')} --namespace extras {command}"
        assert cli.main(args.split(), spark) == 0
        return capsys.readouterr().out

    (tmp_path / "regional-zz-weekly-2026-04-23.csv").write_text("uri,streams\nt,7\n")
    assert "|loaded|regional" in run_cli(f"load-charts --charts {tmp_path}")
    (tmp_path / "regional-zz-weekly-2026-04-23.csv").write_text("uri,streams\nt,5\n")
    run_cli(f"load-charts --charts {tmp_path}")
    run_cli("build silver_artist_profiles gold_weekly_streams")
    assert to_sorted_tuples(
        spark.table("extras_gold.gold_weekly_streams").where("country = 'ZZ'"),
        "streams",
    ) == [(5,)]
    run_cli("build silver_artist_profiles")
    profiles_df = spark.table("extras_silver.silver_artist_profiles")
    assert_same_rows(
        profiles_df.toArrow(), DuckDBReference("sf0.001").rows("silver_artist_profiles")
    )
    assert run_cli("superseded").count("/tables/silver_artist_profiles/") == 1


def test_publish_views(spark):
    expected = {name: DuckDBReference("sf0.001").rows(name) for name in VIEWS}
    assert_same_rows(
        views.publish_views(spark, data_dir("sf0.001")),
        [
            (name, result.num_columns, result.num_rows, VIEWS[name].description)
            for name, result in expected.items()
        ],
    )


def test_view_requires_source_table_and_reflects_updates(spark, warehouse):
    with pytest.raises(LookupError):
        refresh.publish_views(warehouse)
    write_model_table(
        warehouse,
        "gold_track_streams",
        table(spark, data_dir("sf0.001"), "gold_track_streams"),
    )
    latest_week = refresh.publish_view(warehouse, "view_latest_week").toArrow()
    assert_same_rows(latest_week, DuckDBReference("sf0.001").rows("view_latest_week"))
    assert latest_week == latest_week.sort_by(
        [("country", "ascending"), ("rank", "ascending")]
    )

    write_model_table(
        warehouse,
        "gold_track_streams",
        warehouse.read("gold_track_streams").where("chart_year = 2025"),
    )
    assert set(
        to_sorted_tuples(
            spark.table(warehouse.sql_name("view_latest_week")), "year(chart_date)"
        )
    ) == {(2025,)}
