"""End-to-end pipelines: the weekly job, the full harvest, the Monday chart update and the catalog build.

The warehouse tracks completed runs. A job resumes its interrupted run, if any, without appending duplicates, and
otherwise starts a new run, regardless of the date. Pass a ``run_id`` to identify a run explicitly; rerunning with
the same ID is idempotent.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartmill.jobs import refresh
from chartmill.jobs.bronze_tables import (
    build_bronze_tables,
    count_rejected_lines,
    format_rejection_warnings,
)
from chartmill.jobs.charts import load_chart_folder, load_deliveries
from chartmill.jobs.extract import ExtractionRun, ResourceResult
from chartmill.jobs.report import RunReport
from chartmill.jobs.tables import CHART_TABLE, count_rows, read_stored_rows
from chartmill.operators.cleaning import union_sources
from chartmill.plans.models import CATALOG_MODELS, MODELS, STREAMS_TABLE
from chartmill.session import create_literal_df
from chartmill.sources.api_pages import SEARCH_RESOURCES
from chartmill.sources.bronze import filter_valid_rows
from chartmill.sources.chart_files import read_chart_folder
from chartmill.sources.warehouse import Warehouse

# Maximum number of pages per search in the full harvest.
DEEP_SEARCH_PAGE_CAP = 20
# SQL LIKE pattern for the files that signal the week's charts have been delivered.
WEEKLY_CHART_FILES = "regional-%-weekly-%.csv"

# (silver parent table, fan-out resource) pairs in execution order.
_FAN_OUT_STAGES = (
    ("silver_artists", "artist_albums"),
    ("silver_albums", "album_tracks"),
)
_SUMMARY_SCHEMA = "table_name string, row_count bigint, added_rows bigint"


def _extract_catalog_in_stages(
    extraction: ExtractionRun, as_of: date, errors: list[str] | None = None
) -> tuple[list[ResourceResult], dict[str, int]]:
    """Extract searches, discographies and track lists in order, so each stage supplies parent IDs for the next.

    Returns the results and the row counts of the silver tables rebuilt between stages; no later stage adds
    to their inputs. If ``errors`` is given, failures are recorded there and later stages still run.
    """
    results = extraction.land_all(SEARCH_RESOURCES, errors)
    rebuilt_counts = {}
    for parent_table, resource in _FAN_OUT_STAGES:
        rebuilt_counts |= refresh.rebuild(
            extraction.warehouse, [parent_table], as_of, errors
        )
        results += extraction.land_all([resource], errors)
    return results, rebuilt_counts


def _get_bronze_added_counts(results: list[ResourceResult]) -> dict[str, int]:
    return {f"bronze_{result.resource}": result.record_count for result in results}


def _collect_table_counts(
    warehouse: Warehouse,
    added_counts: Mapping[str, int],
    rebuilt_counts: Mapping[str, int],
) -> list[tuple[str, int, int | None]]:
    stored_counts = count_rows(
        {table: read_stored_rows(warehouse, table) for table in added_counts}
    )
    return [
        (table, count, added_counts.get(table))
        for table, count in {**stored_counts, **rebuilt_counts}.items()
    ]


def _collect_warnings(warehouse: Warehouse, results: list[ResourceResult]) -> list[str]:
    request_warnings = [
        result.breakage() for result in results if result.broken_requests
    ]
    return request_warnings + format_rejection_warnings(count_rejected_lines(warehouse))


def run_weekly_flow(
    warehouse: Warehouse,
    pages: DataFrame,
    chart_folder: str,
    as_of: date,
    check: bool = True,
    run_id: str | None = None,
) -> RunReport:
    """Ingest the week's responses and charts, rebuild silver and gold, and run quality checks.

    Charts are loaded only if the folder contains a weekly regional file. Failed requests produce warnings;
    a failed check fails the run.
    """
    with warehouse.run("weekly", run_id) as load_id:
        results, rebuilt_counts = _extract_catalog_in_stages(
            ExtractionRun(warehouse, pages, as_of, load_id=load_id), as_of
        )
        added_counts = _get_bronze_added_counts(results) | {CHART_TABLE: 0}
        deliveries = read_chart_folder(warehouse.spark, chart_folder)
        if not deliveries.where(col("file_name").like(WEEKLY_CHART_FILES)).isEmpty():
            added_counts[CHART_TABLE] = load_deliveries(
                warehouse, deliveries, load_id
            ).row_count
        rebuilt_counts |= refresh.rebuild(
            warehouse, MODELS.keys() - rebuilt_counts.keys(), as_of
        )
        check_report = refresh.run_checks(warehouse) if check else None
        table_counts = _collect_table_counts(warehouse, added_counts, rebuilt_counts)
        warnings = _collect_warnings(warehouse, results)

    failed_counts = refresh.count_failed_checks_by_table(check_report)
    rows = [(table, *counts, failed_counts[table]) for table, *counts in table_counts]
    summary = create_literal_df(
        warehouse.spark, rows, f"{_SUMMARY_SCHEMA}, failed_checks bigint"
    )
    return RunReport(
        summary, check_report.failures if check_report else (), warnings
    ).logged("weekly run")


def run_full_harvest(
    warehouse: Warehouse, pages: DataFrame, as_of: date, run_id: str | None = None
) -> RunReport:
    """Extract searches with a higher page limit and their fan-outs, then rebuild the catalog tables.

    Skips charts and quality checks. Only the final rebuild can fail the run; earlier errors become warnings.
    """
    warnings: list[str] = []
    failures: list[str] = []
    with warehouse.run("harvest", run_id) as load_id:
        extraction = ExtractionRun(
            warehouse,
            pages,
            as_of,
            load_id=load_id,
            search_page_cap=DEEP_SEARCH_PAGE_CAP,
        )
        results, rebuilt_counts = _extract_catalog_in_stages(
            extraction, as_of, warnings
        )
        rebuilt_counts |= refresh.rebuild(
            warehouse, CATALOG_MODELS - rebuilt_counts.keys(), as_of, failures
        )
        rows = _collect_table_counts(
            warehouse, _get_bronze_added_counts(results), rebuilt_counts
        )
        warnings += _collect_warnings(warehouse, results)
    return RunReport(
        create_literal_df(warehouse.spark, rows, _SUMMARY_SCHEMA), failures, warnings
    ).logged("harvest")


def chart_update(
    warehouse: Warehouse, chart_folder: str, as_of: date, run_id: str | None = None
) -> RunReport:
    """Append the delivered chart files, then rebuild only the streams table."""
    with warehouse.run("charts", run_id) as load_id:
        added_counts = {
            CHART_TABLE: load_chart_folder(warehouse, chart_folder, load_id).row_count
        }
        rows = _collect_table_counts(
            warehouse, added_counts, refresh.rebuild(warehouse, [STREAMS_TABLE], as_of)
        )
    return RunReport(create_literal_df(warehouse.spark, rows, _SUMMARY_SCHEMA)).logged(
        "chart update"
    )


def build_catalog(warehouse: Warehouse, as_of: date) -> RunReport:
    """Build typed bronze tables from the landed files, then the downstream silver and gold catalog tables.

    Each file is parsed once, and invalid lines are excluded from all models. A table failure is reported and
    fails the run, but the remaining tables are still built.
    """
    failures: list[str] = []
    bronze_dfs = build_bronze_tables(warehouse, errors=failures)

    def read_input(table: str) -> DataFrame:
        if not table.startswith("bronze_"):
            return warehouse.read(table)
        return union_sources(
            [warehouse.read_history(table), filter_valid_rows(warehouse.read(table))]
        )

    rebuilt_counts = refresh.rebuild(
        warehouse, CATALOG_MODELS, as_of, failures, read_input
    )
    line_counts = count_rows(bronze_dfs)
    rejected_counts = count_rows(
        {resource: df.where("NOT is_valid") for resource, df in bronze_dfs.items()}
    )
    rows = [
        (f"bronze_{resource}", line_counts[resource], rejected_counts[resource])
        for resource in bronze_dfs
    ]
    rows += [(table, count, None) for table, count in rebuilt_counts.items()]
    summary = create_literal_df(
        warehouse.spark,
        rows,
        "table_name string, row_count bigint, invalid_lines bigint",
    )
    return RunReport(
        summary, failures, format_rejection_warnings(rejected_counts)
    ).logged("catalog build")
