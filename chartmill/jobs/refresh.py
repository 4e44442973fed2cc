"""Rebuild the silver and gold tables, run quality checks and publish serving views."""

import functools
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from chartmill.jobs.bronze_tables import count_rejected_lines, format_rejection_warnings
from chartmill.jobs.report import RunReport, noting_failure
from chartmill.jobs.tables import count_rows, read_table, write_model_table
from chartmill.plans import quality
from chartmill.plans.models import (
    ALL_MODELS,
    GOLD_MODELS,
    MODELS,
    OPTIONAL_MODELS,
    SILVER_MODELS,
)
from chartmill.plans.views import VIEWS
from chartmill.session import run_in_parallel, create_literal_df
from chartmill.sources.warehouse import Warehouse

QUALITY_TABLE = "gold_quality_report"


def rebuild(
    warehouse: Warehouse,
    tables: Iterable[str],
    as_of: date,
    errors: list[str] | None = None,
    read: Callable[[str], DataFrame] | None = None,
) -> dict[str, int]:
    """Rebuild the given tables, silver before gold, and return the row count of each rebuilt table.

    Tables within a layer are built in parallel. If ``errors`` is given, a failed table is recorded there and
    keeps its existing rows while the others are still built; otherwise the exception propagates. ``read`` loads
    input tables by name and defaults to reading from the warehouse.
    """
    read = read or functools.partial(read_table, warehouse)

    def build_table(table: str) -> int | None:
        with noting_failure(f"building {table}", errors):
            return write_model_table(
                warehouse, table, ALL_MODELS[table].rows(read, as_of)
            )
        return None

    selected_tables, counts = set(tables), {}
    for layer in (SILVER_MODELS, GOLD_MODELS | OPTIONAL_MODELS):
        layer_tables = [table for table in layer if table in selected_tables]
        counts.update(
            zip(
                layer_tables,
                run_in_parallel(warehouse.spark, build_table, layer_tables),
                strict=True,
            )
        )
    return {table: count for table, count in counts.items() if count is not None}


def run_checks(
    warehouse: Warehouse, read: Callable[[str], DataFrame] | None = None
) -> RunReport:
    """Evaluate all quality rules and store the report. Any failed rule fails the run.

    ``read`` loads tables by name and defaults to reading from the warehouse.
    """
    warehouse.replace(
        QUALITY_TABLE, quality.quality_report(read or warehouse.read).coalesce(1)
    )
    report = warehouse.read(QUALITY_TABLE)
    failures = [
        f"{rule.table_name}.{rule.column_name} has {rule.failures} {rule.check_name} failures"
        for rule in report.where("NOT passed").collect()
    ]
    return RunReport(report, failures)


def count_failed_checks_by_table(report: RunReport | None) -> Counter[str]:
    failed_checks = (
        report.summary.where("NOT passed").collect()
        if report and report.failures
        else []
    )
    return Counter(rule.table_name for rule in failed_checks)


def refresh_all(warehouse: Warehouse, as_of: date, check: bool = True) -> RunReport:
    """Rebuild and validate all nine tables. A failed check fails the run but does not roll back the tables."""
    row_counts = rebuild(warehouse, MODELS, as_of)
    check_report = run_checks(warehouse) if check else None
    check_counts = Counter(rule.table for rule in quality.RULES if check)
    failed_counts = count_failed_checks_by_table(check_report)
    summary = create_literal_df(
        warehouse.spark,
        [
            (table, count, check_counts[table], failed_counts[table])
            for table, count in row_counts.items()
        ],
        "table_name string, row_count bigint, check_count bigint, failed_checks bigint",
    )
    warnings = format_rejection_warnings(count_rejected_lines(warehouse))
    return RunReport(
        summary, check_report.failures if check_report else (), warnings
    ).logged("refresh")


def refresh_selected(
    warehouse: Warehouse, as_of: date, patterns: Sequence[str] = ()
) -> RunReport:
    """Rebuild the tables whose names contain any of the patterns, or all tables if no patterns are given.

    Other tables are left unchanged, even if they are downstream of a rebuilt table.
    """
    selected_tables = [
        table
        for table in MODELS
        if not patterns or any(pattern in table for pattern in patterns)
    ]
    counts_before = count_rows(
        {table: warehouse.read(table) for table in MODELS if warehouse.exists(table)}
    )
    errors: list[str] = []
    rebuilt_counts = rebuild(warehouse, selected_tables, as_of, errors)
    summary = create_literal_df(
        warehouse.spark,
        [
            (
                table,
                table in rebuilt_counts,
                counts_before.get(table),
                (counts_before | rebuilt_counts).get(table),
            )
            for table in MODELS
        ],
        "table_name string, rebuilt boolean, rows_before bigint, rows_after bigint",
    )
    warnings = (
        format_rejection_warnings(count_rejected_lines(warehouse))
        if selected_tables
        else [f"no table matches {list(patterns)}"]
    )
    return RunReport(summary, errors, warnings).logged("refresh")


def publish_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Create or replace a serving view over its stored gold table and return it as a DataFrame."""
    view = VIEWS[name]
    return warehouse.create_view(
        name,
        view.query.format(source=warehouse.register(view.source)),
        view.description,
    )


def publish_views(warehouse: Warehouse) -> RunReport:
    """Publish all serving views and report one summary row per view. Raises if a view cannot be created."""
    views = {name: publish_view(warehouse, name) for name in VIEWS}
    counts = count_rows(views)
    catalog = warehouse.spark.catalog
    summary = create_literal_df(
        warehouse.spark,
        [
            (
                name,
                len(df.columns),
                counts[name],
                catalog.getTable(warehouse.sql_name(name)).description,
            )
            for name, df in views.items()
        ],
        "view_name string, column_count bigint, row_count bigint, description string",
    )
    return RunReport(summary).logged("publishing views")
