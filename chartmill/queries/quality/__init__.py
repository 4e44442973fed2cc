"""Queries for the data quality report and rule violations in the bronze layer."""

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs.extract import CATALOG_RESOURCES
from chartmill.jobs.refresh import run_checks
from chartmill.operators.cleaning import union_sources
from chartmill.plans import chart_history, quality
from chartmill.queries import table
from chartmill.sources.warehouse import Warehouse

_BRONZE_TABLES = tuple(f"bronze_{resource}" for resource in CATALOG_RESOURCES)


def _find_violations(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    check: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    violations = {name: check(table(spark, data_dir, name)) for name in table_names}
    return union_sources(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in violations.items()
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 25 data quality rules on the silver and gold tables and return the result of each."""
    return (
        run_checks(Warehouse.scratch(spark), functools.partial(table, spark, data_dir))
        .logged("checks")
        .summary
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze records excluded from silver because of a missing ID or name."""

    def find_incomplete_records(df: DataFrame) -> DataFrame:
        return quality.check_not_null(
            df.select("id", "name", "_extraction_timestamp"), ["id", "name"]
        )

    return _find_violations(spark, data_dir, _BRONZE_TABLES, find_incomplete_records)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs in each bronze table."""
    return _find_violations(
        spark, data_dir, _BRONZE_TABLES, lambda df: quality.check_unique(df, "id")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album types in bronze and silver that are not in the accepted list."""

    def find_invalid_album_types(albums: DataFrame) -> DataFrame:
        return quality.check_accepted_values(albums, "album_type", quality.ALBUM_TYPES)

    return _find_violations(
        spark,
        data_dir,
        ["bronze_albums", "bronze_artist_albums", "silver_albums"],
        find_invalid_album_types,
    )


def audit_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each loaded chart for duplicate and incomplete entries, rank gaps and ties, and load delay."""
    return chart_history.audit_charts(table(spark, data_dir, "chart_entries"))
