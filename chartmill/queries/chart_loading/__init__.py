"""Queries for chart file ingestion."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartmill.jobs import charts
from chartmill.jobs.tables import CHART_TABLE, append_charts
from chartmill.plans.chart_history import tracks_by_kind
from chartmill.queries import create_delivery_folder, table
from chartmill.schemas import CHART_COLUMNS
from chartmill.sources.chart_files import (
    CSV_COLUMNS,
    parse_chart_records,
    classify_files,
)
from chartmill.sources.warehouse import Warehouse


def chart_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which delivered files are charts, along with their country, chart type and date."""
    classified = classify_files(table(spark, data_dir, "chart_files"))
    return classified.select(
        "file_id", "file_name", "status", "country", "chart_type", "chart_date"
    )


def read_chart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chart CSV records as raw strings, mapping columns by each file's header."""
    return parse_chart_records(
        table(spark, data_dir, "chart_files"), keep=["file_id"]
    ).select("file_id", *CSV_COLUMNS)


def load_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a directory of chart files to the chart table and return the appended rows."""
    return charts.load_chart_folder(
        Warehouse.scratch(spark), create_delivery_folder(spark, data_dir)
    ).rows


def chart_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of chart files and report each file's kind and rows loaded, or why none were loaded."""
    return charts.load_chart_folder(
        Warehouse.scratch(spark), create_delivery_folder(spark, data_dir)
    ).report


def tracks_by_chart_kind(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] = (),
    countries: Sequence[str] = (),
) -> DataFrame:
    """Summarize each track's performance in the delivered regional and viral charts, and which it entered first."""
    return tracks_by_kind(table(spark, data_dir, "chart_files"), kinds, countries)


def merge_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered entries into a copy of the chart table (insert-only) and return the inserted rows."""
    warehouse = Warehouse.scratch(spark)
    append_charts(warehouse, table(spark, data_dir, CHART_TABLE).select(*CHART_COLUMNS))
    return charts.merge_chart_lines(
        warehouse, table(spark, data_dir, "chart_files")
    ).rows


def replace_redelivered_charts(
    spark: SparkSession,
    data_dir: str,
    second_batch_start: datetime = datetime(2026, 4, 28, tzinfo=UTC),
) -> DataFrame:
    """Load chart files in two batches and return the table. Redelivered files replace their earlier versions."""
    warehouse = Warehouse.scratch(spark)
    chart_files = table(spark, data_dir, "chart_files")
    is_first_batch = col("arrived_at") < second_batch_start
    charts.replace_redelivered(warehouse, chart_files.where(is_first_batch), "first")
    return charts.replace_redelivered(
        warehouse, chart_files.where(~is_first_batch), "second"
    )


def dedupe_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the chart table after repeated loads, reporting how many times each entry was loaded."""
    return charts.repair_chart_table(
        Warehouse.scratch(spark), table(spark, data_dir, CHART_TABLE)
    )
