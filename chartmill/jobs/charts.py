"""Load delivered chart files by append, insert-only merge or overwrite of earlier deliveries."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from chartmill.functions.dates import date_literal, year_month
from chartmill.jobs.tables import append_charts, read_charts
from chartmill.operators.cleaning import find_new_rows
from chartmill.operators.joins import lookup
from chartmill.plans.chart_history import distinct_lines
from chartmill.plans.silver import parse_chart_entries
from chartmill.schemas import CHART_KEYS
from chartmill.session import in_small_tasks, materialize
from chartmill.sources.chart_files import chart_kind, classify_files, read_chart_folder
from chartmill.sources.staging import resolve_load_id
from chartmill.sources.warehouse import LoadResult, Warehouse

log = logging.getLogger(__name__)

REPAIRED_TABLE = "chart_entries_repaired"
CURRENT_TABLE = "chart_entries_current"
DELIVERY_LOG = "chart_deliveries"
# Most rows are distinct, so each deduplication task holds nearly all of its input in memory.
REPAIR_TASK_LINES = 500_000


@dataclass(frozen=True)
class ChartLoadResult(LoadResult):
    """Result of a chart load. ``report`` has one row per file with its classification and loaded row count."""

    report: DataFrame


def _build_file_report(deliveries_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    file_counts_df = classify_files(deliveries_df).join(
        entries_df.groupBy("file_id").count(), "file_id", "left"
    )
    is_chart = col("status") == "accepted"
    return file_counts_df.select(
        "file_id",
        "file_name",
        when(~is_chart, col("status"))
        .when(col("count") > 0, "loaded")
        .otherwise("no_rows")
        .alias("status"),
        when(is_chart, chart_kind("file_name")).alias("chart_kind"),
        "country",
        "chart_type",
        "chart_date",
        coalesce("count", lit(0)).alias("rows_loaded"),
    )


def load_deliveries(
    warehouse: Warehouse, deliveries_df: DataFrame, load_id: str | None = None
) -> ChartLoadResult:
    """Append all rows from the delivered chart files to the chart table.

    Reruns append duplicates unless they use the same ``load_id``. In the report, chart files have the status
    'loaded' or 'no_rows'; other files keep the status derived from their file name.
    """
    load_id = resolve_load_id(load_id)
    entries_df = warehouse.stage(
        "delivered_lines", load_id, parse_chart_entries(deliveries_df, keep=["file_id"])
    )
    report_df = warehouse.stage(
        "delivered_files", load_id, _build_file_report(deliveries_df, entries_df)
    )
    result = append_charts(warehouse, entries_df.drop("file_id"), load_id)
    skipped_df = (
        report_df.where("status <> 'loaded'")
        .groupBy("status")
        .agg(F.count("*"), F.min("file_name"))
    )
    for status, count, example_file in skipped_df.collect():
        log.warning(
            "%d files added nothing as %s, such as %s", count, status, example_file
        )
    log.info("loaded %d chart lines", result.row_count)
    return ChartLoadResult(result.rows, result.row_count, report_df)


def load_chart_folder(
    warehouse: Warehouse,
    folder: str,
    load_id: str | None = None,
    recursive: bool = False,
) -> ChartLoadResult:
    """Run ``load_deliveries`` on the files in a folder. Subfolders are skipped unless ``recursive`` is set."""
    return load_deliveries(
        warehouse, read_chart_folder(warehouse.spark, folder, recursive), load_id
    )


def merge_chart_lines(warehouse: Warehouse, deliveries_df: DataFrame) -> LoadResult:
    """Insert the distinct delivered rows that are not already in the chart table. Reruns are idempotent.

    The table scan is limited to the delivered dates, and only rows of the delivered charts are shuffled.
    """
    incoming_df = materialize(parse_chart_entries(deliveries_df))
    chart_keys_df = materialize(incoming_df.select(*CHART_KEYS).distinct())
    dates = [
        date_literal(day)
        for (day,) in chart_keys_df.select("chart_date").distinct().collect()
    ]
    date_filtered_df = (
        read_charts(warehouse).drop("loaded_at").where(col("chart_date").isin(*dates))
    )
    existing_df = lookup(date_filtered_df, chart_keys_df, CHART_KEYS, "left_semi")
    result = append_charts(warehouse, find_new_rows(incoming_df, existing_df))
    log.info("inserted %d new chart lines", result.row_count)
    return result


def _get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy("file_name", "year_month").agg(
        F.max("delivery").alias("delivery")
    )


def replace_redelivered(
    warehouse: Warehouse, deliveries_df: DataFrame, load_id: str
) -> DataFrame:
    """Load deliveries, keeping only the latest delivery's rows for each file name, and return the table.

    Deliveries are ordered by ``arrived_at``, then ``file_id``, regardless of load order. The table is
    partitioned by chart month, and only the affected partitions are overwritten.
    """
    incoming_df = (
        classify_files(deliveries_df)
        .where("status = 'accepted'")
        .select(
            "file_name",
            year_month("chart_date").alias("year_month"),
            struct("arrived_at", "file_id").alias("delivery"),
        )
    )
    warehouse.create_if_absent(DELIVERY_LOG, incoming_df)
    loaded_df = _get_latest_deliveries(warehouse.read(DELIVERY_LOG)).selectExpr(
        "file_name", "delivery AS loaded"
    )
    joined_df = _get_latest_deliveries(incoming_df).join(loaded_df, "file_name", "left")
    updates_df = warehouse.stage(
        "winning_deliveries",
        load_id,
        joined_df.where("loaded IS NULL OR loaded < delivery"),
    )

    new_files_df = deliveries_df.join(
        updates_df.select("delivery.file_id"), "file_id", "left_semi"
    )
    entries_df = parse_chart_entries(
        new_files_df, keep=["file_id", "file_name"]
    ).withColumn("year_month", year_month("chart_date"))
    warehouse.create_if_absent(CURRENT_TABLE, entries_df, partition_by=["year_month"])
    if months := [
        month for (month,) in updates_df.select("year_month").distinct().collect()
    ]:
        existing_df = warehouse.read(CURRENT_TABLE).where(
            col("year_month").isin(months)
        )
        unchanged_df = lookup(
            existing_df, updates_df.select("file_name"), ["file_name"], "left_anti"
        )
        warehouse.replace_partitions(
            CURRENT_TABLE, unchanged_df.unionByName(entries_df), load_id, cleared=months
        )
        warehouse.append(DELIVERY_LOG, updates_df.drop("loaded"), load_id)
    return warehouse.read(CURRENT_TABLE).drop("year_month")


def repair_chart_table(warehouse: Warehouse, charts: DataFrame) -> DataFrame:
    """Deduplicate a chart table that has a ``loaded_at`` column, then write and return the repaired table."""
    with in_small_tasks(charts, REPAIR_TASK_LINES):
        warehouse.replace(REPAIRED_TABLE, distinct_lines(charts))
    return warehouse.read(REPAIRED_TABLE)
