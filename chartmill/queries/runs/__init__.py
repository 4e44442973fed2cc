"""Pipeline runs that span multiple tables."""

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartmill.jobs import flows, refresh
from chartmill.jobs.tables import read_table
from chartmill.plans.models import MODELS, SILVER_MODELS
from chartmill.queries import (
    AS_OF,
    create_delivery_folder,
    create_bronze_warehouse,
    table,
)
from chartmill.schemas import LINK_FIELD
from chartmill.sources.bronze import uploaded_before
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.scratch(spark, history=Snapshot(spark, data_dir))


def refresh_all(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, check: bool = True
) -> DataFrame:
    """Rebuild and validate every silver and gold table. Return one row per table."""
    return refresh.refresh_all(
        _create_scratch_warehouse(spark, data_dir), as_of, check
    ).summary


def refresh_selected(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = ("album",),
    last_built: date = date(2026, 3, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild only tables matching ``patterns`` in a warehouse built as of ``last_built``. Return one row per table."""
    warehouse = _create_scratch_warehouse(spark, data_dir)

    def read_as_of_last_build(table_name: str) -> DataFrame:
        df = read_table(warehouse, table_name)
        return (
            df.where(uploaded_before(last_built))
            if table_name.startswith("bronze_")
            else df
        )

    refresh.rebuild(warehouse, MODELS, as_of, read=read_as_of_last_build)
    return refresh.refresh_selected(warehouse, as_of, patterns).summary


def weekly_flow(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, check: bool = True
) -> DataFrame:
    """Land new API responses and charts, then rebuild and validate all tables. Return one row per table."""
    pages = table(spark, data_dir, "api_pages")
    delivery_folder = create_delivery_folder(spark, data_dir)
    return flows.run_weekly_flow(
        _create_scratch_warehouse(spark, data_dir), pages, delivery_folder, as_of, check
    ).summary


def full_harvest(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Land API responses with a higher search page cap, then rebuild the catalog tables. Return one row per table."""
    return flows.run_full_harvest(
        _create_scratch_warehouse(spark, data_dir),
        table(spark, data_dir, "api_pages"),
        as_of,
    ).summary


def weekly_chart_update(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Append the delivered chart files, then rebuild and return the streams table."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    refresh.rebuild(warehouse, ["silver_artists", "silver_tracks"], as_of)
    flows.chart_update(warehouse, create_delivery_folder(spark, data_dir), as_of)
    return warehouse.read("gold_track_streams")


def build_catalog_from_files(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    link_member: str = LINK_FIELD,
) -> DataFrame:
    """Build the bronze, silver and gold catalog tables from archived JSON files and return the silver rows."""
    warehouse = create_bronze_warehouse(spark, data_dir, link_member)
    flows.build_catalog(warehouse, as_of)
    silver_tables = (
        warehouse.read(name).withColumn("table_name", lit(name))
        for name in SILVER_MODELS
    )
    entities = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True),
        silver_tables,
    )
    detail_columns = (
        "primary_artist_id",
        "duration_ms",
        "total_tracks",
        "track_count",
        "is_public",
    )
    return entities.select(
        "table_name", "id", "name", "web_url", "extraction_timestamp", *detail_columns
    )
