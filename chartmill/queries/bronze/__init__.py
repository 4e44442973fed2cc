"""Queries that write, read and inspect the bronze JSON files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartmill.jobs import compaction
from chartmill.jobs.bronze_tables import build_bronze_tables, publish_inferred_tables
from chartmill.operators.cleaning import pad_nested_dates, union_sources
from chartmill.plans import landed_schemas
from chartmill.queries import create_bronze_warehouse, table
from chartmill.schemas import LINEAGE_COLUMNS, UPLOAD_COLUMNS, UPLOAD_SCHEMA
from chartmill.session import create_literal_df
from chartmill.sources.archive import archived_bronze_lines
from chartmill.sources.bronze import read_bronze, write_bronze
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse

_RELEASE_DATE_FIELDS = {
    "albums": "release_date",
    "artist_albums": "release_date",
    "tracks": "album.release_date",
    "album_tracks": "album.release_date",
}
_SIZE_FIELDS = {
    "duration_ms": "duration_ms",
    "total_tracks": "total_tracks",
    "track_count": "items.total",
}
# The id, plus fields that appear in some resources but not in their declared schemas.
_INFERRED_FIELDS = {
    "id": "string",
    "available_markets": "array<string>",
    "genres": "array<string>",
    "popularity": "bigint",
    "followers.total": "bigint",
    "tracks.total": "bigint",
}


def pad_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad partial release dates in album and track records, returning the original and padded values."""

    def pad_resource_dates(resource: str, field: str) -> DataFrame:
        records = table(spark, data_dir, f"bronze_{resource}").selectExpr(
            "*", f"{field} AS original"
        )
        return pad_nested_dates(records).selectExpr(
            f"'{resource}' AS resource",
            "id",
            "original AS release_date",
            f"{field} AS padded_date",
        )

    return union_sources(
        pad_resource_dates(resource, field)
        for resource, field in _RELEASE_DATE_FIELDS.items()
    )


def write_bronze_files(
    spark: SparkSession, data_dir: str, resource: str = "tracks"
) -> DataFrame:
    """Write a bronze table as date-partitioned JSON Lines files and read it back."""
    warehouse = Warehouse.scratch(spark)
    write_bronze(warehouse, resource, table(spark, data_dir, f"bronze_{resource}"))
    return read_bronze(warehouse, resource, strict=True)


def read_bronze_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the archived JSON files as typed tables and return each record's validity flag and main fields."""
    warehouse = create_bronze_warehouse(spark, data_dir)

    def select_main_fields(resource: str, df: DataFrame) -> DataFrame:
        size_columns = (
            f"{field if field.split('.')[0] in df.columns else 'bigint(NULL)'} AS {name}"
            for name, field in _SIZE_FIELDS.items()
        )
        metadata_columns = (f"'{resource}' AS resource", *UPLOAD_COLUMNS)
        return df.selectExpr(
            *metadata_columns, "is_valid", "id", "name", *size_columns, *LINEAGE_COLUMNS
        )

    return union_sources(
        select_main_fields(resource, df)
        for resource, df in build_bronze_tables(warehouse, strict).items()
    )


def publish_inferred_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables with all fields found in the archived JSON and return selected undeclared fields per row."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    published = (
        publish_inferred_tables(warehouse).summary.where("row_count > 0").collect()
    )
    tables = {
        row.resource: warehouse.read(f"inferred_{row.resource}") for row in published
    }

    def select_inferred_fields(resource: str, df: DataFrame) -> DataFrame:
        inferred_columns = (
            landed_schemas.get_typed_field(df, path, data_type).alias(
                path.replace(".", "_")
            )
            for path, data_type in _INFERRED_FIELDS.items()
        )
        return df.select(
            lit(resource).alias("resource"), *UPLOAD_COLUMNS, *inferred_columns
        )

    empty_fallback = {"": create_literal_df(spark, [], UPLOAD_SCHEMA)}
    return union_sources(
        select_inferred_fields(resource, df)
        for resource, df in (tables or empty_fallback).items()
    )


def infer_bronze_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each resource's field types, including nested types, from its raw files."""
    return landed_schemas.infer_field_types(
        archived_bronze_lines(table(spark, data_dir, "landed_lines"))
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields and JSON types appeared in the raw files, and when."""
    return landed_schemas.detect_schema_drift(
        archived_bronze_lines(table(spark, data_dir, "landed_lines"))
    )


def compact_bronze(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 1)
) -> DataFrame:
    """Archive superseded and invalid records uploaded before ``cutoff`` and return record counts per upload date."""
    return compaction.compact_bronze(
        Warehouse.scratch(spark, Snapshot(spark, data_dir)), cutoff
    ).summary
