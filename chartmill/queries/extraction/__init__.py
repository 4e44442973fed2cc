"""Queries that land saved catalog API responses and return the main fields of the landed records."""

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructType

from chartmill.jobs.extract import CATALOG_RESOURCES, ExtractionRun
from chartmill.plans import harvest
from chartmill.queries import AS_OF, table
from chartmill.schemas import RECORD_SCHEMAS, LINEAGE_COLUMNS
from chartmill.sources.api_pages import (
    PROFILE_RESOURCE,
    SEARCH_RESOURCES,
    parse_pages,
    select_page_metadata,
    build_page_ledger,
    request_outcomes,
)
from chartmill.sources.warehouse import Warehouse

_LINEAGE_COLUMNS = ("request_id", "page_no", "item_no")


def _create_extraction(
    spark: SparkSession, data_dir: str, resources: Sequence[str], upload_date: date
) -> ExtractionRun:
    read_table = functools.cache(functools.partial(table, spark, data_dir))
    pages = table(spark, data_dir, "api_pages")
    return ExtractionRun(
        Warehouse.scratch(spark), pages, upload_date, resources, read=read_table
    )


def _add_record_fields(
    lines: DataFrame, resources: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Parse the landed JSON lines and add the requested fields and lineage metadata as columns."""
    fields_by_name = {
        field.name: field
        for resource in resources
        for field in StructType.fromDDL(RECORD_SCHEMAS[resource])
    }
    schema = StructType(
        [fields_by_name[name] for name in (*field_names, *LINEAGE_COLUMNS)]
    )
    return lines.withColumn("record", from_json("line", schema)).select(
        *lines.columns, "record.*"
    )


def _extract_resource(
    spark: SparkSession,
    data_dir: str,
    resource: str,
    upload_date: date,
    field_names: Sequence[str],
) -> DataFrame:
    extraction = _create_extraction(spark, data_dir, [resource], upload_date)
    extraction.land(resource)
    return _add_record_fields(extraction.records(resource), [resource], field_names)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_page_ledger(
        select_page_metadata(parse_pages(table(spark, data_dir, "api_pages")))
    )


def api_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each paginated request and the number of pages and records read."""
    return request_outcomes(_ledger(spark, data_dir))


def requests_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed or incomplete request with the page to resume from and its saved records awaiting the retry."""
    return harvest.requests_to_retry(_ledger(spark, data_dir))


def extract_search_records(
    spark: SparkSession, data_dir: str, upload_date: date = AS_OF
) -> DataFrame:
    """Land the albums, artists, tracks and playlists from all successful searches."""
    extraction = _create_extraction(spark, data_dir, SEARCH_RESOURCES, upload_date)
    extraction.land_all(SEARCH_RESOURCES)
    release_date_expr = (
        "if(resource = 'tracks', album.release_date, release_date) AS release_date"
    )
    records = _add_record_fields(
        extraction.search_records(),
        SEARCH_RESOURCES,
        ["id", "name", "release_date", "album"],
    )
    return records.selectExpr(
        "resource", *_LINEAGE_COLUMNS, "id", "name", release_date_expr, *LINEAGE_COLUMNS
    )


def extract_artist_albums(
    spark: SparkSession, data_dir: str, upload_date: date = AS_OF
) -> DataFrame:
    """Land the discographies of known artists."""
    album_fields = (
        "id",
        "name",
        "album_type",
        "total_tracks",
        "release_date",
        "release_date_precision",
    )
    records = _extract_resource(
        spark, data_dir, "artist_albums", upload_date, album_fields
    )
    return records.selectExpr(
        *_LINEAGE_COLUMNS, "parent_id AS artist_id", *album_fields, *LINEAGE_COLUMNS
    )


def extract_album_tracks(
    spark: SparkSession, data_dir: str, upload_date: date = AS_OF
) -> DataFrame:
    """Land the track lists of known albums, with album metadata on each track."""
    track_fields = (
        "id",
        "name",
        "duration_ms",
        "explicit",
        "track_number",
        "disc_number",
    )
    return _extract_resource(
        spark, data_dir, "album_tracks", upload_date, [*track_fields, "album"]
    ).selectExpr(
        *_LINEAGE_COLUMNS,
        *track_fields,
        "album.id AS album_id",
        "album.name AS album_name",
        "album.release_date AS album_release_date",
        "album.album_type",
        "get(album.artists, 0).id AS album_artist_id",
        "get(album.artists, 0).name AS album_artist_name",
        *LINEAGE_COLUMNS,
    )


def enrich_artists(
    spark: SparkSession, data_dir: str, upload_date: date = AS_OF
) -> DataFrame:
    """Land the popularity, followers and genres of bronze artists. Each lookup run lands in full or not at all."""
    records = _extract_resource(
        spark,
        data_dir,
        PROFILE_RESOURCE,
        upload_date,
        ["id", "name", "popularity", "followers", "genres"],
    )
    profile_exprs = (
        "id",
        "name",
        "popularity",
        "followers.total AS followers_total",
        "genres",
    )
    return records.selectExpr(*_LINEAGE_COLUMNS, *profile_exprs, *LINEAGE_COLUMNS)


def ingest_summary(
    spark: SparkSession,
    data_dir: str,
    resources: Sequence[str] = CATALOG_RESOURCES,
    upload_date: date = AS_OF,
) -> DataFrame:
    """Land the selected resources and return the request count, record count and status of each."""
    return _create_extraction(spark, data_dir, resources, upload_date).run().summary
