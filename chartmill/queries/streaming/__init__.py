"""Streaming jobs that process all available data in a snapshot, then stop and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.queries import catalog
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.catalog import current_albums, request_status
from chartmill.streaming.charts import ingest_chart_files, monthly_totals, track_totals


def stream_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest chart files as they arrive, processing each delivery exactly once."""
    return ingest_chart_files(
        Warehouse.scratch(spark), Snapshot(spark, data_dir).stream("chart_files")
    )


def stream_silver_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver album table from search and discography records."""
    snapshot = Snapshot(spark, data_dir)
    search_albums = snapshot.stream("bronze_albums")
    discography_albums = snapshot.stream("bronze_artist_albums")
    return current_albums(Warehouse.scratch(spark), search_albums, discography_albums)


def stream_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each request's current outcome and record count during a running harvest."""
    return request_status(
        Warehouse.scratch(spark), Snapshot(spark, data_dir).stream("api_pages")
    )


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly stream totals per country, ignoring reloaded duplicate entries."""
    return monthly_totals(
        Warehouse.scratch(spark), Snapshot(spark, data_dir).stream("chart_entries")
    )


def stream_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each track's cumulative streams per country."""
    chart_entries = Snapshot(spark, data_dir).stream("chart_entries")
    return track_totals(
        Warehouse.scratch(spark), chart_entries, catalog(spark, data_dir)
    )
