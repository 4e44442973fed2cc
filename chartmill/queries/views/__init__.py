"""Queries that publish the serving views."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs import refresh
from chartmill.jobs.tables import write_model_table
from chartmill.plans.models import MODELS
from chartmill.plans.views import VIEWS
from chartmill.queries import AS_OF, table
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse


def _build_and_publish_view(
    spark: SparkSession, data_dir: str, view_name: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    source_table = VIEWS[view_name].source
    write_model_table(warehouse, source_table, table(spark, data_dir, source_table))
    return refresh.publish_view(warehouse, view_name)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six views over the materialized gold tables. Return one row per view."""
    warehouse = Warehouse.scratch(spark, history=Snapshot(spark, data_dir))
    refresh.rebuild(warehouse, MODELS, AS_OF)
    return refresh.publish_views(warehouse).summary


def view_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched chart entries with a month label, streams in millions and a rank tier."""
    return _build_and_publish_view(spark, data_dir, "view_streams")


def view_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist activity with the share of explicit tracks."""
    return _build_and_publish_view(spark, data_dir, "view_artists")


def view_album_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly release trends by artist name."""
    return _build_and_publish_view(spark, data_dir, "view_album_trends")


def view_release_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release seasonality and cadence by artist name."""
    return _build_and_publish_view(spark, data_dir, "view_release_patterns")


def view_playlist_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist segments with human-readable labels."""
    return _build_and_publish_view(spark, data_dir, "view_playlist_insights")


def view_latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries for the latest chart date, by country and rank."""
    return _build_and_publish_view(spark, data_dir, "view_latest_week")
