"""Queries that plan the next harvest and evaluate previous ones."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.plans import chart_history, harvest, networks
from chartmill.queries import load_entity_tables, table
from chartmill.schemas import ENTITY_RESOURCES


def seed_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 artists whose discographies will be fetched next."""
    return harvest.seed_artists(table(spark, data_dir, "silver_artists"))


def seed_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 albums whose track lists will be fetched next."""
    return harvest.seed_albums(table(spark, data_dir, "silver_albums"))


def artist_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all artist IDs into batches of at most 50, one per profile lookup."""
    return harvest.artist_id_batches(table(spark, data_dir, "bronze_artists"))


def harvest_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new versus previously seen entities per extraction date."""
    return harvest.harvest_yield(
        {
            entity: load_entity_tables(spark, data_dir, entity)
            for entity in ENTITY_RESOURCES
        }
    )


def missing_chart_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly charts that still need to be downloaded."""
    return chart_history.missing_weeks(table(spark, data_dir, "chart_entries"))


def catalog_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks, albums and artists that are referenced but not yet harvested."""
    table_names = ("chart_entries", "silver_tracks", "silver_albums", "silver_artists")
    return harvest.catalog_backlog(
        *(table(spark, data_dir, name) for name in table_names)
    )


def album_track_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each album's declared track count with the number of tracks harvested."""
    albums = table(spark, data_dir, "silver_albums")
    tracks = table(spark, data_dir, "silver_tracks")
    return harvest.album_track_completeness(albums, tracks)


def catalog_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of fan-out hops needed to reach each artist from the seed artists."""
    albums = load_entity_tables(spark, data_dir, "albums")
    tracks = load_entity_tables(spark, data_dir, "tracks")
    return networks.crawl_depth(seed_artists(spark, data_dir), albums, tracks)
