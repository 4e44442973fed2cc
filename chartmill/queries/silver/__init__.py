"""Silver layer queries: cleaned catalog tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs.incremental import merge_silver
from chartmill.jobs.tables import write_model_table
from chartmill.plans import silver
from chartmill.queries import load_entity_tables, materialize_table, table
from chartmill.sources.bronze import uploaded_before
from chartmill.sources.warehouse import Warehouse


def silver_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest valid record for each artist."""
    return materialize_table(spark, data_dir, "silver_artists")


def silver_artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest popularity, followers and cleaned genres for each artist."""
    return materialize_table(spark, data_dir, "silver_artist_profiles")


def silver_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest valid record for each album from searches and discographies."""
    return materialize_table(spark, data_dir, "silver_albums")


def silver_albums_search_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the album table from search results only, matching its state before any discography is fetched."""
    warehouse = Warehouse.scratch(spark)
    write_model_table(
        warehouse,
        "silver_albums",
        silver.albums(table(spark, data_dir, "bronze_albums")),
    )
    return warehouse.read("silver_albums")


def silver_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest valid record for each track from searches and track lists."""
    return materialize_table(spark, data_dir, "silver_tracks")


def silver_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest valid record for each playlist."""
    return materialize_table(spark, data_dir, "silver_playlists")


def merge_silver_tracks(
    spark: SparkSession, data_dir: str, new_since: date = date(2026, 3, 1)
) -> DataFrame:
    """Build the track table from records uploaded before ``new_since``, then upsert the newer records."""
    warehouse = Warehouse.scratch(spark)
    sources = load_entity_tables(spark, data_dir, "tracks")
    is_before_cutoff = uploaded_before(new_since)
    write_model_table(
        warehouse,
        "silver_tracks",
        silver.tracks(*(source.where(is_before_cutoff) for source in sources)),
    )
    batch = silver.tracks(*(source.where(~is_before_cutoff) for source in sources))
    return merge_silver(warehouse, "silver_tracks", batch, f"since-{new_since}")


def playlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's version history with validity periods (SCD Type 2)."""
    return silver.playlist_history(table(spark, data_dir, "bronze_playlists"))


def artist_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's name history with validity periods (SCD Type 2)."""
    return silver.artist_history(table(spark, data_dir, "bronze_artists"))
