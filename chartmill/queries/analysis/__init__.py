"""Chart and catalog analyses that are not part of the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.plans import attribution, chart_history, networks
from chartmill.queries import catalog, load_entity_tables, table
from chartmill.session import materialize


def _load_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "chart_entries")


def _load_track_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        attribution.credits(load_entity_tables(spark, data_dir, "tracks"))
    )


def chart_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new entries, re-entries, rank changes and exits between consecutive weekly charts."""
    return chart_history.chart_movers(_load_charts(spark, data_dir))


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's runs of consecutive appearances in a country's weekly chart."""
    return chart_history.chart_runs(_load_charts(spark, data_dir))


def chart_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog's coverage of chart entries per country and month."""
    return attribution.catalog_coverage(
        _load_charts(spark, data_dir), catalog(spark, data_dir)
    )


def resolve_chart_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the primary artist by name for chart entries where the catalog lookup finds none."""
    artists = table(spark, data_dir, "silver_artists")
    return attribution.resolve_artist_names(
        _load_charts(spark, data_dir), catalog(spark, data_dir), artists
    )


def credited_artist_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute chart streams to every artist credited on a track, not just the primary artist."""
    artists = table(spark, data_dir, "silver_artists")
    return attribution.credited_artist_streams(
        _load_charts(spark, data_dir), _load_track_credits(spark, data_dir), artists
    )


def genre_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly streams per genre and country."""
    tracks = table(spark, data_dir, "silver_tracks")
    profiles = table(spark, data_dir, "bronze_artist_enriched")
    return attribution.genre_streams(_load_charts(spark, data_dir), tracks, profiles)


def label_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record label's share of streams per country and month."""
    return attribution.label_market_share(_load_charts(spark, data_dir))


def streams_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's streams by release year, to compare new releases with back catalog."""
    return attribution.streams_by_release_year(
        _load_charts(spark, data_dir), table(spark, data_dir, "silver_tracks")
    )


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of artists linked by shared tracks."""
    return networks.collaboration_groups(_load_track_credits(spark, data_dir))
