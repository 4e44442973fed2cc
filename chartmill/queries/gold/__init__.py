"""Gold layer queries: aggregated and enriched tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartmill.jobs import incremental
from chartmill.jobs.tables import write_model_table
from chartmill.plans import gold
from chartmill.plans.streams import track_streams
from chartmill.queries import AS_OF, catalog, materialize_table, table
from chartmill.session import materialize
from chartmill.sources.warehouse import Warehouse


def gold_track_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize chart entries with catalog data, cumulative streams and share of the country's monthly streams."""
    return materialize_table(spark, data_dir, "gold_track_streams")


def gold_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each artist's track count, album count, mean track length and career span."""
    return materialize_table(spark, data_dir, "gold_top_artists")


def gold_album_trends(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Materialize release counts by month, album type and artist, with running totals and yearly shares."""
    return materialize_table(spark, data_dir, "gold_album_trends", as_of)


def gold_release_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize releases by season and weekday, with each artist's release cadence."""
    return materialize_table(spark, data_dir, "gold_release_patterns")


def gold_playlist_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize playlist segments by size, visibility and collaboration."""
    return materialize_table(spark, data_dir, "gold_playlist_insights")


def consolidate_weekly_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize streams per track, country and week without double-counting reloads or daily charts."""
    return materialize_table(spark, data_dir, "gold_weekly_streams")


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's release frequency."""
    return gold.release_cadence(table(spark, data_dir, "silver_albums"))


def release_weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekday's share of releases per year."""
    return gold.release_weekdays(table(spark, data_dir, "silver_albums"))


def restate_track_streams(
    spark: SparkSession,
    data_dir: str,
    arrived_since: datetime = datetime(2026, 4, 20, tzinfo=UTC),
) -> DataFrame:
    """Build the streams table from entries loaded before ``arrived_since``, apply the rest and return changed rows."""
    warehouse = Warehouse.scratch(spark)
    chart_entries = table(spark, data_dir, "chart_entries")
    tracks = materialize(catalog(spark, data_dir))
    is_new = col("loaded_at") >= arrived_since
    write_model_table(
        warehouse,
        "gold_track_streams",
        track_streams(chart_entries.where(~is_new), tracks),
    )
    return incremental.restate_track_streams(
        warehouse, chart_entries.where(is_new), tracks, "arrivals"
    )
