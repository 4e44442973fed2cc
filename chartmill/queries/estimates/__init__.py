"""Approximate aggregations and machine learning queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartmill.learning.exits import predict_exits
from chartmill.learning.segments import segment_artists
from chartmill.plans import networks, sketches
from chartmill.queries import table
from chartmill.sources.warehouse import Warehouse

# Models are trained on charts up to this date and evaluated on the following weeks.
TRAIN_UNTIL = date(2026, 3, 5)


def approx_playlist_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median playlist size per segment."""
    return sketches.playlist_medians(table(spark, data_dir, "silver_playlists"))


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of the charted tracks per country and month, and estimate distinct counts from it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "gold_track_sketches",
        sketches.monthly_track_sketches(table(spark, data_dir, "chart_entries")),
    )
    return sketches.distinct_track_estimates(warehouse.read("gold_track_sketches"))


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate low, middle and high quantiles of streams per chart entry, by country and frequency."""
    return sketches.stream_quantiles(table(spark, data_dir, "chart_entries"))


def similar_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of markets whose charted tracks largely overlap."""
    return networks.similar_markets(table(spark, data_dir, "chart_entries"))


def predict_chart_exit(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Return each charted track's probability of dropping off the next chart, along with the actual outcome."""
    return predict_exits(
        table(spark, data_dir, "chart_entries"), train_until
    ).predictions


def cluster_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into up to five segments by catalog activity."""
    return segment_artists(table(spark, data_dir, "gold_top_artists")).artists
