"""Album and playlist reports for the dashboard.

The album reports accept either the gold album trends or the output of ``gold.monthly_album_groups``.
Averages over gold rows are unweighted, to match the dashboard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    lit,
    median,
    nullif,
    row_number,
)

from chartmill.functions.numbers import percent, to_scaled_integer
from chartmill.operators.ranking import add_global_row_number
from chartmill.plans.gold import SEGMENT


def _mean_of_rounded(column: str, digits: int) -> Column:
    return F.sum(to_scaled_integer(col(column), digits)) / (
        nullif(count(column), lit(0)) * 10**digits
    )


def _mean_album_length() -> Column:
    return _mean_of_rounded("avg_tracks_per_album", 1).alias("avg_tracks_per_album")


def monthly_releases(album_trends: DataFrame) -> DataFrame:
    """Count releases per month and album type."""
    return album_trends.groupBy("year_month", "album_type").agg(
        expr("sum(album_count) AS album_count")
    )


def album_length_trend(album_trends: DataFrame) -> DataFrame:
    """Return the average track count of full-length albums per release month."""
    return (
        album_trends.where("album_type = 'album'")
        .groupBy("year_month")
        .agg(_mean_album_length())
    )


def prolific_artists(album_trends: DataFrame) -> DataFrame:
    """Rank all primary artist names by release count."""
    artist_stats = album_trends.groupBy("primary_artist_name").agg(
        expr("sum(album_count) AS album_count"),
        _mean_album_length(),
        expr("min(release_year) AS first_year"),
        expr("max(release_year) AS last_year"),
    )
    return add_global_row_number(
        artist_stats, [desc("album_count"), asc_nulls_last("primary_artist_name")]
    )


def playlist_size_mix(segments: DataFrame) -> DataFrame:
    """Return the playlist count and average segment share for each size bucket."""
    return segments.groupBy("size_bucket").agg(
        expr("sum(playlist_count) AS playlist_count"),
        _mean_of_rounded("pct_of_total", 2).alias("avg_pct_of_total"),
    )


def playlist_segments(segments: DataFrame) -> DataFrame:
    """Rank segments by average track count, descending. There are at most 45, so a global window is safe."""
    window = Window.orderBy(desc("avg_tracks"), *map(asc_nulls_last, SEGMENT))
    position = row_number().over(window).cast("bigint").alias("position")
    measures = [
        "playlist_count",
        "avg_tracks",
        "median_tracks",
        "unique_owners",
        "pct_of_total",
    ]
    return segments.select(position, *SEGMENT, *measures)


def playlist_kpis(segments: DataFrame) -> DataFrame:
    """Return the total playlist count, the percentage that are public and the median of the segment medians."""
    total_playlists = F.sum("playlist_count")
    return segments.agg(
        total_playlists.alias("total_playlists"),
        percent(expr("sum(if(is_public, playlist_count, 0))"), total_playlists).alias(
            "pct_public"
        ),
        median("median_tracks").alias("median_size"),
    )
