"""The gold catalog tables: artist activity, release trends and patterns, and playlist segments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from chartmill.functions.dates import (
    date_part_columns,
    calendar_years_between,
    year_month,
)
from chartmill.functions.labels import size_bucket
from chartmill.functions.numbers import percent, round_ratio, to_scaled_integer
from chartmill.operators import windows
from chartmill.operators.cleaning import require_fields
from chartmill.operators.joins import join_rollups, lookup

FIRST_TREND_YEAR = 2000
SEGMENT = ("size_bucket", "is_public", "is_collaborative")

_FRIDAY = 6
_RELEASE_GROUP_COLUMNS = ("album_type", "primary_artist_id", "primary_artist_name")


def top_artists(artists: DataFrame, tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Summarize catalog activity for every artist. Tracks and albums count only toward their primary artist."""
    artist_id = expr("primary_artist_id AS artist_id")
    track_activity = tracks.groupBy(artist_id).agg(
        expr("count(*) AS total_tracks"),
        expr("count_if(explicit) AS explicit_track_count"),
        F.sum(to_scaled_integer(col("duration_min"), 2)).alias("hundredths"),
        expr("count(duration_min) AS timed_tracks"),
    )
    album_activity = albums.groupBy(artist_id).agg(
        expr("count(*) AS total_albums"),
        expr("min(release_date) AS first_album_date"),
        expr("max(release_date) AS latest_album_date"),
    )
    profiles = artists.selectExpr(
        "id AS artist_id", "name AS artist_name", "web_url", "image_url"
    )
    return join_rollups(profiles, [track_activity, album_activity], "artist_id").select(
        *profiles.columns,
        expr("coalesce(total_tracks, 0) AS total_tracks"),
        round_ratio(col("hundredths"), expr("timed_tracks * 100"), 2).alias(
            "avg_track_duration_min"
        ),
        expr("coalesce(explicit_track_count, 0) AS explicit_track_count"),
        expr("coalesce(total_albums, 0) AS total_albums"),
        "first_album_date",
        "latest_album_date",
        calendar_years_between("first_album_date", "latest_album_date").alias(
            "career_span_years"
        ),
    )


def monthly_album_groups(albums: DataFrame, as_of: date) -> DataFrame:
    """Aggregate releases by month, album type and artist, from 2000 through the end of the ``as_of`` year.

    Albums with a year-only release date are counted in January.
    """
    in_range = albums.where(
        col("release_date").between(
            date(FIRST_TREND_YEAR, 1, 1), date(as_of.year, 12, 31)
        )
    )
    monthly_stats = in_range.groupBy(
        trunc("release_date", "month").alias("month"), *_RELEASE_GROUP_COLUMNS
    ).agg(
        expr("count(*) AS album_count"),
        expr("sum(total_tracks) AS tracks"),
        expr("count(total_tracks) AS sized_albums"),
        expr("max(total_tracks) AS max_tracks"),
        expr("min(total_tracks) AS min_tracks"),
    )
    return monthly_stats.select(
        expr("bigint(year(month)) AS release_year"),
        expr("bigint(month(month)) AS release_month"),
        year_month("month").alias("year_month"),
        *_RELEASE_GROUP_COLUMNS,
        "album_count",
        round_ratio(col("tracks"), col("sized_albums"), 1).alias(
            "avg_tracks_per_album"
        ),
        "max_tracks",
        "min_tracks",
    )


def album_trends(albums: DataFrame, as_of: date) -> DataFrame:
    """Extend ``monthly_album_groups`` with a running total per year and each row's share of the yearly total.

    There are few years and each has a row per active artist, so year partitions are always split into range slices.
    """
    partition_by = ["release_year"]
    order_by = ["release_month", *_RELEASE_GROUP_COLUMNS]
    sliced = windows.add_range_slices(
        monthly_album_groups(albums, as_of), partition_by, order_by
    )
    cumulative = windows.add_running_total(
        sliced, partition_by, order_by, "album_count", "cumulative_albums_in_year"
    ).drop(windows.SLICE_COLUMN)
    year_totals = windows.group_totals(sliced, partition_by, "album_count")
    return windows.add_group_share(
        cumulative, partition_by, "album_count", "pct_of_year_by_type", 2, year_totals
    )


def _filter_day_precision(albums: DataFrame) -> DataFrame:
    return albums.where("release_date IS NOT NULL AND release_date_precision = 'day'")


def release_cadence(albums: DataFrame) -> DataFrame:
    """Compute each primary artist's release frequency from albums with day-precision release dates."""
    artist_stats = (
        _filter_day_precision(albums)
        .groupBy("primary_artist_id")
        .agg(
            expr("count(*) AS total_releases"),
            expr("min(release_date) AS first_release"),
            expr("max(release_date) AS last_release"),
            expr(
                "bigint(datediff(max(release_date), min(release_date))) AS active_days"
            ),
        )
    )
    avg_gap_days = round_ratio(col("active_days"), expr("total_releases - 1"), 0)
    return artist_stats.withColumn("avg_days_between_releases", avg_gap_days)


def release_patterns(albums: DataFrame) -> DataFrame:
    """Count day-precision releases by month, weekday, album type and artist, and join the artist's cadence."""
    releases = _filter_day_precision(albums).select(
        *date_part_columns("release_date", "release"), *_RELEASE_GROUP_COLUMNS
    )
    counts = releases.groupBy(*releases.columns).agg(expr("count(*) AS releases_count"))
    with_shares = (
        windows.add_group_share(
            counts, ["release_year"], "releases_count", "pct_of_year", 2
        )
        .withColumn(
            "friday_releases", expr(f"if(release_dow = {_FRIDAY}, releases_count, 0)")
        )
        .withColumn(
            "pct_friday", percent(col("friday_releases"), col("releases_count"))
        )
    )
    cadence = release_cadence(albums).selectExpr(
        "primary_artist_id",
        "avg_days_between_releases",
        "total_releases AS artist_total_releases",
    )
    return lookup(with_shares, cadence, ["primary_artist_id"])


def release_weekdays(albums: DataFrame) -> DataFrame:
    """Compute each weekday's share of a year's day-precision releases.

    ``release_patterns`` cannot show how common Friday releases are, because the weekday is one of its grouping keys.
    """
    date_parts = _filter_day_precision(albums).select(
        *date_part_columns("release_date", "release")
    )
    counts = date_parts.groupBy("release_year", "release_dow", "release_day_name").agg(
        expr("count(*) AS releases_count")
    )
    year_total = F.sum("releases_count").over(Window.partitionBy("release_year"))
    return counts.withColumn(
        "pct_of_year", percent(col("releases_count"), year_total, 2)
    )


def sized_playlists(playlists: DataFrame) -> DataFrame:
    """Keep playlists with a non-null ``track_count`` and add their ``size_bucket``."""
    return require_fields(playlists, ["track_count"]).withColumn(
        "size_bucket", expr(size_bucket("track_count"))
    )


def _reaches_median() -> Column:
    """Return whether the cumulative count at this histogram row covers at least half of the segment's playlists."""
    segment_window = Window.partitionBy(*SEGMENT)
    return F.sum("playlists").over(segment_window.orderBy("track_count")) * 2 >= F.sum(
        "playlists"
    ).over(segment_window)


def playlist_insights(playlists: DataFrame) -> DataFrame:
    """Compute size and owner statistics by size bucket, visibility and collaboration (at most 45 rows).

    The median is exact, using the lower middle value for an even count. It is computed from a histogram of
    track counts, which stays small regardless of the number of playlists in a segment.
    """
    bucketed = sized_playlists(playlists)
    histogram = bucketed.groupBy(*SEGMENT, "track_count").agg(
        expr("count(*) AS playlists"), expr("min_by(owner_name, id) AS first_owner")
    )
    size_stats = (
        histogram.withColumn("reaches_median", _reaches_median())
        .groupBy(*SEGMENT)
        .agg(
            expr("sum(playlists) AS playlist_count"),
            expr("sum(playlists * track_count) AS tracks"),
            expr("max(track_count) AS max_tracks"),
            expr("min(track_count) AS min_tracks"),
            expr("min(if(reaches_median, track_count, NULL)) AS median_tracks"),
            expr("max_by(first_owner, track_count) AS top_owner_by_tracks"),
        )
    )
    owner_counts = bucketed.groupBy(*SEGMENT).agg(
        expr("count(DISTINCT owner_id) AS unique_owners")
    )
    segments = lookup(size_stats, owner_counts, SEGMENT, match_nulls=True).select(
        *SEGMENT,
        "playlist_count",
        round_ratio(col("tracks"), col("playlist_count"), 1).alias("avg_tracks"),
        "max_tracks",
        "min_tracks",
        "median_tracks",
        "unique_owners",
        "top_owner_by_tracks",
    )
    return windows.add_total_share(segments, "playlist_count", "pct_of_total", 2)
