"""Queries for the dashboard widgets. ``filters`` holds the user's filter selection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartmill.plans import catalog_reports, stream_reports
from chartmill.plans.gold import monthly_album_groups
from chartmill.plans.stream_reports import ChartLines, StreamFilter
from chartmill.plans.streams import track_streams
from chartmill.queries import AS_OF, catalog, table

NO_FILTER = StreamFilter()
# The dashboard's default filter selection.
HOME_MARKETS = StreamFilter(
    ("FR", "BE", "CH", "GLOBAL"), date(2026, 1, 1), date(2026, 4, 9), "weekly"
)


def _load_filtered_charts(
    spark: SparkSession,
    data_dir: str,
    filters: StreamFilter,
    tracks: bool = False,
    artists: bool = False,
) -> ChartLines:
    """Load filtered chart entries, with only the catalog data that the report and filters require."""
    artists = artists or filters.artists is not None
    track_catalog = catalog(spark, data_dir, artists) if tracks or artists else None
    return ChartLines(table(spark, data_dir, "chart_entries"), track_catalog).filtered(
        filters
    )


def _load_album_groups(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return monthly_album_groups(table(spark, data_dir, "silver_albums"), as_of)


def slice_streams(
    spark: SparkSession, data_dir: str, filters: StreamFilter = HOME_MARKETS
) -> DataFrame:
    """Return the enriched chart entries matching the filters, with week number and top-10 label."""
    # Totals and shares are computed per country, so only the country filter can safely be pushed down.
    charts = _load_filtered_charts(
        spark, data_dir, StreamFilter(filters.countries)
    ).rows
    return stream_reports.filter_streams(
        track_streams(charts, catalog(spark, data_dir)), filters
    )


def stream_kpis(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Return total streams and distinct counts of tracks, countries and chart dates."""
    return stream_reports.stream_kpis(_load_filtered_charts(spark, data_dir, filters))


def streams_over_time(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Return streams per chart date, by country and overall."""
    return stream_reports.streams_over_time(
        _load_filtered_charts(spark, data_dir, filters)
    )


def streams_by_country(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Return total streams and the number of chart dates per country."""
    return stream_reports.streams_by_country(
        _load_filtered_charts(spark, data_dir, filters)
    )


def streams_rollup(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Compute KPIs for every combination of country, month and chart type."""
    return stream_reports.streams_rollup(
        _load_filtered_charts(spark, data_dir, filters)
    )


def number_one_streams(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Return the total streams of rank 1 entries."""
    return stream_reports.number_one_streams(
        _load_filtered_charts(spark, data_dir, filters)
    )


def weekly_top_tracks(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Return the 20 top-ranked entries for the latest chart date."""
    return stream_reports.weekly_top_tracks(
        _load_filtered_charts(spark, data_dir, filters, tracks=True)
    )


def top_streamed_artists(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Return the top 15 artist names by total streams."""
    return stream_reports.top_streamed_artists(
        _load_filtered_charts(spark, data_dir, filters, artists=True)
    )


def artist_chart_detail(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Return chart statistics for the 20 most streamed artist names."""
    return stream_reports.artist_chart_detail(
        _load_filtered_charts(spark, data_dir, filters, artists=True)
    )


def artist_market_share(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Return artists' shares of total streams as at most ten pie chart slices."""
    return stream_reports.artist_market_share(
        _load_filtered_charts(spark, data_dir, filters, artists=True)
    )


def artist_rank_trend(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Return the average rank per chart date and artist name, for top-10 entries."""
    return stream_reports.artist_rank_trend(
        _load_filtered_charts(spark, data_dir, filters, artists=True)
    )


def top_track_trend(
    spark: SparkSession, data_dir: str, filters: StreamFilter = NO_FILTER
) -> DataFrame:
    """Sum streams per chart date and track name, for top-5 entries."""
    return stream_reports.top_track_trend(
        _load_filtered_charts(spark, data_dir, filters, tracks=True)
    )


def track_leaderboard(
    spark: SparkSession,
    data_dir: str,
    filters: StreamFilter = NO_FILTER,
    page: int | None = None,
) -> DataFrame:
    """Rank track and country pairs by streams, 25 per page. Return all pages unless ``page`` is given."""
    return stream_reports.track_leaderboard(
        _load_filtered_charts(spark, data_dir, filters, tracks=True), page
    )


def monthly_releases(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count releases per month and album type."""
    return catalog_reports.monthly_releases(_load_album_groups(spark, data_dir, as_of))


def album_length_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the average length of full albums per release month."""
    return catalog_reports.album_length_trend(
        _load_album_groups(spark, data_dir, as_of)
    )


def prolific_artists(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank all artist names by release count."""
    return catalog_reports.prolific_artists(_load_album_groups(spark, data_dir, as_of))


def playlist_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count playlists per size bucket."""
    return catalog_reports.playlist_size_mix(
        table(spark, data_dir, "gold_playlist_insights")
    )


def playlist_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist segments ordered by average playlist size."""
    return catalog_reports.playlist_segments(
        table(spark, data_dir, "gold_playlist_insights")
    )


def playlist_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist count, percentage of public playlists and typical playlist size."""
    return catalog_reports.playlist_kpis(
        table(spark, data_dir, "gold_playlist_insights")
    )
