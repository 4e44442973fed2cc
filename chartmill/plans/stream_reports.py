"""Dashboard reports on streams, artists and tracks."""

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_last,
    expr,
    trunc,
)

from chartmill.functions.dates import year_month
from chartmill.functions.labels import flag_label
from chartmill.functions.numbers import to_scaled_integer
from chartmill.operators import ranking
from chartmill.operators.cleaning import latest_snapshot, with_grand_total
from chartmill.operators.joins import lookup
from chartmill.operators.windows import add_total_share
from chartmill.plans.streams import coalesce_track_name

# The dashboard's page size, and its label for the "other" slice of a pie chart.
LEADERBOARD_PAGE_SIZE = 25
REST_LABEL = "Autres"


@dataclass(frozen=True)
class StreamFilter:
    """Dashboard filters. Fields left as None are not applied; date bounds are inclusive."""

    countries: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None
    chart_type: str | None = None
    artists: Sequence[str] | None = None


@dataclass(frozen=True)
class ChartLines:
    """Report input: either the gold streams table, or the chart table with a track catalog.

    Both produce the same reports. With a catalog, entries are pre-aggregated per track before the join, so
    a report needs no gold table and never shuffles individual entries.
    """

    rows: DataFrame
    catalog: DataFrame | None = None

    def where(self, condition: Column | str) -> "ChartLines":
        return dataclasses.replace(self, rows=self.rows.where(condition))

    def filtered(self, filters: StreamFilter) -> "ChartLines":
        entries = self
        if filters.countries is not None:
            entries = entries.where(col("country").isin(*filters.countries))
        if filters.start is not None:
            entries = entries.where(col("chart_date") >= filters.start)
        if filters.end is not None:
            entries = entries.where(col("chart_date") <= filters.end)
        if filters.chart_type is not None:
            entries = entries.where(col("chart_type") == filters.chart_type)
        if "year_month" in self.rows.columns and (filters.start or filters.end):
            start_date = filters.start or date.min
            end_date = filters.end or date.max
            entries = entries.where(
                col("year_month").between(
                    start_date.isoformat()[:7], end_date.isoformat()[:7]
                )
            )
        return (
            entries if filters.artists is None else entries._by_artists(filters.artists)
        )

    def _by_artists(self, artists: Sequence[str]) -> "ChartLines":
        is_selected_artist = col("artist_name").isin(*artists)
        if self.catalog is None:
            return self.where(is_selected_artist)
        catalog = self.catalog.where(is_selected_artist)
        return ChartLines(
            lookup(self.rows, catalog.select("track_id"), ["track_id"], "left_semi"),
            catalog,
        )

    def per_track(self, *keys: str) -> DataFrame:
        """Compute partial aggregates by track and ``keys``, including the track's catalog columns."""
        catalog_columns = (
            ("artist_name", "duration_min", "explicit") if self.catalog is None else ()
        )
        summary = self.rows.groupBy("track_id", *keys, *catalog_columns).agg(
            expr("count(*) AS line_count"),
            expr("sum(streams) AS streams"),
            expr("sum(double(rank)) AS rank_sum"),
            expr("min(rank) AS best_rank"),
            expr("min(peak_rank) AS peak_rank"),
            expr("max(weeks_on_chart) AS weeks_on_chart"),
        )
        if self.catalog is None:
            return summary
        enriched = lookup(summary, self.catalog, ["track_id"])
        return coalesce_track_name(enriched) if "track_name" in keys else enriched


def _sum_streams() -> Column:
    return expr("sum(streams) AS streams")


def _order_by_streams_desc(*tiebreakers: str) -> list[Column]:
    return [desc_nulls_last("streams"), *map(asc_nulls_last, tiebreakers)]


def filter_streams(track_streams: DataFrame, filters: StreamFilter) -> DataFrame:
    """Filter the gold streams table and add the dashboard's calculated fields.

    Cumulative streams and monthly shares are not recomputed after filtering.
    """
    return (
        ChartLines(track_streams)
        .filtered(filters)
        .rows.selectExpr(
            "chart_date",
            "country",
            "rank",
            "track_id",
            "track_name",
            "artist_name",
            "streams",
            "cumulative_streams",
            "pct_monthly_streams",
            "bigint(weekofyear(chart_date)) AS week_no",
            f"{flag_label('rank <= 10', 'Top 10', '11-200')} AS top_10",
        )
    )


def _daily_streams(entries: ChartLines) -> DataFrame:
    return entries.rows.groupBy("chart_date", "country").agg(_sum_streams())


def stream_kpis(entries: ChartLines) -> DataFrame:
    """Return one row with total streams and distinct counts of tracks, countries and chart dates.

    Tracks are counted in a separate scan, since multiple distinct aggregates would replicate every input row.
    """
    track_count = entries.rows.select(count_distinct("track_id")).scalar()
    totals = _daily_streams(entries).selectExpr(
        "sum(streams) AS total_streams",
        "count(DISTINCT country) AS countries",
        "count(DISTINCT chart_date) AS chart_dates",
    )
    return totals.select(
        "total_streams", track_count.alias("unique_tracks"), "countries", "chart_dates"
    )


def streams_over_time(entries: ChartLines) -> DataFrame:
    """Sum streams per chart date and country. A null country marks the total across all countries."""
    grouping_sets = [["chart_date", "country"], ["chart_date"]]
    return (
        _daily_streams(entries)
        .groupingSets(grouping_sets, "chart_date", "country")
        .agg(_sum_streams())
    )


def streams_by_country(entries: ChartLines) -> DataFrame:
    """Return total streams and the number of chart dates per country."""
    return (
        _daily_streams(entries)
        .groupBy("country")
        .agg(_sum_streams(), expr("count(*) AS chart_dates"))
    )


def number_one_streams(entries: ChartLines) -> DataFrame:
    """Return one row with the total streams of rank 1 entries."""
    return entries.rows.where("rank = 1").agg(_sum_streams())


def streams_rollup(entries: ChartLines) -> DataFrame:
    """Compute KPIs for every combination of country, month and chart type. Null dimensions mark totals.

    Entries are first reduced to distinct tracks and daily totals, since the cube expands its input eightfold.
    """
    dimensions = ["country", "year_month", "chart_type"]
    with_month = entries.rows.withColumn("year_month", trunc("chart_date", "month"))
    daily_totals = with_month.groupBy(*dimensions, "chart_date").agg(
        expr("count(*) AS chart_rows"), _sum_streams()
    )
    totals = daily_totals.cube(*dimensions).agg(
        expr("sum(chart_rows) AS chart_rows"),
        _sum_streams(),
        expr("count(DISTINCT chart_date) AS chart_dates"),
    )
    distinct_tracks = with_month.select(*dimensions, "track_id").distinct()
    track_counts = distinct_tracks.cube(*dimensions).agg(
        expr("count(DISTINCT track_id) AS unique_tracks")
    )
    defaults = {"chart_rows": 0, "streams": None, "unique_tracks": 0, "chart_dates": 0}
    rollup = with_grand_total(
        totals.unionByName(track_counts, allowMissingColumns=True), dimensions, defaults
    )
    return rollup.withColumn("year_month", year_month("year_month"))


def weekly_top_tracks(entries: ChartLines, limit: int = 20) -> DataFrame:
    """Return the top-ranked entries for the latest chart date."""
    keys = ["rank", "track_name", "artist_names", "country"]
    latest = dataclasses.replace(
        entries, rows=latest_snapshot(entries.rows, "chart_date")
    )
    track_stats = (
        latest.per_track(*keys)
        .groupBy(*keys)
        .agg(
            _sum_streams(),
            expr("max(weeks_on_chart) AS weeks_on_chart"),
            expr("min(peak_rank) AS peak_rank"),
        )
    )
    return ranking.top_k(track_stats, [asc_nulls_last(key) for key in keys], limit)


def _aggregate_by_artist(entries: ChartLines) -> DataFrame:
    """Aggregate by artist name. Artists sharing a name are combined; unknown artists are grouped under null."""
    return (
        entries.per_track()
        .groupBy("artist_name")
        .agg(
            _sum_streams(),
            expr("count(*) AS charted_tracks"),
            expr("max(weeks_on_chart) AS max_weeks_on_chart"),
            expr("min(peak_rank) AS best_peak_rank"),
        )
    )


def top_streamed_artists(entries: ChartLines, limit: int = 15) -> DataFrame:
    """Return the top artist names by total streams."""
    totals = _aggregate_by_artist(entries).select("artist_name", "streams")
    return ranking.top_k(totals, _order_by_streams_desc("artist_name"), limit)


def artist_chart_detail(entries: ChartLines, limit: int = 20) -> DataFrame:
    """Return streams, track count, max weeks on chart and best peak rank for the most streamed artist names."""
    return ranking.top_k(
        _aggregate_by_artist(entries), _order_by_streams_desc("artist_name"), limit
    )


def artist_market_share(entries: ChartLines, max_slices: int = 10) -> DataFrame:
    """Return artists' shares of total streams as pie chart slices, grouping the remainder into the last slice."""
    slices = ranking.top_n_with_rest(
        _aggregate_by_artist(entries), "artist_name", "streams", max_slices, REST_LABEL
    )
    return add_total_share(slices, "streams", "pct_streams")


def artist_rank_trend(entries: ChartLines, max_rank: int = 10) -> DataFrame:
    """Return the average rank per chart date and artist name, for entries with ``rank <= max_rank``."""
    top_tracks = entries.where(col("rank") <= max_rank).per_track("chart_date")
    return top_tracks.groupBy("chart_date", "artist_name").agg(
        expr("sum(rank_sum) / sum(line_count) AS avg_rank")
    )


def top_track_trend(entries: ChartLines, max_rank: int = 5) -> DataFrame:
    """Sum streams per chart date and track name, for entries with ``rank <= max_rank``."""
    top_tracks = entries.where(col("rank") <= max_rank).per_track(
        "chart_date", "track_name"
    )
    return top_tracks.groupBy("chart_date", "track_name").agg(_sum_streams())


def track_leaderboard(entries: ChartLines, page: int | None = None) -> DataFrame:
    """Rank track and country pairs by streams and paginate them. Return all pages unless ``page`` is given."""
    keys = ["track_name", "artist_names", "country"]
    scaled_duration_sum = F.sum(
        to_scaled_integer(col("duration_min"), 2) * col("line_count")
    )
    track_stats = (
        entries.per_track(*keys)
        .groupBy(*keys)
        .agg(
            _sum_streams(),
            expr("min(best_rank) AS best_rank"),
            expr("min(peak_rank) AS best_peak_rank"),
            expr("max(weeks_on_chart) AS max_weeks_on_chart"),
            (
                scaled_duration_sum
                / expr("100 * sum(if(duration_min IS NULL, NULL, line_count))")
            ).alias("avg_duration_min"),
            expr(
                "sum(CASE explicit WHEN true THEN line_count WHEN false THEN -line_count END) > 0 AS explicit"
            ),
        )
    )
    order_by = _order_by_streams_desc(*keys)
    if page is None:
        ranked = ranking.add_global_row_number(track_stats, order_by)
    else:
        ranked = ranking.paginate(track_stats, order_by, page, LEADERBOARD_PAGE_SIZE)
    page_no = ranking.page_number(col("position"), LEADERBOARD_PAGE_SIZE)
    return ranked.select("position", page_no.alias("page_no"), *track_stats.columns)
