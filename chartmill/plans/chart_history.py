"""Chart history analysis: duplicate loads, missing weeks, week-over-week rank changes and chart runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    expr,
    lag,
    lead,
    lower,
    row_number,
)

from chartmill.functions.dates import utc_date
from chartmill.operators.joins import lookup
from chartmill.plans.silver import parse_chart_entries
from chartmill.schemas import CHART_COLUMNS, CHART_KEYS
from chartmill.session import materialize
from chartmill.sources.chart_files import chart_kind


def distinct_lines(charts: DataFrame) -> DataFrame:
    """Deduplicate chart entries, adding each entry's load count and first and last load timestamps."""
    return charts.groupBy(*CHART_COLUMNS).agg(
        expr("count(*) AS copies"),
        expr("min(loaded_at) AS first_loaded_at"),
        expr("max(loaded_at) AS last_loaded_at"),
    )


def audit_charts(charts: DataFrame) -> DataFrame:
    """Return one row of data quality metrics per regional or viral chart.

    The metrics cover duplicate loads, entries without a rank, regional entries without streams, ranks that are
    skipped or shared by distinct entries, and the days until the chart was first loaded.

    The chart table does not store the chart kind, but viral charts have no streams. A date's entries with null
    streams are therefore classified as viral if there are no other entries, or if they cluster in the top ranks
    as a separate chart would. Otherwise they are treated as incomplete regional entries.
    """
    entries = distinct_lines(charts)
    has_viral = "count(streams) = 0 OR avg(if(streams IS NULL, rank, NULL)) <= count_if(streams IS NULL) AS has_viral"
    flagged = lookup(
        entries, entries.groupBy(*CHART_KEYS).agg(expr(has_viral)), CHART_KEYS
    )
    classified = flagged.withColumn(
        "chart_kind", expr("if(has_viral AND streams IS NULL, 'viral', 'regional')")
    )
    rank_stats = classified.groupBy(*CHART_KEYS, "chart_kind", "rank").agg(
        expr("count(*) AS lines"),
        expr("sum(copies - 1) AS repeats"),
        expr(
            "count_if(streams IS NULL AND chart_kind = 'regional') AS without_streams"
        ),
        expr("min(first_loaded_at) AS first_loaded_at"),
    )
    return rank_stats.groupBy(*CHART_KEYS, "chart_kind").agg(
        expr("sum(lines) AS distinct_lines"),
        expr("sum(repeats) AS repeated_lines"),
        expr("sum(if(rank >= 1, 0, lines)) AS lines_without_rank"),
        expr("sum(without_streams) AS lines_without_streams"),
        expr("greatest(max(rank), 0) - count_if(rank >= 1) AS skipped_ranks"),
        expr("count_if(rank >= 1 AND lines > 1) AS shared_ranks"),
        datediff(utc_date(F.min("first_loaded_at")), "chart_date")
        .cast("bigint")
        .alias("days_until_loaded"),
    )


def weekly_streams(charts: DataFrame) -> DataFrame:
    """Aggregate streams per track, country and week (starting Thursday) without double counting.

    Entries are deduplicated per country, track, date and chart type: the latest load is kept, with ties broken by
    highest streams. ``streams`` comes from the week's latest weekly entry, falling back to the sum of daily entries.
    """
    valid_entries = charts.withColumn("chart_type", lower("chart_type")).where(
        "track_id <> '' AND streams IS NOT NULL AND chart_type IN ('weekly', 'daily')"
    )
    deduplicated = valid_entries.groupBy(
        "country", "track_id", "chart_date", "chart_type"
    ).agg(expr("max(struct(loaded_at, streams)).streams AS streams"))
    # Day 0 of the Unix epoch was a Thursday.
    week_start = expr(
        "date_sub(chart_date, pmod(unix_date(chart_date), 7)) AS week_start"
    )
    weekly_totals = deduplicated.groupBy("country", week_start, "track_id").agg(
        expr(
            "max_by(streams, if(chart_type = 'weekly', chart_date, NULL)) AS weekly_streams"
        ),
        expr("count_if(chart_type = 'daily') AS daily_days"),
        expr("sum(if(chart_type = 'daily', streams, NULL)) AS daily_streams"),
    )
    return weekly_totals.withColumn(
        "streams", coalesce("weekly_streams", "daily_streams")
    )


def tracks_by_kind(
    deliveries: DataFrame, kinds: Sequence[str] = (), countries: Sequence[str] = ()
) -> DataFrame:
    """Summarize each track per country and chart kind (regional or viral), which only the file name identifies.

    ``lead_days`` is how many days earlier the track entered this kind of chart than the other. Filtering by
    ``kinds`` or ``countries`` does not affect the values in the remaining rows.
    """
    entries = parse_chart_entries(deliveries, keep=["file_name"]).where(
        "track_id <> ''"
    )
    filtered = entries.where(col("country").isin(*countries)) if countries else entries
    track_stats = filtered.groupBy(
        chart_kind("file_name").alias("chart_kind"), "country", "track_id"
    ).agg(
        expr("count(*) AS chart_rows"),
        expr("min(chart_date) AS first_date"),
        expr("max(chart_date) AS last_date"),
        expr("min(rank) AS best_rank"),
        expr("sum(streams) AS streams"),
    )
    track_window = Window.partitionBy("country", "track_id").orderBy("chart_kind")
    other_first_date = coalesce(
        lag("first_date").over(track_window), lead("first_date").over(track_window)
    )
    with_lead_days = track_stats.withColumn(
        "lead_days", datediff(other_first_date, "first_date").cast("bigint")
    )
    return (
        with_lead_days.where(col("chart_kind").isin(*kinds))
        if kinds
        else with_lead_days
    )


def _filter_weekly(charts: DataFrame) -> DataFrame:
    return charts.where("lower(chart_type) = 'weekly'")


def missing_weeks(charts: DataFrame) -> DataFrame:
    """Find the weeks after a country's first chart that are missing for it but loaded for another country.

    ``is_trailing`` distinguishes a country that lags behind from a gap in its history. The calendar and each
    country's window hold one value per date, regardless of the number of entries.
    """
    loaded_dates = _filter_weekly(charts).select("country", "chart_date").distinct()
    calendar = loaded_dates.select(collect_set("chart_date")).scalar()
    intervals = loaded_dates.select(
        "country",
        col("chart_date").alias("last_loaded_date"),
        lead("chart_date")
        .over(Window.partitionBy("country").orderBy("chart_date"))
        .alias("next_loaded_date"),
    ).withColumn("calendar", calendar)
    gap_predicate = "day -> day > last_loaded_date AND (day < next_loaded_date OR next_loaded_date IS NULL)"
    return intervals.selectExpr(
        "country",
        f"explode(filter(calendar, {gap_predicate})) AS chart_date",
        "last_loaded_date",
        "next_loaded_date IS NULL AS is_trailing",
    )


def _filter_ranked_weekly(charts: DataFrame) -> DataFrame:
    """Keep weekly entries that have a track id, rank and streams. This excludes viral charts."""
    return _filter_weekly(charts).where(
        "track_id <> '' AND rank IS NOT NULL AND streams IS NOT NULL"
    )


def weekly_positions(
    charts: DataFrame, chart_measures: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per country, date and track, with its best ``rank`` and highest ``streams``.

    ``chart_no`` numbers a country's charts consecutively, ignoring missing weeks, and ``next_chart_date`` is the
    date of its next chart. ``chart_measures`` are additional aggregates computed over each chart's entries.
    A track has at most one position per date, so per-track window partitions stay small.
    """
    entries = _filter_ranked_weekly(charts)
    country_window = Window.partitionBy("country").orderBy("chart_date")
    calendar = entries.groupBy("country", "chart_date").agg(
        row_number().over(country_window).alias("chart_no"),
        lead("chart_date").over(country_window).alias("next_chart_date"),
        *chart_measures,
    )
    positions = entries.groupBy("country", "chart_date", "track_id").agg(
        expr("min(rank) AS rank"), expr("max(streams) AS streams")
    )
    return lookup(positions, materialize(calendar), ["country", "chart_date"])


def track_history_window() -> WindowSpec:
    """Return a window over weekly positions, partitioned by country and track and ordered by ``chart_no``."""
    return Window.partitionBy("country", "track_id").orderBy("chart_no")


def chart_movers(charts: DataFrame) -> DataFrame:
    """Classify each track's move since the country's previous weekly chart: new, reentry, up, down, same or exit."""
    track_window = track_history_window()
    positions = weekly_positions(charts).withColumns(
        {
            "previous_no": lag("chart_no").over(track_window),
            "previous_rank": lag("rank").over(track_window),
            "next_no": lead("chart_no").over(track_window),
        }
    )
    move_sql = """CASE WHEN previous_no IS NULL THEN 'new' WHEN previous_no < chart_no - 1 THEN 'reentry'
                   WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END"""
    current_row_sql = f"chart_date, rank, if(previous_no = chart_no - 1, previous_rank, NULL), {move_sql}"
    exit_row_sql = (
        "if(next_no = chart_no + 1, NULL, next_chart_date), NULL, rank, 'exit'"
    )
    moves = positions.selectExpr(
        "country",
        "track_id",
        f"stack(2, {current_row_sql}, {exit_row_sql}) AS (chart_date, rank, last_rank, move)",
    )
    valid_moves = moves.where("chart_date IS NOT NULL")
    return valid_moves.select(
        "country", "chart_date", "track_id", "rank", "last_rank", "move"
    )


def chart_runs(charts: DataFrame) -> DataFrame:
    """Find each track's runs of consecutive weekly charts per country. A missing chart does not end a run."""
    charts_missed = col("chart_no") - row_number().over(track_history_window())
    positions = weekly_positions(charts).withColumn("charts_missed", charts_missed)
    runs = positions.groupBy("country", "track_id", "charts_missed").agg(
        expr("min(chart_date) AS first_date"),
        expr("max(chart_date) AS last_date"),
        expr("count(*) AS chart_count"),
        expr("min(rank) AS best_rank"),
        expr("sum(streams) AS streams"),
        expr("bool_or(next_chart_date IS NULL) AS is_current"),
    )
    return runs.drop("charts_missed")
