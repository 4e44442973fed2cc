"""Gold streams table: chart entries enriched with catalog data, cumulative streams and monthly shares."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from chartmill.functions.dates import year_month
from chartmill.operators import windows
from chartmill.operators.joins import lookup
from chartmill.operators.skew import build_hot_key_predicate
from chartmill.session import materialize, get_shuffle_partitions

OUTPUT_COLUMNS = (
    "chart_date",
    "country",
    "chart_type",
    "chart_year",
    "chart_month",
    "year_month",
    "rank",
    "peak_rank",
    "weeks_on_chart",
    "track_id",
    "track_name",
    "artist_names",
    "duration_min",
    "explicit",
    "album_release_date",
    "artist_name",
    "streams",
    "cumulative_streams",
    "pct_monthly_streams",
)
SERIES_KEYS = ("track_id", "country")
MARKET_MONTH_KEYS = ("country", "year_month")
# Order by date; the remaining columns are only tiebreakers.
SERIES_ORDER = (
    "chart_date",
    "chart_type",
    "rank",
    "streams",
    "peak_rank",
    "weeks_on_chart",
    "track_name",
    "artist_names",
)
# Target rows per task, sized so the sorts for the join, running total and file write fit in memory.
TASK_LINES = 500_000


def track_catalog(tracks: DataFrame, artists: DataFrame | None = None) -> DataFrame:
    """Build the lookup table of silver tracks used to enrich chart entries, keyed by ``track_id``.

    Passing ``artists`` adds ``artist_name``. Joining artists here means the much larger chart table is
    joined only once.
    """
    track_details = tracks.selectExpr(
        "id AS track_id",
        "name AS catalog_name",
        "duration_min",
        "explicit",
        "album_release_date",
        "primary_artist_id",
    )
    if artists is None:
        return track_details
    artist_names = artists.selectExpr("id AS primary_artist_id", "name AS artist_name")
    return lookup(track_details, artist_names, ["primary_artist_id"])


def coalesce_track_name(joined: DataFrame) -> DataFrame:
    """Use the track name from the catalog, falling back to the name from the chart."""
    return joined.withColumn("track_name", coalesce("catalog_name", "track_name")).drop(
        "catalog_name"
    )


def enrich_chart_entries(charts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add month and catalog columns to chart entries, for consumers that need no totals or shares."""
    return coalesce_track_name(lookup(charts, catalog, ["track_id"])).withColumn(
        "year_month", year_month("chart_date")
    )


def _join_catalog(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    return coalesce_track_name(
        entries.join(catalog.drop("primary_artist_id"), "track_id", "left")
    )


def _add_cumulative_streams(entries: DataFrame) -> DataFrame:
    return windows.add_running_total(
        entries, SERIES_KEYS, SERIES_ORDER, "streams", "cumulative_streams"
    )


def _repartition_by_track(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by ``track_id`` if ``num_partitions`` exceeds the session's shuffle partition count."""
    return (
        df.repartition(num_partitions, "track_id")
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else df
    )


def _enrich_and_accumulate(charts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the catalog and add cumulative streams, sharing one shuffle on ``track_id`` for non-skewed tracks.

    Hot keys are split into range slices instead. There are fewer hot keys than shuffle partitions, which
    bounds the size of the catalog subset broadcast for them.
    """
    entries = charts.select(*SERIES_KEYS, *SERIES_ORDER)
    is_hot_key = build_hot_key_predicate(entries, ["track_id"])
    num_partitions = math.ceil(entries.count() / TASK_LINES)
    if is_hot_key is None:
        return _add_cumulative_streams(
            _join_catalog(_repartition_by_track(entries, num_partitions), catalog)
        )
    non_skewed = _add_cumulative_streams(
        _join_catalog(
            _repartition_by_track(entries.where(~is_hot_key), num_partitions), catalog
        )
    )
    skewed = _join_catalog(
        entries.where(is_hot_key), broadcast(materialize(catalog.where(is_hot_key)))
    )
    return non_skewed.unionByName(
        _add_cumulative_streams(
            windows.add_range_slices(skewed, SERIES_KEYS, SERIES_ORDER)
        ).drop(windows.SLICE_COLUMN)
    )


def add_monthly_shares(df: DataFrame, all_entries: DataFrame) -> DataFrame:
    """Add calendar columns and each row's share of the streams in ``all_entries`` for its country and month."""
    month_totals = materialize(
        windows.group_totals(all_entries, MARKET_MONTH_KEYS, "streams")
    )
    with_shares = windows.add_group_share(
        df, MARKET_MONTH_KEYS, "streams", "pct_monthly_streams", 4, month_totals
    )
    calendar_columns = {
        "chart_year": expr("bigint(year(chart_date))"),
        "chart_month": expr("bigint(month(chart_date))"),
    }
    return with_shares.withColumns(calendar_columns)


def track_streams(charts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per chart entry, with its monthly share and cumulative streams per track and country.

    Daily and weekly entries are summed together, and duplicates are not removed. Tracks missing from the
    catalog keep the name from the chart.
    """
    month = year_month("chart_date")
    enriched = _enrich_and_accumulate(charts, catalog).withColumn("year_month", month)
    return add_monthly_shares(enriched, charts.withColumn("year_month", month)).select(
        *OUTPUT_COLUMNS
    )
