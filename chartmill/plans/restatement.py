"""Incrementally restate an existing streams table when new chart entries arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chartmill.functions.dates import year_month
from chartmill.functions.numbers import add_ignoring_nulls
from chartmill.operators import windows
from chartmill.operators.joins import lookup
from chartmill.plans import streams
from chartmill.plans.streams import (
    OUTPUT_COLUMNS,
    MARKET_MONTH_KEYS,
    SERIES_KEYS,
    SERIES_ORDER,
)

# Maps the two measures that new entries can change to the columns holding their previous values.
_PREVIOUS_MEASURE_COLUMNS = {
    "cumulative_streams": "old_total",
    "pct_monthly_streams": "old_share",
}


def _add_cumulative_streams(rows: DataFrame) -> DataFrame:
    return windows.add_running_total(
        rows, SERIES_KEYS, SERIES_ORDER, "streams", "cumulative_streams"
    )


def restate_open_months(
    open_months: DataFrame,
    closed_months: DataFrame,
    new_entries: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Add new entries to the open months and recompute their measures, keeping each row's previous values.

    Only the new entries are joined to the catalog. The closed months, which precede all new entries, only supply
    opening balances for the running totals; three of their columns are read.
    """
    existing = open_months.withColumnsRenamed(_PREVIOUS_MEASURE_COLUMNS).drop(
        "chart_year", "chart_month"
    )
    enriched = streams.enrich_chart_entries(
        new_entries.select(*SERIES_KEYS, *SERIES_ORDER),
        catalog.drop("primary_artist_id"),
    )
    rows = existing.withColumn("is_new", lit(False)).unionByName(
        enriched.withColumn("is_new", lit(True)), True
    )

    stream_columns = ["track_id", *MARKET_MONTH_KEYS, "streams"]
    entries = existing.select(*stream_columns).union(
        new_entries.withColumn("year_month", year_month("chart_date")).select(
            *stream_columns
        )
    )
    with_running_totals = windows.apply_with_skew_handling(
        rows, SERIES_KEYS, SERIES_ORDER, _add_cumulative_streams, probe=entries
    )
    opening_balances = closed_months.groupBy(*SERIES_KEYS).agg(
        F.sum("streams").alias("opening")
    )
    total = add_ignoring_nulls(col("opening"), col("cumulative_streams"))
    restated = lookup(with_running_totals, opening_balances, SERIES_KEYS).withColumn(
        "cumulative_streams", total
    )
    return streams.add_monthly_shares(restated, entries).select(
        *OUTPUT_COLUMNS, *_PREVIOUS_MEASURE_COLUMNS.values(), "is_new"
    )


def get_changed_rows(rows: DataFrame) -> DataFrame:
    """Return the restated rows that were not in the table before, counting duplicates as ``EXCEPT ALL`` does.

    A row whose share changed cannot match a previous row. A row with an unchanged share may now have the running
    total of a duplicate entry, so only those rows and new entries are compared with the previous totals.
    """
    share_unchanged = expr("NOT is_new AND pct_monthly_streams <=> old_share")
    only_total_changed = share_unchanged & expr("NOT cumulative_streams <=> old_total")
    previous_rows = rows.where(only_total_changed).withColumn(
        "cumulative_streams", col("old_total")
    )
    unmatched_rows = (
        rows.where(only_total_changed | col("is_new"))
        .select(*OUTPUT_COLUMNS)
        .exceptAll(previous_rows.select(*OUTPUT_COLUMNS))
    )
    return (
        rows.where(~share_unchanged & ~col("is_new"))
        .select(*OUTPUT_COLUMNS)
        .union(unmatched_rows)
    )
