"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    lower,
    percentile_approx,
    trunc,
    xxhash64,
)

from chartmill.functions.dates import year_month
from chartmill.operators.cleaning import with_grand_total
from chartmill.plans.gold import SEGMENT, sized_playlists

# The relative rank error of a quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2 ** 14 registers give a standard error of 0.8% with a sketch of at most 16 KB.
SKETCH_PRECISION = 14

_STREAM_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def playlist_medians(playlists: DataFrame) -> DataFrame:
    """Estimate the median track count per playlist segment. The result is always an observed value."""
    return (
        sized_playlists(playlists)
        .groupBy(*SEGMENT)
        .agg(
            expr("count(*) AS playlist_count"),
            percentile_approx("track_count", 0.5, QUANTILE_ACCURACY).alias(
                "median_tracks"
            ),
        )
    )


def stream_quantiles(charts: DataFrame) -> DataFrame:
    """Estimate the p10, p50, p90 and p99 of streams per chart entry, by country and chart type."""
    quantiles = percentile_approx(
        "streams", list(_STREAM_QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped = charts.where("streams IS NOT NULL").groupBy(
        "country", lower("chart_type").alias("chart_type")
    )
    summary = grouped.agg(expr("count(*) AS chart_rows"), quantiles.alias("quantiles"))
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(_STREAM_QUANTILES)
    }
    return summary.withColumns(quantile_columns).drop("quantiles")


def monthly_track_sketches(charts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the charted track ids per country and month."""
    # The sketch ignores empty strings, so hash the id to make an empty id count as a track.
    sketch = hll_sketch_agg(xxhash64("track_id"), SKETCH_PRECISION)
    grouped = charts.groupBy(
        "country", trunc("chart_date", "month").alias("year_month")
    )
    sketches = grouped.agg(expr("count(*) AS chart_rows"), sketch.alias("track_sketch"))
    return sketches.withColumn("year_month", year_month("year_month"))


def distinct_track_estimates(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct tracks per country and month. Null keys mark totals."""
    estimates = sketches.cube("country", "year_month").agg(
        expr("sum(chart_rows) AS chart_rows"),
        expr("hll_sketch_estimate(hll_union_agg(track_sketch)) AS approx_tracks"),
    )
    return with_grand_total(
        estimates, ["country", "year_month"], {"chart_rows": 0, "approx_tracks": 0}
    )
