"""Attribution of chart streams to artists, genres, labels and release years, plus catalog match coverage.

Every plan pre-aggregates chart entries by track, so joins never process individual entries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    expr,
    least,
    lower,
    rank,
    split,
    trunc,
)

from chartmill.functions.dates import year_month
from chartmill.functions.numbers import percent
from chartmill.functions.text import clean_text
from chartmill.operators.cleaning import require_fields, union_sources
from chartmill.operators.joins import lookup
from chartmill.operators.windows import group_totals, add_group_share
from chartmill.plans.silver import filter_valid_records

# Delimiter between artist names in a chart entry. It can also appear within a name.
_NAME_SEPARATOR = ", "


def _aggregate_by_track(charts: DataFrame, *keys: str) -> DataFrame:
    return charts.groupBy("track_id", *keys).agg(
        expr("count(*) AS chart_rows"), expr("sum(streams) AS streams")
    )


def _aggregate_by_track_and_month(charts: DataFrame, *keys: str) -> DataFrame:
    monthly_totals = _aggregate_by_track(
        charts.withColumn("month", trunc("chart_date", "month")),
        "country",
        "month",
        *keys,
    )
    return monthly_totals.withColumn("year_month", year_month("month"))


def credits(
    sources: Sequence[DataFrame], id_col: str = "id", output_col: str = "track_id"
) -> DataFrame:
    """Return the distinct (``output_col``, ``artist_id``) credits across all valid bronze record versions."""
    pairs = union_sources(
        filter_valid_records(source).selectExpr(
            f"{id_col} AS {output_col}", "explode(artists.id) AS artist_id"
        )
        for source in sources
    )
    return require_fields(pairs, [output_col, "artist_id"]).distinct()


def catalog_coverage(charts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report how many chart entries and streams match a catalog track and artist, per country and month."""
    enriched = lookup(_aggregate_by_track_and_month(charts), catalog, ["track_id"])
    coverage = enriched.groupBy("country", "year_month").agg(
        expr("sum(chart_rows) AS chart_rows"),
        expr("sum(if(catalog_name IS NULL, 0, chart_rows)) AS track_rows"),
        expr("sum(if(artist_name IS NULL, 0, chart_rows)) AS artist_rows"),
        expr("coalesce(sum(streams), 0) AS streams"),
        expr("coalesce(sum(if(artist_name IS NULL, 0, streams)), 0) AS artist_streams"),
    )
    return coverage.withColumn(
        "pct_artist_streams", percent(col("artist_streams"), col("streams"))
    )


def _count_name_parts(name_col: str) -> Column:
    return array_size(split(name_col, _NAME_SEPARATOR))


def resolve_artist_names(
    charts: DataFrame, catalog: DataFrame, artists: DataFrame
) -> DataFrame:
    """Resolve the primary artist by name for chart entries whose track id has no artist in the catalog.

    Names can contain commas, so every prefix of an entry's comma-separated parts is matched
    case-insensitively and the longest match is used. Artists with the same name are counted in
    ``candidates``, and ambiguous matches are left unresolved.
    """
    track_totals = _aggregate_by_track(
        charts.where("artist_names <> ''"), "artist_names"
    )
    unresolved = (
        lookup(
            track_totals,
            catalog.where("artist_name IS NOT NULL").select("track_id"),
            ["track_id"],
            "left_anti",
        )
        .groupBy("artist_names")
        .agg(expr("sum(chart_rows) AS chart_rows"))
    )
    max_parts = artists.select(F.max(_count_name_parts("name"))).scalar()
    name_prefixes = (
        unresolved.withColumn(
            "parts", least(_count_name_parts("artist_names"), max_parts)
        )
        .withColumn("parts", expr("explode(sequence(1, parts))"))
        .withColumn(
            "spelling",
            expr(f"substring_index(lower(artist_names), '{_NAME_SEPARATOR}', parts)"),
        )
    )
    artists_by_name = (
        artists.where("name <> ''")
        .groupBy(lower("name").alias("spelling"))
        .agg(
            expr(
                "struct(count(*) AS candidates, min(id) AS id, min(name) AS name) AS found"
            )
        )
    )
    longest_matches = (
        lookup(name_prefixes, artists_by_name, ["spelling"])
        .groupBy("artist_names", "chart_rows")
        .agg(expr("max_by(found, if(found IS NULL, 0, parts)) AS found"))
    )
    return longest_matches.selectExpr(
        "artist_names",
        "chart_rows",
        "coalesce(found.candidates, 0) AS candidates",
        "if(found.candidates = 1, found.id, NULL) AS artist_id",
        "if(found.candidates = 1, found.name, NULL) AS artist_name",
    )


def credited_artist_streams(
    charts: DataFrame, track_credits: DataFrame, artists: DataFrame
) -> DataFrame:
    """Sum streams per credited artist, both attributed in full and split evenly among each track's artists."""
    credit_counts = track_credits.groupBy("track_id").agg(
        expr("count(*) AS credit_count")
    )
    track_totals = _aggregate_by_track(charts).selectExpr(
        "track_id", "coalesce(streams, 0) AS streams"
    )
    tracks = track_totals.join(credit_counts, "track_id")
    artist_totals = (
        lookup(track_credits, tracks, ["track_id"], "inner")
        .groupBy("artist_id")
        .agg(
            expr("count(*) AS charted_tracks"),
            expr("sum(streams) AS streams"),
            expr("sum(streams / credit_count) AS split_streams"),
        )
    )
    with_names = artist_totals.join(
        artists.selectExpr("id AS artist_id", "name AS artist_name"),
        "artist_id",
        "left",
    )
    return with_names.select(
        "artist_id", "artist_name", "charted_tracks", "streams", "split_streams"
    )


def artist_genres(profiles: DataFrame) -> DataFrame:
    """Return the distinct lowercase genres from each artist's latest profile with a non-null genre list."""
    exploded = require_fields(profiles, ["id", "genres"]).selectExpr(
        "id AS artist_id", "_extraction_timestamp", "explode_outer(genres) AS genre"
    )
    normalized = exploded.withColumn("genre", lower(clean_text("genre"))).distinct()
    recency_rank = rank().over(
        Window.partitionBy("artist_id").orderBy(desc("_extraction_timestamp"))
    )
    return (
        normalized.withColumn("age", recency_rank)
        .where("age = 1 AND genre <> ''")
        .select("artist_id", "genre")
    )


def genre_streams(
    charts: DataFrame, tracks: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Sum monthly streams per country and genre. An entry counts in full for each genre of its primary artist."""
    primary_artists = tracks.selectExpr(
        "id AS track_id", "primary_artist_id AS artist_id"
    )
    agg_exprs = [expr("sum(chart_rows) AS chart_rows"), expr("sum(streams) AS streams")]
    artist_totals = (
        lookup(_aggregate_by_track_and_month(charts), primary_artists, ["track_id"])
        .groupBy("country", "year_month", "artist_id")
        .agg(*agg_exprs)
    )
    return (
        lookup(artist_totals, artist_genres(profiles), ["artist_id"])
        .groupBy("country", "year_month", "genre")
        .agg(*agg_exprs, expr("count(artist_id) AS artist_count"))
    )


def label_market_share(charts: DataFrame) -> DataFrame:
    """Compute each record label's track count, streams and share of streams per country and month."""
    track_totals = _aggregate_by_track_and_month(
        charts.withColumn("label", expr("nullif(source, '')")), "label"
    )
    label_totals = track_totals.groupBy("country", "year_month", "label").agg(
        expr("count(*) AS charted_tracks"), expr("sum(streams) AS streams")
    )
    market_keys = ["country", "year_month"]
    market_totals = group_totals(
        charts.withColumn("year_month", year_month("chart_date")),
        market_keys,
        "streams",
    )
    return add_group_share(
        label_totals, market_keys, "streams", "pct_monthly_streams", 2, market_totals
    )


def streams_by_release_year(charts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Break down each country's streams by release year, including the percentage from explicit tracks."""
    releases = tracks.selectExpr(
        "id AS track_id", "bigint(year(album_release_date)) AS release_year", "explicit"
    )
    year_totals = (
        lookup(_aggregate_by_track(charts, "country"), releases, ["track_id"])
        .groupBy("country", "release_year")
        .agg(
            expr("count(*) AS track_count"),
            expr("coalesce(sum(streams), 0) AS streams"),
            expr("coalesce(sum(if(explicit, streams, 0)), 0) AS explicit_streams"),
        )
    )
    country_total = F.sum("streams").over(Window.partitionBy("country"))
    return year_totals.withColumns(
        {
            "pct_of_country": percent(col("streams"), country_total),
            "pct_explicit": percent(col("explicit_streams"), col("streams")),
        }
    ).drop("explicit_streams")
