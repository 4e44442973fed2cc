"""Silver layer: flattened, typed tables. Catalog tables hold the latest valid version of each entity.

A record is valid if it has an id and a name. Validation runs before deduplication, so an older version
with a name is kept over a newer one without. All columns of a row come from the same version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    col,
    expr,
    lower,
    sort_array,
    transform,
)

from chartmill.functions.arrays import (
    element_count,
    first_element_field,
    largest_image_url,
)
from chartmill.functions.dates import parse_partial_date
from chartmill.functions.numbers import round_ratio
from chartmill.functions.text import clean_text, lenient_int, uri_id
from chartmill.operators.cleaning import latest_by_key, require_fields, union_sources
from chartmill.operators.history import build_change_history
from chartmill.schemas import CHART_COLUMNS
from chartmill.sources.chart_files import parse_chart_records

_MS_PER_MINUTE = 60_000


def filter_valid_records(records: DataFrame) -> DataFrame:
    return require_fields(records, ["id", "name"])


def _flatten_versions(
    sources: Sequence[DataFrame | None], *fields: Column | str
) -> DataFrame:
    """Union the valid records of all sources, selecting id, name, ``fields`` and extraction date and timestamp."""
    columns = [
        "id",
        clean_text("name").alias("name"),
        *(expr(field) if isinstance(field, str) else field for field in fields),
        expr("_extraction_date AS extraction_date"),
        expr("_extraction_timestamp AS extraction_timestamp"),
    ]
    return union_sources(
        filter_valid_records(source).select(*columns)
        for source in sources
        if source is not None
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_by_key(versions, ["id"], "extraction_timestamp")


def _primary_artist_columns() -> list[Column]:
    return [
        first_element_field("artists", field).alias(f"primary_artist_{field}")
        for field in ("id", "name")
    ]


def artists(records: DataFrame) -> DataFrame:
    """Return one row per artist, with the URL of the largest image by height."""
    return get_latest_versions(
        _flatten_versions(
            [records],
            "external_urls.web AS web_url",
            largest_image_url("images").alias("image_url"),
        )
    )


def artist_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each artist's name."""
    return build_change_history(
        _flatten_versions([records]), "id", "extraction_timestamp", ["name"]
    )


def artist_profiles(records: DataFrame) -> DataFrame:
    """Return one row per artist with a full profile. Genres are trimmed, lowercased, deduplicated and sorted."""
    normalized_genres = array_compact(
        transform("genres", lambda genre: lower(clean_text(genre)))
    )
    genres = sort_array(array_distinct(array_remove(normalized_genres, "")))
    return get_latest_versions(
        _flatten_versions(
            [records],
            "popularity",
            "followers.total AS followers",
            genres.alias("genres"),
        )
    )


def albums(
    search_results: DataFrame, artist_albums: DataFrame | None = None
) -> DataFrame:
    """Return one row per album, with its parsed release date, primary artist and first image."""
    versions = _flatten_versions(
        [search_results, artist_albums],
        "album_type",
        "total_tracks",
        parse_partial_date(col("release_date")).alias("release_date"),
        "release_date_precision",
        *_primary_artist_columns(),
        element_count("artists").alias("artist_count"),
        "external_urls.web AS web_url",
        first_element_field("images", "url").alias("image_url"),
    )
    return get_latest_versions(versions)


def tracks(
    search_results: DataFrame, album_tracks: DataFrame | None = None
) -> DataFrame:
    """Return one row per track, with its duration in minutes, album and primary artist."""
    versions = _flatten_versions(
        [search_results, album_tracks],
        "duration_ms",
        round_ratio(col("duration_ms"), _MS_PER_MINUTE, 2).alias("duration_min"),
        "explicit",
        "track_number",
        "disc_number",
        "album.id AS album_id",
        "album.name AS album_name",
        parse_partial_date(col("album.release_date")).alias("album_release_date"),
        "album.album_type AS album_type",
        *_primary_artist_columns(),
        "external_urls.web AS web_url",
    )
    return get_latest_versions(versions)


def _playlist_versions(records: DataFrame) -> DataFrame:
    """Return every valid version of each playlist, cleaned and flattened."""
    return _flatten_versions(
        [records],
        clean_text("description").alias("description"),
        "public AS is_public",
        "collaborative AS is_collaborative",
        "items.total AS track_count",
        "owner.id AS owner_id",
        "owner.display_name AS owner_name",
        first_element_field("images", "url").alias("image_url"),
        "external_urls.web AS web_url",
    )


def playlists(records: DataFrame) -> DataFrame:
    """Return one row per playlist, with its track count, flags and owner."""
    return get_latest_versions(_playlist_versions(records))


def playlist_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each playlist's name, flags, track count and owner."""
    tracked_columns = [
        "name",
        "is_public",
        "is_collaborative",
        "track_count",
        "owner_id",
    ]
    return build_change_history(
        _playlist_versions(records), "id", "extraction_timestamp", tracked_columns
    )


def parse_chart_entries(chart_files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse chart files into typed entries, with the file-level columns in ``keep`` placed first.

    Strings are trimmed and unparseable numbers become null. No rows are dropped or deduplicated.
    """
    numeric_columns = (
        "rank",
        "streams",
        "peak_rank",
        "previous_rank",
        "weeks_on_chart",
    )
    typed_columns = {
        "track_uri": clean_text("uri"),
        **{
            column: clean_text(column)
            for column in ("track_name", "artist_names", "source")
        },
        **{column: lenient_int(column) for column in numeric_columns},
    }
    entries = (
        parse_chart_records(chart_files, keep)
        .withColumns(typed_columns)
        .withColumn("track_id", uri_id("track_uri"))
    )
    return entries.select(*keep, *CHART_COLUMNS)
