"""Extract JSON lines for the bronze layer from saved API responses.

Each extractor takes the parsed pages and their ledger, and returns ``resource``, ``request_id``, ``page_no``,
``item_no``, ``parent_id`` and the ``line`` to land. A line preserves every field that the API returned,
except those overwritten by the lineage columns or the parent album.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct

from chartmill.functions import json_text
from chartmill.operators.joins import lookup
from chartmill.schemas import LINEAGE_COLUMNS
from chartmill.sources.api_pages import (
    PAGE_KEYS,
    PROFILE_RESOURCE,
    SEARCH_RESOURCES,
    build_lineage_columns,
    extract_page_records,
)


def _filter_resources(df: DataFrame, *resources: str) -> DataFrame:
    return df.where(col("resource").isin(*resources))


def _extract_json_lines(
    pages: DataFrame, filtered_ledger: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    extra_struct = struct(
        *extra_fields, *build_lineage_columns(col("fetched_at"), col("market"))
    )
    return (
        extract_page_records(
            pages, filtered_ledger.select(*PAGE_KEYS, "parent_id", *extra_fields)
        )
        .withColumn(
            "record", json_text.pad_dates_in_text(col("record"), "release_date")
        )
        .withColumn(
            "record",
            json_text.drop_members(col("record"), [*extra_fields, *LINEAGE_COLUMNS]),
        )
        .withColumn(
            "line",
            json_text.append_members(
                col("record"), json_text.to_json_text(extra_struct)
            ),
        )
        .select(*PAGE_KEYS, "item_no", "parent_id", "line")
    )


def filter_known_parents(ledger: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep the ledger rows whose ``parent_id`` exists in the given silver table."""
    return lookup(
        ledger, parents.selectExpr("id AS parent_id"), ["parent_id"], "left_semi"
    )


def search_records(
    pages: DataFrame, ledger: DataFrame, resources: Sequence[str] = SEARCH_RESOURCES
) -> DataFrame:
    """Extract search results. A failed search is skipped entirely, including pages before the failure."""
    return _extract_json_lines(
        _filter_resources(pages, *resources),
        _filter_resources(ledger, *resources).where("is_read AND NOT is_broken"),
    )


def artist_album_records(
    pages: DataFrame, ledger: DataFrame, artists: DataFrame
) -> DataFrame:
    """Extract the discographies of silver artists. Pages before a failure are kept."""
    filtered_ledger = filter_known_parents(
        _filter_resources(ledger, "artist_albums").where("is_read"), artists
    )
    return _extract_json_lines(
        _filter_resources(pages, "artist_albums"), filtered_ledger
    )


def album_track_records(
    pages: DataFrame, ledger: DataFrame, albums: DataFrame
) -> DataFrame:
    """Extract the tracks of silver albums, nesting the album in each track to match the search result schema."""
    parents = albums.selectExpr(
        "id AS parent_id",
        """struct(id, name, string(release_date) AS release_date, album_type,
                  array(struct(primary_artist_id AS id, primary_artist_name AS name)) AS artists) AS album""",
    )
    filtered_ledger = lookup(
        _filter_resources(ledger, "album_tracks").where("is_read"),
        parents,
        ["parent_id"],
        "inner",
    )
    return _extract_json_lines(
        _filter_resources(pages, "album_tracks"), filtered_ledger, ["album"]
    )


def artist_profile_records(
    pages: DataFrame, ledger: DataFrame, bronze_artists: DataFrame
) -> DataFrame:
    """Extract the full profiles of artists present in bronze. A lookup run with a failed batch is skipped entirely."""
    lines = _extract_json_lines(
        _filter_resources(pages, PROFILE_RESOURCE),
        _filter_resources(ledger, PROFILE_RESOURCE).where("is_read AND NOT is_broken"),
    )
    with_id = lines.withColumn("id", from_json("line", "id string")["id"])
    return lookup(
        with_id, bronze_artists.select("id").distinct(), ["id"], "left_semi"
    ).drop("id")
