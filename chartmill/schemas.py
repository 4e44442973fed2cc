"""Input table schemas as Spark DDL strings."""

import re

# The external_urls field that holds an entity's public URL.
LINK_FIELD = "web"

_LINKS_TYPE = f"struct<{LINK_FIELD}: string>"
_IMAGES_TYPE = "array<struct<url: string, height: bigint>>"
_CREDITS_TYPE = "array<struct<id: string, name: string>>"

_ARTIST_SCHEMA = (
    f"id string, name string, external_urls {_LINKS_TYPE}, images {_IMAGES_TYPE}"
)
_PROFILE_SCHEMA = f"{_ARTIST_SCHEMA}, popularity bigint, followers struct<total: bigint>, genres array<string>"
_ALBUM_SCHEMA = (
    "id string, name string, album_type string, total_tracks bigint, release_date string, "
    f"release_date_precision string, artists {_CREDITS_TYPE}, images {_IMAGES_TYPE}, external_urls {_LINKS_TYPE}"
)
_TRACK_SCHEMA = (
    "id string, name string, duration_ms bigint, explicit boolean, track_number bigint, disc_number bigint, "
    f"album struct<id: string, name: string, release_date: string, album_type: string, artists: {_CREDITS_TYPE}>, "
    f"artists {_CREDITS_TYPE}, external_urls {_LINKS_TYPE}"
)
_PLAYLIST_SCHEMA = (
    "id string, name string, description string, public boolean, collaborative boolean, "
    "items struct<total: bigint>, owner struct<id: string, display_name: string>, "
    f"images {_IMAGES_TYPE}, external_urls {_LINKS_TYPE}"
)

_LINEAGE_SCHEMA = (
    "_extraction_timestamp timestamp, _extraction_date date, _market string"
)
LINEAGE_COLUMNS = ("_extraction_timestamp", "_extraction_date", "_market")

UPLOAD_SCHEMA = "year bigint, month bigint, day bigint"
UPLOAD_COLUMNS = ("year", "month", "day")

# Schema of a landed JSON record, by resource. The upload date is in the partition path, not in the record.
RECORD_SCHEMAS = {
    "artists": f"{_ARTIST_SCHEMA}, {_LINEAGE_SCHEMA}",
    "artist_enriched": f"{_PROFILE_SCHEMA}, {_LINEAGE_SCHEMA}",
    "albums": f"{_ALBUM_SCHEMA}, {_LINEAGE_SCHEMA}",
    "artist_albums": f"{_ALBUM_SCHEMA}, {_LINEAGE_SCHEMA}",
    "tracks": f"{_TRACK_SCHEMA}, {_LINEAGE_SCHEMA}",
    "album_tracks": f"{_TRACK_SCHEMA}, {_LINEAGE_SCHEMA}",
    "playlists": f"{_PLAYLIST_SCHEMA}, {_LINEAGE_SCHEMA}",
}
RESOURCES = tuple(RECORD_SCHEMAS)

# Source resources for each catalog entity.
ENTITY_RESOURCES = {
    "artists": ("artists",),
    "albums": ("albums", "artist_albums"),
    "tracks": ("tracks", "album_tracks"),
    "playlists": ("playlists",),
}

CHART_SCHEMA = (
    "chart_date date, country string, chart_type string, rank bigint, track_uri string, track_id string, "
    "track_name string, artist_names string, streams bigint, peak_rank bigint, previous_rank bigint, "
    "weeks_on_chart bigint, source string"
)
CHART_COLUMNS = tuple(field.split()[0] for field in CHART_SCHEMA.split(", "))
CHART_KEYS = ("chart_date", "country", "chart_type")

TABLE_SCHEMAS = {
    **{
        f"bronze_{resource}": f"{schema}, {UPLOAD_SCHEMA}"
        for resource, schema in RECORD_SCHEMAS.items()
    },
    "chart_entries": f"{CHART_SCHEMA}, loaded_at timestamp",
    "chart_files": "file_id bigint, file_name string, arrived_at timestamp, content string",
    "api_pages": (
        "resource string, request_id string, parent_id string, page_no int, status int, body string, "
        "fetched_at timestamp, market string"
    ),
    "landed_lines": "file_path string, line_no bigint, line string",
}


def get_landing_schema(resource: str, link_member: str) -> str:
    """Return a resource's record schema for a service that names its ``external_urls`` field ``link_member``."""
    if not re.fullmatch(r"\w+", link_member):
        raise ValueError(
            f"a link member may hold only letters, digits and '_', got {link_member!r}"
        )
    return RECORD_SCHEMAS[resource].replace(
        _LINKS_TYPE, f"struct<`{link_member}`: string>"
    )
