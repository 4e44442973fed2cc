"""Harvest planning and monitoring: what to fetch next, what is still missing, and what earlier runs ingested."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, when

from chartmill.operators.cleaning import union_sources
from chartmill.operators.joins import join_rollups
from chartmill.operators.ranking import batch_ids, top_k
from chartmill.sources.api_pages import FAN_OUT_RESOURCES, REQUEST_KEYS

# The number of seed parents for each fan-out, and the API's limit on ids per profile lookup.
SEED_ARTISTS = 100
SEED_ALBUMS = 200
IDS_PER_LOOKUP = 50


def seed_artists(artists: DataFrame, limit: int = SEED_ARTISTS) -> DataFrame:
    """Select the first ``limit`` artists by name, whose discographies are fetched next."""
    return top_k(artists.select("id", "name"), ["name", "id"], limit)


def seed_albums(albums: DataFrame, limit: int = SEED_ALBUMS) -> DataFrame:
    """Select the ``limit`` most recently released albums, whose track lists are fetched next."""
    details = albums.select(
        "id",
        "name",
        "release_date",
        "album_type",
        "primary_artist_id",
        "primary_artist_name",
    )
    return top_k(details, [desc_nulls_last("release_date"), "id"], limit)


def artist_id_batches(
    bronze_artists: DataFrame, batch_size: int = IDS_PER_LOOKUP
) -> DataFrame:
    """Split all bronze artist ids into batches, one per profile lookup."""
    return batch_ids(bronze_artists, "id", batch_size)


def requests_to_retry(ledger: DataFrame) -> DataFrame:
    """List a page ledger's failed requests, with the page to retry and the count of saved records not yet landed.

    A failed fan-out has landed the pages before the failure. A failed search or lookup has landed nothing.
    """
    has_landed = col("is_read") & col("resource").isin(*FAN_OUT_RESOURCES)
    failed = ledger.where("is_broken").withColumnRenamed("pages_read", "retry_page")
    return failed.groupBy(*REQUEST_KEYS, "outcome", "retry_page").agg(
        expr("min(parent_id) AS parent_id"),
        F.sum(when(has_landed, 0).otherwise(col("records"))).alias("records_held_back"),
    )


def catalog_backlog(
    charts: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame
) -> DataFrame:
    """Find tracks, albums and artists that are referenced but missing from the catalog, with reference counts.

    References and known ids share one aggregation, which avoids join skew on frequently referenced ids.
    """

    def unpivot_ids(df: DataFrame, **entity_columns: str) -> DataFrame:
        stack_args = (
            f"'{entity}', {column}, {column == 'id'}"
            for entity, column in entity_columns.items()
        )
        return df.selectExpr(
            f"stack({len(entity_columns)}, {', '.join(stack_args)}) AS (entity, id, is_known)"
        )

    all_ids = union_sources(
        [
            unpivot_ids(charts, track="track_id"),
            unpivot_ids(
                tracks, track="id", album="album_id", artist="primary_artist_id"
            ),
            unpivot_ids(albums, album="id", artist="primary_artist_id"),
            unpivot_ids(artists, artist="id"),
        ]
    )
    reference_counts = (
        all_ids.where("id <> ''")
        .groupBy("entity", "id")
        .agg(expr("count(*) AS reference_count"), expr("bool_or(is_known) AS is_known"))
    )
    return reference_counts.where("NOT is_known").drop("is_known")


def album_track_completeness(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compare each album's declared track count with the number of tracks harvested for it."""
    track_stats = tracks.groupBy("album_id").agg(
        expr("count(*) AS found"), expr("sum(duration_ms) AS duration_ms")
    )
    return join_rollups(
        albums.selectExpr("id AS album_id", "total_tracks"), [track_stats], "album_id"
    ).selectExpr(
        "album_id",
        "total_tracks",
        "coalesce(found, 0) AS found_tracks",
        "duration_ms",
        """CASE WHEN total_tracks IS NULL THEN 'unknown' WHEN found_tracks = total_tracks THEN 'complete'
                WHEN found_tracks > total_tracks THEN 'surplus' WHEN found_tracks = 0 THEN 'none'
                ELSE 'partial' END AS status""",
    )


def harvest_yield(sources_by_entity: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Count invalid, distinct and new bronze records per entity and extraction date.

    ``sources_by_entity`` maps each entity to its bronze tables. Partitions of both windows hold one row per day.
    """
    records = union_sources(
        source.selectExpr(
            f"'{entity}' AS entity",
            "_extraction_date AS extraction_date",
            "if(name IS NULL, NULL, id) AS id",
        )
        for entity, sources in sources_by_entity.items()
        for source in sources
    )
    first_seen = F.min("extraction_date").over(Window.partitionBy("entity", "id"))
    daily_counts = (
        records.groupBy("entity", "id", "extraction_date")
        .count()
        .withColumn("first_seen", first_seen)
        .groupBy("entity", "extraction_date")
        .agg(
            expr("sum(count) AS record_count"),
            expr("sum(if(id IS NULL, count, 0)) AS dropped_count"),
            expr("count(id) AS distinct_ids"),
            expr(
                "count_if(id IS NOT NULL AND first_seen = extraction_date) AS new_ids"
            ),
        )
    )
    return daily_counts.withColumn(
        "known_ids",
        F.sum("new_ids").over(Window.partitionBy("entity").orderBy("extraction_date")),
    )
