"""Market similarity and graph analysis of artist credits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chartmill.operators import graph
from chartmill.operators.joins import lookup
from chartmill.operators.similarity import find_similar_sets
from chartmill.plans.attribution import credits


def similar_markets(charts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find country pairs whose sets of charted tracks have a Jaccard similarity of at least ``threshold``."""
    country_tracks = charts.where("track_id <> ''").selectExpr(
        "country AS set", "track_id AS item"
    )
    return find_similar_sets(country_tracks, threshold).toDF(
        "country_a", "country_b", "similarity"
    )


def crawl_depth(
    seeds: DataFrame,
    album_records: Sequence[DataFrame],
    track_records: Sequence[DataFrame],
) -> DataFrame:
    """Compute the BFS distance, in harvest fan-outs, from the seed artists to each reachable artist.

    One fan-out goes from an artist to the albums that credit them, and then to the artists credited on those
    albums' tracks.
    """
    to_albums = credits(album_records, "id", "via").withColumnRenamed(
        "artist_id", "source"
    )
    to_artists = credits(track_records, "album.id", "via").withColumnRenamed(
        "artist_id", "target"
    )
    return graph.compute_bfs_distances(
        seeds.selectExpr("id AS node"), to_albums, to_artists
    ).toDF("artist_id", "rounds")


def collaboration_groups(track_credits: DataFrame) -> DataFrame:
    """Return each credited artist's collaborator count and connected component in the shared-track graph.

    Linking every artist on a track to one representative is enough to find the components. ``track_credits``
    is read several times, so it should be materialized.
    """
    memberships = track_credits.selectExpr("track_id AS group", "artist_id AS member")
    representatives = memberships.groupBy("group").agg(F.min("member").alias("target"))
    edges = lookup(memberships, representatives, ["group"]).selectExpr(
        "member AS source", "target"
    )
    components = graph.connected_components(edges)
    component_sizes = components.groupBy(col("component").alias("group_id")).agg(
        expr("count(*) + 1 AS group_size")
    )
    artists = (
        graph.count_distinct_neighbours(memberships)
        .join(components.withColumnRenamed("node", "member"), "member", "left")
        .selectExpr(
            "member AS artist_id",
            "partner_count",
            "coalesce(component, member) AS group_id",
        )
    )
    return lookup(artists, component_sizes, ["group_id"]).fillna({"group_size": 1})
