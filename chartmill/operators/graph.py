"""Graph algorithms implemented with joins and aggregations.

Every iteration is materialized, so losing an executor requires recomputing only one iteration.
"""

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    expr,
    lit,
    struct,
    xxhash64,
)

from chartmill.operators.cleaning import union_sources
from chartmill.operators.joins import lookup, generate_tiled_pairs
from chartmill.session import observe_row_count, materialize, new_scratch_path

# Member pairs are enumerated for groups up to this size; larger groups are counted without enumerating them.
SMALL_GROUP_THRESHOLD = 32


def _build_hop_routes(
    in_edges: DataFrame, out_edges: DataFrame, small_group_threshold: int
) -> list[list[DataFrame]]:
    """Build the routes for one hop, each a list of materialized edge tables to traverse in order.

    Intermediate nodes with a low in-degree are replaced by direct edges. Most of these are duplicates,
    which leaves far less to scan per hop. Hub nodes are kept, since expanding them would be quadratic.
    """
    hubs = materialize(
        in_edges.groupBy("via")
        .count()
        .where(col("count") > small_group_threshold)
        .select("via")
    )
    direct_edges = lookup(
        lookup(in_edges, hubs, ["via"], "left_anti"), out_edges, ["via"], "inner"
    )
    routes = [
        [direct_edges.where("source <> target").select("source", "target").distinct()]
    ]
    if not hubs.isEmpty():
        hub_in_edges, hub_out_edges = (
            lookup(edges, hubs, ["via"], "left_semi") for edges in (in_edges, out_edges)
        )
        routes.append(
            [
                hub_in_edges.withColumnRenamed("via", "target"),
                hub_out_edges.withColumnRenamed("via", "source"),
            ]
        )
    return [[materialize(edges) for edges in route] for route in routes]


def _get_neighbours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    out_edges = lookup(
        edges, nodes.selectExpr("node AS source"), ["source"], "left_semi"
    )
    return out_edges.selectExpr("target AS node").distinct()


def compute_bfs_distances(
    seeds: DataFrame,
    in_edges: DataFrame,
    out_edges: DataFrame,
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Return each reachable ``node`` and its shortest distance in ``steps`` from any ``node`` in ``seeds``.

    Uses breadth-first search. One hop follows ``in_edges`` (``source``, ``via``) to an intermediate node,
    then ``out_edges`` (``via``, ``target``) from it. Each iteration writes only the newly visited nodes.
    """
    spark = seeds.sparkSession
    visited_path = new_scratch_path(spark, "reached")
    routes = _build_hop_routes(in_edges, out_edges, small_group_threshold)
    new_nodes = seeds.select("node").distinct()
    schema = f"{new_nodes.schema.toDDL()}, steps bigint"
    for depth in itertools.count():
        observed, get_row_count = observe_row_count(new_nodes)
        frontier = materialize(observed, f"{visited_path}/steps={depth}")
        visited = spark.read.schema(schema).parquet(visited_path)
        if get_row_count() == 0:
            return visited
        neighbours = union_sources(
            functools.reduce(_get_neighbours, route, frontier) for route in routes
        )
        new_nodes = neighbours.distinct().join(visited, "node", "left_anti")


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step over edges directed from ``high`` to ``low``."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    large_star = lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )
    min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
    small_star = lookup(large_star, min_neighbours, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
    return small_star.groupBy("high", "low").agg(expr("bool_or(moved) AS moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component``. The minimum nodes themselves are omitted.

    ``edges`` has ``source`` and ``target`` columns. The number of iterations is roughly logarithmic in the
    component size, even for a long chain (Kiveris et al., Connected Components in MapReduce and Beyond).
    """
    oriented_edges = edges.where("source <> target").selectExpr(
        "greatest(source, target) AS high",
        "least(source, target) AS low",
        "true AS moved",
    )
    forest = materialize(oriented_edges.distinct())
    while not forest.where("moved").isEmpty():
        forest = materialize(_contract_stars(forest.drop("moved")))
    return forest.selectExpr("high AS node", "low AS component")


def count_distinct_neighbours(
    memberships: DataFrame, small_group_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Count the other members that share a group with each ``member``, given distinct (``group``, ``member``) rows.

    The count is exact but avoids enumerating the pairs in large groups. Members with the same set of large
    groups form an equivalence class and are neighbours of every member of any class they share a group with.
    A neighbour from a small group is added only if it has not already been counted that way.
    """
    large_groups = materialize(
        memberships.groupBy("group")
        .count()
        .where(col("count") > small_group_threshold)
        .select("group")
    )
    small_groups = (
        lookup(memberships, large_groups, ["group"], "left_anti")
        .groupBy("group")
        .agg(collect_list("member").alias("roster"))
    )
    # Both these pairs and the class counts include the member itself; the final aggregation subtracts it.
    pairs = small_groups.selectExpr("explode(roster) AS member", "roster").selectExpr(
        "member", "explode(roster) AS partner"
    )
    if large_groups.isEmpty():
        partial_counts = pairs.distinct().selectExpr("member", "1L AS reach")
    else:
        partial_counts = _count_neighbours_by_class(
            lookup(memberships, large_groups, ["group"], "left_semi"), pairs.distinct()
        )
    return partial_counts.groupBy("member").agg(expr("sum(reach) - 1 AS partner_count"))


def _count_neighbours_by_class(
    large_group_members: DataFrame, small_group_pairs: DataFrame
) -> DataFrame:
    # Identify each member's set of groups by a 128-bit fingerprint to avoid collecting the set.
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "group")) for seed in (1, 2)))
    classes = materialize(
        large_group_members.groupBy("member").agg(fingerprint.alias("class"))
    )
    class_groups = materialize(
        lookup(large_group_members, classes, ["member"])
        .select("class", "group")
        .distinct()
    )
    class_pairs = generate_tiled_pairs(
        class_groups, class_groups.groupBy("group").count(), "group", "class"
    )
    overlaps = materialize(class_pairs.toDF("class", "other").distinct())
    class_sizes = classes.groupBy(col("class").alias("other")).count()
    class_neighbour_counts = (
        lookup(overlaps, class_sizes, ["other"])
        .groupBy("class")
        .agg(expr("sum(count) AS reach"))
    )
    partner_classes = classes.selectExpr("member AS partner", "class AS other")
    pairs_with_classes = lookup(
        lookup(small_group_pairs, classes, ["member"]), partner_classes, ["partner"]
    )
    extra_counts = lookup(
        pairs_with_classes, overlaps, ["class", "other"], "left_anti"
    ).selectExpr("member", "1L AS reach")
    return (
        lookup(classes, class_neighbour_counts, ["class"])
        .drop("class")
        .unionByName(extra_counts)
    )
