import itertools
import random

import pytest

from chartmill.operators import graph
from chartmill.operators.similarity import find_similar_sets
from chartmill.session import create_literal_df
from tests.support import assert_same_rows, to_sorted_tuples


def test_connected_components_handles_long_chain_cycle_and_self_loop(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        (201, 202),
        (202, 200),
        (200, 201),
        (201, 200),
        (300, 300),
        (None, 1),
    ]
    components_df = graph.connected_components(
        create_literal_df(spark, edges, "source int, target int")
    )
    assert_same_rows(
        components_df, [*((node, 0) for node in range(1, 100)), (201, 200), (202, 200)]
    )


@pytest.mark.parametrize("small_group", [0, 4, 100])
def test_distinct_neighbour_counts_match_brute_force(spark, small_group):
    rng = random.Random(0)
    groups = [
        set(rng.sample(range(90), size))
        for size in [40, 30, 12, 5, *[4] * 10, *[2] * 20]
    ] + [{99}]
    members = set().union(*groups)
    adjacency = {
        member: set().union(*(group for group in groups if member in group)) - {member}
        for member in members
    }
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    counts_df = graph.count_distinct_neighbours(
        create_literal_df(spark, rows, "group int, member int"), small_group
    )
    assert_same_rows(
        counts_df,
        [(member, len(neighbours)) for member, neighbours in adjacency.items()],
    )


@pytest.mark.parametrize("small_group", [1, 100])
def test_bfs_finds_shortest_distances_and_terminates_on_cycles(spark, small_group):
    source_to_via = [("seed", "x"), ("a", "y"), ("b", "y"), ("c", "z"), ("island", "w")]
    via_to_target = [
        ("x", "seed"),
        ("x", "a"),
        ("y", "b"),
        ("y", "c"),
        ("z", "a"),
        ("z", "d"),
        ("w", "a"),
    ]
    distances_df = graph.compute_bfs_distances(
        create_literal_df(spark, [("seed",), ("seed",), ("alone",)], "node string"),
        create_literal_df(spark, source_to_via, "source string, via string"),
        create_literal_df(spark, via_to_target, "via string, target string"),
        small_group,
    )
    assert_same_rows(
        distances_df,
        [("seed", 0), ("alone", 0), ("a", 1), ("b", 2), ("c", 2), ("d", 3)],
    )


def test_finds_similar_sets_regardless_of_size(spark):
    sets = {
        "large": range(20_000),
        "large shifted": range(4_000, 24_000),
        "large apart": range(15_000, 35_000),
        "tiny": [-1, -2],
        "tiny copy": [-1, -2, -2],
        "tiny apart": [-1, -3],
    }
    rows = [(name, item) for name, members in sets.items() for item in members]
    items_df = create_literal_df(spark, rows, "set string, item int")
    expected = [
        ("large", "large shifted", pytest.approx(2 / 3, abs=0.04)),
        ("tiny", "tiny copy", 1.0),
    ]
    assert to_sorted_tuples(find_similar_sets(items_df, 0.5)) == expected


def test_large_hash_bucket_emits_each_pair_once(spark):
    identical_sets_df = spark.range(300).selectExpr(
        "id AS set", "explode(array(1, 2)) AS item"
    )
    assert find_similar_sets(identical_sets_df, 0.9).count() == 300 * 299 // 2
