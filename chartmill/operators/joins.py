"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, greatest, struct

from chartmill.session import get_shuffle_partitions

TILE_SIZE = 256


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join facts to a dimension on shared key columns. Set ``match_nulls`` for a null-safe join.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. That rules out the most common cases:
    a dimension just aggregated by the join key, or a result aggregated by it next. Joining on copies that
    the planner cannot trace back to the keys meets both conditions. A small dimension is still broadcast
    when it is below Spark's broadcast threshold.
    """
    if match_nulls:
        join_keys = {"_key": struct(*keys)}
    else:
        join_keys = {f"_key_{key}": greatest(key, key) for key in keys}
    return (
        facts.withColumns(join_keys)
        .join(dimension.withColumns(join_keys).drop(*keys), list(join_keys), how)
        .drop(*join_keys)
    )


def join_rollups(
    dimension: DataFrame, rollups: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join several aggregates to a dimension. Every input has one row per key, so there is no skew."""
    for rollup in rollups:
        dimension = dimension.join(rollup, key, "left")
    return dimension


def generate_tiled_pairs(
    members: DataFrame, group_sizes: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return all (``left``, ``right``) member pairs within each group listed in ``group_sizes``.

    ``group_sizes`` holds each group's ``count``. AQE detects skew from a join's input size, so it would
    generate all pairs of a large group in one task. Instead, each group's self-join is split into square
    tiles, which are distributed over a fixed number of partitions.
    """
    with_tile_counts = lookup(
        members,
        group_sizes.select(group_col, ceil(col("count") / TILE_SIZE).alias("sides")),
        [group_col],
        "inner",
    )
    hashed_index = f"pmod(xxhash64({member_col}), sides)"
    all_indices = "explode(sequence(0, sides - 1))"
    left = with_tile_counts.selectExpr(
        f"{member_col} AS left",
        group_col,
        f"{hashed_index} AS tile_row",
        f"{all_indices} AS tile_column",
    )
    right = with_tile_counts.selectExpr(
        f"{member_col} AS right",
        group_col,
        f"{all_indices} AS tile_row",
        f"{hashed_index} AS tile_column",
    )
    join_keys = [group_col, "tile_row", "tile_column"]
    num_partitions = get_shuffle_partitions(members.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .select("left", "right")
    )
