"""Set similarity search using MinHash locality-sensitive hashing (LSH) to avoid an all-pairs comparison."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from chartmill.operators.joins import lookup, generate_tiled_pairs
from chartmill.session import materialize

_HASHES_PER_BAND = 4
# False negative rate for a pair exactly at the similarity threshold. It drops steeply above the threshold.
_MISS_RATE = 0.01
# Similarity is exact for sets of up to 2 ** 12 items, and accurate to about one percentage point for larger ones.
_SKETCH_PRECISION = 12


def _minhash_buckets(hashed_items: DataFrame, threshold: float) -> DataFrame:
    """Compute one MinHash ``bucket`` per set and band. More similar sets are more likely to share a bucket."""
    num_bands = math.ceil(
        math.log(_MISS_RATE) / math.log1p(-(threshold**_HASHES_PER_BAND))
    )
    minhashes = [
        F.min(xxhash64("band", lit(seed), "item")) for seed in range(_HASHES_PER_BAND)
    ]
    banded = hashed_items.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    return (
        banded.groupBy("set", "band")
        .agg(xxhash64("band", *minhashes).alias("bucket"))
        .drop("band")
    )


def _candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Return the distinct pairs of sets that share a bucket.

    Identical sets collide in every band, so buckets containing the same sets are deduplicated. Large
    buckets are split into tiles and distributed across tasks.
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        expr("count(*) AS count"), expr("bit_xor(xxhash64(set)) AS sets")
    )
    bucket_sizes = (
        bucket_stats.where("count > 1")
        .groupBy("count", "sets")
        .agg(expr("min(bucket) AS bucket"))
    )
    return (
        generate_tiled_pairs(buckets, bucket_sizes, "bucket", "set")
        .toDF("set_a", "set_b")
        .where("set_a < set_b")
        .distinct()
    )


def find_similar_sets(items: DataFrame, threshold: float) -> DataFrame:
    """Return ``set_a``, ``set_b`` and their Jaccard ``similarity`` for pairs at or above the threshold.

    ``items`` has ``set`` and ``item`` columns. Each set is reduced to fixed-size summaries:
    MinHash bands to generate candidate pairs, and a theta sketch to estimate their similarity.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, got {threshold}")
    hashed_items = materialize(
        items.select("set", xxhash64("item").alias("item")).distinct()
    )
    sketches = hashed_items.groupBy("set").agg(
        theta_sketch_agg("item", _SKETCH_PRECISION).alias("sketch")
    )
    pairs = _candidate_pairs(materialize(_minhash_buckets(hashed_items, threshold)))
    for side in "ab":
        pairs = lookup(
            pairs, sketches.toDF(f"set_{side}", f"sketch_{side}"), [f"set_{side}"]
        )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_PRECISION + 1)
    )
    scored_pairs = pairs.select(
        "set_a",
        "set_b",
        least(intersection_size / union_size, lit(1.0)).alias("similarity"),
    )
    return scored_pairs.where(col("similarity") >= threshold)
