"""Hot key detection and range partitioning for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id, xxhash64

from chartmill.session import get_shuffle_partitions

HOT_KEY_SETTING = "spark.chartmill.hotKeyMinRows"
DEFAULT_HOT_KEY_MIN_ROWS = 100_000

# Expected number of sampled rows for the smallest hot key. This determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 500


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key is hot if it has more rows than the average shuffle partition and at least
    ``spark.chartmill.hotKeyMinRows`` rows, so there are never more hot keys than shuffle partitions.
    Counts are estimated from a sample; they only affect how a row is processed, never the result.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_MIN_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_hash = xxhash64(*keys)
    key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    candidates = key_counts.where(col("count") >= min_rows * fraction)
    top_counts = dict(
        candidates.orderBy(desc("count")).limit(num_partitions + 1).collect()
    )
    sample_size = top_counts.pop(None, 0)
    hot_keys = [
        key for key, count in top_counts.items() if count * num_partitions > sample_size
    ]
    return key_hash.isin(hot_keys) if hot_keys else None


def range_partition(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition the rows, using the source partition id to split rows with equal sort keys."""
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    partition_args = [num_partitions] if num_partitions else []
    return with_partition_id.repartitionByRange(
        *partition_args, *order_by, "_origin"
    ).drop("_origin")
