import random

import numpy as np
import pytest

from chartmill.llm.buckets import Buckets
from tests.llm.support import documents, generate_words
from tests.llm.test_repeated_spans import assert_matches_reference
from tests.support import settings, to_sorted_tuples

KEY_DTYPE = np.dtype([("key", "i8")])


def make_packed_buckets(spark, buckets, n_keys):
    """Pack the keys in ``range(n_keys)`` into buckets once in each of four tasks."""
    tasks_df = spark.range(4, numPartitions=4)
    return buckets.deal(
        tasks_df,
        lambda _: {"key": np.arange(n_keys)},
        KEY_DTYPE,
        lambda block: (block, block["key"]),
    )


@pytest.mark.parametrize("partitions", [100, 2000])
def test_packed_row_count_does_not_grow_with_partition_count(spark, partitions):
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        buckets = Buckets.for_words(documents(spark, ["a b c"]))
    assert buckets.count >= partitions
    assert make_packed_buckets(spark, buckets, 20_000).count() <= 4 * 64


@pytest.mark.parametrize("fan_out", [4, 8, 64])
def test_records_with_same_key_are_colocated_for_any_fan_out(spark, fan_out):
    def count_by_key(block):
        return dict(
            zip(
                ["key", "copies"],
                np.unique(block["key"], return_counts=True),
                strict=True,
            )
        )

    buckets = Buckets(count=50, partitions=8, fan_out=fan_out)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        key_counts = to_sorted_tuples(
            buckets.gather(
                make_packed_buckets(spark, buckets, 1000),
                KEY_DTYPE,
                count_by_key,
                "key bigint, copies bigint",
            )
        )
    assert key_counts == to_sorted_tuples((key, 4) for key in range(1000))


def test_finds_repeated_spans_when_buckets_are_shuffled_in_ranges(spark):
    rng = random.Random(1)
    source_words = generate_words(rng, 400)
    texts = [
        " ".join(source_words[start : start + 60])
        for start in rng.choices(range(380), k=60)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert_matches_reference(spark, texts, 20)
