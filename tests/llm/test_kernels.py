import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chartmill.llm import arrays
from chartmill.llm.columns import replace_spans
from chartmill.llm.runtime import (
    slice_by_bytes,
    iter_weighted_blocks,
    rebatch_into_tables,
)
from chartmill.llm.words import Words
from chartmill.session import create_literal_df
from tests.llm.support import collect_by_id

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
texts = st.lists(st.text("ab \n\x00é🎵", max_size=40), min_size=1, max_size=6)


@fast_settings
@given(texts)
def test_word_splitting_on_sliced_array_matches_regex(samples):
    words = Words.of(pa.array(["before", *samples, "after"])[1:-1])
    expected = [re.findall(r"[^ \n]+", text) for text in samples]
    assert arrays.to_list_array(words.strings(), words.bounds).to_pylist() == expected
    pairs = set(zip(words.strings().to_pylist(), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@fast_settings
@given(texts)
def test_character_spans_use_code_point_offsets(samples):
    words = Words.of(pa.array(samples))
    starts, ends, offsets = words.character_spans(np.ones(len(words), bool))
    actual = [
        samples[row_idx][start:end]
        for row_idx, start, end in zip(arrays.parent_indices(offsets), starts, ends)
    ]
    assert actual == [text.strip(" \n") for text in samples if text.strip(" \n")]


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        *("x" * n + "y" + "x" * (99 - n) for n in range(99)),
    ]
    assert len(set(Words.of(pa.array(words)).hashes())) == len(words)


def test_slice_by_bytes_balances_slices_and_isolates_oversized_rows():
    column = pa.array(["x" * size for size in (400, 400, 400, 5000, 0, 0)])
    assert [len(chunk) for (chunk,) in slice_by_bytes([column], 1000)] == [2, 1, 1, 2]


def test_rebatching_preserves_row_count():
    batches = [
        pa.record_batch({"n": pa.array(range(size), pa.int64())})
        for size in (3, 0, 9, 1)
    ]
    assert [len(table) for table in rebatch_into_tables(iter(batches), 4)] == [
        4,
        4,
        4,
        1,
    ]


def test_weighted_blocks_contain_each_row_once_and_respect_weight_limit(spark):
    blocks = [
        [row.id for row in block]
        for block in iter_weighted_blocks(spark.range(1, 14), col("id"), 12)
    ]
    assert sorted(sum(blocks, [])) == list(range(1, 14))
    assert all(sum(block) <= 12 or block == [13] for block in blocks)


def test_replace_spans_merges_overlapping_and_adjacent_spans(spark):
    cases = {
        ("abcdefgh", ((0, 1), (2, 6), (3, 4), (6, 7))): "_b_h",
        ("é🎵x\ufeffy", ((2, 3),)): "é🎵_\ufeffy",
        ("\ufeffab", ((1, 3),)): "\ufeff_",
        ("abc", ()): "abc",
        (None, ()): None,
    }
    rows = [(doc_id, text, list(spans)) for doc_id, (text, spans) in enumerate(cases)]
    spans_df = create_literal_df(
        spark,
        rows,
        "doc_id int, text string, spans array<struct<start: int, end: int>>",
    )
    replaced_df = spans_df.withColumn(
        "result", replace_spans(col("text"), col("spans"), "_")
    )
    assert collect_by_id(replaced_df, "result") == list(cases.values())
