"""Test secret scanning. All credentials and keys in this file are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col, instr, lit, split, transform

from chartmill.llm import randomness
from chartmill.session import create_literal_df
from tests.llm.support import collect_by_id, documents

RULES = [
    (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("(AKIA[A-Z0-9]+)", 20),
    ("([0-9a-f]+)", 24),
]


def test_each_randomness_test_detects_its_target_pattern(spark):
    alphabet = lit(randomness.ALPHABETS[0])
    centred_ranks = transform(
        split("text", ""), lambda symbol: instr(alphabet, symbol) - 8.5
    )
    p_values = {
        "symbols": randomness.symbol_uniformity_p_value(col("text"), alphabet),
        "classes": randomness.class_uniformity_p_value(col("text"), alphabet),
        "runs": randomness.runs(centred_ranks),
        "serial": randomness.serial_correlation_p_value(centred_ranks),
    }
    texts = [
        "9c4e07b1f5a2d8365e0b93c7a41f68d2",
        "11aa" * 8,
        "001122334455667788" + "99aabbccddeeff",
        "abcdef" * 5,
    ]
    flagged_df = documents(spark, texts).withColumns(
        {name: p_value < 0.001 for name, p_value in p_values.items()}
    )
    assert collect_by_id(flagged_df, *p_values) == [
        (False, False, False, False),
        (True, False, False, False),
        (False, False, True, True),
        (True, True, True, False),
    ]


@pytest.mark.parametrize(
    "tested, left",
    [
        ([(0.009, 20), (0.006, 20)], []),
        ([(0.5, 20), (0.006, 20)], [0.5, 0.006]),
        ([(0.007, 20), (0.007, 80), (0.9, 80)], [0.007, 0.007, 0.9]),
        ([(0.006, 20), (0.005, 80), (0.9, 80)], [0.005, 0.9]),
    ],
)
def test_randomness_filter_applies_weighted_step_up_procedure(spark, tested, left):
    candidates = [(p_value, 0, length) for p_value, length in tested]
    df = create_literal_df(
        spark,
        [(0, candidates)],
        "doc_id int, items array<struct<p_value: double, start: int, end: int>>",
    )
    assert collect_by_id(
        df.withColumn("items", randomness.filter_possibly_random(col("items"), 0.01)),
        "items.p_value",
    ) == [left]
