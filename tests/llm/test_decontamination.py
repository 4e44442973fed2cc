import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.llm.decontamination import decontaminate
from chartmill.llm.suffix_automaton import SuffixAutomaton
from chartmill.session import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, extract_spans, documents


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def word_ngrams(words, ngram_size):
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=4),
    st.lists(st.integers(-1, 3), max_size=30),
)
def test_suffix_automaton_finds_longest_match_at_each_token(items, tokens):
    ngrams = {
        ngram
        for item in items
        for ngram_size in range(13)
        for ngram in word_ngrams(item, ngram_size)
    } | {()}
    expected = [
        max(n for n in range(end + 1) if tuple(tokens[end - n : end]) in ngrams)
        for end in range(1, len(tokens) + 1)
    ]
    _, lengths = SuffixAutomaton(items, [3] * len(items)).scan(
        np.array(tokens, np.int64), np.array([0, len(tokens)])
    )
    assert lengths.tolist() == expected


def brute_force_contamination(text, items, min_words, min_coverage):
    def split_words(content):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower()
        )

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngram_size = min(
            min_words, math.ceil(min_coverage * len(split_words(item_text)))
        )
        item_ngrams = set(word_ngrams(split_words(item_text), ngram_size)) - {()}
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "min_words, min_coverage, block_bytes",
    [(10, 1.0, 2**20), (6, 0.6, 2**20), (6, 1.0, 250)],
    ids=str,
)
def test_hits_match_brute_force_ngram_search(
    spark, min_words, min_coverage, block_bytes
):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(4, 16))) for item_id in range(5, 17)]
    items += [
        (2, None),
        (3, "?!"),
        (None, generate_text(5)),
        (100, items[0][1]),
        items[1],
        (5, "ONE"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5000),
        *(
            generate_text(20) + rng.choice(items[:12])[1] + generate_text(3)
            for _ in range(40)
        ),
    ]
    thresholds = {"min_words": min_words, "min_coverage": min_coverage}
    result_df = decontaminate(
        documents(spark, texts),
        benchmark(spark, items),
        block_bytes=block_bytes,
        **thresholds
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == [
        brute_force_contamination(text, items, **thresholds) for text in texts
    ]


def test_removes_matched_passages_and_preserves_clean_texts(spark):
    texts = ["🎵 Quiz: What is two, plus TWO? Four.", "what is  two\n", None]
    result_df = decontaminate(
        documents(spark, texts), benchmark(spark, [(1, "what is two plus two")])
    )
    assert collect_by_id(result_df, "clean_text") == ["🎵 Quiz: ? Four.", *texts[1:]]
    assert extract_spans(texts[0], collect_by_id(result_df, "hit_spans")[0]) == [
        "What is two, plus TWO"
    ]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = decontaminate(documents(spark, ["a b"]), benchmark(spark, []))
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids", "clean_text") == [
        (2, 0, [], "a b")
    ]
