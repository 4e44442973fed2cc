import itertools
import math
import random
import re

import numpy as np
import pytest

from chartmill.llm import near_duplicates, setsketch
from chartmill.llm.arrays import lengths_to_offsets, mix64
from chartmill.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    mark_near_duplicates,
)
from chartmill.session import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words
from tests.support import assert_same_rows


def sketches(*sets, size=250):
    hashes = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return setsketch.sketch(
        hashes, lengths_to_offsets([len(members) for members in sets]), size
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketches(
        range(1, 50_000), range(30_000, 90_000), range(1, 90_000), []
    )
    assert (setsketch.merge(left, right) == union).all() and not empty.any()


def test_sketch_equals_merged_singleton_sketches():
    *singleton_sketches, full_sketch = sketches(
        *([n] for n in range(1, 40)), range(1, 40)
    )
    assert (np.max(singleton_sketches, axis=0) == full_sketch).all()


@pytest.mark.parametrize(
    "left_size, right_size, shared",
    [(700, 700, 600), (300, 1200, 300), (9, 9, 0), (1, 1, 1)],
)
def test_jaccard_estimate_is_close_to_exact_similarity(left_size, right_size, shared):
    start = left_size - shared
    left, right = sketches(
        range(1, left_size + 1), range(start + 1, start + right_size + 1), size=4096
    )
    estimate = setsketch.estimate_jaccard(
        left[None], right[None], np.array([left_size]), np.array([right_size])
    )
    assert estimate[0] == pytest.approx(
        shared / (left_size + right_size - shared), abs=0.02
    )


def brute_force_duplicate_groups(texts):
    word_lists = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (len(shingles), label, label == doc_id)
        for doc_id, (shingles, label) in enumerate(
            zip(shingle_sets, labels, strict=True)
        )
    ]


def mutate_words(rng, words, n_edits):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def make_near_duplicate_corpus():
    """Build a corpus with a near-threshold cluster, a transitive chain, a shared passage and pairs at the threshold."""
    rng = random.Random(0)
    cluster_base, chain, shared_passage, threshold_base = (
        generate_words(rng, count) for count in (120, 400, 60, 104)
    )
    word_lists = [
        mutate_words(rng, cluster_base, rng.randint(0, 6)) for _ in range(150)
    ]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 12)]
    word_lists += [
        shared_passage + generate_words(rng, rng.randint(3, 30)) for _ in range(80)
    ]
    word_lists += [
        threshold_base,
        threshold_base[:79],
        threshold_base[26:],
        [word.upper() for word in threshold_base],
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é 語 🎵\xa0x",
        "two\nwords",
    ]
    rng.shuffle(texts)
    return texts


def collect_duplicate_groups(spark, texts):
    return collect_by_id(
        mark_near_duplicates(documents(spark, texts)),
        "n_shingles",
        "component_id",
        "kept",
    )


def test_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_LINKS_AT_ONCE", 50)
    assert collect_duplicate_groups(
        spark, make_near_duplicate_corpus()
    ) == brute_force_duplicate_groups(make_near_duplicate_corpus())


def test_prefix_filtering_alone_finds_all_similar_pairs(spark):
    texts = list(dict.fromkeys(filter(None, make_near_duplicate_corpus())))
    rule = SimilarityRule()
    nodes_df = near_duplicates.with_kernel_columns(
        documents(spark, texts), rule.shingle_sets, ["text"], "shingles array<bigint>"
    )
    nodes_df = near_duplicates.materialise(
        nodes_df.selectExpr(
            "doc_id AS node",
            "doc_id AS component",
            "size(shingles) AS size",
            "shingles",
        )
    )
    candidates_df = near_duplicates._find_ppjoin_pairs(
        near_duplicates._select_prefix_shingles(nodes_df, rule.percent)
    )
    shingle_sets = {
        row.node: set(row.shingles) for row in nodes_df.where("size > 0").collect()
    }
    expected_pairs = [
        (a, b)
        for a, b in itertools.combinations(sorted(shingle_sets), 2)
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert_same_rows(
        near_duplicates._verified(candidates_df, nodes_df, rule).selectExpr(
            "least(*)", "greatest(*)"
        ),
        expected_pairs,
    )


def test_large_duplicate_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_verify = near_duplicates._verified
    base_words = generate_words(rng, 150)
    texts = [" ".join(mutate_words(rng, base_words, n % 8)) for n in range(1500)]

    def count_and_verify(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    assert (
        sum(
            component_id == 0
            for _, component_id, _ in collect_duplicate_groups(spark, texts)
        )
        > 900
    )
    n_centre_pairs, n_prefix_pairs = pair_counts
    assert n_centre_pairs < 0.01 * math.comb(len(texts), 2) and n_prefix_pairs == 0


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b", 1),
        (7, "A b", 2),
        (7, "A b", 3),
        (7, "other", 4),
        (None, "alone", 5),
        (9, "a b", 6),
        (3, None, 7),
    ]
    docs = create_literal_df(spark, rows, "doc_id bigint, text string, kept int")
    assert_same_rows(
        mark_near_duplicates(docs).select("doc_id", "text", "component_id", "kept"),
        [
            (None, "a b", 7, False),
            (7, "A b", 7, True),
            (7, "A b", 7, True),
            (7, "other", 7, True),
            (None, "alone", None, True),
            (9, "a b", 7, False),
            (3, None, 3, True),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert_same_rows(
        deduplicated_df.drop("kept"),
        [(7, "A b"), (7, "other"), (None, "alone"), (3, None)],
    )
