import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from chartmill.llm import repeated_spans
from chartmill.llm.buckets import build_records
from chartmill.llm.repeated_spans import remove_repeated_spans
from chartmill.llm.runtime import materialise
from chartmill.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    extract_spans,
    documents,
    generate_words,
)
from tests.support import assert_same_rows, settings, to_sorted_tuples


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_span_dedup(texts, ngram_size):
    seen_ngrams = set()
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - ngram_size + 1):
            if (ngram := tuple(words[start : start + ngram_size])) in seen_ngrams:
                removed_positions.update(range(start, start + ngram_size))
            seen_ngrams.add(ngram)
        yield len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_matches_reference(spark, texts, ngram_size):
    results = collect_by_id(
        remove_repeated_spans(documents(spark, texts), ngram_size),
        "n_words",
        "n_removed",
        "kept_text",
    )
    assert [(*counts, words_of(kept_text)) for *counts, kept_text in results] == list(
        reference_span_dedup(texts, ngram_size)
    )


def test_deduplicates_shared_overlapping_periodic_and_long_passages(spark):
    rng = random.Random(0)
    source_words = generate_words(rng, 300)
    long_passage = generate_words(rng, 10_000)
    word_lists = [
        long_passage,
        ["new", *long_passage[7:9000], "end"],
        ["a"] * 5000,
        ["a", "b"] * 30,
        source_words[:19],
        source_words[:19],
    ]
    for _ in range(80):
        start = rng.randrange(280)
        word_lists.append(
            generate_words(rng, rng.randint(0, 9))
            + source_words[start : start + rng.randint(15, 70)] * rng.randint(1, 2)
        )
    assert_matches_reference(
        spark,
        [
            *(rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists),
            *EDGE_CASE_TEXTS,
        ],
        20,
    )


@pytest.mark.parametrize("width", [1, 7])
def test_highly_branching_graph_matches_reference(spark, width):
    rng = random.Random(width)
    assert_matches_reference(
        spark,
        [" ".join(rng.choices("aAé", k=rng.randint(0, 60))) for _ in range(40)],
        width,
    )


def test_repeated_passage_is_compacted_into_paths_split_at_branches(spark):
    words = [f"w{n}" for n in range(100)]
    rows = enumerate(map(" ".join, [words, words, [*words[:50], "elsewhere"]]))
    edges_df = repeated_spans._find_repeated_edges(
        create_literal_df(spark, rows, "passage bigint, text string"), 20
    )
    assert to_sorted_tuples(repeated_spans._nonbranching_paths(edges_df), "edges") == [
        (31,),
        (50,),
    ]


def test_path_that_fails_source_verification_removes_nothing(spark, monkeypatch):
    compact_paths = repeated_spans._nonbranching_paths
    monkeypatch.setattr(
        repeated_spans,
        "_nonbranching_paths",
        lambda edges: compact_paths(edges).withColumn("edges", col("edges") + 1),
    )
    docs = documents(spark, ["a b c", "a b d", "c a d b a c b d a"])
    assert collect_by_id(remove_repeated_spans(docs, 2), "n_removed")[:2] == [0, 0]


def test_reports_removed_spans_and_preserves_layout_of_remaining_text(spark):
    texts = ["a b c", "🎵 é\n\na  b\tc\n\nend a b c"]
    _, (spans, kept_text) = collect_by_id(
        remove_repeated_spans(documents(spark, texts), 3), "removed_spans", "kept_text"
    )
    assert (
        extract_spans(texts[1], spans) == ["a  b\tc", "a b c"]
        and kept_text == "🎵 é\n\nend "
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a b c"),
        (5, "a b"),
        (5, "a b"),
        (-1, "b c"),
        (8, "x y 1"),
        (8, "x y 2"),
    ]
    cleaned_df = remove_repeated_spans(
        create_literal_df(spark, rows, "doc_id bigint, text string"), 2
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "n_removed"),
        [(None, 3), (5, 0), (5, 0), (-1, 0), (8, 0), (8, 2)],
    )


def test_long_repeat_yields_few_segments_that_merge_into_one_path(spark):
    text = " ".join(f"w{n}" for n in range(4000))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        passages_df = create_literal_df(
            spark, enumerate([text, text]), "passage bigint, text string"
        )
        segments_df = materialise(repeated_spans._find_repeated_edges(passages_df, 20))
    assert 1 < segments_df.count() <= 16
    assert to_sorted_tuples(
        repeated_spans._nonbranching_paths(segments_df), "edges"
    ) == [(3981,)]


def test_hot_minimiser_or_edge_key_does_not_skew_buckets():
    hot_keys = np.full(1000, -1)
    positions = np.arange(1000)
    runs, keys = repeated_spans._key_by_minimiser(
        build_records(
            repeated_spans._RUN_DTYPE, {"minimiser": hot_keys, "doc": positions}
        )
    )
    assert runs["repeated"].all() and len(set(keys)) == 1000 and -1 in keys
    probes, keys = repeated_spans._key_probes_by_edge(
        build_records(
            repeated_spans._PROBE_DTYPE, {"edge": hot_keys, "site": positions}
        )
    )
    assert len(set(keys)) == len(repeated_spans._match_probes(probes)["site"]) == 1000
