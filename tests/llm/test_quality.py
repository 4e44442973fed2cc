"""Test quality ranking and thresholding. The noise in these texts is synthetic."""

import random

import pytest

from chartmill.llm import quality
from chartmill.session import create_literal_df
from tests.llm.support import collect_by_id, documents, generate_prose
from tests.support import to_sorted_tuples


def generate_noisy_text(rng, noise_rate):
    return " ".join(
        f"{word}###" if rng.random() < noise_rate else word
        for word in generate_prose(rng, 20).split()
    )


def make_preferences_df(spark, pairs):
    return create_literal_df(spark, pairs, "winner bigint, loser bigint")


def strengths(spark, values):
    return create_literal_df(
        spark, enumerate(map(float, values)), "doc_id bigint, strength double"
    )


def test_ranker_trained_on_adjacent_noise_rates_orders_unseen_texts(spark):
    rng = random.Random(0)
    noise_rates = [0.0, 0.2, 0.5, 0.9]
    train_df = documents(
        spark, [generate_noisy_text(rng, noise_rate) for noise_rate in noise_rates * 30]
    )
    pairs = [(n, n + 1) for n in range(120) if n % 4 < 3] + [
        (None, 1),
        (0, 0),
        (999, 1),
        (0, 1),
    ]
    ranker = quality.train_ranker(train_df, make_preferences_df(spark, pairs))
    test_df = documents(
        spark,
        [*(generate_noisy_text(rng, noise_rate) for noise_rate in noise_rates), " "],
    )
    predicted_strengths = collect_by_id(
        quality.rank_documents(test_df, ranker), "strength"
    )
    assert predicted_strengths == sorted(set(predicted_strengths), reverse=True)


def test_preference_pairs_scale_linearly_and_cover_all_sampled_documents(spark):
    rows = [
        *((doc_id, int(doc_id >= 10)) for doc_id in range(500)),
        (None, 1),
        (600, None),
        (601, 0),
        (601, 1),
    ]
    labels_df = create_literal_df(spark, rows, "doc_id bigint, quality int")
    pairs = to_sorted_tuples(
        quality.preferences_from_labels(labels_df, max_rows_per_label=50, turns=3)
    )
    winners, losers = map(set, zip(*pairs, strict=True))
    assert len(set(pairs)) == 150 and losers == set(range(10))
    assert len(winners) == 50 and winners <= set(range(10, 500))
    assert quality.preferences_from_labels(labels_df.where("quality = 1")).isEmpty()


@pytest.mark.parametrize(
    "share, rejected", [(0, 1), (0.2, 2), (0.3, 2), (0.5, 6), (0.8, 8), (1, 10)]
)
def test_quantile_threshold_rejects_target_fraction_without_splitting_ties(
    spark, share, rejected
):
    ranked_df = strengths(spark, [-128, -3, 1, 1, 1, 1, 2, 5, 6, 128])
    results = collect_by_id(
        quality.threshold_by_quantile(ranked_df, share), "accepted", "score"
    )
    assert [accepted for accepted, _ in results] == [n >= rejected for n in range(10)]
    assert all(
        accepted == (score >= 0.5) and 0 <= score <= 1 for accepted, score in results
    )


def test_reject_share_is_estimated_from_labels_and_includes_unlabelled_rows(spark):
    ranked_df = strengths(spark, [-9, -8, -7, -6, 4, 5, 6, 7])
    labels_df = create_literal_df(
        spark, [(0, 0), (5, 1), (6, 1), (7, 1)], "doc_id bigint, quality int"
    )
    assert quality.estimate_reject_share(ranked_df, labels_df) == 0.5
    assert quality.estimate_reject_share(ranked_df, labels_df.limit(0)) == 0


def test_accepts_all_non_blank_texts_when_preferences_are_empty(spark):
    docs = documents(spark, ["a", "b ###", None])
    ranked_df = quality.rank_documents(
        docs, quality.train_ranker(docs, make_preferences_df(spark, []))
    )
    assert collect_by_id(quality.threshold_by_quantile(ranked_df, 0.1), "accepted") == [
        True,
        True,
        False,
    ]
