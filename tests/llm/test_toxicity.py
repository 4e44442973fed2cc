"""Tests for toxicity training and scoring. All insults are synthetic."""

import random
import string

import pytest

from chartmill.llm.toxicity import score_toxicity, train_toxicity
from chartmill.session import create_literal_df
from tests.llm.support import collect_by_id, extract_spans, documents, generate_prose

INSULTS = ["grumbleskunk", "Zorgfool", "blërgh"]


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


def corpus(seed, count):
    rng = random.Random(seed)
    labels = [int(n % 4 == 0) for n in range(count)]
    target_sentences = [
        f"{generate_prose(rng, 1)[:-1]} {rng.choice(INSULTS) if label else 'lomi'}!"
        for label in labels
    ]
    return (
        [
            f"{generate_prose(rng, rng.randint(1, 9))} {sentence} {generate_prose(rng, 3)}"
            for sentence in target_sentences
        ],
        labels,
        target_sentences,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels, _ = corpus(1, 200)
    return train_toxicity(
        documents(spark, texts), make_labels_df(spark, enumerate(labels))
    )


def test_model_trained_on_document_labels_finds_toxic_sentences_in_unseen_texts(
    spark, model
):
    texts, labels, target_sentences = corpus(2, 60)
    results = collect_by_id(
        score_toxicity(documents(spark, texts), model), "score", "toxic_sentences"
    )
    assert [int(score >= 0.7) for score, _ in results] == labels
    flagged_sentences = [
        extract_spans(text, spans)
        for text, (_, spans) in zip(texts, results, strict=True)
    ]
    assert flagged_sentences == [
        [f"{sentence} "] * label
        for sentence, label in zip(target_sentences, labels, strict=True)
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    text = "🎵 Kalo mi.\nYou ZORGFOOL? Nupe 3.5 ra"
    ((score, spans),) = collect_by_id(
        score_toxicity(documents(spark, [text]), model, sentence_threshold=0),
        "score",
        "toxic_sentences",
    )
    assert extract_spans(text, spans) == [
        "🎵 Kalo mi.\n",
        "You ZORGFOOL? ",
        "Nupe 3.5 ra",
    ]
    first, second, third = (1 - span["score"] for span in spans)
    assert score == pytest.approx(1 - first * second * third)


def test_detects_insult_at_end_of_long_text_without_flagging_clean_long_text(
    spark, model
):
    long_text = generate_prose(random.Random(3), 2000)
    clean_score, toxic_score = collect_by_id(
        score_toxicity(
            documents(spark, [long_text, f"{long_text} You grumbleskunk."]), model
        ),
        "score",
    )
    assert clean_score < 0.7 <= toxic_score


def test_training_is_independent_of_partitioning_and_ignores_invalid_labels(
    spark, model
):
    texts, labels, _ = corpus(1, 200)
    invalid_labels = [
        (None, 1),
        (200, None),
        (201, 1),
        (201, 0),
        (202, 1),
        (999, 1),
        (0, 1),
    ]
    docs_df = documents(spark, [*texts, "nupe", "rasi", None], partitions=7)
    retrained_model = train_toxicity(
        docs_df, make_labels_df(spark, [*enumerate(labels), *invalid_labels])
    )
    assert (
        retrained_model.cues.tolist() == model.cues.tolist()
        and retrained_model.weights == pytest.approx(model.weights)
    )


def test_model_is_accurate_with_small_sample_limits(spark):
    texts, labels, _ = corpus(1, 200)
    docs_df = documents(spark, texts)
    model = train_toxicity(
        docs_df,
        make_labels_df(spark, enumerate(labels)),
        max_rows_per_label=45,
        max_bytes_per_label=18_000,
    )
    assert [
        int(score >= 0.7)
        for score in collect_by_id(score_toxicity(docs_df, model), "score")
    ] == labels


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(4)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(1100)]
    texts = [
        f"{generate_prose(rng, 1)[:-1]} {word}!"
        for word in insults * 4 + ["lomi"] * 9000
    ]
    labels_df = make_labels_df(
        spark, ((n, int(n < 4 * len(insults))) for n in range(len(texts)))
    )
    model = train_toxicity(documents(spark, texts), labels_df)
    unseen_df = documents(
        spark, [f"{generate_prose(rng, 2)} Kalo {word}!" for word in [*insults, "lomi"]]
    )
    assert [
        score >= 0.7
        for score in collect_by_id(score_toxicity(unseen_df, model), "score")
    ] == [True] * len(insults) + [False]


@pytest.mark.parametrize(
    "bounds",
    [{}, {"max_bytes_per_label": 100_000}],
    ids=["all fit", "copies exceed the bytes"],
)
def test_near_duplicates_of_long_toxic_text_cause_no_false_negatives_or_positives(
    spark, bounds
):
    rng = random.Random(5)
    prose_options = {"syllables": "bra dek fil gon hus jat kre lum"}
    long_text = generate_prose(rng, 150, **prose_options)
    near_duplicates = [
        f"{long_text} You grumbleskunk. Posted {n} times." for n in range(300)
    ]
    texts, labels, _ = corpus(1, 200)
    labels_df = make_labels_df(spark, enumerate(labels + [1] * len(near_duplicates)))
    model = train_toxicity(
        documents(spark, texts + near_duplicates), labels_df, **bounds
    )
    unseen_texts, expected, _ = corpus(2, 60)
    scores = collect_by_id(
        score_toxicity(
            documents(
                spark,
                [*unseen_texts, long_text, generate_prose(rng, 150, **prose_options)],
            ),
            model,
        ),
        "score",
    )
    assert [int(score >= 0.7) for score in scores] == [*expected, 0, 0]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(0, 1)]], ids=["none", "only clean", "only toxic"]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, ["Kalo mi.", None])
    assert collect_by_id(
        score_toxicity(docs_df, train_toxicity(docs_df, make_labels_df(spark, labels))),
        "score",
    ) == [0, 0]


def test_collecting_sample_in_batches_does_not_change_model(spark, monkeypatch):
    # "blorf" is a synthetic insult.
    docs_df = documents(
        spark,
        [
            f"note {n} of w{n % 7}. " + ("you blorf" if n % 3 == 0 else "be well")
            for n in range(90)
        ],
    )
    labels_df = docs_df.selectExpr("doc_id", "int(contains(text, 'blorf')) AS toxic")
    baseline_model = train_toxicity(docs_df, labels_df)
    original_to_arrow = type(docs_df).toArrow
    batch_sizes = []

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "cued" in df.columns:
            batch_sizes.append(len(table))
        return table

    monkeypatch.setattr(type(docs_df), "toArrow", to_arrow_spy)
    monkeypatch.setattr("chartmill.llm.toxicity._RANKS_AT_ONCE", 25, raising=False)
    model = train_toxicity(docs_df, labels_df)
    assert max(batch_sizes) <= 25 and sum(batch_sizes) == 90
    assert (
        len(model.cues)
        and model.bias == baseline_model.bias
        and model.weights.tolist() == baseline_model.weights.tolist()
    )
