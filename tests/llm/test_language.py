import random

import pytest

from chartmill.llm.language import identify_language, train_language_model
from chartmill.session import create_literal_df
from tests.llm.support import collect_by_id, documents, generate_prose

# Two synthetic languages; the second is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ka lo mi nu pe ra"),
    ("bb", "str sch ung eit ach"),
    ("bb", "стр ш унг еит ах"),
]


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_prose(rng, rng.randint(1, 8), syllables=syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for _ in range(60)
    ]
    unusable_rows = [(None, "qqq www"), ("cc", None), ("cc", "123"), *[rows[0]] * 300]
    return train_language_model(
        make_labelled_df(spark, rows + unusable_rows), max_rows_per_language=100
    )


def test_identifies_language_of_unseen_texts_in_either_script(spark, model):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 5, syllables=syllables)
        for _, syllables in LANGUAGE_SYLLABLES * 10
    ]
    results = collect_by_id(
        identify_language(documents(spark, texts), model),
        "language",
        "rejected",
        "score",
    )
    assert [result[:2] for result in results] == [
        (lang, False) for lang, _ in LANGUAGE_SYLLABLES * 10
    ]
    assert all(0.75 < score <= 1 for *_, score in results)
    assert (
        set(model.languages) == {"aa", "bb"} and list(model.languages).count("bb") > 1
    )


def test_rejects_unknown_language_but_reports_nearest_language(spark, model):
    docs = documents(spark, ["これは別の言語です", "quixotic jumpy fox vexed by a ka"])
    results = collect_by_id(
        identify_language(docs, model), "language", "nearest_language", "rejected"
    )
    assert all(
        language == "und" and nearest in ("aa", "bb") and rejected
        for language, nearest, rejected in results
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, [None, "", "12 + 3 🎵", "\u0301", "Ⅷ ²"])
    assert (
        collect_by_id(
            identify_language(docs, model), "language", "nearest_language", "score"
        )
        == [("und", "und", 0)] * 5
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(2)
    text = f"{generate_prose(rng, 10, syllables=LANGUAGE_SYLLABLES[0][1])} {generate_prose(rng, 3000, syllables=LANGUAGE_SYLLABLES[1][1])}"
    assert collect_by_id(
        identify_language(documents(spark, [text]), model), "nearest_language"
    ) == ["bb"]


def test_training_handles_empty_input_and_rejects_too_many_languages(spark):
    model = train_language_model(make_labelled_df(spark, []))
    assert collect_by_id(
        identify_language(documents(spark, ["kalo"]), model), "language", "score"
    ) == [("und", 0)]
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            make_labelled_df(spark, [("aa", "a"), ("bb", "b")]), max_languages=1
        )
