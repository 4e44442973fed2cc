"""Test the pipeline on a corpus with injected cases. The toxic term and the credential are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from chartmill.llm.pieces import PieceModel, decode_pieces
from chartmill.llm.queries import PIECE_MODEL
from chartmill.session import create_literal_df
from tests.llm.support import generate_words, generate_prose
from tests.support import assert_same_rows, to_sorted_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(0)
CLEAN_TEXTS = [generate_prose(RNG, 12) for _ in range(90)]
TOXIC_TEXTS = [
    f"{generate_prose(RNG, 4)[:-1]} grumbleskunk. {generate_prose(RNG, 4)}"
    for _ in range(30)
]
BENCHMARK_ITEM = " ".join(generate_words(RNG, 25))
# Maps each injected text to its expected output, or None if the document should be dropped.
INJECTED_CASES = {
    CLEAN_TEXTS[0].upper(): None,
    f"{CLEAN_TEXTS[1]} kalo": None,
    BENCHMARK_ITEM: None,
    f"Before it: {BENCHMARK_ITEM}. {CLEAN_TEXTS[2][:200]}": f"Before it: . {CLEAN_TEXTS[2][:200]}",
    "Log in with password = hunter22 today": "Log in with password = [REDACTED] today",
    "": "",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [*CLEAN_TEXTS, *TOXIC_TEXTS, *INJECTED_CASES]
    tables = {
        "documents": (
            [
                (doc_id, text, "xx", "web", len(text))
                for doc_id, text in enumerate(texts)
            ],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [
                (doc_id, int(text in TOXIC_TEXTS))
                for doc_id, text in enumerate(CLEAN_TEXTS + TOXIC_TEXTS)
            ],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(0, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_literal_df(spark, rows, schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_cleans_injected_cases_and_preserves_clean_documents(spark, folder):
    expected_texts = [
        *CLEAN_TEXTS,
        *[None] * len(TOXIC_TEXTS),
        *INJECTED_CASES.values(),
    ]
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, folder), PieceModel.load(spark, PIECE_MODEL)
    )
    assert_same_rows(
        decoded_df.select("doc_id", "decoded_text", "n_chars"),
        [
            (doc_id, text, len(text))
            for doc_id, text in enumerate(expected_texts)
            if text is not None
        ],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, folder, name, stage
):
    duplicate_row = (3, CLEAN_TEXTS[3], None, None, None)
    rows = [
        (None, None, None, None, None),
        (1, "", "xx", "web", 0),
        (2, " ".join(CLEAN_TEXTS * 20), "xx", None, 7),
        duplicate_row,
        duplicate_row,
    ]
    docs = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    extra_columns_df = docs.withColumns(
        dict.fromkeys(
            ["score", "kept", "n_hit", "secrets", "piece_ids", "id"], lit("mine")
        )
    )
    result_df = stage(spark, extra_columns_df, folder)
    if name == "sentencepiece":
        assert to_sorted_tuples(
            result_df, "doc_id", "size(piece_ids) > 0"
        ) == to_sorted_tuples((row[0], bool(row[1])) for row in rows)
    else:
        assert result_df.dtypes == docs.dtypes
        assert_same_rows(result_df, rows[:-1] if name == "near_duplicates" else rows)
    assert stage(spark, extra_columns_df.limit(0), folder).isEmpty()
