"""Validate queries on the sample corpus against reference SQL, reference libraries and held-out labels."""

import hashlib
import os
import zlib

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from chartmill.llm import queries
from tests.llm.support import collect_by_id
from tests.support import assert_same_rows, data_dir, read_rows, settings
from tests.test_lost_executors import losing_shuffle_output

DEDUP_QUERIES = [queries.near_duplicate_groups, queries.repeated_passages]


def texts(scale):
    return [
        row["text"]
        for row in sorted(
            read_rows(data_dir(scale), "documents"), key=lambda row: row["doc_id"]
        )
    ]


def run_reference_sql(query, scale):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{data_dir(scale)}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(queries.get_query_sql(query.__name__)).to_arrow_table()


@pytest.mark.parametrize(
    "query", [*DEDUP_QUERIES, queries.benchmark_overlap, queries.nearest_vectors]
)
def test_query_matches_reference_sql(spark, query):
    actual = query(spark, data_dir("sf0.01")).toArrow()
    expected = run_reference_sql(query, "sf0.01")
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", DEDUP_QUERIES)
def test_results_are_correct_after_shuffle_output_loss(spark, query):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf), losing_shuffle_output(
        spark
    ) as affected_stage_ids:
        actual = query(spark, data_dir("sf0.001")).toArrow()
    stages = filter(
        None, map(spark.sparkContext.statusTracker().getStageInfo, affected_stage_ids)
    )
    assert any(stage.currentAttemptId > 0 for stage in stages)
    assert_same_rows(actual, run_reference_sql(query, "sf0.001"))


def held_out_recalls(df, prediction_col, true_labels):
    """Return the per-class recall on the held-out documents."""
    matches_by_label = {}
    for doc_id, held_out, predicted, score in df.select(
        "doc_id", "held_out", prediction_col, "score"
    ).collect():
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= score <= 1
        )
        if held_out and doc_id in true_labels:
            matches_by_label.setdefault(true_labels[doc_id], []).append(
                predicted == true_labels[doc_id]
            )
    return {
        label: sum(matches) / len(matches)
        for label, matches in matches_by_label.items()
    }


@pytest.mark.parametrize(
    "query, prediction, table, column, least",
    [
        (queries.toxicity_scores, "predicted", "labels", "toxic", {0: 0.99, 1: 0.88}),
        (queries.quality_scores, "predicted", "labels", "quality", {0: 0.97, 1: 0.99}),
        (
            queries.predicted_languages,
            "lang_pred",
            "documents",
            "lang",
            dict.fromkeys(["de", "en", "es", "fr"], 0.99),
        ),
    ],
)
def test_held_out_recall_meets_minimum(spark, query, prediction, table, column, least):
    true_labels = {
        row["doc_id"]: row[column] for row in read_rows(data_dir("sf0.1"), table)
    }
    recalls = held_out_recalls(query(spark, data_dir("sf0.1")), prediction, true_labels)
    assert all(
        recalls[label] >= min_recall for label, min_recall in least.items()
    ), recalls


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.quality_scores, queries.predicted_languages],
)
def test_held_out_labels_and_languages_do_not_leak_into_results(spark, tmp_path, query):
    held_out_expr = "crc32(string(doc_id)) % 3 = 1"
    sample_dir = data_dir("sf0.001")
    flipped_label_exprs = (
        f"if({held_out_expr}, 1 - {label}, {label}) AS {label}"
        for label in ("quality", "toxic")
    )
    queries.read_corpus_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", *flipped_label_exprs
    ).write.parquet(f"{tmp_path}/labels.parquet")
    relabelled_df = queries.read_corpus_table(
        spark, sample_dir, "documents"
    ).selectExpr("doc_id", "text", f"if({held_out_expr}, 'xx', lang) AS lang")
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sample_dir))


def test_token_counts_match_sentencepiece(spark):
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    expected = [(len(ids), len(ids) > 4096) for ids in model.encode(texts("sf0.01"))]
    assert (
        collect_by_id(
            queries.document_tokens(spark, data_dir("sf0.01")), "n_tokens", "over_limit"
        )
        == expected
    )


def test_piece_ids_decode_to_original_documents(spark):
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    assert model.decode(
        collect_by_id(
            queries.piece_segmentations(spark, data_dir("sf0.01")), "piece_ids"
        )
    ) == texts("sf0.01")
