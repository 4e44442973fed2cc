"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages except the last return exactly the ``documents`` columns, so any extra input columns are dropped.
Every stage processes texts without truncation, passes nulls through, and returns an empty result for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from chartmill.llm.decontamination import decontaminate
from chartmill.llm.near_duplicates import drop_near_duplicates
from chartmill.llm.pieces import PieceModel, encode_pieces
from chartmill.llm.queries import (
    PIECE_MODEL,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    fit_toxicity_model,
)
from chartmill.llm.runtime import materialise
from chartmill.llm.secret_scan import scan_secrets
from chartmill.llm.toxicity import score_toxicity

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _replace_text(docs: DataFrame, text_col: str, is_changed: Column) -> DataFrame:
    n_chars = when(is_changed, length(text_col)).otherwise(col("n_chars"))
    return docs.withColumns({"text": col(text_col), "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on ``sf_dir``. Rows are not dropped for being empty or duplicated."""
    scored_df = score_toxicity(
        docs.select(DOCUMENT_COLUMNS), fit_toxicity_model(spark, sf_dir)
    )
    return scored_df.where(col("score") < TOXICITY_THRESHOLD).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group. Null and blank texts are not grouped and are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each text. Drop a document only if it had words and all of them were removed."""
    decontaminated_df = decontaminate(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(
        decontaminated_df.where("n_hit = 0 OR n_hit < n_words"),
        "clean_text",
        col("n_hit") > 0,
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text. No rows are dropped."""
    return _replace_text(
        scan_secrets(docs.select(DOCUMENT_COLUMNS)),
        "redacted_text",
        size("secrets") > 0,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its n-best segmentations. No rows are dropped; null and empty texts yield no pieces."""
    return encode_pieces(
        docs.select(DOCUMENT_COLUMNS), PieceModel.load(spark, PIECE_MODEL)
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
