"""End-to-end queries that run each operator on a corpus directory: ``query(spark, data_dir)`` returns a DataFrame.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``. A third of
the documents, selected by a checksum of the id, is held out: no model is trained on their labels or languages.

Queries that can be expressed in SQL have a companion ``.sql`` file with the equivalent plain DuckDB SQL.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from chartmill.llm import quality
from chartmill.llm.decontamination import decontaminate
from chartmill.llm.language import identify_language, train_language_model
from chartmill.llm.near_duplicates import mark_near_duplicates
from chartmill.llm.pieces import PieceModel, encode_pieces
from chartmill.llm.repeated_spans import remove_repeated_spans
from chartmill.llm.runtime import materialise
from chartmill.llm.token_counts import TokenCounter, count_tokens
from chartmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from chartmill.llm.vector_search import (
    build_approximation_file,
    to_fixed_point,
    search_top_k,
)

PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4096


def get_query_sql(name: str) -> str:
    """Return the DuckDB SQL for the named query."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_training_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, name).where(~_is_held_out())


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in the training split."""
    return train_toxicity(
        _read_document_texts(spark, data_dir),
        _read_training_rows(spark, data_dir, "labels"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic sentences."""
    scored = score_toxicity(
        _read_document_texts(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "toxic_sentences",
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four SentencePiece segmentations and whether its ids decode back to its text."""
    encoded = encode_pieces(
        _read_document_texts(spark, data_dir), PieceModel.load(spark, PIECE_MODEL)
    )
    return encoded.drop("text").withColumn("n_pieces", size("piece_ids").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return mark_near_duplicates(_read_document_texts(spark, data_dir)).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest known language and flag matches too distant to be reliable."""
    model = train_language_model(_read_training_rows(spark, data_dir, "documents"))
    return identify_language(_read_document_texts(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        "score",
        "rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans seen earlier in the corpus and return word counts and a hash of the remaining text."""
    normalised_text = trim(regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    return remove_repeated_spans(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    token_counts = count_tokens(
        _read_document_texts(spark, data_dir), TokenCounter.load(spark, PIECE_MODEL)
    )
    return token_counts.drop("text").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and a summary of the matched items."""
    return decontaminate(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, with vectors quantised to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", 256).alias("embedding")
    )
    return search_top_k(
        build_approximation_file(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its probability of being preferred to one at the quality threshold."""
    texts = _read_document_texts(spark, data_dir)
    labels = _read_training_rows(spark, data_dir, "labels")
    ranker = quality.train_ranker(texts, quality.preferences_from_labels(labels))
    ranked = materialise(quality.rank_documents(texts, ranker).drop("text"))
    return quality.threshold_by_quantile(
        ranked, quality.estimate_reject_share(ranked, labels)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
        "strength",
    )
