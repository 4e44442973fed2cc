"""Bounded, deterministic samples of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from chartmill.llm.columns import sanitise_text
from chartmill.llm.runtime import materialise


def clean_binary_labels(labels: DataFrame, doc_id: str, label: str) -> DataFrame:
    """Return one row of ``id`` and ``label`` (0 or 1) per document, dropping null, invalid and conflicting labels."""
    typed_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("int").alias("label")
    )
    mean_labels = (
        typed_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    return mean_labels.where("label IN (0, 1)").withColumn(
        "label", col("label").cast("int")
    )


def sample_ids_per_label(labels: DataFrame, limit: int) -> list[list]:
    """Sample up to ``limit`` ids for each of labels 0 and 1, in hash order. The limit also caps each task's output."""
    materialised = materialise(labels)
    ordered_dfs = (
        materialised.where(col("label") == label).orderBy(xxhash64("id"), "id")
        for label in (0, 1)
    )
    return [[row.id for row in df.limit(limit).collect()] for df in ordered_dfs]


def join_sample_texts(
    docs: DataFrame, sample: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Join ``text`` by ``id`` onto a sample small enough to broadcast, taking the minimum text for duplicate ids."""
    texts = docs.select(col(doc_id).alias("id"), sanitise_text(text).alias("text"))
    return (
        texts.join(broadcast(sample), "id")
        .groupBy(*sample.columns)
        .agg(F.min("text").alias("text"))
    )
