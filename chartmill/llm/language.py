"""Nearest-centroid language identification, with several centroids per language.

A text is a unit vector of TF-IDF weights over the hashed character 1- to 3-grams of its words. Each language is
clustered by spherical k-means, so that its scripts, registers and text lengths get separate centroids. A text
is assigned the language of the centroid with the highest cosine similarity, and is rejected if it is further
from that centroid than nearly all training texts of that language.
"""

import dataclasses
import functools
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    create_map,
    lit,
    percentile,
    pmod,
    row_number,
    xxhash64,
)

from chartmill.llm import arrays
from chartmill.llm.columns import sanitise_text
from chartmill.llm.runtime import (
    Fields,
    with_kernel_columns,
    slice_by_bytes,
    map_partitions,
)
from chartmill.llm.words import all_characters, code_points

UNDETERMINED = "und"

_HASH_BITS = 15
_DIMENSIONS = 2**_HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTER_ITERATIONS = 8
_MIN_CLUSTER_SIZE = 8
_SAMPLING_BUCKETS = 2**40


@functools.cache
def _build_word_character_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and combining marks to themselves and the rest to 0."""
    characters = all_characters()
    is_word_char = np.strings.isalpha(characters)
    is_word_char[
        [
            point
            for point in range(0x300, 0x3100)
            if unicodedata.category(chr(point))[0] == "M"
        ]
    ] = True
    return characters.view(np.uint32) * is_word_char


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature indices of each text's distinct n-grams, their counts, and the per-text offsets."""
    codepoints, offsets = code_points(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
    )
    letters = _build_word_character_table()[codepoints]
    is_word_char = letters != 0
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _HASH_BITS, np.diff(offsets)
    )
    keys = []
    hashes = np.ones(len(letters) + 1, np.uint32)
    for shift, in_word in enumerate(
        (is_word_char, is_word_char[:-1] | is_word_char[1:], is_word_char[1:-1])
    ):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] * _HASH_MULTIPLIER + letters[shift:]
        ) * _HASH_MULTIPLIER
        keys.append((row_prefixes[shift:] | hashes >> (32 - _HASH_BITS))[in_word])
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = arrays.run_starts(sorted_keys)
    text_offsets = np.searchsorted(
        sorted_keys[run_starts] >> _HASH_BITS,
        np.arange(len(texts) + 1, dtype=np.uint32),
    )
    return (
        (sorted_keys[run_starts] % _DIMENSIONS).astype(np.int64),
        np.diff(run_starts, append=len(sorted_keys)),
        text_offsets,
    )


@dataclass(frozen=True)
class _Vectors:
    """Sparse unit vectors."""

    dimensions: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, idf: np.ndarray) -> "_Vectors":
        dimensions, counts, offsets = _count_ngrams(texts)
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[dimensions]
        norms = np.sqrt(arrays.list_sums(weights**2, offsets))
        return cls(dimensions, weights / np.repeat(norms, np.diff(offsets)), offsets)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per centroid and one column per vector."""
        return np.stack(
            [
                arrays.list_sums(row[self.dimensions] * self.weights, self.bounds)
                for row in centroids
            ]
        )

    def means(self, assignments: np.ndarray) -> np.ndarray:
        """Return the L2-normalised mean of each non-empty cluster."""
        cluster_ids, assignments = np.unique(assignments, return_inverse=True)
        flat_indices = (
            np.repeat(assignments, np.diff(self.bounds)) * _DIMENSIONS + self.dimensions
        )
        sums = np.bincount(
            flat_indices, self.weights, len(cluster_ids) * _DIMENSIONS
        ).reshape(len(cluster_ids), -1)
        return (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroid ``i`` belongs to ``languages[i]``, and accepts texts up to the cosine distance ``radii[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray

    def identify(self, texts: pa.Array) -> Fields:
        similarities = _Vectors.of(texts, self.idf).cosines(self.centroids)
        has_letters = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        nearest = similarities.argmax(axis=0)
        scores = np.clip(similarities.max(axis=0), 0, 1).astype(float) * has_letters
        languages = np.where(has_letters, self.languages[nearest], UNDETERMINED)
        rejected = (1 - scores > self.radii[nearest]) | ~has_letters
        return {
            "language": np.where(rejected, UNDETERMINED, languages),
            "nearest_language": languages,
            "score": scores,
            "rejected": rejected,
        }


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
    frequencies = np.zeros(_DIMENSIONS, np.int64)
    for batch in batches:
        for (texts,) in slice_by_bytes(batch.columns):
            frequencies += np.bincount(_count_ngrams(texts)[0], minlength=_DIMENSIONS)
    yield {
        "dimension": np.flatnonzero(frequencies),
        "texts": frequencies[frequencies > 0],
    }


def _compute_idf(examples: DataFrame, n_texts: int) -> np.ndarray:
    partial_counts = map_partitions(
        examples.select("text"),
        _count_document_frequencies,
        "dimension int, texts bigint",
    )
    totals = (
        partial_counts.groupBy("dimension").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.bincount(
        totals["dimension"].to_numpy(), totals["texts"].to_numpy(), _DIMENSIONS
    )
    return (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, distinct_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language by hash, and add their ``rank``.

    ``distinct_counts`` holds the approximate number of distinct texts per language. It lets tasks pre-filter
    rows that would not be sampled, so a dominant language shuffles no more data than any other.
    """
    hash_bucket = pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
    fractions = [
        lit(entry)
        for label, count in distinct_counts.items()
        for entry in (label, (2 * limit + 20) / count)
    ]
    candidates = examples.where(
        hash_bucket < create_map(*fractions)[col("label")] * _SAMPLING_BUCKETS
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy(hash_bucket, "text"))
    return candidates.withColumn("rank", rank).where(col("rank") <= limit)


def _vectorise(idf: np.ndarray, texts: pa.Array) -> Fields:
    vectors = _Vectors.of(texts, idf)
    return {
        name: arrays.to_list_array(getattr(vectors, name), vectors.bounds)
        for name in ("dimensions", "weights")
    }


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, centroids_per_language: int
) -> pa.Table:
    """Run k-means on each language's bounded sample in one task, initialised from groups of similar length."""

    def fit_kmeans(table):
        table = table.sort_by("rank")
        dimensions, offsets = arrays.flatten_lists(table["dimensions"].combine_chunks())
        vectors = _Vectors(
            dimensions.to_numpy(),
            table["weights"].combine_chunks().flatten().to_numpy(),
            offsets,
        )
        n_clusters = min(
            centroids_per_language, max(len(table) // _MIN_CLUSTER_SIZE, 1)
        )
        centroids = vectors.means(
            np.argsort(np.argsort(np.diff(offsets), kind="stable"))
            * n_clusters
            // len(table)
        )
        for _ in range(_CLUSTER_ITERATIONS):
            centroids = vectors.means(vectors.cosines(centroids).argmax(axis=0))
        return pa.table(
            {"label": table["label"][: len(centroids)], "centroid": list(centroids)}
        )

    vectors = with_kernel_columns(
        sample,
        functools.partial(_vectorise, idf),
        ["text"],
        "dimensions array<smallint>, weights array<float>",
    )
    clustered = (
        vectors.drop("text")
        .groupBy("label")
        .applyInArrow(fit_kmeans, "label string, centroid array<float>")
    )
    return clustered.toArrow().sort_by("label")


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    centroids_per_language: int = 4,
    max_rows_per_language: int = 1000,
    acceptance_quantile: float = 0.999,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the labels in the ``lang`` column, which may hold at most ``max_languages`` languages.

    The centroids are fitted to a deterministic sample of ``max_rows_per_language`` distinct texts. All rows are
    used for the IDF weights and for each language's radius, the ``acceptance_quantile`` of its texts' distances.

    Rows with a null language or no letters are ignored. If no rows remain, as with empty input, the model
    classifies every text as undetermined.
    """
    labelled = docs.select(col(lang).cast("string"), sanitise_text(text)).toDF(
        "label", "text"
    )
    examples = labelled.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_df = examples.groupBy("label").agg(
        F.count("*"), approx_count_distinct("text")
    )
    label_counts = counts_df.limit(max_languages + 1).collect()
    if len(label_counts) > max_languages:
        raise ValueError(f"{lang} names more than {max_languages} languages")
    if not label_counts:
        zero_centroid = np.zeros((1, _DIMENSIONS), np.float32)
        return LanguageModel(
            zero_centroid[0] + 1, zero_centroid, np.array([UNDETERMINED]), np.zeros(1)
        )

    idf = _compute_idf(examples, sum(n_rows for _, n_rows, _ in label_counts))
    distinct_counts = {label: n_distinct for label, _, n_distinct in label_counts}
    sample = _sample_per_language(examples, distinct_counts, max_rows_per_language)
    centroids = _fit_centroids(sample, idf, centroids_per_language)
    languages = np.array(centroids["label"].to_pylist())
    model = LanguageModel(
        idf,
        np.stack(centroids["centroid"].to_numpy()),
        languages,
        np.ones(len(languages)),
    )

    # Quantise distances to thousandths, so the exact percentile tracks only about a thousand distinct values.
    correct_predictions = identify_language(examples, model).where(
        "nearest_language = label"
    )
    radius = percentile(ceil(1000 * (1 - col("score"))), acceptance_quantile) / 1000
    radii = dict(correct_predictions.groupBy("label").agg(radius).collect())
    return dataclasses.replace(
        model, radii=np.array([radii.get(language, 0.0) for language in languages])
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``nearest_language``, its cosine similarity ``score``, ``rejected`` and ``language``, without a shuffle.

    ``language`` is the nearest language, or 'und' if the text is rejected as too distant.

    Null and empty texts, and texts without letters, get 'und' in both columns and a score of 0; long texts are
    not truncated. Ties go to the first language by name. Rows are classified independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through, including nulls; existing columns
    with an output name are overwritten.
    """
    schema = "language string, nearest_language string, score double, rejected boolean"
    return with_kernel_columns(docs, model.identify, [sanitise_text(text)], schema)
