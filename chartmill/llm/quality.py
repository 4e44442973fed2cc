"""Document quality scoring from pairwise preferences, using the Bradley-Terry model.

A text's ``strength`` is a linear function of language-independent features: character class frequencies and
transitions, word and line lengths, and repetition. The probability that one text is preferred to another is the
sigmoid of their strength difference, so the weights are fitted by logistic regression on pairwise feature
differences. Strengths are only relative. The acceptance threshold is a strength quantile over the whole corpus.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, exp, explode, xxhash64, zip_with

from chartmill.llm import arrays
from chartmill.llm.columns import sanitise_text
from chartmill.llm.runtime import Fields, with_kernel_columns, materialise
from chartmill.llm.sampling import (
    clean_binary_labels,
    sample_ids_per_label,
    join_sample_texts,
)
from chartmill.llm.words import Words, all_characters, code_points, sequence_hashes
from chartmill.session import create_literal_df

_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _SPACE, _LINE_BREAK, _PUNCTUATION = _CLASSES = (
    range(7)
)

# Strengths are quantised and clipped, so their exact histogram has at most 65,537 rows.
_QUANTISATION_STEP = 2**-8
_CLIP_LIMIT = 128.0
_NEWTON_STEPS = 25


@functools.cache
def _build_character_class_table() -> np.ndarray:
    characters = all_characters()
    predicates = {
        _CAPITAL: np.strings.isupper,
        _LETTER: np.strings.isalpha,
        _DIGIT: np.strings.isdigit,
    }
    classes = np.select(
        [predicate(characters) for predicate in predicates.values()],
        list(predicates),
        _SYMBOL,
    ).astype(np.uint8)
    classes[np.strings.isspace(characters)] = _SPACE
    classes[ord("\n")] = _LINE_BREAK
    classes[[*map(ord, ".,;:?'\"()-’。、，")]] = _PUNCTUATION
    return classes


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, roughly in [0, 1]. The first feature is 0 only for texts without words."""
    codepoints, offsets = code_points(texts)
    classes = _build_character_class_table()[codepoints]
    n_classes = len(_CLASSES)
    prev_classes = np.append(np.uint8(_LINE_BREAK), classes)
    prev_classes[offsets] = _LINE_BREAK
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_classes**2, np.diff(offsets)
    ) + (prev_classes[:-1] * n_classes + classes)
    transition_counts = np.bincount(
        bin_indices, minlength=len(texts) * n_classes**2
    ).reshape(-1, n_classes, n_classes)
    transition_freqs = (
        transition_counts / np.maximum(np.diff(offsets), 1)[:, None, None]
    )

    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    lengths = words.ends - words.starts
    repeats_previous = np.append(
        np.append(False, hashes[1:] == hashes[:-1])[: len(words)], False
    )
    repeats_previous[words.bounds] = False
    distinct_counts = np.diff(arrays.deduplicate_lists(hashes, words.bounds)[1])
    trigram_counts = np.maximum(words.counts - 2, 0)
    _, distinct_trigram_offsets = arrays.deduplicate_lists(
        sequence_hashes(hashes, 3)[words.window_starts(3)],
        arrays.lengths_to_offsets(trigram_counts),
    )
    word_stats = [
        *(
            arrays.list_sums(mask, words.bounds)
            for mask in (lengths <= 3, lengths >= 16, repeats_previous[:-1])
        ),
        arrays.list_sums(np.minimum(lengths, 20), words.bounds) / 10,
        words.counts - distinct_counts,
        trigram_counts - np.diff(distinct_trigram_offsets),
    ]
    return np.column_stack(
        [
            np.tanh(np.log1p(words.counts) / 4),
            np.column_stack(word_stats) / np.maximum(words.counts, 1)[:, None],
            np.sqrt(transition_freqs.sum(axis=1)),
            np.sqrt(transition_freqs.reshape(len(texts), -1)),
        ]
    )


def _extract_feature_lists(texts: pa.Array) -> Fields:
    return {"features": list(extract_text_features(texts))}


@dataclass(frozen=True)
class Ranker:
    """Linear Bradley-Terry ranker. ``weights`` is None if there were no training pairs."""

    weights: np.ndarray | None

    def strengths(self, texts: pa.Array) -> Fields:
        features = extract_text_features(texts)
        strengths = (
            np.zeros(len(texts))
            if self.weights is None
            else (features * self.weights).sum(axis=1)
        )
        quantised = np.clip(
            np.round(strengths / _QUANTISATION_STEP) * _QUANTISATION_STEP,
            _QUANTISATION_STEP - _CLIP_LIMIT,
            _CLIP_LIMIT,
        )
        return {"strength": np.where(features[:, 0] > 0, quantised, -_CLIP_LIMIT)}


def preferences_from_labels(
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    label: str = "quality",
    max_rows_per_label: int = 8000,
    turns: int = 4,
) -> DataFrame:
    """Build ``winner`` (label 1) and ``loser`` (label 0) pairs from up to ``max_rows_per_label`` ids per label.

    The two samples are paired at ``turns`` cyclic shifts, so every sampled document is in at least ``turns``
    pairs and the pair count stays linear. Null ids and null or conflicting labels are excluded.
    """
    losers, winners = sample_ids_per_label(
        clean_binary_labels(labels, doc_id, label), max_rows_per_label
    )
    indices = range(max(len(losers), len(winners)) if losers and winners else 0)
    pairs = [
        (winners[i % len(winners)], losers[(i + shift) % len(losers)])
        for shift in range(turns)
        for i in indices
    ]
    id_type = labels.select(doc_id).dtypes[0][1]
    return create_literal_df(
        labels.sparkSession, pairs, f"winner {id_type}, loser {id_type}"
    )


def _fit_pairwise_logistic(feature_diffs: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularised logistic regression to winner-minus-loser feature differences using Newton's method."""
    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(_NEWTON_STEPS):
        residuals = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        hessian = feature_diffs.T * (
            residuals * (1 - residuals)
        ) @ feature_diffs + ridge * np.eye(len(weights))
        weights += np.linalg.solve(hessian, residuals @ feature_diffs - ridge * weights)
    return weights


def train_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_pairs: int = 40_000,
    ridge: float = 0.03,
) -> Ranker:
    """Train a ranker on ``preferences``, a DataFrame of ``winner`` and ``loser`` document ids.

    Training uses a deterministic sample of at most ``max_pairs`` distinct pairs. Pairs with a null or unknown id
    are ignored, and contradictory pairs cancel out. With no pairs (e.g. empty input), all texts with words tie.
    """
    distinct_pairs = (
        preferences.select("winner", "loser").where("winner <> loser").distinct()
    )
    pairs = materialise(
        distinct_pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(
            max_pairs
        )
    )
    sample_ids = pairs.select(explode(array("winner", "loser")).alias("id")).distinct()
    texts = join_sample_texts(docs, sample_ids, doc_id, text)
    features = materialise(
        with_kernel_columns(
            texts, _extract_feature_lists, ["text"], "features array<double>"
        ).drop("text")
    )
    for side in ("winner", "loser"):
        pairs = pairs.join(features.toDF(side, f"{side}_features"), side)
    diff_col = zip_with(
        "winner_features", "loser_features", lambda winner, loser: winner - loser
    )
    table = pairs.select("winner", "loser", diff_col.alias("gap")).toArrow()
    feature_diffs = table.sort_by([("winner", "ascending"), ("loser", "ascending")])[
        "gap"
    ].to_numpy()
    return Ranker(
        _fit_pairwise_logistic(np.stack(feature_diffs), ridge)
        if len(feature_diffs)
        else None
    )


def rank_documents(docs: DataFrame, ranker: Ranker, *, text: str = "text") -> DataFrame:
    """Add a ``strength`` column without a shuffle.

    Null and blank texts rank lowest, and long texts are not truncated. Rows are scored independently, so
    duplicate rows are kept and tie. Empty input gives empty output. Other columns pass through unchanged,
    including nulls; an existing ``strength`` column is overwritten.
    """
    return with_kernel_columns(
        docs, ranker.strengths, [sanitise_text(text)], "strength double"
    )


def strength_quantile(ranked: DataFrame, quantile: float) -> float:
    """Return the threshold closest to ``quantile`` that ties allow, as the midpoint of two adjacent strengths.

    Texts without words always fall below the threshold. Returns 0 for empty input.
    """
    histogram = ranked.groupBy("strength").count().toArrow().sort_by("strength")
    strengths, counts = (column.to_numpy() for column in histogram.columns)
    has_words = strengths > -_CLIP_LIMIT
    if not has_words.any():
        return 0.0
    cumulative_counts = counts[~has_words].sum() + arrays.lengths_to_offsets(
        counts[has_words]
    )
    padded_strengths = np.concatenate(
        [[strengths[has_words][0] - 1], strengths[has_words], [strengths[-1] + 1]]
    )
    split_index = np.abs(cumulative_counts - quantile * counts.sum()).argmin()
    return float(padded_strengths[split_index : split_index + 2].mean())


def estimate_reject_share(
    ranked: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    label: str = "quality",
) -> float:
    """Estimate the corpus fraction to reject so that as many labelled texts are rejected as have label 0.

    Labels of texts without words are ignored, since those are always rejected. Returns 0 if there are no labels.
    """
    strengths = ranked.select(col(doc_id).alias("id"), "strength")
    labelled = materialise(
        strengths.where(col("strength") > -_CLIP_LIMIT).join(
            clean_binary_labels(labels, doc_id, label), "id"
        )
    )
    negative_fraction = labelled.agg(avg(1 - col("label"))).first()[0]
    if not negative_fraction:
        return 0.0
    below_threshold = col("strength") < strength_quantile(labelled, negative_fraction)
    return strengths.agg(avg(below_threshold.cast("int"))).first()[0]


def threshold_by_quantile(ranked: DataFrame, reject_share: float) -> DataFrame:
    """Add ``score`` and ``accepted``, rejecting roughly the bottom ``reject_share`` of rows by strength.

    The score is the probability of being preferred to a text at the threshold, so scores >= 0.5 are accepted.
    Tied rows get the same decision. Existing columns with these names are overwritten. Scans the input twice.
    """
    margin = col("strength") - strength_quantile(ranked, reject_share)
    return ranked.withColumns(
        {"score": 1 / (1 + exp(-margin)), "accepted": margin >= 0}
    )
