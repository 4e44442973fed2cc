"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A sentence gets a logistic score from its words and word stems, and a document gets the noisy-or of its
sentence scores, ``1 - prod(1 - score)``. The weights are fitted to document labels alone. A clean label applies
to every sentence, while one sentence is enough to explain a toxic label, so the sentence scores learn to
localise the toxic content (Viola et al., Multiple Instance Boosting for Object Detection).
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    octet_length,
)

from chartmill.llm import arrays, setsketch
from chartmill.llm.columns import sanitise_text
from chartmill.llm.near_duplicates import SimilarityRule
from chartmill.llm.runtime import (
    Fields,
    with_kernel_columns,
    rebatch_into_tables,
    map_slices,
    release_memory,
    materialise,
)
from chartmill.llm.sampling import (
    clean_binary_labels,
    sample_ids_per_label,
    join_sample_texts,
)
from chartmill.llm.words import (
    LOWER_ALPHANUMERIC,
    NOT_SPACE,
    Words,
    texts_from_utf8,
    utf8_bytes,
)
from chartmill.session import create_literal_df

_SENTENCE_TERMINATORS = bytes(byte in b".!?" for byte in range(256))
_STEM_BYTES = (4, 5, 6, 7, 8)
_NO_TERM = 0

# Assumed fraction of mislabelled documents, so that no single document can force a cue in or out of the model.
_LABEL_NOISE_RATE = 0.02
# A term that is independent of the labels reaches this log-likelihood ratio about once in 100,000.
_STRONG_EVIDENCE_THRESHOLD = 9.0
_START_BIAS, _LEAST_BIAS = -6.0, -12.0
_TRAINING_STEPS = 300
_BAGS_PER_BATCH = 512
_RANKS_AT_ONCE = 2048


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split after newlines and after whitespace following a terminator. Return the sentences and per-text offsets."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = np.frombuffer(data, np.uint8) == ord("\n")
    is_boundary[2:] |= (
        np.frombuffer(data.translate(_SENTENCE_TERMINATORS), bool)[:-1]
        & ~np.frombuffer(data.translate(NOT_SPACE), bool)[1:]
    )
    is_boundary[text_offsets] = True
    sentence_offsets = np.flatnonzero(is_boundary)
    return texts_from_utf8(data, sentence_offsets), np.searchsorted(
        sentence_offsets, text_offsets
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return integer term ids for every lower-cased word and its shorter stems, along with per-text offsets."""
    words = Words.of(pc.utf8_lower(texts), LOWER_ALPHANUMERIC)
    lengths = words.ends - words.starts
    prefixes = words.read(words.starts, lengths)
    stems = [
        np.where(lengths > size, prefixes & np.uint64(256**size - 1), _NO_TERM)
        for size in _STEM_BYTES
    ]
    terms = np.column_stack([words.hashes(), *stems])
    return terms.ravel().view(np.int64), words.bounds * terms.shape[1]


def _match_cues(sentences: pa.Array, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (sentence, cue) matches as two parallel index arrays."""
    terms, offsets = _extract_terms(sentences)
    cue_indices = pc.index_in(terms, pa.array(cues))
    sentence_indices = (
        np.searchsorted(
            offsets,
            pc.indices_nonzero(cue_indices.is_valid()).to_numpy().view(np.int64),
            "right",
        )
        - 1
    )
    pairs = np.sort(sentence_indices * len(cues) + cue_indices.drop_null().to_numpy())
    return np.divmod(pairs[arrays.run_starts(pairs)], max(len(cues), 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's toxicity log-odds are ``bias`` plus the ``weights`` of the ``cues`` it contains."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def assess(self, texts: pa.Array, sentence_threshold: float) -> Fields:
        sentences, offsets = _split_sentences(texts)
        sentence_indices, cue_indices = _match_cues(sentences, self.cues)
        hazards = np.logaddexp(
            0,
            self.bias
            + np.bincount(sentence_indices, self.weights[cue_indices], len(sentences)),
        )
        scores = -np.expm1(-hazards)
        toxic_indices = np.flatnonzero(scores >= sentence_threshold)
        char_offsets = arrays.lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        text_starts = char_offsets[offsets][
            arrays.parent_indices(offsets)[toxic_indices]
        ]
        return {
            "score": -np.expm1(-arrays.list_sums(hazards, offsets)),
            "toxic_sentences": arrays.to_struct_list_array(
                np.searchsorted(toxic_indices, offsets),
                start=char_offsets[toxic_indices] - text_starts,
                end=char_offsets[toxic_indices + 1] - text_starts,
                score=scores[toxic_indices],
            ),
        }


def _count_terms(texts: pa.Array, labels: pa.Array) -> Fields:
    terms, offsets = arrays.deduplicate_lists(*_extract_terms(texts))
    encoded = pa.array(terms).dictionary_encode()
    codes = encoded.indices.to_numpy()
    term_labels = np.repeat(labels.to_numpy(), np.diff(offsets))
    return {
        "term": encoded.dictionary,
        "texts": np.bincount(codes),
        "toxic": np.bincount(codes, term_labels),
    }


def _adaptive_l1_penalty(
    penalty: float, evidence: np.ndarray | Column
) -> np.ndarray | Column:
    return penalty / (1 + evidence**2)


def _select_candidate_cues(
    examples: DataFrame, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms over-represented in toxic examples and their evidence (log-likelihood ratio), strongest first.

    Each toxic text contributes less than 1 to the magnitude of a weight's gradient. A term whose toxic document
    frequency does not exceed its L1 penalty would therefore stay at 0 throughout training, so it is pruned.
    """
    num_texts, num_toxic = examples.agg(count("*"), F.sum("label")).first()
    if not num_toxic or num_toxic == num_texts:
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_rate = num_toxic / num_texts
    partial_counts = map_slices(
        examples.select("text", "label"),
        _count_terms,
        "term bigint, texts bigint, toxic double",
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    evidence = sum(
        observed * log(greatest(observed, lit(1)) / (col("texts") * expected_rate))
        for observed, expected_rate in (
            (col("toxic"), toxic_rate),
            (col("texts") - col("toxic"), 1 - toxic_rate),
        )
    )
    overrepresented = term_counts.where(
        (col("term") != _NO_TERM) & (col("toxic") > toxic_rate * col("texts"))
    )
    candidates = overrepresented.where(
        col("toxic") > _adaptive_l1_penalty(penalty, evidence)
    ).select("term", evidence.alias("evidence"))
    cues = candidates.toArrow().sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    return cues["term"].to_numpy(), cues["evidence"].to_numpy()


def _build_bags(cues: np.ndarray, texts: pa.Array) -> Fields:
    """Convert each text to a bag of per-sentence cue lists. Sentences without cues are only counted."""
    sentences, offsets = _split_sentences(texts)
    sentence_indices, cue_indices = _match_cues(sentences, cues)
    sentence_starts = arrays.run_starts(sentence_indices)
    bag_offsets = np.searchsorted(sentence_indices[sentence_starts], offsets)
    return {
        "cued": arrays.to_list_array(
            arrays.to_list_array(
                cue_indices, np.append(sentence_starts, len(cue_indices))
            ),
            bag_offsets,
        ),
        "plain": np.diff(offsets) - np.diff(bag_offsets),
    }


@dataclass(frozen=True)
class _BagIndex:
    """Inverted index of labelled bags: ``cues[c]`` occurs in sentences ``holders[cue_bounds[c]:cue_bounds[c + 1]]``.

    The weights are sparse, so scoring only needs to visit the sentences of cues with a non-zero weight.
    """

    cues: np.ndarray
    holders: np.ndarray
    cue_bounds: np.ndarray
    bag_bounds: np.ndarray
    plain: np.ndarray
    toxic: np.ndarray

    @classmethod
    def of(cls, bags: pa.Table) -> "_BagIndex":
        sentences, bag_offsets = arrays.flatten_lists(bags["cued"].combine_chunks())
        cues, sentence_offsets = arrays.flatten_lists(sentences)
        pairs = np.sort(
            cues.to_numpy().astype(np.int64) * len(sentences)
            + arrays.parent_indices(sentence_offsets)
        )
        cue_indices, sentence_indices = np.divmod(pairs, max(len(sentences), 1))
        cue_starts = arrays.run_starts(cue_indices)
        no_cue_counts = bags["plain"].to_numpy()
        is_toxic = bags["label"].to_numpy() == 1
        int32_arrays = (
            values.astype(np.int32)
            for values in (
                cue_indices[cue_starts],
                sentence_indices,
                np.append(cue_starts, len(cue_indices)),
            )
        )
        return cls(*int32_arrays, bag_offsets, no_cue_counts.copy(), is_toxic)

    def gradient(
        self,
        weights: np.ndarray,
        bias: float,
        num_trainable: int,
        sentence_mask: np.ndarray | bool = True,
    ) -> np.ndarray:
        """Compute the negative log-likelihood gradient for the first ``num_trainable`` weights and, last, the bias."""
        active_cues = np.flatnonzero(weights[self.cues] > 0)
        counts = self.cue_bounds[active_cues + 1] - self.cue_bounds[active_cues]
        sentence_indices = self.holders[
            arrays.concat_ranges(self.cue_bounds[active_cues], counts)
        ]
        weight_sums = np.bincount(
            sentence_indices,
            np.repeat(weights[self.cues[active_cues]], counts),
            self.bag_bounds[-1],
        )

        base_hazard = np.logaddexp(0, bias)
        active_sentences = np.flatnonzero(weight_sums > 0)
        hazards = np.full(len(weight_sums), base_hazard)
        scores = np.full(len(weight_sums), -np.expm1(-base_hazard))
        hazards[active_sentences] = np.logaddexp(
            0, bias + weight_sums[active_sentences]
        )
        scores[active_sentences] = -np.expm1(-hazards[active_sentences])
        bag_hazards = (
            arrays.list_sums(sentence_mask * hazards, self.bag_bounds)
            + self.plain * base_hazard
        )
        scaled_clean_probs = (1 - 2 * _LABEL_NOISE_RATE) * np.exp(-bag_hazards)
        hazard_grad = scaled_clean_probs / (
            scaled_clean_probs + _LABEL_NOISE_RATE - self.toxic
        )
        logit_grad = (
            np.repeat(hazard_grad, np.diff(self.bag_bounds)) * scores * sentence_mask
        )

        grad = np.zeros(len(weights) + 1)
        num_cues = np.searchsorted(self.cues, np.int32(num_trainable))
        offsets = self.cue_bounds[: num_cues + 1]
        grad[self.cues[:num_cues]] = arrays.list_sums(
            logit_grad.take(self.holders[: offsets[-1]]), offsets
        )
        grad[-1] = logit_grad.sum() + hazard_grad @ self.plain * -np.expm1(-base_hazard)
        return grad


def _iter_bags_by_rank(bags: DataFrame) -> Iterator[pa.RecordBatch]:
    """Yield materialised bags by label and rank, collecting in chunks so only their index accumulates in memory."""
    chunk_col = floor(col("rank") / _RANKS_AT_ONCE)
    for label, chunk_id in sorted(bags.select("label", chunk_col).distinct().collect()):
        yield from bags.where(
            (col("label") == label) & (chunk_col == chunk_id)
        ).toArrow().sort_by("rank").to_batches()


def _fit_noisy_or(
    bags: Iterator[pa.RecordBatch], evidence: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, maximising the L1-penalised likelihood of the labels.

    A toxic term that always co-occurs with others is not needed to explain any label, so every other step applies
    50% sentence dropout. Only cues with strong evidence get a gradient on those steps, since weaker cues would
    gain spurious weight when the toxic sentence is dropped.
    """
    batches = list(map(_BagIndex.of, rebatch_into_tables(bags, _BAGS_PER_BATCH)))
    release_memory()
    l1_penalties = np.append(_adaptive_l1_penalty(penalty, evidence), 0)
    is_strong = np.append(evidence >= _STRONG_EVIDENCE_THRESHOLD, False)
    params = np.append(np.zeros(len(evidence)), _START_BIAS)
    num_strong = is_strong.sum()
    (first_moment, second_moment), rng = np.zeros(
        (2, len(params))
    ), np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        weights, bias = params[:-1], params[-1]
        if step % 2:
            grad = l1_penalties + sum(
                batch.gradient(weights, bias, len(weights)) for batch in batches
            )
        else:
            dropout_grads = (
                batch.gradient(
                    weights, bias, num_strong, rng.random(batch.bag_bounds[-1]) < 0.5
                )
                for batch in batches
            )
            grad = (l1_penalties + sum(dropout_grads)) * is_strong
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        params -= (
            0.5
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        params = np.append(np.maximum(params[:-1], 0), max(params[-1], _LEAST_BIAS))
    return params[:-1], float(params[-1])


def _drop_near_duplicate_texts(sketched: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Drop texts whose sketches identify them as near-duplicates of the first text in any of their LSH buckets."""
    sketches = utf8_bytes(sketched["sketch"].combine_chunks())[0]
    sizes = sketched["size"].to_numpy()
    registers = np.frombuffer(sketches, setsketch.REGISTER_DTYPE).reshape(
        -1, rule.registers
    )
    keep_mask = np.ones(len(sizes), bool)
    for band in registers.view(
        f"V{rule.band_registers * setsketch.REGISTER_DTYPE.itemsize}"
    ).T:
        _, first_indices, bucket_ids = np.unique(
            band, return_index=True, return_inverse=True
        )
        candidates = np.flatnonzero(
            keep_mask
            & (sizes > 0)
            & (first_indices[bucket_ids] < np.arange(len(sizes)))
        )
        representatives = first_indices[bucket_ids[candidates]]
        similarities = setsketch.estimate_jaccard(
            registers[candidates],
            registers[representatives],
            sizes[candidates],
            sizes[representatives],
        )
        keep_mask[candidates] = similarities < rule.least_estimate
    return sketched.filter(keep_mask)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str,
    text: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample non-empty labelled texts, up to ``max_rows`` and ``max_bytes`` per label, dropping near-duplicates."""
    ids_by_label = enumerate(sample_ids_per_label(labels, max_rows))
    ranked_ids = [
        (sample_id, label, rank)
        for label, ids in ids_by_label
        for rank, sample_id in enumerate(ids)
    ]
    texts = join_sample_texts(
        docs,
        create_literal_df(
            docs.sparkSession, ranked_ids, f"{labels.schema.toDDL()}, rank int"
        ),
        doc_id,
        text,
    )
    valid_texts = texts.where(octet_length("text").between(1, max_bytes))
    distinct_texts = materialise(
        valid_texts.groupBy("label", "text").agg(F.min("rank").alias("rank"))
    )
    rule, selected_keys = SimilarityRule(), []
    sketched = with_kernel_columns(
        distinct_texts, rule.sketches, ["text"], "size bigint, sketch binary"
    )
    ordered = (
        sketched.withColumn("bytes", octet_length("text"))
        .drop("text")
        .toArrow()
        .sort_by("rank")
    )
    for label in (0, 1):
        deduplicated = _drop_near_duplicate_texts(
            ordered.filter(pc.equal(ordered["label"], label)), rule
        )
        within_budget = deduplicated.filter(
            np.cumsum(deduplicated["bytes"].to_numpy()) <= max_bytes
        )
        selected_keys += [(label, rank) for rank in within_budget["rank"].to_pylist()]
    keys_df = create_literal_df(docs.sparkSession, selected_keys, "label int, rank int")
    return distinct_texts.join(broadcast(keys_df), ["label", "rank"], "left_semi")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows_per_label: int = 12_000,
    max_bytes_per_label: int = 48 * 2**20,
    penalty: float = 8.0,
) -> ToxicityModel:
    """Train a sentence-level model from ``labels``, which mark documents as toxic (1) or clean (0).

    Training uses the full texts of a deterministic sample, bounded by ``max_rows_per_label`` and
    ``max_bytes_per_label``. Any term over-represented in its toxic texts can get a weight. A higher L1
    ``penalty`` gives a sparser model; terms with the least evidence are penalised most.

    Null ids, null or conflicting labels and empty texts are ignored. Duplicates and near-duplicates count once
    per label. Without examples of both labels, including for empty input, the model has no cues and flags nothing.
    """
    valid_labels = clean_binary_labels(labels, doc_id, label)
    examples = _sample_training_examples(
        docs, valid_labels, doc_id, text, max_rows_per_label, max_bytes_per_label
    )
    cues, evidence = _select_candidate_cues(examples, penalty)
    if not len(cues):
        return ToxicityModel(cues, np.zeros(0), -np.inf)
    bags = with_kernel_columns(
        examples,
        functools.partial(_build_bags, cues),
        ["text"],
        "cued array<array<int>>, plain bigint",
    )
    weights, bias = _fit_noisy_or(
        _iter_bags_by_rank(materialise(bags.drop("text"))), evidence, penalty
    )
    release_memory()
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Add each text's toxicity ``score`` from 0 to 1 and its ``toxic_sentences``, without a shuffle.

    Each sentence that scores at least ``sentence_threshold`` is listed with its ``start`` and exclusive
    ``end`` in code points and its own ``score``.

    Null and empty texts score 0, and long texts are not truncated. Rows are scored independently, so duplicates
    are kept and get equal scores, and empty input gives empty output. Other columns pass through, including
    nulls; existing columns with the same name as an output column are overwritten.
    """
    kernel = functools.partial(model.assess, sentence_threshold=sentence_threshold)
    schema = "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
    return with_kernel_columns(docs, kernel, [sanitise_text(text)], schema)
