"""SentencePiece N-best encoding of whole texts, and decoding.

A forward Viterbi pass scores the piece lattice of each distinct word in a slice. Those scores are the exact
heuristic for a backward A* search, which yields a text's segmentations in order. No piece spans two words, so
the N best differ from the best only in the N - 1 words with the smallest score gap to their second-best
segmentation, and the search is restricted to those.

A unigram model's scores are used unchanged. A BPE model has merge ranks instead of probabilities, so its pieces
get probabilities inversely proportional to their rank. Its best segmentation decodes to the same text as the
standard BPE segmentation, but may use different pieces.
"""

import bisect
import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, reverse, size
from sentencepiece import SentencePieceProcessor

from chartmill.llm import arrays
from chartmill.llm.columns import sanitise_text
from chartmill.llm.lattice import Lattice, PieceTrie
from chartmill.llm.runtime import Fields, with_kernel_columns
from chartmill.llm.vocabularies import SPACE_PIECE, read_vocabulary
from chartmill.llm.words import code_points, texts_from_utf8, utf8_bytes

_SCORE_SCALE = 2**20
# An out-of-vocabulary character scores this much less than the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary stored as arrays. The library is only used to load it and normalise texts."""

    processor: SentencePieceProcessor
    trie: PieceTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    splits_at_spaces: bool

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "PieceModel":
        model = SentencePieceProcessor(model_proto=read_vocabulary(spark, name, folder))
        normal_pieces, surfaces, byte_ids = {}, [], {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(SPACE_PIECE, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                normal_pieces[piece] = piece_id
        ids = list(normal_pieces.values())
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            inverse_ranks = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        all_scores = np.full(len(model), scores.min() - _UNKNOWN_PENALTY)
        all_scores[ids] = scores
        return cls(
            processor=model,
            trie=PieceTrie.of(normal_pieces),
            scores=np.round(all_scores * _SCORE_SCALE).astype(np.int64),
            surfaces=pa.array(surfaces, pa.large_binary()),
            byte_ids=np.array([byte_ids[byte] for byte in sorted(byte_ids)], np.int32),
            splits_at_spaces=not any(
                " " in piece.lstrip(" ") for piece in normal_pieces
            ),
        )

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split the texts. Return the words, with their leading spaces, and the per-text offsets."""
        normalised = [
            self.processor.normalize(text).replace(SPACE_PIECE, " ")
            for text in texts.to_pylist()
        ]
        data, text_offsets = utf8_bytes(pa.array(normalised, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & self.splits_at_spaces
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return texts_from_utf8(data, word_offsets).dictionary_encode(), np.searchsorted(
            word_offsets, text_offsets
        )

    def spell(
        self, pieces: np.ndarray, last_codepoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and offsets for the pieces of a path, using byte fallback for unknown characters."""
        is_unknown = pieces == self.processor.unk_id()
        if not len(self.byte_ids) or not is_unknown.any():
            return pieces, np.arange(len(pieces) + 1)
        widths = 1 + is_unknown * np.searchsorted(
            [0x80, 0x800, 0x10000], last_codepoints, "right"
        )
        data = last_codepoints[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(pieces, widths)
        ids[np.repeat(is_unknown, widths)] = self.byte_ids[
            np.frombuffer(data, np.uint8)
        ]
        return ids, arrays.lengths_to_offsets(widths)

    def encode(self, texts: pa.Array, n_best: int) -> Fields:
        encoded_words, offsets = self.words(texts)
        words = encoded_words.indices.to_numpy()
        segmentations = _WordSegmentations(self, encoded_words.dictionary)
        lengths = np.diff(segmentations.id_bounds)[words]
        id_offsets = arrays.lengths_to_offsets(lengths)
        scores = arrays.list_sums(segmentations.scores[words], offsets)
        ids = segmentations.ids[
            arrays.concat_ranges(segmentations.id_bounds[words], lengths)
        ]
        alternatives = [
            segmentations.alternatives(
                words[start:end],
                id_offsets[start : end + 1] - id_offsets[start],
                score,
                n_best - 1,
            )
            for (start, end), score in zip(
                itertools.pairwise(offsets.tolist()), scores.tolist(), strict=True
            )
        ]
        return {
            "piece_ids": arrays.to_list_array(ids, id_offsets[offsets]),
            "score": scores / _SCORE_SCALE,
            "alternatives": alternatives,
        }

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        flat_ids, offsets = arrays.flatten_lists(id_lists)
        ids = flat_ids.fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.processor.unk_id()
        )
        data, byte_offsets = utf8_bytes(self.surfaces.take(valid_ids))
        dummy_prefix = (
            " " if self.processor.normalize("a").startswith(SPACE_PIECE) else ""
        )
        spans = itertools.pairwise(byte_offsets[offsets].tolist())
        return [
            data[start:end].decode(errors="replace").removeprefix(dummy_prefix)
            for start, end in spans
        ]


class _WordSegmentations:
    """The best ``ids`` and ``scores`` for distinct words. ``regrets`` holds each score gap to the second best."""

    def __init__(self, model: PieceModel, words: pa.Array):
        self.model = model
        self.points, self.bounds = code_points(words)
        self.lattice = Lattice(
            self.points, self.bounds, model.trie, model.scores, model.processor.unk_id()
        )
        ends = self.lattice.best_path()
        piece_offsets = np.searchsorted(ends, self.bounds, "right")
        self.ids, id_offsets = self._spell(ends, self.lattice.step[ends])
        self.id_bounds = id_offsets[piece_offsets]
        self.scores = np.diff(self.lattice.forward[self.bounds])
        self.regrets = np.minimum.reduceat(
            self.lattice.margin[ends], piece_offsets[:-1]
        )

    def _spell(
        self, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.model.spell(
            self.lattice.pieces[lengths - 1, ends], self.points[ends - 1]
        )

    def alternatives(
        self, words: np.ndarray, id_offsets: np.ndarray, best_score: int, count: int
    ) -> list[dict]:
        """Return a text's next-best segmentations as edits to its best ids, where words start at ``id_offsets``."""
        ambiguous = np.sort(np.argsort(self.regrets[words], kind="stable")[:count])
        starts = self.bounds[words[ambiguous]]
        lengths = self.bounds[words[ambiguous] + 1] - starts
        nodes = arrays.concat_ranges(starts + 1, lengths)
        word_offsets = arrays.lengths_to_offsets(lengths).tolist()

        def split_path_by_word(ends: list[int]) -> list[list[int]]:
            boundaries = [0, *ends]
            spans = itertools.pairwise(
                bisect.bisect_left(boundaries, offset) for offset in word_offsets
            )
            return [boundaries[first : last + 1] for first, last in spans]

        def build_edit(word: int, boundaries: list[int]) -> dict:
            ids, _ = self._spell(
                nodes[np.array(boundaries[1:]) - 1], np.diff(boundaries)
            )
            return {"start": id_offsets[word], "end": id_offsets[word + 1], "ids": ids}

        (best_path_score, best_ends), *other_paths = itertools.islice(
            self.lattice.ranked_paths(nodes), count + 1
        )
        baseline = list(
            zip(ambiguous.tolist(), split_path_by_word(best_ends), strict=True)
        )
        return [
            {
                "score": (best_score - best_path_score + score) / _SCORE_SCALE,
                "edits": [
                    build_edit(word, new)
                    for (word, old), new in zip(baseline, split_path_by_word(ends))
                    if new != old
                ],
            }
            for score, ends in other_paths
        ]


def _encode(model: PieceModel, n_best: int, texts: pa.Array) -> Fields:
    encoded = model.encode(texts, n_best)
    round_trips = zip(
        model.decode(encoded["piece_ids"]), texts.to_pylist(), strict=True
    )
    return {**encoded, "lossless": [decoded == text for decoded, text in round_trips]}


def encode_pieces(
    docs: DataFrame, model: PieceModel, n_best: int = 4, *, text: str = "text"
) -> DataFrame:
    """Add the best segmentation of each text and up to ``n_best - 1`` alternatives, without a shuffle.

    ``piece_ids`` and ``score`` (a log-probability) describe the best segmentation. ``alternatives`` are ranked,
    each with its ``score`` and its ``edits`` to the best ids; ``segmentation_ids`` applies them. ``lossless``
    indicates whether the ids decode to the exact input, and is false when the model's normalisation changes
    the text, as it does for U+2581.

    Null and empty texts have no pieces and a score of 0; long texts are not truncated. Ties go to the segmentation
    with longer final pieces. Rows are encoded independently, so duplicates are preserved and empty input gives
    empty output. Other columns pass through, including nulls; existing columns with an output name are overwritten.
    """
    if n_best < 1:
        raise ValueError(f"at least the best segmentation is needed, got {n_best}")
    edits_type = "array<struct<start: int, end: int, ids: array<int>>>"
    alternatives_type = f"array<struct<score: double, edits: {edits_type}>>"
    schema = f"piece_ids array<int>, score double, alternatives {alternatives_type}, lossless boolean"
    return with_kernel_columns(
        docs, functools.partial(_encode, model, n_best), [sanitise_text(text)], schema
    )


def segmentation_ids(rank: int) -> Column:
    """Return the ids of the segmentation at 1-based ``rank`` in ``encode_pieces`` output, or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, edit["end"] + 1, size(ids)),
        )

    if rank == 1:
        return col("piece_ids")
    return aggregate(
        reverse(get("alternatives", rank - 2)["edits"]), "piece_ids", apply_edit
    )


def decode_pieces(
    docs: DataFrame, model: PieceModel, *, ids: Column | str = "piece_ids"
) -> DataFrame:
    """Decode each list of ids into ``decoded_text`` without a shuffle, overwriting any column of that name.

    A null or empty list decodes to an empty string. Control ids produce no text, null and unknown ids produce
    the model's unknown-token marker, and invalid UTF-8 bytes produce U+FFFD.
    """
    return with_kernel_columns(
        docs,
        lambda id_lists: {"decoded_text": model.decode(id_lists)},
        [ids],
        "decoded_text string",
    )
