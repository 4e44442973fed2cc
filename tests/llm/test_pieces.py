import itertools
import random
import struct

import pyarrow as pa
import pytest

from chartmill.llm.pieces import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    segmentation_ids,
)
from chartmill.llm.queries import PIECE_MODEL
from chartmill.session import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark, PIECE_MODEL)


def collect_ranked_segmentations(spark, model, texts, n_best):
    """Return the n-best segmentations of each text as a list of ``(score, piece_ids)`` pairs."""
    encoded_df = encode_pieces(documents(spark, texts), model, n_best)
    expanded_df = encoded_df.withColumns(
        {f"ids_{rank}": segmentation_ids(rank) for rank in range(1, n_best + 1)}
    )
    rows = collect_by_id(
        expanded_df,
        "array_prepend(alternatives.score, score)",
        *expanded_df.columns[-n_best:],
    )
    assert all(
        ids is None for scores, *id_lists in rows for ids in id_lists[len(scores) :]
    )
    return [list(zip(scores, id_lists)) for scores, *id_lists in rows]


def all_segmentations(processor, text):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        ids = [processor.piece_to_id(text[:length])]
        if ids == [processor.unk_id()] and length == 1:
            ids = [
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ]
        if ids != [processor.unk_id()]:
            yield from (
                [*ids, *suffix_ids]
                for suffix_ids in all_segmentations(processor, text[length:])
            )


def test_n_best_segmentations_match_exhaustive_search(spark, model):
    texts = [
        "a",
        "the the the",
        "another one",
        "   a  b",
        "aaaaaaaaa",
        "naïve été",
        "1 2 3",
    ]
    for text, segmentations in zip(
        texts, collect_ranked_segmentations(spark, model, texts, 7), strict=True
    ):
        candidates = all_segmentations(model.processor, model.processor.normalize(text))
        scores = {tuple(ids): model.scores[ids].sum() / 2**20 for ids in candidates}
        assert [score for score, _ in segmentations] == sorted(
            scores.values(), reverse=True
        )[:7]
        assert [scores[tuple(ids)] for _, ids in segmentations] == [
            score for score, _ in segmentations
        ]
        assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)


def test_segmentations_round_trip_with_spark_and_sentencepiece_decoders(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "line\nbreak 𓀀𓀁 and\ttab",
        "語" * 3000,
        "a" * 3000,
        generate_prose(random.Random(0), 3000),
    ]
    results = collect_ranked_segmentations(spark, model, texts, 3)
    pairs = [
        (text or "", ids)
        for text, segmentations in zip(texts, results, strict=True)
        for _, ids in segmentations
    ]
    assert all(model.processor.decode(ids) == text for text, ids in pairs if ids)
    piece_ids_df = create_literal_df(
        spark, enumerate(ids for _, ids in pairs), "doc_id int, piece_ids array<int>"
    )
    assert collect_by_id(decode_pieces(piece_ids_df, model), "decoded_text") == [
        text for text, _ in pairs
    ]


def test_text_changed_by_normalisation_is_not_marked_lossless(spark, model):
    assert collect_by_id(
        encode_pieces(documents(spark, ["a b", "a▁b", None]), model), "lossless"
    ) == [True, False, True]


def test_batch_encoding_matches_encoding_texts_individually(model):
    texts = [generate_prose(random.Random(seed), 3) for seed in range(5)]
    per_text_tables = [pa.table(model.encode(pa.array([text]), 4)) for text in texts]
    assert (
        pa.table(model.encode(pa.array(texts), 4)).to_pylist()
        == pa.concat_tables(per_text_tables).to_pylist()
    )


def test_special_and_invalid_ids_decode_to_empty_text_or_placeholders(spark, model):
    invalid_byte_id = model.processor.piece_to_id("<0xFF>")
    piece_ids_df = create_literal_df(
        spark,
        enumerate([None, [], [1, 2], [invalid_byte_id], [0], [None], [-5], [10**6]]),
        "doc_id int, piece_ids array<int>",
    )
    assert collect_by_id(decode_pieces(piece_ids_df, model), "decoded_text") == [
        "",
        "",
        "",
        "\ufffd",
        *["⁇ "] * 4,
    ]


def make_unigram_model(piece_scores):
    """Serialise a unigram model as protobuf, with an ``<unk>`` piece and the given pieces and synthetic scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in piece_scores.items()
    ]
    entries = [
        encode_field(1, entry)
        for entry in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    ]
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.mark.parametrize(
    "spanning", [[], ["b▁a"]], ids=["pieces within words", "a piece across words"]
)
def test_unigram_n_best_matches_sentencepiece(spark, tmp_path, spanning):
    rng = random.Random(0)
    stems = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in itertools.product("ab", repeat=length)
    ]
    pieces = ["▁", *stems, *(f"▁{stem}" for stem in stems[:6]), *spanning]
    (tmp_path / "small.model").write_bytes(
        make_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    )
    model = PieceModel.load(spark, "small.model", str(tmp_path))
    texts = ["ab abba", "bab  aab b", "a"]
    for text, segmentations in zip(
        texts, collect_ranked_segmentations(spark, model, texts, 6), strict=True
    ):
        # Compare sorted IDs because permutations of the same pieces have equal scores.
        assert [sorted(ids) for _, ids in segmentations] == list(
            map(sorted, model.processor.nbest_encode(text, nbest_size=6))
        )
        assert {model.processor.decode(ids) for _, ids in segmentations} == {
            " ".join(text.split())
        }
