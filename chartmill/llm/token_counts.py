"""Token counting by batch encoding in Arrow functions, which return only lengths to Spark.

Long texts are split at boundaries that no token can cross, so the counts of their parts sum to the full count.
The parts are encoded in batches of similar byte size, which bounds the tokenizer's memory for any mix of texts.
"""

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartmill.llm import arrays
from chartmill.llm.columns import sanitise_text
from chartmill.llm.runtime import Fields, with_kernel_columns, slice_by_bytes
from chartmill.llm.vocabularies import SPACE_PIECE, read_vocabulary

_LONE_SPACE = re.compile(r"(?<=\w) (?=\w)")
_BATCH_BYTES = 2**18

# How vocabularies represent a space: literally, as the SentencePiece marker, or as the byte-level BPE marker.
_SPACES = f" {SPACE_PIECE}Ġ"
_INNER_SPACE = re.compile(f"[^{_SPACES}][{_SPACES}]")
_PROBE_TEXT = "It has 12 short words,  and\nlonger unsplittable ones été 語 too"


class PieceEncoder:
    """An encoder backed by a SentencePiece model."""

    def __init__(self, content: bytes):
        self.model = SentencePieceProcessor(model_proto=content)

    def joins_words(self) -> bool:
        return any(
            map(
                _INNER_SPACE.search,
                self.model.id_to_piece(list(range(len(self.model)))),
            )
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class JsonEncoder:
    """An encoder backed by a ``tokenizers`` JSON file. It does not add special tokens, truncate or pad."""

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def joins_words(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if pre_tokenizer and len(pre_tokenizer.pre_tokenize_str("two words")) > 1:
            return any(
                _INNER_SPACE.search(str(token))
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        return any(map(_INNER_SPACE.search, self.tokenizer.get_vocab()))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _split_at_word_boundaries(
    text: str, min_length: int, keep_space: bool
) -> Iterator[str]:
    """Split text into parts, ending each at the first single space between words after ``min_length`` characters."""
    start = 0
    while boundary := _LONE_SPACE.search(text, start + min_length):
        yield text[start : boundary.start()]
        start = boundary.start() if keep_space else boundary.end()
    yield text[start:]


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens with an encoder, splitting long texts where the encoder allows it.

    ``keep_space`` controls whether a part begins with the space at which it was split; some encoders prepend that
    space themselves. It is None if splitting is unsafe, such as when tokens span words. Texts are then not split.
    """

    encoder: PieceEncoder | JsonEncoder
    keep_space: bool | None

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "TokenCounter":
        """Load a SentencePiece ``.model`` file or a ``tokenizers`` ``.json`` file."""
        encoder_cls = {"model": PieceEncoder, "json": JsonEncoder}.get(
            name.rpartition(".")[2]
        )
        if encoder_cls is None:
            raise ValueError(f"expected a .model or .json tokenizer file, got {name}")
        encoder = encoder_cls(read_vocabulary(spark, name, folder))
        if encoder.joins_words():
            return cls(encoder, None)
        (expected_ids,) = encoder.encode([_PROBE_TEXT])
        safe_options = (
            keep_space
            for keep_space in (False, True)
            if sum(
                encoder.encode(
                    list(_split_at_word_boundaries(_PROBE_TEXT, 1, keep_space))
                ),
                [],
            )
            == expected_ids
        )
        return cls(encoder, next(safe_options, None))

    def parts(self, text: str, min_length: int) -> list[str]:
        return (
            [text]
            if self.keep_space is None
            else list(_split_at_word_boundaries(text, min_length, self.keep_space))
        )

    def count(self, texts: pa.Array, part_length: int) -> Fields:
        parts, offsets = arrays.flatten_lists(
            pa.array([self.parts(text, part_length) for text in texts.to_pylist()])
        )
        batches = (
            batch.to_pylist() for (batch,) in slice_by_bytes([parts], _BATCH_BYTES)
        )
        token_counts = np.array(
            [len(ids) for batch in batches for ids in self.encoder.encode(batch)]
        )
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": arrays.list_sums(token_counts, offsets),
        }


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    *,
    text: str = "text",
    part_length: int = 2048,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the token count of the full text, without a shuffle.

    Texts are split after about ``part_length`` characters; a span without a safe boundary is encoded unsplit.
    Null and empty texts count as 0. Rows are counted independently, so duplicates are kept and get equal counts,
    and empty input gives empty output. Other columns pass through, including nulls; existing columns with the
    same name as an output column are overwritten.
    """
    if part_length < 1:
        raise ValueError(f"parts need at least one character, got {part_length}")
    kernel = functools.partial(counter.count, part_length=part_length)
    return with_kernel_columns(
        docs, kernel, [sanitise_text(text)], "n_bytes bigint, n_tokens bigint"
    )
