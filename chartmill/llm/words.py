"""Vectorized tokenization and hashing for a batch of texts, operating directly on Arrow buffers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartmill.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    interval_mask,
    flatten_lists,
    list_sums,
    find_true_runs,
    mix64,
    parent_indices,
    concat_ranges,
)

# Lookup tables for word bytes: anything but ASCII whitespace; or digits, a-z and all non-ASCII bytes.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LOWER_ALPHANUMERIC = bytes(
    byte >= 128 or byte in b"0123456789abcdefghijklmnopqrstuvwxyz"
    for byte in range(256)
)

_LEADING_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and each text's offsets into them."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        data[int(offsets[0]) : int(offsets[-1])].to_pybytes() if data else b""
    ), offsets - offsets[0]


def texts_from_utf8(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and each text's offsets into them."""
    points = np.frombuffer(utf8_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def sequence_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of the ``window_size`` values starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(window_size, np.uint64)])
    combined = hashes.copy()
    for shift in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += padded[shift : shift + len(hashes)]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NOT_SPACE) -> "Words":
        data, text_offsets = utf8_bytes(texts)
        starts, ends = find_true_runs(
            np.frombuffer(data.translate(alphabet), bool), text_offsets
        )
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return texts_from_utf8(self.data, word_and_gap_offsets).take(
            np.arange(0, 2 * len(self), 2)
        )

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        unaligned = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        return unaligned[positions] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.read(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_hashes = mix64(
            self.read(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
        )
        hashes[long_words] += list_sums(
            mix64(chunk_hashes + chunk_offsets.view(np.uint64)),
            lengths_to_offsets(extra_chunks),
        )
        return mix64(hashes)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word shingle hashes and their per-text offsets.

        A non-empty text with fewer than ``shingle_size`` words yields a single shingle.
        """
        padded_offsets = self.bounds + shingle_size * np.arange(len(self.bounds))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        counts = np.maximum(self.counts - shingle_size + 1, np.minimum(self.counts, 1))
        return sequence_hashes(padded_hashes, shingle_size)[
            concat_ranges(padded_offsets[:-1], counts)
        ], lengths_to_offsets(counts)

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words inside their text's spans, given as ``start`` and exclusive ``end`` word indices."""
        flat_spans, offsets = flatten_lists(spans)
        text_starts = self.bounds[parent_indices(offsets)]
        return interval_mask(
            *(
                text_starts + flat_spans.field(field).to_numpy()
                for field in ("start", "end")
            ),
            len(self),
        )

    def character_spans(
        self, word_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert runs of words selected by ``word_mask`` to character spans.

        Returns the starts and exclusive ends, in code points relative to each text, and the per-text offsets.
        """
        run_starts, run_ends = find_true_runs(word_mask, self.bounds)
        offsets = np.searchsorted(run_starts, self.bounds)
        continuation_positions = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        byte_positions = np.stack(
            [
                self.text_bounds[parent_indices(offsets)],
                self.starts[run_starts],
                self.ends[run_ends - 1],
            ]
        )
        text_starts, starts, ends = byte_positions - np.searchsorted(
            continuation_positions, byte_positions
        )
        return starts - text_starts, ends - text_starts, offsets
