"""Hash bucketing for records too numerous and small for one Spark row each, such as one per word of a corpus.

A task packs a block of records (a structured array) into one row per hash bucket. Spark shuffles and sorts these
rows, and the downstream task unpacks complete buckets back into a single array.

The numbers of blocks and buckets both grow with corpus and cluster size, so one row per (block, bucket) pair would
scale quadratically. Each block is therefore split into a bounded number of rows. If there are more buckets than that,
each row holds a range of buckets, which is split further after a shuffle.
"""

import functools
import itertools
import math
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from chartmill.llm import arrays
from chartmill.llm.runtime import Fields, Kernel, slice_by_bytes, map_partitions
from chartmill.llm.words import texts_from_utf8, utf8_bytes
from chartmill.session import get_shuffle_partitions

BLOCK_RECORDS = 2**18
_BUCKET_TEXT_BYTES = 2 * 2**20
_BUCKETS_PER_PARTITION = 4
# Fan-out (rows per block) is the text bytes per task divided by this value, clamped to the limits below.
_ROW_TEXT_BYTES = 2**12
_MIN_FAN_OUT, _MAX_FAN_OUT = 2**6, 2**12
_PACKED_SCHEMA = "bucket int, records binary"

# Maps a block to its output records and a 64-bit shuffle key for each. Equal keys hash to the same bucket.
KeyFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def build_records(dtype: np.dtype, fields: Fields | np.ndarray) -> np.ndarray:
    """Build a structured array of ``dtype``, ignoring extra fields and zero-filling missing ones."""
    names = [
        name
        for name in (fields.dtype.names if isinstance(fields, np.ndarray) else fields)
        if name in dtype.names
    ]
    records = np.zeros(len(fields[names[0]]), dtype)
    for name in names:
        records[name] = fields[name]
    return records


def _concat_into_blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= BLOCK_RECORDS:
            block = np.concatenate(buffer)
            buffer = []
            size = 0
            yield block
    if size:
        yield np.concatenate(buffer)


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Unpack rows into blocks of complete buckets. The input must be sorted by bucket."""

    def iter_chunks() -> Iterator[tuple[int, memoryview]]:
        for batch in batches:
            bucket_ids, (data, offsets) = batch["bucket"].to_numpy(), utf8_bytes(
                batch["records"]
            )
            for start, end in itertools.pairwise(
                [*arrays.run_starts(bucket_ids), len(bucket_ids)]
            ):
                yield bucket_ids[start], memoryview(data)[offsets[start] : offsets[end]]

    groups = itertools.groupby(iter_chunks(), operator.itemgetter(0))
    return _concat_into_blocks(
        np.frombuffer(b"".join(chunk for _, chunk in group), dtype)
        for _, group in groups
    )


def _repartition_by_bucket(packed_df: DataFrame) -> DataFrame:
    return packed_df.repartition("bucket").sortWithinPartitions("bucket")


def _bucketed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("bucket", "i4"), ("record", dtype)])


def _pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> Fields:
    """Pack records into one binary row per distinct bucket ID."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = arrays.run_starts(bucket_ids[order])
    packed = texts_from_utf8(
        records.take(order).view(np.uint8),
        np.append(starts, len(order)) * records.itemsize,
    )
    return {
        "bucket": bucket_ids[order[starts]].astype(np.int32),
        "records": packed.view(pa.large_binary()),
    }


@dataclass(frozen=True)
class Buckets:
    """``count`` hash buckets over ``partitions`` tasks. Each shuffle splits a bucket range at most ``fan_out`` ways."""

    count: int
    partitions: int
    fan_out: int

    @classmethod
    def for_words(cls, texts: DataFrame) -> "Buckets":
        """Choose a bucket count that keeps buckets small with one record per word of the ``text`` column."""
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        partitions = get_shuffle_partitions(texts.sparkSession)
        fan_out = min(
            max(total_bytes // partitions // _ROW_TEXT_BYTES, _MIN_FAN_OUT),
            _MAX_FAN_OUT,
        )
        return cls(
            max(total_bytes // _BUCKET_TEXT_BYTES, _BUCKETS_PER_PARTITION * partitions),
            partitions,
            fan_out,
        )

    @property
    def _widths(self) -> list[int]:
        """The number of buckets per packed row in each shuffle stage. Always 1 in the final stage."""
        num_shuffles = next(
            n for n in itertools.count(1) if self.fan_out**n >= self.count
        )
        radix = next(n for n in itertools.count(1) if n**num_shuffles >= self.count)
        return [radix**exponent for exponent in reversed(range(num_shuffles))]

    def _cut(self, records: np.ndarray, bucket_ids: np.ndarray, width: int) -> Fields:
        """Pack records into one row per range of ``width`` buckets.

        With fewer ranges than tasks, range keys are salted by partition ID, which is stable across task retries.
        """
        if width == 1:
            return _pack_records(records, bucket_ids)
        num_salts = math.ceil(self.partitions * width / self.count)
        bucketed_records = build_records(
            _bucketed_dtype(records.dtype), {"bucket": bucket_ids, "record": records}
        )
        return _pack_records(
            bucketed_records,
            bucket_ids // width * num_salts
            + TaskContext.get().partitionId() % num_salts,
        )

    def _pack(
        self, blocks: Iterator[np.ndarray], key_fn: KeyFunction
    ) -> Iterator[Fields]:
        width = self._widths[0]
        for records, keys in map(key_fn, blocks):
            yield self._cut(
                records, arrays.mix64(keys.astype(np.uint64)) % self.count, width
            )

    def _narrow(
        self, dtype: np.dtype, width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Fields]:
        """Split sorted rows into narrower bucket ranges one block at a time, so no range has to fit in memory."""
        chunks = (
            np.frombuffer(utf8_bytes(batch["records"])[0], _bucketed_dtype(dtype))
            for batch in batches
        )
        return (
            self._cut(block["record"], block["bucket"], width)
            for block in _concat_into_blocks(chunks)
        )

    def _delivered(self, packed_df: DataFrame, dtype: np.dtype) -> DataFrame:
        """Shuffle until each row holds a single bucket and each bucket's rows are contiguous in one partition."""
        for width in self._widths[1:]:
            packed_df = map_partitions(
                _repartition_by_bucket(packed_df),
                functools.partial(self._narrow, dtype, width),
                _PACKED_SCHEMA,
            )
        return _repartition_by_bucket(packed_df)

    def deal(
        self,
        df: DataFrame,
        kernel: Callable[..., Fields],
        dtype: np.dtype,
        key_fn: KeyFunction,
    ) -> DataFrame:
        """Apply ``kernel`` to slices of the columns of ``df`` and pack the resulting records by key."""

        def pack_partition(batches):
            slices = (
                columns
                for batch in batches
                for columns in slice_by_bytes(batch.columns)
            )
            return self._pack(
                _concat_into_blocks(
                    build_records(dtype, kernel(*columns)) for columns in slices
                ),
                key_fn,
            )

        return map_partitions(df, pack_partition, _PACKED_SCHEMA)

    def redeal(
        self, packed_df: DataFrame, dtype: np.dtype, key_fn: KeyFunction
    ) -> DataFrame:
        """Shuffle, apply ``key_fn`` to blocks of complete buckets and repack its output by the new keys."""
        shuffled_df = self._delivered(packed_df, dtype)
        return map_partitions(
            shuffled_df,
            lambda batches: self._pack(_unpack_buckets(batches, dtype), key_fn),
            _PACKED_SCHEMA,
        )

    def gather(
        self, packed_df: DataFrame, dtype: np.dtype, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Shuffle, apply ``kernel`` to blocks of complete buckets and return the resulting rows."""
        return map_partitions(
            self._delivered(packed_df, dtype),
            lambda batches: map(kernel, _unpack_buckets(batches, dtype)),
            schema,
        )
