"""Helpers for running vectorised kernels in Spark tasks and materialising intermediate results."""

import ctypes
import functools
import io
import math
import sys
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartmill import files
from chartmill.llm.columns import temp_column_name
from chartmill.session import materialize, new_scratch_path, override_boolean_conf

Fields = Mapping[str, pa.Array | np.ndarray | list]
Kernel = Callable[..., Fields]

# Approximate input size per kernel call, which bounds the kernel's working memory.
SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@functools.cache
def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the session's Python workers and limit the Arrow batch size.

    Spark holds several off-heap copies of each batch, which can reach 64 MB by default. The limit is read at
    query execution time, so it stays set for the session. A user-configured value is not overridden.
    """
    _ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def _row_bytes(column: pa.Array) -> np.ndarray | int:
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return 0


def slice_by_bytes(
    columns: Sequence[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split equal-length columns into row slices of at most ``max_bytes``. An oversized row gets its own slice."""
    row_sizes = sum(
        map(_row_bytes, columns), np.full(len(columns[0]), _ROW_OVERHEAD_BYTES)
    )
    cumulative_bytes, start = np.cumsum(row_sizes), 0
    while start < len(cumulative_bytes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes,
                    cumulative_bytes[start] - row_sizes[start] + max_bytes,
                    "right",
                )
            ),
        )
        yield [column[start:end] for column in columns]
        start = end


def _to_record_batch(fields: Fields, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(fields[field.name], field.type) for field in schema], schema=schema
    )


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, inputs: Sequence[Column | str], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to slices of ``inputs``, one result per row.

    Only the input columns are sent to Python, and there is no shuffle. Columns with the same names are overwritten.
    """
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in slice_by_bytes(
                batch if isinstance(batch, tuple) else [batch]
            ):
                yield _to_record_batch(kernel(*columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in every filter on its result.
    kernel_udf = arrow_udf(apply_kernel, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    fields = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, kernel_udf(*inputs))
        .withColumns(fields)
        .drop(result_col)
    )


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Fields]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's iterator of Arrow batches."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        return (
            _to_record_batch(fields, arrow_schema) for fields in partition_fn(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_slices(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to the columns of each slice of ``df``. The kernel may return any number of rows."""

    def apply_kernel(batches):
        return (
            kernel(*columns)
            for batch in batches
            for columns in slice_by_bytes(batch.columns)
        )

    return map_partitions(df, apply_kernel, schema)


def rebatch_into_tables(
    batches: Iterator[pa.RecordBatch], rows_per_table: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``rows_per_table`` rows; the last may have fewer."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= rows_per_table:
            yield table[:rows_per_table]
            table = table[rows_per_table:]
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def release_memory() -> None:
    """Return freed memory to the OS. The allocators would otherwise retain it for the lifetime of the process."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, letting Spark clean up its shuffle files.

    Nothing is recomputed from those files, so a multi-step job only needs shuffle disk space for one step at a time.
    """
    with override_boolean_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, folder)


def materialise_parts(
    spark: SparkSession, parts: Iterator[DataFrame], schema: str
) -> DataFrame:
    """Materialise the parts sequentially and return their union."""
    folder = new_scratch_path(spark, "parts")
    files.make_folder(spark, folder)
    for index, part in enumerate(parts):
        materialise(part, f"{folder}/{index}")
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def iter_weighted_blocks(
    df: DataFrame, weight: Column, max_weight: int
) -> Iterator[list[Row]]:
    """Stream rows to the driver in blocks of total weight <= ``max_weight``. An oversized row gets its own block."""
    weighted = df.select(struct("*").alias("row"), weight.alias("weight"))
    total_weight = weighted.agg(F.sum("weight")).first()[0] or 1
    block, block_weight = [], 0
    for row, row_weight in weighted.repartition(
        math.ceil(total_weight / max_weight)
    ).toLocalIterator():
        if block and block_weight + row_weight > max_weight:
            yield block
            block, block_weight = [], 0
        block.append(row)
        block_weight += row_weight
    if block:
        yield block
