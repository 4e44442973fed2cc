"""Utilities for session setup, shared scratch storage and running independent Spark jobs concurrently."""

import functools
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartmill import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8

_conf_override_lock = threading.Lock()
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the library's jobs. Resource sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName("chartmill").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # A weekly run generates far more classes than the default cache size of 100, and reuses many of them.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def set_to(spark: SparkSession, key: str, value: bool | int | str) -> Iterator[None]:
    """Temporarily override a session config. The original is restored when the last thread using the override exits."""
    with _conf_override_lock:
        ref_count, original_value = _conf_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key),
        )
        _conf_overrides[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            ref_count, original_value = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def override_boolean_conf(
    spark: SparkSession, key: str, enabled: bool = True
) -> AbstractContextManager[None]:
    """Temporarily enable or disable a boolean session config."""
    return set_to(spark, key, enabled)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def in_small_tasks(df: DataFrame, rows_per_task: int) -> Iterator[None]:
    """Temporarily size a stored table's scan and shuffle partitions to about ``rows_per_task`` rows each.

    Spark sizes tasks by compressed bytes, which are a poor estimate of memory usage during an aggregation.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(df.count() / rows_per_task)
    min_partitions = max(num_tasks, spark.sparkContext.defaultParallelism)
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    with (
        set_to(spark, "spark.sql.files.minPartitionNum", min_partitions),
        set_to(spark, f"{coalesce_prefix}.minPartitionNum", min_partitions),
        set_to(
            spark,
            f"{coalesce_prefix}.initialPartitionNum",
            max(num_tasks, get_shuffle_partitions(spark)),
        ),
    ):
        yield


@functools.cache
def _get_scratch_root(spark: SparkSession, shared_folder: str | None) -> str:
    if shared_folder is None:
        if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_folder = f"file:{tempfile.gettempdir()}"
    root = f"{shared_folder.rstrip('/')}/chartmill-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Its content lasts until the application ends.

    Only a session without executors of its own may leave that unset; it then uses the system's temporary folder.
    """
    shared_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return f"{_get_scratch_root(spark, shared_folder)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet, by default to a new path in shared scratch storage, and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer the actual
    data size, so a join broadcasts the result only if it is below Spark's broadcast threshold.
    """
    path = path or new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that returns its row count once it has been written."""
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of in-memory rows, such as a run report."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``task`` on each item in a thread pool so that the resulting Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]
