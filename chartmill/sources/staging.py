"""Atomic writes that are safe to interrupt and retry.

Each write goes to a new directory, and a commit marker is added once it completes. The marker also lists the
earlier directories that are still active. Readers use the latest marker, so they never see a partial write,
and no data file is ever moved or modified.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chartmill import files
from chartmill.session import observe_row_count, create_literal_df

# Directories are named write=<number>.<load id>, so Spark treats them as partitions of one table.
WRITE_COLUMN = "write"
_WRITE_DIR_PATTERN = re.compile(rf"{WRITE_COLUMN}=([0-9]+)\.(.+)")
_COMMIT_MARKER = ".receipt.json"


def sql_column(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class CommittedWrite:
    """A committed write of ``row_count`` rows. ``parts`` lists this version's data directories under ``parent``."""

    parent: str
    name: str
    schema: StructType
    partition_by: Sequence[str]
    row_count: int
    parts: Sequence[str]

    @property
    def folder(self) -> str:
        return f"{self.parent}/{self.name}"

    def _read(
        self,
        spark: SparkSession,
        parts: Sequence[str],
        schema: StructType,
        **extra_columns: Column,
    ) -> DataFrame:
        if not parts:
            return create_literal_df(spark, [], schema.toDDL()).withColumns(
                dict.fromkeys(extra_columns, lit(None))
            )
        reader = spark.read.schema(f"{schema.toDDL()}, {WRITE_COLUMN} string").option(
            "basePath", self.parent
        )
        df = reader.parquet(*(f"{self.parent}/{part}" for part in parts))
        return df.select(
            *map(sql_column, schema.names),
            *(expr.alias(name) for name, expr in extra_columns.items()),
        )

    def read(self, spark: SparkSession, **extra_columns: Column) -> DataFrame:
        """Read the table as of this commit, adding ``extra_columns``, which may reference file metadata."""
        is_self_contained = self.parts and all(
            part.partition("/")[0] == self.name for part in self.parts
        )
        return self._read(
            spark,
            [self.name] if is_self_contained else self.parts,
            self.schema,
            **extra_columns,
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the writes that are active as of this commit. Assumes none has been partially overwritten."""
        committed_dirs = ",".join(
            sorted({self.name, *(part.partition("/")[0] for part in self.parts)})
        )
        reader = files.create_stream_reader(spark).schema(
            f"{self.schema.toDDL()}, {WRITE_COLUMN} string"
        )
        return (
            reader.option("basePath", self.parent)
            .parquet(f"{self.parent}/{{{committed_dirs}}}")
            .to(self.schema)
        )

    def read_own(
        self, spark: SparkSession, schema: StructType | None = None
    ) -> DataFrame:
        """Read only the rows added by this write."""
        return self._read(
            spark, [self.name] if self.row_count else [], schema or self.schema
        )


def resolve_load_id(load_id: str | None) -> str:
    """Validate a load ID for use in file names, or generate one if none is given."""
    if load_id is None:
        return uuid.uuid4().hex[:16]
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", load_id):
        raise ValueError(
            f"a load id may hold only letters, digits, '_' and '-', got {load_id!r}"
        )
    return load_id


def list_write_dirs(spark: SparkSession, parent: str) -> list[str]:
    """List all write directories under ``parent``, committed or not, oldest first."""
    return [
        name
        for name in files.list_child_names(spark, parent)
        if _WRITE_DIR_PATTERN.fullmatch(name)
    ]


def write_number(name: str) -> int:
    return int(_WRITE_DIR_PATTERN.fullmatch(name)[1])


def get_latest_commit(
    spark: SparkSession, parent: str, load_id: str | None = None
) -> CommittedWrite | None:
    """Return the latest commit under ``parent``, optionally filtered by ``load_id``, or None if there is none."""
    for name in reversed(list_write_dirs(spark, parent)):
        if load_id in (None, _WRITE_DIR_PATTERN.fullmatch(name)[2]) and files.exists(
            spark, f"{parent}/{name}/{_COMMIT_MARKER}"
        ):
            metadata = json.loads(
                files.read_text(spark, f"{parent}/{name}/{_COMMIT_MARKER}")
            )
            return CommittedWrite(
                parent,
                name,
                **metadata | {"schema": StructType.fromJson(metadata["schema"])},
            )
    return None


def _next_write_dir(spark: SparkSession, parent: str, load_id: str | None) -> str:
    version = max(map(write_number, list_write_dirs(spark, parent)), default=0) + 1
    return f"{WRITE_COLUMN}={version:09d}.{resolve_load_id(load_id)}"


def _finish(spark: SparkSession, commit: CommittedWrite) -> CommittedWrite:
    metadata = {
        "schema": commit.schema.jsonValue(),
        "partition_by": commit.partition_by,
        "row_count": commit.row_count,
        "parts": commit.parts,
    }
    files.write_text(spark, f"{commit.folder}/{_COMMIT_MARKER}", json.dumps(metadata))
    return commit


def write_empty(
    spark: SparkSession, parent: str, schema: StructType, partition_by: Sequence[str]
) -> CommittedWrite:
    """Commit a new, empty version under ``parent``."""
    return _finish(
        spark,
        CommittedWrite(
            parent,
            _next_write_dir(spark, parent, None),
            schema.toNullable(),
            partition_by,
            0,
            [],
        ),
    )


def write_next_version(
    parent: str,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    load_id: str | None = None,
    schema: StructType | None = None,
    kept: Callable[[Sequence[str]], Sequence[str]] = lambda partitions: (),
) -> CommittedWrite:
    """Write and commit the rows as the next version under ``parent``.

    ``kept`` receives the names of the newly written partitions and returns the existing parts to retain. If
    ``schema`` is given, readers see only its columns.
    """
    spark = rows.sparkSession
    name = _next_write_dir(spark, parent, load_id)
    observed_df, get_row_count = observe_row_count(rows)
    observed_df.write.save(
        f"{parent}/{name}", format=file_format, partitionBy=list(partition_by) or None
    )
    partitions = (
        files.list_partitions(spark, f"{parent}/{name}", partition_by)
        if get_row_count()
        else []
    )
    parts = [*kept(partitions), *(f"{name}/{partition}" for partition in partitions)]
    return _finish(
        spark,
        CommittedWrite(
            parent,
            name,
            schema or rows.schema.toNullable(),
            partition_by,
            get_row_count(),
            parts,
        ),
    )


def write_once(
    parent: str, rows: DataFrame, file_format: str = "parquet"
) -> CommittedWrite:
    """Write the rows under ``parent``, unless a previous attempt has already committed."""
    return get_latest_commit(rows.sparkSession, parent) or write_next_version(
        parent, rows, file_format=file_format
    )
