"""Warehouse tables: Parquet directories under one root, registered in one catalog namespace per layer."""

import atexit
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from chartmill import files
from chartmill.schemas import LINK_FIELD
from chartmill.session import new_scratch_path
from chartmill.sources import staging
from chartmill.sources.snapshot import Snapshot

# Maps a table name prefix to its layer. All other tables, such as the charts, default to silver.
_LAYERS = {
    "bronze": "bronze",
    "landed": "bronze",
    "inferred": "bronze",
    "gold": "gold",
    "view": "serving",
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LoadResult:
    """The rows that one write added to a table."""

    rows: DataFrame
    row_count: int


def to_sql_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(parent: str, part: str) -> str:
    pairs = (segment.split("=", 1) for segment in part.split("/") if segment)
    spec = (
        f"{name} = {'NULL' if value == _NULL_PARTITION else to_sql_literal(unquote(value))}"
        for name, value in pairs
    )
    return (
        f"PARTITION ({', '.join(spec)}) LOCATION {to_sql_literal(f'{parent}/{part}')}"
    )


def _drop_scratch_databases(spark: SparkSession, namespace: str) -> None:
    if SparkSession.getActiveSession() is not None:
        for database in spark.catalog.listDatabases(f"{namespace}_*"):
            spark.sql(f"DROP DATABASE {database.name} CASCADE")


class Warehouse:
    """Tables stored under ``root`` and exposed to SQL as ``<namespace>_<layer>.<table>``.

    ``history`` is an optional snapshot of the bronze and chart rows that predate this warehouse. They
    are read in place, together with the rows added here. ``link_member`` is the field of ``external_urls``
    that holds a landed record's public URL. Each table supports only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "chartmill",
        history: Snapshot | None = None,
        link_member: str = LINK_FIELD,
    ):
        if history and not files.exists(spark, str(history.folder)):
            raise FileNotFoundError(f"there is no snapshot at {history.folder}")
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.namespace = namespace
        self.history = history
        self.link_member = link_member

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        history: Snapshot | None = None,
        link_member: str = LINK_FIELD,
    ) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application exits."""
        namespace = f"chartmill_{uuid.uuid4().hex[:12]}"
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_databases, spark, namespace)
        return cls(
            spark, new_scratch_path(spark, "warehouse"), namespace, history, link_member
        )

    def _database(self, table: str) -> str:
        return f"{self.namespace}_{_LAYERS.get(table.split('_')[0], 'silver')}"

    def _create_database(self, table: str) -> None:
        database = self._database(table)
        location = to_sql_literal(f"{self.root}/namespaces/{database}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")

    def _folder(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def _current(self, table: str) -> staging.CommittedWrite:
        latest_commit = staging.get_latest_commit(self.spark, self._folder(table))
        if latest_commit is None:
            raise LookupError(f"table {table} has not been built under {self.root}")
        return latest_commit

    def sql_name(self, table: str) -> str:
        return f"{self._database(table)}.{table}"

    def staging_folder(self, stage_name: str, load_id: str) -> str:
        return f"{self.root}/staging/{stage_name}/{staging.resolve_load_id(load_id)}"

    def progress_folder(self, table: str) -> str:
        """Return the checkpoint location of the streaming query that writes to a table."""
        return f"{self.root}/progress/{table}"

    @contextmanager
    def run(self, job: str, run_id: str | None = None) -> Iterator[str]:
        """Yield the load ID for a job run: ``run_id`` if given, else the ID of an incomplete run, else a new ID.

        Unless ``run_id`` is given, the run is marked complete when the block exits without an error.
        """
        runs_dir = f"{self.root}/runs/{job}"
        completed_runs = [
            name
            for name in files.list_child_names(self.spark, runs_dir)
            if name.isdigit()
        ]
        yield run_id or f"{job}-{len(completed_runs) + 1}"
        if not run_id:
            files.write_text(self.spark, f"{runs_dir}/{len(completed_runs) + 1}", "")

    def exists(self, table: str) -> bool:
        return staging.get_latest_commit(self.spark, self._folder(table)) is not None

    def read(self, table: str, **extra_columns: Column) -> DataFrame:
        return self._current(table).read(self.spark, **extra_columns)

    def stream(self, table: str) -> DataFrame:
        """Stream the loads committed so far to an append-only table. A later stream resumes with newer loads."""
        return self._current(table).stream(self.spark)

    def read_history(self, table: str) -> DataFrame | None:
        """Read the table from the history snapshot, or return None if it has no history."""
        return (
            self.history.read(table)
            if self.history and self.history.has(table)
            else None
        )

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Overwrite an entire table and return its row count.

        The rows are written to a new directory before the table is switched over, so a failed write leaves
        the old data intact and ``rows`` may be derived from it. This method never deletes old directories.
        """
        commit = staging.write_next_version(self._folder(table), rows, partition_by)
        self._register(table, commit)
        return commit.row_count

    def _amend(
        self,
        table: str,
        rows: DataFrame,
        load_id: str,
        should_retain: Callable[[str, Sequence[str]], bool],
    ) -> LoadResult:
        """Add rows once per load ID. ``should_retain`` filters existing partitions, given the new partition names."""
        latest_commit = self._current(table)
        load_commit = staging.get_latest_commit(
            self.spark, latest_commit.parent, load_id
        )
        if load_commit is None:

            def get_retained_parts(new_partitions: Sequence[str]) -> list[str]:
                return [
                    part
                    for part in latest_commit.parts
                    if should_retain(part.partition("/")[2], new_partitions)
                ]

            latest_commit = load_commit = staging.write_next_version(
                latest_commit.parent,
                rows,
                latest_commit.partition_by,
                load_id=load_id,
                schema=latest_commit.schema,
                kept=get_retained_parts,
            )
        self._register(table, latest_commit)
        return LoadResult(
            load_commit.read_own(self.spark, rows.schema.toNullable()),
            load_commit.row_count,
        )

    def replace_partitions(
        self, table: str, rows: DataFrame, load_id: str, cleared: Sequence[str] = ()
    ) -> LoadResult:
        """Overwrite the partitions that occur in ``rows`` or whose values are in ``cleared``; keep all others.

        The overwrite is atomic, and idempotent for a given ``load_id``. ``rows`` may be derived from the table
        itself. Columns that are not in the table's schema appear only in the returned ``LoadResult``.
        """

        def should_retain(partition: str, new_partitions: Sequence[str]) -> bool:
            return (
                partition not in new_partitions
                and unquote(partition.partition("=")[2]) not in cleared
            )

        return self._amend(table, rows, load_id, should_retain)

    def create_if_absent(
        self, table: str, template_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table with the schema of a batch or streaming DataFrame, unless it already exists."""
        if not self.exists(table):
            self._register(
                table,
                staging.write_empty(
                    self.spark, self._folder(table), template_df.schema, partition_by
                ),
            )

    def append(
        self, table: str, rows: DataFrame, load_id: str | None = None
    ) -> LoadResult:
        """Atomically append rows to a table, creating it if it does not exist.

        Idempotent for a given ``load_id``, even if the load is interrupted or retried.
        """
        load_id = staging.resolve_load_id(load_id)
        self.create_if_absent(table, rows)
        schema = self._current(table).schema
        if set(rows.columns) != set(schema.names):
            raise ValueError(
                f"columns {rows.columns} cannot be appended to table {table}"
            )
        return self._amend(
            table, rows.to(schema), load_id, lambda partition, new_partitions: True
        )

    def stage(self, stage_name: str, load_id: str, rows: DataFrame) -> DataFrame:
        """Stage intermediate rows once per load. A retry returns the rows of the first committed attempt."""
        return staging.write_once(self.staging_folder(stage_name, load_id), rows).read(
            self.spark
        )

    def superseded_folders(self) -> list[str]:
        """List old write directories that no table references. They can be deleted once no query is reading them."""
        superseded_dirs = []
        for table in filter(
            self.exists, files.list_child_names(self.spark, f"{self.root}/tables")
        ):
            commit = self._current(table)
            active_dirs = {part.partition("/")[0] for part in commit.parts}
            write_dirs = staging.list_write_dirs(self.spark, commit.parent)
            superseded_dirs += [
                f"{commit.parent}/{name}"
                for name in write_dirs
                if name < commit.name and name not in active_dirs
            ]
        return superseded_dirs

    def register(self, table: str) -> str:
        """Register a stored table in this session's catalog and return its SQL name."""
        self._register(table, self._current(table))
        return self.sql_name(table)

    def _register(self, table: str, commit: staging.CommittedWrite) -> None:
        schema = f"{commit.schema.toDDL()}, {staging.WRITE_COLUMN} string"
        partition_by = [staging.WRITE_COLUMN, *commit.partition_by]
        version_table = self._create_version(
            table,
            staging.write_number(commit.name),
            commit.parent,
            schema,
            partition_by,
        )
        if commit.parts:
            partition_clauses = " ".join(
                _partition_clause(commit.parent, part) for part in commit.parts
            )
            self.spark.sql(
                f"ALTER TABLE {version_table} ADD IF NOT EXISTS {partition_clauses}"
            )
        self._switch(
            table,
            version_table,
            ", ".join(map(staging.sql_column, commit.schema.names)),
        )

    def register_json_folder(
        self, table: str, folder: str, schema: str, partition_by: Sequence[str]
    ) -> None:
        """Create or refresh an external table over a partitioned JSON directory, without modifying the files."""
        version_table = self._create_version(
            table, 0, folder, schema, partition_by, "json"
        )
        self.spark.catalog.recoverPartitions(version_table)
        self._switch(table, version_table, "*")

    def _create_version(
        self,
        table: str,
        version: int,
        folder: str,
        schema: str,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ) -> str:
        """Create the external table for one version of a table and return its name.

        The name includes a checksum of the location and schema to distinguish warehouses that share a namespace.
        """
        version_table = f"{self.sql_name(table)}__{version:09d}_{zlib.crc32(f'{folder} {schema}'.encode()):08x}"
        self._create_database(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {version_table} ({schema}) USING {file_format} "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {to_sql_literal(folder)}"
        )
        return version_table

    def _switch(self, table: str, version_table: str, columns: str) -> None:
        """Atomically point a table's view at ``version_table``. One previous version is kept for active readers."""
        spark = self.spark
        view_name = self.sql_name(table)
        database = self._database(table)
        if not spark.catalog.tableExists(view_name):
            spark.sql(
                f"CREATE VIEW {view_name} AS SELECT {columns} FROM {version_table}"
            )
            return
        if spark.catalog.getTable(view_name).tableType != "VIEW":
            raise ValueError(f"{view_name} is taken by another table")
        spark.sql(f"ALTER VIEW {view_name} AS SELECT {columns} FROM {version_table}")
        table_names = (
            f"{database}.{row[1]}"
            for row in spark.sql(
                f"SHOW TABLES IN {database} LIKE '{table}__*'"
            ).collect()
        )
        old_versions = sorted(
            name
            for name in table_names
            if name != version_table.lower() and re.search(r"__\d{9}_\w{8}$", name)
        )
        for old_version in old_versions[:-1]:
            spark.sql(f"DROP TABLE {old_version}")

    def create_view(self, view: str, query: str, description: str) -> DataFrame:
        """Create a view, or alter it in place so that it stays available, and return it as a DataFrame."""
        view_name = self.sql_name(view)
        self._create_database(view)
        if self.spark.catalog.tableExists(view_name):
            self.spark.sql(f"ALTER VIEW {view_name} AS {query}")
            self.spark.sql(
                f"ALTER VIEW {view_name} SET TBLPROPERTIES ('comment' = {to_sql_literal(description)})"
            )
        else:
            self.spark.sql(
                f"CREATE VIEW {view_name} COMMENT {to_sql_literal(description)} AS {query}"
            )
        return self.spark.table(view_name)
