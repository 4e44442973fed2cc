"""Read snapshots: directories with one Parquet table, ``<name>.parquet``, per platform input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartmill import files
from chartmill.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the tables of a snapshot, with their declared schemas."""

    spark: SparkSession
    folder: str

    def _path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def has(self, table: str) -> bool:
        return files.exists(self.spark, self._path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))

    def bronze(self, resource: str) -> DataFrame:
        return self.read(f"bronze_{resource}")

    def stream(self, table: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream that also picks up files added later."""
        path = self._path(table)
        reader = files.create_stream_reader(self.spark).schema(TABLE_SCHEMAS[table])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file stream source requires a directory or a glob, so a single file's path is turned into a glob.
        return reader.parquet(
            path
            if files.get_file_size(self.spark, path) is None
            else f"{path[:-1]}[{path[-1]}]"
        )
