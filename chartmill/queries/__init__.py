"""Entry points for running each job and report on a snapshot: ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` is a snapshot directory (see ``chartmill.sources.snapshot``) and is never modified. Queries
that write tables use a scratch warehouse under ``spark.checkpoint.dir``. To keep the tables, call
the functions in ``chartmill.jobs`` and ``chartmill.streaming`` with your own warehouse.

Most queries have an accompanying ``.sql`` file with the equivalent query in plain DuckDB SQL.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs.tables import derive_table, write_model_table
from chartmill.plans.streams import track_catalog
from chartmill.schemas import ENTITY_RESOURCES, LINK_FIELD
from chartmill.session import new_scratch_path
from chartmill.sources.archive import restore_bronze_files, restore_chart_folder
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse

# Default reference date, used instead of the current date so that results for a snapshot are reproducible.
AS_OF = date(2026, 4, 30)


def table(
    spark: SparkSession, data_dir: str, name: str, as_of: date = AS_OF
) -> DataFrame:
    """Read a snapshot table, or derive a silver or gold table from the snapshot."""
    return derive_table(Snapshot(spark, data_dir), name, as_of)


def materialize_table(
    spark: SparkSession, data_dir: str, name: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute a silver or gold table, write it using its storage layout and read it back."""
    warehouse = Warehouse.scratch(spark)
    write_model_table(warehouse, name, table(spark, data_dir, name, as_of))
    return warehouse.read(name)


def load_entity_tables(
    spark: SparkSession, data_dir: str, entity: str
) -> list[DataFrame]:
    """Load the bronze tables for an entity: 'artists', 'albums', 'tracks' or 'playlists'."""
    return [
        Snapshot(spark, data_dir).bronze(resource)
        for resource in ENTITY_RESOURCES[entity]
    ]


def catalog(spark: SparkSession, data_dir: str, with_artists: bool = True) -> DataFrame:
    """Build the track catalog from the snapshot."""
    artists = table(spark, data_dir, "silver_artists") if with_artists else None
    return track_catalog(table(spark, data_dir, "silver_tracks"), artists)


def create_delivery_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the snapshot's archived chart files to a scratch directory and return its path."""
    folder = new_scratch_path(spark, "deliveries")
    restore_chart_folder(table(spark, data_dir, "chart_files"), folder)
    return folder


def create_bronze_warehouse(
    spark: SparkSession, data_dir: str, link_field: str = LINK_FIELD
) -> Warehouse:
    """Create a scratch warehouse populated with the snapshot's archived bronze files."""
    warehouse = Warehouse.scratch(spark, link_member=link_field)
    restore_bronze_files(warehouse, table(spark, data_dir, "landed_lines"))
    return warehouse
