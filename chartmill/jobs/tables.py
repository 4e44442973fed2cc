"""Read and write warehouse tables by name, or derive them from a snapshot."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chartmill.operators.cleaning import union_sources
from chartmill.plans.models import ALL_MODELS
from chartmill.schemas import CHART_COLUMNS, CHART_KEYS, TABLE_SCHEMAS
from chartmill.session import create_literal_df
from chartmill.sources.bronze import landed_lines, read_bronze, stream_bronze
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import LoadResult, Warehouse

CHART_TABLE = "chart_entries"
CHART_PARTITIONS = ("chart_date",)


def read_charts(warehouse: Warehouse) -> DataFrame:
    """Return the union of historical and subsequently loaded chart entries. Both sources are optional.

    For loaded entries, ``loaded_at`` is the modification time of the data file.
    """
    written_at = col("_metadata.file_modification_time")
    loaded_df = (
        warehouse.read(CHART_TABLE, loaded_at=written_at)
        if warehouse.exists(CHART_TABLE)
        else None
    )
    sources = [warehouse.read_history(CHART_TABLE), loaded_df]
    available_sources = [
        df.select(*CHART_COLUMNS, "loaded_at") for df in sources if df is not None
    ]
    return union_sources(
        available_sources
        or [create_literal_df(warehouse.spark, [], TABLE_SCHEMAS[CHART_TABLE])]
    )


def append_charts(
    warehouse: Warehouse,
    entries: DataFrame,
    load_id: str | None = None,
    table: str = CHART_TABLE,
) -> LoadResult:
    """Append entries to a chart table, partitioned by date and sorted by country within each file."""
    warehouse.create_if_absent(table, entries, CHART_PARTITIONS)
    clustered_df = entries.hint("rebalance", *CHART_PARTITIONS).sortWithinPartitions(
        *CHART_KEYS
    )
    return warehouse.append(table, clustered_df, load_id)


def read_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a bronze, chart, silver or gold table from the warehouse."""
    if table.startswith("bronze_"):
        return read_bronze(warehouse, table.removeprefix("bronze_"))
    return read_charts(warehouse) if table == CHART_TABLE else warehouse.read(table)


def read_stored_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Return a zero-column DataFrame with one row per stored record, including invalid bronze lines."""
    if not table.startswith("bronze_"):
        return read_table(warehouse, table).select()
    sources = [
        warehouse.read_history(table),
        landed_lines(warehouse, table.removeprefix("bronze_")),
    ]
    return union_sources(df.select() for df in sources if df is not None)


def stream_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a bronze table or the chart table as a stream of its history and all appended files."""
    if table == CHART_TABLE:
        warehouse.create_if_absent(
            table, read_charts(warehouse).drop("loaded_at"), CHART_PARTITIONS
        )
        stream_df = warehouse.stream(table)
    else:
        stream_df = stream_bronze(warehouse, table.removeprefix("bronze_"))
    has_history = warehouse.read_history(table) is not None
    return (
        warehouse.history.stream(table)
        .select(*stream_df.columns)
        .unionByName(stream_df)
        if has_history
        else stream_df
    )


def derive_table(snapshot: Snapshot, table: str, as_of: date) -> DataFrame:
    """Read a snapshot table, or compute a silver or gold table from the snapshot without persisting it."""
    if table not in ALL_MODELS:
        return snapshot.read(table)
    return ALL_MODELS[table].rows(
        lambda name: derive_table(snapshot, name, as_of), as_of
    )


def write_model_table(warehouse: Warehouse, table: str, df: DataFrame) -> int:
    """Overwrite a silver or gold table using its model's partitioning and clustering, and return the row count."""
    return warehouse.replace(
        table, ALL_MODELS[table].clustered(df), ALL_MODELS[table].partition_by
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in a single Spark job."""
    if not tables:
        return {}
    tagged_df = union_sources(
        df.select(lit(name).alias("table")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged_df.groupBy("table").count().collect())
