"""Helpers for building small inputs and comparing results."""

import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartmill.schemas import TABLE_SCHEMAS
from chartmill.sources.warehouse import Warehouse

_DEFAULTS = {
    "_extraction_timestamp": datetime(2026, 1, 5, 6, tzinfo=UTC),
    "_extraction_date": date(2026, 1, 5),
    "_market": "FR",
    "year": 2026,
    "month": 1,
    "day": 5,
    "chart_date": date(2026, 1, 1),
    "country": "FR",
    "chart_type": "weekly",
    "track_uri": "",
    "track_id": "t",
    "track_name": "Chart title",
    "artist_names": "Chart artist",
    "source": "",
    "loaded_at": datetime(2026, 1, 5, 6, tzinfo=UTC),
    "arrived_at": datetime(2026, 4, 21, tzinfo=UTC),
    "status": 200,
    "page_no": 0,
    "fetched_at": datetime(2026, 4, 27, 23, 59, 59, 999_999, tzinfo=UTC),
    "market": "FR",
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(day: int, hour: int = 0) -> datetime:
    """Return the UTC timestamp for the given day and hour in January 2026."""
    return datetime(2026, 1, day, hour, tzinfo=UTC)


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    return pa.Table.from_pylist([_DEFAULTS | dict(row) for row in rows], schema)


def make_input_df(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Build an input table DataFrame. Omitted columns get a default if non-nullable and null otherwise."""
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def add_snapshot_file(snapshot_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a snapshot table as a new Parquet file."""
    table_dir = snapshot_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(snapshot_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/{table}.parquet").to_pylist()


def connect_duckdb(snapshot_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each snapshot table registered as a view."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(snapshot_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def _normalize_value(value):
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return (
        repr(non_float_values),
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def to_sorted_tuples(
    rows: DataFrame | pa.Table | Iterable, *columns: str
) -> list[tuple]:
    """Convert rows to deterministically sorted tuples, with timestamps normalized to UTC."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def _cast_dates_to_string(table: pa.Table) -> pa.Table:
    """Cast date columns to strings, since a chart week in year 1 may start before Python's minimum date."""
    columns = [
        column.cast("string") if column.type == pa.date32() else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        actual = _cast_dates_to_string(actual)
        expected = _cast_dates_to_string(expected)
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:9]} {expected[:9]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_table_files(
    warehouse: Warehouse, table: str, partition_prefix: str = ""
) -> list[Path]:
    """List a table's input files, optionally filtered by a partition directory name prefix."""
    paths = (local_path(unquote(uri)) for uri in warehouse.read(table).inputFiles())
    return sorted(
        path for path in paths if path.parent.name.startswith(partition_prefix)
    )


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at(target: object, attribute: str, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise ``SimulatedCrash`` instead of running the given call (1-based)."""
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(target, attribute, wrapper):
        yield
