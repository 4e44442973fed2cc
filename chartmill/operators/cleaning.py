"""Row filters, set operations, deduplication by key, and padding of nested partial dates."""

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc,
    isnull,
    lit,
    min_by,
    row_number,
    transform,
    unix_micros,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from chartmill.functions.dates import pad_partial_date
from chartmill.session import create_literal_df

Rewrite = Callable[[Column], Column]


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def union_sources(sources: Iterable[DataFrame | None]) -> DataFrame:
    """Union the sources by column name, skipping any that are None."""
    return functools.reduce(
        DataFrame.unionByName, [source for source in sources if source is not None]
    )


def with_grand_total(
    cube: DataFrame, dimensions: Sequence[str], empty_defaults: Mapping[str, int | None]
) -> DataFrame:
    """Sum a cube's measures by its dimensions, ensuring the grand total row (all dimensions null) exists.

    Spark omits that row for empty input. ``empty_defaults`` maps each measure to its value in that case.
    """
    schema = ", ".join(f"{measure} bigint" for measure in empty_defaults)
    defaults_df = create_literal_df(
        cube.sparkSession, [list(empty_defaults.values())], schema
    )
    combined = cube.unionByName(defaults_df, allowMissingColumns=True)
    return combined.groupBy(*dimensions).agg(
        *(F.sum(measure).alias(measure) for measure in empty_defaults)
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing``, using null-safe equality.

    ``subtract`` would send all duplicates of a row to one task; here they are combined before a single shuffle.
    """
    combined = incoming.withColumn("_stored", lit(False)).unionByName(
        existing.withColumn("_stored", lit(True))
    )
    deduplicated = combined.groupBy(*incoming.columns).agg(
        bool_or("_stored").alias("_stored")
    )
    return deduplicated.where("NOT _stored").drop("_stored")


def latest_by_key(df: DataFrame, keys: Sequence[str], timestamp_col: str) -> DataFrame:
    """Return the latest row for each key in a batch or streaming DataFrame.

    Ties are broken by the remaining columns (ascending, nulls last), so the result does not depend
    on input order. Each task keeps one row per key before the shuffle, so a key with many versions
    does not cause skew.
    """
    value_cols = [column for column in df.columns if column not in keys]
    tiebreak_cols = [column for column in value_cols if column != timestamp_col]
    if df.isStreaming:
        nulls_last = [
            expr for column in tiebreak_cols for expr in (isnull(column), column)
        ]
        latest_row = min_by(
            F.struct(*value_cols), F.struct(-unix_micros(timestamp_col), *nulls_last)
        )
        return (
            df.groupBy(*keys)
            .agg(latest_row.alias("_row"))
            .select(*keys, "_row.*")
            .select(*df.columns)
        )
    window = Window.partitionBy(*keys).orderBy(
        desc(timestamp_col), *map(asc_nulls_last, tiebreak_cols)
    )
    return (
        df.withColumn("_age", row_number().over(window)).where("_age = 1").drop("_age")
    )


def latest_snapshot(df: DataFrame, snapshot_col: str) -> DataFrame:
    """Return the rows with the maximum value of ``snapshot_col``. The filter is pushed down to the scan."""
    return df.where(col(snapshot_col) == df.select(F.max(snapshot_col)).scalar())


def pad_nested_dates(df: DataFrame, field_name: str = "release_date") -> DataFrame:
    """Pad partial dates in every string field named ``field_name``, at any depth. Other fields are unchanged."""
    rewrites = _build_field_rewrites(df.schema, field_name)
    return df.withColumns(
        {column: rewrite(df[column]) for column, rewrite in rewrites.items()}
    )


def _build_field_rewrites(schema: StructType, field_name: str) -> dict[str, Rewrite]:
    def build_rewrite(field: StructField) -> Rewrite | None:
        if field.name == field_name and isinstance(field.dataType, StringType):
            return pad_partial_date
        return _build_nested_rewrite(field.dataType, field_name)

    return {
        field.name: rewrite for field in schema if (rewrite := build_rewrite(field))
    }


def _build_nested_rewrite(data_type: DataType, field_name: str) -> Rewrite | None:
    if isinstance(data_type, ArrayType) and (
        element_rewrite := _build_nested_rewrite(data_type.elementType, field_name)
    ):
        return lambda array: transform(array, element_rewrite)
    if isinstance(data_type, StructType) and (
        rewrites := _build_field_rewrites(data_type, field_name)
    ):

        def rewrite_struct(struct: Column) -> Column:
            rewritten = struct
            for field, rewrite in rewrites.items():
                rewritten = rewritten.withField(f"`{field}`", rewrite(struct[field]))
            return rewritten

        return rewrite_struct
    return None
