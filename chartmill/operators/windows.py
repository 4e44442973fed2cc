"""Running totals, lag/lead and percentages of totals for groups of any size.

A standard window processes each group in a single task. For larger groups, ``add_range_slices``
range-partitions the rows into slices. The ordered operators in this module detect the slice column,
compute within each slice and carry a one-row summary across slice boundaries, which gives the same
result with full parallelism.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from chartmill.functions.numbers import add_ignoring_nulls, percent
from chartmill.operators.joins import lookup
from chartmill.operators.skew import build_hot_key_predicate, range_partition
from chartmill.session import materialize, get_shuffle_partitions

SLICE_COLUMN = "_slice"


def _ascending(order_by: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(column) for column in order_by]


def add_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``_slice`` column that splits each group into contiguous, partition-sized ranges.

    The result is materialized so that all downstream steps see the same slice boundaries.
    """
    partitioned = range_partition(df, [*keys, *_ascending(order_by)])
    return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply a transform built from this module's ordered operators, slicing only the groups with hot keys.

    If given, ``probe`` is used for hot key detection. It should have about the same row counts per key
    as ``df`` and be cheaper to scan.
    """
    is_hot = build_hot_key_predicate(df if probe is None else probe, keys)
    if is_hot is None:
        return transform(df)
    sliced = add_range_slices(df.where(is_hot), keys, order_by)
    return transform(df.where(~is_hot)).unionByName(
        transform(sliced).drop(SLICE_COLUMN)
    )


def _row_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return Window.partitionBy(
        *keys, *([SLICE_COLUMN] if SLICE_COLUMN in df.columns else [])
    ).orderBy(*_ascending(order_by))


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(SLICE_COLUMN)


def _add_slice_carry(
    df: DataFrame, keys: Sequence[str], summary_expr: Column, carry_expr: Column
) -> DataFrame:
    """Repartition by slice and add ``_carry``, a window expression over each group's per-slice ``_summary``.

    Only one group can span each slice boundary, so the broadcast has fewer rows than there are slices.
    """
    slice_key = struct(*keys, SLICE_COLUMN)
    summaries = df.groupBy(*keys, SLICE_COLUMN).agg(summary_expr.alias("_summary"))
    carry_values = summaries.select(
        slice_key.alias("_piece"), carry_expr.alias("_carry")
    ).where("_carry IS NOT NULL")
    partitioned = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), SLICE_COLUMN
    )
    return (
        partitioned.withColumn("_piece", slice_key)
        .join(broadcast(carry_values), "_piece", "left")
        .drop("_piece")
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per group, including the current row (ascending, nulls last)."""
    running_window = _row_window(df, keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_total = F.sum(value_col).over(running_window)
    if SLICE_COLUMN not in df.columns:
        return df.withColumn(output_col, local_total)
    preceding_slices = _slice_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    with_carry = _add_slice_carry(
        df, keys, F.sum(value_col), F.sum("_summary").over(preceding_slices)
    ).withColumn(output_col, local_total)
    return with_carry.withColumn(
        output_col, add_ignoring_nulls(col(output_col), col("_carry"))
    ).drop("_carry")


def add_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: Column,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add the lag of ``value`` within each group, or its lead if ``following`` is set; null if there is no such row.

    ``order_by`` must be unique within a group, and neither it nor ``value`` may be null.
    """
    shift_fn, boundary_agg = (lead, min_by) if following else (lag, max_by)
    local_value = shift_fn(value).over(_row_window(df, keys, [order_by]))
    if SLICE_COLUMN not in df.columns:
        return df.withColumn(output_col, local_value)
    with_carry = _add_slice_carry(
        df,
        keys,
        boundary_agg(value, order_by),
        shift_fn("_summary").over(_slice_window(keys)),
    )
    return with_carry.withColumn(output_col, coalesce(local_value, col("_carry"))).drop(
        "_carry"
    )


def group_totals(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum ``value_col`` per group, in the schema that ``add_group_share`` expects for ``totals``."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))


def add_group_share(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    digits: int | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_col`` as a percentage of its group's total; null if that total is 0.

    The totals are aggregated and joined back, so no group has to fit in a single task. Pass ``totals`` if
    they are cheaper to compute from a source other than ``df``.
    """
    totals = group_totals(df, keys, value_col) if totals is None else totals
    share = percent(col(value_col), col("_total"), digits)
    return (
        lookup(df, totals, keys, match_nulls=True)
        .withColumn(output_col, share)
        .drop("_total")
    )


def add_total_share(
    summary: DataFrame, value_col: str, output_col: str, digits: int | None = None
) -> DataFrame:
    """Add ``value_col`` as a percentage of the grand total, for a summary with a small, fixed number of rows."""
    return summary.withColumn(
        output_col,
        percent(col(value_col), F.sum(value_col).over(Window.partitionBy()), digits),
    )
