"""Top-k selection, pagination and consecutive row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from chartmill.functions.numbers import integer_divide
from chartmill.operators.cleaning import require_fields
from chartmill.session import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task retains at most ``k`` rows."""
    position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def paginate(df: DataFrame, order_by: Order, page: int, size: int) -> DataFrame:
    """Return the given 1-based page of the sorted rows, with each row's global ``position``.

    Row numbering is distributed, so later pages cost no more per task than the first.
    """
    if page < 1:
        raise ValueError(f"pages are counted from 1, got {page}")
    is_on_page = col("position").between((page - 1) * size + 1, page * size)
    return add_global_row_number(df, order_by).where(is_on_page).orderBy("position")


def page_number(position: Column, size: int) -> Column:
    """Return the 1-based page number for a position."""
    return integer_divide(position - 1, size) + 1


def add_global_row_number(df: DataFrame, order_by: Order | None = None) -> DataFrame:
    """Add a consecutive 1-based ``position`` across all rows. The order is arbitrary without ``order_by``.

    Rows are numbered within each partition, then offset by the row counts of the preceding partitions.
    There is only one offset row per partition, which keeps the global window and the broadcast small.
    """
    partitioned = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    materialized = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = materialized.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last_serial")
    with_offsets = materialized.join(
        broadcast(partition_stats.select("_range", offset.alias("_offset"))), "_range"
    )
    return with_offsets.select(expr("_serial + _offset AS position"), *df.columns)


def top_n_with_rest(
    groups: DataFrame, key: str, value_col: str, n: int, rest_label: str
) -> DataFrame:
    """Return at most ``n`` rows: the top groups by value, with the remainder aggregated into the last row.

    The columns are ``position``, the key, ``is_rest`` and the value. No groups are combined if all of them fit.
    """
    materialized = materialize(groups.select(key, value_col))
    top_groups = top_k(
        materialized, [desc_nulls_last(value_col), asc_nulls_last(key)], n
    )
    positions = broadcast(top_groups.select("position", col(key).alias("_leader")))
    aggregated = (
        materialized.join(positions, col(key).eqNullSafe(col("_leader")), "left")
        .groupBy(coalesce("position", lit(n)).alias("position"))
        .agg(
            F.min(key).alias(key),
            (count("*") > 1).alias("is_rest"),
            F.sum(value_col).alias(value_col),
        )
    )
    return aggregated.withColumn(
        key, when(col("is_rest"), rest_label).otherwise(col(key))
    )


def batch_ids(df: DataFrame, id_col: str, size: int) -> DataFrame:
    """Split the distinct non-null ids into comma-separated batches of ``size``; only the last may be smaller."""
    numbered = add_global_row_number(
        require_fields(df, [id_col]).select(id_col).distinct()
    )
    return numbered.groupBy(page_number(col("position"), size).alias("batch_no")).agg(
        count("*").alias("id_count"),
        array_join(sort_array(collect_list(id_col)), ",").alias("ids"),
    )
